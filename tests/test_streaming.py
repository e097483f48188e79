"""Test late records, restarts and replayed batches. Full replays are compared with SQL in ``test_statements``."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from firmatlas.queries.streams import stream_archive_ingest
from firmatlas.sinks.versioned import VersionedTable
from firmatlas.streaming import records as streams
from firmatlas.streaming.archives import ArchiveIngest
from tests.support.dumps import make_archive, fields, make_member, write_tree
from tests.support.rows import assert_same_rows, make_record, records, collect_rows


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return f"{tmp_path}/landing"


@pytest.fixture
def deliver(spark, landing):
    def append_and_process(job, *rows):
        records(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        job.catch_up()
        return job.read()

    return append_and_process


def inject_failure_after_merge(monkeypatch, fail_after):
    """Fail the job once, right after ``fail_after`` table merges and before Spark commits the batch."""
    original_merge = VersionedTable.merge
    call_counter = itertools.count(1)

    def merge_then_fail(*args):
        original_merge(*args)
        if next(call_counter) == fail_after:
            raise RuntimeError("made-up stop")

    monkeypatch.setattr(VersionedTable, "merge", merge_then_fail)


def test_register_applies_upserts_and_deletes_and_ignores_stale_records(
    spark, landing, deliver, tmp_path
):
    job = streams.maintain_register(
        streams.read_record_stream(spark, landing), f"{tmp_path}/job"
    )
    steps = [
        (make_record("2025-01", record_id=1), [("SP",)]),
        (make_record("2025-02", record_id=2, uf="RJ"), [("RJ",)]),
        (make_record("2025-04", record_id=3, situacao_cadastral="08"), []),
        (make_record("2025-03", record_id=4, loaded="2025-06-01"), []),
    ]
    for record, expected in steps:
        assert collect_rows(deliver(job, record), "uf") == expected


def test_late_record_from_earlier_month_replaces_existing_row(
    spark, small_geography, landing, deliver, tmp_path
):
    stream = streams.read_record_stream(spark, landing, max_bytes_per_batch=1)
    job = streams.maintain_final_table(
        stream, small_geography.crosswalk, f"{tmp_path}/job"
    )
    deliver(job, make_record("2025-05", record_id=1))
    final_df = deliver(job, make_record("2025-02", record_id=2, uf=None))
    assert collect_rows(final_df, "uf", "nome_municipio", "mes_competencia") == [
        (None, None, "2025-02")
    ]


@pytest.mark.parametrize("stop_after_write", [1, 2])
def test_counts_are_exact_after_mid_batch_failure(
    spark, landing, deliver, tmp_path, monkeypatch, stop_after_write
):
    job = streams.count_by_state(
        streams.read_record_stream(spark, landing), f"{tmp_path}/job"
    )
    deliver(job, make_record(), make_record(None, uf=None))
    inject_failure_after_merge(monkeypatch, stop_after_write)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        deliver(
            job, make_record(), make_record(cnpj_basico="2"), make_record(None, uf=None)
        )
    job.catch_up()
    assert_same_rows(job.read(), [("2025-01", "SP", 3, 2), (None, None, 2, 1)])


def test_batch_reads_counted_companies_only_for_its_months(
    spark, landing, deliver, tmp_path
):
    job = streams.count_by_state(
        streams.read_record_stream(spark, landing), f"{tmp_path}/job"
    )
    deliver(
        job,
        make_record("2025-01"),
        make_record("2025-02"),
        make_record("2025-03"),
        make_record(None),
    )
    # Corrupt the February and null-month partitions so that any attempt to read them fails.
    files = (tmp_path / "job" / "counted_companies").rglob("part-*")
    assert (
        len(
            [
                path.write_bytes(b"corrupted")
                for path in files
                if not path.parent.name.endswith(("01", "03"))
            ]
        )
        == 2
    )
    counts = deliver(
        job, make_record("2025-01"), make_record("2025-03", cnpj_basico="2")
    ).drop("uf")
    assert_same_rows(
        counts, [("2025-01", 2, 1), ("2025-02", 1, 1), ("2025-03", 2, 2), (None, 1, 1)]
    )


def test_archives_are_ingested_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    valid_zip = make_archive(
        make_member([fields(), fields(situacao_cadastral="08")]), b"narrow\n"
    )
    landing = write_tree(
        tmp_path / "landing",
        {"2025-01/a.zip": valid_zip, "empty.zip": b"", "b.zip.tmp": valid_zip},
    )
    inject_failure_after_merge(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        ArchiveIngest(spark, landing, f"{tmp_path}/job").catch_up()

    write_tree(tmp_path / "landing", {"b.zip": valid_zip})
    restarted_job = ArchiveIngest(spark, landing, f"{tmp_path}/job")
    for _ in range(2):
        restarted_job.catch_up()
        silver = restarted_job.silver.read().select("file_path", "mes_competencia")
        assert_same_rows(silver, [("2025-01/a.zip", "2025-01"), ("b.zip", None)])
    expected_skipped = [
        ("2025-01/a.zip", "narrow"),
        ("b.zip", "narrow"),
        ("empty.zip", "damaged"),
    ]
    assert_same_rows(
        restarted_job.skipped.read().select("file_path", "status"), expected_skipped
    )


def test_archive_stream_matches_batch_result(spark, data):
    provenance = [row[:3] for row in data.archives[0]]
    expected = [
        (*provenance[row_id], *values)
        for row_id, *values in data.unpacked().expected("bronze_to_silver")
    ]
    assert_same_rows(stream_archive_ingest(spark, data.folder), expected)
