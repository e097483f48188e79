"""Test ZIP dump ingestion against an in-memory reference reader."""

import random
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from firmatlas.plans.ingest import load_records, report_archives
from firmatlas.queries import archives as queries
from firmatlas.schemas import FILE_TABLE_SCHEMA, REGISTRY_FIELDS
from firmatlas.sources import files, zip_members
from firmatlas.sources.archives import (
    REGISTRY_DUMP,
    ArchiveScan,
    resolve_dated_tree,
    discover_archives,
)
from firmatlas.workspace import MAX_BROADCAST_SETTING, get_target_parallelism
from tests.support import brute_force
from tests.support.dumps import make_archive, fields, make_member, write_tree
from tests.support.rows import assert_same_rows, collect_rows, table

SMALL_BLOCK_FORMAT = replace(REGISTRY_DUMP, block_bytes=4096, split_above_bytes=0)


def parse_month(path):
    match = re.search(r"ano=(\d{4})/mes=(\d\d?)/", path) or re.search(
        r"(?<!\d)(\d{4})-(\d\d)(?!\d)", path
    )
    return (
        f"{match[1]}-{int(match[2]):02d}"
        if match and 1 <= int(match[2]) <= 12
        else None
    )


def test_discovery(spark, data):
    expected = [
        (path, len(content), parse_month(path))
        for path, content in data.files("raw_files")
        if path.endswith(".zip")
    ]
    assert_same_rows(queries.archive_discovery(spark, data.folder), expected)


def test_records(spark, data):
    assert_same_rows(queries.archive_records(spark, data.folder), data.archives[0])


def test_report(spark, data):
    assert_same_rows(
        queries.archive_ingest_report(spark, data.folder), data.archives[1]
    )


def test_load_assigns_record_ids_in_dump_order(spark, data):
    loaded_rows = sorted(
        collect_rows(queries.archive_load(spark, data.folder)), key=lambda row: row[0]
    )
    assert len({row[0] for row in loaded_rows}) == len(loaded_rows)
    assert [row[1:] for row in loaded_rows] == [
        (row[0], *row[3:]) for row in data.archives[0]
    ]


def test_type_drift(spark, data):
    expected = []
    for position, name in enumerate(REGISTRY_FIELDS):
        values_by_member = defaultdict(list)
        for row in data.archives[0]:
            values_by_member[row[:2]] += filter(None, [row[3 + position]])
        non_empty = [values for values in values_by_member.values() if values]
        numeric = [
            values
            for values in non_empty
            if all(re.fullmatch("[0-9]+", value) for value in values)
        ]
        leading_zero_count = sum(
            value.startswith("0") and len(value) > 1
            for values in numeric
            for value in values
        )
        member_counts = (
            len(values_by_member) - len(non_empty),
            len(numeric),
            len(non_empty) - len(numeric),
        )
        expected.append(
            (
                position,
                name,
                *member_counts,
                0 < len(numeric) < len(non_empty),
                leading_zero_count,
            )
        )
    assert_same_rows(queries.archive_type_drift(spark, data.folder), expected)


def test_discovery_by_period_ignores_month_in_root_path(spark, tmp_path):
    paths = [
        "ano=2025/mes=1/a.zip",
        "a/b/c/d_2025-01.zip",
        "2025-02/a.zip",
        "2024-01/a.zip",
        "undated.zip",
    ]
    root = write_tree(
        tmp_path / "ano=2025" / "mes=1" / "área 51", dict.fromkeys(paths, b"")
    )
    for period, expected in {
        (): paths,
        (2025,): paths[:3],
        (2025, 1): paths[:2],
    }.items():
        assert {
            row.file_path
            for row in discover_archives(spark, root + "/", *period).collect()
        } == set(expected)


@pytest.mark.parametrize("regions", [1, 20])
def test_discovery_prunes_partitions_for_other_months(
    spark, tmp_path, monkeypatch, regions
):
    matching_paths = [
        "ano=2025/mes=1/a.zip",
        "ano=2025/mes=01/x/2024-05.zip",
        "ano=2024/late_2025-01.zip",
        "2025-01/a.zip",
    ]
    pruned_paths = ["ano=2025/mes=10/2025-01.zip", "ano=2024/mes=1/a.zip"]
    paths = [
        f"{region}/{path}"
        for path in matching_paths + pruned_paths
        for region in range(regions)
    ]
    original_entries = files.FileAccess.entries

    def fail_on_unpruned_listing(access, root, folder, recursive):
        if recursive or folder.endswith(("mes=10", "ano=2024/mes=1")):
            raise PermissionError(folder)
        return original_entries(access, root, folder, recursive)

    monkeypatch.setattr(files.FileAccess, "entries", fail_on_unpruned_listing)
    archives_df = discover_archives(
        spark, write_tree(tmp_path, dict.fromkeys(paths, b"")), 2025, 1
    )
    assert_same_rows(
        archives_df.select("file_path"),
        [(path,) for path in paths[: len(matching_paths) * regions]],
    )


@pytest.mark.parametrize(
    ("path", "tree"),
    [
        ("s3a://lake/raw/ano=2025/mes=1/", ("s3a://lake/raw/", "ano=2025/mes=1")),
        ("/2024-05/raw/ano=2025", ("/2024-05/raw/", "ano=2025")),
        ("2025-01", (".", "2025-01")),
        ("/2024-05/raw/2025", "/2024-05/raw/2025"),
    ],
)
def test_resolve_dated_tree_splits_off_only_trailing_date_partitions(path, tree):
    assert resolve_dated_tree(path) == tree


def test_listing_a_wide_tree_finds_each_file_once(spark, tmp_path):
    paths = [f"{'d/' * (n % 4)}{n % 23}/{n}.txt" for n in range(200)] + ["top.txt"]
    files_df = files.list_files(spark, write_tree(tmp_path, dict.fromkeys(paths, b"x")))
    assert_same_rows(
        files_df.select("file_path", "size_bytes"), [(path, 1) for path in paths]
    )


def test_discovery_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        discover_archives(spark, f"{tmp_path}/mistyped")


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="below the root"):
        files.restore_files(
            table(spark, FILE_TABLE_SCHEMA, [("../outside", b"x")]), f"{tmp_path}/root"
        )
    assert not (tmp_path / "outside").exists()


def test_oversized_member_is_split_across_tasks_with_same_result(spark, tmp_path):
    rows = [
        fields(cnpj_basico=str(n), complemento='Ã;\n"' * (n % 3))[: 30 - (n % 50 == 7)]
        for n in range(3000)
    ]
    large_archive = make_archive(make_member(rows, "utf-8-sig"), make_member(rows[:5]))
    # The same rows, with a bit flipped near the end of the large member.
    corrupt_archive = make_archive(
        make_member(rows), method=zipfile.ZIP_STORED
    ).replace(b'"2999"', b'"2998"')
    archives = {
        "large.zip": large_archive,
        "latin.zip": make_archive(make_member(rows)),
        "flipped.zip": corrupt_archive,
    }
    scan = ArchiveScan(
        discover_archives(spark, write_tree(tmp_path, archives)), SMALL_BLOCK_FORMAT
    )

    expected_records, expected_report = brute_force.read_archives(archives.items())
    assert_same_rows(scan.records(), expected_records)
    assert_same_rows(scan.report(), expected_report)
    rows_per_partition = Counter(
        collect_rows(scan.records(["uf"]).select(F.spark_partition_id()))
    )
    assert max(rows_per_partition.values()) <= len(expected_records) * 3 / 8


def test_split_member_with_unbalanced_quote_parses_correctly(spark, tmp_path):
    rows = [fields(cnpj_basico=str(n), complemento="two\nlines") for n in range(300)]
    root = write_tree(
        tmp_path,
        {"a.zip": make_archive(b'5" pipe' + b";" * 29 + b"\n" + make_member(rows))},
    )
    records_df = ArchiveScan(
        discover_archives(spark, root), SMALL_BLOCK_FORMAT
    ).identified_records()
    expected = [(1, '5" pipe', None)] + [
        (n + 2, str(n), "two\nlines") for n in range(300)
    ]
    assert_same_rows(
        records_df.select("record_id", "cnpj_basico", "complemento"), expected
    )


def test_highly_compressed_archives_get_unique_record_ids_without_join(
    spark, tmp_path, set_conf, capsys
):
    set_conf(MAX_BROADCAST_SETTING, 0)
    dump_format = zip_members.DumpFormat(layout=("code", "name"))
    compressed_archive = make_archive(b"1;a\n" * 400_001, method=zipfile.ZIP_BZIP2)
    root = write_tree(
        tmp_path, {"a.zip": compressed_archive, "b.zip": compressed_archive}
    )
    records_df = ArchiveScan(
        discover_archives(spark, root), dump_format
    ).identified_records()
    id_ranges_df = records_df.groupBy("file_path").agg(
        F.min("record_id"), F.max("record_id"), F.count_distinct("record_id")
    )
    assert_same_rows(
        id_ranges_df,
        [("a.zip", 1, 400_001, 400_001), ("b.zip", 400_002, 800_002, 400_001)],
    )
    records_df.explain()
    assert not re.search(
        "Exchange|Join", capsys.readouterr().out.partition("MapInArrow")[0]
    )


def test_large_members_are_assigned_to_separate_partitions(spark):
    parallelism = get_target_parallelism(spark)
    sizes_df = table(
        spark, "size_bytes bigint", [(10**6,), (1,), (1,)] * parallelism
    ).coalesce(1)
    partitioned_df = files.partition_by_size(sizes_df).rows.select(
        "size_bytes", F.spark_partition_id()
    )
    assert (
        len(
            {
                partition_id
                for size, partition_id in collect_rows(partitioned_df)
                if size > 1
            }
        )
        == parallelism
    )


def test_layout_delimiter_and_encodings_are_configurable(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {"a.zip": make_archive("1|São\n".encode(), "2|São\n".encode("latin-1"))},
    )
    dump_format = zip_members.DumpFormat(
        layout=("code", "name"), delimiter="|", encodings=("UTF-8",)
    )
    scan = ArchiveScan(discover_archives(spark, root), dump_format)
    assert collect_rows(scan.records(["name"])) == [("a.zip", 1, 1, "São")]
    assert collect_rows(scan.skipped(), "member_no", "status") == [(2, "undecodable")]
    with pytest.raises(ValueError, match="uf"):
        scan.records(["uf"])


def inspect_locally(root, file_path, size_bytes):
    batch = pa.RecordBatch.from_pylist(
        [{"root": root, "file_path": file_path, "size_bytes": size_bytes}]
    )
    return list(
        files.iter_rows(
            zip_members.inspect_members(
                zip_members.read_directories(iter([batch])), REGISTRY_DUMP
            )
        )
    )


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_STORED]
)
def test_scan_tolerates_corrupt_and_truncated_archives(tmp_path, method):
    valid_archive = make_archive(
        make_member([fields()] * 3), make_member([fields()]), method=method
    )
    rng = random.Random(1)
    statuses = set()
    for offset in range(len(valid_archive)):
        corrupt_archive = (
            valid_archive[:offset]
            + bytes([valid_archive[offset] ^ rng.randrange(1, 256)])
            + valid_archive[offset + 1 :]
        )
        for content in (corrupt_archive, valid_archive[:offset]):
            root = write_tree(tmp_path, {"a.zip": content})
            statuses.update(
                row["status"] for row in inspect_locally(root, "a.zip", len(content))
            )
    assert {"loaded", "damaged"} <= statuses


def test_storage_error_is_not_treated_as_corruption(tmp_path, monkeypatch):
    class UnreachableFile:
        def size(self):
            return 1000

        def read_at(self, size, position):
            raise OSError("connection reset")

        def close(self):
            pass

    monkeypatch.setattr(
        files.FileAccess, "open", lambda *_: files.StoredFile(UnreachableFile())
    )
    with pytest.raises(files.StorageError):
        inspect_locally(str(tmp_path), "a.zip", 1000)


def test_skipped_members_are_written_with_their_reason(spark, tmp_path):
    root = write_tree(
        tmp_path / "raw",
        {"a.zip": make_archive(make_member([fields()]), b"1;2\n"), "b.zip": b""},
    )
    report_archives(spark, root, f"{tmp_path}/out")
    skipped_df = spark.read.parquet(f"{tmp_path}/out/skipped").select(
        "file_path", "member_no", "status"
    )
    assert_same_rows(skipped_df, [("a.zip", 2, "narrow"), ("b.zip", 0, "damaged")])


def test_incremental_load_appends_only_new_archives(spark, tmp_path):
    root = write_tree(
        tmp_path / "raw", {"b.zip": make_archive(make_member([fields()] * 2))}
    )
    load_records(spark, root, f"{tmp_path}/bronze")
    write_tree(tmp_path / "raw", {"a.zip": make_archive(make_member([fields()]))})
    loaded_rows = sorted(
        collect_rows(
            load_records(spark, root, f"{tmp_path}/bronze"), "record_id", "source_path"
        )
    )
    assert loaded_rows == [(1, "b.zip"), (2, "b.zip"), (3, "a.zip")]


def test_load_rejects_target_table_with_incompatible_layout(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/bronze")
    with pytest.raises(FileExistsError):
        load_records(spark, write_tree(tmp_path / "raw", {}), f"{tmp_path}/bronze")
