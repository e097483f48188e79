"""Tests that compare the CSV extract audit with a plain Python reference implementation."""

import re
from collections import Counter

from pyspark.sql import functions as F

from firmatlas.plans.investigation import audit_extracts
from firmatlas.queries import exports
from firmatlas.rules import LOGISTICS_CODES
from firmatlas.schemas import REQUIRED_EXTRACT_COLUMNS
from firmatlas.sources.extracts import scan_extracts
from firmatlas.sources.files import list_files
from tests.support.brute_force import read_extract
from tests.support.dumps import write_tree
from tests.support.rows import assert_same_rows

VALIDATION_PATTERNS = {"COD_IBGE_7": "[0-9]{7}", "AREA_KM2": r"[-+]?[0-9]+(\.[0-9]+)?"}


def read_audit_extracts(data):
    return {path: read_extract(content) for path, content in data.files("audit_files")}


def missing(extract):
    return [name for name in REQUIRED_EXTRACT_COLUMNS if name not in extract.header]


def find_invalid_values(extract):
    return [
        (row_no, name, row[name])
        for row_no, row in enumerate(extract.rows, start=1)
        for name, pattern in VALIDATION_PATTERNS.items()
        if row[name] and not re.fullmatch(pattern, row[name])
    ]


def is_gap(row):
    return not (row["COD_IBGE_7"] and row["AREA_KM2"])


def is_unlisted(row):
    return {
        row["CNAE_PRINCIPAL"],
        *row["CNAE_SECUNDARIO"].replace(" ", "").split(","),
    }.isdisjoint(LOGISTICS_CODES)


def test_file_format(spark, data):
    expected = [
        (
            path,
            file.has_bom,
            file.delimiter,
            len(file.header),
            len(file.rows),
            ",".join(missing(file)),
        )
        for path, file in read_audit_extracts(data).items()
    ]
    assert_same_rows(exports.audit_file_format(spark, data.folder), expected)


def test_invalid_values(spark, data):
    expected = [
        (path, *value)
        for path, file in read_audit_extracts(data).items()
        for value in find_invalid_values(file)
    ]
    assert_same_rows(exports.audit_invalid_values(spark, data.folder), expected)


def test_export_audit_reports_all_checks(spark, data):
    expected = []
    for path, file in read_audit_extracts(data).items():
        violations = {
            "columns": len(missing(file)),
            "activity": sum(map(is_unlisted, file.rows)),
            "municipality": sum(not row["NOME_MUN_RFB_OFICIAL"] for row in file.rows),
            "official": sum(map(is_gap, file.rows)),
            "structure": (not file.has_bom) + (file.delimiter != ";"),
            "types": len(find_invalid_values(file)),
        }
        expected += [
            (path, check, count, count == 0) for check, count in violations.items()
        ]
        expected.append((path, "volume", len(file.rows), len(file.rows) >= 500))
    assert_same_rows(exports.export_audit(spark, data.folder), expected)


def test_byte_range_scan_matches_whole_file_scan(spark, odd, tmp_path):
    content = dict(odd.files("audit_files"))["commas/short.csv"]
    files = list_files(
        spark,
        write_tree(
            tmp_path,
            {**dict(odd.files("audit_files")), "headless.csv": b"\n" + content},
        ),
    )
    range_scan_df = scan_extracts(files, range_bytes=1000)
    whole_file_df = scan_extracts(files)
    assert_same_rows(
        *(
            df.withColumn("header", F.col("header").cast("string"))
            for df in (range_scan_df, whole_file_df)
        )
    )
    assert (
        range_scan_df.filter("file_path = 'usual.csv'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_large_field_and_unescaped_quote_preserve_row_count(spark, tmp_path):
    header = b"CNPJ_BASICO,AREA_KM2\n"
    lines = (b"x" * 999 + b"\n") * 20_000
    files = {"huge.csv": header + b'1,"' + lines + b'"\n2,3\n'}
    files["stray.csv"] = header + b'5" pipe,1\n' + b'2,"a\nb"\n' * 999
    df = scan_extracts(
        list_files(spark, write_tree(tmp_path, files)), range_bytes=100
    ).filter("row_no > 0")
    assert_same_rows(
        df.groupBy("file_path").count(), [("huge.csv", 2), ("stray.csv", 1000)]
    )


def test_supporting_reports(spark, odd, tmp_path):
    reports = audit_extracts(
        spark,
        write_tree(tmp_path / "in", dict(odd.files("audit_files"))),
        f"{tmp_path}/out",
    )
    fill_rates, gap_codes, head_tail_rows = [], [], []
    for path, (*_, rows) in read_audit_extracts(odd).items():
        non_empty_counts = [
            sum(bool(row[name]) for row in rows)
            for name in ("NOME_MUN_RFB_OFICIAL", *VALIDATION_PATTERNS)
        ]
        fill_rates.append(
            (
                path,
                len(rows),
                *(
                    100 * count / len(rows) if rows else None
                    for count in non_empty_counts
                ),
            )
        )
        counts = Counter(row["COD_MUN_RFB"] for row in rows if is_gap(row))
        top_codes = sorted(counts, key=lambda code: (-counts[code], code == "", code))[
            :5
        ]
        gap_codes += [
            (path, code or None, counts[code], position)
            for position, code in enumerate(top_codes, start=1)
        ]
        row_numbers = range(1, len(rows) + 1)
        head_tail_rows += [("head", path, row_no) for row_no in row_numbers[:5]] + [
            ("tail", path, row_no) for row_no in row_numbers[-5:]
        ]

    assert_same_rows(reports["fill_rates"], fill_rates)
    assert_same_rows(reports["gap_codes"], gap_codes)
    assert_same_rows(
        reports["first_and_last_rows"].select("side", "file_path", "row_no"),
        head_tail_rows,
    )
