"""Small edge-case tables with nulls, blanks, ties, duplicates, name collisions and malformed files.

All data is synthetic, including contact details and corrupted files. Values are sampled from short lists
to force key collisions, and the data is skewed so that one company has a third of the records.
"""

from __future__ import annotations

import codecs
import csv
import random
import zipfile
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from firmatlas.queries.warehouse import TABLE_SCHEMAS
from firmatlas.rules import LOGISTICS_CODES
from firmatlas.schemas import EXTRACT_COLUMNS
from tests.support.dumps import (
    make_archive,
    make_archive_with_bad_checksum,
    fields,
    make_member,
)

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
TILDE = "\N{COMBINING TILDE}"

MUNICIPALITIES = [
    ("1", "SAO BENTO"),
    ("0001", "SAO BENTO"),
    (" 2\t", f" São Bento{NBSP}"),
    ("0003", "PARATI"),
    ("0004", "BELEM"),
    ("0005", "ZULMIRA"),
    ("0005", "AURORA"),
    ("0005", None),
    ("0006", None),
    ("0007", "PINGO D'AGUA"),
    ("0008", 'VILA "NOVA"; SUL\\'),
    ("0009", "MONTEALTO"),
    ("0010", "ITU DO SUL"),
    ("0011", "RIO"),
    ("0012", "CURTA"),
    ("0013", "ZERO"),
    ("0014", "TWO\nLINES"),
    ("12345", "AURORA"),
    ("9707", "EXTERIOR"),
    (None, "SEM CODIGO"),
    ("  ", " "),
    (None, None),
]
OFFICIAL_AREAS = [
    ("3500001", "São Bento", "SP", 10.0),
    ("3100002", f"Sa{TILDE}o Bento", "mg", 20.0),
    ("3300003", "Paraty", "RJ", 0.0),
    ("3500005", "Belém", "SP", None),
    ("3500004", f"Be{ACUTE}lem", "SP", 10.0),
    ("3500006", "Aurora", "SP", float("inf")),
    ("3300007", "Aurora", "RJ", float("nan")),
    ("3100008", "Pingo-d'Água", "MG", 66.5),
    ("3500009", "Monte Alto", "SP", -1.0),
    ("3500010", " Itu ", "SP", 640.0),
    ("3300011", 'Rio "Claro", Alto', "RJ", 1e-3),
    ("3500012", "Delírio", "SP", 5.0),
    ("350001", "Curta", "SP", 7.0),
    ("0000013", "Zero", "SP", 8.0),
    ("3500014", "Exterior", "SP", 9.0),
]
EXCEPTIONS = [
    ("3", "rj", "3300003", "rj", "Paraty"),
    ("0003", "SP", "3500010", "SP", "Itu"),
    ("0005", "RJ", "3300007", "RJ", "Aurora"),
    ("0002", "MG", "9999999", None, None),
    ("0004", "SP", "35000.0", "MG", "Belém"),
    ("0013", "SP", "3500001", "SP", "São Bento"),
    ("8888", "SP", "3500001", "SP", "São Bento"),
    ("9707", "EX", None, "EX", "Exterior"),
    (" ", "SP", None, None, None),
]

PATHS = [
    *(
        f"raw/ano=2025/mes={month}/a.zip"
        for month in ("1", "01", "2", "03", "3", "04", "07")
    ),
    *(
        "dumps/2024-12/a.zip",
        "inbox/a_2025-08.zip",
        "2025-02/ano=2025/mes=6/a.zip",
        "12025-011/2025-01.zip",
    ),
    *("inbox/undated.zip", "ano=2025/mes=13/2025-01.zip", "2025-00/2025-01.zip"),
]
STATES = ["SP", "SP", "SP", "sp", "MG", "RJ", "EX", "XX"]
MUNICIPALITY_CODES = [
    "1",
    "0001",
    "2",
    "3",
    "4",
    "5",
    "6",
    "7",
    "8",
    "9",
    "10",
    "11",
    "12",
    "13",
    "12345",
    "9707",
    "8888",
]
PRIMARY_ACTIVITIES = [
    *LOGISTICS_CODES,
    "4781400",
    "5211717",
    "111301",
    "4781400,5211701",
]
SECONDARY_ACTIVITIES = [
    None,
    "",
    "5250801",
    "4781400, 5320201",
    "15211701,4732600",
    "4930201,4930201,",
    "53 10501",
    ",,",
]


def _make_dirty_value(rng: random.Random, value: str | None) -> str | None:
    if value is None or rng.random() < 0.8:
        return value
    variants = [
        f' "{value}" ',
        f"\t{value}{NBSP}",
        f'"{value}',
        f"{value}\n",
        f"\N{IDEOGRAPHIC SPACE}{value}",
    ]
    return rng.choice([*variants, None, "", ' "" '])


def _generate_establishment_fields(rng: random.Random) -> dict:
    values = {
        "cnpj_basico": (
            "00000005"
            if rng.random() < 1 / 3
            else rng.choice(["77", *(f"{n:08d}" for n in range(40))])
        ),
        "cnpj_ordem": rng.choice(["0001", "0001", "0002", "0003", "3"]),
        "cnpj_dv": rng.choice(["91", "91", "9"]),
        "matriz_filial": rng.choice("122"),
        "nome_fantasia": rng.choice([None, "AÇÃO CARGAS", "PADARIA; CAFÉ"]),
        "situacao_cadastral": rng.choice(["02", "02", "02", "02", "2", "08"]),
        "data_inicio": rng.choice(
            [
                "20200229",
                "20210229",
                "18991231",
                "19000101",
                "20251231",
                "20260101",
                "2020011",
            ]
        ),
        "cnae_principal": rng.choice(PRIMARY_ACTIVITIES),
        "cnae_secundario": rng.choice(SECONDARY_ACTIVITIES),
        "complemento": rng.choice([None, 'SALA "1";\r\nFUNDOS\\']),
        "bairro": rng.choice([None, "CENTRO"]),
        "cep": rng.choice([None, "01001000", "20040002", "1"]),
        "uf": rng.choice(STATES),
        "cod_mun_rfb": rng.choice(MUNICIPALITY_CODES),
        "ddd_1": rng.choice([None, "1", "11"]),
        "telefone_1": rng.choice(["11", "1"]) if rng.random() < 0.01 else None,
        "email": (
            f"{rng.choice('aAbBcdef')}@firm.example" if rng.random() < 0.02 else None
        ),
    }
    return {name: _make_dirty_value(rng, value) for name, value in values.items()}


def _generate_establishments(rng: random.Random) -> list[dict]:
    month_starts = [
        datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2, 4, 9)
    ]
    timestamps = [
        start + timedelta(seconds=offset)
        for start in month_starts
        for offset in (-1, 0)
    ]
    return [
        {
            "record_id": n,
            "source_path": rng.choice(PATHS),
            "loaded_at": rng.choice(timestamps),
        }
        | _generate_establishment_fields(rng)
        for n in rng.sample(range(-500, 5000), 1200)
    ]


def _generate_raw_files(rng: random.Random) -> dict[str, bytes]:
    def make_rows(count: int = 12) -> list[list[str]]:
        return [fields(**_generate_establishment_fields(rng)) for _ in range(count)]

    ragged_rows = [
        *make_rows(2),
        fields()[:21],
        [],
        [*fields(), "surplus"],
        [""],
        *make_rows(2),
    ]
    narrow_first = [fields()[:29], fields()]
    wide_first = [[*fields(), "x"], *make_rows()]
    valid_archive = make_archive(make_member(make_rows()))
    return {
        path: make_archive(
            make_member(make_rows()), make_member(make_rows(), "utf-8-sig")
        )
        for path in PATHS
    } | {
        "2025-01/ragged.zip": make_archive(
            b"\r\n"
            + make_member(ragged_rows, quoting=csv.QUOTE_MINIMAL, lineterminator="\r\n")
        ),
        "2025-01/widths.zip": make_archive(
            make_member(narrow_first), b"", make_member(wide_first), b"x"
        ),
        "2025-01/_hidden #1 100%.zip": make_archive(
            make_member(make_rows(), "utf-8")[:-1], method=zipfile.ZIP_BZIP2
        ),
        "2025-01/.hidden/[só].zip": make_archive(
            codecs.BOM_UTF8, b"\n\r\n", make_member(make_rows())
        ),
        "2025-01/sound.zip": valid_archive,
        "2025-01/again/sound.zip": valid_archive,
        "2025-01/sound.ZIP": valid_archive,
        "2025-01/sound.zip.tmp": valid_archive,
        "2025-01/cut.zip": valid_archive[:-30],
        "2025-01/checksum.zip": make_archive_with_bad_checksum(
            make_member(make_rows())
        ),
        "2025-01/empty.zip": b"",
        "2025-02/text.zip": b"not an archive",
        "2025-02/memberless.zip": make_archive(),
    }


def _generate_prior_export(rng: random.Random) -> list[list]:
    column_choices = [
        ["00000005", "00.000.007", "7", *(f"{n:08d}" for n in range(30, 50))],
        PRIMARY_ACTIVITIES,
        SECONDARY_ACTIVITIES,
        STATES,
        ["SAO BENTO", "São Bento", f"{NBSP}BELEM", "\t"],
        ["3500001", "3500001.0", "350000", "0000013"],
        [
            "2024-01",
            "1",
            "01",
            "3",
            "2024-03",
            "2024-20",
            "03/2024",
            "2023-12",
            "0",
            "13",
        ],
    ]

    def sample_value(options: list) -> str | None:
        value = rng.choice(options)
        return (
            value
            if rng.random() < 0.7
            else rng.choice([None, None, "", "  ", f" {value} ", f"{value}\n"])
        )

    rows = [[sample_value(options) for options in column_choices] for _ in range(300)]
    return rows + rows[:20]


def _generate_audit_files(rng: random.Random) -> dict[str, bytes]:
    column_choices = [
        ["00000001"],
        [*PRIMARY_ACTIVITIES, " 5211701 "],
        SECONDARY_ACTIVITIES,
        ["0001", "0002", "3", "4", "5", "6", " "],
        ["SÃO BENTO", "", " ", 'A;B,"C"\nD'],
        ["3500001", " 3500001 ", "3500001.0", "N/D", ""],
        ["1.5", "-2", "+3", "12,5", "NaN", "1e3", "4.", ".5", ""],
    ]

    def make_csv_rows(count: int) -> list[list]:
        return [
            list(EXTRACT_COLUMNS),
            *(
                [rng.choice(options) for options in column_choices]
                for _ in range(count)
            ),
        ]

    return {
        "usual.csv": make_member(
            make_csv_rows(500), "utf-8-sig", quoting=csv.QUOTE_MINIMAL
        ),
        "commas/short.csv": make_member(
            make_csv_rows(499), "utf-8", delimiter=",", lineterminator="\r\n"
        ),
        "reordered.csv": make_member(
            [row[:3:-1] + row[4:] for row in make_csv_rows(9)], "utf-8"
        ),
        "ragged.csv": make_member(
            [*make_csv_rows(2), [], ["1", "2"], [*"abcdefgh"]], "utf-8"
        ),
        "one_column.csv": b"AREA_KM2\n1,5\n2;5\n\n3",
        "lower_case.csv": b"cod_ibge_7;AREA_KM2,x\nbad;bad\n",
        "header_only.csv": make_member(make_csv_rows(0), "utf-8-sig"),
        "_mark_only.csv": codecs.BOM_UTF8,
        "empty.csv": b"",
    }


def _generate_decisions(rng: random.Random) -> list[tuple]:
    registry_codes = [code for code, _ in MUNICIPALITIES] + ["7", " 10", "8888"]
    official_codes = [row[0] for row in OFFICIAL_AREAS] + [None, "3500010.0"]
    return [
        (
            decision_id,
            rng.choice([1, 3]),
            rng.choice(registry_codes),
            rng.choice(official_codes),
            rng.choice([True, True, False, None]),
        )
        for decision_id in range(120)
    ]


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        parquet.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "establishments": _generate_establishments(rng),
        "raw_files": list(_generate_raw_files(rng).items()),
        "prior_export": _generate_prior_export(rng),
        "audit_files": list(_generate_audit_files(rng).items()),
        "geo_decisions": _generate_decisions(rng),
        "bulk_files": [
            (
                "2025-05/a.zip",
                make_archive(make_member([fields(), fields(cnpj_basico="2")] * 50)),
            )
        ],
        "municipalities": MUNICIPALITIES,
        "official_areas": OFFICIAL_AREAS,
        "geo_exceptions": EXCEPTIONS,
    }
