"""DuckDB views over the Parquet tables in a data directory."""

from __future__ import annotations

from functools import cached_property

import duckdb
import pyarrow as pa

from firmatlas.queries.statements import build_statement
from firmatlas.queries.warehouse import TABLE_SCHEMAS
from firmatlas.schemas import REGISTRY_FIELDS
from tests.support import brute_force


class Dataset:
    def __init__(self, folder: str, dumps: str = "raw_files") -> None:
        self.folder, self.dumps = folder, dumps
        self.duck = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self.duck.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )

    def fetch(self, sql: str) -> list[tuple]:
        return self.duck.execute(sql).fetchall()

    def expected(
        self, query_name: str, columns: str = "*", where: str = "true"
    ) -> list[tuple]:
        """Run the library's SQL for the named query in DuckDB and return the rows."""
        return self.fetch(
            f"SELECT {columns} FROM ({build_statement(query_name)}) WHERE {where}"
        )

    def files(self, table: str) -> list[tuple[str, bytes]]:
        return self.fetch(f"SELECT file_path, content FROM {table}")

    @cached_property
    def archives(self) -> tuple[list[tuple], list[tuple]]:
        """The parsed records and per-member ingestion report for the raw archives."""
        return brute_force.read_archives(self.files(self.dumps))

    def unpacked(self, month_pattern: str | None = None) -> Dataset:
        """Return a new dataset with ``establishments`` replaced by the archive records, in dump order."""
        records, _ = self.archives
        column_indices = dict(
            zip(("source_path", *REGISTRY_FIELDS), (0, *range(3, 33)))
        )
        string_columns = {
            name: pa.array([row[i] for row in records], pa.string())
            for name, i in column_indices.items()
        }
        ids = pa.array(range(len(records)), pa.int64())
        dataset = Dataset(self.folder)
        dataset.duck.register(
            "unpacked",
            pa.table(
                {"record_id": ids, "loaded_at": pa.nulls(len(ids)), **string_columns}
            ),
        )
        dataset.duck.execute("CREATE OR REPLACE VIEW establishments AS FROM unpacked")
        if month_pattern:
            matching_ids_sql = f"SELECT record_id FROM ({build_statement('clean_records')}) WHERE mes_competencia LIKE '{month_pattern}'"
            dataset.duck.execute(
                f"CREATE TABLE chosen AS FROM unpacked WHERE record_id IN ({matching_ids_sql})"
            )
            dataset.duck.execute("CREATE OR REPLACE VIEW establishments AS FROM chosen")
        return dataset
