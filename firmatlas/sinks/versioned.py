"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmatlas import storage
from firmatlas.sources.tables import empty_table, read_parquet

WHOLE, ADDED = "whole", "added"
MAX_STEPS = 32
STEPS_PER_MERGE = 8
SUPERSEDED_IN_PLACE = 32
VERSION_FOLDER_PATTERN = re.compile(
    rf"(?P<version>[0-9]{{10}})_(?P<kind>{WHOLE}|{ADDED}|since_(?P<since>[0-9]+))"
)


@dataclass(frozen=True)
class VersionedTable:
    """A table with one folder per commit: a full snapshot, a delta, or the compacted deltas since some version.

    A commit becomes visible once its folder has a ``_SUCCESS`` marker. An interrupted job therefore leaves
    the previous version readable, and replaying a streaming batch is idempotent. Compaction keeps the number
    of active commits small as history grows, and old superseded commits are moved to ``_previous``.

    ``combine`` reduces the rows to one per key. Its result must not depend on how the rows are split
    across commits. Without it, new rows are simply appended. Filters on the ``partition_by`` columns
    prune partitions within each commit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()

    def _all_steps(self) -> Iterator[re.Match]:
        return filter(
            None,
            map(
                VERSION_FOLDER_PATTERN.fullmatch,
                reversed(storage.list_children(self.spark, self.path)),
            ),
        )

    def _current_steps(self) -> Iterator[re.Match]:
        """Yield the completed commits that make up the current table, newest first."""
        min_covered_version = float("inf")
        for commit in self._all_steps():
            if int(commit["version"]) < min_covered_version and storage.exists(
                self.spark, f"{self.path}/{commit[0]}/_SUCCESS"
            ):
                yield commit
                min_covered_version = (
                    0
                    if commit["kind"] == WHOLE
                    else int(commit["since"] or commit["version"])
                )

    def _rows_in(self, folder: str) -> DataFrame:
        return read_parquet(self.spark, folder, self.schema).select(*self.schema.names)

    def _rows_of(self, commits: list[re.Match]) -> DataFrame:
        commit_dfs = [self._rows_in(f"{self.path}/{commit[0]}") for commit in commits]
        return (
            reduce(DataFrame.union, commit_dfs)
            if commit_dfs
            else empty_table(self.spark, self.schema)
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}_{kind}"

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        writer = rows.select(*self.schema.names).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.partitionBy(*self.partition_by) if self.partition_by else writer
        storage.replace_folder(self.spark, self._folder(version, kind), writer.parquet)
        if kind != ADDED:
            self._retire_old_steps()

    def _retire_old_steps(self) -> None:
        """Move superseded commits to backup to keep listing fast, retaining the latest for in-flight readers."""
        active_folders = {commit[0] for commit in self._current_steps()}
        for name in [
            commit[0] for commit in self._all_steps() if commit[0] not in active_folders
        ][SUPERSEDED_IN_PLACE:]:
            storage.move_to_backup(self.spark, self.path, name)

    def _compact_before(self, version: int) -> None:
        """Compact the last 8 versions at every 8th version, the last 64 at every 64th, and so on."""
        span = 1
        while version and version % (span * STEPS_PER_MERGE) == 0:
            span *= STEPS_PER_MERGE
        commits = [
            commit
            for commit in self._current_steps()
            if int(commit["version"]) >= version - span
        ]
        if len(commits) > 1:
            self._commit(
                self._rows_of(commits).hint("rebalance"),
                version - 1,
                f"since_{version - span}",
            )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((int(commit["version"]) for commit in self._current_steps()), -1)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        commits = list(self._current_steps())
        df = self._rows_of(commits)
        return (
            self.combine(df).select(*self.schema.names)
            if self.combine and len(commits) > 1
            else df
        )

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended by ``version``, which must be the latest commit of a table without ``combine``."""
        return self._rows_in(self._folder(version, ADDED))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from :meth:`read`."""
        self._commit(rows, self.version() + 1, WHOLE)

    def merge(self, rows: DataFrame, version: int) -> None:
        """Merge ``rows`` into the table as ``version``, unless that version has already been applied.

        Usually only a delta is written. With ``combine``, a new snapshot is written once the deltas reach the
        size of the last snapshot; until then, they are compacted whenever there are ``MAX_STEPS`` active commits.
        Without ``combine``, tiered compaction rewrites each row a logarithmic number of times.
        """
        if version <= self.version():
            return
        if self.combine is None:
            self._commit(rows, version, ADDED)
            self._compact_before(version + 1)
            return
        commits = list(self._current_steps())
        sizes = [
            storage.size_bytes(self.spark, f"{self.path}/{commit[0]}")
            for commit in commits
        ]
        if not commits or sum(sizes[:-1]) >= sizes[-1]:
            self._commit(
                self.combine(rows.unionByName(self._rows_of(commits))), version, WHOLE
            )
        elif len(commits) < MAX_STEPS:
            self._commit(self.combine(rows), version, ADDED)
        else:
            compacted_df = self.combine(rows.unionByName(self._rows_of(commits[:-1])))
            self._commit(
                compacted_df, version, f"since_{int(commits[-1]['version']) + 1}"
            )
