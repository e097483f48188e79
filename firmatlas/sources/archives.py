"""Reader for zipped, headerless registry dumps.

A scan runs in three distributed steps:

1. Read each archive's directory to create one work item per member.
2. Stream each member to verify its checksum and detect its encoding and field count. Emitted rows cannot
   be retracted, so validating first is what allows a corrupt archive to be skipped entirely.
3. Stream the valid members again and emit only the requested fields.

Compressed members are not splittable. A member larger than the per-core share of the scan is
therefore only decompressed by its task, into materialized blocks that are then parsed in parallel.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from firmatlas.functions.measures import total
from firmatlas.functions.months import month_from_path, path_matches_period
from firmatlas.operators.ranking import with_exclusive_cumsum
from firmatlas.schemas import ARCHIVE_ORIGIN, text_schema
from firmatlas.sources import zip_members
from firmatlas.sources.files import Subfolder, Tree, list_files, partition_by_size
from firmatlas.sources.zip_members import (
    BLOCK_SCHEMA,
    DAMAGED,
    LOADED,
    MEMBER_KEY,
    MEMBER_SCHEMA,
    NARROW,
    DumpFormat,
)
from firmatlas.workspace import (
    broadcast_if_small,
    checkpoint,
    materialize,
    observed,
    get_target_parallelism,
    run_concurrently,
)

log = logging.getLogger(__name__)

REGISTRY_DUMP = DumpFormat()
REPORT_COLUMNS = (*MEMBER_KEY, "member_name", "status", "encoding", "field_count")
ERROR_STATUSES = (DAMAGED, NARROW, zip_members.UNDECODABLE)
BLOCK_KEY = [*MEMBER_KEY, "block_no"]
BLOCKS_PER_FILE = 8


def resolve_dated_tree(path: str) -> Tree:
    """Convert a path like ``dumps/2025-01`` or ``dumps/ano=2025`` to a ``Subfolder`` so file paths retain the date."""
    date_match = re.fullmatch(r"(.*?/|)(ano=\d{4}(?:/mes=\d\d?)?|\d{4}-\d\d)/*", path)
    return Subfolder(date_match[1] or ".", date_match[2]) if date_match else path


def discover_archives(
    spark: SparkSession, root: Tree, year: int | None = None, month: int | None = None
) -> DataFrame:
    """List the ``.zip`` files under ``root`` without opening them, optionally filtered by year or month.

    The month is parsed from the relative path, so the result does not depend on the location of ``root``.
    An ``ano=/mes=`` partition determines the month of all its files, so non-matching partitions are pruned.
    """

    def may_contain_period(folder: str) -> bool:
        date_match = re.search("ano=([0-9]{4})/mes=([0-9]{1,2})/", f"{folder}/")
        return not date_match or (
            year in (None, int(date_match[1])) and month in (None, int(date_match[2]))
        )

    files_df = list_files(
        spark, root, None if year is None and month is None else may_contain_period
    )
    archives_df = files_df.filter(
        F.col("file_path").endswith(".zip")
        & path_matches_period("file_path", year, month)
    )
    return archives_df.withColumn("mes_competencia", month_from_path("file_path"))


class ArchiveScan:
    """A validated scan of the archives under one root, as listed by :func:`discover_archives`.

    Each member is validated once on construction. Records and reports can then be read any number of times.
    """

    def __init__(
        self, archives_df: DataFrame, dump: DumpFormat = REGISTRY_DUMP
    ) -> None:
        spark = archives_df.sparkSession
        files_df = archives_df.select("root", "file_path", "size_bytes").repartition(
            get_target_parallelism(spark), "file_path"
        )
        workload = partition_by_size(
            files_df.mapInArrow(zip_members.read_directories, MEMBER_SCHEMA)
        )
        split_threshold = max(dump.split_above_bytes, workload.fair_share_bytes)
        self._dump = dump
        self._oversize = F.col("size_bytes") > split_threshold

        steps = (
            [self._inspect, self._cut]
            if workload.largest_bytes > split_threshold
            else [self._inspect]
        )
        (inspected_df, error_counts), *block_dfs = run_concurrently(
            spark, *(partial(step, workload.rows) for step in steps)
        )
        self._stored_blocks = block_dfs[0] if block_dfs else None
        self._damaged = inspected_df.filter(F.col("status") == DAMAGED).select(
            "file_path"
        )
        self._sound = inspected_df
        if DAMAGED in error_counts:
            self._sound = inspected_df.join(
                broadcast_if_small(self._damaged), "file_path", "left_anti"
            )
        for status, count in error_counts.items():
            log.warning("archives or members skipped as %s: %d", status, count)

    def members(self) -> DataFrame:
        """Return one row per member with its status. A corrupt or empty archive has one row with ``member_no`` 0."""
        corrupt_columns = {
            "member_no": F.lit(0),
            "status": F.lit(DAMAGED),
            "field_count": F.lit(0),
        }
        corrupt_df = self._damaged.distinct().withColumns(corrupt_columns)
        return self._sound.unionByName(corrupt_df, allowMissingColumns=True).select(
            *REPORT_COLUMNS
        )

    def skipped(self) -> DataFrame:
        """Return the skipped archives and members, with the reason in ``status``."""
        return self.members().filter(F.col("status") != LOADED)

    def records(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return every record with its lineage columns and the given fields (all by default) as raw strings."""
        return self._parsed(
            self._with_status(LOADED), fields or self._dump.layout
        ).drop("field_count")

    def identified_records(self, after_id: int = 0) -> DataFrame:
        """Return :meth:`records` with a unique ``record_id`` that increases monotonically in dump order.

        Each member reserves an ID range sized by its inspected line count, and its reader assigns IDs from it.
        """
        members_df = with_exclusive_cumsum(
            self._with_status(LOADED), MEMBER_KEY, "line_count", "ids_before"
        )
        members_df = partition_by_size(
            members_df.withColumn("ids_before", F.col("ids_before") + after_id)
        ).rows
        return self._parsed(
            members_df.sortWithinPartitions(*MEMBER_KEY), self._dump.layout
        ).drop("field_count")

    def report(self) -> DataFrame:
        """Return :meth:`members` with total and ragged record counts.

        A record is ragged if its field count differs from that of the member's first record.
        """
        records_df = self._parsed(
            self._with_status(LOADED, NARROW), self._dump.layout[:1]
        )
        widths_df = records_df.groupBy(
            *MEMBER_KEY, F.col("field_count").alias("width")
        ).agg(F.count("*").alias("records"))
        return (
            self.members()
            .join(widths_df, list(MEMBER_KEY), "left")
            .groupBy(*REPORT_COLUMNS)
            .agg(
                total("records").alias("record_count"),
                total("records", where=F.col("width") != F.col("field_count")).alias(
                    "ragged_count"
                ),
            )
        )

    def _inspect(self, members_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Validate the members and return them with their status, plus the count for each error status."""
        inspect = partial(zip_members.inspect_members, dump=self._dump)
        members_df = members_df.sortWithinPartitions(*MEMBER_KEY).mapInArrow(
            inspect, MEMBER_SCHEMA
        )
        members_df, observation = observed(
            members_df,
            **{
                status: F.count_if(F.col("status") == status)
                for status in ERROR_STATUSES
            },
        )
        return checkpoint(members_df), {
            status: count for status, count in observation.get.items() if count
        }

    def _cut(self, members_df: DataFrame) -> DataFrame:
        split = partial(zip_members.cut_members, dump=self._dump)
        return materialize(
            members_df.filter(self._oversize).mapInArrow(split, BLOCK_SCHEMA),
            "blocks",
            BLOCKS_PER_FILE,
        )

    def _with_status(self, *statuses: str) -> DataFrame:
        return self._sound.filter(F.col("status").isin(*statuses))

    def _blocks_of(self, metadata_df: DataFrame) -> DataFrame:
        """Join block metadata to the stored block contents. Any shuffle is keyed by block rather than by member."""
        return self._stored_blocks.join(broadcast_if_small(metadata_df), BLOCK_KEY)

    @cached_property
    def _block_offsets(self) -> DataFrame:
        """The record offset of each stored block within its member, for readable members only."""
        split_members_df = self._sound.filter(
            self._oversize & (F.col("field_count") > 0)
        )
        keys_df = self._stored_blocks.select(BLOCK_KEY)
        count_schema = StructType(list(keys_df.schema)).add("records", LongType())
        blocks_df = self._blocks_of(keys_df.join(split_members_df, list(MEMBER_KEY)))
        counts_df = blocks_df.mapInArrow(
            partial(zip_members.count_blocks, dump=self._dump), count_schema
        )
        running_total = F.sum("records").over(
            Window.partitionBy(*MEMBER_KEY).orderBy("block_no")
        )
        return counts_df.select(
            *BLOCK_KEY, (running_total - F.col("records")).alias("records_before")
        )

    def _parsed(self, members_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        if unknown_fields := set(fields) - set(self._dump.layout):
            raise ValueError(f"not fields of the dump: {sorted(unknown_fields)}")
        types = {
            "member_no": IntegerType(),
            "record_no": LongType(),
            "field_count": IntegerType(),
        }
        id_columns = ["record_id"] if "ids_before" in members_df.columns else []
        schema = text_schema(
            *ARCHIVE_ORIGIN,
            "field_count",
            *fields,
            *id_columns,
            record_id=LongType(),
            **types,
        )
        reader_kwargs = {"dump": self._dump, "fields": tuple(fields)}
        records_df = members_df.filter(~self._oversize).mapInArrow(
            partial(zip_members.read_members, **reader_kwargs), schema
        )
        if self._stored_blocks is None:
            return records_df
        blocks_df = self._blocks_of(
            self._block_offsets.join(
                members_df.filter(self._oversize), list(MEMBER_KEY)
            )
        )
        return records_df.unionByName(
            blocks_df.mapInArrow(
                partial(zip_members.read_blocks, **reader_kwargs), schema
            )
        )
