"""Run the registry jobs from the command line, directly or through spark-submit."""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from firmatlas import storage
from firmatlas.functions.months import MONTH_PATTERN, list_months
from firmatlas.operators.extract_audit import MIN_ROWS
from firmatlas.operators.geography import Geography
from firmatlas.operators.quality import APPROVED
from firmatlas.plans.backfill import Backfill
from firmatlas.plans.ingest import ingest_archives, load_records
from firmatlas.plans.investigation import (
    audit_extracts,
    diagnose_export,
    investigate_unresolved,
    trace_month_orphans,
)
from firmatlas.plans.release import Release
from firmatlas.plans.repair import repair_geography
from firmatlas.plans.stages import write_with_quarantine
from firmatlas.queries.catalog import get_all_queries
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.session import build_session
from firmatlas.sinks.tables import write_parquet
from firmatlas.sources import lists
from firmatlas.sources.archives import resolve_dated_tree, discover_archives
from firmatlas.sources.tables import read_parquet, read_records
from firmatlas.streaming.archives import ArchiveIngest
from firmatlas.workspace import temporary_scratch

log = logging.getLogger(__name__)

# The exit status of a job that ran to its end and found the data unfit.
CHECK_FAILED = 3

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]


def _rules(args: Arguments) -> Rules:
    return Rules(args.status, tuple(args.activities), args.comma_bounded)


def _load_geography(spark: SparkSession, args: Arguments) -> Geography:
    if args.exceptions and not storage.exists(spark, args.exceptions):
        raise FileNotFoundError(f"there is no exception list at {args.exceptions}")
    return Geography(
        lists.read_municipalities(spark, args.municipalities),
        lists.read_official_geography(spark, args.official),
        lists.read_exceptions(spark, args.exceptions),
    )


def _build_release(spark: SparkSession, args: Arguments) -> Release:
    return Release(
        spark,
        resolve_dated_tree(args.source),
        _load_geography(spark, args),
        _rules(args),
        per_site=args.per_site,
    )


def annual(spark: SparkSession, args: Arguments) -> None:
    """Publish one row per company of a year."""
    _build_release(spark, args).annual(args.year, args.output)


def monthly(spark: SparkSession, args: Arguments) -> None:
    """Publish one row per company of a month."""
    _build_release(spark, args).monthly(args.month, args.output)


def partitioned(spark: SparkSession, args: Arguments) -> None:
    """Publish one row per company and month in year and month folders."""
    _build_release(spark, args).partitioned(args.year, args.output, args.only_month)


def accept(spark: SparkSession, args: Arguments) -> int | None:
    """Build a month without deduplication and decide whether it is fit for release."""
    release = _build_release(spark, args)
    _, verdict = release.acceptance(
        args.month, args.output, args.fallback, allow_abroad=args.allow_abroad
    )
    findings = verdict.first().asDict()
    log.info("acceptance of %s: %s", args.month, findings)
    return None if findings["verdict"] == APPROVED else CHECK_FAILED


def investigate(spark: SparkSession, args: Arguments) -> None:
    """Explain why records of the dumps get no municipality."""
    investigate_unresolved(
        spark,
        resolve_dated_tree(args.source),
        _load_geography(spark, args),
        args.output,
        _rules(args),
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Suggest municipalities for unmatched names, and add the accepted decisions to the exception list."""
    geography = _load_geography(spark, args)
    decisions = lists.read_decisions(spark, args.decisions) if args.decisions else None
    silver = ingest_archives(
        discover_archives(spark, resolve_dated_tree(args.source)), _rules(args)
    ).silver
    repair_geography(silver, geography, args.output, decisions)


def orphans(spark: SparkSession, args: Arguments) -> None:
    """Trace a month's missing geography in a stored enriched table to codes that the registry's list lacks."""
    municipalities = lists.read_municipalities(spark, args.municipalities)
    trace_month_orphans(
        [args.source, *args.otherwise], municipalities, args.month, args.output
    )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split a company table into the rows that keep its null and format rules and those that do not."""
    write_with_quarantine(
        read_parquet(spark, args.source), list_months(args.year), args.output
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Add new archives to a table of raw records."""
    load_records(spark, resolve_dated_tree(args.source), args.output)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the selected records of newly landed archives to a Silver table."""
    ArchiveIngest(
        spark, resolve_dated_tree(args.source), args.output, _rules(args)
    ).catch_up()


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish a table of raw records month by month, resuming after a stop, and merge the months."""
    job = Backfill(spark, args.output)
    job.run(
        read_records(spark, args.source),
        _load_geography(spark, args).crosswalk,
        _rules(args),
    )
    job.merge()


def diagnose(spark: SparkSession, args: Arguments) -> None:
    """Show where a published Parquet table lacks names or official codes."""
    diagnose_export(spark, args.source, args.output)


def audit(spark: SparkSession, args: Arguments) -> int | None:
    """Run the seven-part integrity audit on the .csv files below a folder."""
    checks = audit_extracts(
        spark, args.source, args.output, _rules(args), args.min_rows, suffix=".csv"
    )["audit"]
    return None if checks.filter("NOT passed").isEmpty() else CHECK_FAILED


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables and write its result as Parquet."""
    write_parquet(get_all_queries()[args.name](spark, args.source), args.output)


def _month(text: str) -> str:
    if not re.fullmatch(MONTH_PATTERN, text):
        raise argparse.ArgumentTypeError(f"expected YYYY-MM, got {text!r}")
    return text


def _build_parser() -> argparse.ArgumentParser:
    rules, geography, release, year, month = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    rules.add_argument(
        "--status",
        default=DEFAULT_RULES.active_status,
        help="the registration status to keep",
    )
    rules.add_argument(
        "--activities", nargs="+", default=DEFAULT_RULES.activity_codes, metavar="CODE"
    )
    rules.add_argument(
        "--comma-bounded",
        action="store_true",
        help="ignore codes that a space sets off from the comma",
    )
    geography.add_argument(
        "--municipalities",
        required=True,
        help="the registry's list, as Latin-1 CSV or .parquet",
    )
    geography.add_argument(
        "--official", required=True, help="the official sheet, as CSV or .parquet"
    )
    geography.add_argument(
        "--exceptions", help="the manual exceptions, as CSV or .parquet"
    )
    release.add_argument(
        "--per-site",
        action="store_true",
        help="publish branches apart, under 14-digit numbers",
    )
    year.add_argument("--year", type=int, required=True)
    month.add_argument("--month", type=_month, required=True, metavar="YYYY-MM")

    parser = argparse.ArgumentParser(prog="firmatlas", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        sub = commands.add_parser(
            command.__name__, parents=options, help=summary, description=summary
        )
        sub.add_argument("source", help="the folder to read")
        sub.add_argument("output", help="the folder to write")
        sub.set_defaults(command=command)
        return sub

    add(annual, year, geography, rules, release)
    add(monthly, month, geography, rules, release)
    add(partitioned, year, geography, rules, release).add_argument(
        "--only-month", type=int, choices=range(1, 13)
    )
    acceptance = add(accept, month, geography, rules, release)
    acceptance.add_argument(
        "--fallback", required=True, help="where to write if the output folder fails"
    )
    acceptance.add_argument(
        "--allow-abroad",
        action="store_true",
        help="do not demand geography of sites abroad",
    )
    add(investigate, geography, rules)
    add(repair, geography, rules).add_argument(
        "--decisions", help="a person's verdicts, as CSV or .parquet"
    )
    tracing = add(orphans, month)
    tracing.add_argument(
        "--municipalities",
        required=True,
        help="the registry's list, as Latin-1 CSV or .parquet",
    )
    tracing.add_argument(
        "--otherwise",
        nargs="+",
        default=[],
        metavar="PATH",
        help="tables to try if source is absent",
    )
    add(quarantine, year)
    add(load)
    add(ingest, rules)
    add(backfill, geography, rules)
    add(diagnose)
    add(audit, rules).add_argument("--min-rows", type=int, default=MIN_ROWS)
    ready_made, known = add(query), get_all_queries()
    ready_made.add_argument("--name", required=True, choices=known, metavar="QUERY")
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(
        f"{name:28}{function.__doc__}" for name, function in known.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmatlas").setLevel(logging.INFO)
    spark = spark or build_session()
    with temporary_scratch(spark):
        return args.command(spark, args) or 0
