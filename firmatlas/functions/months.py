"""Helpers for snapshot months in ``YYYY-MM`` format. All are independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import as_column, empty_to_null, is_full_match

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
SECONDS_PER_DAY = 86_400


def format_month(year: int, month: int) -> str:
    """Format a year and a month number as ``YYYY-MM``."""
    if not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    return f"{year:04d}-{month:02d}"


def split_month(month: str) -> tuple[int, int]:
    """Parse ``YYYY-MM`` into a year and a month number."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"expected a month written YYYY-MM, got {month!r}")
    return int(month[:4]), int(month[5:])


def list_months(year: int, month: int | None = None) -> list[str]:
    """List all twelve months of a year, or only ``month`` if given."""
    return [
        format_month(year, number)
        for number in (range(1, 13) if month is None else [month])
    ]


def month_from_path(path: Column | str) -> Column:
    """Extract the month from a path's first ``ano=YYYY/mes=M/``, falling back to its first standalone ``YYYY-MM``."""
    from_partition = F.regexp_extract(path, "ano=([0-9]{4}/mes=[0-9]{1,2})/", 1)
    from_name = F.regexp_extract(path, "(?<![0-9])[0-9]{4}-[0-9]{2}(?![0-9])", 0)
    raw_month = F.replace(
        F.coalesce(empty_to_null(from_partition), from_name), F.lit("/mes="), F.lit("-")
    )
    # Casting to date zero-pads the month and rejects invalid ones, while evaluating the extraction only once.
    return F.substring(raw_month.try_cast("date").cast("string"), 1, 7)


def path_matches_period(
    path: Column | str, year: int | None, month: int | None
) -> Column:
    """Check whether a path matches the year and month number. ``None`` matches any value, even a missing one."""
    path_month = month_from_path(path)
    return (F.lit(year is None) | (year_of(path_month) == year)) & (
        F.lit(month is None) | (month_number(path_month) == month)
    )


def normalize_month(value: Column | str, year: int) -> Column:
    """Prefix month numbers such as ``3`` or ``03`` with ``year``. Keep a valid ``YYYY-MM``; otherwise return null."""
    text = as_column(value).cast("string")
    with_year = F.concat(F.lit(f"{year:04d}-"), F.lpad(text, 2, "0"))
    return F.when(is_full_match(text, MONTH_PATTERN), text).when(
        is_full_match(text, "0?[1-9]|1[0-2]"), with_year
    )


def year_of(month: Column | str) -> Column:
    """Extract the year from ``YYYY-MM`` as an integer."""
    return F.substring(month, 1, 4).cast("int")


def month_number(month: Column | str) -> Column:
    """Extract the month number from ``YYYY-MM`` as an integer."""
    return F.substring(month, 6, 2).cast("int")


def month_index(month: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive calendar months differ by one."""
    return year_of(month) * 12 + month_number(month) - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a :func:`month_index` back to ``YYYY-MM``."""
    index = as_column(index)
    year, month = F.floor(index / 12), index % 12 + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp."""
    return F.substring(utc_date(timestamp).cast("string"), 1, 7)


def is_late_arriving() -> Column:
    """Check whether a record was loaded after its snapshot month ended. Return false if the month is null."""
    return F.coalesce(utc_month("loaded_at") > F.col("mes_competencia"), F.lit(False))
