"""Match the primary activity and the comma-separated secondary activities against a code list."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import as_column

PRIMARY_ACTIVITY_COLUMN = "cnae_principal"
SECONDARY_ACTIVITY_COLUMN = "cnae_secundario"


def _split_secondary_codes(secondary: Column | str) -> Column:
    return F.split(F.replace(F.coalesce(secondary, F.lit("")), F.lit(" ")), ",")


def secondary_tokens(secondary: Column | str = SECONDARY_ACTIVITY_COLUMN) -> Column:
    """Split the secondary activities into non-empty tokens with spaces removed. Null yields an empty array."""
    return F.array_remove(_split_secondary_codes(secondary), "")


def all_activity_codes() -> Column:
    """Return a record's distinct primary and secondary activity codes as one array."""
    return F.array_distinct(
        F.array_remove(
            F.array_append(
                _split_secondary_codes(SECONDARY_ACTIVITY_COLUMN),
                F.coalesce(PRIMARY_ACTIVITY_COLUMN, F.lit("")),
            ),
            "",
        )
    )


def code_array(codes: Sequence[str]) -> Column:
    """Return the codes as a constant array column."""
    return F.split(F.lit(",".join(codes)), ",")


def primary_is_listed(
    codes: Sequence[str], primary: Column | str = PRIMARY_ACTIVITY_COLUMN
) -> Column:
    """Check whether the primary activity is in ``codes``. Never returns null."""
    return F.coalesce(
        F.array_contains(code_array(codes), as_column(primary)), F.lit(False)
    )


def secondary_is_listed(
    codes: Sequence[str], secondary: Column | str = SECONDARY_ACTIVITY_COLUMN
) -> Column:
    """Check whether any secondary token exactly matches one of ``codes``. Never returns null."""
    return F.arrays_overlap(_split_secondary_codes(secondary), code_array(codes))


def has_listed_activity(
    codes: Sequence[str],
    primary: Column | str = PRIMARY_ACTIVITY_COLUMN,
    secondary: Column | str = SECONDARY_ACTIVITY_COLUMN,
) -> Column:
    """Check whether the primary activity or any secondary token is in ``codes`` (token matching)."""
    return primary_is_listed(codes, primary) | secondary_is_listed(codes, secondary)


def has_bounded_activity(codes: Sequence[str]) -> Column:
    """Check whether either field has a code directly delimited by commas or string boundaries (strict matching)."""
    pattern = rf"(?:\A|,)(?:{'|'.join(map(re.escape, codes))})(?:,|\z)"
    return F.concat_ws(",", PRIMARY_ACTIVITY_COLUMN, SECONDARY_ACTIVITY_COLUMN).rlike(
        pattern
    )
