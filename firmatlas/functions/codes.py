"""Municipality codes and company numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import as_column, is_digits, strip, zero_fill

REGISTRY_CODE_WIDTH = 4
OFFICIAL_CODE_WIDTH = 7
COMPANY_KEY_WIDTH = 8
FULL_KEY_WIDTH = 14


def registry_code(value: Column | str) -> Column:
    """Trim and zero-pad the registry's municipality code. Blank values become null."""
    return zero_fill(strip(as_column(value).cast("string")), REGISTRY_CODE_WIDTH)


def official_code(value: Column | str) -> Column:
    """Parse the official municipality code as an integer. Return null unless it is exactly seven digits."""
    return F.when(
        is_digits(value, OFFICIAL_CODE_WIDTH), as_column(value).try_cast("int")
    )


def format_official_code(value: Column | str) -> Column:
    """Format an integer official code as a zero-padded seven-digit string."""
    return zero_fill(as_column(value).cast("string"), OFFICIAL_CODE_WIDTH)
