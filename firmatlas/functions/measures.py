"""Small expressions shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import as_column, empty_to_null


def percent(
    numerator: Column | str, denominator: Column | str, if_empty: float | None = 0.0
) -> Column:
    """Return an unrounded percentage, or ``if_empty`` when the denominator is zero or null."""
    return F.coalesce(
        F.try_divide(as_column(numerator) * 100.0, denominator),
        F.lit(if_empty).cast("double"),
    )


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum counts, optionally filtered by ``where``. Return 0 instead of null when no rows match."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def changed_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of struct fields that differ, or null if none do. Comparison is null-safe."""
    changed = [F.when(~old[name].eqNullSafe(new[name]), name) for name in fields]
    return empty_to_null(F.concat_ws(",", *changed))
