"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls treated as empty and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_bytes() -> Column:
    """Return the ``text`` column as bytes, with nulls treated as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: the optimizer may inline it into a filter or into the body of a
    higher-order function, where it is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, which is far cheaper to plan than one per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
