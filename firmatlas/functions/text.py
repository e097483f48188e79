"""Column expressions for cleaning and comparing text."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(9, 14),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def empty_to_null(value: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(value, F.lit(""))


def strip(value: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Return null if the result is empty."""
    return empty_to_null(F.btrim(value, F.lit(WHITESPACE)))


def clean_value(value: Column | str) -> Column:
    """Remove all double quotes, then trim whitespace. Return null if the result is empty.

    Nearly all values contain no quotes and start and end with a visible ASCII character, so they pass
    through unchanged. The expression tree is deliberately small: Spark inlines it into every filter on
    the column, and the JVM does not JIT-compile generated methods larger than 8,000 bytes.
    """
    text = as_column(value)
    already_clean, has_content = text.rlike(r'\A[!#-~][^"]*+(?<=[!-~])\z'), text.rlike(
        r'(?U)[^\s"]'
    )
    return F.when(already_clean, text).when(
        has_content, F.btrim(F.replace(text, F.lit('"')), F.lit(WHITESPACE))
    )


def zero_fill(value: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates a longer value."""
    return F.lpad(value, F.greatest(F.length(value), F.lit(width)), "0")


def is_blank(value: Column | str) -> Column:
    """Check whether the value is null, empty or only spaces. Never returns null."""
    return F.coalesce(F.trim(as_column(value).cast("string")), F.lit("")) == ""


def is_full_match(value: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression. Return false for null."""
    return F.coalesce(
        as_column(value).cast("string").rlike(rf"\A(?:{pattern})\z"), F.lit(False)
    )


def is_digits(value: Column | str, length: int) -> Column:
    """Check whether the value consists of exactly ``length`` ASCII digits."""
    return is_full_match(value, f"[0-9]{{{length}}}")


def is_decimal_number(value: Column | str) -> Column:
    """Check for a plain number with an optional sign and decimal point. ``NaN`` and ``12,5`` do not match."""
    return is_full_match(value, r"[+-]?[0-9]+(?:\.[0-9]+)?")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the precomposed letters that can occur in uppercase text, and their base letters."""
    accented, unaccented = [], []
    for letter in map(chr, range(0xC0, 0x2200)):
        base = [
            char
            for char in unicodedata.normalize("NFD", letter)
            if unicodedata.category(char) != "Mn"
        ]
        if len(base) == 1 and base[0] != letter and not letter.islower():
            accented.append(letter)
            unaccented.append(base[0])
    return "".join(accented), "".join(unaccented)


def fold_name(value: Column | str) -> Column:
    """Normalize a name by trimming, uppercasing and removing precomposed and combining accents.

    Hyphens, apostrophes and inner spaces are preserved, so names that differ in those need an exception list entry.
    """
    unaccented = F.translate(
        F.upper(F.btrim(value, F.lit(WHITESPACE))), *_build_accent_mapping()
    )
    return empty_to_null(F.regexp_replace(unaccented, r"\p{Mn}", ""))


def search_key(value: Column | str) -> Column:
    """Uppercase a name and remove its spaces, preserving accents."""
    return empty_to_null(F.replace(F.upper(value), F.lit(" ")))
