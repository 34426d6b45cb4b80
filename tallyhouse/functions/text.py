"""Text normalisation for codes, emails and titles.

Case conversion is ASCII-only. Unicode case mapping would merge values that the channels treat as
distinct, and can change a string's length.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def is_blank(text: Column | str) -> Column:
    """Return true for null or empty strings. Whitespace does not count as blank."""
    return F.coalesce(text, F.lit("")) == ""


def default_if_blank(text: Column, default: str) -> Column:
    """Return the text, or ``default`` if it is null or empty."""
    return F.when(text != "", text).otherwise(default)


def fold_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return _convert_case(F.trim(text), F.lower, ascii_uppercase, ascii_lowercase)


def fold_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters."""
    return _convert_case(F.trim(text), F.upper, ascii_lowercase, ascii_uppercase)


def _convert_case(
    text: Column, builtin_fn: Callable[[Column], Column], from_chars: str, to_chars: str
) -> Column:
    # On pure ASCII the built-in gives the same result and is many times faster than translate.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, builtin_fn(text)).otherwise(
        F.translate(text, from_chars, to_chars)
    )
