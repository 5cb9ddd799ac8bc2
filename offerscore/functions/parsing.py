"""Lenient parsing of source values: malformed input becomes null instead of raising an error.

Spark's built-in casts are too permissive (``1d``, ``NaN``, ``0x1p3``, six-digit years), so strings are
validated against a regex before they are cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    regexp_extract,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from offerscore.functions.common import quoted

# Possessive quantifiers keep matching linear on long runs of digits or whitespace.
_NUMBER = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE = (
    r"(?s)^\s*+(?!0000)(\d{4}-\d\d?-\d\d?(?=[ T]|\s*+\z)|\d{4}(?:-\d\d?)?(?=\s*+\z))"
)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null for other text or on overflow."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    # Filtering a one-element array parses the text only once. It also stops whole-stage codegen from fusing many
    # parsed columns into one Java method that is too large for the JIT; see ``functions.trees``.
    return get(F.filter(array(number), lambda parsed: F.abs(parsed) < math.inf), 0)


def parse_date(text: Column) -> Column:
    """Parse ``year-month-day`` (ignoring any suffix after a space or ``T``), ``year-month`` or ``year`` as a date."""
    return try_to_date(regexp_extract(text, _DATE, 1))


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace; null for null input."""
    return text.rlike(r"\S")


def clean_category(name: str) -> Column:
    """Trim surrounding spaces and lowercase the column, preserving tabs, inner spaces and accents.

    Without an explicit collation, Spark lowercases using the JVM locale, which may map I to a dotless i.
    """
    return expr(
        f"collate(lower(collate(trim({quoted(name)}), 'UNICODE')), 'UTF8_BINARY')"
    )


def as_double(name: str, dtype: DataType) -> Column:
    """Convert a column of any scalar type to double."""
    if isinstance(dtype, StringType):
        return parse_number(col(quoted(name)))
    return expr(f"try_cast({quoted(name)} AS double)")


def as_number(name: str, dtype: DataType) -> Column:
    """Convert integers to bigint and other types to double. Decimal arithmetic would lose digits that affect splits."""
    return (
        expr(f"bigint({quoted(name)})")
        if isinstance(dtype, IntegralType)
        else as_double(name, dtype)
    )


def as_date(name: str, dtype: DataType) -> Column:
    """Convert a string, timestamp or date column to date."""
    if isinstance(dtype, StringType):
        return parse_date(col(quoted(name)))
    return expr(f"try_cast({quoted(name)} AS date)")
