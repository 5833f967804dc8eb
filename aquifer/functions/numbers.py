"""Numeric parsing, formatting and half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    try_divide,
    when,
)

INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def to_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Invalid input returns null.

    The regex is needed because a plain cast would also accept ``1d``, ``NaN`` and hexadecimal.
    """
    numeric_text = regexp_extract(text, rf"\A\s*({DECIMAL_PATTERN})\s*\z", 1)
    return nullif(numeric_text, lit("")).cast("double")


def format_double(value: Column) -> Column:
    """Format a double as a string that round-trips to the same value, normalizing ``-0.0`` to ``0.0``.

    Small numbers are formatted as ``0.0001`` and ``1e-05`` to match most tools, rather than the JVM's ``1.0E-4``.
    """
    text = value.cast("string")
    magnitude = F.abs(value)
    scientific = regexp_replace(
        regexp_replace(text, r"(\.0)?E", "e"), r"e-(\d)\z", "e-0$1"
    )
    return (
        when(magnitude >= 1e-3, text)
        .when(
            magnitude >= 1e-4, regexp_replace(text, r"(\d)\.(\d*?)0*E-4", "0.000$1$2")
        )
        .when(magnitude == 0, "0.0")
        .otherwise(scientific)
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back."""
    return rint(value * 10**decimals) / 10**decimals


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return ``numerator / denominator`` rounded half to even, or null if ``denominator`` is 0.

    Scaling before dividing keeps exact ties in a ratio of counts from being lost to floating-point error.
    """
    return rint(try_divide(numerator * 10**decimals, denominator)) / 10**decimals
