"""Numeric expressions: single-precision averages and Java-style number text.

Spark's cast of a float or double to string prints the number the way the
JVM does (`1.5`, `3.0`, `1.0E-4`, `1.6777216E7`), which is the format stored
index and TF-IDF files use, so no Python formatting is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"

# An integer: optional sign and digits.
INTEGER_NUMBER = "[+-]?[0-9]+"

# A double as the JVM prints it, including NaN and the infinities.
JAVA_DOUBLE = "[+-]?(NaN|Infinity|[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)"


def float_quotient(numerator: Column, denominator: Column) -> Column:
    """`numerator / denominator` in 32-bit floating point.

    Both operands are narrowed to float first and the result is narrowed
    again, since Spark divides floats in double precision.
    """
    return (numerator.cast("float") / denominator.cast("float")).cast("float")


def rounded_average(total: Column, count: Column) -> Column:
    """The float quotient `total / count`, rounded half up to two decimals, as a double.

    The rounding sees the float's exact value: 41/40 is the float just below
    1.025 and becomes 1.02, while 9/8 is exactly 1.125 and becomes 1.13.
    """
    return F.round(float_quotient(total, count).cast("double"), 2)


def two_decimals(value: Column) -> Column:
    """`value` printed with exactly two decimals and a decimal point."""
    return F.format_string("%.2f", value)


def java_number_text(value: Column) -> Column:
    """A float or double printed the way the JVM prints it."""
    return value.cast("string")


def matches_fully(text: Column, pattern: str) -> Column:
    """True when the whole of `text` matches `pattern` (false for null)."""
    return F.coalesce(text.rlike(f"\\A(?:{pattern})\\z"), F.lit(False))
