"""Column expressions for the plain text formats.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, carriage return and line feed.
TOKEN_PATTERN = r"[^ \t\r\n]+"
# An integer token: optional sign, then digits only ("7.0" is not an integer).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal token: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def tokens(value: Column) -> Column:
    """Split a line into its whitespace-separated tokens (no empty tokens)."""
    return F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0)


def parse_integer(text: Column) -> Column:
    """BIGINT value of an integer token, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """DOUBLE value of a decimal token, or null when it is not one."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal_or_nan(text: Column) -> Column:
    """DOUBLE value of a decimal token or of ``nan`` (any case); null otherwise."""
    return F.when(F.lower(text) == "nan", F.lit(float("nan"))).otherwise(parse_decimal(text))


def format_double(value: Column) -> Column:
    """Print a double as the shortest decimal that reads back as the same value.

    Whole values keep a trailing ``.0`` and +Infinity prints as ``Infinity``.
    Spark prints doubles in the shortest round-trip digits but switches to an
    exponent outside ``[1e-3, 1e7)``; those are re-written in plain notation
    through an exact decimal cast.
    """
    text = value.cast("string")
    has_exp = text.contains("E")
    negative_exp = text.contains("E-")
    small = F.regexp_replace(text.try_cast("decimal(38,37)").cast("string"), r"0+$", "")
    large = F.regexp_replace(text.try_cast("decimal(38,6)").cast("string"), r"0+$", "")
    plain = F.when(negative_exp, small).otherwise(large)
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return (F.when(value.isNull(), F.lit(None))
            .when(F.isnan(value), F.lit("NaN"))
            .when(value == float("inf"), F.lit("Infinity"))
            .when(value == float("-inf"), F.lit("-Infinity"))
            .when(has_exp & plain.isNotNull(), plain)
            .otherwise(text))
