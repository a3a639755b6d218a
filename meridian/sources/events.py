"""News-event export lines: 58 ``~``-separated fields, read by position.

A line is lower-cased and split on ``~`` with empty fields kept; quotes are plain
characters.  A line is *valid* for severity work when it has at least 55 fields,
integers in fields 0, 31, 32, 33 and decimal numbers (or NaN) in fields 30, 34,
39, 40, 46, 47, 53, 54.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.severity import severity_class
from meridian.functions.text import INTEGER_PATTERN, parse_decimal_or_nan, parse_integer

N_FIELDS = 58
MIN_FIELDS = 55
SEPARATOR = "~"

# Typed fields by position: (position, column, type).
TYPED_FIELDS = [
    (30, "goldstein_scale", "double"),
    (31, "num_mentions", "bigint"),
    (32, "num_sources", "bigint"),
    (33, "num_articles", "bigint"),
    (34, "avg_tone", "double"),
    (39, "actor1_lat", "double"),
    (40, "actor1_long", "double"),
    (46, "actor2_lat", "double"),
    (47, "actor2_long", "double"),
    (53, "action_lat", "double"),
    (54, "action_long", "double"),
]
# The ten model features, in order (the score is never a feature).
FEATURES = [name for _, name, _ in TYPED_FIELDS if name != "goldstein_scale"]
INTEGER_POSITIONS = [0, 31, 32, 33]
SCORE_POSITION = 30
DECIMAL_POSITIONS = [30, 34, 39, 40, 46, 47, 53, 54]
# Categorical fields used for one-hot features: actor 1 country, actor 2 country,
# root event code, quad class, action place type, action place country.
CATEGORICAL_FIELDS = ["f7", "f17", "f28", "f29", "f49", "f51"]


def split_fields(value: Column) -> Column:
    """Lower-case a line and split it on ``~``, keeping empty (also trailing) fields."""
    return F.split(F.lower(value), SEPARATOR, -1)


def field(i: int) -> Column:
    """Field ``i`` of the ``fields`` column, or null when the line is shorter."""
    return F.get(F.col("fields"), i)


def _is_integer(i: int) -> Column:
    return field(i).rlike(INTEGER_PATTERN) & parse_integer(field(i)).isNotNull()


def _is_decimal(i: int) -> Column:
    return parse_decimal_or_nan(field(i)).isNotNull()


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their ``fields``, split once.

    The optimizer copies a plain expression into every later check of a field; it leaves exploded
    values alone.
    """
    return lines.withColumn("fields", F.explode(F.array(split_fields(F.col("value")))))


def invalid_reason(fields_col: str = "fields", scored: bool = True) -> Column:
    """``too_few_fields``, ``bad_number`` or null for a valid line; without ``scored`` the score may be anything."""
    ok_numbers = F.lit(True)
    for i in INTEGER_POSITIONS:
        ok_numbers = ok_numbers & F.coalesce(_is_integer(i), F.lit(False))
    for i in DECIMAL_POSITIONS if scored else [p for p in DECIMAL_POSITIONS if p != SCORE_POSITION]:
        ok_numbers = ok_numbers & F.coalesce(_is_decimal(i), F.lit(False))
    return (F.when(F.size(F.col(fields_col)) < MIN_FIELDS, F.lit("too_few_fields"))
            .when(~ok_numbers, F.lit("bad_number")))


def classify_lines(lines: DataFrame, scored: bool = True) -> DataFrame:
    """Each line with ``fields`` and ``reason`` (null when valid)."""
    return with_fields(lines).withColumn("reason", invalid_reason(scored=scored))


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines with their reason; repeats kept."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("source_file", "fetched_at", "value", "reason"))


def typed_columns() -> list[Column]:
    """The typed numeric fields; 'nan' reads as NaN, anything else unparsable as null."""
    cols = []
    for pos, name, kind in TYPED_FIELDS:
        parsed = parse_integer(field(pos)) if kind == "bigint" else parse_decimal_or_nan(field(pos))
        cols.append(parsed.alias(name))
    return cols


def typed_lines(lines: DataFrame, scored: bool = True) -> DataFrame:
    """Every line typed: event id, the numeric fields, the severity label, the split fields and ``reason`` (null when valid)."""
    return classify_lines(lines, scored).select(
        "source_file", "fetched_at", "value", "fields",
        parse_integer(field(0)).alias("event_id"),
        *typed_columns(), "reason").withColumn("label", severity_class(F.col("goldstein_scale")))


def valid_events(lines: DataFrame) -> DataFrame:
    """Valid lines typed, as :func:`typed_lines` gives them."""
    return typed_lines(lines).where(F.col("reason").isNull()).drop("reason")


def typed_records(lines: DataFrame) -> DataFrame:
    """Every line whole: typed numeric fields by name, every other position as text ``f<p>``."""
    typed = {pos: name for pos, name, _ in TYPED_FIELDS}
    parsed = dict(zip(typed.values(), typed_columns()))
    cols = []
    for p in range(N_FIELDS):
        if p in typed:
            cols.append(parsed[typed[p]])
        else:
            cols.append(field(p).alias(f"f{p}"))
    return with_fields(lines).select(*cols)
