"""Path-report text: ``Distance to <name>: <number>`` and ``Path: [...]`` line pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTANCE_PREFIX = "Distance to "
# Name is everything up to the last ": "; the number follows it.
DISTANCE_LINE = r"^Distance to (.*): (.*)$"


def distance_lines(lines: DataFrame) -> DataFrame:
    """Every distance line as ``(file, line_no, name, distance)``; appended runs give one row each.

    ``Infinity`` reads as +inf and exponent forms such as ``1.2E2`` are accepted.
    """
    hits = lines.where(F.col("value").startswith(DISTANCE_PREFIX))
    name = F.regexp_extract(F.col("value"), DISTANCE_LINE, 1)
    number = F.regexp_extract(F.col("value"), DISTANCE_LINE, 2)
    return hits.select("file", "line_no", name.alias("name"), number.try_cast("double").alias("distance"))


def lookup(lines: DataFrame, name: str) -> DataFrame:
    """Distance lines for one exact name (case, accents and spaces count)."""
    return (distance_lines(lines).where(F.col("name") == F.lit(name))
            .select("file", "line_no", "distance"))


def latest(lines: DataFrame) -> DataFrame:
    """Per (file, name): the distance of the last appended run and the number of runs."""
    return (distance_lines(lines).groupBy("file", "name")
            .agg(F.max_by("distance", "line_no").alias("distance"), F.count(F.lit(1)).alias("runs")))
