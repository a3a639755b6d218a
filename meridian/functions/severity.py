"""Conflict-severity classes of a Goldstein-style score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_CLASSES = 7


def severity_class(score: Column) -> Column:
    """Class 0-6 of a score in [-10, 10].

    Scores in [-10, -9) give 6, [-9, -8) give 5, ... [-5, -4) give 1; every other
    score, NaN and values below -10 included, gives 0.  A null score gives null.
    """
    in_band = (score >= -10) & (score < -4) & ~F.isnan(score)
    return (F.when(score.isNull(), F.lit(None).cast("int"))
            .when(in_band, (F.lit(-4) - F.floor(score)).cast("int"))
            .otherwise(F.lit(0)))
