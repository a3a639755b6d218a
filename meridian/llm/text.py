"""Column expressions on whole texts that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words and is stripped from lines: space, and tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = "[\\x20\\x09-\\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table below ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def whole(text: str | Column) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(value: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII strings take the fast built-in path."""
    return (F.when(F.octet_length(value) == F.length(value), F.lower(value))
            .otherwise(F.translate(value, _UPPER, _UPPER.lower())))


def words(text: Column) -> Column:
    """Maximal runs of characters that are not white space; an empty array when there are none."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_RUN, -1))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
