"""Plain edge-list text files: a vertex count, an edge count, then ``src dst weight`` lines.

Input is a table of lines ``(file, line_no, value)`` (see
:func:`meridian.sources.tables.read_lines` for text files on disk).  Tokens are runs
of characters other than space, tab, carriage return and line feed, so padding,
tabs and a trailing carriage return never matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import parse_decimal, parse_integer, tokens


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``n_tokens`` to each line."""
    return (lines.withColumn("tokens", tokens(F.col("value")))
            .withColumn("n_tokens", F.size("tokens")))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Every line of three or more tokens, with its parsed values and a ``parsed`` flag.

    A line is an edge when its first two tokens are integers and its third a
    decimal number; tokens after the third are ignored.
    """
    tok = tokenize(lines).where(F.col("n_tokens") >= 3)
    src = parse_integer(F.col("tokens")[0])
    dst = parse_integer(F.col("tokens")[1])
    weight = parse_decimal(F.col("tokens")[2])
    return tok.select("file", "line_no", "value", "tokens", src.alias("src"), dst.alias("dst"),
                      weight.alias("weight"),
                      (src.isNotNull() & dst.isNotNull() & weight.isNotNull()).alias("parsed"))


def edge_lines(lines: DataFrame) -> DataFrame:
    """Typed edges ``(file, line_no, src, dst, weight)``; parallel edges and self-loops stay."""
    return parse_edge_lines(lines).where("parsed").select("file", "line_no", "src", "dst", "weight")


def bad_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines of three or more tokens that do not parse, for the quarantine."""
    return parse_edge_lines(lines).where(~F.col("parsed")).select("file", "line_no", "value")


def headers(lines: DataFrame) -> DataFrame:
    """Declared counts per file: the first one-token line is V, the second the edge count.

    Only files with at least one one-token line appear.  The declared edge count is
    reported as written, even when it disagrees with the edge lines.
    """
    one = (tokenize(lines).where(F.col("n_tokens") == 1)
           .select("file", "line_no", F.col("tokens")[0].alias("tok")))
    first = one.groupBy("file").agg(F.min("line_no").alias("_first"),
                                    F.min_by("tok", "line_no").alias("_v"))
    second = (one.join(first.select("file", "_first"), "file")
              .where(F.col("line_no") > F.col("_first"))
              .groupBy("file").agg(F.min_by("tok", "line_no").alias("_e")))
    return (first.join(second, "file", "left")
            .select("file", parse_integer(F.col("_v")).alias("n_vertices"),
                    parse_integer(F.col("_e")).alias("n_edges")))
