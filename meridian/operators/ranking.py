"""Distributed ranks and dense id ranges that never put a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when ranking inside large groups, and ids per chunk when expanding ranges.
RANK_BLOCK = 1 << 20
RANGE_CHUNK = 1 << 20


def rank_within(df: DataFrame, group_cols: list[str], order_col: str, out_col: str = "rank",
                block: int = RANK_BLOCK) -> DataFrame:
    """Zero-based rank of each row by ``order_col`` inside its group.

    ``order_col`` must be a distinct integer per group (a line number).  Rows are
    cut into blocks of ``order_col // block``; a small table of per-block counts
    gives each block its offset, and a window ranks rows only inside a block.  So
    a group of any size is spread over many tasks.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    counts = blocked.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_blk", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    return (blocked.join(offsets, [*group_cols, "_blk"])
            .withColumn(out_col, (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint"))
            .drop("_blk", "_off"))


def id_range(df: DataFrame, count_col: str, out_col: str = "id", chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per id in ``0 .. count-1`` for each input row, keeping the other columns.

    Ranges are first cut into chunks and the chunks are spread over the cluster
    before the ids are generated, so one huge range does not fill one task.
    """
    chunks = (df.where(F.col(count_col) > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk))))
              .repartition("_chunk", *[c for c in df.columns if c != count_col][:1]))
    lo = F.col("_chunk") * chunk
    hi = F.least(F.col(count_col), lo + chunk) - 1
    return chunks.withColumn(out_col, F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint")))).drop("_chunk")
