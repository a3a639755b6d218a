"""Readers for the Parquet tables the jobs run on, with declared schemas.

Every table is read with an explicit schema so that a job never depends on
inference, and only the columns a job selects are read (Parquet column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables, as DDL strings.
SCHEMAS = {
    "road_vertices": "vertex_id BIGINT, name STRING",
    "road_edges": "src BIGINT, dst BIGINT, weight DOUBLE",
    "route_requests": "request_id BIGINT, source_id BIGINT, target_id BIGINT, requested_at TIMESTAMP",
    "ewd_lines": "file STRING, line_no BIGINT, value STRING",
    "section_lines": "file STRING, line_no BIGINT, value STRING",
    "report_lines": "file STRING, line_no BIGINT, value STRING",
    "adjacency_maps": "graph_id BIGINT, vertex STRING, "
                      "neighbors ARRAY<STRUCT<neighbor: STRING, weight: DOUBLE>>",
    "event_lines": "source_file STRING, fetched_at TIMESTAMP, value STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files into ``(file, line_no, value)`` rows, numbering lines from 1.

    Each file split is read by one task, which sees its lines in order, so a row's
    position inside its split is its position minus the split's first position.
    A small table of per-split line counts gives each split its offset in the file.
    No task ever holds a whole file, so very large files number in parallel.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"), "value"))
    splits = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["file", "_block"])
            .select("file", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    "value"))
