"""Streaming ingest of event export lines into a typed event table keyed by event id.

The stream types each line as it arrives and appends it to a Parquet table, invalid lines with their
reason in a partition of their own.  Spark's file sink logs which files belong to finished batches, so a
restart neither loses nor doubles rows.  The upsert happens on reading: of each event id, the version with
the greatest date added (null lowest), then the latest fetch time, then the greatest line text counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import scratch_path
from meridian.sources import events as EV
from meridian.sources.tables import SCHEMAS, table_path

EVENT_COLUMNS = ["event_id", "event_date", "date_added", "goldstein_scale", "num_mentions", "num_sources",
                 "num_articles", "avg_tone", "actor1_lat", "actor1_long", "actor2_lat", "actor2_long",
                 "action_lat", "action_long", "label", "source_file", "fetched_at"]


def _event_columns() -> list:
    return ["event_id",
            F.try_to_date(EV.field(1), "yyyyMMdd").alias("event_date"),
            F.try_to_date(EV.field(56), "yyyyMMdd").alias("date_added"),
            *[F.col(c) for c in EVENT_COLUMNS[3:14]],
            F.col("label").cast("int").alias("label"), "source_file", "fetched_at", "value"]


def typed_events(lines: DataFrame) -> DataFrame:
    """Valid lines as typed event rows, keeping the raw text for tie-breaking."""
    return EV.valid_events(lines).select(*_event_columns())


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per event id: greatest date added (null lowest), then fetch time, then text."""
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "date_added", "fetched_at")]
    packed = F.struct("date_added", "fetched_at", "value", *others)
    best = rows.groupBy("event_id").agg(F.max(packed).alias("_b"))
    return best.select("event_id", *[F.col(f"_b.{c}").alias(c) for c in ("date_added", "fetched_at", "value", *others)])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _stored_columns(lines: DataFrame) -> DataFrame:
    """What the table keeps of each line; ``part`` is the partition it goes to."""
    part = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    return EV.typed_lines(lines).select(*_event_columns(), "reason", part.alias("part"))


def _read_stored(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    schema = _stored_columns(spark.createDataFrame([], SCHEMAS["event_lines"])).schema
    return spark.read.schema(schema).parquet(table_dir).where(F.col("part") == part)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of each event id among the valid lines ingested so far."""
    return latest_versions(_read_stored(spark, table_dir, "valid")).select(*EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The invalid lines ingested so far, with their reason; repeats kept."""
    return _read_stored(spark, table_dir, "invalid").select("source_file", "fetched_at", "value", "reason")


def stream_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """A stream of the event lines in the Parquet files that land in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS["event_lines"]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def table_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder and file pattern under which a stream finds ``event_lines``.

    The table is one file or a folder of part files; a stream reads folders only.
    """
    source = table_path(data_dir, "event_lines")
    path, fs = _hadoop_fs(spark, source)
    return (source, None) if fs.getFileStatus(path).isDirectory() else os.path.split(source)


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 file_glob: str | None = None):
    """Start the streaming ingest over the Parquet files landing in ``source_dir``.

    Files are taken oldest first; ``file_glob`` narrows which file names count.
    ``table_dir`` and ``checkpoint_location`` belong together: a restart names both again.
    Returns the running query.
    """
    stream = stream_lines(spark, source_dir, max_files_per_trigger, file_glob)
    writer = (_stored_columns(stream).writeStream.format("parquet").partitionBy("part").option("path", table_dir)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_event_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ingest over everything available in ``event_lines`` and return the event table."""
    out = output_dir or scratch_path(spark, "event-ingest")
    source, file_glob = table_source(spark, data_dir)
    query = start_ingest(spark, source, os.path.join(out, "events"), os.path.join(out, "_stream_checkpoint"), file_glob=file_glob)
    query.awaitTermination()
    return read_event_table(spark, os.path.join(out, "events"))
