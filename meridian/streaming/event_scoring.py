"""Severity of event reports as they arrive, from a model that is trained once and kept.

``output_dir`` holds the fitted model, the scored reports and the progress of the stream.  A later run with the
same folder loads the model and goes on after the last report it scored; Spark's file sink keeps a stop
from losing or doubling rows.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import classification as C
from meridian.session import materialize, scratch_path
from meridian.sources import events as EV
from meridian.sources.tables import read_table
from meridian.streaming.event_ingest import stream_lines, table_source

DEFAULT_START = "2024-06-01T00:00:00Z"
SCORE_SCHEMA = ("event_id bigint, source_file string, fetched_at timestamp, label int, prediction int, value string, "
                "reason string, part string")


def train_severity_model(lines: DataFrame) -> LogisticRegressionModel:
    """The logistic severity model, fitted on all valid ``lines``."""
    rows = materialize(EV.valid_events(lines).select(C.nominal_label(F.col("label")), C.feature_vector(EV.FEATURES).alias("features")))
    if rows.isEmpty():
        raise ValueError("there are no valid event lines to train on")
    return C.train_logistic(rows)


def score_lines(lines: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Each line with its predicted severity, and its true one where it has a score.

    Lines that cannot be scored carry a ``reason`` instead of a prediction, and go to a ``part`` of their own.
    """
    typed = EV.typed_lines(lines, scored=False).fillna(0, EV.FEATURES)
    scored = model.transform(typed.withColumn("features", C.feature_vector(EV.FEATURES)))
    fine = F.col("reason").isNull()
    return scored.select(
        "event_id", "source_file", "fetched_at", F.col("label").cast("int").alias("label"),
        F.when(fine, F.col("prediction").cast("int")).alias("prediction"), F.when(~fine, F.col("value")).alias("value"),
        "reason", F.when(fine, F.lit("scored")).otherwise(F.lit("unfit")).alias("part"))


def score_incoming_events(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                          output_dir: str | None = None) -> DataFrame:
    """Train on the event lines fetched before ``start``, then score those fetched from then on as a stream.

    One row per line that can be scored, later versions of an event included.  ``label`` is null where the report
    has no readable score.  ``output_dir`` also keeps the lines that cannot be scored, with the reason.
    """
    out = output_dir or scratch_path(spark, "event-scores")
    model_dir, table_dir, progress = (os.path.join(out, name) for name in ("model", "scores", "_stream_checkpoint"))
    since = F.to_timestamp(F.lit(start))
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(model_dir, "data/_SUCCESS")
    if not finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(finished):
        train_severity_model(read_table(spark, data_dir, "event_lines").where(F.col("fetched_at") < since)).save(model_dir)
    source, file_glob = table_source(spark, data_dir)
    arriving = stream_lines(spark, source, file_glob=file_glob).where(F.col("fetched_at") >= since)
    (score_lines(arriving, LogisticRegressionModel.load(model_dir))
     .writeStream.format("parquet").partitionBy("part").option("path", table_dir).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.schema(SCORE_SCHEMA).parquet(table_dir).where("part = 'scored'")
            .select("event_id", "source_file", "fetched_at", "label", "prediction"))
