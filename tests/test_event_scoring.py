import os

import pytest
from pyspark.sql import functions as F

from meridian.sources import events as EV
from meridian.streaming.event_scoring import DEFAULT_START, score_incoming_events


def test_later_lines_are_scored_once_by_the_kept_model(spark, tiny, scratch):
    # The given lines, and made-up copies of some later ones without a score.
    lines = spark.read.parquet(os.path.join(tiny, "event_lines.parquet"))
    late = lines.where(F.col("fetched_at") >= F.to_timestamp(F.lit(DEFAULT_START)))
    fields = F.split("value", "~")
    without_score = F.concat(F.slice(fields, 1, 30), F.array(F.lit("none")), F.slice(fields, 32, 100))
    unscored = (EV.valid_events(late).orderBy("event_id", "value").limit(20)
                .select("source_file", "fetched_at", F.array_join(without_score, "~").alias("value")))
    table = os.path.join(scratch, "event_lines.parquet")
    lines.select("source_file", "fetched_at", "value").unionByName(unscored).write.parquet(table)
    out = os.path.join(scratch, "out")
    first = score_incoming_events(spark, scratch, output_dir=out).collect()
    assert len(first) == EV.valid_events(late).count() + EV.typed_lines(late, scored=False).where(
        "reason is null and goldstein_scale is null").count() + 20
    labelled = [r for r in first if r.label is not None]
    assert len(first) - len(labelled) >= 20 and all(0 <= r.prediction <= 6 for r in first)
    labels = [r.label for r in labelled]
    share = max(map(labels.count, set(labels))) / len(labels)
    assert sum(r.label == r.prediction for r in labelled) / len(labelled) >= share - 0.05

    # A line that arrives later is added, and changes nothing else.
    unscored.limit(1).write.mode("append").parquet(table)
    again = score_incoming_events(spark, scratch, output_dir=out).collect()
    assert len(again) == len(first) + 1 and not set(first) - set(again)


def test_training_needs_earlier_lines(spark, tiny):
    with pytest.raises(ValueError, match="no valid event lines"):
        score_incoming_events(spark, tiny, start="1999-01-01T00:00:00Z")
