import hashlib
import os
import time

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from meridian.functions.severity import severity_class
from meridian.plans import events, events_sql
from meridian.sources import events as EV
from meridian.streaming import event_ingest as ingest
from tests.sqlcheck import assert_same, duck

LINE_SCHEMA = "source_file string, fetched_at timestamp, value string"


def _record(event_id="1", score="-9.5", mentions="12", lat1="10.5", date_added="20240301", extra=None):
    """A made-up 58-field event line with chosen values at the used positions."""
    f = [""] * 58
    f[0], f[1], f[5], f[6] = event_id, "20240301", "ABC", '"Quoted'
    f[30], f[31], f[32], f[33], f[34] = score, mentions, "3", "10", "-4.25"
    f[39], f[40], f[46], f[47], f[53], f[54] = lat1, "20.5", "-30.0", "40.0", "50.25", "-60.75"
    f[56] = date_added
    for k, v in (extra or {}).items():
        f[k] = v
    return "~".join(f)


def test_severity_boundaries(spark):
    scores = [-10.1, -10.0, -9.01, -9.0, -8.0, -7.0, -6.0, -5.0, -4.01, -4.0, 10.0, float("nan"), None]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = [r.c for r in df.select(severity_class(F.col("score")).alias("c")).collect()]
    assert got == [0, 6, 6, 5, 4, 3, 2, 1, 1, 0, 0, 0, None]


def test_typed_record_and_quarantine(spark):
    import datetime
    t = datetime.datetime(2024, 3, 1, 1, 0, 0)
    good = _record()
    lines = spark.createDataFrame([
        ("a", t, good),
        ("a", t, _record(mentions="7.0")),
        ("a", t, _record(lat1="")),
        ("a", t, "~".join(good.split("~")[:54])),
        ("a", t, "~".join(good.split("~")[:55])),
    ], LINE_SCHEMA)
    typed = EV.typed_records(lines).collect()[0]
    assert (typed.goldstein_scale, typed.num_mentions, typed.actor1_lat, typed.f5, typed.f6) == \
        (-9.5, 12, 10.5, "abc", '"quoted')
    reasons = [r.reason for r in EV.quarantine(lines).collect()]
    assert sorted(reasons) == ["bad_number", "bad_number", "too_few_fields"]
    valid = EV.valid_events(lines).collect()
    assert [r.label for r in valid] == [6, 6]


@pytest.mark.parametrize("job,sql", [
    (events.event_record_quarantine, events_sql.QUARANTINE_SQL),
    (events.event_severity_distribution, events_sql.SEVERITY_DISTRIBUTION_SQL),
    (events.keyed_event_split, events_sql.KEYED_SPLIT_SQL),
    (events.split_class_counts, events_sql.SPLIT_CLASS_COUNTS_SQL),
    (events.index_categories, events_sql.CATEGORY_INDEX_SQL),
    (events.event_severity_by_country, events_sql.SEVERITY_BY_COUNTRY_SQL),
    (events.late_event_arrivals, events_sql.LATE_ARRIVALS_SQL),
], ids=["quarantine", "distribution", "split", "class_counts", "categories", "by_country", "late"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_jobs_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_one_hot_blocks(spark, tiny):
    index = events.index_categories(spark, tiny).collect()
    width = len(index) + 10
    rows = events.one_hot_event_features(spark, tiny).collect()
    assert rows and all(len(r.features) == width for r in rows)
    sizes = {}
    for r in index:
        sizes[r.column] = sizes.get(r.column, 0) + 1
    for r in rows[:50]:
        pos = 0
        for c in EV.CATEGORICAL_FIELDS:
            assert sum(r.features[pos:pos + sizes[c]]) == 1.0
            pos += sizes[c]


def test_one_hot_vectors_are_sparse_and_equal_the_features(spark, tiny):
    lines = spark.read.parquet(os.path.join(tiny, "event_lines.parquet"))
    vectors = [(r.event_id, r.features) for r in events.with_one_hot_vectors(EV.valid_events(lines)).select("event_id", "features").collect()]
    assert max(v.numNonzeros() for _, v in vectors) <= 16 and all(isinstance(v, SparseVector) for _, v in vectors)
    dense = [(r.event_id, [0.0 if x != x else x for x in r.features]) for r in events.one_hot_event_features(spark, tiny).collect()]
    assert sorted((i, v.toArray().tolist()) for i, v in vectors) == sorted(dense)


def test_forest_on_one_hot_features_beats_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    # Fewer trees than the production default keep this test short.
    row = events.classify_events_forest_one_hot(spark, data_dir, num_trees=20).first()
    labels = [r.label for r in events.keyed_event_split(spark, data_dir).where("side = 'test'").collect()]
    assert row.n_test == len(labels) and row.accuracy >= max(map(labels.count, set(labels))) / len(labels)


def test_models_beat_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    # Fewer trees than the production default keep this test short; the settings are otherwise the same.
    rows = {r.model: r for r in events.compare_severity_models(spark, data_dir, num_trees=20).collect()}
    assert set(rows) == {"logistic", "forest"}
    for r in rows.values():
        assert r.n_train > 0 and r.n_test > 0 and r.accuracy >= r.majority_share
        assert abs(r.error_rate - r.n_wrong / r.n_test) < 1e-12
    cm = events.event_confusion_matrix(spark, data_dir, num_trees=20).collect()
    assert sum(r.n for r in cm) == rows["forest"].n_test
    assert all(0 <= r.prediction <= 6 and 0 <= r.label <= 6 for r in cm)
    assert sum(r.n for r in cm if r.label != r.prediction) == rows["forest"].n_wrong


def test_labeled_points_declare_seven_classes(spark, tiny):
    df = events.labeled_event_points(spark, tiny)
    meta = df.schema["label"].metadata
    assert meta["ml_attr"]["num_vals"] == 7
    assert all(len(r.features) == 10 for r in df.take(20))


def test_ingest_keeps_latest_version_and_sets_invalid_lines_aside(spark, scratch):
    import datetime
    t1 = datetime.datetime(2024, 3, 1, 1, 0, 0)
    t2 = datetime.datetime(2024, 3, 5, 1, 0, 0)
    source, table, progress = (os.path.join(scratch, name) for name in ("lines", "events", "progress"))
    first = [("d1", t1, _record(event_id="5", mentions="3", date_added="20240301")),
             ("d1", t1, _record(event_id="6", mentions="4", date_added="20240301")), ("d1", t1, "short~line")]
    second = [("d2", t2, _record(event_id="5", mentions="9", date_added="20240304")),
              ("d2", t2, _record(event_id="6", mentions="1", date_added=""))]
    for rows in (first, second):
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(source)
        ingest.start_ingest(spark, source, table, progress).awaitTermination()
    got = {r.event_id: (r.num_mentions, r.source_file) for r in ingest.read_event_table(spark, table).collect()}
    assert got == {5: (9, "d2"), 6: (4, "d1")}
    assert [r.reason for r in ingest.read_quarantine(spark, table).collect()] == ["too_few_fields"]


def test_stream_restart_neither_loses_nor_doubles(spark, tiny, scratch):
    out = os.path.join(scratch, "ingest")
    once = ingest.ingest_event_files(spark, tiny, output_dir=out)
    n = once.count()
    again = ingest.ingest_event_files(spark, tiny, output_dir=out)
    assert again.count() == n == once.select("event_id").distinct().count()
    con = duck(tiny)
    want = con.execute(events_sql.KEYED_SPLIT_SQL).fetchall()
    assert n == len({r[0] for r in want})


def test_stopped_stream_goes_on_to_the_same_table(spark, tiny, scratch):
    source, table, progress = (os.path.join(scratch, name) for name in ("lines", "events", "progress"))
    spark.read.parquet(os.path.join(tiny, "event_lines.parquet")).repartition(6).write.parquet(source)
    query = ingest.start_ingest(spark, source, table, progress, max_files_per_trigger=1, available_now=False)
    while query.lastProgress is None:
        time.sleep(0.05)
    query.stop()
    ingest.start_ingest(spark, source, table, progress).awaitTermination()
    lines = spark.read.parquet(source)
    for got, want in ((ingest.read_event_table(spark, table), ingest.latest_versions(ingest.typed_events(lines)).select(*ingest.EVENT_COLUMNS)),
                      (ingest.read_quarantine(spark, table), EV.quarantine(lines))):
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()


def test_ingest_reads_a_table_of_several_part_files(spark, tiny, scratch):
    import os

    from meridian.streaming.event_ingest import ingest_event_files

    parts = os.path.join(scratch, "event_lines.parquet")
    spark.read.parquet(os.path.join(tiny, "event_lines.parquet")).repartition(3).write.parquet(parts)
    got = {tuple(map(str, r)) for r in ingest_event_files(spark, scratch).select("event_id").collect()}
    want = {tuple(map(str, r)) for r in ingest_event_files(spark, tiny).select("event_id").collect()}
    assert got == want and got
