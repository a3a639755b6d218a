"""Weekly conflict forecasts: what they may know, their outcomes and their accuracy."""

import collections
import datetime

from pyspark.sql import Observation
from pyspark.sql import functions as F

from meridian.plans import forecast
from meridian.sources.tables import read_table
from meridian.streaming.event_ingest import latest_versions, typed_events


def _forecasts(spark, lines, folder):
    lines.write.parquet(str(folder / "event_lines.parquet"))
    return {(r.model, r.country, r.week): r for r in forecast.forecast_country_conflict(spark, str(folder)).collect()}


def test_forecasts(spark, data_root, tmp_path):
    # As after any job that counts rows on the way, in the same session.
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    lines = read_table(spark, f"{data_root}/sf0.01", "event_lines").cache()
    rows = _forecasts(spark, lines, tmp_path / "all")
    # Outcomes, counted in plain Python.
    kept = latest_versions(typed_events(lines)).where("event_date is not null").select("event_date", "label", "value").collect()
    events = [(r.value.lower().split("~")[51], r.event_date, r.label) for r in kept]
    events = [(c, d - datetime.timedelta(d.weekday()), d, label) for c, d, label in events if c]
    n = collections.Counter((c, week) for c, week, _, label in events if label)
    first, last = min(e[2] for e in events), max(e[2] for e in events)
    week = datetime.timedelta(7)
    weeks = sorted({e[1] for e in events if e[1] >= first and e[1] + week - datetime.timedelta(1) <= last})
    targets = weeks[len(weeks) - len(weeks) // 2:]
    want = {(m, c, w): n[c, w] > n[c, w - week] for m in ("naive_bayes", "forest") for c in {e[0] for e in events} for w in targets}
    want |= {(m, c, weeks[-1] + week): None for m, c, _ in want}
    assert {key: r.actual for key, r in rows.items()} == want
    for model in ("naive_bayes", "forest"):
        known = [r for r in rows.values() if r.model == model and r.actual is not None]
        commoner = max(collections.Counter(r.actual for r in known).values())
        assert sum(r.forecast == r.actual for r in known) >= commoner - 0.05 * len(known)
    # Lines fetched later change the outcomes at most, never an earlier forecast.
    cut = targets[3]
    late = F.col("fetched_at") >= F.lit(cut.isoformat()).cast("timestamp")
    changed = lines.where(~late).unionByName(lines.where(late).withColumn("value", F.regexp_replace("value", "^(([^~]*~){30})[^~]*", "$1-9.5")))
    # A country that no earlier line names.
    new = F.regexp_replace(F.regexp_replace("value", "^(([^~]*~){51})[^~]*", "$1zz"), "^[^~]*", "999999999")
    changed = changed.unionByName(lines.where(late).limit(1).withColumn("value", new))
    other = _forecasts(spark, changed, tmp_path / "changed")
    early = [key for key in rows if key[2] <= cut]
    assert early and all(abs(rows[key].probability - other[key].probability) < 1e-9 for key in early)
    assert any(rows[key].probability != other[key].probability for key in rows)


def test_without_a_full_week(spark, data_root, tmp_path):
    assert _forecasts(spark, read_table(spark, f"{data_root}/sf0.001", "event_lines").limit(0), tmp_path) == {}
