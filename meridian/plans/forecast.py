"""Weekly forecasts of where conflict will grow, from what had been reported by then.

Event reports arrive late and are revised.  So each version of an event counts from the first Monday after it was
fetched until a better one replaces it, as plus and minus one in its country and week.  The sums of these changes up to any
Monday give the counts as they were known then, and no forecast sees a later report.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.session import materialize
from meridian.sources import events as EV
from meridian.sources.tables import read_table
from meridian.streaming.event_ingest import typed_events

# Weeks are numbered from this Monday.
FIRST_MONDAY = "1970-01-05"
RECENT_WEEKS = 4
TREES, DEPTH, SEED = 100, 4, 0
FEATURES = ["level", *[f"week_{k}" for k in range(1, RECENT_WEEKS + 1)]]


def _week(day: Column) -> Column:
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY).cast("date")) / 7).cast("int")


def _monday(week: Column) -> Column:
    return F.date_add(F.lit(FIRST_MONDAY).cast("date"), week * 7)


def event_changes(lines: DataFrame) -> DataFrame:
    """``(country, event_date, conflict, known, sign, current)``: what each version of an event adds and takes away.

    ``known`` is the first week that starts after the version was fetched (UTC); ``current`` marks the versions that stand.
    """
    # Days are counted from the epoch, a Thursday, so that the session's time zone does not matter.
    known = (F.floor((F.floor(F.unix_micros("fetched_at") / 86_400_000_000) - 4) / 7) + 1).cast("int")
    version = F.struct("date_added", "fetched_at", "value", "event_date", "label")
    best = (typed_events(lines).withColumn("known", known).groupBy("event_id", "known").agg(F.max(version).alias("version")))
    order = Window.partitionBy("event_id").orderBy("known")
    best = best.withColumn("version", F.max("version").over(order)).withColumn("before", F.lag("version").over(order))
    last = F.lead("known").over(order).isNull()
    sides = F.array(F.struct(F.col("version").alias("v"), F.lit(1).alias("sign"), last.alias("current")),
                    F.struct(F.col("before").alias("v"), F.lit(-1).alias("sign"), F.lit(False).alias("current")))
    rows = (best.withColumn("sides", sides).select("known", F.explode("sides").alias("s")).where("s.v is not null")
            .select("known", "s.sign", "s.current", "s.v.value", "s.v.event_date", "s.v.label"))
    return (EV.with_fields(rows).select(EV.field(51).alias("country"), "event_date", (F.col("label") >= 1).cast("int").alias("conflict"),
                                        "known", "sign", "current")
            .where("country != '' and event_date is not null"))


def _with_growth(grid: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """``grid`` (country, week) and whether ``counts`` (country, event_week, n) holds more conflict that week than the week before."""
    change = (counts.select("country", F.explode(F.array(F.struct(F.col("event_week").alias("week"), F.col("n").alias("n")),
                                                         F.struct((F.col("event_week") + 1).alias("week"), (-F.col("n")).alias("n")))).alias("c"))
              .groupBy("country", "c.week").agg((F.sum("c.n") > 0).alias(name)))
    return grid.join(change, ["country", "week"], "left").withColumn(name, F.coalesce(name, F.lit(False)))


def _forecasts(model: str, train: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the probability of growth; the share of growth where ``train`` shows only one outcome."""
    shares = train.agg(F.count(F.lit(1)).alias("n"), F.avg("grows").alias("share")).first()
    if shares["share"] in (None, 0.0, 1.0):
        return targets.withColumn("probability", F.lit(0.5 if shares["share"] is None else shares["share"]))
    kinds = {"naive_bayes": NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="grows"),
             "forest": RandomForestClassifier(featuresCol="features", labelCol="grows", numTrees=TREES, maxDepth=DEPTH, seed=SEED)}
    # The copy lacks the training summary, which refers to the session; tasks cannot take that once it has observed a query.
    return kinds[model].fit(train).copy().transform(targets).withColumn("probability", vector_to_array("probability")[1])


def error_rates(forecasts: DataFrame) -> DataFrame:
    """``(model, n, error_rate)`` over the weeks whose outcome is known."""
    wrong = (F.col("forecast") != F.col("actual")).cast("double")
    return forecasts.where("actual is not null").groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(wrong).alias("error_rate"))


def forecast_country_conflict(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each country, whether it will see more conflict events than the week before, by two models.

    Of the full weeks in the data, the models learn from the earlier ones, as they were known when the later half began, and forecast
    every week of that half and the one after it, each from the reports fetched before it starts.  ``actual`` is what the
    reports say today, null for the last week.  ``output_dir`` receives the error rates.
    """
    schema = "model string, country string, week date, actual boolean, forecast boolean, probability double"
    changes = materialize(event_changes(read_table(spark, data_dir, "event_lines")), as_table=True)
    span = changes.where("current").agg(F.min("event_date").alias("low"), F.max("event_date").alias("high"))
    # The first full week, and the one after the last.
    low, end = span.select(_week(F.date_add("low", 6)), _week(F.date_add("high", 1))).first()
    if low is None or end <= low:
        return spark.createDataFrame([], schema)
    start = end - (end - low) // 2
    # One row for each country, week of events and week of reports.
    counts = materialize(changes.groupBy("country", _week(F.col("event_date")).alias("event_week"), "known")
                         .agg(F.sum(F.col("sign") * F.col("conflict")).alias("n")))
    countries = changes.where("current").select("country").distinct()
    grid = countries.withColumn("week", F.explode(F.sequence(F.lit(low + 1), F.lit(end))))
    # What was known of the weeks before each week when it started.
    seen = (counts.where(F.greatest(F.col("known"), F.col("event_week") + 1) <= end)
            .withColumn("week", F.explode(F.sequence(F.greatest(F.col("known"), F.col("event_week") + 1), F.lit(end)))))
    recent = [F.sum(F.when(F.col("week") - F.col("event_week") == k, F.col("n")).otherwise(0)).alias(f"n_{k}") for k in range(1, RECENT_WEEKS + 1)]
    seen = seen.where(F.col("event_week") >= low).groupBy("country", "week").agg(F.sum("n").alias("total"), *recent)
    usual = F.coalesce("total", F.lit(0)) / (F.col("week") - low)
    features = (grid.join(seen, ["country", "week"], "left").withColumn("level", F.log1p(usual))
                .withColumns({f"week_{k}": F.log1p(F.coalesce(f"n_{k}", F.lit(0))) - F.log1p(usual) for k in range(1, RECENT_WEEKS + 1)}))
    features = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features).select("country", "week", "features"))
    by_then = counts.where(F.col("known") <= start).groupBy("country", "event_week").agg(F.sum("n").alias("n"))
    heard_of = changes.where(F.col("known") <= start).groupBy("country").agg(F.sum("sign").alias("n")).where("n > 0")
    train = materialize(_with_growth(features.where(F.col("week") < start).join(heard_of, "country", "left_semi"), by_then, "grows")
                        .withColumn("grows", F.col("grows").cast("double")))
    today = counts.groupBy("country", "event_week").agg(F.sum("n").alias("n"))
    targets = _with_growth(features.where(F.col("week") >= start), today, "actual").withColumn("actual", F.when(F.col("week") < end, F.col("actual")))
    found = [_forecasts(model, train, targets).select(F.lit(model).alias("model"), "country", _monday(F.col("week")).alias("week"), "actual",
                                                      (F.col("probability") > 0.5).alias("forecast"), "probability")
             for model in ("naive_bayes", "forest")]
    result = found[0].unionByName(found[1])
    if output_dir is not None:
        error_rates(result).write.mode("overwrite").parquet(os.path.join(output_dir, "error_rates"))
    return result
