"""Jobs over raw news-event lines: validation, typing, severity classes, splits and models."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.severity import NUM_CLASSES
from meridian.operators import classification as C
from meridian.operators.broadcast import maybe_broadcast
from meridian.operators.hotspots import crowded_regions
from meridian.operators.phases import fit_phases, next_label_chances, sequence_parts
from meridian.session import materialize
from meridian.sources import events as EV
from meridian.sources.events import SEPARATOR
from meridian.sources.tables import read_table
from meridian.streaming.event_ingest import latest_versions, typed_events

SIDES = ("train", "test")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines")


def _label_frame(spark: SparkSession) -> DataFrame:
    return spark.range(NUM_CLASSES).select(F.col("id").cast("int").alias("label"))


def event_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot yield the features and label, with the reason."""
    return EV.quarantine(_lines(spark, data_dir))


def typed_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line whole: numeric fields typed, the others as lower-case text by position."""
    return EV.typed_records(_lines(spark, data_dir))


def event_severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of valid lines in each of the seven severity classes (all seven listed)."""
    counts = EV.valid_events(_lines(spark, data_dir)).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    rows = _label_frame(spark).join(counts, "label", "left").select(
        "label", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return rows.select("label", "n", F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share"))


def split_events(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Valid events with their keyed side."""
    return EV.valid_events(lines).withColumn("side", C.keyed_side(F.col("event_id"), seed))


def keyed_event_split(spark: SparkSession, data_dir: str, seed: int = 0, output_dir: str | None = None) -> DataFrame:
    """Every valid line's side by a repeatable hash of its event id; optionally written per side."""
    result = split_events(_lines(spark, data_dir), seed).select("event_id", "label", "side")
    if output_dir is not None:
        result.write.mode("overwrite").partitionBy("side").parquet(output_dir)
        result = spark.read.parquet(output_dir).select("event_id", "label", "side")
    return result


def split_class_counts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Class balance of the two halves: fourteen rows, empty classes included."""
    counts = (split_events(_lines(spark, data_dir), seed)
              .groupBy("side", "label").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame([(s, k) for s in SIDES for k in range(NUM_CLASSES)], "side string, label int")
    return (grid.join(counts, ["side", "label"], "left")
            .select("side", "label", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def labeled_event_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as labelled points: the class (declared nominal, seven values) and ten features."""
    valid = EV.valid_events(_lines(spark, data_dir))
    label = F.col("label").alias("label", metadata=C.NOMINAL_LABEL)
    return valid.select("event_id", label, F.array(*[F.col(c).cast("double") for c in EV.FEATURES]).alias("features"))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based index of each categorical field's distinct texts, in code-point order."""
    return _category_index(EV.valid_events(_lines(spark, data_dir)))


def _category_values(valid: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), EV.field(int(c[1:])).alias("value"))
                      for c in EV.CATEGORICAL_FIELDS])
    return valid.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def _category_index(valid: DataFrame) -> DataFrame:
    distinct = _category_values(valid).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("index"))


def _with_category_numbers(valid: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Valid events with ``<field>_index`` for each categorical field, and the size of each field's vocabulary.

    The vocabulary of each field is small (country and event codes), so each field's index is checked for
    size and broadcast; every row then finds its six numbers without a shuffle.
    """
    index = materialize(_category_index(valid))
    sizes = {r["column"]: r["n"] for r in index.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = valid
    for c in EV.CATEGORICAL_FIELDS:
        numbers = index.where(F.col("column") == c).select(F.col("value").alias(f"{c}_value"), F.col("index").alias(f"{c}_index"))
        rows = rows.withColumn(f"{c}_value", EV.field(int(c[1:]))).join(maybe_broadcast(numbers), f"{c}_value", "left")
    return rows, sizes


def one_hot_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors with a full one-hot block per categorical field, then the numeric features."""
    rows, sizes = _with_category_numbers(EV.valid_events(_lines(spark, data_dir)))
    blocks = [F.concat(F.array_repeat(F.lit(0.0), F.col(f"{c}_index")), F.array(F.lit(1.0)),
                       F.array_repeat(F.lit(0.0), F.lit(sizes.get(c, 0) - 1) - F.col(f"{c}_index")))
              for c in EV.CATEGORICAL_FIELDS]
    numeric = F.array(*[F.col(c).cast("double") for c in EV.FEATURES])
    return rows.select("event_id", F.col("label").cast("int").alias("label"), F.concat(*blocks, numeric).alias("features"))


def with_one_hot_vectors(valid: DataFrame) -> DataFrame:
    """Valid events with the same features as a sparse vector, whose size does not depend on the vocabularies.

    The models take no NaN, which valid event lines may hold; it counts as 0.
    """
    rows, sizes = _with_category_numbers(valid)
    # The declared number of values spares the encoder a pass over the rows.
    numbers = {f"{c}_index": F.col(f"{c}_index").alias(f"{c}_index", metadata={
        "ml_attr": {"type": "nominal", "num_vals": max(sizes.get(c, 0), 1), "name": c}}) for c in EV.CATEGORICAL_FIELDS}
    rows = rows.withColumns(numbers | {f"{c}_number": F.nanvl(F.col(c).cast("double"), F.lit(0.0)) for c in EV.FEATURES})
    blocks = [f"{c}_block" for c in EV.CATEGORICAL_FIELDS]
    encoder = OneHotEncoder(inputCols=list(numbers), outputCols=blocks, dropLast=False)
    assembler = VectorAssembler(inputCols=[*blocks, *[f"{c}_number" for c in EV.FEATURES]], outputCol="features")
    return assembler.transform(encoder.fit(rows).transform(rows))


# ---- models ----

def prepared_split(lines: DataFrame, seed: int = 0, one_hot: bool = False) -> DataFrame:
    """Valid lines with side, nominal label and feature vector, computed once and kept."""
    valid = split_events(lines, seed)
    if one_hot:
        valid = with_one_hot_vectors(valid)
        features = F.col("features")
    else:
        features = C.feature_vector(EV.FEATURES)
    return materialize(valid.select("event_id", "side", C.nominal_label(F.col("label")),
                                    features.alias("features")))


def _fit_and_score(prepared: DataFrame, algorithm: str, num_trees: int = 1000, seed: int = 0):
    train = prepared.where(F.col("side") == "train")
    test = prepared.where(F.col("side") == "test")
    if algorithm == "logistic":
        model = C.train_logistic(train)
    else:
        model = C.train_forest(train, num_trees=num_trees, seed=seed)
    scored = model.transform(test).select("event_id", "label", "prediction")
    return model, scored


def _write_scored(scored: DataFrame, output_dir: str | None, name: str) -> None:
    if output_dir is not None:
        (scored.select("event_id", F.col("label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"))
         .write.mode("overwrite").parquet(os.path.join(output_dir, name)))


def _classify(spark: SparkSession, data_dir: str, algorithm: str, name: str, one_hot: bool = False,
              num_trees: int = 1000, output_dir: str | None = None) -> DataFrame:
    lines = _lines(spark, data_dir)
    if output_dir is not None:
        EV.quarantine(lines).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    prepared = prepared_split(lines, one_hot=one_hot)
    n_train = prepared.where(F.col("side") == "train").count()
    _, scored = _fit_and_score(prepared, algorithm, num_trees)
    scored = materialize(scored)
    _write_scored(scored, output_dir, f"scored_{name}")
    return C.evaluate(scored, name, n_train)


def classify_events_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Seven-class logistic model of severity; held-out counts, error rate and accuracy."""
    return _classify(spark, data_dir, "logistic", "logistic", output_dir=output_dir)


def classify_events_forest(spark: SparkSession, data_dir: str, num_trees: int = 1000,
                           output_dir: str | None = None) -> DataFrame:
    """Seven-class random forest of severity; held-out counts, error rate and accuracy."""
    return _classify(spark, data_dir, "forest", "forest", num_trees=num_trees, output_dir=output_dir)


def classify_events_forest_one_hot(spark: SparkSession, data_dir: str, num_trees: int = 1000) -> DataFrame:
    """Random forest on one-hot categorical blocks plus the numeric features."""
    return _classify(spark, data_dir, "forest", "forest_one_hot", one_hot=True, num_trees=num_trees)


def compare_severity_models(spark: SparkSession, data_dir: str, num_trees: int = 1000) -> DataFrame:
    """Both models on one parse and one keyed split, side by side with the majority-class share."""
    prepared = prepared_split(_lines(spark, data_dir))
    n_train = prepared.where(F.col("side") == "train").count()
    share = materialize(C.majority_share(prepared.where(F.col("side") == "test")))
    rows = []
    for algorithm in ("logistic", "forest"):
        _, scored = _fit_and_score(prepared, algorithm, num_trees)
        rows.append(materialize(C.evaluate(scored, algorithm, n_train)))
    both = rows[0].unionByName(rows[1]).withColumn("_one", F.lit(1))
    # ``share`` is a single row keyed like every model row.
    return both.join(F.broadcast(share.withColumn("_one", F.lit(1))), "_one").drop("_one")


def event_confusion_matrix(spark: SparkSession, data_dir: str, num_trees: int = 1000) -> DataFrame:
    """Held-out (label, prediction) counts of the forest model."""
    prepared = prepared_split(_lines(spark, data_dir))
    _, scored = _fit_and_score(prepared, "forest", num_trees)
    return (scored.groupBy(F.col("label").cast("int").alias("label"),
                           F.col("prediction").cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


# ---- monitoring reports ----

def event_severity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor-1 country code and severity class: number of valid lines and mean score.

    The conflict picture per country that the classifiers are trained on.  Country
    codes are skewed (one code can hold a large share of the lines), so the counts
    are combined map-side before the shuffle.  An empty code is kept as ''.
    """
    valid = EV.valid_events(_lines(spark, data_dir))
    return (valid.groupBy(EV.field(7).alias("country"), F.col("label").cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("goldstein_scale").alias("mean_score")))


LATE_MIN_DAYS = 30


def late_event_arrivals(spark: SparkSession, data_dir: str, min_days: int = LATE_MIN_DAYS) -> DataFrame:
    """Per export file: valid lines, lines added at least ``min_days`` after the event date, and the
    largest delay in days.  Late additions change past days' counts, so feeds that publish late
    are worth watching.  Lines without a readable date added count as not late."""
    valid = EV.valid_events(_lines(spark, data_dir))
    delay = F.datediff(F.try_to_date(EV.field(56), "yyyyMMdd"), F.try_to_date(EV.field(1), "yyyyMMdd"))
    return (valid.select("source_file", delay.alias("delay"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("delay") >= min_days).alias("n_late"),
                 F.max("delay").alias("max_delay_days")))


def latest_events(lines: DataFrame) -> DataFrame:
    """The kept version of every valid event, with its ``fields``; undated events are left out."""
    return EV.with_fields(latest_versions(typed_events(lines))).where("event_date is not null")


def hidden_conflict_phases(spark: SparkSession, data_dir: str, states: int = 3, output_dir: str | None = None) -> DataFrame:
    """Phases, such as calm and conflict, behind the course of events between each ordered pair of countries.

    One hidden Markov model is fitted to the severity classes of all pairs.  Per state, from the calmest on: how likely a course
    starts there, which state follows, and the classes seen in it.  ``output_dir`` receives, per pair of
    countries, the chances of the next event's classes.  Without events between countries there is no row.
    """
    events = latest_events(_lines(spark, data_dir)).withColumn("pair", F.concat_ws(SEPARATOR, EV.field(7), EV.field(17)))
    rows = materialize(events.where((EV.field(7) != "") & (EV.field(17) != "")).select("pair", "event_date", "event_id", "label"), as_table=True)
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "state int, initial double, transitions array<double>, emissions array<double>"
    if not counts:
        return spark.createDataFrame([], schema)
    shares = np.array([counts.get(i, 0) for i in range(NUM_CLASSES)], float)
    parts = sequence_parts(rows, "pair", ["event_date", "event_id"], "label", int(shares.sum()))
    model = fit_phases(parts, shares / shares.sum(), states)
    if output_dir is not None:
        pair = F.split("key", SEPARATOR)
        (next_label_chances(parts, model).select(pair[0].alias("country"), pair[1].alias("other_country"), "chances")
         .write.mode("overwrite").parquet(os.path.join(output_dir, "next_event")))
    return spark.createDataFrame([(i, float(model.initial[i]), model.transitions[i].tolist(), model.emissions[i].tolist()) for i in range(states)], schema)


def conflict_hotspots(spark: SparkSession, data_dir: str, radius_km: float = 200.0, min_events: int = 3) -> DataFrame:
    """Regions where reports of conflict crowd together on the map, whatever borders they cross.

    One row per event with at least ``min_events`` conflict events (severity classes 1 to 6), itself included, within ``radius_km``.
    ``hotspot`` is the lowest event id of its region, and ``n_events`` the number of such events there.  Events without a place on
    the map are left out.
    """
    latest = latest_versions(typed_events(_lines(spark, data_dir)))
    placed = latest.where(F.col("label").between(1, NUM_CLASSES - 1) & F.col("action_lat").between(-90, 90) & F.col("action_long").between(-180, 180))
    points = placed.select(F.col("event_id").alias("id"), F.col("action_lat").alias("lat"), F.col("action_long").alias("long"))
    return crowded_regions(points, radius_km, min_events).select(
        F.col("id").alias("event_id"), F.col("region").alias("hotspot"), F.col("size").alias("n_events"))
