"""Quality rules whose cutoffs are certified on labelled documents.

A document fails outright when it is too short or mostly repeats itself.  Beyond that, a defect
score (the share of junk symbols, exclamation marks or stuttered words) is compared with a cutoff
chosen per stratum.  Each candidate cutoff is tested on labelled good documents: with an exact
binomial tail, could a cutoff that falsely rejects more than ``max_false_rejection`` of all good
documents have rejected so few of these?  Cutoffs are tested from lenient to strict and the
sequence ends at the first that is not certified, so one stratum needs no further correction;
the error level is divided by the number of strata (Bonferroni).  With probability
``1 - error`` no stratum loses more than ``max_false_rejection`` of its good documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.text import WHITE, fresh_name, read_documents, whole, words
from meridian.operators.broadcast import maybe_broadcast
from meridian.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"

# Candidate cutoffs of the defect score, from lenient to strict.
CUTOFFS = (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02)
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _next(values: Column, step: int) -> Column:
    return F.slice(values, F.lit(step + 1), F.greatest(F.size(values), F.lit(0)))


def _pair_up(values: Column, step: int) -> Column:
    return F.zip_with(values, _next(values, step), lambda a, b: F.xxhash64(a, b))


def with_measures(docs: DataFrame, text_col: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with its text measures as columns ``prefix`` + name.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: junk symbols;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words inside
    an 8-word window that occurs at least twice in the text; ``defect``: the largest share of junk
    symbols, exclamation marks (both per word character) or words equal to the word before.
    A null text counts as empty, for which every measure is 0.
    """
    w, h, p, win, again, lines = (prefix + n for n in ("_w", "_h", "_p", "_win", "_again", "_lines"))
    text = whole(text_col)
    out = (docs.withColumn(w, words(text))
           .withColumn(h, F.transform(w, lambda x: F.xxhash64(x)))
           .withColumn(p, _pair_up(F.col(h), 1))
           .withColumn(p, _pair_up(F.col(p), 2))
           .withColumn(win, F.slice(_pair_up(F.col(p), 4), F.lit(1),
                                    F.greatest(F.size(w) - (WINDOW_WORDS - 1), F.lit(0)))))
    # Windows in order of their hash: a repeated one has an equal neighbour.
    ordered = F.array_sort(F.transform(win, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    out = out.withColumn(again, F.when(F.size(F.array_distinct(win)) < F.size(win), ordered))
    starts = F.array_sort(F.transform(
        F.filter(again, lambda x, i: F.coalesce(x["h"] == F.get(F.col(again), i - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(F.col(again), i + 1)["h"], F.lit(False))),
        lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n"),
                              (i + WINDOW_WORDS).alias("end")),
        lambda a: a["n"])
    out = out.withColumn(lines, F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE)) != ""))
    size = F.length(text)
    out = out.withColumns({
        prefix + "n_words": F.size(w).cast("bigint"),
        prefix + "word_chars": F.length(F.array_join(w, "")).cast("bigint"),
        prefix + "n_symbols": (size - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint"),
        prefix + "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        prefix + "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
        prefix + "_bangs": size - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        prefix + "_stutter": F.size(F.filter(F.zip_with(h, _next(F.col(h), 1), lambda a, b: a == b), lambda x: x)),
    })
    n, chars = F.col(prefix + "n_words"), F.col(prefix + "word_chars")
    share = F.greatest(F.col(prefix + "n_symbols") / chars, F.col(prefix + "_bangs") / chars,
                       F.col(prefix + "_stutter") / n)
    return (out.withColumn(prefix + "defect", F.when(n > 0, share).otherwise(F.lit(0.0)))
            .drop(w, h, p, win, again, lines, prefix + "_bangs", prefix + "_stutter"))


def base_failed(prefix: str = "") -> Column:
    """Too few words, or too many of them inside repeated windows."""
    n = F.col(prefix + "n_words")
    return (n < MIN_WORDS) | (100 * F.col(prefix + "n_repeat_words") > MAX_REPEATED_PERCENT * n)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p); 1.0 beyond the mean, where no bound is ever met.

    The largest term is built from logarithms, the smaller ones from it by their ratios.
    """
    k, n = k.cast("double"), n.cast("double")
    steps = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    log_choose = F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.log((n - k + i) / i))
    top = F.exp(log_choose + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    odds = (1 - p) / p
    total = F.aggregate(
        F.reverse(steps), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * i / (n - i + 1) * odds).alias("term"),
                              (a["sum"] + a["term"] * i / (n - i + 1) * odds).alias("sum")),
        lambda a: a["sum"])
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.least(top * total, F.lit(1.0)))


def certified_cutoffs(labelled: DataFrame, stratum: str, score: str, good: str,
                      cutoffs: tuple[float, ...] = CUTOFFS, max_false_rejection: float = MAX_FALSE_REJECTION,
                      error: float = ERROR) -> DataFrame:
    """One row ``(stratum, cutoff)`` per stratum with a certified cutoff; scores above it are rejected.

    ``labelled`` holds documents with a score and a label (1 good, 0 bad; rows with a null label
    are not counted).  Of the certified cutoffs, the one that rejects most bad documents is taken,
    the most lenient on a tie.  A stratum with too few labels to certify any has no row.
    """
    is_good, over = F.col(good) == 1, lambda c: F.col(score) > F.lit(c)
    counts = labelled.groupBy(stratum).agg(
        F.count_if(is_good).alias("n_good"),
        F.array(*[F.struct(F.lit(c).alias("cutoff"), F.count_if(is_good & over(c)).alias("good_lost"),
                           F.count_if((F.col(good) == 0) & over(c)).alias("bad_caught")) for c in cutoffs]).alias("c"))
    # A few counts per stratum: kept as a table, so the number of strata is known to the test.
    counts = materialize(counts.where("n_good > 0"))
    level = error / max(1, counts.count())
    rows = counts.select(stratum, "n_good", F.posexplode("c").alias("step", "c")).select(stratum, "n_good", "step", "c.*")
    passed = binomial_tail(F.col("good_lost"), F.col("n_good"), max_false_rejection) <= level
    so_far = Window.partitionBy(stratum).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("ok", F.min(passed).over(so_far)).where("ok")
            .groupBy(stratum).agg(F.max_by("cutoff", F.struct("bad_caught", -F.col("step"))).alias("cutoff")))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document, by ``doc_id``, with ``lang`` as the stratum.

    ``labels`` has ``doc_id`` and ``quality``; it may be empty, and then only the base rules apply.
    Repeated rows and null ids each get their own verdict.
    """
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.col("text").alias("text"))
    measured = materialize(with_measures(own).drop("text"), as_table=True)
    cutoffs = certified_cutoffs(measured.join(labels.select("doc_id", "quality"), "doc_id"),
                                "stratum", "defect", "quality")
    judged = measured.join(maybe_broadcast(materialize(cutoffs)), "stratum", "left")
    return judged.select(
        "doc_id", *MEASURES, base_failed().alias("base_failed"),
        (~base_failed() & ~F.coalesce(F.col("defect") > F.col("cutoff"), F.lit(False))).alias("kept"), "defect", "cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the certified cutoff, with its own columns."""
    prefix = fresh_name(docs, "_quality_")
    stratum = prefix + "stratum"
    marked = docs.withColumn(stratum, F.coalesce("lang", F.lit("")))
    # Scored before the join, so that no text moves, however many labels there are.
    scored = with_measures(marked.select("doc_id", stratum, "text")).select("doc_id", stratum, "defect")
    cutoffs = certified_cutoffs(scored.join(labels.select("doc_id", "quality"), "doc_id"), stratum, "defect", "quality")
    cutoffs = materialize(cutoffs).select(F.col(stratum), F.col("cutoff").alias(prefix + "cutoff"))
    measured = with_measures(marked, "text", prefix)
    # The optimizer would copy the measures into a filter on them, once for each use; it leaves exploded values alone.
    verdict = F.struct(base_failed(prefix).alias("failed"), F.col(prefix + "defect").alias("defect"))
    judged = (measured.select(*docs.columns, stratum, F.explode(F.array(verdict)).alias(prefix + "verdict"))
              .join(maybe_broadcast(cutoffs), stratum, "left"))
    over = F.coalesce(F.col(prefix + "verdict.defect") > F.col(prefix + "cutoff"), F.lit(False))
    return judged.where(~F.col(prefix + "verdict.failed") & ~over).select(*docs.columns)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every row of ``documents``, with cutoffs from ``labels``."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return document_quality(read_documents(spark, data_dir), labels)
