"""Drop lines that recur across documents, keeping them in one.

The corpus arrives in batches.  What has been seen is kept as levelled runs: tables of line
hashes, bucketed and sorted by hash, at most ``FANOUT`` per level.  A new batch reduces its lines
to one row per hash and is merged against the runs: hashes that no run holds (an anti-join) form
a new run, the others are added to the table of repeats.  When a level is full, its runs are
compacted into one of the next level, so ``n`` batches leave about ``log n`` runs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import WHITE, fresh_name, lower_ascii, read_documents, whole
from meridian.session import materialize, release

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 3
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def key_hash(key: Column) -> Column:
    """128 bits of hash, so that keys of a corpus of any size stay apart."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


class LineRuns:
    """Line hashes seen so far, with the number of documents and the largest id that hold each."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.repeats: list[str] = []

    def _store(self, rows: DataFrame) -> str:
        name = f"line_run_{os.urandom(8).hex()}"
        # One file for each bucket; rows that are already dealt by hash are not moved again.
        rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH).format("parquet").saveAsTable(name)
        return name

    def _read(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionAll, [self.spark.table(n) for n in names])

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: one row ``(doc_id, h1, h2)`` for each document and line key."""
        runs = [n for level in self.levels for n in level]
        batch = self._store(lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")))
        if runs:
            new = self.spark.table(batch)
            for run in runs:
                new = new.join(self.spark.table(run).select(*HASH), HASH, "left_anti")
            own = self._store(new)
            self.repeats.append(self._store(self.spark.table(batch).join(self.spark.table(own).select(*HASH), HASH, "left_anti")))
            self._drop([batch])
            batch = own
        self.levels[0].append(batch)
        for i, level in enumerate(self.levels):
            if len(level) > self.fanout:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._store(self._read(level)))
                self._drop(level)
                self.levels[i] = []

    def totals(self) -> DataFrame:
        """One row ``(h1, h2, n_docs, last_doc)`` for each line key of all batches."""
        rows = self._read([n for level in self.levels for n in level])
        if not self.repeats:
            return rows
        more = (self._read(self.repeats).groupBy(*HASH)
                .agg(F.sum("n_docs").alias("more_docs"), F.max("last_doc").alias("later_doc")))
        return rows.join(more, HASH, "left").select(
            *HASH, (F.col("n_docs") + F.coalesce("more_docs", F.lit(0))).alias("n_docs"),
            F.greatest("last_doc", "later_doc").alias("last_doc"))

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name} PURGE")

    def close(self) -> None:
        """Delete the tables that this object made."""
        for names in [*self.levels, self.repeats]:
            self._drop(names)
        self.levels, self.repeats = [[]], []


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_LINE_CHARS,
                   batches: int = BATCHES) -> DataFrame:
    """One row ``(doc_id, dropped)`` per document that loses lines: the hashes of their keys."""
    keys = F.filter(F.transform(F.split(whole("text"), "\n", -1), line_key), lambda k: F.length(k) >= min_chars)
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.explode(F.array_distinct(F.transform(keys, key_hash))).alias("k"))
             .select("doc_id", "k.*", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")))
    lines = materialize(lines, as_table=True)
    runs = LineRuns(docs.sparkSession)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = materialize(runs.totals().where(F.col("n_docs") >= min_documents).select(*HASH, "last_doc"), as_table=True)
    dropped = materialize(lines.join(common, HASH).where("doc_id < last_doc")
                          .groupBy("doc_id").agg(F.collect_set(F.struct(*HASH)).alias("dropped")), as_table=True)
    runs.close()
    release(common)
    release(lines)
    return dropped


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_LINE_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and columns ``n_lines`` and ``n_dropped``.

    A line is repeated when its key (see ``line_key``) has at least ``min_chars`` characters and
    occurs in at least ``min_documents`` documents; only the document with the largest ``doc_id``
    keeps it, with all its copies there.  A null text is one empty line.  Every row counts as a
    document, also one with an id that occurs twice; rows without an id keep all their lines and
    are not counted.  Other columns stay as they are.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"), min_documents, min_chars, batches)
    gone, lines, kept = (fresh_name(docs, n) for n in ("_dropped", "_lines", "_kept"))
    # Always a merge join: how much text moves must not depend on how many lines recur.
    repeated = repeated.withColumnRenamed("dropped", gone).hint("merge")
    out = docs.drop("n_lines", "n_dropped").join(repeated, "doc_id", "left")
    out = out.withColumn(lines, F.split(whole("text"), "\n", -1))

    def stays(line: Column) -> Column:
        key = line_key(line)
        return (F.length(key) < min_chars) | ~F.array_contains(F.col(gone), key_hash(key))

    out = out.withColumn(kept, F.when(F.col(gone).isNotNull(), F.filter(lines, stays)).otherwise(F.col(lines)))
    return out.select(
        *[F.array_join(kept, "\n").alias("text") if c == "text" else F.col(c) for c in docs.columns
          if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(kept)).cast("bigint").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is kept, for every row of ``documents``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
