"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the ``documents`` table; each stage is written as Parquet and read
again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.line_dedup import drop_repeated_lines
from meridian.llm.near_duplicates import keep_one_of_each_group
from meridian.llm.packing import pack_documents
from meridian.llm.pseudonyms import pseudonymize, session_key
from meridian.llm.quality import keep_good_documents
from meridian.llm.text import read_documents
from meridian.session import scratch_path


def _with_own_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the given columns, ``n_chars`` counted anew."""
    return docs.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the ``labels`` table."""
    return keep_good_documents(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents less the lines that many of them share."""
    return _with_own_length(drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with pseudonyms in place of personal numbers, dates and addresses."""
    return _with_own_length(pseudonymize(docs, session_key(spark)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; the result of the last."""
    docs = read_documents(spark, data_dir)
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
