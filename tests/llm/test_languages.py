"""Languages of made-up texts, and held-out accuracy on the documents table."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import languages

# Made-up words of three languages with spellings of their own.
SOUNDS = {"one": ["tha", "ing", "ow", "ent"], "two": ["é", "eau", "que", "oir"], "three": ["sch", "ung", "ü", "cht"]}


def _prose(lang, words, seed):
    rng = random.Random(f"{lang} {seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(lang, _prose(lang, 200, i)) for lang in SOUNDS for i in range(20)]
    rows += [(None, "nothing known"), ("one", None), ("two", "12 34")]
    return languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_mixed_texts_have_all_their_languages(spark, learned):
    texts = [_prose("one", 80, "a"), _prose("two", 300, "b") + "\n" + _prose("three", 100, "b"), _prose("three", 3, "c"), "É" * 30,
             "", " 12, 34!", None, _prose("two", 80, "d").upper(), _prose("one", 80, "a")]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    found = languages.find_languages(spark.createDataFrame(rows, "doc_id int, text string, languages string"), learned).orderBy("doc_id").collect()
    assert [[x.lang for x in r.languages] for r in found] == [["one"], ["two", "three"], ["three"], ["two"], [], [], [], ["two"], ["one"]]
    letters = [sum(c.isalpha() for c in part) for part in texts[1].split("\n")]
    assert abs(found[1].languages[0].share - letters[0] / sum(letters)) < 0.05
    assert found[0].languages == found[8].languages


def test_letters_are_counted_alike_in_parts(monkeypatch):
    text = _prose("two", 50, "e") + " X"
    at_once = languages.letter_counts(text)
    monkeypatch.setattr(languages, "READ_CHARS", 7)
    assert np.array_equal(languages.letter_counts(text), at_once)
    assert at_once.sum() == sum(c.isalpha() for c in text)


def test_without_anything_learned_or_to_find(spark, learned):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    assert languages.find_languages(docs, learned.limit(0)).first().languages == []
    assert languages.find_languages(docs.limit(0), learned).count() == 0


def test_held_out_documents(spark, tiny):
    found = languages.document_languages(spark, tiny).join(spark.read.parquet(f"{tiny}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.97 and 0 <= right[1] <= right[2] <= 1
