"""Corpus operators against plain Python on small made-up tables with odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meridian.llm import line_dedup, packing, passages, pseudonyms, quality, secrets

WHITE = " \t\n\x0b\x0c\r"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RNG = random.Random(12)
WORDS = [f"w{i}" for i in range(400)]
SHARED = ["A shared line with more than forty characters in it", "Another line – with é – that very many documents have", "short line"]


def _text(n):
    """Lines of made-up words, some repeated or shared, with junk in between."""
    lines = [" ".join(RNG.choices(WORDS, k=RNG.randrange(1, 15))) for _ in range(n)]
    lines += [RNG.choice(["", "  ", "\t"]) + RNG.choice([str.upper, str.lower, str])(line) for line in SHARED if RNG.random() < 0.5]
    lines += RNG.choices(lines, k=n // 3) + ["#* $% <|> !!"] * RNG.randrange(2)
    RNG.shuffle(lines)
    return "\n".join(lines)


TEXTS = [None, "", " \n\x0b\n", "one", "\n".join(SHARED), "a b c d e f g h " * 12, "x" * 5000, *[_text(n % 12) for n in range(60)], _text(3000)]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _number string, _part string, _before string, _dropped string"
ROWS = [(i, t, "en", "s", len(t or ""), *["clash"] * 4) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_repeated_lines_match_brute_force(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))

    holders = collections.defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == want and len(got) == len(ROWS)
    assert sum(n for *_, n in want.values()) > 20


def test_quality_measures_match_brute_force(docs):
    for r in quality.with_measures(docs).collect():
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, inside = collections.Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                inside.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if x.strip(WHITE)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_known_secrets_match_brute_force(spark):
    # Made-up credentials, cut and joined at random.
    pieces = ["password", "TOKEN", "api_key", "apikey", "secret", "passwd", "\"", "'", " ", "  ", ":", "=", "é", "\n", "AKIA", "ABCDEFGH12345678",
              "0123456789abcdef", "abc", "xYz.", "/+-_", "deadbeef"]
    texts = ["".join(RNG.choices(pieces, k=RNG.randrange(60))) for _ in range(400)] + ["", None, "secret=0123456789abcdef " * 2000]
    forms = [("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
             ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    got = secrets.with_secret_spans(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in got:
        want = sorted((m.start(), rank, m.end()) for rank, (_, form, group, least) in enumerate(forms)
                      for m in re.finditer(form, r.text or "") if len(m[group]) >= least)
        assert [(s.start, s.kind, s.end) for s in r.known_spans] == want
        assert set(want) <= {(s.start, s.kind, s.end) for s in r.secret_spans}


def test_packed_pieces_hold_the_ids_of_the_library(docs):
    library, size = Tokenizer.from_file(VOCABULARY), 512
    pieces = collections.defaultdict(dict)
    for r in packing.pack_documents(docs, VOCABULARY, size).collect():
        assert r.piece not in pieces[r.doc_id]
        pieces[r.doc_id][r.piece] = r
    for i, text, *_ in ROWS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = [pieces[i][p] for p in range(len(pieces[i]))]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(r.length == size for r in own[1:]) and len(own) == -(-len(ids) // size)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own]


def test_many_equal_rows_lose_their_passages(spark):
    text = " ".join(RNG.choices(WORDS, k=400))
    rows = spark.range(10000).selectExpr("if(id < 5000, 7, null) as doc_id").withColumn("text", F.lit(text))
    got = passages.remove_repeated_passages(rows).groupBy("doc_id", "n_removed", "n_spans").count().collect()
    assert {tuple(r) for r in got} == {(7, len(text), 1, 5000), (None, len(text), 1, 5000)}


def test_pseudonym_key_is_random_unless_set(spark):
    spark.conf.unset(pseudonyms.KEY_CONF)
    key = pseudonyms.session_key(spark)
    assert len(key) == 64 and pseudonyms.session_key(spark) == key
    spark.conf.unset(pseudonyms.KEY_CONF)
    assert pseudonyms.session_key(spark) != key


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_keeps_clean_documents_once(spark, scratch, empty):
    # Made-up documents: clean ones, one copy, junk, and rows without text or id.
    clean = [" ".join(RNG.choices(WORDS, k=80)) + f" on 2024-02-{i + 10}" for i in range(8)]
    texts = [*clean, clean[0], "#$% " * 50, None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, " ".join(RNG.choices(WORDS, k=80)), None, None, None)]
    documents = spark.createDataFrame([] if empty else rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(kept) == (set() if empty else {*range(8), None})
    assert all(r.n_chars == len(r.text) and (i is None or clean[i].rsplit(" ", 1)[0] == r.text.rsplit(" ", 1)[0] and clean[i] != r.text)
               for i, r in kept.items())
