"""Token alignment against a brute-force version, on small made-up texts."""

import collections
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokens(text):
    """Ids and bytes of the tokens by either library."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    one.encode_special_tokens = True
    a, b = one.encode(" " + text, add_special_tokens=False), two.encode(text)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [i for i in range(256) if i not in printable]
    byte_of = {chr(i): i for i in printable} | {chr(256 + i): x for i, x in enumerate(other)}
    pieces = [two.id_to_piece(i) for i in b]
    return (a.ids, [bytes(byte_of[c] for c in t) for t in a.tokens],
            b, [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)])


def _aligned(text):
    """Links of a text and its groups, by comparing all pairs of tokens."""
    a, a_bytes, b, b_bytes = _tokens(text or "")
    if not text or not b" " + text.encode() == b"".join(a_bytes) == b"".join(b_bytes):
        return [], [], [], ""
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
    spans = [list(zip([0, *e], e)) for e in ends]
    links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(x) for x, (_, e) in zip(ids, span) if start < e <= end) for ids, span in ((a, spans[0]), (b, spans[1]))))
        start = end
    return a, b, links, ";".join(groups)


def test_alignment_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "quick", "Überprüfung", "naïve", "1234567", "https://example.com/a_b", "漢字", "🙂", "\t", "\n\n", "don't", "internationalization", "éé"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "  two  spaces ", "a▁b", "<|endoftext|> and </s> <s>", "x" * 300, "\x00", "a\r\nb", texts[0], texts[0]]
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 700)
    want = [_aligned(t) for t in texts]
    count = collections.Counter(link for _, _, links, _ in want for link in links)
    highest = collections.Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)]
    got = alignment.align_tokens(spark.createDataFrame(rows, "doc_id int, text string, id string, pairs string"), *FILES, with_groups=True)
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(texts)
    for i, (a, b, links, groups) in enumerate(want):
        r = got[i]
        assert r.groups == groups and r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (len(a), len(b), len(links), groups.count(";") + bool(groups))
        assert r.count_sum == sum(count[link] for link in links)
        assert r.n_best == sum(count[link] == highest[link[1]] for link in links)


def test_division_of_long_documents_changes_nothing(monkeypatch):
    rng = np.random.default_rng(6)
    a, b = np.arange(3000), np.arange(2500)
    ends = [np.cumsum(rng.multinomial(9000 - n, np.ones(n) / n) + 1) for n in (len(a), len(b))]
    found = []
    for lane in (10_000, 50):
        monkeypatch.setattr(alignment, "LANE_TOKENS", lane)
        from_a, from_b, cut_a, cut_b = alignment.merge_tokens(a, b, *ends, np.array([len(a)]))
        found.append((sorted(zip(from_a.tolist(), from_b.tolist())), cut_a.tolist(), cut_b.tolist()))
    assert found[0] == found[1] and len(found[0][0]) == len(a) + len(b) - sum(found[0][1])


def test_long_texts_and_empty_tables(spark):
    # Without spaces, common boundaries are rare.
    text = "".join(random.Random(5).choices("abcdefgh", k=30_000)) + " end" * 9000
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    row = alignment.align_tokens(docs, *FILES).first()
    a, _, b, _ = _tokens(text)
    assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(a) + len(b) - row.n_groups)
    assert alignment.align_tokens(docs.limit(0), *FILES).count() == 0


def test_few_blocks_are_read_at_once(spark, monkeypatch):
    stored = []
    store = alignment.materialize
    monkeypatch.setattr(alignment, "materialize", lambda *args, **kwargs: (stored.append(store(*args, **kwargs)), stored[-1])[1])
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 20)
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(30)], "doc_id int, text string").coalesce(1)
    result = alignment.align_tokens(docs, *FILES)
    files = stored[0].groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) <= 4
    assert "collect_list" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert result.count() == 30
