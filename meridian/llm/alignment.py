"""Align the tokens that two tokenizers cut the same texts into.

Both tokenizers cover the same bytes, so their tokens are linked where their byte ranges overlap, and the text falls
into groups at the places where both have a boundary.  Many documents are merged in lockstep: one array
holds every document's place in either token sequence, each step links the two tokens there and
moves past the one that ends first, or past both, which is a cut.  Finished documents leave the arrays.  A long document
is first divided at common boundaries, so that a few long ones don't take steps of their own.

How often two ids are linked is counted over the whole corpus.  Each block of documents lists its distinct pairs
once, with numbers in place of the pairs in its documents; only these lists are joined with the totals.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.byte_pairs import slices
from meridian.llm.packing import TokenizerFile
from meridian.llm.text import read_documents, whole
from meridian.session import materialize

# Tokens of a document that are merged in one piece, about.
LANE_TOKENS = 2048
# Code points in a block of documents; a longer document is a block of its own.
BLOCK_CHARS = 4_000_000
# Blocks in a file, which are written and read together.
FILE_BLOCKS = 4
# Steps between two removals of finished documents.
STEPS = 16


class Vocabulary:
    """The bytes of every id of a tokenizer, and a function from texts to the ids of each."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    @classmethod
    def byte_level(cls, content: str) -> Vocabulary:
        """From a byte-level tokenizer file of the ``tokenizers`` library; a space is put before each text."""
        tokenizer = TokenizerFile(content)
        tokens = [b""] * tokenizer.fast.n_vocab
        for token in tokenizer.fast.token_byte_values():
            tokens[tokenizer.fast.encode_single_token(token)] = token
        return cls(lambda texts: [tokenizer.encode(" " + text) for text in texts], tokens)

    @classmethod
    def pieces(cls, model: bytes) -> Vocabulary:
        """From a sentencepiece model, which puts a space before each text itself."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        tokens = []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            tokens.append(bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
        return cls(lambda texts: [np.array(ids, np.int64) for ids in processor.encode(texts, num_threads=1)], tokens)


def _lanes(first: int, last: int, ends_a: np.ndarray, ends_b: np.ndarray) -> list[int]:
    """Where a document's ``A`` tokens from ``first`` to ``last`` can be divided: each place follows a common boundary."""
    places, at = [first], first + LANE_TOKENS
    while at < last:
        near = ends_a[at - 1:min(at + 63, last)]
        common = np.flatnonzero(ends_b[np.searchsorted(ends_b, near)] == near)
        if len(common):
            places.append(at + int(common[0]))
            at = places[-1] + LANE_TOKENS
        else:
            at += 64
    return [p for p in places if p < last]


def merge_tokens(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
                 limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of documents that lie one after another.

    ``ends_*`` are the byte offsets after each token, counted on from document to document, and ``limits`` the number
    of ``A`` tokens up to the end of each document.  Returns the positions of the linked tokens in ``a`` and ``b``,
    and for every token whether a cut follows it.
    """
    from_a, from_b = np.empty(len(a) + len(b), np.int32), np.empty(len(a) + len(b), np.int32)
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    starts = np.array([p for first, last in zip([0, *limits[:-1]], limits) if last > first
                       for p in _lanes(int(first), int(last), ends_a, ends_b)], np.int64)
    stops = np.append(starts[1:], len(a))
    i, n = starts, 0
    j = np.searchsorted(ends_b, np.where(i > 0, ends_a[i - 1], 0), "right")
    while len(i):
        for _ in range(STEPS):
            from_a[n:n + len(i)], from_b[n:n + len(i)] = i, j
            n += len(i)
            end_a, end_b = ends_a[i], ends_b[j]
            both = end_a == end_b
            cut_a[i[both]] = cut_b[j[both]] = True
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if (i == stops).any():
                going = i < stops
                i, j, stops = i[going], j[going], stops[going]
                if not len(i):
                    break
    return from_a[:n], from_b[:n], cut_a, cut_b


def _group_texts(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, limits: np.ndarray,
                 written: list[str], size_a: int, size_b: int) -> Iterator[str]:
    """The groups of each document as text: ``a1,a2|b1;a3|b2,b3``.

    ``written`` holds every ``A`` id with a comma, then with a bar, then every ``B`` id with a comma, then with a semicolon.
    """
    last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    order = np.empty(len(a) + len(b), np.int64)
    # A group's A tokens follow the B tokens of all groups before it, and its own come first.
    order[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = a + size_a * cut_a
    order[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = 2 * size_a + b + size_b * cut_b
    start = 0
    for end in limits:
        yield "".join(map(written.__getitem__, order[start:end].tolist()))[:-1]
        start = end


def _align_block(ids: pa.Array, texts: list[str], first: Vocabulary, second: Vocabulary, written: list[str],
                 with_groups: bool) -> pa.RecordBatch:
    """One row for a block of documents: the distinct linked pairs with their counts, and the documents."""
    sides = []
    for side in (first, second):
        encoded = side.encode(texts)
        sides.append([x if t and b"".join(map(side.tokens.__getitem__, x.tolist())) == b" " + t.encode() else x[:0]
                      for t, x in zip(texts, encoded)])
    sides = [[x if len(x) and len(y) else x[:0] for x, y in zip(*pair)] for pair in (sides, sides[::-1])]
    a, b = (np.concatenate(side).astype(np.int64) for side in sides)
    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in sides)
    limits = np.cumsum(n_a)
    from_a, from_b, cut_a, cut_b = merge_tokens(a, b, first.lengths[a].cumsum(), second.lengths[b].cumsum(), limits)
    owner = np.repeat(np.arange(len(texts)), n_a)
    n_groups = np.bincount(owner[cut_a], minlength=len(texts))
    n_links = np.bincount(owner[from_a], minlength=len(texts))
    size_a, size_b = len(first.tokens), len(second.tokens)
    keys, times = np.unique((owner[from_a] * size_a + a[from_a]) * size_b + b[from_b], return_counts=True)
    kinds = np.searchsorted(keys, np.arange(len(texts) + 1) * size_a * size_b)
    keys %= size_a * size_b
    pairs = np.unique(keys)
    number = np.searchsorted(pairs, keys)
    totals = np.bincount(number, times, len(pairs)).astype(np.int64)
    groups = list(_group_texts(a, b, cut_a, cut_b, limits + np.cumsum(n_b), written, size_a, size_b))
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    documents = {"id": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "n_kinds": np.diff(kinds),
                 "groups_sha256": digests} | ({"groups": groups} if with_groups else {})
    columns = {"pairs": pa.StructArray.from_arrays([pa.array(pairs), pa.array(totals)], ["pair", "n"]),
               # Differences are small numbers, which take little room.
               "steps": pa.array(np.diff(number, prepend=0).astype(np.int32)), "times": pa.array(times.astype(np.int32)),
               "documents": pa.StructArray.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in documents.values()], list(documents))}
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()], list(columns))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_groups: bool = False) -> DataFrame:
    """One row per document: how its tokens by a byte-level tokenizer (A) and by a sentencepiece model (B) are linked.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the parts between common boundaries, and ``n_links`` the pairs of tokens
    that overlap.  ``n_best`` counts the links whose pair of ids is the most frequent one of its B id in
    all of ``docs``, and ``count_sum`` adds up the frequencies of all links.  ``groups_sha256`` is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``; ``with_groups`` adds that text as ``groups``.

    A text that is null or empty, or that either tokenizer does not give back byte by byte, counts as without
    tokens: zeros and an empty digest.  Repeated rows have a row each and count each.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as one, open(piece_model_file, "rb") as two:
        files = spark.sparkContext.broadcast((one.read(), two.read()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Vocabulary.byte_level(files.value[0]), Vocabulary.pieces(files.value[1])
        written = [f"{i}{mark}" for side, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(len(side.tokens))]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts, BLOCK_CHARS):
                yield _align_block(batch.column(0)[start:end], texts[start:end], first, second, written, with_groups)

    document = (f"struct<id: {id_type}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, n_kinds: bigint, groups_sha256: string"
                + ", groups: string" * with_groups + ">")
    blocks = (docs.select(id_col, whole(text_col).alias("text"))
              .mapInArrow(align, "pairs array<struct<pair: bigint, n: bigint>>, steps array<int>, times array<int>, "
                                 f"documents array<{document}>"))
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()), as_table=True, rows_per_file=FILE_BLOCKS)

    size_b = _piece_count(files.value[1])
    listed = blocks.select("block", F.inline("pairs"))
    totals = listed.groupBy("pair").agg(F.sum("n").alias("total"))
    # At most one row for each id of the vocabulary.
    highest = totals.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("total").alias("highest"))
    totals = (totals.withColumn("b", F.col("pair") % size_b).join(F.broadcast(highest), "b")
              .select("pair", "total", (F.col("total") == F.col("highest")).alias("best")))
    answers = listed.select("block", "pair").join(totals, "pair")
    # Columns of their own, which the planner could not tell apart from those of ``blocks`` otherwise.
    answers = answers.select(*[F.col(c).alias(c) for c in ("block", "pair", "total", "best")])

    def total(block: pa.Table, answers: pa.Table) -> pa.Table:
        steps, times, documents = (block[c].combine_chunks()[0].values for c in ("steps", "times", "documents"))
        ends = np.cumsum(documents.field("n_kinds").to_numpy())
        sums = [np.zeros(len(ends), np.int64)] * 2
        if len(steps):
            order = np.argsort(answers["pair"].to_numpy())
            number, times = order[np.cumsum(steps.to_numpy())], times.to_numpy().astype(np.int64)
            per_link = (times * answers["best"].to_numpy()[number], times * answers["total"].to_numpy()[number])
            sums = [np.diff(np.append(0, np.cumsum(x))[ends], prepend=0) for x in per_link]
        columns = dict(zip([f.name for f in documents.type], documents.flatten()))
        columns |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
        return pa.table({c: columns[c] for c in names})

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] + ["groups"] * with_groups
    schema = f"id {id_type}, " + ", ".join(f"{c} bigint" for c in names[1:7]) + ", groups_sha256 string" + ", groups string" * with_groups
    # One block at a time with its own answers, however many blocks a task has.
    return (blocks.select("block", "steps", "times", "documents").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(total, schema).withColumnRenamed("id", id_col))


def _piece_count(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary align, for every row of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
