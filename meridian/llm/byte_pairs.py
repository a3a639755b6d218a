"""Byte-level byte-pair encoding and decoding with a queue of merge ranks.

Each adjacent pair of tokens that the vocabulary can merge waits in the bucket of its rank, as the
position of its left token in a linked list.  A bitmap of two levels marks the buckets that hold
something: the lowest set bit of the upper level names a word of the lower one, and that word's
lowest bit the best rank.  Merging a pair only links its neighbours anew and files the two new
pairs; entries that a merge has made stale are skipped when they come up.  The cost of a text
grows with its length and not with its square, also for a single match of a million bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import read_documents, whole

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct matches whose ids a process remembers before it keeps only those that come up again.
REMEMBERED = 1 << 18
# Matches merged with one queue, which then stays small enough for the processor's cache.
MERGED_AT_ONCE = 500
# Code points encoded between two batches of output.
SLICE_CHARS = 4_000_000
WORD = 256


class BytePairCodec:
    """Encodes texts to the ids of a rank vocabulary, and ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_lines(cls, lines: bytes, pattern: str = PATTERN) -> BytePairCodec:
        """From the text of a rank file: a token in base64 and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each piece.  All pieces share one queue; no pair reaches across them."""
        rank_of = self.ranks.get
        data = b"".join(pieces)
        token = [data[i:i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        starts, end = [], 0
        for piece in pieces:
            starts.append(end)
            end += len(piece)
            if piece:
                before[starts[-1]] = after[end - 1] = -1
        waiting = [-1] * len(data)
        buckets: dict[int, list[int]] = {}
        upper, lower = 0, {}

        def file(left: int) -> None:
            """Put the pair that starts at ``left`` in its bucket, if it can merge."""
            nonlocal upper
            right = after[left]
            rank = rank_of(token[left] + token[right], -1) if right >= 0 else -1
            waiting[left] = rank
            if rank < 0:
                return
            if rank in buckets:
                heappush(buckets[rank], left)
            else:
                buckets[rank] = [left]
                word, bit = divmod(rank, WORD)
                lower[word] = lower.get(word, 0) | 1 << bit
                upper |= 1 << word

        for left in range(len(data)):
            file(left)
        while upper:
            word = (upper & -upper).bit_length() - 1
            bits = lower[word]
            rank = word * WORD + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            left = heappop(bucket)
            if not bucket:
                del buckets[rank]
                lower[word] = bits = bits & bits - 1
                if not bits:
                    upper &= upper - 1
            if waiting[left] != rank:
                continue
            right = after[left]
            token[left] += token[right]
            waiting[right] = -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            file(left)
            if before[left] >= 0:
                file(before[left])
        out = []
        for start, piece in zip(starts, pieces):
            ids, at = [], start if piece else -1
            while at >= 0:
                ids.append(self.ranks[token[at]])
                at = after[at]
            out.append(tuple(ids))
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; special strings count as ordinary text."""
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        split = [self.split(text) for text in texts]
        todo = []
        for piece in set(chain.from_iterable(split)).difference(known):
            ids = earlier.get(piece)
            if ids is None:
                rank = self.ranks.get(piece.encode())
                if rank is None:
                    todo.append(piece)
                    continue
                ids = (rank,)
            known[piece] = ids
        for start in range(0, len(todo), MERGED_AT_ONCE):
            pieces = todo[start:start + MERGED_AT_ONCE]
            known.update(zip(pieces, self.merge([piece.encode() for piece in pieces])))
        return [list(chain.from_iterable(map(known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_codecs: dict[int, BytePairCodec] = {}


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` characters each; a longer text has its own."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= most:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (array of int) and ``decoded``, the bytes they stand for.

    A null text counts as empty and has no ids.  Repeated rows are encoded each.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One codec per worker process, kept for its next tasks with what it remembers.
        key = hash((lines.value, pattern))
        codec = _codecs.get(key) or _codecs.setdefault(key, BytePairCodec.from_lines(lines.value, pattern))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts):
                ids = codec.encode(texts[start:end])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                     pa.array([codec.decode(x) for x in ids], pa.binary())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes, for every row of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_documents(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
