"""Pack tokenized documents into sequences of a fixed length.

Which documents share a sequence depends on their lengths alone, and there are at most as many
lengths as tokens in a sequence.  So the packing is planned on the count of each length: a filling
is found once and repeated for as long as the lengths in it last.  A sequence is filled greedily,
the longest piece that fits first; then its smallest piece is replaced by the two unused ones that
fill the widened gap best, if they fill it better.  Spark counts the lengths and numbers the pieces
of each; the plan then gives every piece its sequence and place.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.byte_pairs import PATTERN
from meridian.llm.text import read_documents, whole
from meridian.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
# Parts in which the pieces of one length are numbered, so that a common length keeps many tasks busy.
PARTS = 256


class TokenizerFile:
    """Ids of a byte-level tokenizer file of the ``tokenizers`` library, as number arrays.

    The vocabulary's merge ranks drive the faster ``tiktoken``, which gives the same ids; texts with
    runs of white space too long for it go to ``tokenizers`` itself.  Special strings in a text are
    ordinary text.
    """

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        model = json.loads(content)
        # The file writes each byte as a printable character: itself, or one of those from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank
                 for token, rank in model["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(content)
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text)
        except BaseException as failure:
            # The native code reports an exhausted stack this way, outside the usual exceptions.
            if type(failure).__name__ != "PanicException":
                raise
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


_tokenizers: dict[int, TokenizerFile] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenized documents, each closed by ``end_id`` and cut into pieces of at most ``most`` tokens.

    Per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` and, on request, ``ids``.  Only the first piece of a document is shorter than
    ``most``.  A null text counts as empty and leaves the closing token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(content.value)
        tokenizer = _tokenizers.get(key) or _tokenizers.setdefault(key, TokenizerFile(content.value))
        for batch in batches:
            rows, owner, ids_of = [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py()), end_id).astype("<u4")
                first = (len(ids) - 1) % most + 1
                starts = [0, *range(first, len(ids), most)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    owner.append(i)
                    if with_ids:
                        ids_of.append(ids[start:end].astype(np.int64))
            piece, start, length, crc = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids_of, pa.list_(pa.int64()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return docs.select("doc_id", whole(text_col).alias("text")).mapInArrow(cut, schema)


def plan_fillings(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Fillings ``(copies, lengths)`` that use up ``counts`` (pieces of each length)."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(size + 1)
    fillings = []
    while left.any():
        # The longest length with unused pieces, up to each length.
        longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        used: Counter[int] = Counter()
        gap = size
        while gap:
            length = int(longest[gap])
            while length and used[length] >= left[length]:
                length = int(longest[length - 1])
            if not length:
                break
            used[length] += 1
            gap -= length
        smallest = min(used)
        unused = left.copy()
        for length, n in used.items():
            unused[length] -= n
        room = gap + smallest
        if gap and unused[:room].any():
            longest = np.maximum.accumulate(np.where(unused > 0, lengths, 0))
            one = np.flatnonzero(unused[:room])
            two = longest[room - one]
            alone = (two == one) & (unused[one] < 2)
            two[alone] = longest[np.maximum(one[alone] - 1, 0)]
            both = np.where(two > 0, one + two, 0)
            best = int(both.argmax())
            if both[best] > smallest:
                used[smallest] -= 1
                used.update([int(one[best]), int(two[best])])
        used = +used
        copies = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= copies * n
        fillings.append((copies, sorted(used.elements(), reverse=True)))
    return fillings


class Places:
    """For the pieces of each length, by number: their sequence and their offset in it."""

    def __init__(self, fillings: list[tuple[int, list[int]]], size: int):
        self.span = sum(copies * len(lengths) for copies, lengths in fillings) + 1
        done: Counter[int] = Counter()
        rows, sequence = [], 0
        for copies, lengths in fillings:
            offset = 0
            for length in lengths:
                rows.append((length * self.span + done[length], sequence, offset))
                done[length] += copies
                offset += length
            sequence += copies
        self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self.span + number
        row = np.searchsorted(self.first, key, "right") - 1
        return self.sequence[row] + key - self.first[row], self.offset[row]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id``, ``piece``, ``ids_crc32``, ``length`` (1 to ``size``).

    Each sequence is gapless from offset 0 and holds at most ``size`` tokens.  Only the counts of the
    lengths, at most ``size`` rows, come to the driver.
    """
    spark = pieces.sparkSession
    parts = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    counts = materialize(parts.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(Places(plan_fillings(by_length, size), size))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # Pieces that tie in this order are equal, so it does not matter which comes first.
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (parts.withColumn("_number", F.row_number().over(order) - 1).join(firsts, ["length", "_part"])
                .withColumn("_number", F.col("_number") + F.col("_before")).select(*pieces.columns, "_number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.of(*(batch.column(batch.schema.get_field_index(c)).to_numpy()
                                                 for c in ("length", "_number")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, schema + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` and pack all pieces; one row per piece, without the ids."""
    return pack(materialize(token_pieces(docs, tokenizer_file, size), as_table=True), size)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All of ``documents`` packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
