"""Count the tokens of texts of any length, a huge one in overlapping chunks.

A long text is encoded in chunks that overlap.  Near its start, a chunk can be cut differently
from the whole text, but the two encodings soon meet again.  They are spliced at a place where both
have a token boundary and which no merge can cross, because no piece of the vocabulary holds the
two characters on its sides next to each other.  If an overlap has no such place, it is widened,
in the end up to the whole text.  So the count is that of the whole text, with bounded memory
for each call of the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.byte_pairs import slices
from meridian.llm.text import read_documents, whole

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
TOKEN_LIMIT = 4096


class ChunkedCounter:
    """Token counts of a sentencepiece model."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {a + b for piece in pieces for a, b in zip(piece, piece[1:])}

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of a part of the text start, in the whole text."""
        offsets = self.model.encode_as_offset_mapping(text[begin:end])["offsets"]
        return np.fromiter((start for start, _ in offsets), np.int64, len(offsets)) + begin

    def _splice(self, text: str, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
        """A place above ``low`` and below ``high`` where both encodings can be joined."""
        common = np.intersect1d(left, right)
        for at in common[(common > low) & (common < high)][::-1]:
            if text[at - 1:at + 1].replace(" ", "▁") not in self.joined:
                return int(at)
        return None

    def count_long(self, text: str) -> int:
        total = begin = done = 0
        end = min(len(text), self.chunk)
        left = self._starts(text, begin, end)
        while end < len(text):
            overlap, place = self.overlap, None
            while place is None and overlap < end - begin:
                start = end - overlap
                stop = min(len(text), start + self.chunk + overlap)
                right = self._starts(text, start, stop)
                place = self._splice(text, left, right, max(done, start), end)
                overlap *= 2
            if place is None:
                end = min(len(text), begin + 2 * (end - begin))
                left = self._starts(text, begin, end)
            else:
                total += int(((left >= done) & (left < place)).sum())
                begin, end, left, done = start, stop, right, place
        return total + int((left >= done).sum())

    def count(self, texts: list[str]) -> list[int]:
        short = [text if len(text) <= self.chunk else "" for text in texts]
        return [len(ids) if len(text) <= self.chunk else self.count_long(text)
                for text, ids in zip(texts, self.model.encode(short, num_threads=1))]


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    No begin or end tokens are counted.  A null text counts as empty, with 0 tokens.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, end in slices(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], batch.column(1)[start:end],
                     pa.array(counter.count(texts[start:end]), pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = whole(text_col)
    counted = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    return (counted.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether it exceeds a context of 4096."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
