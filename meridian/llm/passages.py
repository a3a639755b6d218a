"""Remove every passage of a given length that occurs more than once in the corpus.

Every string of ``length`` bytes is filed under its lowest-ranked gram (by a hash), so equal strings
are filed together wherever they stand.  Neighbouring starts mostly share that gram and travel as one
run.  A run whose gram occurs nowhere else holds no repeat; one whose copies all equal it is
repeated as a whole.  Only the rest, such as the edges of shared passages, needs its text: one copy of
each such run is cut up again by longer grams, so that a phrase within many different texts does not
bring them all together, and the suffixes filed under the same gram are ordered by the
difference-cover method.  Starts whose neighbours in that order share ``length`` bytes are repeated.
Where too many bytes for one task still share a gram, as around a passage of very many documents,
each string of ``length`` bytes is filed by its own hash instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.suffixes import repeated_starts
from meridian.llm.text import read_documents, whole
from meridian.operators.broadcast import maybe_broadcast
from meridian.session import materialize, release, store_clustered

LENGTH = 200
# Bytes per gram: for all text, and within the runs that need a closer look.
GRAM, LONG_GRAM = 50, 150
# Bytes that one step of the array code takes at a time.
STRETCH = 1 << 20
# Bytes of text under one gram that are compared within one task.
GROUP = 1 << 20

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _constants(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the byte values, and powers of the hash base and of its inverse."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    powers = np.full(size + 1, BASE, np.uint64)
    inverse = np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with the same lowest gram; texts end at ``ends``, the last one with the data.

    Arrays of the first start, the number of starts, the gram's hash, the hash of the run's text, and
    whether the gram occurs more than once in it, so that the run can repeat itself.
    """
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),)
    values, powers, inverse = _constants(1 << (n - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:n])])
    grams = _mixed((sums[gram:] - sums[:-gram]) * inverse[:n - gram + 1])
    span = length - gram + 1
    low = _window_minimum(grams, span)
    # Starts less than ``length`` before the end of their text have no string of that length.
    change = np.zeros(n + 1, np.int32)
    begins = np.concatenate([[0], ends[:-1]])
    long = ends - begins >= length
    np.add.at(change, begins[long], 1)
    np.add.at(change, ends[long] - length + 1, -1)
    valid = np.cumsum(change[:len(low)]) > 0
    turns = low[1:] != low[:-1]
    first = np.flatnonzero(valid & np.concatenate([[True], turns | ~valid[:-1]]))
    last = np.flatnonzero(valid & np.concatenate([turns | ~valid[1:], [True]]))
    text = _mixed((sums[last + length] - sums[first]) * inverse[first])
    own = low[first]
    place = np.arange(span)
    again = np.zeros(len(first), bool)
    for at in range(0, len(first), 4096):
        a, b, m = first[at:at + 4096], last[at:at + 4096], own[at:at + 4096, None]
        again[at:at + 4096] = (a + (grams[a[:, None] + place] == m).argmax(1)) != (b + (grams[b[:, None] + place] == m).argmax(1))
    return first, last - first + 1, own.view(np.int64), text.view(np.int64), again


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings or binaries, and where each value starts and ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), offsets


def _stretches(offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Bounds of whole texts up to ``STRETCH`` bytes together, and of overlapping parts of longer ones."""
    i = 0
    while i < len(offsets) - 1:
        j = int(np.searchsorted(offsets, offsets[i] + STRETCH, "right")) - 1
        if j > i:
            yield offsets[i:j + 1]
            i = j
        else:
            for low in range(int(offsets[i]), int(offsets[i + 1]) - length + 1, STRETCH):
                yield np.array([low, min(low + STRETCH + length - 1, int(offsets[i + 1]))])
            i += 1


def _document_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all documents: ``key``, ``tag`` and ``at``, ``n``, ``gram``, ``text``, ``again``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _buffers(batch.column(2))
            for bounds in _stretches(offsets, length):
                low = bounds[0]
                first, n, gram, text, again = runs(data[low:bounds[-1]], bounds[1:] - low, length, GRAM)
                owner = np.searchsorted(offsets, first + low, "right") - 1
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((first + low - offsets[owner]).astype(np.int64)),
                     pa.array(n.astype(np.int32)), pa.array(gram), pa.array(text), pa.array(again)],
                    ["key", "tag", "at", "n", "gram", "text", "again"])

    return docs.select("key", "tag", "body").mapInArrow(
        find, "key bigint, tag int, at bigint, n int, gram bigint, text bigint, again boolean")


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of the ``wanted`` runs (``key``, ``tag``, ``at``, ``n``, ``id``), cut up by long grams."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("tag", "at", "n", "id")).alias("runs"))
    # One row per text: ids and spans as separate arrays, which reach the array code without copies.
    joined = docs.join(lists.hint("merge"), "key").withColumn("runs", F.filter("runs", lambda r: r["tag"] == F.col("tag")))
    columns = joined.select("body", *[F.col("runs").getField(c).alias(c) for c in ("at", "n", "id")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, names, shifts, size = [], [], [], 0

        def filed() -> pa.RecordBatch:
            data, ends = np.concatenate(parts), np.cumsum([len(part) for part in parts])
            begins = ends - [len(part) for part in parts]
            first, n, gram, _, again = runs(data, ends, length, LONG_GRAM)
            owner = np.searchsorted(begins, first, "right") - 1
            text = data.tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(np.array(names)[owner]), pa.array(first - begins[owner] + np.array(shifts)[owner]), pa.array(again),
                 pa.array([text[a:b] for a, b in zip(first, first + n + length - 1)], pa.binary())], ["gram", "id", "at", "again", "text"])

        for batch in batches:
            for body, *spans in zip(*[batch.column(i) for i in range(4)]):
                body = np.frombuffer(body.as_py(), np.uint8)
                for at, n, run in zip(*[s.as_py() for s in spans]):
                    # A run longer than a stretch goes in parts that overlap.
                    for low in range(0, n, STRETCH):
                        parts.append(body[at + low:at + min(n, low + STRETCH) + length - 1])
                        names.append(run)
                        shifts.append(low)
                        size += len(parts[-1])
                        if size >= STRETCH:
                            yield filed()
                            parts, names, shifts, size = [], [], [], 0
        if parts:
            yield filed()

    return columns.mapInArrow(cut, "gram bigint, id bigint, at bigint, again boolean, text binary")


def _repeated_parts(texts: DataFrame, length: int) -> DataFrame:
    """Spans ``(id, low, high)`` of repeated starts among texts filed under the same gram."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        ends = np.cumsum([len(r[4]) for r in rows])
        begins = np.concatenate([[0], ends[:-1]])
        starts = np.ones(len(data), bool)
        for end in ends:
            starts[end - length + 1:end] = False
        found = repeated_starts(data, starts, length).astype(np.int8)
        low = np.flatnonzero(np.diff(found, prepend=np.int8(0)) == 1)
        high = np.flatnonzero(np.diff(found, append=np.int8(0)) == -1) + 1
        owner = np.searchsorted(begins, low, "right") - 1
        shift = np.array([r[2] for r in rows])[owner] - begins[owner]
        return pa.RecordBatch.from_arrays([pa.array(np.array([r[1] for r in rows])[owner]), pa.array(low + shift), pa.array(high + shift)],
                                          ["id", "low", "high"])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, group = [], 0, {}
        gram = None

        def close_group() -> tuple[list[tuple], list[tuple]]:
            """Rows to compare, one for each text, and rows that are repeated as a whole."""
            same = [row for rows in group.values() if len(rows) > 1 for row in rows]
            different = [rows[0] for rows in group.values()]
            # A single text under a gram that it holds once has no repeat of its own.
            return (different if len(different) > 1 or different and different[0][3] else []), same

        def whole_spans(rows: list[tuple]) -> pa.RecordBatch:
            at = np.array([r[2] for r in rows], np.int64)
            return pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.int64()), pa.array(at),
                                               pa.array(at + [len(r[4]) - length + 1 for r in rows])], ["id", "low", "high"])

        for batch in batches:
            for row in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                if row[0] != gram:
                    different, same = close_group()
                    held += different
                    size += sum(len(r[4]) for r in different)
                    if same:
                        yield whole_spans(same)
                    if size >= STRETCH:
                        yield compare(held)
                        held, size = [], 0
                    gram, group = row[0], {}
                group.setdefault(row[4], []).append(row)
        different, same = close_group()
        held += different
        if same:
            yield whole_spans(same)
        if held:
            yield compare(held)

    return (texts.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(groups, "id bigint, low bigint, high bigint"))


def _repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """The same spans as ``_repeated_parts``, from counts of all single strings, however many share a gram."""
    def hashed(i: Column) -> Column:
        string = F.substring(F.col("text"), i + 1, F.lit(length))
        # Two hashes with different seeds: 64 bits are too few for the strings of a large corpus.
        return F.struct((F.col("at") + i).alias("start"), F.xxhash64(string).alias("h1"), F.xxhash64(F.lit(1), string).alias("h2"))

    strings = texts.select("id", F.inline(F.transform(F.sequence(F.lit(0), F.length("text") - length), hashed)))
    repeated = strings.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("h1", "h2")
    starts = strings.join(repeated, ["h1", "h2"]).groupBy("id").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    low = F.filter("starts", lambda x, i: (i == 0) | (F.get("starts", i - 1) < x - 1))
    high = F.filter("starts", lambda x, i: (i == F.size("starts") - 1) | (F.get("starts", i + 1) > x + 1))
    return starts.select("id", F.inline(F.zip_with(low, high, lambda a, b: F.struct(a.alias("low"), (b + 1).alias("high")))))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``docs`` less every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place in the corpus, the same document included, and overlapping ones
    count; matches never cross documents.  Per row: ``doc_id``, ``kept`` (the remaining bytes, which may
    end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).  A null text
    is empty.  Every row counts as a document, also one whose id or text occurs twice.  ``group`` bounds the
    bytes of similar text that one task compares at a time; the result does not depend on it.
    """
    # Rows with the same id are told apart by a hash of their text; equal rows have equal results.
    text = whole("text")
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)).alias("key"),
                        F.hash(text).alias("tag"), text.cast("binary").alias("body"))
    # Two joins by key need the text: filed by it once, it is not shuffled for either.
    filed = store_clustered(keyed, "key", shuffled=True)
    found = _document_runs(keyed, length)
    grams = (found.groupBy("gram").agg(F.count(F.lit(1)).alias("runs"), F.min("text").alias("low"), F.max("text").alias("high"),
                                       F.max("again").alias("self"))
             .where("runs > 1 or self").select("gram", (F.col("runs") > 1).alias("copied"), (F.col("low") == F.col("high")).alias("equal")))
    shared = materialize(found.join(grams, "gram"), as_table=True)
    whole_runs = shared.where("copied and equal").select("key", "tag", F.col("at").alias("low"), (F.col("at") + F.col("n")).alias("high"))
    # Runs of one gram that differ: one copy of each kind is compared, the finding holds for all its copies.
    unclear = shared.where("not (copied and equal)").withColumn("id", F.xxhash64("gram", "text"))
    kinds = materialize(unclear.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "tag", "at", "n")).alias("one")),
                        as_table=True)
    texts = materialize(_cut_out(filed, kinds.select("id", "one.*"), length), as_table=True)
    large = materialize(texts.groupBy("gram").agg(F.sum(F.length("text")).alias("bytes")).where(F.col("bytes") > group).select("gram"),
                        as_table=True)
    spread = maybe_broadcast(large)
    parts = _repeated_parts(texts.join(spread, "gram", "left_anti"), length).unionByName(
        _repeated_strings(texts.join(spread, "gram", "left_semi"), length))
    parts = materialize(parts.unionByName(kinds.where("copies > 1").select(
        "id", F.lit(0).cast("bigint").alias("low"), F.col("one.n").cast("bigint").alias("high"))), as_table=True)
    for used in (texts, large):
        release(used)
    part_runs = unclear.join(parts, "id").select("key", "tag", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))
    spans = materialize(whole_runs.unionByName(part_runs).groupBy("key").agg(
        F.collect_set(F.struct("tag", "low", "high")).alias("spans")), as_table=True)
    for used in (shared, kinds, parts):
        release(used)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for body, low, high in zip(batch.column(1), batch.column(2), batch.column(3)):
                data = np.frombuffer(body.as_py(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if low.is_valid:
                    np.add.at(change, np.array(low.as_py(), np.int64), 1)
                    np.add.at(change, np.array(high.as_py(), np.int64) + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(data[~gone].tobytes())
                counts.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=np.int8(0)) == 1).sum())))
            n_bytes, n_removed, n_spans = zip(*counts) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    own = F.filter("spans", lambda s: s["tag"] == F.col("tag"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (filed.join(spans.hint("merge"), "key", "left")
            .select("doc_id", "body", own.getField("low").alias("low"), own.getField("high").alias("high"))
            .mapInArrow(remove, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed of every row of ``documents`` as a repeated passage, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
