"""The tree of conversation beginnings, with what sharing them would save.

Conversations that start with the same turns share a node for each such beginning.  Their turns are hashed,
and the conversations are dealt over the tasks by ranges of their hash sequences, so nearly all nodes lie
within one range.  In a range, the sequences form a matrix padded to equal length.  It is sorted, and a column's changes
from row to row, or-ed with those of all columns before it, mark where the nodes of that depth start; segment sums
over the rows then give every depth's figures.

All figures are sums over rows that need only the row before and after.  So a node that reaches into other ranges
has a part in each of them.  The parts are added up, less what was counted twice where two ranges meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.broadcast import maybe_broadcast
from meridian.session import materialize

# Turns in one range of conversations, about.
RANGE_TURNS = 1 << 20
# Columns of the matrix that are held at once.
COLUMNS = 16

SUMS = ["n_convs", "n_children", "n_leaves", "saved"]
# A node within one range, a part of a node that may reach beyond it, or the first and last conversation of a range.
WHOLE, PART, EDGE = range(3)
_SCHEMA = pa.schema([
    ("kind", pa.int32()), ("range", pa.int32()), ("slot", pa.int32()), ("key", pa.binary()), ("parent_slot", pa.int32()),
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in SUMS],
    ("ends", pa.string()), ("first", pa.list_(pa.int64())), ("first_sizes", pa.list_(pa.int64())), ("last", pa.list_(pa.int64()))])


def _columns(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, left: int) -> np.ndarray:
    """The turns from ``left`` on of some conversations, padded with the lowest number."""
    at = left + np.arange(COLUMNS)
    inside = at < lengths[rows, None]
    turns = np.full(inside.shape, np.iinfo(np.int64).min)
    turns[inside] = hashes[(starts[rows, None] + at)[inside]]
    return turns


def sort_sequences(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the sequences, equal ones by ``tie``, and how many first turns each shares with the one before it (-1: first row)."""
    order = np.empty(0, np.int64)
    blocks = range(0, int(lengths.max(initial=0)) + 1, COLUMNS)
    for left in reversed(blocks):
        # Sequences that end within these columns come before all that go on, as far as the columns behind tell.
        ending = np.flatnonzero((lengths >= left) & (lengths < left + COLUMNS))
        order = np.append(ending[np.argsort(tie[ending], kind="stable")], order)
        order = order[np.lexsort(_columns(hashes, starts, lengths, order, left).T[::-1])]
    shared = np.full(len(order), -1)
    rows = np.arange(1, len(order))
    shared[1:] = 0
    for left in blocks:
        # Only rows that equal the one before in all earlier columns are left.
        one, two = (_columns(hashes, starts, lengths, order[r], left) for r in (rows, rows - 1))
        inside = left + np.arange(COLUMNS) < np.minimum(lengths[order[rows]], lengths[order[rows - 1]])[:, None]
        changed = np.logical_or.accumulate((one != two) | ~inside, axis=1)
        shared[rows] = left + (~changed).sum(axis=1)
        rows = rows[~changed[:, -1]]
    return order, shared


def _keys(hashes: np.ndarray) -> list[bytes]:
    """A name for every beginning of a sequence, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for turn in hashes:
        digest.update(turn.tobytes())
        names.append(digest.digest())
    return names


def _sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, dtype=np.int64)


def range_nodes(ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> Iterator[dict]:
    """The nodes of one range of conversations, depth by depth, as columns.

    ``hashes`` and ``sizes`` hold the turns of all conversations one after another, ``lengths`` the turns of each.
    """
    starts = np.cumsum(lengths) - lengths
    order, shared = sort_sequences(hashes, starts, lengths, ids)
    ids, starts, lengths = ids[order], starts[order], lengths[order]
    before = np.append(0, np.cumsum(sizes))
    # A row ends a leaf where the next one does not continue it.
    leaf = np.append(shared[1:], -1) < lengths
    last = len(ids) - 1
    edges = {0: _keys(hashes[starts[0]:starts[0] + lengths[0]]), last: _keys(hashes[starts[last]:starts[last] + lengths[last]])}
    yield {"kind": [EDGE], **{name: [x[starts[row]:starts[row] + lengths[row]]]
                              for name, x, row in (("first", hashes, 0), ("first_sizes", sizes, 0), ("last", hashes, last))}}
    above, above_ids, above_slots = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, -1)
    for depth in range(int(lengths.max()) + 1):
        rows = np.flatnonzero(lengths >= depth)
        at = np.flatnonzero(shared[rows] < depth)
        first = rows[at]
        own = max(depth - 1, 0)
        end = before[starts[rows] + lengths[rows]]
        everything = end - before[starts[rows] + own]
        once = end - before[starts[rows] + np.maximum(own, shared[rows])]
        node_ids = np.minimum.reduceat(ids[rows], at)
        enders = lengths[rows] == depth
        n_ends = _sum(enders, at)
        listed = ids[rows[enders]]
        cuts = np.append(0, np.cumsum(n_ends))
        # Nodes that the range's first or last conversation belongs to may reach beyond the range.
        slots, keys = np.full(len(at), -1), [None] * len(at)
        for row, node in ((last, len(at) - 1), (0, 0)):
            if lengths[row] >= depth:
                slots[node] = 2 * depth + (row > 0)
                keys[node] = edges[row][depth]
        parent = np.searchsorted(above, first, "right") - 1
        yield {"kind": np.where(slots < 0, WHOLE, PART), "slot": slots, "key": keys, "parent_slot": above_slots[parent],
               "depth": np.full(len(at), depth), "conv_id": node_ids, "parent_conv_id": above_ids[parent],
               "n_convs": np.diff(at, append=len(rows)),
               "n_children": _sum((shared[rows] <= depth) & (lengths[rows] > depth), at),
               "n_leaves": _sum(leaf[rows], at), "saved": _sum(everything - once, at),
               "ends": [",".join(map(str, listed[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]}
        above, above_ids, above_slots = first, node_ids, slots


def _batch(columns: dict) -> pa.RecordBatch:
    n = len(columns["kind"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of conversations ``(conv_id, hashes, sizes)``."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, hashes, sizes = (c.combine_chunks() for c in table.columns)
    number = TaskContext.get().partitionId()
    for columns in range_nodes(ids.to_numpy(), hashes.flatten().to_numpy(), sizes.flatten().to_numpy(), hashes.value_lengths().to_numpy().astype(np.int64)):
        yield _batch(columns | {"range": np.full(len(columns["kind"]), number)})


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes shared by a range's first conversation and the last one before it."""
    for batch in batches:
        for row in batch.to_pylist():
            first, last = (np.array(row[c], np.int64) for c in ("first", "before"))
            n = min(len(first), len(last))
            same = int(np.logical_and.accumulate(first[:n] == last[:n]).sum())
            sizes = np.append(0, row["first_sizes"][:same])
            depth = np.arange(same + 1)
            yield _batch({"kind": np.full(same + 1, PART), "key": _keys(first[:same]), "depth": depth, "n_convs": np.zeros(same + 1, int),
                          "n_children": -(depth < same).astype(int), "n_leaves": np.full(same + 1, -int(same == len(last))),
                          "saved": sizes[::-1].cumsum()[::-1]})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, which come one after another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for new, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if new == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = new, hashlib.sha256()
            digest.update(text.as_py().encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("key", "ends_sha256"), d)) for d in done], pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``depth`` is the number of turns in the beginning, from 0; its members are the conversations that start so.  ``conv_id``
    is the smallest member, ``parent_conv_id`` that of the beginning one turn shorter (null at the root), ``n_convs`` the number of
    members.  ``n_children`` counts the beginnings one turn longer, ``n_leaves`` those at or below this one that no
    conversation continues.  ``saved_tokens`` adds up, over this beginning and all longer ones, the UTF-8 bytes of the last
    text for every member but one.  ``ends_sha256`` is the digest of the ids of the members that end here, in ascending order.

    ``conversations`` may name (``conv_id``) conversations without turns, which belong to the root.  Turns count
    in the order of ``turn``, null first; those of the same number by role, then by a hash.  A null role or text counts as
    empty, and rows without a ``conv_id`` are left out.  Repeated rows are turns of their own.  Without conversations there
    is no row.  Turns are told apart by a 64-bit hash; those of one conversation are held in one row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = materialize(paths.select("conv_id", F.col("t.hash").alias("hashes"), F.col("t.size").alias("sizes")), as_table=True)
    ranges = -(-(paths.agg(F.sum(F.size("hashes") + 1)).first()[0] or 1) // range_turns)
    nodes = materialize(paths.repartitionByRange(ranges, "hashes", "conv_id")
                        .mapInArrow(_find_nodes, _ddl()), as_table=True)

    parts = nodes.where(F.col("kind") == PART)
    # One row for each range.
    edges = (nodes.where(F.col("kind") == EDGE).select("first", "first_sizes", F.lag("last").over(Window.orderBy("range")).alias("before"))
             .where("before is not null"))
    merged = parts.unionByName(edges.mapInArrow(_counted_twice, _ddl())).groupBy("key").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    merged = materialize(merged)
    ends = (parts.where("ends != ''").select("key", "ends", "range").repartition("key").sortWithinPartitions("key", "range")
            .select("key", "ends").mapInArrow(_digests, "key binary, ends_sha256 string"))
    # The smallest members of the parts, by their place in each range.
    known = maybe_broadcast(materialize(parts.select("range", F.col("slot").alias("parent_slot"), "key").join(merged.select("key", "conv_id"), "key")
                                        .select("range", "parent_slot", F.col("conv_id").alias("known"))))
    parents = parts.join(known, ["range", "parent_slot"]).groupBy("key").agg(F.max("known").alias("parent_conv_id"))
    whole = nodes.where(F.col("kind") == WHOLE).withColumn("ends_sha256", F.sha2("ends", 256))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS[:3], F.col("saved").alias("saved_tokens"), "ends_sha256"]
    return (whole.where("parent_slot < 0").select(*columns)
            .unionByName(whole.where("parent_slot >= 0").join(known, ["range", "parent_slot"]).withColumn("parent_conv_id", F.col("known")).select(*columns))
            .unionByName(merged.join(parents, "key", "left").join(ends, "key", "left")
                         .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*columns)))


def _ddl() -> str:
    names = {pa.int32(): "int", pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in _SCHEMA)
