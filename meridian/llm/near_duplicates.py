"""Exact Jaccard join of documents on word shingles, in regions around pivots.

The Jaccard distance is a metric, and two documents link when it is at most ``RADIUS``.

* Documents with equal sets form a class, and one of each class stands for all.
* Most documents are as far as possible from every pivot, so plain Voronoi cells would hold them
  all.  Regions are therefore opened by shared rare shingles: of two linked documents, both hold one
  of the rarest quarter of the shingles of either.  The least class with such a shingle is the pivot of all
  others with it.  A document near several pivots is replicated to each of their regions, so two
  linked documents always meet in one.
* Unrelated documents share a few shingles by chance, more of them in a larger corpus.  Linked ones share many, also
  among somewhat more than their rarest quarter, so a class with few shared ones there links to nothing and is left out.
* In a region, the distance of every member to the pivot is computed.  Members within the radius are
  linked to it.  By the triangle inequality, two members can only be linked if their distances to the
  pivot differ by at most the radius.
* The members not yet connected to their pivot become pivots of the region themselves, more of them
  in each round, and are compared with the members in that window, until none is left open.  For that, a
  region is cut into cells of like distance and like size of set, and those into blocks of bounded size, so that a region
  of any size spreads over many tasks; only blocks of neighbouring cells meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.passages import _buffers, _mixed
from meridian.llm.shingles import shingle_sets
from meridian.llm.text import read_documents, whole
from meridian.operators.components import connected_components
from meridian.session import free_shuffles, materialize, release, store_clustered

SIMILAR_PERCENT = 75
# Cells of the table that tells rare shingles from common ones; its size affects speed only.
CELL_BITS = 24
SLICES = 64
# Rare shingles that links must share: one, and one more for so many shingles of a set.
SHARED_OF = 16
# Open members of a region that become pivots in the first round, and growth from round to round.
PIVOTS, GROWTH = 32, 8
TEXT_BYTES = 1 << 20
# Shingles in a block of a region; a set counts as that many more, which bounds the sets of a block.
BLOCK_SHINGLES, SET_COST = 1 << 17, 256
# Shingles that two blocks compare at once.
COLUMNS = 4096


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    data, offsets = _buffers(column)
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + TEXT_BYTES, "right")) - 1)
        yield from shingle_sets(data, offsets[i:j + 1])
        i = j


def _class_of(shingles: np.ndarray) -> int | None:
    """A hash of the whole set; none for an empty one."""
    if not len(shingles):
        return None
    both = _mixed(shingles).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(shingles) * 0x9E3779B1)
    return int(_mixed(both).view(np.int64)[0])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _frequency_table(parts: DataFrame) -> np.ndarray:
    """For each cell, how common its hashes are, on a logarithmic scale of one byte.

    ``parts`` has ``slice`` and ``counts``: the counts of one task, one byte per cell, compressed.  The table has a
    fixed size, whatever the corpus.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                one = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8).astype(np.int64)
                total[number] = total[number] + one if number in total else one
        levels = [np.ceil(8 * np.log2(1 + t.astype(np.float64))).clip(0, 255).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["slice", "counts"])

    rows = parts.repartition(SLICES, "slice").mapInArrow(add, "slice int, counts binary").collect()
    table = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), np.uint8)
    for row in rows:
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return table.ravel()


def _counted(counts: np.ndarray) -> pa.RecordBatch:
    slices = counts.clip(0, 255).astype(np.uint8).reshape(SLICES, -1)
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([zlib.compress(s.tobytes(), 1) for s in slices], pa.binary())],
                                      ["slice", "counts"])


def _common_shingles(texts: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            for shingles in _sets(batch.column(0)):
                counts[_cells(shingles)] += 1
        yield _counted(counts)

    return _frequency_table(texts.select("text").mapInArrow(count, "slice int, counts binary"))


def _copies(x: np.ndarray, row: np.ndarray) -> np.ndarray:
    """A hash for each pair of a class and a document that has it."""
    return _mixed(x.view(np.uint64) ^ row.view(np.uint64))


def _marked_copies(classes: DataFrame) -> np.ndarray:
    """Cells that hold one of ``classes``: columns ``x``, and ``row`` for the document to take it from."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            counts[_cells(_copies(batch.column(0).to_numpy(), batch.column(1).to_numpy()))] = 1
        yield _counted(counts)

    return _frequency_table(classes.select("x", "row").mapInArrow(mark, "slice int, counts binary"))


def _least_overlap(n, percent: int):
    """The fewest shingles that a set of ``n`` has in common with any set that links to it."""
    return (percent * n + 99) // 100


def _shared_at_least(n, percent: int):
    """How many of the shingles that :func:`_regions` looks at are shared by two linked sets of at least ``n``."""
    return 1 + min(n // SHARED_OF, _least_overlap(n, percent) - 1)


def _regions(texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Distinct ``(pivot, x)``: classes ``x`` that share a rare shingle of theirs with a smaller class.

    Both are classes that share enough shingles with others to link to one.
    """
    levels = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            shingles, owners = [], []
            for own in _sets(batch.column(0)):
                name = _class_of(own)
                if name is not None and name not in sent:
                    sent.add(name)
                    # Sets this similar share more than what is left when these are taken away.
                    most = len(own) - _least_overlap(len(own), percent) + _shared_at_least(len(own), percent)
                    order = np.argsort(levels.value[_cells(own)], kind="stable")[:most]
                    shingles.append(own[order])
                    owners.append(np.full(most, name, np.int64))
            if shingles:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(owners))],
                                                 ["shingle", "x"])

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, pivot, last = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            s, x = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.concatenate([[shingle is None or s[0] != shingle], s[1:] != s[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(s)), -1))
            pivots = np.where(at >= 0, x[at], pivot)
            before = np.concatenate([[last], x[:-1]])
            shingle, pivot, last = s[-1], pivots[-1], x[-1]
            other = (pivots != x) & (before != x)
            # The pivot has a row of its own for each shingle that another class shares.
            own = pivots[other & (before == pivots)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([pivots[other], own])), pa.array(np.concatenate([x[other], own]))], ["pivot", "x"])

    rows = texts.select("text").mapInArrow(rarest, "shingle bigint, x bigint")
    # In this order the first class of a shingle is its pivot, so a shingle of any frequency passes as a stream.
    shared = materialize(rows.repartition("shingle").sortWithinPartitions("shingle", "x")
                         .mapInArrow(elect, "pivot bigint, x bigint").groupBy("pivot", "x").agg(F.count(F.lit(1)).alias("shared")), as_table=True)
    free_shuffles(texts.sparkSession)
    # The smallest set that a class can link to shares the fewest.
    enough = F.udf(lambda n: _shared_at_least(_least_overlap(n, percent), percent), "bigint")
    likely = materialize(shared.groupBy("x").agg(F.sum("shared").alias("shared")).join(classes, "x")
                         .where(F.col("shared") >= enough("n_shingles")).select("x"))
    members = shared.join(likely, "x", "left_semi").select("pivot", "x")
    # A region whose pivot is left out gets the least of its members instead.
    least = members.groupBy("pivot").agg(F.min("x").alias("least"))
    regions = materialize(members.join(least, "pivot").where("least != x").select(F.col("least").alias("pivot"), "x").distinct(), as_table=True)
    release(shared)
    return regions


def _store_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(x, shingles)`` of the ``wanted`` classes, filed by class so that joins need not shuffle it.

    ``row`` tells the document that a class is taken from, in both frames, so the sets of its copies do not move.
    """
    marks = texts.sparkSession.sparkContext.broadcast(_marked_copies(wanted))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            names, sets = [], []
            for own, row in zip(_sets(batch.column(0)), batch.column(1).to_numpy()):
                name = _class_of(own)
                if name is not None and name not in sent and marks.value[_cells(_copies(np.array([name]), np.array([row])))[0]]:
                    sent.add(name)
                    names.append(name)
                    sets.append(own.view(np.int64))
            if names:
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))],
                    ["x", "shingles"])

    found = texts.select("text", "row").mapInArrow(pick, "x bigint, shingles array<bigint>")
    sets = (found.groupBy("x").agg(F.first("shingles").alias("shingles"))
            .join(wanted.select("x"), "x", "left_semi"))
    return store_clustered(sets, "x", shuffled=True)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``x``, ``y``) with the sizes of their sets' union and intersection."""
    first = sets.select("x", F.col("shingles").alias("of_x"))
    second = sets.select(F.col("x").alias("y"), F.col("shingles").alias("of_y"))
    both = F.size(F.array_intersect("of_x", "of_y"))
    return (pairs.join(first, "x").join(second, "y").withColumn("both", both).withColumn("n", F.size("of_x"))
            .withColumn("all", F.size("of_x") + F.size("of_y") - F.col("both")).drop("of_x", "of_y"))


def _linked(percent: int):
    return 100 * F.col("both") >= percent * F.col("all")


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Entries of the boolean matrix that connect the same rows and columns as all its true entries."""
    found, open_rows, open_columns = [], linked.any(axis=1), linked.any(axis=0)
    while open_columns.any():
        columns = [int(open_columns.argmax())]
        open_columns[columns[0]] = False
        while columns:
            column = columns.pop()
            for row in np.flatnonzero(linked[:, column] & open_rows):
                open_rows[row] = False
                found.append((row, column))
                new = np.flatnonzero(linked[row] & open_columns)
                open_columns[new] = False
                found += [(row, c) for c in new]
                columns += new.tolist()
    return found


def _shared_shingles(members: list[np.ndarray], others: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """How many shingles each set of one block shares with each of another; a block is its shingles and their owners."""
    both = np.zeros(shape, np.int64)
    common = np.intersect1d(members[0], others[0])
    for low in range(0, len(common), COLUMNS):
        part, planes = common[low:low + COLUMNS], []
        for (shingles, owners), n in zip((members, others), shape):
            at = np.searchsorted(part, shingles).clip(max=len(part) - 1)
            hit = part[at] == shingles
            plane = np.zeros((n, len(part)), np.float32)
            plane[owners[hit], at[hit]] = 1
            planes.append(plane)
        both += (planes[0] @ planes[1].T).astype(np.int64)
    return both


def _links_in_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links of the members whose ``turn`` it is to members of their region with another ``root``.

    Of the links between two blocks, only as many are returned as connect the same classes.
    """
    # A little wider than the radius, for the rounding of the distances; linked members lie at most one band apart,
    # and so do the logarithms of their sizes.
    width, growth = max(1 - percent / 100, 0.05) + 1e-6, -np.log(min(percent, 95) / 100) + 1e-6
    members = members.withColumn("cell", F.struct(F.floor(F.col("apart") / width).alias("band"), F.floor(F.log("n") / growth).alias("size")))
    cost = F.col("n") + SET_COST
    layout = (members.groupBy("pivot", "cell").agg(
        *[F.ceil(F.sum(c) / BLOCK_SHINGLES).alias(name) for name, c in (("all", cost), ("turns", F.when(F.col("turn"), cost).otherwise(0)))])
        .groupBy("pivot").agg(F.collect_list(F.struct("cell", "all", "turns")).alias("cells")))
    layout = materialize(layout.where(F.exists("cells", lambda c: c["turns"] > 0)))

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side in its cell or one next to it."""
        block = F.pmod(F.xxhash64("x"), F.filter("cells", lambda c: c["cell"] == F.col("cell"))[0][own])
        near = F.filter("cells", lambda c: (F.abs(c["cell"]["band"] - F.col("cell.band")) <= 1)
                        & (F.abs(c["cell"]["size"] - F.col("cell.size")) <= 1) & (c[other] > 0))
        blocks = F.flatten(F.transform(near, lambda c: F.transform(
            F.sequence(F.lit(0).cast("bigint"), c[other] - 1), lambda i: F.struct(c["cell"].alias("cell"), i.alias("block")))))
        rows = rows.join(layout, "pivot").withColumn("here", F.struct("cell", block.alias("block"))).withColumn("there", F.explode(blocks))
        order = ("here", "there") if own == "all" else ("there", "here")
        return rows.select(F.xxhash64("pivot", *order).alias("meeting"), "x", "root", F.lit(own == "turns").alias("turn"))

    sides = materialize(placed(members, "all", "turns").unionAll(placed(members.where("turn"), "turns", "all")), as_table=True)
    # Blocks that meet only rows already connected have nothing to find.
    useful = (sides.groupBy("meeting").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count_if("turn").alias("turns"), F.count(F.lit(1)).alias("rows"))
              .where("low < high and turns > 0 and turns < rows").select("meeting"))
    sides = materialize(sides.join(useful, "meeting", "left_semi"), as_table=True)

    def with_sets(rows: DataFrame) -> DataFrame:
        """The sets come last, so they move only once."""
        # Columns of their own on either side, which the planner could not tell apart otherwise.
        return rows.join(sets, "x").select(*[F.col(c).alias(c) for c in ("meeting", "x", "root", "shingles")]).groupBy("meeting")

    def meet(members: pa.Table, turns: pa.Table) -> pa.Table:
        if not len(members) or not len(turns):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        names, roots, sizes, blocks = [], [], [], []
        for side in (members, turns):
            lists = side["shingles"].combine_chunks()
            names.append(side["x"].to_numpy())
            roots.append(side["root"].to_numpy())
            sizes.append(np.asarray(lists.value_lengths(), np.int64))
            blocks.append((lists.flatten().to_numpy(), np.repeat(np.arange(len(side)), sizes[-1])))
        both = _shared_shingles(*blocks, (len(names[0]), len(names[1])))
        linked = 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)
        found = np.array(_forest(linked & (roots[0][:, None] != roots[1])), np.int64).reshape(-1, 2)
        return pa.table({"a": names[0][found[:, 0]], "b": names[1][found[:, 1]]})

    return with_sets(sides.where("not turn")).cogroup(with_sets(sides.where("turn"))).applyInArrow(meet, "a bigint, b bigint")


def class_links(texts: DataFrame, classes: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(node, root)`` of the connected components of all classes that link to another.

    ``texts`` has ``text`` and ``row``, a number for its document; ``classes`` has each class ``x`` once, with its
    ``n_shingles`` and the ``row`` of one document.
    """
    spark = texts.sparkSession
    regions = _regions(texts, classes, percent)
    members = regions.select("x").unionAll(regions.select(F.col("pivot").alias("x"))).distinct()
    sets = _store_sets(texts, materialize(classes.join(members, "x", "left_semi").select("x", "row")))
    free_shuffles(spark)
    near = _compared(regions.withColumnRenamed("pivot", "y"), sets)
    stored_members = members = materialize(near.select(F.col("y").alias("pivot"), "x", (1 - F.col("both") / F.col("all")).alias("apart"),
                                      "n", _linked(percent).alias("linked"), F.lit(False).alias("done")), as_table=True)
    del near
    release(regions)
    free_shuffles(spark)
    links = members.where("linked").select(F.col("x").alias("a"), F.col("pivot").alias("b"))
    most = PIVOTS
    while True:
        roots = materialize(connected_components(links))
        named = (members.join(roots.select(F.col("node").alias("x"), "root"), "x", "left")
                 .join(roots.select(F.col("node").alias("pivot"), F.col("root").alias("home")), "pivot", "left")
                 .withColumn("root", F.coalesce("root", "x")).withColumn("home", F.coalesce("home", "pivot")))
        # Open: neither connected to the region's pivot nor compared with the whole region.
        named = materialize(named.select("pivot", "x", "apart", "n", "root", "done", ((F.col("root") != F.col("home")) & ~F.col("done")).alias("open")),
                            as_table=True)
        release(stored_members)
        release(links)
        waiting = named.where("open").groupBy("pivot").agg(F.count(F.lit(1)).alias("waiting"))
        if waiting.isEmpty():
            release(sets)
            release(named)
            return roots
        # About ``most`` of a region's open members, all of them where there are fewer.
        drawn = F.pmod(F.xxhash64("x", F.lit(most)), F.col("waiting")) < most
        stored_members = materialize(named.join(waiting, "pivot").withColumn("turn", F.col("open") & drawn), as_table=True)
        release(named)
        found = _links_in_regions(stored_members.select("pivot", "x", "apart", "n", "root", "turn"), sets, percent)
        links = materialize(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(found), as_table=True)
        del found
        free_shuffles(spark)
        members = stored_members.select("pivot", "x", "apart", "n", (F.col("done") | F.col("turn")).alias("done"))
        most *= GROWTH


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of five-word shingles have at least ``percent`` of their union
    in common; ``component_id`` is the smallest ``doc_id`` reachable by links, the document itself
    included.  Null and empty texts link with nothing.  Repeated rows have a row each; a row without an id
    is linked like any other, but never names a component.
    """
    texts = docs.select("doc_id", whole("text").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(own), _class_of(own)) for own in _sets(batch.column(1))]
            n, names = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(names, pa.int64())],
                                             ["doc_id", "n_shingles", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = materialize(texts.mapInArrow(describe, f"doc_id {kind}, n_shingles bigint, x bigint"), as_table=True)
    number = F.xxhash64("doc_id").alias("row")
    classes = known.where("x is not null").select("x", "n_shingles", number).groupBy("x").agg(F.first("n_shingles").alias("n_shingles"), F.min("row").alias("row"))
    roots = class_links(texts.select("text", number), materialize(classes, as_table=True), percent)
    least = (known.where("x is not null").groupBy("x").agg(F.min("doc_id").alias("least"))
             .join(roots.withColumnRenamed("node", "x"), "x", "left").withColumn("root", F.coalesce("root", "x")))
    least = materialize(least, as_table=True)
    named = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("x", "component_id")
    return (known.join(named, "x", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their group of near duplicates.

    A row that occurs several times stays once; rows without an id all stay.
    """
    groups = near_duplicates(docs, percent)
    first = groups.where("component_id = doc_id").select("doc_id").distinct()
    # Always a merge join: how much text moves must not depend on how many documents stay.
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every row of ``documents``."""
    return near_duplicates(read_documents(spark, data_dir))
