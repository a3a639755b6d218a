"""Shortest paths on DataFrames by frontier relaxation (Bellman-Ford with a work list).

One engine serves every shortest-path job of the library:

* many graphs at once (``scope`` columns, e.g. one graph per file),
* many sources at once (``origin`` columns carried by the state but not by edges),
* distances only, or the full shortest-path tree (hops and predecessor),
* labels carried along paths (e.g. which hub a distance came from),
* point-to-point pruning against the best distance found so far to the targets,
* negative weights, with detection of negative cycles.

Each round is one Catalyst plan: the frontier (rows that improved last round) is
joined to the edges, the candidates are unioned with the state, and a single
``groupBy(key).agg(min(...))`` both merges and detects improvement.  The state
only holds reached vertices.  Between rounds the state is cut from its lineage by
a reliable checkpoint (or written as a table when a work folder is given, which
also lets a stopped job resume from its last finished round).  Only a row count
returns to the driver per round.

Scale notes:

* Parallel edges are reduced to the lightest once, before the loop.
* A vertex with a huge out-degree (a hub can own a third of all edges) is split:
  its edges are spread over ``n_salt`` buckets by a hash of ``dst`` and its frontier
  row is repeated once per bucket, so no single task joins all of its edges.  The
  table of split vertices has at most ``edges / fanout_chunk`` rows, which bounds
  its broadcast.
* The min-aggregate is partial (map-side) first, so hot destinations are combined
  before the shuffle.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meridian.operators.broadcast import BROADCAST_ROW_LIMIT, maybe_broadcast
from meridian.session import materialize, read_clustered, release, store_clustered

INF = float("inf")
# Out-degree above which a vertex's edges are split into several join buckets.
DEFAULT_FANOUT_CHUNK = 1 << 16


class NegativeCycleError(ValueError):
    """A cycle of negative total weight is reachable from a source."""


@dataclass(frozen=True)
class EdgeIndex:
    """Edges prepared for repeated expansion.

    ``edges``: scope + (src, salt, dst, weight), the lightest edge of each pair.
    ``salts``: scope + (src, n_salt) for the vertices whose edges are split.
    """

    edges: DataFrame
    salts: DataFrame
    scope: tuple[str, ...]
    landmarks: int = 0   # when > 0, edges also carry the dst's landmark distances (_lf, _lb)
    n_split: int = -1    # rows of ``salts``; 0 means no vertex is split (-1: not counted)
    identity: str | None = None  # digest of the edges it was built from, when it is kept in a folder


def index_edges(edges: DataFrame, scope: tuple[str, ...] = (), *, fanout_chunk: int = DEFAULT_FANOUT_CHUNK,
                keep_negative_loops: bool = False, work_dir: str | None = None) -> EdgeIndex:
    """Reduce usable edges (scope + src, dst, weight) to an :class:`EdgeIndex`.

    Self-loops are dropped (they never shorten a path) unless they are negative and
    ``keep_negative_loops`` is set, since a negative self-loop is a negative cycle.
    With ``work_dir`` the index is kept there, and a resumed job reads it instead of shuffling the edges again.
    """
    scope = tuple(scope)
    identity = folder = None
    if work_dir is not None:
        spark = edges.sparkSession
        identity = f"{_contents(edges)} {scope} {fanout_chunk} {keep_negative_loops}"
        note = os.path.join(work_dir, "index")
        if _exists(spark, note):
            kept_index = spark.read.json(note, "identity string, folder string, tasks int, keys array<string>, n_split int").first()
            if kept_index.identity != identity:
                raise ValueError(f"{work_dir} holds the edges of another search; use a new folder")
            folder = os.path.join(work_dir, kept_index.folder)
            return EdgeIndex(read_clustered(spark, os.path.join(folder, "edges"), kept_index.tasks, *kept_index.keys),
                             spark.read.parquet(os.path.join(folder, "split")), scope, n_split=kept_index.n_split, identity=identity)
        folder = os.path.join(work_dir, f"index-{os.urandom(6).hex()}")
    loop_ok = F.col("src") != F.col("dst")
    if keep_negative_loops:
        loop_ok = loop_ok | (F.col("weight") < 0)
    kept = edges.where(loop_ok)
    # Raw out-degree bounds the reduced out-degree, so it is safe for sizing the split.
    degree = _crowded(kept, [*scope, "src"], fanout_chunk).groupBy(*scope, "src").agg(F.count(F.lit(1)).alias("out_degree"))
    salts, n_split = _observe_rows(
        degree.where(F.col("out_degree") > fanout_chunk)
        .select(*scope, "src", F.ceil(F.col("out_degree") / fanout_chunk).cast("int").alias("n_salt")))
    # At most (number of edges / fanout_chunk) rows: a proven bound for the broadcast.
    tagged = (kept.join(F.broadcast(salts), [*scope, "src"], "left")
              .select(*scope, "src",
                      F.when(F.col("n_salt").isNull(), F.lit(0))
                      .otherwise(F.pmod(F.xxhash64("dst"), F.col("n_salt"))).cast("int").alias("salt"),
                      "dst", "weight"))
    # The salt depends only on (src, dst), so one shuffle on (src, salt) both spreads a hot
    # source over its buckets and already clusters every (src, dst) pair for the reduction.
    # They are stored in that layout, so no round shuffles them again.
    keys = [*scope, "src", *(["salt"] if n_split else [])]
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lightest = tagged.repartition(tasks, *keys).groupBy(*scope, "src", "salt", "dst").agg(F.min("weight").alias("weight"))
    if folder is None:
        return EdgeIndex(store_clustered(lightest, *keys, shuffled=True), salts, scope, n_split=n_split)
    stored = store_clustered(lightest, *keys, shuffled=True, path=os.path.join(folder, "edges"))
    salts.write.parquet(os.path.join(folder, "split"))
    # Written last: a folder that the note does not name was left unfinished and is not used.
    (spark.createDataFrame([(identity, os.path.basename(folder), tasks, keys, n_split)],
                           "identity string, folder string, tasks int, keys array<string>, n_split int")
     .coalesce(1).write.json(note))
    return EdgeIndex(stored, salts, scope, n_split=n_split, identity=identity)


# Groups of keys that are counted first, to find the few keys with very many rows.
KEY_GROUPS = 1 << 16


def _crowded(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """The keys of ``rows``, without most of those that have at most ``limit`` rows.

    Counting every key would shuffle nearly as many rows as there are.  A key with more than ``limit`` rows lies in a group with
    more than that, and there are at most (number of rows / limit) such groups.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("_group")
    full = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select("_group")
    return rows.select(*keys, group).join(F.broadcast(full), "_group", "left_semi").drop("_group")


def landmark_distances(index: EdgeIndex, reverse_index: EdgeIndex, landmarks: DataFrame) -> DataFrame:
    """Per vertex, its distances from and to each landmark, for A*-style lower bounds.

    ``landmarks``: scope + (id, rank) with ranks 0..k-1 in each scope.  Returns
    scope + (id, _lf, _lb): arrays over landmark ranks of d(landmark, v) and
    d(v, landmark), +inf when there is no path.  Two multi-source searches (over
    the edges and over the reversed edges) compute them; by the triangle
    inequality d(L, t) - d(L, v) and d(v, L) - d(t, L) never exceed d(v, t).
    """
    scope = list(index.scope)
    k = landmarks.select("rank").agg(F.max("rank")).collect()[0][0]
    k = 0 if k is None else k + 1
    seeds = landmarks.select(*scope, F.col("rank").alias("_lm"), "id", F.lit(0.0).alias("distance"))
    fwd = relax(index, seeds, origin=("_lm",)).withColumn("_dir", F.lit(0))
    bwd = relax(reverse_index, seeds, origin=("_lm",)).withColumn("_dir", F.lit(1))
    both = fwd.unionByName(bwd)
    slots = [F.max(F.when((F.col("_dir") == d) & (F.col("_lm") == i), F.col("distance"))).alias(f"_{d}_{i}")
             for d in (0, 1) for i in range(k)]
    per_vertex = both.groupBy(*scope, "id").agg(*slots)
    inf = F.lit(INF)
    return per_vertex.select(
        *scope, "id",
        F.array(*[F.coalesce(F.col(f"_0_{i}"), inf) for i in range(k)]).alias("_lf"),
        F.array(*[F.coalesce(F.col(f"_1_{i}"), inf) for i in range(k)]).alias("_lb"))


def with_landmarks(index: EdgeIndex, per_vertex: DataFrame) -> EdgeIndex:
    """The same edges carrying their destination's landmark arrays, so candidates can be
    bounded where they are made, without another join per round."""
    scope = list(index.scope)
    k = len(per_vertex.select("_lf").first()[0]) if not per_vertex.isEmpty() else 0
    if k == 0:
        return index
    attrs = per_vertex.select(*scope, F.col("id").alias("dst"), "_lf", "_lb")
    # Destinations no landmark reaches either way get no bound (+inf terms are skipped).
    joined = index.edges.join(attrs, [*scope, "dst"], "left")
    none = F.array(*[F.lit(INF)] * k)
    edges = store_clustered(joined.select(*index.edges.columns,
                                          F.coalesce(F.col("_lf"), none).alias("_lf"),
                                          F.coalesce(F.col("_lb"), none).alias("_lb")),
                            *scope, "src", *(["salt"] if index.n_split else []))
    return EdgeIndex(edges, index.salts, index.scope, k, index.n_split)


def _lower_bound(k: int) -> Column:
    """Largest landmark lower bound on the distance from a candidate to its origin's targets.

    ``_lf``/``_lb`` are the candidate's arrays; ``_tf`` holds, per landmark, the least
    d(L, t) over the origin's targets and ``_tb`` the greatest d(t, L).  A term whose
    subtracted value is +inf says nothing and counts as -inf.
    """
    terms = [F.lit(0.0)]
    for i in range(k):
        lf, lb = F.get(F.col("_lf"), i), F.get(F.col("_lb"), i)
        tf, tb = F.get(F.col("_tf"), i), F.get(F.col("_tb"), i)
        terms.append(F.when(lf == INF, F.lit(-INF)).otherwise(tf - lf))
        terms.append(F.when(tb == INF, F.lit(-INF)).otherwise(lb - tb))
    return F.greatest(*terms)


def _target_landmarks(targets: DataFrame, index: EdgeIndex, per_vertex: DataFrame, so: list[str]) -> DataFrame:
    """Per origin: least d(L, t) and greatest d(t, L) over its targets, per landmark."""
    scope = list(index.scope)
    k = index.landmarks
    attrs = per_vertex.select(*scope, F.col("id").alias("target"), "_lf", "_lb")
    t = targets.join(attrs, [*scope, "target"], "left")
    inf = F.lit(INF)
    aggs = []
    for i in range(k):
        aggs.append(F.min(F.coalesce(F.get(F.col("_lf"), i), inf)).alias(f"_tf{i}"))
        aggs.append(F.max(F.coalesce(F.get(F.col("_lb"), i), inf)).alias(f"_tb{i}"))
    grouped = t.withColumn("_one", F.lit(1)).groupBy(*(so or ["_one"])).agg(*aggs)
    return grouped.select(*(so or ["_one"]),
                          F.array(*[F.col(f"_tf{i}") for i in range(k)]).alias("_tf"),
                          F.array(*[F.col(f"_tb{i}") for i in range(k)]).alias("_tb"))


@dataclass(frozen=True)
class RelaxSpec:
    """What the state tracks besides the distance.

    ``hops``: count edges and prefer fewer among equal distances.
    ``carry``: columns copied along edges and compared after distance and hops.
    ``pred``: keep the least predecessor among equally good candidates.
    """

    hops: bool = False
    carry: tuple[str, ...] = ()
    pred: bool = False

    @property
    def simple(self) -> bool:
        return not (self.hops or self.carry or self.pred)

    def order_fields(self) -> list[str]:
        return ["distance", *(["hops"] if self.hops else []), *self.carry, *(["pred"] if self.pred else [])]

    def compare_fields(self) -> list[str]:
        return ["distance", *(["hops"] if self.hops else []), *self.carry]


def _expand(frontier: DataFrame, index: EdgeIndex, origin: tuple[str, ...], spec: RelaxSpec, hashed: bool = False,
            small: bool = False) -> DataFrame:
    """Candidates reached over one edge from each frontier row.

    With ``hashed``, each task holds its frontier rows in memory and streams the stored edges past them.  So
    no round sorts the edges, or gathers the frontier on the driver to broadcast it.  Only a ``small`` one is broadcast: every
    task then finds its edges by the vertex alone, whatever bucket they lie in.
    """
    scope = index.scope
    keys = [*scope, "id"]
    if small:
        fanned = F.broadcast(frontier)
    elif index.n_split == 0:
        # No vertex is split: every edge sits in bucket 0.
        fanned = frontier
    else:
        keys.append("salt")
        salts = F.broadcast(index.salts.withColumnRenamed("src", "id"))
        fanned = (frontier.join(salts, [*scope, "id"], "left")
                  .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salt"), F.lit(1)) - 1)))
                  .drop("n_salt"))
    edges = index.edges.withColumnRenamed("src", "id")
    joined = (fanned.hint("shuffle_hash") if hashed and not small else fanned).join(edges, keys)
    if "reach" in frontier.columns:
        joined = joined.where(F.col("distance") + F.col("weight") <= F.col("reach"))
    cols = [*[F.col(c) for c in scope], *[F.col(c) for c in origin], F.col("dst").alias("id"),
            (F.col("distance") + F.col("weight")).alias("distance")]
    if spec.hops:
        cols.append((F.col("hops") + 1).alias("hops"))
    cols.extend(F.col(c) for c in spec.carry)
    if spec.pred:
        cols.append(F.col("id").alias("pred"))
    if index.landmarks:
        cols.extend([F.col("_lf"), F.col("_lb")])
    return joined.select(*cols)


def _merge(state: DataFrame, candidates: DataFrame, keys: list[str], spec: RelaxSpec) -> DataFrame:
    """Union candidates with the state and keep the best row per key, flagging improvements."""
    fields = spec.order_fields()
    old = state.select(*keys, *fields, F.lit(True).alias("_old"))
    new = candidates.select(*keys, *fields, F.lit(False).alias("_old"))
    both = old.unionByName(new)
    if spec.simple:
        merged = both.groupBy(*keys).agg(
            F.min("distance").alias("distance"),
            F.min(F.when(F.col("_old"), F.col("distance"))).alias("_prev"))
        changed = F.col("_prev").isNull() | (F.col("distance") < F.col("_prev"))
        return merged.select(*keys, "distance", changed.alias("changed"))
    packed = F.struct(*[F.col(c) for c in fields])
    merged = both.groupBy(*keys).agg(
        F.min(packed).alias("_best"),
        F.min(F.when(F.col("_old"), packed)).alias("_prev"))
    cmp_best = F.struct(*[F.col(f"_best.{c}") for c in spec.compare_fields()])
    cmp_prev = F.struct(*[F.col(f"_prev.{c}") for c in spec.compare_fields()])
    changed = F.col("_prev").isNull() | (cmp_best < cmp_prev)
    return merged.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields], changed.alias("changed"))


# State size (rows) from which a round with a small frontier looks up only the
# candidates' keys and appends the improvements, instead of merging the whole state.
DELTA_MIN_STATE_ROWS = 1_000_000
# At most this many tables hold the state; then those of the improvements become one.
MAX_STATE_PARTS = 8
# State parts at least this large are stored as Parquet tables rather than checkpoints.
TABLE_MIN_ROWS = 2_000_000
# Rows up to which the frontier of a large state is broadcast.
SMALL_FRONTIER_ROWS = 10_000
# Frontier rows per task up to which they are held in memory to meet the edges; more are sorted, which can spill.
HASHED_ROWS_PER_TASK = 1_000_000


def _fields(df: DataFrame, keys: list[str], spec: RelaxSpec) -> DataFrame:
    return df.select(*keys, *spec.order_fields())


def _best_per_key(df: DataFrame, keys: list[str], spec: RelaxSpec) -> DataFrame:
    """The least row per key (by distance, then the other ordered fields)."""
    if spec.simple:
        return df.groupBy(*keys).agg(F.min("distance").alias("distance"))
    fields = spec.order_fields()
    packed = F.struct(*[F.col(c) for c in fields])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_s"))
            .select(*keys, *[F.col(f"_s.{c}").alias(c) for c in fields]))


def _union(parts: list[DataFrame], keys: list[str], spec: RelaxSpec) -> DataFrame:
    out = _fields(parts[0], keys, spec)
    for part in parts[1:]:
        out = out.unionByName(_fields(part, keys, spec))
    return out


def _current(parts: list[DataFrame], keys: list[str], spec: RelaxSpec, only: DataFrame | None = None) -> DataFrame:
    """Current state per key over the parts (later parts hold only improvements).

    ``only``: restrict to these keys first (a semi join), so a lookup for a few
    keys never aggregates the whole state.
    """
    rows = _union(parts, keys, spec)
    if only is not None:
        rows = rows.join(only, keys, "left_semi")
    elif len(parts) == 1:
        return rows
    return _best_per_key(rows, keys, spec)


def _targets_bound(parts: list[DataFrame], targets: DataFrame, keys: list[str], spec: RelaxSpec,
                   scope_origin: list[str], upper: DataFrame | None = None) -> DataFrame:
    """Per origin, the largest over its targets of the best distance known so far.

    An unreached target counts as +inf, or as its landmark upper bound when
    ``upper`` (scope + origin + target, _ub) is given.
    """
    wanted = targets.select(*scope_origin, F.col("target").alias("id"))
    reached = _current(parts, keys, spec, only=wanted).select(*scope_origin, "id", "distance")
    best = wanted.join(reached, [*scope_origin, "id"], "left").withColumn(
        "_best", F.coalesce(F.col("distance"), F.lit(INF)))
    if upper is not None:
        best = (best.join(upper.withColumnRenamed("target", "id"), [*scope_origin, "id"], "left")
                .withColumn("_best", F.least(F.col("_best"), F.coalesce(F.col("_ub"), F.lit(INF)))))
    so = scope_origin or ["_one"]
    return best.withColumn("_one", F.lit(1)).groupBy(*so).agg(F.max("_best").alias("_bound"))


def _landmark_upper_bounds(seeds: DataFrame, targets: DataFrame, per_vertex: DataFrame, scope: list[str],
                           so: list[str], k: int) -> DataFrame:
    """Per (origin, target): min over landmarks L of d(seed) + d(seed, L) + d(L, target).

    A path through a landmark exists whenever this is finite, so it bounds the
    true distance from above before the search has reached the target.
    """
    inf = F.lit(INF)
    key = so or ["_one"]
    at_seed = (seeds.withColumn("_one", F.lit(1))
               .join(per_vertex.select(*scope, "id", "_lb"), [*scope, "id"])
               .groupBy(*key)
               .agg(*[F.min(F.col("distance") + F.get(F.col("_lb"), i)).alias(f"_s{i}") for i in range(k)]))
    at_target = (targets.withColumn("_one", F.lit(1))
                 .join(per_vertex.select(*scope, F.col("id").alias("target"), "_lf"), [*scope, "target"]))
    ub = F.least(*[F.col(f"_s{i}") + F.coalesce(F.get(F.col("_lf"), i), inf) for i in range(k)], inf)
    return at_target.join(at_seed, key).select(*so, "target", ub.alias("_ub"))


def _delta_round(parts: list[DataFrame], candidates: DataFrame, keys: list[str], spec: RelaxSpec,
                 work_dir: str | None, round_no: int,
                 flags: DataFrame | None = None) -> tuple[DataFrame, int, int, int]:
    """Look up the current rows of the candidates' keys only and keep the improvements.

    Rows whose ordered fields improve form the delta; ``changed`` marks those whose
    distance (or hops, or carried label) improved, which are the next frontier.
    A predecessor-only improvement updates the state without being expanded again.
    """
    fields = spec.order_fields()
    best, n_best = _observe_rows(_best_per_key(candidates, keys, spec), as_table=True)
    if n_best == 0:
        return best.withColumn("changed", F.lit(False)), 0, 0, 0
    probe = best.select(*keys)
    if n_best <= BROADCAST_ROW_LIMIT:
        probe = F.broadcast(probe)
    current = _current(parts, keys, spec, only=probe)
    packed = F.struct(*[F.col(c) for c in fields])
    cmp_fields = spec.compare_fields()
    joined = (best.select(*keys, packed.alias("_c"))
              .join(current.select(*keys, packed.alias("_p")), keys, "left"))
    better = F.col("_p").isNull() | (F.col("_c") < F.col("_p"))
    changed = F.col("_p").isNull() | (F.struct(*[F.col(f"_c.{c}") for c in cmp_fields])
                                      < F.struct(*[F.col(f"_p.{c}") for c in cmp_fields]))
    delta = joined.where(better).select(*keys, *[F.col(f"_c.{c}").alias(c) for c in fields],
                                        changed.alias("changed"))
    # Stored as a table: its size estimate must not carry the lookup join's product.
    out = _persist_part(delta, work_dir, round_no, "delta", expected_rows=TABLE_MIN_ROWS, flags=flags)
    release(best)
    return out


def relax(index: EdgeIndex, seeds: DataFrame, *, origin: tuple[str, ...] = (), spec: RelaxSpec = RelaxSpec(),
          targets: DataFrame | None = None, max_distance: float | None = None, negative: bool = False,
          max_rounds: int | None = None, work_dir: str | None = None,
          delta_min_state_rows: int = DELTA_MIN_STATE_ROWS, landmarks: DataFrame | None = None,
          admit: Callable[[DataFrame], DataFrame] | None = None, reach: DataFrame | None = None) -> DataFrame:
    """Run relaxation rounds until no row improves; return the state of reached vertices.

    ``seeds``: scope + origin + (id, distance[, hops][, carry...][, pred]) rows to start from.
    ``targets``: scope + origin + (target) rows; when given, frontier rows farther
    than every target of their origin are not expanded.  Only the targets'
    distances (and tree rows along their paths) are then exact.
    ``max_distance``: drop candidates farther than this budget (exact within it).
    ``negative``: admit negative weights; raises :class:`NegativeCycleError` when a
    negative cycle is reachable.  Needs ``spec.pred``.
    ``work_dir``: write each round's table there and resume from the last finished
    round when the folder already holds one.
    ``delta_min_state_rows``: state size from which rounds with a small frontier
    append improvements instead of merging the whole state.
    ``landmarks``: the output of :func:`landmark_distances`, with ``targets`` and an
    index made by :func:`with_landmarks`; candidates whose distance plus the
    landmark lower bound exceeds every target's best distance are never stored.
    ``admit``: given the candidates of a round, returns those that the search may keep.
    ``reach``: scope + origin + (reach) rows, a ``max_distance`` for each origin.

    The state is a list of parts: one full table, then delta tables holding only
    improved rows.  A round with a large frontier (or many improved rows) merges all
    parts with the candidates into one new full table; a round with a small
    frontier over a large state reads only the rows of the candidates' keys.
    Returns scope + origin + (id, distance[, hops][, carry...][, pred]).
    """
    spark = seeds.sparkSession
    scope = index.scope
    keys = [*scope, *origin, "id"]
    fields = spec.order_fields()
    so = [*scope, *origin]
    if negative and not (spec.pred and spec.hops):
        # Without hop counts, the predecessors of a zero-weight cycle can form a loop like those of a negative one.
        raise ValueError("negative weights need predecessors and hops to detect cycles")

    if work_dir is not None:
        _claim_work_dir(spark, work_dir, index, seeds, f"{scope} {origin} {spec} {max_distance} {negative}")
    resumed = _resume_parts(spark, work_dir) if work_dir is not None else None
    if resumed is not None:
        parts, round_no = resumed
        n_changed = parts[-1].where(F.col("changed")).count()
        sizes = [p.count() for p in parts]
        state_rows, full_rows = sum(sizes), sizes[0]
    else:
        seed_cols = [F.col(c) for c in keys] + [F.col("distance").cast("double").alias("distance")]
        if spec.hops:
            seed_cols.append(F.coalesce(F.col("hops"), F.lit(0)).cast("int").alias("hops") if "hops" in seeds.columns
                             else F.lit(0).alias("hops"))
        seed_cols.extend(F.col(c) for c in spec.carry)
        if spec.pred:
            seed_cols.append((F.col("pred") if "pred" in seeds.columns else F.lit(None))
                             .cast(index.edges.schema["src"].dataType).alias("pred"))
        seeded = _best_per_key(seeds.select(*seed_cols), keys, spec).withColumn("changed", F.lit(True))
        first, state_rows, n_changed, _ = _persist_part(seeded, work_dir, 0, "full")
        parts, round_no, full_rows = [first], 1, state_rows

    if targets is not None:
        targets = maybe_broadcast(materialize(targets.select(*so, "target").distinct()))
    if reach is not None:
        reach = _detached(reach.select(*so, "reach"))
    flags = None
    if targets is not None:
        flags = targets.select(*so, F.col("target").alias("id"), F.lit(True).alias("_is_t")).distinct()
    goal = upper = None
    if targets is not None and landmarks is not None and index.landmarks:
        goal = _detached(_target_landmarks(targets, index, landmarks, so))
        seed_rows = seeds.select(*keys, F.col("distance").cast("double").alias("distance"))
        upper = _detached(_landmark_upper_bounds(seed_rows, targets, landmarks, list(scope), so, index.landmarks))

    hashed_rows = HASHED_ROWS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rounds_bound = None
    bound, target_hits = None, 0
    while n_changed > 0:
        if max_rounds is not None and round_no > max_rounds:
            raise RuntimeError(f"the search is not finished after {max_rounds} rounds")
        frontier = parts[-1].where(F.col("changed")).drop("changed")
        if targets is not None:
            # The bound moves only when a target improves, so it is refreshed only then.
            if bound is None or target_hits > 0:
                bound = _detached(_targets_bound(parts, targets, keys, spec, so, upper))
            frontier = (frontier.withColumn("_one", F.lit(1)).join(bound, so or ["_one"], "left")
                        .where(F.col("_bound").isNull() | (F.col("distance") <= within_rounding(F.col("_bound"))))
                        .drop("_bound", "_one"))
        if reach is not None:
            frontier = frontier.join(reach, so)
        candidates = _expand(frontier, index, origin, spec, hashed=n_changed <= hashed_rows,
                             small=state_rows >= delta_min_state_rows and n_changed <= SMALL_FRONTIER_ROWS)
        if index.landmarks:
            if goal is not None:
                # Keep a candidate only if it may still lead to some target of its origin.
                limit, ahead = within_rounding(F.col("_bound")), _lower_bound(index.landmarks)
                candidates = (candidates.withColumn("_one", F.lit(1))
                              .join(bound, so or ["_one"], "left").join(goal, so or ["_one"], "left")
                              .where(F.col("_bound").isNull() | F.col("_tf").isNull()
                                     | ((ahead < F.lit(float("inf"))) & (F.col("distance") + ahead <= limit)))
                              .drop("_bound", "_tf", "_tb", "_one"))
            candidates = candidates.drop("_lf", "_lb")
        if max_distance is not None:
            candidates = candidates.where(F.col("distance") <= F.lit(float(max_distance)))
        if admit is not None:
            candidates = admit(candidates)
        use_delta = (state_rows >= delta_min_state_rows and n_changed * 8 < state_rows
                     and state_rows <= 2 * full_rows)
        if use_delta:
            if len(parts) >= MAX_STATE_PARTS:
                # The newest part stays as it is: it tells the frontier.
                improved = materialize(_best_per_key(_union(parts[1:-1], keys, spec), keys, spec), as_table=True)
                for old in parts[1:-1]:
                    release(old)
                parts = [parts[0], improved, parts[-1]]
            delta, n_rows, n_changed, target_hits = _delta_round(parts, candidates, keys, spec, work_dir,
                                                                 round_no, flags)
            if n_rows > 0:
                parts.append(delta)
                state_rows += n_rows
        else:
            merged = _merge(_union(parts, keys, spec), candidates, keys, spec)
            full, state_rows, n_changed, target_hits = _persist_part(merged, work_dir, round_no, "full",
                                                                     state_rows, flags)
            for old in parts:
                release(old)
            parts, full_rows = [full], state_rows
        if negative and n_changed > 0:
            if n_rounds_bound is None:
                # A shortest path without a negative cycle has fewer edges than there are vertices.
                n_rounds_bound = state_rows + index.edges.count() + 1
            if round_no >= 8 and (round_no & (round_no - 1)) == 0:
                if _pred_graph_has_cycle(_current(parts, keys, spec), so):
                    raise NegativeCycleError("a negative-weight cycle is reachable from the source")
            if round_no > n_rounds_bound:
                raise NegativeCycleError("a negative-weight cycle is reachable from the source")
        round_no += 1
    if len(parts) == 1:
        return _fields(parts[0], keys, spec)
    return materialize(_current(parts, keys, spec))


def within_rounding(bound: Column) -> Column:
    """``bound`` with room for rounding: landmark distances add the weights of a path in another order."""
    return bound + F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(bound))


def _contents(df: DataFrame) -> str:
    """Row count and a digest of the rows, whatever their order."""
    return str(tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()))


def _exists(spark, path: str) -> bool:
    """Whether ``path`` holds the whole result of a write."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def _claim_work_dir(spark, work_dir: str, index: EdgeIndex, seeds: DataFrame, options: str) -> None:
    """Note in a new ``work_dir`` which search it belongs to; refuse one that belongs to another."""
    identity = f"{index.identity or _contents(index.edges)} {_contents(seeds)} {options}".replace("\n", " ")
    note = os.path.join(work_dir, "search")
    if _exists(spark, note):
        if [row.value for row in spark.read.text(note).collect()] != [identity]:
            raise ValueError(f"{work_dir} holds the rounds of another search; use a new folder")
    else:
        spark.createDataFrame([(identity,)], "value string").coalesce(1).write.text(note)


def _part_name(round_no: int, kind: str) -> str:
    return f"part={round_no:06d}-{kind}"


def _resume_parts(spark, work_dir: str) -> tuple[list[DataFrame], int] | None:
    """The parts written by an earlier run: the last full table and the deltas after it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(work_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("part=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            round_no, kind = name.split("=", 1)[1].split("-", 1)
            done.append((int(round_no), kind))
    fulls = [r for r, k in done if k == "full"]
    if not fulls:
        return None
    last_full = max(fulls)
    chosen = [(last_full, "full")] + sorted((r, k) for r, k in done if k == "delta" and r > last_full)
    parts = [spark.read.parquet(os.path.join(work_dir, _part_name(r, k))) for r, k in chosen]
    return parts, chosen[-1][0] + 1


def _detached(df: DataFrame) -> DataFrame:
    """A small per-origin table rebuilt so its size estimate no longer derives from the state.

    Joining a frame computed from the state back into the next state would square
    the planner's size estimate every round (join estimates multiply, and they
    survive checkpoints).  Up to the broadcast limit the rows are rebuilt as a
    local table and broadcast; beyond it they are written as a Parquet table,
    whose estimate comes from its files.
    """
    rows = df.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if len(rows) <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return materialize(df, as_table=True)


def _observe_rows(df: DataFrame, as_table: bool = False) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same job."""
    seen = Observation("rows")
    out = materialize(df.observe(seen, F.count(F.lit(1)).alias("n")), as_table=as_table)
    return out, int(seen.get["n"])


def _persist_part(part: DataFrame, work_dir: str | None, round_no: int, kind: str,
                  expected_rows: int = 0, flags: DataFrame | None = None) -> tuple[DataFrame, int, int, int]:
    """Materialize one state part; count its rows, improved rows and improved targets in one job.

    ``flags``: keys + ``_is_t`` marking target rows; when given, the third count
    says whether any target's distance improved this round.
    """
    if flags is not None:
        part = part.join(flags, [c for c in flags.columns if c != "_is_t"], "left")
    hit = F.count_if(F.col("changed") & F.coalesce(F.col("_is_t"), F.lit(False))) if flags is not None \
        else F.lit(0).cast("bigint")
    seen = Observation(f"part{round_no}")
    observed = part.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("changed")).alias("changed"),
                            hit.alias("hit"))
    if flags is not None:
        observed = observed.drop("_is_t")
    if work_dir is None:
        out = materialize(observed, as_table=expected_rows >= TABLE_MIN_ROWS)
    else:
        path = os.path.join(work_dir, _part_name(round_no, kind))
        observed.write.mode("overwrite").parquet(path)
        out = part.sparkSession.read.parquet(path)
    metrics = seen.get
    return out, int(metrics["rows"]), int(metrics["changed"]), int(metrics["hit"])


def _pred_graph_has_cycle(state: DataFrame, scope_origin: list[str]) -> bool:
    """True when following predecessors from some vertex never reaches a source.

    Pointer doubling: after k steps each row knows its 2^k-th ancestor; once 2^k
    exceeds the number of reached vertices, any row still holding an ancestor lies
    on or below a cycle of the predecessor graph, which is a negative cycle.
    """
    # Tables, not checkpoints: a self-join per step would otherwise square the size estimate.
    links = materialize(state.select(*scope_origin, "id", F.col("pred").alias("anc")), as_table=True)
    n = links.count()
    steps = max(1, math.ceil(math.log2(n + 1)))
    for _ in range(steps):
        up = links.select(*scope_origin, F.col("id").alias("anc"), F.col("anc").alias("anc2"))
        links = materialize(links.join(up, [*scope_origin, "anc"], "left")
                            .select(*scope_origin, "id", F.col("anc2").alias("anc")), as_table=True)
        if links.where(F.col("anc").isNotNull()).isEmpty():
            return False
    return not links.where(F.col("anc").isNotNull()).isEmpty()


def complete_distances(reached: DataFrame, vertices: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join reached rows onto the full vertex set; unreached vertices get +inf."""
    return (vertices.join(reached, keys, "left")
            .withColumn("distance", F.coalesce(F.col("distance"), F.lit(INF))))


def tree_paths(tree: DataFrame, scope_origin: list[str], label: Column | None = None) -> DataFrame:
    """Path from the source to every reached vertex of a shortest-path tree.

    ``tree``: scope + origin + (id, pred[, label]); the source has a null pred.
    Returns scope + origin + (id, path), the path holding ``label`` values (ids by
    default) from the source to the vertex.  Pointer doubling: each round joins
    a row to the row of its current ancestor, doubling the covered segment, so a
    tree of depth d needs about log2(d) rounds.  Paths that reach the source are set aside.
    """
    lab = label if label is not None else F.col("id")
    rows = materialize(tree.select(*scope_origin, "id", F.col("pred").alias("anc"), F.array(lab).alias("seg")))
    done = rows.where(F.col("anc").isNull())
    while not (open_ := rows.where(F.col("anc").isNotNull())).isEmpty():
        up = done.unionByName(open_).select(*scope_origin, F.col("id").alias("anc"), F.col("anc").alias("anc2"),
                                            F.col("seg").alias("seg2"))
        rows = materialize(open_.join(up, [*scope_origin, "anc"])
                           .select(*scope_origin, "id", F.col("anc2").alias("anc"), F.concat("seg2", "seg").alias("seg")))
        done = done.unionByName(rows.where(F.col("anc").isNull()))
    return done.select(*scope_origin, "id", F.col("seg").alias("path"))


def walk_back(tree: DataFrame, requests: DataFrame, scope_origin: list[str], request_key: list[str]) -> DataFrame:
    """Follow predecessors from each request's target back to its origin.

    ``requests``: request_key + scope_origin + (target); the target must be reached.
    Returns request_key + (path) with vertex ids from the origin to the target.
    Each round knows the ancestor that lies 1, 2, 4, ... steps above a vertex.  It moves every known stop of
    a path up by as many steps, which doubles the stops, and then doubles the steps.  So the number of rounds is
    about log2 of the longest requested path, and vertices without an ancestor that far up take no further part.
    """
    links = materialize(tree.select(*scope_origin, "id", F.col("pred").alias("up")), as_table=True)
    # One row for each origin.  Nothing lies above it, and many vertices may have it as their ancestor.
    origins = maybe_broadcast(links.where(F.col("up").isNull()).select(*scope_origin, F.col("id").alias("up")))
    jumps = links.where(F.col("up").isNotNull())
    stops = materialize(requests.select(*request_key, *scope_origin, F.col("target").alias("id"), F.lit(0).alias("back")), as_table=True)
    steps = 1
    while True:
        moved = materialize(stops.join(jumps, [*scope_origin, "id"])
                            .select(*request_key, *scope_origin, F.col("up").alias("id"), (F.col("back") + steps).alias("back")), as_table=True)
        if moved.isEmpty():
            break
        stops = stops.unionByName(moved)
        onward = jumps.join(origins, [*scope_origin, "up"], "left_anti")
        above = jumps.select(*scope_origin, F.col("id").alias("up"), F.col("up").alias("up2"))
        longer = materialize(onward.join(above, [*scope_origin, "up"]).select(*scope_origin, "id", F.col("up2").alias("up")), as_table=True)
        if steps > 1:
            release(jumps)
        jumps, steps = longer, steps * 2
    return (stops.groupBy(*request_key).agg(F.sort_array(F.collect_list(F.struct(-F.col("back"), "id"))).alias("stops"))
            .select(*request_key, F.col("stops.id").alias("path")))
