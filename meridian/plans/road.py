"""Jobs over the road graph (``road_vertices``, ``road_edges``, ``route_requests``).

Every job takes ``(spark, data_dir, ...)`` and returns a DataFrame; optional
``output_dir`` arguments write the side tables a production run keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.text import format_double
from meridian.operators import graph as G
from meridian.operators.alternatives import alternative_paths
from meridian.operators.broadcast import maybe_broadcast
from meridian.operators.meeting import paths_between
from meridian.operators.reachability import mutual_groups
from meridian.operators.shortest_paths import (
    INF, RelaxSpec, complete_distances, index_edges, relax, tree_paths, walk_back)
from meridian.sources.tables import read_table
from meridian.session import materialize

DEFAULT_SOURCE = 1000003
# The eight fixed hub junctions of the road network.
HUBS = (1000003, 1000010, 1000017, 1000024, 1000031, 1000038, 1000045, 1000052)


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "road_vertices"), read_table(spark, data_dir, "road_edges")


def load_road_graph(spark: SparkSession, data_dir: str, allow_negative: bool = False) -> G.Graph:
    vertices, edges = _tables(spark, data_dir)
    return G.build_graph(vertices, edges, dangling="add", allow_negative=allow_negative)


def _require_vertex(graph: G.Graph, vertex_id: int, role: str = "source") -> None:
    """Fail unless ``vertex_id`` is declared or an endpoint of some edge row.

    Both probes are equality filters that reach the Parquet scans, so row groups
    whose statistics exclude the id are skipped and nothing is shuffled.
    """
    v = F.lit(vertex_id)
    if graph.declared.where(F.col("vertex_id") == v).isEmpty() and \
            graph.raw_edges.where((F.col("src") == v) | (F.col("dst") == v)).isEmpty():
        raise ValueError(f"{role} {vertex_id} is not a vertex of the graph")


def _seed(spark: SparkSession, source: int) -> DataFrame:
    return spark.range(1).select(F.lit(source).cast("bigint").alias("id"), F.lit(0.0).alias("distance"))


def road_distances_from_source(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                               output_dir: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Least travel cost from ``source`` to every vertex; +inf when unreachable.

    The flagship distributed job.  With ``output_dir`` it writes the quarantined
    edges and the distance table; with ``work_dir`` each round is kept there so a
    stopped run resumes from its last finished round and gives the same result.
    """
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    _require_vertex(graph, source)
    index = index_edges(graph.edges, work_dir=work_dir)
    reached = relax(index, _seed(spark, source), work_dir=work_dir)
    result = complete_distances(reached, graph.vertices.select("id"), ["id"]).select("id", "distance")
    if output_dir is not None:
        G.quarantine_invalid_edges(edges).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
        result.write.mode("overwrite").parquet(os.path.join(output_dir, "distances"))
        result = spark.read.parquet(os.path.join(output_dir, "distances"))
    return result


def shortest_path_tree(graph: G.Graph, source: int, work_dir: str | None = None) -> DataFrame:
    """(id, distance, hops, pred) for every vertex: the tree chosen by least distance,
    then fewest hops, then lowest predecessor id.  Unreached vertices get +inf and nulls."""
    spark = graph.edges.sparkSession
    index = index_edges(graph.edges, work_dir=work_dir)
    reached = relax(index, _seed(spark, source), spec=RelaxSpec(hops=True, pred=True), work_dir=work_dir)
    return complete_distances(reached, graph.vertices.select("id"), ["id"]).select("id", "distance", "hops", "pred")


def road_shortest_path_tree(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                            output_dir: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Distance, hop count and predecessor of every vertex on the chosen shortest path.

    ``output_dir`` receives the tree table; ``work_dir`` keeps rounds for resuming.
    """
    graph = load_road_graph(spark, data_dir)
    _require_vertex(graph, source)
    tree = shortest_path_tree(graph, source, work_dir)
    if output_dir is not None:
        tree.write.mode("overwrite").parquet(os.path.join(output_dir, "tree"))
        tree = spark.read.parquet(os.path.join(output_dir, "tree"))
    return tree


def report_text(label_col: str, names_col: str):
    """The two report lines of a vertex in one value, so they always stay adjacent.

    ``Distance to <label>: <distance>`` then ``Path: [<names joined by ", ">]``.
    """
    return F.concat(F.lit("Distance to "), F.col(label_col), F.lit(": "), format_double(F.col("distance")),
                    F.lit("\nPath: ["), F.array_join(F.col(names_col), ", "), F.lit("]"))


def write_path_report(rows: DataFrame, path: str, label_col: str, names_col: str, mode: str = "append",
                      partition_by: list[str] | None = None) -> None:
    """Write a path report as text; a later run appends new part files beside the old ones."""
    keys = list(partition_by or [])
    writer = rows.select(*keys, report_text(label_col, names_col).alias("value")).write.mode(mode)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.text(path)


def road_path_report(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                     report_dir: str | None = None) -> DataFrame:
    """Every vertex's distance and its path by display name; optionally appended as a text report."""
    graph = load_road_graph(spark, data_dir)
    _require_vertex(graph, source)
    tree = materialize(shortest_path_tree(graph, source))
    labelled = tree.join(graph.vertices.select("id", "name"), "id").withColumn(
        "label", F.coalesce(F.col("name"), F.col("id").cast("string")))
    paths = tree_paths(labelled.where(F.col("distance") < INF).select("id", "pred", "label"), [],
                       label=F.col("label"))
    result = (labelled.join(paths, "id", "left")
              .select("id", "label", "distance",
                      F.coalesce(F.col("path"), F.array(F.col("label"))).alias("names")))
    if report_dir is not None:
        result = materialize(result)
        write_path_report(result, report_dir, "label", "names")
    return result


def farthest_vertices(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, k: int = 100) -> DataFrame:
    """The k reached vertices with the largest finite distance (a top-k report)."""
    vertices, _ = _tables(spark, data_dir)
    dist = road_distances_from_source(spark, data_dir, source)
    top = (dist.where(F.col("distance") < INF)
           .orderBy(F.col("distance").desc(), F.col("id").asc()).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("distance").desc(), F.col("id").asc())))
    names = vertices.select(F.col("vertex_id").alias("id"), "name")
    return ranked.join(names, "id", "left").select("rank", "id", "distance", "name")


def vertices_within_cost(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                         budget: float = 50.0) -> DataFrame:
    """Vertices whose distance from the source is at most ``budget``, with names.

    Candidates beyond the budget are never expanded, so the search stays inside
    the budget ball.
    """
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    _require_vertex(graph, source)
    index = index_edges(graph.edges)
    reached = relax(index, _seed(spark, source), max_distance=budget)
    names = vertices.select(F.col("vertex_id").alias("id"), "name")
    return reached.where(F.col("distance") <= budget).join(names, "id", "left").select("id", "distance", "name")


def unreachable_vertices(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Vertices with no usable path from the source, and whether each is declared."""
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    _require_vertex(graph, source)
    reached = relax(index_edges(graph.edges), _seed(spark, source))
    return graph.vertices.join(reached.select("id"), "id", "left_anti").select("id", "declared")


def graph_profile(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """One-row profile: sizes, dirt counts, reach, distance totals and depth."""
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    _require_vertex(graph, source)
    tree = shortest_path_tree(graph, source)
    usable = G.usable_weight(F.col("weight"))
    edge_stats = edges.agg(
        F.count_if(usable).alias("n_edges"),
        F.count_if(~usable).alias("n_invalid"),
        F.count_if(usable & (F.col("src") == F.col("dst"))).alias("n_self_loops"))
    pairs = graph.edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("n_pairs"))
    vstats = graph.vertices.agg(F.count(F.lit(1)).alias("n_vertices"),
                                F.count_if(~F.col("declared")).alias("n_dangling_vertices"))
    tstats = tree.agg(
        F.count_if(F.col("distance") < INF).alias("n_reached"),
        F.max(F.when(F.col("distance") < INF, F.col("distance"))).alias("max_distance"),
        F.sum(F.when(F.col("distance") < INF, F.col("distance"))).alias("sum_distance"),
        F.max("hops").alias("depth"))
    # Each side is a one-row aggregate under the same constant key, so the joins pair single rows.
    one = (vstats.withColumn("_one", F.lit(1))
           .join(edge_stats.withColumn("_one", F.lit(1)), "_one")
           .join(pairs.withColumn("_one", F.lit(1)), "_one")
           .join(tstats.withColumn("_one", F.lit(1)), "_one"))
    return one.select(
        "n_vertices", "n_edges", "n_invalid", "n_self_loops",
        (F.col("n_edges") - F.col("n_pairs")).alias("n_extra_parallel"),
        "n_dangling_vertices", "n_reached", "max_distance", "sum_distance",
        F.col("depth").cast("int").alias("depth"))


def point_to_point_distance(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                            target: int = 1000038) -> DataFrame:
    """Least travel cost from ``source`` to ``target``: the true minimum, found with a bound.

    Frontier rows already farther than the best distance to the target are not
    expanded, which ends the search early without ever returning an upper bound.
    """
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    _require_vertex(graph, source)
    _require_vertex(graph, target, "target")
    targets = spark.range(1).select(F.lit(target).cast("bigint").alias("target"))
    reached = relax(index_edges(graph.edges), _seed(spark, source), targets=targets)
    hit = reached.where(F.col("id") == F.lit(target)).select("distance")
    one = spark.range(1).select(F.lit(source).cast("bigint").alias("source_id"),
                                F.lit(target).cast("bigint").alias("target_id"))
    return (one.join(hit, how="left")
            .select("source_id", "target_id", F.coalesce(F.col("distance"), F.lit(INF)).alias("distance")))


def _valid_requests(spark: SparkSession, data_dir: str, graph: G.Graph) -> DataFrame:
    """Requests with both ids in the vertex set, tagged ``ok``; the rest keep null answers."""
    requests = read_table(spark, data_dir, "route_requests").select("request_id", "source_id", "target_id")
    ids = graph.vertices.select("id")
    src_ok = ids.select(F.col("id").alias("source_id"), F.lit(True).alias("_s"))
    dst_ok = ids.select(F.col("id").alias("target_id"), F.lit(True).alias("_t"))
    return (requests.join(src_ok, "source_id", "left").join(dst_ok, "target_id", "left")
            .select("request_id", "source_id", "target_id",
                    (F.col("_s").isNotNull() & F.col("_t").isNotNull()).alias("ok")))


def _requested_trees(graph: G.Graph, requests: DataFrame, landmarks: tuple[int, ...] = HUBS) -> DataFrame:
    """Shortest-path trees of all distinct request sources, whole along the paths to their targets.

    The searches start at both ends of each request and meet on the way, at the latest at the hub with the most edges.
    Without a hub in the graph, one search runs from each source until it is farther than all its targets.
    """
    spark = graph.edges.sparkSession
    pairs = requests.where("ok").select(F.col("source_id").alias("origin"), F.col("target_id").alias("target"))
    index = index_edges(graph.edges)
    marks = spark.createDataFrame([(m,) for m in landmarks], "id bigint")
    busiest = (graph.edges.select(F.col("src").alias("id")).join(F.broadcast(marks), "id", "left_semi")
               .groupBy("id").count().orderBy(F.desc("count"), "id"))
    hub = busiest.first()
    if hub is None:
        seeds = pairs.select("origin", F.col("origin").alias("id"), F.lit(0.0).alias("distance")).distinct()
        return relax(index, seeds, origin=("origin",), spec=RelaxSpec(hops=True, pred=True), targets=pairs)
    reverse = index_edges(graph.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return materialize(paths_between(index, reverse, pairs, hub["id"]), as_table=True)


def route_request_distances(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer every stored route request; bad requests get a null distance, never a failure."""
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    requests = materialize(_valid_requests(spark, data_dir, graph))
    reached = _requested_trees(graph, requests)
    found = reached.select(F.col("origin").alias("source_id"), F.col("id").alias("target_id"), "distance")
    result = (requests.join(found, ["source_id", "target_id"], "left")
              .select("request_id", "source_id", "target_id",
                      F.when(~F.col("ok"), F.lit(None).cast("double"))
                      .otherwise(F.coalesce(F.col("distance"), F.lit(INF))).alias("distance")))
    if output_dir is not None:
        result.write.mode("overwrite").parquet(os.path.join(output_dir, "answers"))
        result = spark.read.parquet(os.path.join(output_dir, "answers"))
    return result


def route_request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex sequence of each request's shortest path under the fixed tie rule."""
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    requests = materialize(_valid_requests(spark, data_dir, graph))
    tree = _requested_trees(graph, requests)
    answers = (requests.join(tree.select(F.col("origin").alias("source_id"), F.col("id").alias("target_id"),
                                         "distance"), ["source_id", "target_id"], "left"))
    answers = materialize(answers)
    walkable = answers.where(F.col("ok") & F.col("distance").isNotNull()).select(
        "request_id", F.col("source_id").alias("origin"), F.col("target_id").alias("target"))
    paths = walk_back(tree, walkable, ["origin"], ["request_id"])
    return (answers.join(paths, "request_id", "left")
            .select("request_id",
                    F.when(~F.col("ok"), F.lit(None).cast("double"))
                    .otherwise(F.coalesce(F.col("distance"), F.lit(INF))).alias("distance"),
                    "path"))


def route_request_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Each answered request's distance and path by display name; optionally appended as a text report.

    Requests without an answer (a null or unknown id) have no row and no lines.
    """
    targets = read_table(spark, data_dir, "route_requests").select("request_id", "target_id")
    answered = route_request_paths(spark, data_dir).where(F.col("distance").isNotNull()).join(targets, "request_id")
    stops = materialize(answered.select("request_id", "distance",
                                        F.posexplode(F.coalesce("path", F.array("target_id"))).alias("at", "id")))
    # Hubs lie on many paths, so the names are looked up by a broadcast where they are few enough.
    named = read_table(spark, data_dir, "road_vertices").where(F.col("name").isNotNull()).select(
        F.col("vertex_id").alias("id"), "name")
    names = maybe_broadcast(materialize(named.join(stops.select("id").distinct(), "id", "left_semi")))
    result = (stops.join(names, "id", "left")
              .withColumn("stop", F.struct("at", F.coalesce("name", F.col("id").cast("string")).alias("label")))
              .groupBy("request_id").agg(F.first("distance").alias("distance"), F.sort_array(F.collect_list("stop")).alias("stops"))
              .select("request_id", F.element_at("stops", -1)["label"].alias("label"), "distance",
                      F.col("stops.label").alias("names")))
    if report_dir is not None:
        result = materialize(result)
        write_path_report(result, report_dir, "label", "names")
    return result


def road_segment_dependence(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """For each segment of the shortest-path tree, how many vertices have their path over it.

    That is the size of the subtree below the segment.  Each round doubles the depth that the counts
    cover: a vertex adds the counts of those that many steps below it, so a tree of depth d takes about
    log2(d) rounds.
    """
    graph = load_road_graph(spark, data_dir)
    _require_vertex(graph, source)
    tree = materialize(shortest_path_tree(graph, source).where(F.col("pred").isNotNull()).select("id", "pred"), as_table=True)
    served = tree.select("id", F.lit(1).cast("bigint").alias("n_served"))
    # No segment leads to the source, so nothing is counted for it.
    jumps = materialize(tree.where(F.col("pred") != source).select("id", F.col("pred").alias("up")), as_table=True)
    while not jumps.isEmpty():
        below = jumps.join(served, "id").groupBy("up").agg(F.sum("n_served").alias("below")).withColumnRenamed("up", "id")
        served = materialize(served.join(below, "id", "left").select(
            "id", (F.col("n_served") + F.coalesce("below", F.lit(0))).alias("n_served")), as_table=True)
        further = jumps.select(F.col("id").alias("up"), F.col("up").alias("next"))
        jumps = materialize(jumps.join(further, "up").select("id", F.col("next").alias("up")), as_table=True)
    return tree.join(served, "id").select(F.col("pred").alias("src"), F.col("id").alias("dst"), "n_served")


def nearest_hub_distances(spark: SparkSession, data_dir: str, hubs: tuple[int, ...] = HUBS) -> DataFrame:
    """Least distance from any hub, and the lowest hub attaining it, for every vertex.

    One search seeded at all hubs: the state carries the hub label and keeps the
    least (distance, hub) pair, which equals the per-vertex minimum of the
    single-source results with ties to the lowest hub.
    """
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    hub_rows = spark.createDataFrame([(h,) for h in hubs], "id bigint").join(graph.vertices.select("id"), "id")
    seeds = hub_rows.select("id", F.lit(0.0).alias("distance"), F.col("id").alias("hub"))
    reached = relax(index_edges(graph.edges), seeds, spec=RelaxSpec(carry=("hub",)))
    return complete_distances(reached, graph.vertices.select("id"), ["id"]).select("id", "distance", "hub")


def hub_distance_matrix(spark: SparkSession, data_dir: str, hubs: tuple[int, ...] = HUBS) -> DataFrame:
    """Least travel cost between every ordered pair of hubs (0 on the diagonal)."""
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    hub_df = spark.createDataFrame([(h,) for h in hubs], "id bigint")
    present = hub_df.join(graph.vertices.select("id"), "id")
    seeds = present.select(F.col("id").alias("origin"), "id", F.lit(0.0).alias("distance"))
    pairs = spark.createDataFrame([(a, b) for a in hubs for b in hubs], "from_hub bigint, to_hub bigint")
    targets = (pairs.join(present.select(F.col("id").alias("from_hub")), "from_hub", "left_semi")
               .join(present.select(F.col("id").alias("to_hub")), "to_hub", "left_semi")
               .select(F.col("from_hub").alias("origin"), F.col("to_hub").alias("target")))
    reached = relax(index_edges(graph.edges), seeds, origin=("origin",), targets=targets)
    found = reached.select(F.col("origin").alias("from_hub"), F.col("id").alias("to_hub"), "distance")
    return (pairs.join(found, ["from_hub", "to_hub"], "left")
            .select("from_hub", "to_hub", F.coalesce(F.col("distance"), F.lit(INF)).alias("distance")))


def negative_weight_distances(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Single-source least costs with negative weights admitted; fails on a reachable negative cycle."""
    graph = load_road_graph(spark, data_dir, allow_negative=True)
    _require_vertex(graph, source)
    index = index_edges(graph.edges, keep_negative_loops=True)
    reached = relax(index, _seed(spark, source), spec=RelaxSpec(hops=True, pred=True), negative=True)
    return complete_distances(reached, graph.vertices.select("id"), ["id"]).select("id", "distance")


def hop_levels_from_source(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Breadth-first level (fewest edges, any weight) of every vertex reachable from the source."""
    vertices, edges = _tables(spark, data_dir)
    graph = G.build_graph(vertices, edges)
    _require_vertex(graph, source)
    unit = edges.select("src", "dst", F.lit(1.0).alias("weight"))
    reached = relax(index_edges(unit), _seed(spark, source))
    return reached.select("id", F.col("distance").cast("int").alias("level"))


# ---- table-level operations on the road graph ----

def road_vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _tables(spark, data_dir)
    return G.vertex_set(vertices, edges)


def road_endpoint_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.endpoint_vertices(read_table(spark, data_dir, "road_edges"))


def road_destination_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.destination_vertices(read_table(spark, data_dir, "road_edges"))


def road_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _tables(spark, data_dir)
    return G.dangling_edges(vertices, edges)


def road_quarantine_invalid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.quarantine_invalid_edges(read_table(spark, data_dir, "road_edges"))


def road_drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.drop_self_loops(read_table(spark, data_dir, "road_edges"))


def clean_road_edges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lightest usable non-loop edge per pair; written for reuse when ``output_dir`` is given."""
    result = G.clean_edges(read_table(spark, data_dir, "road_edges"))
    if output_dir is not None:
        path = os.path.join(output_dir, "clean_edges")
        result.repartition("src").write.mode("overwrite").parquet(path)
        result = spark.read.parquet(path)
    return result


def road_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _tables(spark, data_dir)
    return G.adjacency_lists(G.vertex_ids(vertices, edges), edges)


def road_default_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.default_source(read_table(spark, data_dir, "road_vertices"))


def road_vertex_out_edges(spark: SparkSession, data_dir: str, src: int = 1000010, dst: int | None = None) -> DataFrame:
    return G.out_edges(read_table(spark, data_dir, "road_edges"), src, dst)


def sectioned_lines(vertex_set_df: DataFrame, edges: DataFrame) -> DataFrame:
    """The road graph as sectioned-format lines: (kind, value), plus a section order column."""
    vlines = vertex_set_df.select(
        F.lit("vertex").alias("kind"),
        F.concat(F.col("id").cast("string"), F.lit(" "),
                 F.coalesce(F.col("name"), F.col("id").cast("string"))).alias("value"),
        F.lit(0).alias("section"))
    marker = vertex_set_df.sparkSession.range(1).select(
        F.lit("marker").alias("kind"), F.lit("#").alias("value"), F.lit(1).alias("section"))
    elines = G.usable_edges(edges).select(
        F.lit("edge").alias("kind"),
        F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string"),
                    format_double(F.col("weight"))).alias("value"),
        F.lit(2).alias("section"))
    return vlines.unionByName(marker).unionByName(elines)


def export_road_graph_sectioned(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The road graph as sectioned text lines; with ``output_path``, written in section order.

    The written files are range-partitioned on the section, so part files in name
    order hold vertex lines, then the marker, then edges.
    """
    vertices, edges = _tables(spark, data_dir)
    lines = sectioned_lines(G.vertex_set(vertices, edges), edges)
    if output_path is not None:
        (lines.repartitionByRange("section", "value").sortWithinPartitions("section")
         .select("value").write.mode("overwrite").text(output_path))
    return lines.select("kind", "value")


def mutually_reachable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex the area it belongs to: all vertices that can reach it and be reached from it.

    ``area`` is the lowest id in the area, ``size`` its number of vertices.  A vertex without a way in or out is an
    area of its own, so small areas beside the large one show places that can be entered but not left, or the reverse.
    """
    graph = load_road_graph(spark, data_dir)
    groups = mutual_groups(graph.edges)
    areas = groups.groupBy("root").agg(F.min("id").alias("area"), F.count(F.lit(1)).alias("size"))
    placed = groups.join(maybe_broadcast(areas), "root").select("id", "area", "size")
    return (graph.vertices.select("id").join(placed, "id", "left")
            .select("id", F.coalesce("area", "id").alias("area"), F.coalesce("size", F.lit(1)).cast("bigint").alias("size")))


def alternative_routes(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, target: int = 1000038, k: int = 5) -> DataFrame:
    """The ``k`` shortest different routes between two junctions, for when the best one is blocked.

    A route visits no vertex twice.  Fewer rows if fewer routes exist, none if there is no way at all.
    """
    graph = load_road_graph(spark, data_dir)
    _require_vertex(graph, source)
    _require_vertex(graph, target, "target")
    return alternative_paths(graph.edges, source, target, k)
