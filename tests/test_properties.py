from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meridian.operators.shortest_paths import RelaxSpec, index_edges, relax
from tests.brute import dijkstra

EDGE_SCHEMA = "src bigint, dst bigint, weight double"

edges_strategy = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 9), st.sampled_from([0.0, 0.5, 1.0, 1.5, 2.0, 4.0])),
    min_size=1, max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edges_strategy, parts=st.sampled_from([1, 3, 7]))
def test_tree_equals_brute_force_under_any_partitioning(spark, edges, parts):
    df = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(parts)
    seeds = spark.createDataFrame([(0, 0.0)], "id bigint, distance double")
    got = {r.id: (r.distance, r.hops, r.pred) for r in
           relax(index_edges(df, fanout_chunk=2), seeds, spec=RelaxSpec(hops=True, pred=True)).collect()}
    dist, hops, pred = dijkstra(edges, 0)
    assert got == {v: (dist[v], hops[v], pred.get(v)) for v in dist}
