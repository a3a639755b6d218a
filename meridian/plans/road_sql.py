"""DuckDB statements stating what the road-graph jobs return, over tables registered under their names.

Used by the tests to check the Spark jobs on small tables.  The shortest-distance
statements use DuckDB's keyed recursive CTE, which keeps one row per vertex.
"""

_USABLE = "weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0"

_VERTEX_IDS = """verts AS (
  SELECT vertex_id AS id FROM road_vertices UNION SELECT src FROM road_edges UNION SELECT dst FROM road_edges)"""

# Keyed recursion: least distance from {source} over the lightest usable non-loop edges.
_DISTANCES_FROM = """WITH RECURSIVE
edges AS (SELECT src, dst, min(weight) AS weight FROM road_edges
          WHERE """ + _USABLE + """ AND src <> dst GROUP BY src, dst),
""" + _VERTEX_IDS + """,
d(id, distance) USING KEY (id) AS (
  SELECT CAST({source} AS BIGINT), CAST(0 AS DOUBLE)
  UNION ALL
  SELECT e.dst, min(d.distance + e.weight)
  FROM d JOIN edges e ON e.src = d.id LEFT JOIN recurring.d r ON r.id = e.dst
  WHERE r.id IS NULL OR d.distance + e.weight < r.distance
  GROUP BY e.dst)
"""

DISTANCES_FROM_HUB_SQL = _DISTANCES_FROM.format(source=1000003) + """
SELECT v.id, coalesce(d.distance, 'inf'::DOUBLE) AS distance FROM verts v LEFT JOIN d USING (id)"""

UNREACHABLE_FROM_HUB_SQL = _DISTANCES_FROM.format(source=1000003) + """
SELECT v.id, v.id IN (SELECT vertex_id FROM road_vertices) AS declared
FROM verts v WHERE v.id NOT IN (SELECT id FROM d)"""

WITHIN_BUDGET_FROM_HUB_SQL = _DISTANCES_FROM.format(source=1000003) + """
SELECT d.id, d.distance, rv.name FROM d LEFT JOIN road_vertices rv ON rv.vertex_id = d.id
WHERE d.distance <= 50.0"""

FARTHEST_FROM_HUB_SQL = _DISTANCES_FROM.format(source=1000003) + """
SELECT CAST(row_number() OVER (ORDER BY t.distance DESC, t.id) AS INTEGER) AS rank, t.id, t.distance, rv.name
FROM (SELECT id, distance FROM d ORDER BY distance DESC, id LIMIT 100) t
LEFT JOIN road_vertices rv ON rv.vertex_id = t.id"""

HUB_TO_HUB_DISTANCE_SQL = _DISTANCES_FROM.format(source=1000003) + """
SELECT CAST(1000003 AS BIGINT) AS source_id, CAST(1000038 AS BIGINT) AS target_id,
       coalesce((SELECT distance FROM d WHERE id = 1000038), 'inf'::DOUBLE) AS distance"""

HOP_LEVELS_FROM_HUB_SQL = """WITH RECURSIVE
hop(src, dst) AS (SELECT DISTINCT src, dst FROM road_edges WHERE src <> dst),
lv(id, level) USING KEY (id) AS (
  SELECT CAST(1000003 AS BIGINT), 0
  UNION ALL
  SELECT e.dst, min(lv.level + 1)
  FROM lv JOIN hop e ON e.src = lv.id LEFT JOIN recurring.lv r ON r.id = e.dst
  WHERE r.id IS NULL OR lv.level + 1 < r.level
  GROUP BY e.dst)
SELECT id, CAST(level AS INTEGER) AS level FROM lv"""

VERTEX_SET_SQL = """
WITH ids AS (SELECT vertex_id AS id FROM road_vertices UNION SELECT src FROM road_edges UNION SELECT dst FROM road_edges)
SELECT ids.id, rv.name, rv.vertex_id IS NOT NULL AS declared,
       (SELECT count(*) FROM road_edges e WHERE e.src = ids.id) AS out_degree,
       (SELECT count(*) FROM road_edges e WHERE e.dst = ids.id) AS in_degree
FROM ids LEFT JOIN road_vertices rv ON rv.vertex_id = ids.id"""

ENDPOINT_VERTICES_SQL = "SELECT src AS id FROM road_edges UNION SELECT dst FROM road_edges"

DESTINATION_VERTICES_SQL = "SELECT DISTINCT dst AS id FROM road_edges"

DANGLING_EDGES_SQL = """
SELECT e.src, e.dst, e.weight,
       CASE WHEN s.vertex_id IS NULL AND d.vertex_id IS NULL THEN 'both'
            WHEN s.vertex_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM road_edges e
LEFT JOIN road_vertices s ON s.vertex_id = e.src
LEFT JOIN road_vertices d ON d.vertex_id = e.dst
WHERE s.vertex_id IS NULL OR d.vertex_id IS NULL"""

INVALID_EDGES_SQL = """
SELECT src, dst, weight,
       CASE WHEN weight IS NULL THEN 'null_weight' WHEN isnan(weight) THEN 'nan_weight'
            ELSE 'negative_weight' END AS reason
FROM road_edges WHERE weight IS NULL OR isnan(weight) OR weight < 0"""

NON_LOOP_EDGES_SQL = "SELECT src, dst, weight FROM road_edges WHERE src <> dst"

CLEAN_EDGES_SQL = """
SELECT src, dst, min(weight) AS weight, count(*) AS n_rows FROM road_edges
WHERE """ + _USABLE + """ AND src <> dst GROUP BY src, dst"""

DEFAULT_SOURCE_SQL = """
SELECT vertex_id AS id, coalesce(name, CAST(vertex_id AS VARCHAR)) AS name FROM road_vertices
ORDER BY coalesce(name, CAST(vertex_id AS VARCHAR)) COLLATE "binary", vertex_id LIMIT 1"""

OUT_EDGES_OF_VERTEX_SQL = "SELECT src, dst, weight FROM road_edges WHERE src = 1000010"
