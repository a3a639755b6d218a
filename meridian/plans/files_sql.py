"""DuckDB statements stating what the text-file and neighbour-list jobs return, for the tests."""

# Tokens: maximal runs of characters other than space, tab, CR and LF.
_TOKENS = "regexp_extract_all(value, '[^ \\t\\r\\n]+')"

EDGE_LIST_HEADERS_SQL = """
WITH one AS (
  SELECT file, line_no, """ + _TOKENS + """[1] AS tok,
         row_number() OVER (PARTITION BY file ORDER BY line_no) AS k
  FROM ewd_lines WHERE len(""" + _TOKENS + """) = 1)
SELECT file,
       max(CASE WHEN k = 1 AND regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END) AS n_vertices,
       max(CASE WHEN k = 2 AND regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END) AS n_edges
FROM one GROUP BY file"""

EDGE_LINES_SQL = """
WITH t AS (SELECT file, line_no, """ + _TOKENS + """ AS tk FROM ewd_lines)
SELECT file, line_no, CAST(tk[1] AS BIGINT) AS src, CAST(tk[2] AS BIGINT) AS dst, CAST(tk[3] AS DOUBLE) AS weight
FROM t
WHERE len(tk) >= 3 AND regexp_full_match(tk[1], '[+-]?[0-9]+') AND regexp_full_match(tk[2], '[+-]?[0-9]+')
  AND regexp_full_match(tk[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"""

_SECTION_MARKERS = """m AS (SELECT file, min(line_no) AS marker FROM section_lines WHERE starts_with(value, '#') GROUP BY file)"""

_SECTION_VERTEX_LINES = """vl AS (
  SELECT s.file, s.line_no,
         CASE WHEN strpos(s.value, ' ') > 0 THEN s.value[1:strpos(s.value, ' ') - 1] ELSE s.value END AS id,
         CASE WHEN strpos(s.value, ' ') > 0 THEN s.value[strpos(s.value, ' ') + 1:] ELSE s.value END AS name
  FROM section_lines s LEFT JOIN m USING (file)
  WHERE s.value <> '' AND (m.marker IS NULL OR s.line_no < m.marker))"""

SECTIONED_VERTICES_SQL = "WITH " + _SECTION_MARKERS + ", " + _SECTION_VERTEX_LINES + """
SELECT file, id, arg_max(name, line_no) AS name FROM vl GROUP BY file, id"""

SECTIONED_EDGES_SQL = "WITH " + _SECTION_MARKERS + ", " + _SECTION_VERTEX_LINES + """,
v AS (SELECT DISTINCT file, id FROM vl),
el AS (
  SELECT s.file, s.line_no, string_split(s.value, ' ') AS p
  FROM section_lines s JOIN m USING (file)
  WHERE s.line_no > m.marker AND s.value <> '' AND NOT starts_with(s.value, '#'))
SELECT el.file, el.line_no, p[1] AS src, p[2] AS dst,
       CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(p[3] AS DOUBLE) END AS weight
FROM el
JOIN v vs ON vs.file = el.file AND vs.id = p[1]
JOIN v vd ON vd.file = el.file AND vd.id = p[2]"""

REPORT_DISTANCE_LINES_SQL = """
SELECT file, line_no, regexp_extract(value, '^Distance to (.*): (.*)$', 1) AS name,
       TRY_CAST(regexp_extract(value, '^Distance to (.*): (.*)$', 2) AS DOUBLE) AS distance
FROM report_lines WHERE starts_with(value, 'Distance to ')"""

REPORT_LATEST_SQL = """
WITH d AS (""" + REPORT_DISTANCE_LINES_SQL + """)
SELECT file, name, arg_max(distance, line_no) AS distance, count(*) AS runs FROM d GROUP BY file, name"""

ADJACENCY_EDGES_SQL = """
WITH r AS (SELECT DISTINCT graph_id, vertex, neighbors FROM adjacency_maps),
x AS (SELECT graph_id, vertex, unnest(neighbors) AS n FROM r)
SELECT graph_id, vertex AS src, n.neighbor AS dst, n.weight AS weight FROM x"""
