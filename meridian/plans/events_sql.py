"""DuckDB statements stating what the event-line jobs return, for the tests."""

_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|nan'"

# Fields are 1-based in DuckDB lists: field p is f[p + 1].
_VALIDITY = """
WITH x AS (SELECT source_file, fetched_at, value, string_split(lower(value), '~') AS f FROM event_lines),
y AS (
  SELECT *, CASE
    WHEN len(f) < 55 THEN 'too_few_fields'
    WHEN NOT (""" + " AND ".join(
    [f"coalesce(regexp_full_match(f[{p + 1}], {_INT}) AND TRY_CAST(f[{p + 1}] AS BIGINT) IS NOT NULL, false)"
     for p in (0, 31, 32, 33)]
    + [f"coalesce(regexp_full_match(f[{p + 1}], {_DEC}), false)" for p in (30, 34, 39, 40, 46, 47, 53, 54)]) + """)
    THEN 'bad_number' END AS reason
  FROM x),
v AS (
  SELECT CAST(f[1] AS BIGINT) AS event_id, f,
         CASE WHEN f[31] = 'nan' THEN 'nan'::DOUBLE ELSE CAST(f[31] AS DOUBLE) END AS g
  FROM y WHERE reason IS NULL),
lv AS (
  SELECT event_id, f,
         CAST(CASE WHEN g >= -10 AND g < -4 THEN -4 - floor(g) ELSE 0 END AS INTEGER) AS label
  FROM v)
"""

QUARANTINE_SQL = _VALIDITY + "SELECT source_file, fetched_at, value, reason FROM y WHERE reason IS NOT NULL"

SEVERITY_DISTRIBUTION_SQL = _VALIDITY + """
SELECT l.label, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (SELECT count(*) FROM lv)::DOUBLE AS share
FROM (SELECT CAST(k AS INTEGER) AS label FROM range(7) r(k)) l
LEFT JOIN (SELECT label, count(*) AS n FROM lv GROUP BY label) c USING (label)"""

KEYED_SPLIT_SQL = _VALIDITY + """
SELECT event_id, label,
       CASE WHEN substr(md5('0:' || CAST(event_id AS VARCHAR)), 1, 8) < '80000000' THEN 'train' ELSE 'test' END AS side
FROM lv"""

SPLIT_CLASS_COUNTS_SQL = _VALIDITY + """,
s AS (SELECT label, CASE WHEN substr(md5('0:' || CAST(event_id AS VARCHAR)), 1, 8) < '80000000'
                    THEN 'train' ELSE 'test' END AS side FROM lv)
SELECT g.side, g.label, coalesce(c.n, 0) AS n
FROM (SELECT side, CAST(k AS INTEGER) AS label FROM (VALUES ('train'), ('test')) sd(side), range(7) r(k)) g
LEFT JOIN (SELECT side, label, count(*) AS n FROM s GROUP BY side, label) c USING (side, label)"""

CATEGORY_INDEX_SQL = _VALIDITY + """,
p AS (
  SELECT 'f7' AS "column", f[8] AS value FROM lv UNION SELECT 'f17', f[18] FROM lv
  UNION SELECT 'f28', f[29] FROM lv UNION SELECT 'f29', f[30] FROM lv
  UNION SELECT 'f49', f[50] FROM lv UNION SELECT 'f51', f[52] FROM lv)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS index
FROM p"""

SEVERITY_BY_COUNTRY_SQL = _VALIDITY + """
SELECT f[8] AS country, label, count(*) AS n,
       avg(CASE WHEN f[31] = 'nan' THEN 'nan'::DOUBLE ELSE CAST(f[31] AS DOUBLE) END) AS mean_score
FROM lv GROUP BY f[8], label"""

LATE_ARRIVALS_SQL = _VALIDITY.replace(
    "SELECT CAST(f[1] AS BIGINT) AS event_id, f,", "SELECT CAST(f[1] AS BIGINT) AS event_id, f, source_file,") + """,
dl AS (SELECT source_file,
              date_diff('day', TRY_STRPTIME(f[2], '%Y%m%d')::DATE, TRY_STRPTIME(f[57], '%Y%m%d')::DATE) AS delay
       FROM v)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE delay >= 30) AS n_late,
       max(delay) AS max_delay_days
FROM dl GROUP BY source_file"""
