"""Reference SQL (DuckDB dialect) stating what the yearly-upload jobs return; used by the tests."""

PARSED_LINES_CTE = r"""
lines AS (
  SELECT DISTINCT ON (upload_id, line_no) upload_id, line_no, regexp_replace(line, '\r$', '') AS text
  FROM yearly_uploads
),
nb AS (SELECT * FROM lines WHERE regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''),
firsts AS (SELECT upload_id, min(line_no) AS first_line FROM nb GROUP BY 1),
cells AS (
  SELECT nb.upload_id, nb.line_no, nb.line_no = f.first_line AS is_first,
    list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS c
  FROM nb JOIN firsts f USING (upload_id)
),
parsed AS (
  SELECT upload_id, line_no,
    TRY_CAST(NULLIF(regexp_extract(c[1], '^([+-]?\d+)', 1), '') AS INTEGER) AS year,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(c[2], '^\s+', ''), '^([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS value,
    CAST(CASE WHEN len(c) < 3 THEN 1 ELSE coalesce(TRY_CAST(NULLIF(regexp_extract(c[3], '^([+-]?\d+)', 1), '') AS BIGINT), 0) END AS BIGINT) AS count,
    len(c) AS n_cells
  FROM cells
  WHERE NOT (is_first AND len(list_filter(c, lambda x: NOT regexp_matches(x, '^[+-]?\d'))) > 0)
),
kept AS (SELECT upload_id, line_no, year, value, count FROM parsed WHERE n_cells >= 2 AND year IS NOT NULL),
latest AS (
  SELECT upload_id, year, value, count FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, year ORDER BY line_no DESC) AS rn FROM kept
  ) WHERE rn = 1
)"""

PARSE_YEARLY_UPLOADS_SQL = "WITH " + PARSED_LINES_CTE + "\nSELECT * FROM kept"

YOY_STANDALONE_REPORT_SQL = "WITH " + PARSED_LINES_CTE + r""",
t AS (
  SELECT upload_id, year, CASE WHEN count > 0 THEN value / count ELSE value END AS value,
         CASE WHEN count = 0 THEN 1 ELSE count END AS count
  FROM latest
),
l AS (SELECT *, lag(value) OVER (PARTITION BY upload_id ORDER BY year) AS prev FROM t)
SELECT upload_id, year, value, count,
  CASE WHEN value IS NOT NULL AND prev IS NOT NULL THEN value - prev END AS diff,
  CASE WHEN value IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN (value - prev) * 100 / abs(prev) END AS pct
FROM l"""

YEARLY_PREAGGREGATED_SQL = "WITH " + PARSED_LINES_CTE + r""",
spine AS (SELECT upload_id, CAST(unnest(range(2019, 2025)) AS INTEGER) AS year FROM (SELECT DISTINCT upload_id FROM kept))
SELECT s.upload_id, s.year,
  CAST(CASE WHEN l.year IS NULL THEN 0 WHEN l.count = 0 THEN 1 ELSE l.count END AS BIGINT) AS count,
  CASE WHEN l.count > 0 THEN l.value / l.count ELSE l.value END AS avg,
  l.value AS sum, l.value AS last
FROM spine s LEFT JOIN latest l USING (upload_id, year)"""

UPSERT_YEARS_SQL = "WITH " + PARSED_LINES_CTE + r""",
edits AS (SELECT DISTINCT ON (edit_id) * FROM year_edits),
manual AS (
  SELECT upload_id, year, value, CAST(coalesce(count, 1) AS BIGINT) AS count, TRUE AS manual,
         1 AS phase, 0 AS a, edited_at AS t, edit_id AS b
  FROM edits
  WHERE op = 'insert' AND year IS NOT NULL AND value IS NOT NULL AND (count IS NULL OR count >= 0)
),
imports AS (
  SELECT upload_id, year, value, count, FALSE AS manual, 0 AS phase, line_no AS a, CAST(NULL AS TIMESTAMP) AS t, 0 AS b
  FROM kept
),
allw AS (SELECT * FROM imports UNION ALL SELECT * FROM manual)
SELECT upload_id, year, value, count, manual FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id, year ORDER BY phase DESC, a DESC, t DESC NULLS LAST, b DESC) AS rn FROM allw
) WHERE rn = 1"""

# Each table's state is a list of year rows; valid edits are folded in (edited_at, edit_id) order.
_ROW = "STRUCT(year INTEGER, v DOUBLE, c BIGINT, e BIGINT, m BOOLEAN, d DOUBLE, p DOUBLE)"

EDIT_FOLD_CTE = PARSED_LINES_CTE + r""",
init_rows AS (
  SELECT upload_id, year, CASE WHEN count > 0 THEN value / count ELSE value END AS v,
         CAST(CASE WHEN count = 0 THEN 1 ELSE count END AS BIGINT) AS c
  FROM latest
),
edits AS (SELECT DISTINCT ON (edit_id) * FROM year_edits),
valid AS (
  SELECT * FROM edits
  WHERE op IN ('insert', 'update', 'override', 'delete', 'move', 'clear')
    AND (year IS NOT NULL OR op = 'clear')
    AND (value IS NOT NULL OR op NOT IN ('insert', 'update', 'override'))
    AND (count IS NULL OR count >= 0)
    AND (to_year IS NOT NULL OR op <> 'move')
),
ordered AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY edited_at, edit_id) AS k FROM valid),
uploads AS (SELECT upload_id FROM init_rows UNION SELECT upload_id FROM ordered),
init_state AS (
  SELECT u.upload_id,
    coalesce(list(CAST(struct_pack(year := i.year, v := i.v, c := i.c, e := CAST(NULL AS BIGINT), m := FALSE,
                                   d := CAST(NULL AS DOUBLE), p := CAST(NULL AS DOUBLE)) AS """ + _ROW + r"""))
                  FILTER (WHERE i.year IS NOT NULL),
             CAST([] AS """ + _ROW + r"""[])) AS st
  FROM uploads u LEFT JOIN init_rows i ON i.upload_id = u.upload_id GROUP BY u.upload_id
),
rec(upload_id, k, st) AS (
  SELECT upload_id, 0, st FROM init_state
  UNION ALL
  SELECT r.upload_id, r.k + 1,
    CASE
      WHEN o.op IN ('insert', 'update') THEN list_append(list_filter(r.st, lambda x: x.year <> o.year),
        CAST(struct_pack(year := o.year, v := o.value, c := CAST(coalesce(o.count, 1) AS BIGINT), e := o.edit_id, m := FALSE,
                         d := CAST(NULL AS DOUBLE), p := CAST(NULL AS DOUBLE)) AS """ + _ROW + r"""))
      WHEN o.op = 'override' THEN list_append(list_filter(r.st, lambda x: x.year <> o.year),
        CAST(struct_pack(year := o.year, v := o.value,
                         c := coalesce(list_filter(r.st, lambda x: x.year = o.year)[1].c, 1),
                         e := o.edit_id, m := TRUE, d := o.diff, p := o.pct) AS """ + _ROW + r"""))
      WHEN o.op = 'delete' THEN list_filter(r.st, lambda x: x.year <> o.year)
      WHEN o.op = 'move' THEN CASE WHEN len(list_filter(r.st, lambda x: x.year = o.year)) > 0
        THEN list_append(list_filter(r.st, lambda x: x.year <> o.year AND x.year <> o.to_year),
          CAST(struct_pack(year := o.to_year,
                           v := list_filter(r.st, lambda x: x.year = o.year)[1].v,
                           c := list_filter(r.st, lambda x: x.year = o.year)[1].c,
                           e := list_filter(r.st, lambda x: x.year = o.year)[1].e,
                           m := list_filter(r.st, lambda x: x.year = o.year)[1].m,
                           d := list_filter(r.st, lambda x: x.year = o.year)[1].d,
                           p := list_filter(r.st, lambda x: x.year = o.year)[1].p) AS """ + _ROW + r"""))
        ELSE r.st END
      ELSE CAST([] AS """ + _ROW + r"""[])
    END
  FROM rec r JOIN ordered o ON o.upload_id = r.upload_id AND o.k = r.k + 1
),
final AS (SELECT upload_id, arg_max(st, k) AS st FROM rec GROUP BY upload_id),
folded AS (SELECT upload_id, x.year AS year, x.v AS value, x.c AS count, x.e AS last_edit_id, x.m AS manual, x.d AS md, x.p AS mp
           FROM (SELECT upload_id, unnest(st) AS x FROM final))"""

APPLY_YEAR_EDITS_SQL = "WITH RECURSIVE " + EDIT_FOLD_CTE + "\nSELECT upload_id, year, value, count, last_edit_id FROM folded"

YOY_CORRECTIONS_SQL = "WITH RECURSIVE " + EDIT_FOLD_CTE + r""",
l AS (SELECT *, lag(value) OVER (PARTITION BY upload_id ORDER BY year) AS prev FROM folded)
SELECT upload_id, year, value, count,
  CASE WHEN manual THEN md WHEN value IS NOT NULL AND prev IS NOT NULL THEN value - prev END AS diff,
  CASE WHEN manual THEN mp WHEN value IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN (value - prev) * 100 / abs(prev) END AS pct,
  manual
FROM l"""
