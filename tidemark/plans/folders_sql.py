"""Reference SQL (DuckDB dialect) for the CSV folder listing; used by the tests."""

LIST_DATASETS_SQL = r"""
SELECT file_path, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS dataset, count(DISTINCT line_no) AS n_lines
FROM csv_lines WHERE suffix(file_path, '.csv') GROUP BY file_path"""


def _time_parse(rel: str, col: str, out: str) -> str:
    """CTE steps adding ``out``: ``col`` parsed by the ISO, month-first and day-first time forms."""
    return rf"""
{out}_t AS (SELECT *, regexp_replace({col}, '^\s+|\s+$', '', 'g') AS {out}_s FROM {rel}),
{out}_n AS (
  SELECT *, TRY_CAST(p_[1] AS INTEGER) AS a1_, TRY_CAST(p_[2] AS INTEGER) AS a2_, TRY_CAST(p_[3] AS INTEGER) AS a3_,
    coalesce(TRY_CAST(p_[4] AS INTEGER), 0) AS a4_, coalesce(TRY_CAST(p_[5] AS INTEGER), 0) AS a5_,
    coalesce(TRY_CAST(p_[6] AS INTEGER), 0) AS a6_,
    CASE WHEN length(p_[3]) = 2 THEN TRY_CAST(p_[3] AS INTEGER) + 2000 ELSE TRY_CAST(p_[3] AS INTEGER) END AS dy_
  FROM (SELECT *, string_split_regex({out}_s, '[^0-9]+') AS p_ FROM {out}_t)
),
{out}_p AS (
  SELECT * EXCLUDE (p_, a1_, a2_, a3_, a4_, a5_, a6_, dy_, {out}_s),
    CASE
      WHEN regexp_full_match({out}_s, '(\d{{4}})-(\d{{2}})-(\d{{2}})(?:[ T](\d{{2}}):(\d{{2}})(?::(\d{{2}}))?)?')
        THEN CASE WHEN a1_ >= 1 AND a2_ BETWEEN 1 AND 12 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', a1_, a2_, a3_, a4_, a5_, a6_), '%Y-%m-%d %H:%M:%S') END
      WHEN regexp_full_match({out}_s, '(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})(?: (\d{{1,2}}):(\d{{2}})(?::(\d{{2}}))?)?')
        THEN coalesce(
          CASE WHEN a3_ >= 1 AND a1_ BETWEEN 1 AND 12 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', a3_, a1_, a2_, a4_, a5_, a6_), '%Y-%m-%d %H:%M:%S') END,
          CASE WHEN regexp_full_match({out}_s, '(\d{{1,2}})[/. -](\d{{1,2}})[/. -](\d{{2}}|\d{{4}})') AND dy_ >= 1 AND a2_ BETWEEN 1 AND 12
               THEN try_strptime(printf('%04d-%02d-%02d 00:00:00', dy_, a2_, a1_), '%Y-%m-%d %H:%M:%S') END)
      WHEN regexp_full_match({out}_s, '(\d{{1,2}})[/. -](\d{{1,2}})[/. -](\d{{2}}|\d{{4}})') AND dy_ >= 1 AND a2_ BETWEEN 1 AND 12
        THEN try_strptime(printf('%04d-%02d-%02d 00:00:00', dy_, a2_, a1_), '%Y-%m-%d %H:%M:%S')
    END AS {out}
  FROM {out}_n
)"""


def _strict(col: str) -> str:
    t = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return (rf"CASE WHEN regexp_full_match({t}, '[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            rf"THEN TRY_CAST({t} AS DOUBLE) END")


# One CSV cell: a quoted run (doubled quotes inside), an unquoted run, or nothing.
_CELL = r'"(?:[^"]|"")*"[^,]*|[^,"][^,]*|'

CSV_ROWS_CTE = r"""
lines AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, regexp_replace(line, '\r$', '') AS text
  FROM csv_lines WHERE suffix(file_path, '.csv')
),
nb AS (
  SELECT file_path, line_no,
    regexp_full_match(',' || text, '(?:,(?:""" + _CELL + r"""))*') AS ok,
    list_transform(regexp_extract_all(',' || text, ',(""" + _CELL + r""")', 1), lambda c:
      regexp_replace(
        CASE WHEN starts_with(c, '"')
             THEN replace(regexp_extract(c, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(c, '^"(?:[^"]|"")*"(.*)$', 1)
             ELSE c END,
        '^\s+|\s+$', '', 'g')) AS cells
  FROM lines WHERE regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''
),
heads AS (
  SELECT file_path, arg_min(line_no, line_no) AS header_line, arg_min(cells, line_no) AS header, bool_and(ok) AS all_ok
  FROM nb GROUP BY file_path
),
data AS (
  SELECT nb.file_path, nb.line_no, nb.cells, h.header
  FROM nb JOIN heads h ON h.file_path = nb.file_path WHERE nb.line_no > h.header_line
),
files AS (
  SELECT h.file_path, h.header,
    h.all_ok AND NOT EXISTS (SELECT 1 FROM data d WHERE d.file_path = h.file_path AND len(d.cells) > len(d.header)) AS readable
  FROM heads h
),
rows AS (
  SELECT d.file_path, row_number() OVER (PARTITION BY d.file_path ORDER BY d.line_no) AS row_no, d.cells, d.header
  FROM data d JOIN files f ON f.file_path = d.file_path WHERE f.readable
),
cells_long AS (
  SELECT file_path, row_no, col_no, header[col_no] AS "column", cells[col_no] AS cell
  FROM (SELECT *, CAST(unnest(range(1, len(header) + 1)) AS INTEGER) AS col_no FROM rows)
)"""

RAW_CSV_CELLS_SQL = "WITH " + CSV_ROWS_CTE + "\nSELECT file_path, row_no, col_no, \"column\", cell FROM cells_long"

PREVIEW_ROWS_SQL = RAW_CSV_CELLS_SQL + " WHERE row_no <= 500"

PROFILES_CTE = CSV_ROWS_CTE + "," + _time_parse("cells_long", "cell", "cell_ts") + r""",
spine AS (
  SELECT file_path, CAST(unnest(range(1, len(header) + 1)) AS INTEGER) AS col_no, unnest(header) AS "column"
  FROM files WHERE readable
),
agg AS (
  SELECT file_path, col_no, count(*) AS n_cells,
    count(*) FILTER (WHERE cell IS NOT NULL AND regexp_replace(cell, '^\s+|\s+$', '', 'g') <> '') AS n_nonnull,
    count(*) FILTER (WHERE cell_ts IS NOT NULL) AS n_dates,
    count(*) FILTER (WHERE (""" + _strict("cell") + r""") IS NOT NULL) AS n_numbers
  FROM cell_ts_p GROUP BY 1, 2
),
profiles AS (
  SELECT s.file_path, s.col_no, s."column",
    coalesce(a.n_cells, 0) AS n_cells, coalesce(a.n_nonnull, 0) AS n_nonnull,
    coalesce(a.n_dates, 0) AS n_dates, coalesce(a.n_numbers, 0) AS n_numbers
  FROM spine s LEFT JOIN agg a ON a.file_path = s.file_path AND a.col_no = s.col_no
),
per_file AS (SELECT file_path, max(n_cells) AS n, count(*) AS n_cols FROM profiles GROUP BY 1)"""

COLUMN_PROFILES_SQL = "WITH " + PROFILES_CTE + "\nSELECT * FROM profiles"

DETECT_CTE = PROFILES_CTE + r""",
d AS (
  SELECT f.file_path, f.n,
    (SELECT min(col_no) FROM profiles p WHERE p.file_path = f.file_path
       AND lower(regexp_replace(p."column", '^\s+|\s+$', '', 'g')) IN ('date', 'day', 'timestamp', 'ds')) AS by_name,
    (SELECT n_dates FROM profiles p WHERE p.file_path = f.file_path AND p.col_no = 1) AS first_dates,
    (SELECT col_no FROM profiles p WHERE p.file_path = f.file_path ORDER BY n_dates DESC, col_no ASC LIMIT 1) AS best_pos,
    (SELECT max(n_dates) FROM profiles p WHERE p.file_path = f.file_path) AS best_dates
  FROM per_file f WHERE f.n >= 1
),
r AS (
  SELECT file_path,
    CASE WHEN by_name IS NOT NULL THEN by_name WHEN first_dates > 0.5 * n THEN 1
         WHEN best_dates > greatest(1, 0.1 * n) THEN best_pos ELSE 1 END AS date_col_no,
    CASE WHEN by_name IS NOT NULL THEN 'name' WHEN first_dates > 0.5 * n THEN 'first'
         WHEN best_dates > greatest(1, 0.1 * n) THEN 'content' ELSE 'default' END AS rule
  FROM d
)"""

DETECT_DATE_COLUMNS_SQL = "WITH " + DETECT_CTE + r"""
SELECT r.file_path, CAST(r.date_col_no AS INTEGER) AS date_col_no, p."column" AS date_column, r.rule
FROM r JOIN profiles p ON p.file_path = r.file_path AND p.col_no = r.date_col_no"""

DETECT_DATE_VALUE_PAIR_SQL = "WITH " + PROFILES_CTE + r""",
t AS (SELECT file_path, n, n_cols, greatest(1, CAST(floor(n / 4) AS BIGINT)) AS t FROM per_file WHERE n >= 1),
d AS (
  SELECT t.*, coalesce((SELECT max(col_no) FROM profiles p WHERE p.file_path = t.file_path AND p.n_dates >= t.t), 1) AS date_col_no
  FROM t
)
SELECT file_path, CAST(date_col_no AS INTEGER) AS date_col_no,
  CAST(coalesce((SELECT max(col_no) FROM profiles p WHERE p.file_path = d.file_path AND p.n_numbers >= d.t AND p.col_no <> d.date_col_no),
                CASE WHEN n_cols >= 2 THEN 2 ELSE 1 END) AS INTEGER) AS value_col_no
FROM d"""

CLASSIFY_CTE = PROFILES_CTE + r""",
named AS (SELECT *, lower(regexp_replace("column", '^\s+|\s+$', '', 'g')) AS lname FROM profiles),
c AS (
  SELECT f.file_path,
    (SELECT min(col_no) FROM named p WHERE p.file_path = f.file_path AND lname IN ('date', 'ds', 'timestamp', 'time')) AS date_pos,
    EXISTS (SELECT 1 FROM named p WHERE p.file_path = f.file_path AND lname = 'user_id')
      AND EXISTS (SELECT 1 FROM named p WHERE p.file_path = f.file_path AND lname = 'item_id')
      AND EXISTS (SELECT 1 FROM named p WHERE p.file_path = f.file_path AND lname = 'rating') AS is_ratings,
    EXISTS (SELECT 1 FROM named p WHERE p.file_path = f.file_path AND lname = 'item_id') AS has_item,
    coalesce((SELECT min(col_no) FROM named p WHERE p.file_path = f.file_path AND lname = 'text'),
             (SELECT min(col_no) FROM named p WHERE p.file_path = f.file_path AND lname = 'description'),
             (SELECT min(col_no) FROM named p WHERE p.file_path = f.file_path AND lname = 'title')) AS text_pos
  FROM per_file f
),
c2 AS (
  SELECT c.*,
    (SELECT n_dates FROM profiles p WHERE p.file_path = c.file_path AND p.col_no = c.date_pos) AS date_dates,
    (SELECT min(col_no) FROM profiles p WHERE p.file_path = c.file_path AND p.n_numbers > 0 AND p.col_no <> c.date_pos) AS value_pos
  FROM c
),
k AS (
  SELECT file_path, date_pos, value_pos, text_pos,
    CASE WHEN date_pos IS NOT NULL AND date_dates >= 8 AND value_pos IS NOT NULL THEN 'time_series'
         WHEN is_ratings THEN 'ratings' WHEN has_item AND text_pos IS NOT NULL THEN 'items' ELSE 'table' END AS kind
  FROM c2
),
listing AS (
  SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS dataset FROM csv_lines WHERE suffix(file_path, '.csv')
),
classified AS (
  SELECT l.file_path, l.dataset, coalesce(k.kind, 'unreadable') AS kind,
    CASE WHEN k.kind = 'time_series' THEN (SELECT "column" FROM profiles p WHERE p.file_path = k.file_path AND p.col_no = k.date_pos) END AS date_column,
    CASE WHEN k.kind = 'time_series' THEN (SELECT "column" FROM profiles p WHERE p.file_path = k.file_path AND p.col_no = k.value_pos) END AS value_column,
    CASE WHEN k.kind = 'items' THEN (SELECT "column" FROM profiles p WHERE p.file_path = k.file_path AND p.col_no = k.text_pos) END AS text_column
  FROM listing l LEFT JOIN (SELECT k.* FROM k JOIN files f ON f.file_path = k.file_path AND f.readable) k ON k.file_path = l.file_path
)"""

CLASSIFY_DATASETS_SQL = "WITH " + CLASSIFY_CTE + "\nSELECT * FROM classified"

DATASET_KIND_COUNTS_SQL = "WITH " + CLASSIFY_CTE + "\nSELECT kind, count(*) AS n FROM classified GROUP BY kind"

DATASET_OVERVIEW_SQL = "WITH " + CLASSIFY_CTE + r""",
series_days AS (
  SELECT cl.file_path, datediff('day', min(CAST(x.cell_ts AS DATE)), max(CAST(x.cell_ts AS DATE))) + 1 AS days
  FROM classified cl JOIN cell_ts_p x ON x.file_path = cl.file_path AND x."column" = cl.date_column
  WHERE cl.kind = 'time_series' GROUP BY cl.file_path
),
rating_items AS (
  SELECT x.file_path, count(DISTINCT x.cell) AS items
  FROM cells_long x JOIN classified cl ON cl.file_path = x.file_path
  WHERE cl.kind = 'ratings' AND lower(x."column") = 'item_id' GROUP BY x.file_path
),
row_counts AS (SELECT file_path, max(row_no) AS n_rows FROM rows GROUP BY file_path)
SELECT cl.file_path, cl.dataset, cl.kind,
  CAST(CASE WHEN cl.kind = 'time_series' THEN s.days WHEN cl.kind = 'ratings' THEN r.items
            WHEN cl.kind IN ('items', 'table') THEN coalesce(rc.n_rows, 0) END AS BIGINT) AS count
FROM classified cl LEFT JOIN series_days s USING (file_path) LEFT JOIN rating_items r USING (file_path)
LEFT JOIN row_counts rc USING (file_path)"""

READ_SERIES_FILES_SQL = "WITH " + CSV_ROWS_CTE + r""",
dated AS (
  SELECT file_path, row_no, cells[1] AS c1, cells[2] AS c2 FROM rows
  WHERE lower(regexp_replace(header[1], '^\s+|\s+$', '', 'g')) IN ('date', 'ds', 'day', 'timestamp', 'time')
),""" + _time_parse("dated", "c1", "ts") + r"""
SELECT file_path, row_no, ts, """ + _strict("c2") + r""" AS value FROM ts_p WHERE ts IS NOT NULL"""


FLATTEN_CTE = r"""
flines AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, regexp_replace(line, '\r$', '') AS text
  FROM csv_lines WHERE suffix(file_path, '.csv') AND line_no <= 3
),
fcells AS (
  SELECT file_path, line_no, text,
    list_transform(regexp_extract_all(',' || text, ',(""" + _CELL + r""")', 1), lambda c:
      regexp_replace(
        CASE WHEN starts_with(c, '"')
             THEN replace(regexp_extract(c, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(c, '^"(?:[^"]|"")*"(.*)$', 1)
             ELSE c END,
        '^\s+|\s+$', '', 'g')) AS cells
  FROM flines
),
top3 AS (
  SELECT file_path,
    first(cells) FILTER (WHERE line_no = 1) AS l1, first(text) FILTER (WHERE line_no = 1) AS t1,
    first(cells) FILTER (WHERE line_no = 2) AS l2, first(cells) FILTER (WHERE line_no = 3) AS l3
  FROM fcells GROUP BY file_path
),
flat AS (
  SELECT file_path, pos AS col_no,
    CASE WHEN NOT two THEN l1[pos] WHEN pos = 1 THEN 'Date'
         ELSE concat_ws('_', NULLIF(l1[pos], ''), NULLIF(l2[pos], '')) END AS name,
    two AS two_level
  FROM (
    SELECT *, coalesce(l1[1] = 'Price' AND l2[1] = 'Ticker' AND l3[1] = 'Date', FALSE) AS two,
      CAST(unnest(range(1, len(l1) + 1)) AS INTEGER) AS pos
    FROM top3 WHERE t1 IS NOT NULL AND regexp_replace(t1, '^\s+|\s+$', '', 'g') <> ''
  )
)"""

FLATTEN_HEADERS_SQL = "WITH " + FLATTEN_CTE + "\nSELECT * FROM flat"

SELECT_TARGET_COLUMN_SQL = "WITH " + DETECT_CTE + "," + FLATTEN_CTE + r""",
names AS (
  SELECT p.file_path, p.col_no, p.n_numbers, coalesce(fl.name, p."column") AS name
  FROM profiles p LEFT JOIN flat fl ON fl.file_path = p.file_path AND fl.col_no = p.col_no AND fl.two_level
),
t AS (
  SELECT r.file_path, r.date_col_no,
    coalesce(
      (SELECT min(col_no) FROM names n WHERE n.file_path = r.file_path AND n.name = 'Close'),
      (SELECT min(col_no) FROM names n WHERE n.file_path = r.file_path AND n.name = 'close'),
      (SELECT min(col_no) FROM names n WHERE n.file_path = r.file_path AND n.name = 'Adj Close'),
      (SELECT min(col_no) FROM names n WHERE n.file_path = r.file_path AND n.name = 'Adj_Close'),
      (SELECT min(col_no) FROM names n WHERE n.file_path = r.file_path AND n.name = 'adjclose')) AS by_name,
    (SELECT min(col_no) FROM names n WHERE n.file_path = r.file_path AND n.n_numbers > 0 AND n.col_no <> r.date_col_no) AS numeric
  FROM r
)
SELECT t.file_path, CAST(coalesce(by_name, numeric) AS INTEGER) AS target_col_no, n.name AS target,
  CASE WHEN by_name IS NOT NULL THEN 'name' WHEN numeric IS NOT NULL THEN 'numeric' ELSE 'none' END AS rule
FROM t LEFT JOIN names n ON n.file_path = t.file_path AND n.col_no = coalesce(by_name, numeric)"""
