"""Reference SQL (DuckDB dialect) stating what the quote jobs return; used by the tests."""

SYMBOL_EXPR = "upper(regexp_replace(ticker, '(?i)\\.us$', ''))"

QUOTE_SOURCE_PRIORITY_SQL = r"""
WITH q AS (
  SELECT *, upper(regexp_replace(ticker, '\.[uU][sS]$', '')) AS symbol,
    CASE source WHEN 'primary' THEN 0 WHEN 'mirror' THEN 1 WHEN 'archive' THEN 2 END AS rk
  FROM quotes
),
acc AS (
  SELECT * FROM q WHERE rk IS NOT NULL AND (ticker = symbol OR ticker = lower(symbol)
    OR (source = 'archive' AND ticker = lower(symbol) || '.us'))
),
best AS (SELECT symbol, min(rk) AS rk FROM acc GROUP BY symbol)
SELECT a.symbol, a.source, a.ticker, a.trade_date, a.close, a.adj_close, a.ingested_at
FROM q a JOIN best b ON a.symbol = b.symbol AND a.rk = b.rk"""

LOAD_QUOTES_SQL = r"""
SELECT upper(regexp_replace(ticker, '\.[uU][sS]$', '')) AS symbol, *
FROM quotes WHERE trade_date >= DATE '2019-01-01' AND trade_date < DATE '2021-01-01'"""

QUOTE_SOURCE_AGREEMENT_SQL = r"""
WITH ranked AS (
  SELECT upper(regexp_replace(ticker, '\.[uU][sS]$', '')) AS symbol, source, trade_date, close,
    CASE source WHEN 'primary' THEN 0 WHEN 'mirror' THEN 1 WHEN 'archive' THEN 2 END AS rk,
    row_number() OVER (PARTITION BY upper(regexp_replace(ticker, '\.[uU][sS]$', '')), source, trade_date ORDER BY ingested_at DESC, ticker) AS rn
  FROM quotes
),
c AS (SELECT * FROM ranked WHERE rn = 1 AND rk IS NOT NULL AND close IS NOT NULL),
spans AS (SELECT symbol, source, rk, min(trade_date) AS lo, max(trade_date) AS hi FROM c GROUP BY ALL),
pairs AS (
  SELECT a.symbol, a.source AS source_a, b.source AS source_b, greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi
  FROM spans a JOIN spans b ON a.symbol = b.symbol AND a.rk < b.rk
),
days AS (
  SELECT p.symbol, p.source_a, p.source_b, c.trade_date,
    max(close) FILTER (WHERE c.source = p.source_a) AS ca, max(close) FILTER (WHERE c.source = p.source_b) AS cb
  FROM pairs p LEFT JOIN c ON c.symbol = p.symbol AND c.source IN (p.source_a, p.source_b) AND c.trade_date BETWEEN p.lo AND p.hi
  GROUP BY ALL
),
gaps AS (SELECT *, CASE WHEN ca <> 0 THEN abs(cb - ca) / abs(ca) END AS gap FROM days)
SELECT symbol, source_a, source_b,
  count(*) FILTER (WHERE ca IS NOT NULL AND cb IS NOT NULL) AS days_both,
  count(*) FILTER (WHERE ca IS NOT NULL AND cb IS NULL) AS days_only_a,
  count(*) FILTER (WHERE ca IS NULL AND cb IS NOT NULL) AS days_only_b,
  avg(gap) AS mean_gap, max(gap) AS max_gap,
  first(trade_date ORDER BY round(gap, 9) DESC, trade_date) FILTER (WHERE gap IS NOT NULL) AS worst_day
FROM gaps GROUP BY ALL"""

CLOSE_SERIES_CTE = r"""
q AS (
  SELECT *, upper(regexp_replace(ticker, '\.[uU][sS]$', '')) AS symbol,
    CASE source WHEN 'primary' THEN 0 WHEN 'mirror' THEN 1 WHEN 'archive' THEN 2 END AS rk
  FROM quotes
),
best AS (
  SELECT symbol, min(rk) AS rk FROM q
  WHERE ticker IN (symbol, lower(symbol)) OR (rk = 2 AND ticker = lower(symbol) || '.us') GROUP BY symbol
),
chosen AS (SELECT q.* FROM q JOIN best b ON q.symbol = b.symbol AND q.rk = b.rk),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, ticker) AS rn FROM chosen
  ) WHERE rn = 1
),
has_close AS (SELECT symbol, count(close) > 0 AS hc FROM chosen GROUP BY symbol),
vals AS (
  SELECT k.symbol, k.trade_date AS ds, CASE WHEN h.hc THEN k.close ELSE k.adj_close END AS y
  FROM kept k JOIN has_close h USING (symbol)
),
bounds AS (SELECT symbol, min(ds) AS lo, max(ds) AS hi FROM vals GROUP BY symbol),
grid AS (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds),
series AS (
  SELECT g.symbol, g.ds,
    last_value(v.y IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
    v.y IS NOT NULL AS observed
  FROM grid g LEFT JOIN vals v ON g.symbol = v.symbol AND g.ds = v.ds
)"""

QUOTE_PREPROCESS_SQL = "WITH " + CLOSE_SERIES_CTE + "\nSELECT symbol, ds, y, observed FROM series"

DAILY_GRID_EXACT_SQL = r"""
WITH p AS (
  SELECT * FROM (
    SELECT upper(ticker) AS symbol, trade_date, close,
           row_number() OVER (PARTITION BY upper(ticker), trade_date ORDER BY ingested_at DESC) AS rn
    FROM quotes WHERE source = 'primary'
  ) WHERE rn = 1
),
bounds AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM p GROUP BY symbol),
grid AS (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds)
SELECT g.symbol, g.ds, p.close AS y FROM grid g LEFT JOIN p ON g.symbol = p.symbol AND g.ds = p.trade_date"""


def _roll(fn: str, w: int) -> str:
    frame = f"(w ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(y) OVER {frame} = {w} THEN {fn}(y) OVER {frame} END"


QUOTE_FEATURES_STANDARD_SQL = "WITH " + CLOSE_SERIES_CTE + ",\nf AS (\n  SELECT symbol, ds, y,\n" + ",\n".join(
    [f"    lag(y, {k}) OVER w AS lag_{k}" for k in (1, 2, 3, 7, 14, 30)]
    + [f"    {_roll('avg', w)} AS roll_mean_{w}" for w in (3, 7, 14)]
    + [f"    {_roll('stddev_samp', w)} AS roll_std_{w}" for w in (3, 7, 14)]
) + "\n  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ds)\n)\nSELECT * FROM f WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["y"] + [f"lag_{k}" for k in (1, 2, 3, 7, 14, 30)]
    + [f"roll_mean_{w}" for w in (3, 7, 14)] + [f"roll_std_{w}" for w in (3, 7, 14)]
)

TRAIN_VALIDATION_SPLIT_SQL = QUOTE_FEATURES_STANDARD_SQL.replace("SELECT * FROM f WHERE", "SELECT symbol, ds, row_no, CASE WHEN row_no <= floor(0.8 * n) THEN 'train' ELSE 'validate' END AS part FROM (SELECT symbol, ds, row_number() OVER (PARTITION BY symbol ORDER BY ds) AS row_no, count(*) OVER (PARTITION BY symbol) AS n FROM f WHERE", 1) + ")"

QUOTES_UPSERT_SQL = r"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, source, trade_date ORDER BY ingested_at DESC) AS rn FROM quotes
  ) WHERE rn = 1
),
revs AS (
  SELECT ticker, source, trade_date, CAST(count(DISTINCT ingested_at) - 1 AS INTEGER) AS revisions
  FROM quotes GROUP BY 1, 2, 3
)
SELECT l.ticker, l.source, l.trade_date, l.open, l.high, l.low, l.close, l.adj_close, l.volume, l.ingested_at, r.revisions
FROM latest l JOIN revs r USING (ticker, source, trade_date)"""

YEARLY_CLOSE_CHANGE_SQL = "WITH " + CLOSE_SERIES_CTE + r""",
obs AS (SELECT * FROM series WHERE observed),
yr AS (SELECT symbol, CAST(year(ds) AS INTEGER) AS year, count(*) AS days, arg_max(y, ds) AS last_close FROM obs GROUP BY 1, 2),
span AS (SELECT symbol, min(year) AS a, max(year) AS b FROM yr GROUP BY 1),
spine AS (SELECT symbol, CAST(unnest(range(a, b + 1)) AS INTEGER) AS year FROM span),
t AS (
  SELECT s.symbol, s.year, coalesce(y.days, 0) AS days, y.last_close,
         lag(y.last_close) OVER (PARTITION BY s.symbol ORDER BY s.year) AS prev
  FROM spine s LEFT JOIN yr y USING (symbol, year)
)
SELECT symbol, year, days, last_close,
  CASE WHEN last_close IS NOT NULL AND prev IS NOT NULL THEN last_close - prev END AS diff,
  CASE WHEN last_close IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN (last_close - prev) * 100 / abs(prev) END AS pct
FROM t"""


FULL_FEATURE_ROWS_CTE = CLOSE_SERIES_CTE + ",\nfull_f AS (\n  SELECT symbol, ds, y,\n" + ",\n".join(
    [f"    lag(y, {k}) OVER w AS lag_{k}" for k in (1, 2, 3, 7, 14, 30)]
    + [f"    {_roll('avg', w)} AS roll_mean_{w}" for w in (3, 7, 14, 30)]
    + [f"    {_roll('stddev_samp', w)} AS roll_std_{w}" for w in (3, 7, 14, 30)]
) + "\n  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ds)\n),\ncomplete AS (\n  SELECT * FROM full_f WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["y"] + [f"lag_{k}" for k in (1, 2, 3, 7, 14, 30)]
    + [f"roll_mean_{w}" for w in (3, 7, 14, 30)] + [f"roll_std_{w}" for w in (3, 7, 14, 30)]
) + "\n),\nnumbered AS (\n  SELECT symbol, ds, row_number() OVER (PARTITION BY symbol ORDER BY ds) - 1 AS pos,\n    count(*) OVER (PARTITION BY symbol) AS n\n  FROM complete\n)"

BACKTEST_FOLDS_SQL = "WITH " + FULL_FEATURE_ROWS_CTE + r""",
folds AS (
  SELECT symbol, CAST(unnest(range(0, CAST(floor((n - 1030) / 90) AS BIGINT) + 1)) AS INTEGER) AS fold
  FROM (SELECT DISTINCT symbol, n FROM numbered) WHERE n >= 1030
)
SELECT f.symbol, f.fold, CAST(1000 + 90 * f.fold AS BIGINT) AS fold_end, a.ds AS test_first, b.ds AS test_last
FROM folds f
JOIN numbered a ON a.symbol = f.symbol AND a.pos = 1000 + 90 * f.fold
JOIN numbered b ON b.symbol = f.symbol AND b.pos = 1000 + 90 * f.fold + 29"""

RETURN_DISTRIBUTION_SQL = "WITH " + CLOSE_SERIES_CTE + r""",
r AS (
  SELECT symbol, y / prev - 1 AS r FROM (
    SELECT symbol, y, lag(y) OVER (PARTITION BY symbol ORDER BY ds) AS prev FROM series
  ) WHERE y IS NOT NULL AND prev IS NOT NULL AND prev <> 0
),
c AS (SELECT symbol, r, r - avg(r) OVER (PARTITION BY symbol) AS d FROM r),
m AS (
  SELECT symbol, count(*) AS n, avg(r) AS mean, stddev_samp(r) AS std,
    CASE WHEN avg(d * d) > 0 THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skew,
    CASE WHEN avg(d * d) > 0 THEN avg(d * d * d * d) / pow(avg(d * d), 2) - 3 END AS kurt
  FROM c GROUP BY symbol
),
bins AS (
  SELECT symbol, CAST(least(20, greatest(1, floor((r - -0.1) / 0.01) + 1)) AS INTEGER) AS bin, count(*) AS n_bin
  FROM r GROUP BY 1, 2
),
spine AS (SELECT symbol, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM m)
SELECT m.symbol, m.n, m.mean, m.std, m.skew, m.kurt, s.bin,
  CAST(-0.1 AS DOUBLE) + (s.bin - 1) * CAST(0.01 AS DOUBLE) AS lo, CAST(-0.1 AS DOUBLE) + s.bin * CAST(0.01 AS DOUBLE) AS hi, coalesce(b.n_bin, 0) AS n_bin
FROM spine s JOIN m USING (symbol) LEFT JOIN bins b ON b.symbol = s.symbol AND b.bin = s.bin"""
