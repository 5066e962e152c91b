"""Reference SQL (DuckDB dialect) stating what the observation jobs return.

Each constant reads the landed tables as views named after them and is used by the tests to
check the Spark jobs; the Spark jobs never run it.
"""

# Typing of raw readings: earliest delivery per id, time by the first fitting form, strict value.
TYPED_READINGS_CTE = r"""
first_delivery AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at) AS rn_ FROM observations
  ) WHERE rn_ = 1
),
cells AS (
  SELECT obs_id, series_id, obs_time, value AS value_text, line_no, received_at,
         regexp_replace(obs_time, '^\s+|\s+$', '', 'g') AS t,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM first_delivery
),
nums AS (
  SELECT *,
    TRY_CAST(p[1] AS INTEGER) AS a1, TRY_CAST(p[2] AS INTEGER) AS a2, TRY_CAST(p[3] AS INTEGER) AS a3,
    coalesce(TRY_CAST(p[4] AS INTEGER), 0) AS a4, coalesce(TRY_CAST(p[5] AS INTEGER), 0) AS a5,
    coalesce(TRY_CAST(p[6] AS INTEGER), 0) AS a6,
    CASE WHEN length(p[3]) = 2 THEN TRY_CAST(p[3] AS INTEGER) + 2000 ELSE TRY_CAST(p[3] AS INTEGER) END AS dy
  FROM (SELECT *, string_split_regex(t, '[^0-9]+') AS p FROM cells)
),
stamped AS (
  SELECT *,
    CASE WHEN a1 >= 1 AND a2 BETWEEN 1 AND 12 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', a1, a2, a3, a4, a5, a6), '%Y-%m-%d %H:%M:%S') END AS iso_ts,
    CASE WHEN a3 >= 1 AND a1 BETWEEN 1 AND 12 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', a3, a1, a2, a4, a5, a6), '%Y-%m-%d %H:%M:%S') END AS mdy_ts,
    CASE WHEN dy >= 1 AND a2 BETWEEN 1 AND 12 THEN try_strptime(printf('%04d-%02d-%02d 00:00:00', dy, a2, a1), '%Y-%m-%d %H:%M:%S') END AS dmy_ts,
    regexp_full_match(t, '(\d{1,2})[/. -](\d{1,2})[/. -](\d{2}|\d{4})') AS is_dmy
  FROM nums
),
classified AS (
  SELECT obs_id, series_id, obs_time, value_text, line_no, received_at,
    CASE
      WHEN regexp_full_match(t, '(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::([0-5]\d))?)?') THEN iso_ts
      WHEN regexp_full_match(t, '(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2})(?::([0-5]\d))?)?')
        THEN coalesce(mdy_ts, CASE WHEN is_dmy THEN dmy_ts END)
      WHEN is_dmy THEN dmy_ts
    END AS ts,
    CASE WHEN regexp_full_match(v, '[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?') AND isfinite(TRY_CAST(v AS DOUBLE))
         THEN TRY_CAST(v AS DOUBLE) END AS value
  FROM stamped
),
typed AS (
  SELECT obs_id, series_id, ts, value, line_no, received_at FROM classified
  WHERE ts IS NOT NULL AND value IS NOT NULL
)"""

PARSE_OBSERVATIONS_SQL = "WITH " + TYPED_READINGS_CTE + "\nSELECT * FROM typed"

OBSERVATION_QUARANTINE_SQL = "WITH " + TYPED_READINGS_CTE + r"""
SELECT obs_id, series_id, obs_time, value_text AS value,
  CASE WHEN ts IS NULL AND value IS NULL THEN 'bad_time_and_value'
       WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_value' END AS reason
FROM classified WHERE ts IS NULL OR value IS NULL"""

VALUE_PARSE_MODES_SQL = r"""
SELECT raw,
  CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE))
       THEN TRY_CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS strict,
  CASE WHEN regexp_extract(regexp_replace(raw, '^\s+', ''), '^([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)', 1) <> ''
       THEN TRY_CAST(regexp_extract(regexp_replace(raw, '^\s+', ''), '^([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)', 1) AS DOUBLE) END AS prefix,
  n
FROM (SELECT value AS raw, count(*) AS n FROM observations WHERE value IS NOT NULL GROUP BY value)"""

DAILY_MEANS_CTE = TYPED_READINGS_CTE + r""",
per_day AS (SELECT series_id, CAST(ts AS DATE) AS ds, count(*) AS n, avg(value) AS mean FROM typed GROUP BY 1, 2),
bounds AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM per_day GROUP BY 1),
grid AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds),
daily AS (
  SELECT g.series_id, g.ds, coalesce(p.n, 0) AS n, p.mean
  FROM grid g LEFT JOIN per_day p ON g.series_id = p.series_id AND g.ds = p.ds
),
filled AS (
  SELECT series_id, ds,
    last_value(mean IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
    n = 0 AS filled
  FROM daily
)"""

DAILY_MEANS_SQL = "WITH " + DAILY_MEANS_CTE + "\nSELECT series_id, ds, n, mean FROM daily"

FILLED_DAILY_SERIES_SQL = "WITH " + DAILY_MEANS_CTE + "\nSELECT series_id, ds, y, filled FROM filled"

SERIES_BY_FREQUENCY_SQL = "WITH " + TYPED_READINGS_CTE + r""",
steps(frequency, unit, length, to_name) AS (
  VALUES ('hour', 'hour', INTERVAL 1 HOUR, INTERVAL 0 DAY), ('week', 'week', INTERVAL 7 DAY, INTERVAL 6 DAY),
         ('month_end', 'month', INTERVAL 1 MONTH, INTERVAL 1 MONTH), ('quarter_end', 'quarter', INTERVAL 3 MONTH, INTERVAL 3 MONTH)
),
placed AS (SELECT series_id, frequency, date_trunc(unit, ts) AS start, t.* EXCLUDE (series_id) FROM typed t, steps),
found AS (
  SELECT series_id, frequency, start, count(*) AS n, avg(value) AS mean,
         arg_max(value, {'t': ts, 'line': line_no, 'id': obs_id}) AS latest
  FROM placed GROUP BY ALL
),
grid AS (
  SELECT series_id, frequency, unnest(generate_series(lo, hi, length)) AS start, length, to_name
  FROM (SELECT series_id, frequency, min(start) AS lo, max(start) AS hi FROM found GROUP BY ALL) JOIN steps USING (frequency)
)
SELECT series_id, frequency,
  start + to_name - CASE WHEN frequency IN ('month_end', 'quarter_end') THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS ts,
  coalesce(n, 0) AS n, mean, last_value(mean IGNORE NULLS) OVER w AS y, last_value(latest IGNORE NULLS) OVER w AS last
FROM grid LEFT JOIN found USING (series_id, frequency, start)
WINDOW w AS (PARTITION BY series_id, frequency ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OBSERVATION_FEATURES_MINIMAL_SQL = "WITH " + DAILY_MEANS_CTE + r"""
SELECT * FROM (
  SELECT series_id, ds, y,
    lag(y, 1) OVER w AS lag_1,
    lag(y, 7) OVER w AS lag_7,
    CASE WHEN count(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_7
  FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ds)
) WHERE y IS NOT NULL AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND roll_7 IS NOT NULL"""

MISSING_DAYS_SQL = "WITH " + DAILY_MEANS_CTE + r"""
SELECT series_id, count(*) AS grid_days, count(*) FILTER (WHERE n = 0) AS missing,
       count(*) FILTER (WHERE n = 0) / count(*) AS share
FROM daily GROUP BY series_id"""

SERIES_TAIL_SQL = "WITH " + DAILY_MEANS_CTE + r"""
SELECT series_id, ds, y FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) AS rn FROM filled
) WHERE rn <= 500"""

TAIL_HOLDOUT_SPLIT_SQL = "WITH " + DAILY_MEANS_CTE + r""",
sizes AS (SELECT series_id, count(*) AS n, min(ds) AS first_ds, max(ds) AS last_ds FROM filled GROUP BY 1),
k AS (SELECT *, least(30, greatest(1, CAST(floor(n / 10) AS BIGINT))) AS k FROM sizes)
SELECT series_id, n, k,
  CASE WHEN n - k >= 1 THEN CAST(first_ds + CAST(n - k - 1 AS INTEGER) AS DATE) END AS train_end,
  CAST(first_ds + CAST(n - k AS INTEGER) AS DATE) AS test_start,
  last_ds AS test_end
FROM k"""

ELIGIBLE_SERIES_SQL = "WITH " + DAILY_MEANS_CTE + r""",
sizes AS (SELECT series_id, count(*) AS n FROM filled GROUP BY 1),
k AS (SELECT *, least(30, greatest(1, CAST(floor(n / 10) AS BIGINT))) AS k FROM sizes),
r AS (SELECT series_id, n, greatest(0, n - k - 7) AS train_rows,
        CASE WHEN n < 30 THEN 'too_few_points' WHEN greatest(0, n - k - 7) < 8 THEN 'insufficient_features' END AS reason
      FROM k)
SELECT series_id, n AS n_points, train_rows, reason IS NULL AS eligible, reason FROM r"""

NAIVE_PAIRS_CTE = DAILY_MEANS_CTE + r""",
pairs AS (
  SELECT * FROM (
    SELECT series_id, ds, mean AS a, lag(mean, 7) OVER (PARTITION BY series_id ORDER BY ds) AS p FROM daily
  ) WHERE a IS NOT NULL AND p IS NOT NULL
)"""

NAIVE_FORECAST_METRICS_SQL = "WITH " + NAIVE_PAIRS_CTE + r""",
m AS (
  SELECT series_id, count(*) AS n_pairs, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
         100 * avg(abs((a - p) / (a + 1e-9))) AS mape
  FROM pairs GROUP BY series_id
)
SELECT * FROM m"""

FORECAST_BIAS_SQL = "WITH " + NAIVE_PAIRS_CTE + r"""
SELECT series_id, count(*) AS n_pairs, avg(p - a) AS mean_error,
  CASE WHEN count(*) >= 2 AND min(a) < max(a) AND min(p) < max(p) THEN corr(a, p) END AS corr
FROM pairs GROUP BY series_id"""

MAE_HISTOGRAM_SQL = "WITH " + NAIVE_PAIRS_CTE + r""",
m AS (SELECT series_id, avg(abs(a - p)) AS mae FROM pairs GROUP BY series_id),
b AS (SELECT min(mae) AS lo, max(mae) AS hi, (max(mae) - min(mae)) / 10 AS w FROM m),
binned AS (
  SELECT CASE WHEN b.w > 0 THEN least(10, CAST(floor((m.mae - b.lo) / b.w) AS INTEGER) + 1) ELSE 1 END AS bin
  FROM m, b
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT s.bin, b.lo + (s.bin - 1) * b.w AS lo, b.lo + s.bin * b.w AS hi, coalesce(c.n, 0) AS n
FROM (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS bin) s CROSS JOIN b LEFT JOIN counts c ON c.bin = s.bin
WHERE b.lo IS NOT NULL"""

AUTOCORRELATION_SQL = "WITH " + DAILY_MEANS_CTE + r""",
c AS (SELECT series_id, ds, y - avg(y) OVER (PARTITION BY series_id) AS d,
             count(*) OVER (PARTITION BY series_id) AS n,
             row_number() OVER (PARTITION BY series_id ORDER BY ds) AS t FROM filled),
ss AS (SELECT series_id, CASE WHEN min(d) = max(d) THEN 0 ELSE sum(d * d) END AS ss, max(n) AS n FROM c GROUP BY 1),
lags AS (SELECT CAST(unnest(range(1, 31)) AS INTEGER) AS lag),
prod AS (
  SELECT a.series_id, l.lag, sum(a.d * b.d) AS s
  FROM c a JOIN lags l ON TRUE JOIN c b ON a.series_id = b.series_id AND b.t = a.t - l.lag
  GROUP BY 1, 2
)
SELECT p.series_id, p.lag, CASE WHEN ss.ss <> 0 THEN p.s / ss.ss END AS acf
FROM prod p JOIN ss USING (series_id) WHERE p.lag < ss.n"""

YEARLY_AGGREGATE_SQL = "WITH " + TYPED_READINGS_CTE + r""",
keys AS (SELECT DISTINCT series_id FROM typed),
spine AS (SELECT series_id, CAST(unnest(range(2019, 2025)) AS INTEGER) AS year FROM keys),
sel AS (SELECT *, CAST(year(ts) AS INTEGER) AS year FROM typed WHERE year(ts) BETWEEN 2019 AND 2024),
agg AS (
  SELECT series_id, year, count(*) AS count, avg(value) AS avg, sum(value) AS sum FROM sel GROUP BY 1, 2
),
lastv AS (
  SELECT series_id, year, value AS last FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, year ORDER BY ts DESC, line_no DESC, obs_id DESC) AS rn FROM sel
  ) WHERE rn = 1
)
SELECT s.series_id, s.year, coalesce(a.count, 0) AS count, a.avg, a.sum, l.last
FROM spine s LEFT JOIN agg a USING (series_id, year) LEFT JOIN lastv l USING (series_id, year)"""

YOY_REPORT_SQL = "WITH " + TYPED_READINGS_CTE + r""",
keys AS (SELECT DISTINCT series_id FROM typed),
spine AS (SELECT series_id, CAST(unnest(range(2019, 2025)) AS INTEGER) AS year FROM keys),
agg AS (
  SELECT series_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS count, avg(value) AS value
  FROM typed WHERE year(ts) BETWEEN 2019 AND 2024 GROUP BY 1, 2
),
t AS (
  SELECT s.series_id, s.year, a.value, coalesce(a.count, 0) AS count,
         lag(a.value) OVER (PARTITION BY s.series_id ORDER BY s.year) AS prev
  FROM spine s LEFT JOIN agg a USING (series_id, year)
),
c AS (
  SELECT *, CASE WHEN value IS NOT NULL AND prev IS NOT NULL THEN value - prev END AS diff FROM t
),
p AS (SELECT *, CASE WHEN diff IS NOT NULL AND prev <> 0 THEN diff * 100 / abs(prev) END AS pct FROM c)
SELECT series_id, year, value, count, diff, pct,
  coalesce(regexp_replace(regexp_replace(format('{:,.2f}', round(value, 2)), '(\.\d*?)0+$', '\1'), '\.$', ''), '') AS value_text,
  coalesce(regexp_replace(regexp_replace(format('{:,.2f}', round(diff, 2)), '(\.\d*?)0+$', '\1'), '\.$', ''), '-') AS diff_text,
  coalesce(printf('%.2f%%', round(pct, 2)), '-') AS pct_text
FROM p"""


def _yearly_span_sql(start: str, end: str) -> str:
    """Yearly aggregates restricted to the inclusive span start..end ('MM-DD') of each year."""
    (sm, sd), (em, ed) = (tuple(int(x) for x in v.split("-")) for v in (start, end))
    bound = "CAST(make_date(CAST(year(ts) AS INTEGER), {m}, 1) + INTERVAL ({d} - 1) DAY AS DATE)"
    cond = f"CAST(ts AS DATE) BETWEEN {bound.format(m=sm, d=sd)} AND {bound.format(m=em, d=ed)}"
    return YEARLY_AGGREGATE_SQL.replace(
        "sel AS (SELECT *, CAST(year(ts) AS INTEGER) AS year FROM typed WHERE year(ts) BETWEEN 2019 AND 2024),",
        f"sel AS (SELECT *, CAST(year(ts) AS INTEGER) AS year FROM typed WHERE year(ts) BETWEEN 2019 AND 2024 AND {cond}),",
    )


YEARLY_MONTH_DAY_RANGE_SQL = _yearly_span_sql("02-01", "02-29")

YEARLY_CUSTOM_DATES_SQL = _yearly_span_sql("03-15", "06-30")

BACKTEST_FIXED_MODEL_SQL = "WITH " + DAILY_MEANS_CTE + r""",
r AS (
  SELECT series_id, ds, y, lag(y) OVER w AS lag_1, row_number() OVER w AS day
  FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ds)
),
t AS (SELECT *, day - 31 AS pos, count(*) OVER (PARTITION BY series_id) AS n FROM r WHERE day >= 31),
f AS (
  SELECT *, CAST(floor((pos - 1000) / 90) AS BIGINT) AS fold FROM t
  WHERE pos >= 1000 AND (pos - 1000) % 90 < 30
    AND 1000 + 90 * CAST(floor((pos - 1000) / 90) AS BIGINT) + 30 <= n
)
SELECT series_id, 1000 + 90 * fold AS fold_end, min(ds) AS cutoff_date, avg(abs(y - lag_1)) AS mae
FROM f GROUP BY series_id, fold"""

SEASONAL_DECOMPOSITION_SQL = "WITH " + DAILY_MEANS_CTE + r""",
b AS (
  SELECT series_id, ds, y,
    CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
         THEN avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend,
    CAST((row_number() OVER w - 1) % 7 AS INTEGER) AS pos
  FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ds)
),
pm AS (SELECT series_id, pos, avg(y - trend) AS pm FROM b WHERE trend IS NOT NULL GROUP BY 1, 2),
s AS (SELECT series_id, pos, pm - avg(pm) OVER (PARTITION BY series_id) AS seasonal FROM pm)
SELECT b.series_id, b.ds, b.y, b.trend, s.seasonal,
  CASE WHEN b.trend IS NOT NULL THEN b.y - b.trend - s.seasonal END AS residual
FROM b LEFT JOIN s ON b.series_id = s.series_id AND b.pos = s.pos"""

# Fixed predictor f = 0.5 lag_1 + 0.3 lag_7 + 0.2 roll_7 (missing features count as 0), applied
# recursively for 30 days in both alignments.
RECURSIVE_FORECAST_FIXED_MODEL_SQL = "WITH RECURSIVE " + DAILY_MEANS_CTE + r""",
tail8 AS (
  SELECT series_id, max(ds) AS last_ds, list(y ORDER BY ds) AS h FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) AS rn FROM filled
  ) WHERE rn <= 8 GROUP BY series_id
),
rec(series_id, last_ds, step, hn, hl) AS (
  SELECT series_id, last_ds, 0, h, h FROM tail8
  UNION ALL
  SELECT series_id, last_ds, step + 1,
    list_append(hn, 0.5 * coalesce(hn[len(hn)], 0) + 0.3 * coalesce(CASE WHEN len(hn) >= 7 THEN hn[len(hn) - 6] END, 0)
                  + 0.2 * coalesce(CASE WHEN len(hn) >= 7 THEN list_avg(hn[len(hn) - 6:len(hn)]) END, 0)),
    list_append(hl, 0.5 * coalesce(CASE WHEN len(hl) >= 2 THEN hl[len(hl) - 1] END, 0)
                  + 0.3 * coalesce(CASE WHEN len(hl) >= 8 THEN hl[len(hl) - 7] END, 0)
                  + 0.2 * coalesce(CASE WHEN len(hl) >= 8 THEN list_avg(hl[len(hl) - 7:len(hl) - 1]) END, 0))
  FROM rec WHERE step < 30
)
SELECT series_id, CAST(last_ds + step AS DATE) AS ds, CAST(step AS INTEGER) AS step,
  hn[len(hn)] AS next_step, hl[len(hl)] AS last_row
FROM rec WHERE step >= 1"""

HOLDOUT_FIXED_MODEL_SQL = "WITH RECURSIVE " + DAILY_MEANS_CTE + r""",
sizes AS (SELECT series_id, count(*) AS n, min(ds) AS first_ds FROM filled GROUP BY 1),
kk AS (SELECT *, least(30, greatest(1, CAST(floor(n / 10) AS BIGINT))) AS k FROM sizes),
elig AS (SELECT * FROM kk WHERE n - k - 7 >= 8),
train AS (
  SELECT f.* FROM filled f JOIN elig e USING (series_id)
  WHERE f.ds <= CAST(e.first_ds + CAST(e.n - e.k - 1 AS INTEGER) AS DATE)
),
tail8 AS (
  SELECT series_id, max(ds) AS last_ds, list(y ORDER BY ds) AS h FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) AS rn FROM train
  ) WHERE rn <= 8 GROUP BY series_id
),
rec(series_id, last_ds, step, hn) AS (
  SELECT series_id, last_ds, 0, h FROM tail8
  UNION ALL
  SELECT r.series_id, r.last_ds, r.step + 1,
    list_append(r.hn, 0.5 * coalesce(r.hn[len(r.hn)], 0) + 0.3 * coalesce(CASE WHEN len(r.hn) >= 7 THEN r.hn[len(r.hn) - 6] END, 0)
                    + 0.2 * coalesce(CASE WHEN len(r.hn) >= 7 THEN list_avg(r.hn[len(r.hn) - 6:len(r.hn)]) END, 0))
  FROM rec r JOIN elig e ON e.series_id = r.series_id WHERE r.step < e.k
),
fc AS (SELECT series_id, CAST(last_ds + step AS DATE) AS ds, hn[len(hn)] AS p FROM rec WHERE step >= 1)
SELECT e.series_id, e.k, avg(abs(f.y - fc.p)) AS mae, sqrt(avg((f.y - fc.p) * (f.y - fc.p))) AS rmse
FROM fc JOIN filled f ON f.series_id = fc.series_id AND f.ds = fc.ds JOIN elig e ON e.series_id = fc.series_id
GROUP BY e.series_id, e.k"""

SCALED_WINDOWS_SQL = "WITH " + DAILY_MEANS_CTE + r""",
num AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS pos, count(*) OVER (PARTITION BY series_id) AS n
  FROM filled
),
rng AS (
  SELECT *,
    min(CASE WHEN pos <= floor(0.8 * n) THEN y END) OVER (PARTITION BY series_id) AS lo,
    max(CASE WHEN pos <= floor(0.8 * n) THEN y END) OVER (PARTITION BY series_id) AS hi
  FROM num
),
sc AS (SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (y - lo) / (hi - lo) END AS x FROM rng),
win AS (
  SELECT *, list(x) OVER (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS w FROM sc
)
SELECT series_id, ds, w AS "window", x AS target, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS part
FROM win WHERE pos > 30"""

DAILY_MEANS_STREAM_SQL = DAILY_MEANS_SQL + "\nWHERE n > 0"

SERIES_SUMMARY_FIXED_MODEL_SQL = RECURSIVE_FORECAST_FIXED_MODEL_SQL.replace(
    "SELECT series_id, CAST(last_ds + step AS DATE) AS ds, CAST(step AS INTEGER) AS step,\n"
    "  hn[len(hn)] AS next_step, hl[len(hl)] AS last_row\nFROM rec WHERE step >= 1",
    r"""SELECT *, CASE WHEN forecast_mean > 1.02 * recent_mean THEN 'increase'
                WHEN forecast_mean < 0.98 * recent_mean THEN 'decrease' ELSE 'similar' END AS trend
FROM (
  SELECT s.series_id, s.n_points, r.recent_mean, f.forecast_mean FROM
    (SELECT series_id, count(*) AS n_points FROM filled GROUP BY 1) s
    JOIN (SELECT series_id, avg(y) AS recent_mean FROM (
            SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) AS rn FROM filled) WHERE rn <= 30 GROUP BY 1) r
      USING (series_id)
    JOIN (SELECT series_id, avg(hn[len(hn)]) AS forecast_mean FROM rec WHERE step >= 1 GROUP BY 1) f USING (series_id)
)""",
)
SERIES_SUMMARY_FIXED_MODEL_SQL = (
    "SELECT series_id, n_points, recent_mean, forecast_mean, trend,\n"
    "  printf('Based on %d daily points, the series', n_points) || ' ' ||\n"
    "  CASE trend WHEN 'increase' THEN 'is expected to rise' WHEN 'decrease' THEN 'is expected to fall'\n"
    "             ELSE 'is expected to stay about level' END || ' ' ||\n"
    "  printf('(recent mean %.3f, forecast mean %.3f).', recent_mean, forecast_mean) AS explanation\n"
    "FROM (" + SERIES_SUMMARY_FIXED_MODEL_SQL + ")"
)
