"""Reference SQL (DuckDB dialect) stating what the ratings and recommender jobs return.

The recommender statements compare every pair directly (a brute-force check on small data);
the Spark jobs compute the same result in bounded blocks.
"""

NORMALIZE_RATINGS_SQL = r"""
SELECT user_id, item_id,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?\d+(?:\.\d+)?')
                THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS rating,
  rated_at
FROM ratings"""

NORMALIZE_ITEM_TEXTS_SQL = "SELECT item_id, coalesce(text, '') AS text FROM item_texts"

RATINGS_COUNTS_SQL = r"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs
FROM ratings"""

RATINGS_SPARSITY_SQL = r"""
WITH pairs AS (SELECT DISTINCT user_id, item_id FROM ratings),
u AS (SELECT user_id, CAST(floor(10 * (row_number() OVER (ORDER BY user_id) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS ub
      FROM (SELECT DISTINCT user_id FROM pairs)),
i AS (SELECT item_id, CAST(floor(10 * (row_number() OVER (ORDER BY item_id) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS ib
      FROM (SELECT DISTINCT item_id FROM pairs)),
ubs AS (SELECT ub, count(*) AS users FROM u GROUP BY 1),
ibs AS (SELECT ib, count(*) AS items FROM i GROUP BY 1),
pb AS (SELECT ub, ib, count(*) AS pairs FROM pairs JOIN u USING (user_id) JOIN i USING (item_id) GROUP BY 1, 2),
blocks AS (
  SELECT ubs.ub AS user_block, ibs.ib AS item_block, users, items, coalesce(pb.pairs, 0) AS pairs
  FROM ubs CROSS JOIN ibs LEFT JOIN pb ON pb.ub = ubs.ub AND pb.ib = ibs.ib
),
whole AS (
  SELECT CAST(NULL AS INTEGER) AS user_block, CAST(NULL AS INTEGER) AS item_block,
         count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS pairs FROM pairs
)
SELECT user_block, item_block, users, items, pairs, 1 - pairs / (users * items) AS sparsity
FROM (SELECT * FROM whole UNION ALL SELECT * FROM blocks)"""

SIMILAR_ITEMS_SQL = r"""
WITH items AS (SELECT item_id, coalesce(text, '') AS text FROM item_texts),
tok AS (SELECT item_id, lower(unnest(regexp_extract_all(text, '[\pL\pN_]{2,}'))) AS term FROM items),
tf AS (SELECT item_id, term, count(*) AS tf FROM tok GROUP BY 1, 2),
vocab AS (SELECT term FROM tf GROUP BY term ORDER BY sum(tf) DESC, term ASC LIMIT 5000),
kept AS (SELECT tf.* FROM tf JOIN vocab USING (term)),
dfs AS (SELECT term, count(*) AS df FROM kept GROUP BY 1),
n AS (SELECT count(*) AS n FROM items),
w AS (SELECT k.item_id, k.term, k.tf * (ln((1 + n.n) / (1 + d.df)) + 1) AS w FROM kept k JOIN dfs d USING (term), n),
norms AS (SELECT item_id, sqrt(sum(w * w)) AS nrm FROM w GROUP BY 1),
dots AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.w * b.w) AS dot
  FROM w a JOIN w b ON a.term = b.term AND a.item_id <> b.item_id GROUP BY 1, 2
),
scored AS (
  SELECT d.i, d.j, d.dot / (na.nrm * nb.nrm) AS score
  FROM dots d JOIN norms na ON na.item_id = d.i JOIN norms nb ON nb.item_id = d.j
),
ranked AS (
  SELECT i, j, score, row_number() OVER (PARTITION BY i ORDER BY round(score, 9) DESC, j ASC) AS rk
  FROM scored WHERE round(score, 9) > 0
)
SELECT i AS item_id, CAST(rk AS INTEGER) AS rank, j AS similar_item_id, score FROM ranked WHERE rk <= 5"""

USER_KNN_RECOMMENDATIONS_SQL = NORMALIZE_RATINGS_SQL.join(["WITH norm AS (", r"""),
avg_r AS (SELECT user_id, item_id, avg(rating) AS r FROM norm GROUP BY 1, 2),
users AS (SELECT count(DISTINCT user_id) AS n_users FROM avg_r),
norms AS (SELECT user_id, sqrt(sum(r * r)) AS nrm FROM avg_r GROUP BY 1),
dots AS (
  SELECT a.user_id AS u, b.user_id AS v, sum(a.r * b.r) AS dot
  FROM avg_r a JOIN avg_r b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY 1, 2
),
sims AS (
  SELECT d.u, d.v, d.dot / (na.nrm * nb.nrm) AS sim
  FROM dots d JOIN norms na ON na.user_id = d.u JOIN norms nb ON nb.user_id = d.v
  WHERE na.nrm > 0 AND nb.nrm > 0
),
nbrs AS (
  SELECT u, v, sim FROM (
    SELECT *, row_number() OVER (PARTITION BY u ORDER BY round(sim, 9) DESC, v ASC) AS rk FROM sims WHERE round(sim, 9) > 0
  ), users WHERE rk <= least(10, users.n_users - 1)
),
cand AS (
  SELECT n.u AS user_id, a.item_id, sum(n.sim * a.r) / sum(n.sim) AS score
  FROM nbrs n JOIN avg_r a ON a.user_id = n.v GROUP BY 1, 2
),
unseen AS (SELECT c.* FROM cand c ANTI JOIN avg_r s ON s.user_id = c.user_id AND s.item_id = c.item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id ASC) AS rk FROM unseen)
SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, score FROM ranked, users WHERE rk <= 10 AND users.n_users >= 2"""])

TOP_RECOMMENDED_ITEMS_SQL = (
    "WITH knn AS (" + USER_KNN_RECOMMENDATIONS_SQL + "),\nsim AS (" + SIMILAR_ITEMS_SQL + r"""),
counts AS (
  SELECT 'user_knn' AS source, item_id, count(*) AS n FROM knn GROUP BY item_id
  UNION ALL
  SELECT 'similar' AS source, similar_item_id AS item_id, count(*) AS n FROM sim GROUP BY similar_item_id
)
SELECT source, CAST(rk AS INTEGER) AS rank, item_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, item_id ASC) AS rk FROM counts
) WHERE rk <= 20"""
)
