"""Item-based collaborative filtering stated in SQL (DuckDB dialect), for tests."""

from ratewise.plans.features_sql import PAIR_LINES

_SIMS = f"""WITH {PAIR_LINES},
r AS (SELECT user_id, business_id AS item, avg(stars) AS r FROM pl WHERE split = 'train'
      GROUP BY 1, 2),
s AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n, sum(a.r) AS sx, sum(b.r) AS sy,
         sum(a.r * b.r) AS sxy, sum(a.r * a.r) AS sxx, sum(b.r * b.r) AS syy
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item < b.item
  GROUP BY 1, 2),
sim AS (
  SELECT item_a, item_b, n,
         (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS sim
  FROM s WHERE n >= 2 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0)"""

ITEM_SIMILARITY = f"""{_SIMS}
SELECT item_a AS business_a, item_b AS business_b, sim, CAST(n AS BIGINT) AS n FROM sim"""

_RANKED = f"""{_SIMS},
bi AS (SELECT item_a AS item, item_b AS nb, sim FROM sim
         UNION ALL SELECT item_b, item_a, sim FROM sim),
ranked AS (SELECT item, nb, sim, row_number() OVER (
             PARTITION BY item ORDER BY round(sim, 9) DESC, nb COLLATE "C" ASC) AS rk
           FROM bi WHERE sim > 0)"""

ITEM_TOP_NEIGHBOURS = f"""{_RANKED}
SELECT item AS business_id, nb AS neighbour_id, sim, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 20"""

_PREDICTIONS = f"""{_SIMS},
t AS (SELECT DISTINCT user_id, business_id AS item FROM pl WHERE split = 'val'),
c AS (
  SELECT t.user_id, t.item, r.item AS nb, r.r, sim.sim
  FROM t JOIN r ON r.user_id = t.user_id AND r.item <> t.item
  JOIN sim ON sim.item_a = least(t.item, r.item) AND sim.item_b = greatest(t.item, r.item)
  WHERE sim.sim > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, item
                                   ORDER BY round(sim, 9) DESC, nb COLLATE "C" ASC) AS rk FROM c),
w AS (SELECT user_id, item, sum(sim * r) / sum(sim) AS cf FROM k WHERE rk <= 20 GROUP BY 1, 2),
im AS (SELECT item, avg(r) AS m FROM r GROUP BY 1),
um AS (SELECT user_id, avg(r) AS m FROM r GROUP BY 1),
p AS (
  SELECT t.user_id, t.item,
         coalesce(w.cf, im.m, um.m, (SELECT avg(r) FROM r)) AS prediction
  FROM t LEFT JOIN w USING (user_id, item) LEFT JOIN im USING (item) LEFT JOIN um USING (user_id)),
scored AS (
  SELECT pl.user_id, pl.business_id, pl.stars, p.prediction
  FROM pl JOIN p ON p.user_id = pl.user_id AND p.item = pl.business_id
  WHERE pl.split = 'val')"""

PREDICT_RATINGS_ITEM_CF = f"""{_PREDICTIONS}
SELECT user_id, business_id, prediction FROM scored"""

ITEM_CF_RMSE = f"""{_PREDICTIONS}
SELECT CAST(count(*) AS BIGINT) AS n,
       sqrt(avg((stars - prediction) * (stars - prediction))) AS rmse FROM scored"""

_RECOMMENDED = f"""{_RANKED},
reached AS (
  SELECT r.user_id, k.nb AS item, sum(k.sim) AS support, sum(k.sim * r.r) / sum(k.sim) AS prediction
  FROM r JOIN ranked k ON k.item = r.item AND k.rk <= 20 GROUP BY 1, 2),
best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, round(support, 9) DESC,
                               item COLLATE "C") AS place
  FROM reached ANTI JOIN r USING (user_id, item))"""

RECOMMEND_BUSINESSES = f"""{_RECOMMENDED}
SELECT user_id, CAST(place AS INTEGER) AS rank, item AS business_id, prediction, support
FROM best WHERE place <= 10"""

EVALUATE_RECOMMENDATIONS = f"""{_RECOMMENDED},
liked AS (
  SELECT user_id, business_id AS item FROM pl WHERE split = 'val' GROUP BY 1, 2 HAVING avg(stars) >= 4),
new AS (SELECT * FROM liked ANTI JOIN r USING (user_id, item)),
judged AS (SELECT DISTINCT user_id FROM new),
raters AS (SELECT item, count(*) AS raters FROM r GROUP BY 1),
popular AS (
  SELECT user_id, item, row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, item COLLATE "C") AS place
  FROM (judged CROSS JOIN raters) ANTI JOIN r USING (user_id, item)),
lists AS (
  SELECT 'item_cf' AS model, user_id, item, place FROM best SEMI JOIN judged USING (user_id)
  UNION ALL SELECT 'most_popular', user_id, item, place FROM popular),
found AS (SELECT model, place, count(*) AS entries, count(new.item) AS hits
          FROM lists LEFT JOIN new USING (user_id, item) GROUP BY 1, 2),
every AS (SELECT model, k FROM (VALUES ('item_cf'), ('most_popular')) m(model), range(1, 11) t(k)),
total AS (SELECT e.model, e.k, coalesce(sum(entries), 0) AS recommended, coalesce(sum(hits), 0) AS hits
          FROM every e LEFT JOIN found f ON f.model = e.model AND f.place <= e.k GROUP BY 1, 2),
counts AS (SELECT count(DISTINCT user_id) AS users, count(*) AS liked FROM new)
SELECT model, CAST(k AS INTEGER) AS k, users, liked,
       CAST(recommended AS BIGINT) AS recommended, CAST(hits AS BIGINT) AS hits,
       CASE WHEN recommended > 0 THEN hits / recommended END AS precision,
       CASE WHEN liked > 0 THEN hits / liked END AS recall
FROM total CROSS JOIN counts"""
