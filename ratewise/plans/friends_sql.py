"""The SQL statement of ``friend_rating_features``, over views named after the tables."""

from ratewise.plans.features_sql import PAIR_LINES

FRIEND_RATING_FEATURES = f"""WITH {PAIR_LINES},
listed AS (SELECT DISTINCT user_id, unnest(string_split(friends, ', ')) AS friend FROM reviewers),
f AS (SELECT * FROM listed WHERE friend NOT IN ('', 'None') AND friend <> user_id),
counts AS (SELECT user_id, count(*) AS friends FROM f GROUP BY 1),
r AS (SELECT user_id AS friend, business_id, avg(stars) AS r FROM pl WHERE split = 'train' GROUP BY 1, 2),
found AS (SELECT f.user_id, r.business_id, count(*) AS n, avg(r) AS mean FROM f JOIN r USING (friend) GROUP BY 1, 2)
SELECT pl.user_id, pl.business_id, pl.split, coalesce(friends, 0) AS friends,
       coalesce(n, 0) AS friend_ratings, mean AS friend_mean_stars
FROM pl LEFT JOIN counts USING (user_id) LEFT JOIN found USING (user_id, business_id)"""
