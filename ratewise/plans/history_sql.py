"""SQL statements of the jobs in ``history``, over views named after the tables."""

_REVIEWS = """
r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, date FROM reviews)"""


def _before(key: str) -> str:
    """Totals of the activity of one key before each instant at which it has a review."""
    return f"""
{key}_times AS (SELECT DISTINCT {key}_id, date FROM r),
{key}_reviews AS (
  SELECT t.{key}_id, t.date, count(e.stars) AS n, avg(e.stars) AS mean
  FROM {key}_times t LEFT JOIN r e ON e.{key}_id = t.{key}_id AND e.date < t.date GROUP BY ALL),
{key}_tips AS (
  SELECT t.{key}_id, t.date, count(e.date) AS n
  FROM {key}_times t LEFT JOIN tips e ON e.{key}_id = t.{key}_id AND e.date < t.date GROUP BY ALL)"""


PAST_ACTIVITY_FEATURES = f"""
WITH {_REVIEWS}, {_before("user")}, {_before("business")}
SELECT r.review_id, r.stars, ur.n AS user_reviews, ur.mean AS user_mean_stars,
       br.n AS business_reviews, br.mean AS business_mean_stars, ut.n AS user_tips, bt.n AS business_tips
FROM r JOIN user_reviews ur USING (user_id, date) JOIN user_tips ut USING (user_id, date)
JOIN business_reviews br USING (business_id, date) JOIN business_tips bt USING (business_id, date)
"""

CURRENT_RATINGS = f"""
WITH {_REVIEWS}
SELECT user_id, business_id, last.review_id AS review_id, last.stars AS stars, last.date AS date, reviews
FROM (SELECT user_id, business_id, count(*) AS reviews,
             max(struct_pack(date := date, review_id := review_id, stars := stars)) AS last
      FROM r GROUP BY user_id, business_id)
"""
