"""Ingest, summary, quality and baseline plans stated in SQL (DuckDB dialect).

Used by the tests to check the Spark plans of the same names.
"""

from ratewise.plans.features_sql import PAIR_LINES

LOAD_BUSINESSES = "SELECT DISTINCT ON (business_id) * FROM businesses"
LOAD_REVIEWERS = "SELECT DISTINCT ON (user_id) * FROM reviewers"
LOAD_REVIEWS = "SELECT DISTINCT ON (review_id) * FROM reviews"
LOAD_TIPS = "SELECT * FROM tips"
LOAD_PHOTOS = "SELECT * FROM photos"
LOAD_CHECKINS = "SELECT DISTINCT ON (business_id) * FROM checkins"

READ_RATING_PAIRS = f"""WITH {PAIR_LINES}
SELECT user_id, business_id, stars, split FROM pl"""

USER_RATING_VARIANCE = """WITH rd AS (SELECT DISTINCT ON (review_id) review_id, user_id, stars FROM reviews),
rv AS (SELECT DISTINCT ON (user_id) user_id, average_stars FROM reviewers)
SELECT rd.user_id, CAST(count(*) AS BIGINT) AS n,
       sum((rd.stars - rv.average_stars) * (rd.stars - rv.average_stars))
       / nullif(count(*) - 1, 0) AS variance
FROM rd JOIN rv USING (user_id) GROUP BY rd.user_id"""

BUSINESS_REVIEW_SUMMARY = """WITH rd AS (SELECT DISTINCT ON (review_id) * FROM reviews),
biz AS (SELECT DISTINCT ON (business_id) business_id, stars, review_count FROM businesses)
SELECT s.business_id, s.reviews, s.mean_stars, s.first_date, s.last_date,
       biz.stars AS declared_stars, CAST(biz.review_count AS BIGINT) AS declared_review_count
FROM (SELECT business_id, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS mean_stars,
             min("date") AS first_date, max("date") AS last_date
      FROM rd GROUP BY 1) s LEFT JOIN biz USING (business_id)"""

CHECKIN_SLOT_TOTALS = """WITH ck AS (SELECT DISTINCT ON (business_id) business_id, "time" FROM checkins),
e AS (SELECT unnest(map_keys("time")) AS slot, unnest(map_values("time")) AS n FROM ck)
SELECT slot, CAST(count(*) AS BIGINT) AS businesses, CAST(sum(n) AS BIGINT) AS checkins
FROM e GROUP BY slot"""


def _word_count(table: str) -> str:
    return f"""SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[\n ]')) AS word FROM {table}
      WHERE text IS NOT NULL)
GROUP BY word"""


REVIEW_WORD_COUNT = _word_count("reviews")
TIP_WORD_COUNT = _word_count("tips")


def _repeated(table: str) -> str:
    return f"""SELECT '{table}' AS source, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
            AS BIGINT) AS repeated_rows"""


REPEATED_ROW_REPORT = "\nUNION ALL\n".join(
    _repeated(t) for t in ["businesses", "reviewers", "reviews", "tips", "photos", "checkins",
                           "rating_pairs", "matrix_lines"])


def _orphans(table: str) -> str:
    return f"""SELECT '{table}' AS source, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT business_id) AS BIGINT) AS orphan_businesses
FROM {table} WHERE business_id NOT IN (SELECT business_id FROM businesses)"""


ACTIVITY_UNKNOWN_BUSINESS_COUNTS = "\nUNION ALL\n".join(
    _orphans(t) for t in ["reviews", "tips", "photos", "checkins"])

PAIR_LOOKUP_MISSES = f"""WITH {PAIR_LINES}
SELECT user_id, business_id, split, 'unknown_user' AS reason FROM pl
WHERE user_id NOT IN (SELECT user_id FROM reviewers)
UNION ALL
SELECT user_id, business_id, split, 'unknown_business' FROM pl
WHERE business_id NOT IN (SELECT business_id FROM businesses)
UNION ALL
SELECT user_id, business_id, split, 'no_review' FROM pl
WHERE user_id NOT IN (SELECT user_id FROM reviews)"""

VALIDATION_RMSE_TRAINING_MEAN = f"""WITH {PAIR_LINES},
m AS (SELECT avg(stars) AS train_mean FROM pl WHERE split = 'train')
SELECT m.train_mean, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg((pl.stars - m.train_mean) * (pl.stars - m.train_mean))) AS rmse
FROM pl CROSS JOIN m WHERE pl.split = 'val' GROUP BY m.train_mean"""

VALIDATION_RMSE_BUSINESS_STARS = f"""WITH {PAIR_LINES},
biz AS (SELECT DISTINCT ON (business_id) business_id, stars FROM businesses)
SELECT CAST(count(*) AS BIGINT) AS n,
       sqrt(avg((pl.stars - biz.stars) * (pl.stars - biz.stars))) AS rmse
FROM pl JOIN biz USING (business_id) WHERE pl.split = 'val'"""

FORMAT_PREDICTION_LINES = f"""WITH {PAIR_LINES},
biz AS (SELECT DISTINCT ON (business_id) business_id, stars FROM businesses)
SELECT 'user_id, business_id, prediction' AS value
UNION ALL
SELECT pl.user_id || ',' || pl.business_id || ',' || CAST(biz.stars AS VARCHAR)
FROM pl JOIN biz USING (business_id) WHERE pl.split = 'val'"""

APPROX_DISTINCT_REVIEWERS_PER_BUSINESS = """SELECT business_id, CAST(count(DISTINCT user_id) AS BIGINT) AS reviewers
FROM reviews GROUP BY business_id"""


USER_REVIEW_SUMMARY = """WITH rd AS (SELECT DISTINCT ON (review_id) * FROM reviews),
rv AS (SELECT DISTINCT ON (user_id) user_id, average_stars, review_count FROM reviewers)
SELECT s.user_id, s.reviews, s.mean_stars, s.first_date, s.last_date,
       rv.average_stars AS profile_average_stars,
       CAST(rv.review_count AS BIGINT) AS declared_review_count
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS mean_stars,
             min("date") AS first_date, max("date") AS last_date
      FROM rd GROUP BY 1) s LEFT JOIN rv USING (user_id)"""
