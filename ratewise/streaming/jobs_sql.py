"""Final results of the streaming jobs stated in SQL (DuckDB dialect), for tests.

After the whole table has arrived, each streaming result equals the batch
aggregate below.
"""

from ratewise.plans.tables_sql import REVIEW_WORD_COUNT

STREAMING_BUSINESS_REVIEW_STATS = """SELECT business_id, CAST(count(*) AS BIGINT) AS reviews,
       avg(stars) AS mean_stars
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY business_id"""

STREAMING_DAILY_REVIEW_COUNTS = """SELECT CAST("date" AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews,
       avg(stars) AS mean_stars
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY 1"""

STREAMING_BUSINESS_TIP_COUNTS = """SELECT business_id, CAST(count(*) AS BIGINT) AS tips, max("date") AS last_tip
FROM tips GROUP BY business_id"""

STREAMING_REVIEW_WORD_COUNT = REVIEW_WORD_COUNT
