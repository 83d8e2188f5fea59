"""The feature plans stated in plain SQL (DuckDB dialect), used to test them.

Each constant reads the input tables as views named after them and returns
what the plan of the same name returns.  Shared fragments keep the
definitions of the dimensions and of min-max scaling in one place.
"""


def _scaled(x: str) -> str:
    """(x - min) / (max - min) over the whole relation, 0.0 for a constant."""
    lo, hi = f"min({x}) OVER ()", f"max({x}) OVER ()"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 "
            f"ELSE ({x} - {lo}) / ({hi} - {lo}) END")


PAIR_LINES = """pl AS (
  SELECT user_id, business_id, CAST(stars AS DOUBLE) AS stars, split
  FROM rating_pairs WHERE user_id IS DISTINCT FROM 'user_id')"""

BUSINESS_DIM = """biz AS (
  SELECT DISTINCT ON (business_id) business_id, stars, review_count,
         coalesce(cardinality(hours), 0) AS hours_count
  FROM businesses),
ph AS (SELECT business_id, count(*) AS n FROM photos GROUP BY 1),
tp AS (SELECT business_id, count(*) AS n FROM tips GROUP BY 1),
ck AS (SELECT DISTINCT ON (business_id) business_id, coalesce(cardinality("time"), 0) AS n
       FROM checkins),
bdim AS (
  SELECT b.business_id, b.stars, b.review_count, coalesce(ph.n, 0) AS photo_count,
         coalesce(tp.n, 0) AS tip_count, coalesce(ck.n, 0) AS checkin_slots, b.hours_count
  FROM biz b LEFT JOIN ph USING (business_id) LEFT JOIN tp USING (business_id)
             LEFT JOIN ck USING (business_id))"""

USER_DIM = """rv AS (
  SELECT DISTINCT ON (user_id) user_id, average_stars, useful + funny + cool AS vote_total,
         review_count, CAST(substr(yelping_since, 1, 4) AS INTEGER) AS join_year
  FROM reviewers),
ru AS (SELECT DISTINCT user_id FROM reviews),
ut AS (
  SELECT ru.user_id, coalesce(t.n, 0) AS tip_count
  FROM ru LEFT JOIN (SELECT user_id, count(*) AS n FROM tips GROUP BY 1) t USING (user_id))"""

BUSINESS_SCALED = f"""bs AS (
  SELECT business_id, {_scaled('stars')} AS f2, {_scaled('review_count')} AS f3,
         {_scaled('photo_count')} AS f4, {_scaled('tip_count')} AS f8,
         {_scaled('checkin_slots')} AS f10, {_scaled('hours_count')} AS f11
  FROM bdim)"""

USER_SCALED = f"""us AS (
  SELECT user_id, {_scaled('average_stars')} AS f1, {_scaled('vote_total')} AS f5,
         {_scaled('review_count')} AS f6, {_scaled('join_year')} AS f7
  FROM rv),
ts AS (SELECT user_id, {_scaled('tip_count')} AS f9 FROM ut)"""


def _one_feature(key: str, ctes: str, source: str, raw: str, cast: str = "") -> str:
    raw_sel = f"CAST({raw} AS {cast})" if cast else raw
    return f"""WITH {ctes}
SELECT {key}, {raw_sel} AS raw, {_scaled(raw)} AS scaled FROM {source}"""


USER_AVG_STARS_FEATURE = _one_feature("user_id", USER_DIM, "rv", "average_stars")
USER_VOTE_TOTAL_FEATURE = _one_feature("user_id", USER_DIM, "rv", "vote_total", "BIGINT")
USER_REVIEW_COUNT_FEATURE = _one_feature("user_id", USER_DIM, "rv", "review_count", "BIGINT")
USER_JOIN_YEAR_FEATURE = _one_feature("user_id", USER_DIM, "rv", "join_year", "INTEGER")
USER_TIP_COUNT_FEATURE = _one_feature("user_id", USER_DIM, "ut", "tip_count", "BIGINT")
BUSINESS_STARS_FEATURE = _one_feature("business_id", BUSINESS_DIM, "bdim", "stars")
BUSINESS_REVIEW_COUNT_FEATURE = _one_feature("business_id", BUSINESS_DIM, "bdim",
                                             "review_count", "BIGINT")
BUSINESS_HOURS_COUNT_FEATURE = _one_feature("business_id", BUSINESS_DIM, "bdim",
                                            "hours_count", "BIGINT")
BUSINESS_PHOTO_COUNT_FEATURE = _one_feature("business_id", BUSINESS_DIM, "bdim",
                                            "photo_count", "BIGINT")
BUSINESS_TIP_COUNT_FEATURE = _one_feature("business_id", BUSINESS_DIM, "bdim",
                                          "tip_count", "BIGINT")
BUSINESS_CHECKIN_SLOTS_FEATURE = _one_feature("business_id", BUSINESS_DIM, "bdim",
                                              "checkin_slots", "BIGINT")

BUSINESS_ID_INDEX = """SELECT business_id,
       CAST(row_number() OVER (ORDER BY business_id COLLATE "C") - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT business_id FROM businesses)"""

_POSITIONS = f"""pos AS (
  SELECT business_id, CASE WHEN max(idx) OVER () = 0 THEN 0.0
                           ELSE idx / CAST(max(idx) OVER () AS DOUBLE) END AS raw
  FROM ({BUSINESS_ID_INDEX}))"""

BUSINESS_ID_POSITION_FEATURE = f"""WITH {_POSITIONS}
SELECT business_id, raw, {_scaled('raw')} AS scaled FROM pos"""

BUSINESS_FEATURE_DIMENSION = f"""WITH {BUSINESS_DIM}
SELECT business_id, stars, CAST(review_count AS BIGINT) AS review_count,
       CAST(photo_count AS BIGINT) AS photo_count, CAST(tip_count AS BIGINT) AS tip_count,
       CAST(checkin_slots AS BIGINT) AS checkin_slots, CAST(hours_count AS BIGINT) AS hours_count
FROM bdim"""

USER_FEATURE_DIMENSION = f"""WITH {USER_DIM}
SELECT rv.user_id, rv.average_stars, CAST(rv.vote_total AS BIGINT) AS vote_total,
       CAST(rv.review_count AS BIGINT) AS review_count, rv.join_year,
       CAST(ut.tip_count AS BIGINT) AS tip_count
FROM rv LEFT JOIN ut USING (user_id)"""


def _ranges(source: str, features: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{label}' AS feature, CAST(min({c}) AS DOUBLE) AS min, "
             f"CAST(max({c}) AS DOUBLE) AS max, "
             f"CAST(max({c}) AS DOUBLE) - CAST(min({c}) AS DOUBLE) AS spread FROM {source}"
             for label, c in features]
    return "\nUNION ALL\n".join(parts)


BUSINESS_FEATURE_RANGES = f"""WITH {BUSINESS_DIM}
{_ranges('bdim', [(f, f) for f in ['stars', 'review_count', 'photo_count', 'tip_count',
                                    'checkin_slots', 'hours_count']])}"""

USER_FEATURE_RANGES = f"""WITH {USER_DIM}
{_ranges('rv', [(f, f) for f in ['average_stars', 'vote_total', 'review_count', 'join_year']])}
UNION ALL
{_ranges('ut', [('tip_count', 'tip_count')])}"""

_PAIR_JOIN = f"""WITH {PAIR_LINES}, {BUSINESS_DIM}, {USER_DIM}, {BUSINESS_SCALED}, {USER_SCALED}"""

PAIR_FEATURE_ROWS = f"""{_PAIR_JOIN}
SELECT pl.user_id, pl.business_id, pl.split, us.f1, bs.f2, bs.f3, bs.f4, us.f5, us.f6, us.f7,
       bs.f8, ts.f9, bs.f10
FROM pl JOIN us USING (user_id) JOIN ts USING (user_id) JOIN bs USING (business_id)"""

BUSINESS_PAIR_FEATURE_ROWS = f"""WITH {PAIR_LINES}, {BUSINESS_DIM}, {BUSINESS_SCALED}
SELECT pl.user_id, pl.business_id, pl.split, bs.f2, bs.f3
FROM pl JOIN bs USING (business_id)"""

PAIR_FEATURE_ROWS_COLD_START = f"""{_PAIR_JOIN},
m AS (SELECT (SELECT avg(f1) FROM us) AS f1, (SELECT avg(f2) FROM bs) AS f2,
             (SELECT avg(f3) FROM bs) AS f3, (SELECT avg(f4) FROM bs) AS f4,
             (SELECT avg(f5) FROM us) AS f5, (SELECT avg(f6) FROM us) AS f6,
             (SELECT avg(f7) FROM us) AS f7, (SELECT avg(f8) FROM bs) AS f8,
             (SELECT avg(f9) FROM ts) AS f9, (SELECT avg(f10) FROM bs) AS f10)
SELECT pl.user_id, pl.business_id, pl.split,
       coalesce(us.f1, m.f1) AS f1, coalesce(bs.f2, m.f2) AS f2, coalesce(bs.f3, m.f3) AS f3,
       coalesce(bs.f4, m.f4) AS f4, coalesce(us.f5, m.f5) AS f5, coalesce(us.f6, m.f6) AS f6,
       coalesce(us.f7, m.f7) AS f7, coalesce(bs.f8, m.f8) AS f8,
       coalesce(CASE WHEN us.user_id IS NOT NULL THEN ts.f9 END, m.f9) AS f9,
       coalesce(bs.f10, m.f10) AS f10,
       (us.user_id IS NULL OR ts.user_id IS NULL OR bs.business_id IS NULL) AS cold
FROM pl CROSS JOIN m LEFT JOIN us USING (user_id) LEFT JOIN ts USING (user_id)
     LEFT JOIN bs USING (business_id)"""

EXTENDED_PAIR_FEATURE_ROWS = f"""{_PAIR_JOIN}, {_POSITIONS},
ps AS (SELECT business_id, {_scaled('raw')} AS f12 FROM pos),
rd AS (SELECT DISTINCT ON (review_id) review_id, user_id, stars FROM reviews),
va AS (
  SELECT rd.user_id, sum((rd.stars - rv.average_stars) * (rd.stars - rv.average_stars))
         / nullif(count(*) - 1, 0) AS variance
  FROM rd JOIN rv USING (user_id) GROUP BY rd.user_id),
vs AS (SELECT user_id, {_scaled('variance')} AS f13 FROM va)
SELECT pl.user_id, pl.business_id, pl.split, us.f1, bs.f2, bs.f3, bs.f4, us.f5, us.f6, us.f7,
       bs.f8, ts.f9, bs.f10, bs.f11, ps.f12, vs.f13
FROM pl JOIN us USING (user_id) JOIN ts USING (user_id) JOIN bs USING (business_id)
     JOIN ps USING (business_id) LEFT JOIN vs USING (user_id)"""

BUSINESS_SCALED_FEATURES = f"""WITH {BUSINESS_DIM}, {BUSINESS_SCALED}
SELECT business_id, f2, f3, f4, f8, f10 FROM bs"""

USER_SCALED_FEATURES = f"""WITH {USER_DIM}, {USER_SCALED}
SELECT us.user_id, us.f1, us.f5, us.f6, us.f7, ts.f9 FROM us LEFT JOIN ts USING (user_id)"""
