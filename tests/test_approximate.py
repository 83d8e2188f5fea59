"""Approximate queries against exact brute-force answers, within their bounds."""

from __future__ import annotations

from support import sf_dir
from ratewise.plans import approximate as ap


def test_distinct_reviewers_within_bound(spark, duck):
    got = {r.business_id: r.reviewers
           for r in ap.approx_distinct_reviewers_per_business(spark, sf_dir()).collect()}
    exact = dict(duck.execute("SELECT business_id, count(DISTINCT user_id) FROM reviews "
                              "GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())


def test_quantiles_within_rank_bound(spark, duck):
    from ratewise.plans import dimensions as dims
    rows = ap.approx_feature_quantiles(spark, sf_dir()).collect()
    assert len(rows) == 11 * len(ap.QUANTILES)
    domain = {r["business_id"]: r for r in dims.business_dimension(spark, sf_dir()).collect()}
    stars = sorted(r["stars"] for r in domain.values())
    n = len(stars)
    for r in rows:
        if r.feature != "stars":
            continue
        below = sum(1 for s in stars if s < r.value)
        at_or_below = sum(1 for s in stars if s <= r.value)
        assert below <= r.q * n + 0.01 * n
        assert at_or_below >= r.q * n - 0.01 * n


def test_frequent_words_within_bound(spark, duck):
    got = {r.word: r.n for r in ap.approx_frequent_review_words(spark, sf_dir()).collect()}
    exact = dict(duck.execute(
        "SELECT w, count(*) FROM (SELECT unnest(regexp_split_to_array(text, '[\n ]')) AS w "
        "FROM reviews WHERE text IS NOT NULL) GROUP BY 1").fetchall())
    total = sum(exact.values())
    assert all(w in got for w, c in exact.items() if c > 0.001 * total)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0005 * total for w in got)


def test_frequent_items_with_more_distinct_items_than_tracked(spark):
    from pyspark.sql import functions as F
    from ratewise.operators.sketches import frequent_items
    # Item i appears about 3000 / (i + 1) times; 20,000 others appear once.
    times = F.sequence(F.lit(1), F.greatest(F.lit(1), (F.lit(3000) / (F.col("id") + 1)).cast("int")))
    items = spark.range(0, 20_000).select(F.explode(times), F.col("id").cast("string").alias("item"))
    items = items.repartition(4)
    total = items.count()
    exact = {r.item: r["count"] for r in items.groupBy("item").count().collect()}
    got = {r.word: r.n for r in frequent_items(items, "item", 0.01, tracked=2_000).collect()}
    slack = 3.5 * total / 2_000
    assert all(w in got for w, n in exact.items() if n > 0.01 * total + slack)
    assert all(abs(exact[w] - n) <= slack for w, n in got.items())


def test_hll_operator_within_bound(spark, duck):
    from ratewise.operators.sketches import approx_distinct_per_key
    from ratewise.sources.tables import read_table
    reviews = read_table(spark, sf_dir(), "reviews")
    got = {r.business_id: r.reviewers
           for r in approx_distinct_per_key(reviews, "business_id", "user_id", 0.01, "reviewers").collect()}
    exact = dict(duck.execute("SELECT business_id, count(DISTINCT user_id) FROM reviews "
                              "GROUP BY 1").fetchall())
    assert all(abs(got[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
