"""Features of past activity, forecasts that don't look ahead, and present ratings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.plans import history, history_sql
from ratewise.sources.tables import load
from support import assert_same_rows, odd_dir, sf_dir


@pytest.mark.parametrize("name", ["past_activity_features", "current_ratings"])
def test_equals_sql(spark, duck, duck_odd, name):
    for folder, con in ((sf_dir(), duck), (odd_dir(), duck_odd)):
        assert_same_rows(getattr(history, name)(spark, folder), con, getattr(history_sql, name.upper()))


def test_a_busy_business_is_shared_out_and_ties_do_not_count(spark):
    """Made-up reviews, two thirds of them of one business and many at the same instant."""
    random = np.random.default_rng(1)
    start = dt.datetime(2020, 1, 1)

    def when():
        return start + dt.timedelta(minutes=int(random.integers(0, 60)))

    reviews = [(f"r{i}", f"u{random.integers(0, 9)}", "hot" if i % 3 else f"b{i % 5}", float(random.integers(1, 6)),
                when()) for i in range(400)]
    tips = [(f"u{random.integers(0, 9)}", "hot", when()) for _ in range(90)]
    found = history.activity_before(
        spark.createDataFrame(reviews, "review_id string, user_id string, business_id string, stars double, "
                                       "date timestamp"),
        spark.createDataFrame(tips, "user_id string, business_id string, date timestamp"), rows_per_range=40)
    got = {r.review_id: tuple(r[c] for c in history.HISTORY_FEATURES) for r in found.collect()}
    for review, user, business, _, date in reviews:
        own = [r[3] for r in reviews if r[1] == user and r[4] < date]
        its = [r[3] for r in reviews if r[2] == business and r[4] < date]
        assert got[review] == (
            len(own), sum(own) / len(own) if own else None, len(its), sum(its) / len(its) if its else None,
            sum(t[0] == user and t[2] < date for t in tips), sum(t[1] == business and t[2] < date for t in tips))


def test_forecasts_do_not_look_ahead(spark, monkeypatch):
    before = {r.review_id: r for r in history.forecast_later_reviews(spark, sf_dir()).collect()}
    errors = [(r.stars - r.prediction) ** 2 for r in before.values()]
    assert before and all(np.isfinite(errors))
    reviews = load(spark, sf_dir(), "reviews", ["review_id", "date"])
    dates = {r.review_id: r.date for r in reviews.collect()}
    changed = sorted(before, key=dates.get)[len(before) // 2]

    def altered(spark, folder, name, columns):
        rows = load(spark, folder, name, columns)
        return rows if name != "reviews" else rows.withColumn("stars", F.when(
            F.col("review_id") == changed, 6 - F.col("stars")).otherwise(F.col("stars")))

    monkeypatch.setattr(history, "load", altered)
    after = {r.review_id: r.prediction for r in history.forecast_later_reviews(spark, sf_dir()).collect()}
    same = [r for r in before if dates[r] <= dates[changed]]
    assert same and all(after[r] == before[r].prediction for r in same)
