"""Recommendations against SQL, and similarities with heavy raters."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.models import item_cf
from ratewise.plans import item_cf as plans
from ratewise.plans import item_cf_sql
from support import assert_same_rows, odd_dir, sf_dir


@pytest.mark.parametrize("name", ["recommend_businesses", "evaluate_recommendations"])
def test_equals_sql(spark, duck, duck_odd, name):
    for folder, con in ((sf_dir(), duck), (odd_dir(), duck_odd)):
        assert_same_rows(getattr(plans, name)(spark, folder), con, getattr(item_cf_sql, name.upper()))


def test_heavy_raters_count_without_pairing_their_histories(spark):
    """Made-up ratings: three users rated most items, others a few."""
    random = np.random.default_rng(4)
    rows = [(f"heavy{u}", f"i{i:03}", float(random.integers(1, 6))) for u in range(3) for i in range(300)
            if random.random() < 0.4]
    rows += [(f"u{u}", f"i{i:03}", float(random.integers(1, 6))) for u in range(80)
             for i in random.choice(300, 6, replace=False)]
    ratings = spark.createDataFrame(rows, "user_id string, item string, r double")
    plain = {(r.item_a, r.item_b): (r.n, r.sim) for r in item_cf.similarities(ratings).collect()}
    split = {(r.item_a, r.item_b): (r.n, r.sim) for r in item_cf.similarities(ratings, heavy_ratings=50).collect()}
    assert plain.keys() == split.keys()
    assert all(plain[k] == pytest.approx(split[k]) for k in plain)


def test_pairs_that_only_a_heavy_rater_has_are_not_formed(spark):
    """One made-up user alone rated 2,000 items, and 10 others share a few of them."""
    rows = [("heavy", f"i{i:04}", 3.0) for i in range(2000)]
    rows += [(f"u{u}", f"i{i:04}", 4.0) for u in range(10) for i in range(u, u + 5)]
    ratings = spark.createDataFrame(rows, "user_id string, item string, r double")
    assert item_cf.co_rating_sums(ratings, heavy_ratings=100).count() < 10 * 10
