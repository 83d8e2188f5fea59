"""Friends' ratings against SQL, and how lists are read."""

from __future__ import annotations

from ratewise.plans.friends import friend_lists, friend_rating_features
from ratewise.plans.friends_sql import FRIEND_RATING_FEATURES
from support import assert_same_rows, odd_dir, sf_dir


def test_equals_sql(spark, duck, duck_odd):
    for folder, con in ((sf_dir(), duck), (odd_dir(), duck_odd)):
        assert_same_rows(friend_rating_features(spark, folder), con, FRIEND_RATING_FEATURES)


def test_lists_leave_out_the_user_and_repeats(spark):
    rows = [("a", "b, c, b, a"), ("b", "None"), ("c", ""), ("d", None)]
    found = friend_lists(spark.createDataFrame(rows, "user_id string, friends string")).collect()
    assert {r.user_id: r.listed for r in found} == {"a": ["b", "c"], "b": [], "c": [], "d": []}
