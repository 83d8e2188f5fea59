"""Hand-made tables with known feature values and the rules around them.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from ratewise.plans import aggregates, features
from ratewise.sources import schemas

T0 = dt.datetime(2020, 1, 1)


def _business(bid, stars, count, hours):
    return (bid, "n", "a", "c", "ST", None, None, None, stars, count, 1, None, None, hours)


def _reviewer(uid, avg, count, useful, funny, cool, since):
    return (uid, "n", count, since, useful, funny, cool, "", "None", 0, avg, 0, 0)


def write_tables(spark, businesses=None, pairs=None):
    folder = tempfile.mkdtemp(prefix="run-golden-", dir="/tmp")
    businesses = businesses or [
        _business("b1", 4.0, 10, {"Mon": "9:0-17:0", "Tue": "9:0-17:0"}),
        _business("b2", 2.0, 30, None),
        _business("b3", 5.0, 50, {"Mon": "8:0-12:0"}),
    ]
    reviewers = [_reviewer("u1", 3.5, 2, 1, 0, 1, "2010-05-01 10:00:00"),
                 _reviewer("u2", 4.5, 10, 5, 3, 2, "2014-01"),
                 _reviewer("u3", 2.5, 6, 0, 0, 0, "2018-12-31 23:59:59")]
    reviews = [("r1", "u1", "b1", 5.0, 0, 0, 0, "good", T0),
               ("r2", "u1", "b2", 3.0, 0, 0, 0, "ok", T0),
               ("r3", "u2", "b3", 4.0, 0, 0, 0, "fine", T0)]
    photos = [("p1", "b1", "", "food"), ("p2", "b1", "", "food"), ("p3", "b2", "", "menu"),
              ("p4", "b9", "", "food"), ("p5", "b9", "", "food"), ("p6", "b9", "", "food")]
    tips = [("u1", "b1", "t", T0, 0), ("u1", "b2", "t", T0, 0), ("u3", "b2", "t", T0, 0),
            ("u3", "b2", "t", T0, 0), ("u3", "b3", "t", T0, 0)]
    checkins = [("b1", {"a": 7, "b": 1}), ("b3", {"a": 1, "b": 1, "c": 1, "d": 1})]
    pairs = pairs or [("user_id", "business_id", "stars", "train"), ("u1", "b1", "4.0", "train"),
                      ("user_id", "business_id", "stars", "train"), ("u2", "b2", "3", "val")]
    for name, rows in [("businesses", businesses), ("reviewers", reviewers), ("reviews", reviews),
                       ("photos", photos), ("tips", tips), ("checkins", checkins),
                       ("rating_pairs", pairs)]:
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    ("u1", "b1"): [0.5, 2 / 3, 0.0, 1.0, 0.2, 0.0, 0.0, 0.0, 1.0, 0.5],
    ("u2", "b2"): [1.0, 0.0, 0.5, 0.5, 1.0, 1.0, 0.5, 1.0, 0.0, 0.0],
}


def _features(spark, folder):
    rows = features.pair_feature_rows(spark, folder).collect()
    return {(r.user_id, r.business_id): [r[f] for f in features.PAIR_FEATURES] for r in rows}


def test_golden_pair_features(spark):
    got = _features(spark, write_tables(spark))
    assert got.keys() == EXPECTED.keys()
    for key, values in EXPECTED.items():
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[key], values)), key


def test_repeated_business_record_changes_nothing(spark):
    biz = [_business("b1", 4.0, 10, {"Mon": "x", "Tue": "y"})] * 2 + [
        _business("b2", 2.0, 30, None), _business("b3", 5.0, 50, {"Mon": "z"})]
    assert _features(spark, write_tables(spark, businesses=biz)) == _features(spark, write_tables(spark))


def test_constant_feature_scales_to_zero(spark):
    biz = [_business(b, 3.0, c, None) for b, c in [("b1", 10), ("b2", 30), ("b3", 50)]]
    got = _features(spark, write_tables(spark, businesses=biz))
    assert all(v[1] == 0.0 for v in got.values())


@pytest.mark.parametrize("pair, message", [(("u1", "b9"), "unknown business"),
                                           (("u3", "b1"), "user without a review"),
                                           (("u7", "b1"), "unknown user")])
def test_unscorable_pair_fails(spark, pair, message):
    folder = write_tables(spark, pairs=[(pair[0], pair[1], "4.0", "val")])
    with pytest.raises(Exception, match=message):
        features.pair_feature_rows(spark, folder).collect()


def test_cold_start_imputes_instead_of_failing(spark):
    folder = write_tables(spark, pairs=[("u3", "b1", "4.0", "val"), ("u1", "b1", "4.0", "val")])
    rows = {r.user_id: r for r in features.pair_feature_rows_cold_start(spark, folder).collect()}
    assert rows["u3"].cold and not rows["u1"].cold
    assert math.isclose(rows["u3"].f9, 0.5)  # mean of u1 (1.0) and u2 (0.0)


def test_checkin_slots_count_keys_not_visits(spark):
    folder = write_tables(spark)
    got = {r.business_id: (r.raw, r.scaled)
           for r in features.business_checkin_slots_feature(spark, folder).collect()}
    assert got == {"b1": (2, 0.5), "b2": (0, 0.0), "b3": (4, 1.0)}


def test_variance_is_centred_on_profile_average(spark):
    folder = write_tables(spark)
    got = {r.user_id: (r.n, r.variance)
           for r in aggregates.user_rating_variance(spark, folder).collect()}
    assert got["u1"][0] == 2 and math.isclose(got["u1"][1], 2.5)
    assert got["u2"] == (1, None)
