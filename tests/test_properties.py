"""Property tests: operators against brute-force Python on generated inputs."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewise.models import item_cf
from ratewise.operators.indexing import sequential_index

RATINGS = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3", "u4", "u5"]),
              st.sampled_from(["A", "B", "C", "D", "a", "b"]),
              st.integers(min_value=1, max_value=5)),
    min_size=2, max_size=40)


def brute_similarities(rows):
    sums, counts = defaultdict(float), defaultdict(int)
    for u, i, s in rows:
        sums[(u, i)] += s
        counts[(u, i)] += 1
    r = {k: sums[k] / counts[k] for k in sums}
    by_user = defaultdict(dict)
    for (u, i), v in r.items():
        by_user[u][i] = v
    items = sorted({i for (_, i) in r})
    out = {}
    for a in items:
        for b in items:
            if not a < b:
                continue
            common = [(d[a], d[b]) for d in by_user.values() if a in d and b in d]
            n = len(common)
            if n < 2:
                continue
            sx = sum(x for x, _ in common)
            sy = sum(y for _, y in common)
            vx = n * sum(x * x for x, _ in common) - sx * sx
            vy = n * sum(y * y for _, y in common) - sy * sy
            if vx <= 0 or vy <= 0:
                continue
            out[(a, b)] = (n * sum(x * y for x, y in common) - sx * sy) / math.sqrt(vx * vy)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=RATINGS, block=st.sampled_from([1, 2, 10**9]))
def test_similarity_matches_brute_force(spark, rows, block):
    df = spark.createDataFrame([(u, i, float(s)) for u, i, s in rows],
                               "user_id string, business_id string, stars double")
    got = {(r.item_a, r.item_b): r.sim
           for r in item_cf.similarities(item_cf.average_ratings(df), block_rows=block).collect()}
    want = brute_similarities(rows)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)
    assert all(-1 <= v <= 1 for v in got.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.text(alphabet="AZaz09-_", min_size=1, max_size=4), min_size=1,
                     max_size=60, unique=True),
       per_range=st.integers(min_value=1, max_value=25))
def test_sequential_index_is_byte_order_rank(spark, keys, per_range):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.idx for r in sequential_index(df, ["k"], rows_per_range=per_range).collect()}
    want = {k: i for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}
    assert got == want
