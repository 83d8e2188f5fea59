"""Cuts between shards against the best of all possible cuts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pytest

from ratewise.llm.sharding import find_cuts


def smallest_largest_shard(sizes: list[int], shards: int) -> int:
    """The size of the largest shard if the cuts are the best of all."""
    ends = [0, *accumulate(sizes)]
    best = ends
    for _ in range(shards - 1):
        best = [min(max(best[j], ends[i] - ends[j]) for j in range(i + 1)) for i in range(len(ends))]
    return best[-1]


@pytest.mark.parametrize("spread, largest, shards", [(2**63, 50, 7), (2**63, 2000, 4), (400, 50, 5), (2**40, 1, 3)])
def test_no_other_cuts_have_a_smaller_largest_shard(spark, spread, largest, shards):
    """Also where all keys start alike, so that the sums over long stretches tell nothing."""
    random = np.random.default_rng(largest + shards)
    keys = sorted({int(k) for k in random.integers(0, spread, 200, np.uint64)})
    sizes = [int(s) for s in random.integers(1, largest + 1, len(keys))]
    cuts = find_cuts(spark.createDataFrame(list(zip(keys, sizes)), "key long, size long"), shards)
    assert cuts == sorted(cuts) and len(cuts) < shards
    held = np.bincount(np.searchsorted(np.array(cuts, np.int64), keys, side="right"), sizes, shards)
    assert held.max() == smallest_largest_shard(sizes, shards)
