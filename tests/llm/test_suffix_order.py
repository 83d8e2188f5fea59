"""The order of suffixes in which repeated strings are neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.llm.repeats import LENGTH, equal_strings

_random = np.random.default_rng(12)
_passage = _random.integers(0, 256, 150, np.uint8).tobytes()


@pytest.mark.parametrize("data", [
    b"", b"a", b"ab" * 300, b"a" * 1000, _random.integers(0, 2, 3000, np.uint8).tobytes(),
    _passage + b"between" + _passage + b"x" + _passage[20:],
    b"".join(bytes([i]) + _passage[:99 + i % 3] for i in range(30))])
def test_suffixes_are_ordered_by_their_first_bytes_then_place(data):
    order, new = equal_strings(np.frombuffer(data, np.uint8))
    # Past the end of the data come zeros that rank below every byte.
    strings = [[*(b + 1 for b in data[i:i + LENGTH]), 0] for i in range(len(data))]
    wanted = sorted(range(len(data)), key=lambda i: (strings[i], i))
    whole = [i for i in wanted if i + LENGTH <= len(data)]
    assert sorted(order) == sorted(wanted)
    assert [i for i in order if i + LENGTH <= len(data)] == whole
    firsts = [i for i, start in zip(order, new) if start and i + LENGTH <= len(data)]
    assert firsts == [i for k, i in enumerate(whole) if k == 0 or strings[i] != strings[whole[k - 1]]]
