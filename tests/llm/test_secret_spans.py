"""Positions of secrets against a scan with regular expressions, long texts included.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np

from ratewise.llm import secrets

LETTERS = list("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-")


def known_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_known_forms_equal_a_scan(spark):
    random = np.random.default_rng(5)
    parts = ["é ", "\n", "password = ", "api_key:'", "AKIA", "TOKEN=", "0123456789abcdef", "secret", "A" * 15, "x-"]
    texts = ["".join(random.choice(parts + LETTERS[:20], random.integers(0, 60))) for _ in range(300)]
    texts += [None, "", "0123456789abcdef0123, " * 3, "token=0123456789abcdef0123"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secrets.find_secrets(frame).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = known_spans(texts[r.doc_id] or "")
        listed = ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in found)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in found) for i in range(3)]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert ",".join(":".join(s) for s in spans if s[0] != "random") == listed
        assert not any(k == "random" and int(s) < end and start < int(e)
                       for k, s, e in spans for start, _, end in found)


def test_work_grows_with_the_length_of_a_text(spark):
    rows = [(1, "7" * 1_000_000), (2, "0123456789abcdef01 " * 100_000), (3, "-1" * 500_000 + "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r for r in secrets.find_secrets(frame).collect()}
    assert time.monotonic() - start < 60
    assert (found[1].n_hex, found[2].n_hex, found[3].n_hex) == (1, 100_000, 0)
    assert found[2].spans.endswith("hex:1899981:1899999")
