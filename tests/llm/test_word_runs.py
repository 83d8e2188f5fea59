"""Runs of repeated words against a search of all periods, on made-up words."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ratewise.llm import word_runs


def all_runs(words, least_periods, least_words):
    """Start, length and smallest period of each run, trying every period."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        place = period
        while place < len(words):
            end = place
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end + period - place >= max(least_words, least_periods * period):
                found.setdefault((place - period, end), period)
            place = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("least_periods, least_words", [(2, 1), (4, 6)])
def test_runs_equal_a_search_of_all_periods_however_words_arrive(least_periods, least_words):
    random = np.random.default_rng(11)
    for trial in range(400):
        words = random.integers(0, 1 + trial % 3, random.integers(0, 90))
        if trial % 2 and len(words):
            start, period = random.integers(0, len(words)), random.integers(1, 20)
            words = np.array([words[min(i, start + (i - start) % period)] for i in range(len(words))])
        catcher = word_runs.RunCatcher(least_periods, least_words)
        for part in np.split(words, np.sort(random.integers(0, len(words) + 1, trial % 5))):
            catcher.append(part)
        assert [tuple(r) for r in catcher.runs().tolist()] == all_runs(
            words.tolist(), least_periods, least_words)


def test_runs_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "PORTION_BYTES", 50)
    chant = "so it goes on " * 9
    texts = {1: "Once more: " + chant + "\n\tand then it ends", 2: None, 3: "", 4: " \n ", 5: "é " * 7,
             6: "a b c d", 7: "x " * 30_000}
    rows = [(i, t, "clash", 1) for i, t in texts.items()] + [(7, texts[7], "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words long")
    found = word_runs.find_word_runs(docs).collect()
    assert len(found) == len(rows)
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in found}
    assert runs == {1: [(2, 36, 4)], 2: [], 3: [], 4: [], 5: [(0, 7, 1)], 6: [], 7: [(0, 30_000, 1)]}
    left = {r.doc_id: r.collapsed for r in found}
    assert left[1] == "Once more: so it goes on and then it ends" and left[2] == "" and left[7] == "x"
    report = {r.doc_id: r for r in word_runs.word_run_report(docs).collect()}
    assert (report[1].start, report[1].length, report[1].exponent_milli) == (2, 36, 9000)
    assert report[1].runs_sha256 == hashlib.sha256(b"2,36,4\n").hexdigest()
    assert report[2].start is None and report[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert word_runs.word_run_report(docs.where("false")).isEmpty()
