"""Runs of repeated words, such as a phrase that a text says over and over.

Words arrive one after another.  Each completed block of a power-of-two length
becomes a catcher: it waits for its own copy at a distance of about twice to
four times its length.  A word that arrives completes one window of each
power-of-two length, and two catchers of that length can meet it.  Where one
does, words are compared backwards and forwards at that distance, and further as
more words arrive.  Stretches that repeat twice are squares; overlapping
squares of one distance are one run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import small_batches, whole_text

# Text is split into words this many bytes at a time.
PORTION_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Odd multipliers that spread block fingerprints over 64 bits.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
FOUND = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
         "collapsed string")


def spread(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of pairs of neighbouring blocks."""
    mixed = left * SPREAD[0] + (right ^ (right >> np.uint64(31))) * SPREAD[1]
    return (mixed ^ (mixed >> np.uint64(29))) * SPREAD[2]


class RunCatcher:
    """Finds runs in words, given as numbers, while they arrive.

    A run is a stretch that repeats with some period, ``least_periods`` times
    (2 or more) and over ``least_words`` words at least, and that neither
    neighbouring word continues.  How the words are dealt out to ``append``
    makes no difference.
    """

    def __init__(self, least_periods: int = 2, least_words: int = 1):
        self.least_periods, self.least_words = least_periods, least_words
        self.words = np.empty(0, np.int64)
        self.catchers: list[np.ndarray] = []  # of each level, by position in the text
        self.latest: list[np.ndarray] = []  # fingerprints that the next level still needs
        self.found = np.empty((0, 3), np.int64)  # start, end and period of each stretch
        self.found_at = np.empty(0, np.int32)  # for each word, a stretch that holds it, or -1

    def append(self, words: np.ndarray) -> None:
        known = len(self.words)
        self.words = np.concatenate([self.words, words])
        self.found_at = np.concatenate([self.found_at, np.full(len(words), -1, np.int32)])
        for number in np.flatnonzero(self.found[:, 1] == known):
            start, end, period = self.found[number]
            self.found[number, 1] = end = self._last_match(end, period)
            self.found_at[start:end] = number
        level, arrived = 0, spread(words.astype(np.uint64), words.astype(np.uint64))
        while len(arrived):
            size = 1 << level
            if level == len(self.catchers):
                self.catchers.append(np.empty(0, np.uint64))
                self.latest.append(np.empty(0, np.uint64))
            first = len(self.words) - size + 1 - len(arrived)
            self.catchers[level] = np.concatenate([self.catchers[level], arrived[-first % size::size]])
            if len(self.words) > 3 * size - 2:
                self._catch(size, first, arrived, self.catchers[level])
            row = np.concatenate([self.latest[level], arrived])
            self.latest[level] = row[-size:]
            arrived = spread(row[:-size], row[size:])
            level += 1

    def runs(self) -> np.ndarray:
        """Start, length and smallest period of each run so far, by start, then period."""
        start, end, period = self.found.T
        good = end - start >= np.maximum(self.least_words, self.least_periods * period)
        best = {}
        for s, e, p in self.found[good].tolist():
            best[s, e] = min(p, best.get((s, e), p))
        return np.array(sorted((s, e - s, p) for (s, e), p in best.items()), np.int64).reshape(-1, 3)

    def _catch(self, size: int, first: int, arrived: np.ndarray, catchers: np.ndarray) -> None:
        """Compare the windows that start from ``first`` on with the two catchers in reach of each."""
        starts = np.arange(first, first + len(arrived))
        nearest = (starts - 2 * size + 1) // size
        places, periods = [], []
        for catcher in (nearest, nearest - 1):
            met = ((catchers[np.maximum(catcher, 0)] == arrived) & (catcher >= 0)).nonzero()[0]
            if len(met):
                places.append(starts[met])
                periods.append(starts[met] - catcher[met] * size)
        if not places:
            return
        place, period = np.concatenate(places), np.concatenate(periods)
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        # Catchers side by side that meet their copies at one distance belong together.
        parted = np.ones(len(place) + 1, bool)
        parted[1:-1] = (period[1:] != period[:-1]) | (place[1:] - place[:-1] > size)
        begin, end, period = place[parted[:-1]], place[parted[1:]] + size, period[parted[:-1]]
        # Beyond its outer catchers a stretch goes on for less than another block.
        enough = end - begin + 2 * (size - 1) >= (self.least_periods - 1) * period
        begin, end, period = (x[enough | (end + size > len(self.words))] for x in (begin, end, period))
        if len(begin) and len(self.found):
            # A known stretch that holds all this and whose period divides this one says it all.
            number = self.found_at[begin]
            start, stop, shorter = self.found[number].T
            new = (number < 0) | (begin - period < start) | (end > stop) | (period % shorter != 0)
            begin, period = begin[new], period[new]
        for b, p in zip(begin.tolist(), period.tolist()):
            self._compare(b, p)

    def _compare(self, place: int, period: int) -> None:
        """Note the stretch around ``place`` whose words equal those ``period`` before."""
        end = self._last_match(place, period)
        start = self._first_match(place, period) - period
        complete = end - start >= max(self.least_words, self.least_periods * period)
        number = self.found_at[place]
        same = number >= 0 and (self.found[number, :2] == (start, end)).all()
        if end > place and not same and (complete or end == len(self.words)):
            self.found_at[start:end] = len(self.found)
            self.found = np.vstack([self.found, [start, end, period]])

    def _last_match(self, place: int, period: int) -> int:
        step = 32
        while place < len(self.words):
            stop = min(place + step, len(self.words))
            differs = self.words[place:stop] != self.words[place - period:stop - period]
            if differs.any():
                return place + int(differs.argmax())
            place, step = stop, 4 * step
        return place

    def _first_match(self, place: int, period: int) -> int:
        step = 32
        while place > period:
            stop = max(place - step, period)
            differs = (self.words[stop:place] != self.words[stop - period:place - period])[::-1]
            if differs.any():
                return place - int(differs.argmax())
            place, step = stop, 4 * step
        return place


def portions(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, some at a time."""
    start = 0
    while start < len(text):
        gap = WHITE_SPACE.search(text, start + PORTION_BYTES)
        end = gap.end() if gap else len(text)
        yield text[start:end].split()
        start = end


def runs_of_text(text: bytes, least_periods: int, least_words: int) -> tuple[int, np.ndarray, bytes]:
    """Number of words, runs, and the text with each run cut down to its first period."""
    catcher, numbers = RunCatcher(least_periods, least_words), {}
    for words in portions(text):
        numbers.update(zip(set(words).difference(numbers), count(len(numbers))))
        catcher.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    runs = catcher.runs()
    kept = np.ones(len(catcher.words), bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    left, place = [], 0
    for words in portions(text):
        here = kept[place:place + len(words)]
        left += words if here.all() else [words[i] for i in np.flatnonzero(here)]
        place += len(words)
    return len(kept), runs, b" ".join(left)


def _searched(batches: Iterator[pa.RecordBatch], least_periods: int,
              least_words: int) -> Iterator[pa.RecordBatch]:
    fields = ("start", "length", "period")
    for batch in small_batches(batches):
        counts, runs, texts = zip(*(runs_of_text(t.as_buffer().to_pybytes(), least_periods, least_words)
                                    for t in batch["text"]))
        ends = np.cumsum([0] + [len(r) for r in runs])
        columns = np.concatenate(runs).T
        yield pa.record_batch([
            batch["doc_id"], pa.array(counts, pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                     pa.StructArray.from_arrays(list(map(pa.array, columns)), fields)),
            pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def find_word_runs(docs: DataFrame, least_periods: int = 4, least_words: int = 6) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row of ``docs``.

    ``runs`` has the start (a word number from 0), length and smallest period
    of each run, by start, then period.  ``collapsed`` is the text with every run cut
    down to its first period, and one space between words.  A null or empty
    text, or one of white space, has no words.  Each repeated row gives a row;
    other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    return texts.mapInArrow(
        partial(_searched, least_periods=least_periods, least_words=least_words), FOUND)


def word_run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of what is left."""
    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]),
                        F.lit("\n"))

    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    length = -F.col("longest")["shortness"]
    return find_word_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest")["start"].alias("start"),
        length.alias("length"), F.col("longest")["period"].alias("period"),
        F.floor(1000 * length / F.col("longest")["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
