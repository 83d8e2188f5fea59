"""Removal of byte strings that occur earlier in the corpus, by suffix arrays per shard.

A string of LENGTH bytes is an earlier one's repeat if it starts in a document
with a smaller id, or further on in the same one.  Every byte that a repeat
covers goes.

1. Anchors: in every LENGTH bytes the 32-byte string with the smallest hash is
   marked, so equal strings have equal anchors.  Only text around anchors that
   occur more than once can repeat; the rest takes no further part.
2. Shards: that text goes to the shard of its smallest anchor hash, where most
   of its copies meet.  A shard is sorted as a suffix array, by doubling the
   length of the prefixes that are ranked until it is LENGTH, where only ties are
   sorted again; neighbours of equal rank then share that many bytes, and all but
   the first are repeats.
3. Merging: where an anchor occurs in other shards too, the strings around it
   that are still the first of their shard are looked up, by binary search,
   among those of the shards before.  Where an anchor has very many such
   strings, Spark finds the first place of each by its hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, small_side, whole_text
from ratewise.llm.near_dedup import mixed
from ratewise.session import checkpointed

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR
STEP = 1 << 20
# A shard's places, and the ranks of its prefixes, take this many bits each.
PLACE_BITS = 21
SHARD_BYTES = (1 << PLACE_BITS) - 1
MERGE_ROWS = 2048
# A hash that occurs more often has its text, and the strings around it, dealt to several tasks.
HOT_ANCHORS = 20_000

ANCHOR_COLUMNS = "hash long, doc_id long, place long"
PART_COLUMNS = ("shard long, doc_id long, start long, data binary, places array<long>, "
                "hashes array<long>, counts array<long>")
FOUND_COLUMNS = "hash long, doc_id long, start long, stop long, data binary"
FOUND = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                   ("stop", pa.int64()), ("data", pa.binary())])


def _reduced(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = choose(values[:len(values) - more], values[more:])
        done += more
    return values


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring bytes, joined from those of shorter strings."""
    hashes, done = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while done < width:
        more = min(done, width - done)
        right = hashes[more:] ^ (hashes[more:] >> np.uint64(31))
        hashes = hashes[:len(hashes) - more] * np.uint64(0xD6E8FEB86659FD93) + right
        done += more
    return hashes


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of LENGTH bytes in ``data``."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = mixed(string_hashes(data, ANCHOR))
    least = _reduced(hashes, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    most = _reduced(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)
    places = np.flatnonzero(hashes == most)
    return places, hashes[places].view(np.int64)


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends.astype(np.int64) - ends[0]
        last = -1
        for at in range(0, len(data), STEP):
            places, hashes = find_anchors(data[at:at + STEP + LENGTH - 1])
            places = places + at
            row = np.searchsorted(ends, places, side="right") - 1
            inside = (places + ANCHOR <= ends[row + 1]) & (places > last) if len(places) else []
            if np.any(inside):
                last = places[-1]
                yield pa.record_batch(
                    [hashes[inside], ids[row[inside]], (places - ends[row])[inside]],
                    ["hash", "doc_id", "place"])


def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each text that lie around its repeated anchors, with those anchors."""
    for batch in batches:
        for row in range(batch.num_rows):
            text, doc = batch["text"][row].as_buffer(), batch["doc_id"][row].as_py()
            marks = batch["marks"][row].values
            places, hashes, counts = (marks.field(i).to_numpy() for i in range(3))
            order = np.unique(places, return_index=True)[1]
            places, hashes, counts = places[order], hashes[order], counts[order]
            starts = np.maximum(places - REACH, 0)
            stops = np.minimum(places + LENGTH, len(text))
            new = np.flatnonzero(np.append(True, starts[1:] > stops[:-1]))
            # Long parts are cut so that each fits a shard; the pieces overlap by one string.
            parts = []
            for a, b in zip(new, np.append(new[1:], len(places))):
                for start in range(starts[a], max(stops[b - 1] - LENGTH + 1, starts[a] + 1), STEP):
                    stop = min(stops[b - 1], start + STEP + LENGTH - 1)
                    held = slice(a + np.searchsorted(places[a:b], start),
                                 a + np.searchsorted(places[a:b], stop - ANCHOR, side="right"))
                    if held.stop > held.start:
                        smallest = held.start + np.argmin(hashes[held])
                        spread = doc % (1 + counts[smallest] // HOT_ANCHORS)
                        parts.append((hashes[smallest] ^ spread, doc, start,
                                      text.slice(start, stop - start).to_pybytes(), places[held],
                                      hashes[held], counts[held]))
            if parts:
                yield pa.record_batch([pa.array(c) for c in zip(*parts)],
                                      ["shard", "doc_id", "start", "data", "places", "hashes", "counts"])


def equal_strings(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first LENGTH bytes, then place; and where a new string starts.

    The first sort ranks five bytes.  Each further one joins the ranks of two
    neighbouring prefixes, with the place in the lowest bits of the sort key, and takes
    only suffixes that are still tied: one that is alone in its rank has its final spot.
    """
    bits, low = np.uint64(PLACE_BITS), np.uint64((1 << PLACE_BITS) - 1)
    size = len(data)
    order, new = np.empty(size, np.int64), np.ones(size, bool)
    wide = np.concatenate([data, np.zeros(5, np.uint8)]).astype(np.uint64)
    keys = sum(wide[i:i + size] << np.uint64(8 * (4 - i)) for i in range(5))
    # A rank is the first spot of its group, counted from 1; 0 stands for the end of the data.
    rank = np.zeros(size + LENGTH, np.uint64)
    places, spots, known = np.arange(size), np.arange(size), 5
    while True:
        keys = np.sort(keys << bits | places.astype(np.uint64))
        places, prefix = (keys & low).astype(np.int64), keys >> bits
        first = np.append(True, prefix[1:] != prefix[:-1])[:len(places)]
        if known == LENGTH:
            order[spots], new[spots] = places, first
            return order, new
        rank[places] = np.maximum.accumulate(np.where(first, spots, 0)) + 1
        alone = first & np.append(first[1:], True)[:len(places)]
        order[spots[alone]] = places[alone]
        tied = np.zeros(size, bool)
        tied[places[~alone]] = True
        places, spots = np.flatnonzero(tied), spots[~alone]
        more = min(known, LENGTH - known)
        keys = rank[places] << bits | rank[places + more]
        known += more


def _spans(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _cover(starts: np.ndarray, size: int) -> np.ndarray:
    """The bytes covered by strings of LENGTH bytes at ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + LENGTH, size), -1)
    return np.cumsum(steps[:-1]) > 0


def search_shard(parts: list[dict]) -> pa.RecordBatch:
    """Repeats within a shard, and the text around anchors that others shards have too."""
    parts.sort(key=lambda p: (p["doc_id"], p["start"]))
    parts = [p for p, q in zip(parts, [None, *parts]) if q is None
             or (p["doc_id"], p["start"], len(p["data"])) != (q["doc_id"], q["start"], len(q["data"]))]
    data = np.frombuffer(b"".join(p["data"] for p in parts), np.uint8)
    sizes = np.array([len(p["data"]) for p in parts])
    ends = np.cumsum(sizes)
    valid = np.ones(len(data), bool)
    valid[ends[:, None] - 1 - np.minimum(np.arange(LENGTH - 1), sizes[:, None] - 1)] = False
    order, new = equal_strings(data)
    # Strings that run over the end of a part don't count; the first valid one of a group is kept.
    group = np.cumsum(new)[valid[order]]
    order = order[valid[order]]
    again = np.append(False, group[1:] == group[:-1]) if len(group) else np.empty(0, bool)
    repeats = np.zeros(len(data), bool)
    repeats[order[again]] = True
    first = np.concatenate([[0], np.cumsum(valid & ~repeats)])

    hashes = np.concatenate([p["hashes"] for p in parts])
    counts = np.concatenate([p["counts"] for p in parts])
    _, which, here = np.unique(hashes, return_inverse=True, return_counts=True)
    elsewhere = here[which] < counts
    rows, at = [], 0
    for p, end in zip(parts, ends):
        base = end - len(p["data"])
        starts = np.flatnonzero(repeats[base:end])
        if len(starts):
            rows += [(None, p["doc_id"], p["start"] + a, p["start"] + b, None)
                     for a, b in zip(*_spans(_cover(starts, len(p["data"]))))]
        more = elsewhere[at:at + len(p["places"])]
        for place, value in zip(p["places"][more] - p["start"], p["hashes"][more]):
            start, stop = max(0, place - REACH), min(len(p["data"]), place + LENGTH)
            if stop - start >= LENGTH and first[base + stop - LENGTH + 1] > first[base + start]:
                rows.append((value, p["doc_id"], p["start"] + start, p["start"] + place,
                             p["data"][start:stop]))
        at += len(p["places"])
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in
                                       zip(zip(*rows) if rows else [[]] * 5, FOUND)], schema=FOUND)


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            part = {n: batch[n][row].as_py() for n in ("doc_id", "start", "data")}
            part |= {n: batch[n][row].values.to_numpy() for n in ("places", "hashes", "counts")}
            if held and size + len(part["data"]) > SHARD_BYTES:
                yield search_shard(held)
                held, size = [], 0
            held.append(part)
            size += len(part["data"])
    if held:
        yield search_shard(held)


def _strings(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of LENGTH bytes in the rows, as hashes; their places and row numbers.

    The hash of the anchor is mixed in: only strings around the same anchor
    are ever compared.
    """
    texts = rows["data"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    counts = sizes - LENGTH + 1
    owners = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = string_hashes(np.frombuffer(b"".join(texts), np.uint8), LENGTH)
    anchors = rows["hash"].to_numpy().view(np.uint64)[owners]
    places = np.column_stack([rows["doc_id"].to_numpy()[owners],
                              rows["start"].to_numpy()[owners] + within])
    return mixed(found[(np.cumsum(sizes) - sizes)[owners] + within] ^ mixed(anchors)), places, owners


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats of other shards' strings; rows come by hash, then document and place.

    The different strings around the anchor at hand are kept in order, each
    with its first place, and later ones are looked up among them.
    """
    seen, seen_at, anchor = np.empty(0, np.uint64), np.empty((0, 2), np.int64), None
    for batch in batches:
        for rows in (batch.slice(i, MERGE_ROWS) for i in range(0, batch.num_rows, MERGE_ROWS)):
            strings, places, owners = _strings(rows)
            new, at, which = np.unique(strings, return_index=True, return_inverse=True)
            first = places[at]
            spot = np.minimum(np.searchsorted(seen, new), max(0, len(seen) - 1))
            known = seen[spot] == new if len(seen) else np.zeros(len(new), bool)
            first[known] = seen_at[spot[known]]
            repeat = np.flatnonzero((places != first[which]).any(axis=1))
            spans = []
            for own in np.split(repeat, np.flatnonzero(np.diff(owners[repeat])) + 1) if len(repeat) else []:
                doc, start = places[own[0]]
                steps = places[own, 1] - start
                spans += [(doc, start + a, start + b)
                          for a, b in zip(*_spans(_cover(steps, int(steps[-1]) + LENGTH)))]
            if spans:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*spans)],
                                      ["doc_id", "start", "stop"])
            hashes = rows["hash"].to_numpy()
            if hashes[-1] != anchor:
                seen, seen_at, anchor = seen[:0], seen_at[:0], hashes[-1]
            more = (hashes[owners[at]] == anchor) & ~known
            seen, seen_at = np.concatenate([seen, new[more]]), np.concatenate([seen_at, first[more]])
            order = np.argsort(seen)
            seen, seen_at = seen[order], seen_at[order]


def string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string around the anchors, as a hash, with its document and place."""
    for batch in batches:
        for rows in (batch.slice(i, MERGE_ROWS) for i in range(0, batch.num_rows, MERGE_ROWS)):
            strings, places, _ = _strings(rows)
            yield pa.record_batch([strings.view(np.int64), places[:, 0], places[:, 1]],
                                  ["string", "doc_id", "start"])


def merge_strings(rows: DataFrame) -> DataFrame:
    """What ``merge_shards`` finds, with no task that holds all strings around an anchor."""
    strings = rows.mapInArrow(string_rows, "string long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    first = strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = first.where("first != last").select("string", "first")
    return strings.join(first, "string").where(place != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                np.add.at(steps, spans.values.field(0).to_numpy(), 1)
                np.add.at(steps, spans.values.field(1).to_numpy(), -1)
            covered = np.cumsum(steps[:-1]) > 0
            kept = data[~covered].tobytes()
            rows.append((len(data), int(covered.sum()), len(_spans(covered)[0]),
                         sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *map(pa.array, zip(*rows))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, cut or not.

    ``n_bytes`` of the text in UTF-8, ``n_removed`` of them in ``n_spans`` runs,
    and what is left: ``kept``, with its digest ``kept_sha256``.  A cut can fall
    inside a character.  A null text is empty.  Ids must be unique, but wholly
    repeated rows count as one document and are cut alike.  A row without an
    id stays whole and others are not compared with it.
    """
    texts = docs.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    named = texts.where("doc_id is not null")
    anchors = named.mapInArrow(anchor_rows, ANCHOR_COLUMNS)
    anchors = anchors.withColumn("n", F.count("*").over(Window.partitionBy("hash"))).where("n > 1")
    marks = anchors.groupBy("doc_id").agg(F.collect_list(F.struct("place", "hash", "n")).alias("marks"))
    parts = named.join(marks, "doc_id").select("doc_id", "text", "marks").mapInArrow(
        cut_parts, PART_COLUMNS)
    found = checkpointed(parts.repartition("shard").sortWithinPartitions("shard", "doc_id", "start")
                         .mapInArrow(search_shards, FOUND_COLUMNS), "repeats")
    others = found.where("hash is not null").select("hash", "doc_id", "start", "data")
    # At most one row for every HOT_ANCHORS of ``others``.
    hot = small_side(others.groupBy("hash").count().where(F.col("count") > HOT_ANCHORS).select("hash"))
    merged = others.join(hot, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash", "doc_id", "start").mapInArrow(
        merge_shards, "doc_id long, start long, stop long")
    merged = merged.union(merge_strings(others.join(hot, "hash", "left_semi")))
    spans = found.where("hash is null").select("doc_id", "start", "stop").union(merged)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "kept binary")


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text."""
    return remove_repeats(read_documents(spark, data_dir)).drop("kept")
