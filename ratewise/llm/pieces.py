"""SentencePiece encoding and decoding with forward scores shared between words.

A text is cut before each run of spaces, and between characters that pieces
never join, into marked words, which no piece crosses.  The distinct words of a
batch are sorted, which is the depth-first
order of their trie, and the forward pass over a word starts where its common
prefix with the word before it ends.

Two kinds of model are read.  In a unigram model the path with the best sum of
scores wins.  In a merge (BPE) model a path counts only if merging would leave
each pair of neighbouring pieces apart; exactly one path does, and it is the
one that merging the whole word gives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_format

from ratewise.llm.corpus import read_documents, whole_text

MARK = "▁"
# What an encoder remembers at most: some tens of megabytes.
KNOWN_WORDS = 150_000
KNOWN_PAIRS = 250_000
TEXT_CHARS = 1_000_000
UNKNOWN_PENALTY = 10.0


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """A marked word: spaces, then characters that pieces join, if only by way of others."""
    joined: dict[str, set[str]] = {}
    for piece in pieces:
        chars = set(piece.lstrip(MARK))
        if len(piece.lstrip(MARK)) > 1:
            group = chars.union(*(joined.get(c, ()) for c in chars))
            joined.update(dict.fromkeys(group, group))
    groups = {min(group): group for group in joined.values()}
    runs = [f"[{re.escape(''.join(sorted(groups[first])))}]+" for first in sorted(groups)]
    return re.compile(f"{MARK}*+(?:{'|'.join([*runs, f'[^{MARK}]'])})|{MARK}+")


class Merges:
    """The merges of a piece model: best-scored neighbours first, leftmost first."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.edges = cache(self.edges)

    def merge(self, text: str, least: int = 1) -> list[str]:
        """The parts that merging leaves, or the last ``least`` of them."""
        parts = list(text)
        while len(parts) > least:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.scores]
            if not found:
                break
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edges(self, piece: str) -> tuple[list, list] | None:
        """What stands at the start and at the end of a piece while it is merged.

        Each entry is a part and the score of the merge that takes it up.  None
        if merging doesn't give the piece, or not in the order of the scores.
        """
        whole = [(piece, -np.inf)]
        if len(piece) == 1:
            return whole, whole
        halves, score = self.merge(piece, 2), self.scores[piece]
        inner = [self.edges(half) for half in halves]
        if len(halves) > 2 or None in inner or any(
                len(half) > 1 and self.scores[half] <= score for half in halves):
            return None
        return tuple([*whole, (half, score), *parts[side][1:]]
                     for side, (half, parts) in enumerate(zip(halves, inner)))


class Apart(dict):
    """Whether merging the text of two neighbouring pieces gives these pieces again."""

    def __init__(self, merges: Merges):
        self.merges = merges

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        left, right = pair
        ends, starts = self.merges.edges(left) if left else ((), ()), self.merges.edges(right)
        if ends is None or starts is None:
            found = self.merges.merge(left + right) == [piece for piece in pair if piece]
        else:
            # A merge across the border must come before those that take its two parts up.
            scores = self.merges.scores
            found = not any(a + b in scores and scores[a + b] > a_taken and scores[a + b] >= b_taken
                            for a, a_taken in ends[1] for b, b_taken in starts[0])
        self[pair] = found
        return found


class PieceModel:
    """Pieces, scores and rules of one model file."""

    def __init__(self, content: bytes):
        model = model_format.ModelProto.FromString(content)
        kinds, rules = model_format.ModelProto.SentencePiece, model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (
                rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("only models that leave the text as it is can be decoded exactly")
        self.merges = model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self.scores, self.ids, self.bytes, self.surface = {}, {}, {}, []
        self.unknown = 0
        for i, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == kinds.NORMAL:
                self.scores[piece.piece], self.ids[piece.piece] = piece.score, i
                surface = piece.piece.replace(MARK, " ").encode()
                if MARK in piece.piece.lstrip(MARK):
                    raise ValueError("a piece crosses the start of a word")
            elif piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = i
                surface = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == kinds.UNKNOWN:
                self.unknown, surface = i, " ⁇ ".encode()
            self.surface.append(surface)
        self.endings = {piece[i:] for piece in self.scores for i in range(len(piece))}
        self.least = min(self.scores.values()) - UNKNOWN_PENALTY
        self.apart = Apart(Merges(self.scores))
        self.words = word_pattern(self.scores)

    def step(self, word: str, end: int, states: list[tuple[float, str]]) -> tuple[float, str]:
        """Best score of ``word[:end]`` and its last piece."""
        scores, best = self.scores, (-np.inf, word[end - 1])
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece not in scores and start < end - 1:
                if piece not in self.endings:
                    break
                continue
            before, last = states[start]
            if self.merges:
                if self.apart[last, piece]:
                    return 0.0, piece
            elif before + scores.get(piece, self.least) > best[0]:
                best = (before + scores.get(piece, self.least), piece)
        return best

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of each distinct word, by one walk over the trie of the words."""
        previous, states = "", [(0.0, "")]
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                states.append(self.step(word, end, states))
            pieces, end = [], len(word)
            while end:
                pieces.append(states[end][1])
                end -= len(pieces[-1])
            yield word, [i for piece in reversed(pieces) for i in self.piece_ids(piece)]
            previous = word

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class Encoder:
    """Encodes texts, remembering the words seen so far."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as consecutive 32-bit numbers."""
        words = [self.model.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*words)
        for word, ids in self.model.encode_words(new):
            self.known[word] = array("i", ids).tobytes()
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in lists of bounded length."""
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= TEXT_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def encode_batches(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    model = PieceModel(content)
    encoder = Encoder(model)
    for batch in batches:
        at = 0
        for texts in _portions(batch["text"]):
            encoded = encoder.encode(texts)
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            same = [model.decode(np.frombuffer(e, np.int32).tolist()) == t
                    for e, t in zip(encoded, texts)]
            yield pa.record_batch([batch["doc_id"][at:at + len(texts)], ids,
                                   pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                                  ["doc_id", "piece_ids", "n_pieces", "round_trip"])
            at += len(texts)


def decode_batches(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    model = PieceModel(content)
    for batch in batches:
        texts = [None if ids is None else model.decode(ids) for ids in batch["piece_ids"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])


def read_model(path: str | None = None) -> bytes:
    """A model file, by default the merge model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, round_trip`` of every row of ``docs(doc_id, text)``.

    ``round_trip`` tells whether decoding gives the text again; it does unless
    the text holds the mark U+2581 itself, which reads as a space.  An empty or
    null text has no pieces.  Repeated rows stay; other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(partial(encode_batches, content=model),
                            "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` from ``encoded(doc_id, piece_ids)``; null ids give a null text."""
    return encoded.select("doc_id", "piece_ids").mapInArrow(
        partial(decode_batches, content=model), "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_pieces(read_documents(spark, data_dir), read_model())
