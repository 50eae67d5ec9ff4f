"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so have the few pairs of features
that explain most of what single ones leave over.  Boosting visits the tables in
turn and adds a small step of a shallow tree over that table's bins to each.  A
score is the sum of a text's table entries, so each feature's part in it can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.language import held_out
from flowsight.llm.steps import drawn
from flowsight.llm.text_arrays import slices, span_hashes, word_spans
from flowsight.session import saved

FEATURES = ("bytes", "word_bytes", "upper", "digits", "stops", "symbols", "accents", "line_bytes", "repeats",
            "capitals", "short", "ends")


def describe(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The features of every row, from its whole text."""
    n, size = len(rows) - 1, np.diff(rows)
    out = np.zeros((n, len(FEATURES)), dtype=np.float32)
    filled = np.flatnonzero(size)
    if not len(filled):
        return out
    share = lambda mask: np.add.reduceat(mask, rows[filled], dtype=np.int64) / size[filled]
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    stop = np.isin(data, np.frombuffer(b".,;:?'\"()-", np.uint8))
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    symbol = ~(letter | digit | stop) & (data > 32)
    lines = share(data == 10) * size[filled] + 1
    starts, ends, first = word_spans(data, rows)
    words = np.diff(first)
    owner = np.repeat(np.arange(n), words)
    per_word = lambda mask: np.bincount(owner, weights=mask, minlength=n) / np.maximum(words, 1)
    # A word repeats if an equal one stands before it in the same text.
    hashes = span_hashes(data, starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = np.ones(len(hashes), dtype=bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    out[:, 8], out[:, 9] = per_word(again), per_word(upper[starts])
    out[:, 10], out[:, 1] = per_word(ends - starts <= 3), per_word(ends - starts)
    out[:, 11] = per_word(symbol[ends - 1])
    for i, values in ((0, np.log1p(size[filled])), (2, share(upper)), (3, share(digit)), (4, share(stop)),
                      (5, share(symbol)), (6, share(data >= 128)), (7, np.log1p(size[filled] / lines))):
        out[filled, i] = values
    return out


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """The values of a shallow regression tree over ordered bins."""
    g, w = np.cumsum(gain), np.cumsum(weight)
    whole = g[-1] / (w[-1] + 1)
    if depth == 0 or len(gain) == 1:
        return np.full(len(gain), whole)
    left, right = w[:-1], w[-1] - w[:-1]
    score = np.where((left > least) & (right > least), g[:-1] ** 2 / (left + 1) + (g[-1] - g[:-1]) ** 2 / (right + 1), -1)
    cut = int(score.argmax()) + 1
    if score[cut - 1] < 0:
        return np.full(len(gain), whole)
    return np.concatenate([_tree(gain[a], weight[a], depth - 1) for a in (slice(0, cut), slice(cut, None))])


class QualityModel:
    """Lookup tables of single features and of pairs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, bins: int = 32, pair_bins: int = 8, pairs: int = 6,
                 rounds: int = 150, rate: float = 0.1):
        cuts = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in x.T]
        self.cuts, self.pair_cuts = cuts(bins), cuts(pair_bins)
        single, coarse = self._bins(x, self.cuts), self._bins(x, self.pair_cuts)
        share = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        self.single = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: list[tuple[int, int]] = []
        self.double: list[np.ndarray] = []
        f = np.full(len(y), self.base)
        for _ in range(rounds):
            for j, table in enumerate(self.single):
                step = rate * _tree(*self._sums(f, y, single[:, j], len(table)), depth=2)
                table += step
                f += step[single[:, j]]
        width = [len(c) + 1 for c in self.pair_cuts]
        place = lambda a, b: coarse[:, a] * width[b] + coarse[:, b]

        def promise(pair: tuple[int, int]) -> float:
            gain, weight = self._sums(f, y, place(*pair), width[pair[0]] * width[pair[1]])
            return float((gain ** 2 / (weight + 1)).sum())

        self.pairs = sorted(combinations(range(x.shape[1]), 2), key=promise, reverse=True)[:pairs]
        self.double = [np.zeros((width[a], width[b])) for a, b in self.pairs]
        for _ in range(rounds // 3):
            for (a, b), table in zip(self.pairs, self.double):
                gain, weight = (s.reshape(table.shape) for s in self._sums(f, y, place(a, b), table.size))
                # Cut the first feature once, then the second one on either side.
                side = _tree(gain.sum(axis=1), weight.sum(axis=1), depth=1)
                low = side == side[0]
                step = np.empty_like(table)
                for half in (low, ~low):
                    if half.any():
                        step[half] = rate * _tree(gain[half].sum(axis=0), weight[half].sum(axis=0), depth=1)
                table += step
                f += step.ravel()[place(a, b)]

    @staticmethod
    def _bins(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, x.T)], axis=1)

    @staticmethod
    def _sums(f: np.ndarray, y: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-f))
        return np.bincount(place, y - p, n), np.bincount(place, p * (1 - p), n)

    def score(self, x: np.ndarray) -> np.ndarray:
        single, coarse = self._bins(x, self.cuts), self._bins(x, self.pair_cuts)
        f = self.base + sum(t[single[:, j]] for j, t in enumerate(self.single))
        f = f + sum(t[coarse[:, a], coarse[:, b]] for (a, b), t in zip(self.pairs, self.double))
        return 1 / (1 + np.exp(-f))


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                  threshold: float = 0.3) -> DataFrame:
    """Scores every whole text for quality, from the text alone.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 or 1);
    other columns are ignored.  The model learns from at most ``sample_rows`` labelled
    documents that are not held out, drawn by the hash of their id.  Returns one row
    per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).
    NULL counts as an empty text.  Without any label all scores are 0.5.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(rows) - 1),
                    pa.array([v.tobytes() for v in describe(data, rows)], type=pa.binary())], names=["doc_id", "features"])

    described = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                      .mapInArrow(features, "doc_id long, features binary"))
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")))
    sample = drawn(saved(known.join(described, "doc_id")), "doc_id", sample_rows, ties=["quality", "features"])
    matrix = lambda values: np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1)
    model = QualityModel(matrix([r["features"] for r in sample]), np.array([r["quality"] for r in sample])) if sample else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").to_pylist()
            if values:
                scores = model.score(matrix(values)) if model else np.full(len(values), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return described.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))
