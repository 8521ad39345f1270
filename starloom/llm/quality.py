"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few numbers. Shallow trees are boosted one feature at a time,
in turn, so that the sum of a feature's trees is a lookup table over its bins; then pairs
of features get tables of their own for what the single ones leave. A score is the sum of
the entries that a text's bins point at, and every table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import distinct, spans, text_bytes, words

FEATURES = ("words", "word_length", "distinct_words", "upper", "digits", "marks", "symbols", "other_bytes", "line_words",
            "repeated_lines", "sentence_ends", "exclamations", "bars")
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b".,;:!?'\"()-",
           "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "other_bytes": bytes(range(128, 256)), "sentence_ends": b".!?",
           "exclamations": b"!", "bars": b"|"}
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 60, 20, 8
RATE, LEAST_WEIGHT = 0.2, 5.0


def describe(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text. Shares are 0 for a text without words."""
    data, offsets = text_bytes(texts)
    member = np.zeros((256, len(CLASSES)))
    for column, characters in enumerate(CLASSES.values()):
        member[list(characters), column] = 1
    counts = np.zeros((len(offsets) - 1, 256))
    lines, repeated = np.ones(len(counts)), np.zeros(len(counts))
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        counts[i] = np.bincount(data[a:b], minlength=256)
        if counts[i, 10]:
            parts = data[a:b].tobytes().split(b"\n")
            lines[i], repeated[i] = len(parts), len(parts) - len(set(parts))
    sizes, different = [], []
    for part in words(texts):
        sizes += np.diff(part.offsets).tolist()
        different += [len(distinct(part.hashes[a:b])) for a, b in zip(part.offsets[:-1], part.offsets[1:])]
    sizes, length = np.array(sizes, float), np.maximum(np.diff(offsets), 1)
    shares = dict(zip(CLASSES, (counts @ member / length[:, None]).T))
    some = np.maximum(sizes, 1)
    shares |= {"words": sizes, "word_length": length / some, "distinct_words": np.array(different, float) / some,
               "line_words": sizes / lines, "repeated_lines": repeated / lines}
    return np.column_stack([shares[name] for name in FEATURES])


class Model(NamedTuple):
    """Bin edges and lookup tables: one per feature, and one per pair of features over coarser bins."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        total = np.full(len(features), self.start)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], "right")]
        coarse = [np.searchsorted(edges, features[:, column], "right") for column, edges in enumerate(self.coarse)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow regression tree over the cells of a table of one or two axes."""
    def value(part):
        return gradient[part].sum() / (weight[part].sum() + 1)

    def grow(part: tuple[slice, ...], left: int) -> None:
        best, cut = 1e-6, None
        whole = gradient[part].sum() ** 2 / (weight[part].sum() + 1)
        for axis in range(gradient.ndim) if left else ():
            others = tuple(i for i in range(gradient.ndim) if i != axis)
            g, w = gradient[part].sum(axis=others).cumsum(), weight[part].sum(axis=others).cumsum()
            gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - whole
            gain[(w[:-1] < LEAST_WEIGHT) | (w[-1] - w[:-1] < LEAST_WEIGHT)] = 0
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), (axis, part[axis].start + int(gain.argmax()) + 1)
        if cut is None:
            values[part] = value(part)
            return
        axis, at = cut
        for side in (slice(part[axis].start, at), slice(at, part[axis].stop)):
            grow((*part[:axis], side, *part[axis + 1:]), left - 1)

    values = np.zeros(gradient.shape)
    grow(tuple(slice(0, n) for n in gradient.shape), depth)
    return values


def fit(features: np.ndarray, labels: np.ndarray) -> Model:
    """Boost the tables on labelled rows. Without both labels the score is one smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))

    def cut(bins: int) -> list[np.ndarray]:
        at = np.linspace(0, 1, bins + 1)[1:-1]
        return [np.unique(np.quantile(column, at)) if len(column) else np.zeros(0) for column in features.T]

    edges, coarse = cut(BINS), cut(PAIR_BINS)
    tables = [np.zeros(len(e) + 1) for e in edges]
    places = [np.searchsorted(e, column, "right") for e, column in zip(edges, features.T)]
    total = np.full(len(labels), start)

    def sums(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return (np.bincount(place, labels - chance, size).reshape(shape),
                np.bincount(place, chance * (1 - chance), size).reshape(shape))

    for _ in range(ROUNDS if 0 < labels.sum() < len(labels) else 0):
        for table, place in zip(tables, places):
            step = RATE * tree(*sums(place, table.shape), depth=2)
            table += step
            total += step[place]
    near = [np.searchsorted(e, column, "right") for e, column in zip(coarse, features.T)]
    grids = {}
    for a, b in combinations(range(features.shape[1]), 2):
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        gradient, weight = sums(near[a] * shape[1] + near[b], shape)
        grids[a, b] = float((gradient ** 2 / (weight + 1)).sum()), shape
    chosen = sorted(grids, key=lambda pair: -grids[pair][0])[:PAIRS]
    pairs = {pair: np.zeros(grids[pair][1]) for pair in chosen}
    for _ in range(PAIR_ROUNDS if 0 < labels.sum() < len(labels) else 0):
        for (a, b), table in pairs.items():
            place = near[a] * table.shape[1] + near[b]
            step = RATE * tree(*sums(place, table.shape), depth=3)
            table += step
            total += step.ravel()[place]
    return Model(start, edges, tables, coarse, pairs)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> Model:
    """Fit the model on about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad; nulls are left out). The bound keeps
    the sample small enough to send to every executor and to fit on one machine.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(max(1, known.count()))) < rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(list(describe(batch.column(0)))), batch.column(1)], ["features", "quality"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality") \
        .mapInArrow(features, "features array<double>, quality int").toArrow()
    table = np.array(sample["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(table, sample["quality"].to_numpy().astype(float))


def quality_score(text: Column, model: Model) -> Column:
    """Probability that a text is of good quality, read whole; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        _, offsets = text_bytes(texts)
        parts = [model.score(describe(texts.slice(a, b - a))) for a, b in spans(offsets, 1 << 24)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
