"""Language identification by a convolutional network over bytes.

Texts are cut into windows of equal length. Filters of several widths slide over a
window's bytes, each filter's largest response is kept, and a softmax layer turns these
into a probability per language. The network is trained in numpy on windows of labelled
texts; a text's prediction is the mean over all its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import spans, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CODE = 8
END = 256  # stands for what follows the end of a text
UNDETERMINED = "und"


class Network(NamedTuple):
    """Byte codes, filters (width, code, filter) and their offsets, and the softmax layer."""

    languages: list[str]
    codes: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over the bytes of texts, and the text that each belongs to."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    cut = np.full(first[-1] * WINDOW, END, np.int64)
    cut[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = data
    return cut.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


def responses(network: Network, cut: np.ndarray) -> Iterator[np.ndarray]:
    """Response of every filter at every place of each window, one array per filter width."""
    for filters, offset in zip(network.filters, network.offsets):
        last = WINDOW - len(filters) + 1
        found = np.take(network.codes @ filters[0] + offset, cut[:, :last], axis=0)
        for k, taps in enumerate(filters[1:], 1):
            found += np.take(network.codes @ taps, cut[:, k:last + k], axis=0)
        yield found


def classify(network: Network, cut: np.ndarray) -> np.ndarray:
    """Probability of each language for each window."""
    tops = [np.concatenate([found.max(axis=1) for found in responses(network, cut[at:at + 64])], axis=1)
            for at in range(0, len(cut), 64)]
    tops = np.concatenate(tops) if tops else np.zeros((0, len(network.weights)), np.float32)
    return _softmax(np.maximum(tops, 0) @ network.weights + network.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(cut: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 64,
          rate: float = 0.01, seed: int = 5) -> Network:
    """Fit the network by Adam on labelled windows."""
    rng = np.random.default_rng(seed)
    shapes = [(257, CODE), *[(width, CODE, FILTERS) for width in WIDTHS], *[(FILTERS,)] * len(WIDTHS),
              (FILTERS * len(WIDTHS), len(languages)), (len(languages),)]
    values = [rng.normal(0, 0.3, shape).astype(np.float32) if len(shape) > 1 else np.zeros(shape, np.float32) for shape in shapes]
    n = len(WIDTHS)

    def network() -> Network:
        return Network(languages, values[0], values[1:1 + n], values[1 + n:1 + 2 * n], values[-2], values[-1])

    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1 if len(cut) else 1):
        chosen = rng.integers(0, len(cut), batch)
        part, now = cut[chosen], network()
        found = list(responses(now, part))
        places = np.concatenate([f.argmax(axis=1) for f in found], axis=1)
        tops = np.maximum(np.concatenate([f.max(axis=1) for f in found], axis=1), 0)
        error = _softmax(tops @ now.weights + now.bias)
        error[np.arange(batch), labels[chosen]] -= 1
        error /= batch
        slopes = [np.zeros_like(v) for v in values]
        slopes[-2], slopes[-1] = tops.T @ error, error.sum(axis=0)
        back = (error @ now.weights.T) * (tops > 0)
        for i, width in enumerate(WIDTHS):
            mine = slice(i * FILTERS, (i + 1) * FILTERS)
            slopes[1 + n + i] = back[:, mine].sum(axis=0)
            for k in range(width):
                # Only the byte behind each largest response moves: (window, filter).
                seen = np.take_along_axis(part, places[:, mine] + k, axis=1)
                slopes[1 + i][k] = np.einsum("bfc,bf->cf", now.codes[seen], back[:, mine])
                np.add.at(slopes[0], seen, back[:, mine, None] * now.filters[i][k].T)
        for j, (slope, (mean, square)) in enumerate(zip(slopes, moments)):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            values[j] = values[j] - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network()


def train_language(docs: DataFrame, rows: int = 1_000) -> Network:
    """Train on one window of about ``rows`` documents per language, chosen by a hash of their id.

    ``docs`` has doc_id, text and lang; rows without either are left out. A window lies
    anywhere in its text.
    """
    known = docs.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.xxhash64("doc_id", F.lit("language"))
    start = F.pmod(F.shiftright(place, 8), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    sample = known.join(F.broadcast(counts), "lang").where(F.pmod(place, F.col("n")) < rows) \
        .select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).orderBy("lang", "text").toArrow()
    labels = sample["lang"].to_pylist()
    languages = sorted(set(labels))
    data, offsets = text_bytes(sample["text"])
    starts = offsets[:-1]
    cut, owner = windows(data, offsets)
    cut = cut[np.searchsorted(owner, np.arange(len(starts)))] if len(starts) else cut
    return train(cut, np.array([languages.index(lang) for lang in labels], int), languages)


def language(text: Column, network: Network) -> Column:
    """Struct of lang and score (0 to 1) for a whole text; "und" and 0 if it has no letter or is null."""
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        total = np.zeros((len(texts), max(1, len(network.languages))))
        for first, last in spans(offsets):
            part = offsets[first:last + 1]
            cut, owner = windows(data[part[0]:part[-1]], part - part[0])
            if network.languages:
                np.add.at(total, owner + first, classify(network, cut) * (cut != END).sum(axis=1)[:, None])
        best, size = total.argmax(axis=1), np.maximum(total.sum(axis=1), 1)
        names = np.array(network.languages or [UNDETERMINED], object)[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.minimum(total.max(axis=1) / size, 1))],
                                          ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(unknown)
