"""Scoring texts by a stupid-backoff language model of the whole corpus.

The n-grams of all texts are exploded, counted in tables that are partitioned by hash, and
joined back to the texts, whose scores are sums over their n-grams. To keep this narrow,
texts are handled in blocks of bounded size: a block asks for each of its different
n-grams once, as a run of sorted hashes per partition, and gets back a run with their
counts in all other blocks. However common an n-gram is, a partition sees it once per block.
Most n-grams of several words stand in one block only, so runs travel as compressed
differences and counts, which takes about two thirds of their plain size.

A text's own n-grams are taken off the counts before it is scored, so that it is judged by
the rest of the corpus and not by itself.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import BASE, Words, mixed, words

BLOCK_BYTES = 16 << 20
BACKOFF = 0.4
ALL_WORDS = np.uint64(0)  # the key under which the number of words of the corpus is counted


def ngrams(found: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the hash of the n-gram that ends at each word, and whether there is one."""
    place = np.arange(len(found.hashes)) - np.repeat(found.offsets[:-1], np.diff(found.offsets))
    grams = [found.hashes]
    for length in range(2, order + 1):
        before = np.append(np.zeros(1, np.uint64), grams[-1][:-1])[:len(place)]
        grams.append(mixed(before * BASE + found.hashes + np.uint64(length)))
    return [(gram, place >= length) for length, gram in enumerate(grams)]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of equal rank, as their high bytes are mostly zero."""
    ranks = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(ranks).to_bytes(8, "little") + pa.compress(ranks, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    ranks = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(ranks, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _asked(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a block with their counts, and the number of its words."""
    parts = [np.zeros(0, np.uint64)]
    total = 0
    for found in words(texts):
        total += len(found.hashes)
        parts += [gram[there] for gram, there in ngrams(found, order)]
    grams, counts = np.unique(np.concatenate(parts), return_counts=True)
    return np.append(ALL_WORDS, grams), np.append(total, counts)


def score_block(docs: pa.Table, grams: np.ndarray, counts: np.ndarray, order: int) -> pa.Table:
    """Sum of log scores of each text, given the corpus counts of all n-grams of the block."""
    total, grams, counts = counts[0], grams[1:], counts[1:]
    sizes, scores = [], []
    for found in words(docs["text"]):
        lengths = np.diff(found.offsets)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        others = np.maximum(total - lengths, 1)[owner].astype(float)
        score = -np.log(others) + (order - 1) * np.log(BACKOFF)  # a word that no other text has
        context = others
        for length, (gram, there) in enumerate(ngrams(found, order)):
            at = np.minimum(np.searchsorted(grams, gram), max(0, len(grams) - 1))
            _, same, own = np.unique(owner[there] * len(grams) + at[there], return_inverse=True, return_counts=True)
            left = np.zeros(len(gram))
            left[there] = counts[at[there]] - own[same]
            hit = left > 0
            score[hit] = np.log(left[hit] / context[hit]) + (order - 1 - length) * np.log(BACKOFF)
            # The next length's context ends one word earlier.
            context = np.append(np.ones(1), np.maximum(left, 1)[:-1])[:len(left)]
        sizes += lengths.tolist()
        scores += np.bincount(owner, score, len(lengths)).tolist()
    return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(sizes, pa.int64()), "log_score": pa.array(scores, pa.float64())})


def score_texts(docs: DataFrame, order: int = 3) -> DataFrame:
    """Stupid-backoff score of every text under the n-grams of all other texts.

    Returns per row of ``docs``: doc_id, n_words, log_score (sum of natural logs, 0 without
    words) and mean_log_score (null without words; higher means more usual). An n-gram that
    no other text holds backs off to the next shorter one at a factor of 0.4, in the end to
    one word in the corpus. At the start of a text, n-grams are as long as it allows, and
    count as backed off. Copies count as other texts. Null texts have no words. Rows that
    repeat a doc_id are scored each. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / BLOCK_BYTES) + 1
    bits = max(1, (blocks - 1).bit_length())
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        grams, counts = _asked(table["text"], order)
        parts = (grams >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        starts = np.append(0, cuts)
        return pa.table({"block": pa.array([key[0].as_py()] * len(starts), pa.int32()), "part": parts[starts],
                         "grams": [packed(np.diff(g, prepend=np.uint64(0))) for g in np.split(grams, cuts)],
                         "counts": [packed(c) for c in np.split(counts, cuts)]})

    def tally(table: pa.Table) -> pa.Table:
        runs = [np.cumsum(unpacked(run.as_py()), dtype=np.uint64) for run in table["grams"]]
        counts = np.concatenate([unpacked(run.as_py()) for run in table["counts"]]).astype(np.int64)
        ends = np.cumsum([len(run) for run in runs])[:-1]
        _, same = np.unique(np.concatenate(runs), return_inverse=True)
        others = np.bincount(same, counts)[same].astype(np.int64) - counts
        return pa.table({"block": table["block"], "part": table["part"], "others": [packed(o) for o in np.split(others, ends)]})

    def answer(table: pa.Table, tallied: pa.Table) -> pa.Table:
        grams, counts = _asked(table["text"], order)
        others = np.concatenate([unpacked(run.as_py()) for run in tallied.sort_by("part")["others"]]).astype(np.int64)
        return score_block(table, grams, counts + others, order)

    asked = dealt.groupBy("block").applyInArrow(ask, "block int, part long, grams binary, counts binary")
    tallied = asked.groupBy("part").applyInArrow(tally, "block int, part long, others binary")
    scored = dealt.groupBy("block").cogroup(tallied.groupBy("block")).applyInArrow(
        answer, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
