"""Phrases that occur more often than their words let expect, found in sorted streams of counts.

Blocks of text count their runs of one to three words and sort them by first, second and
third word. Equal runs of all blocks meet in a part that a checksum of the words names, so
that no word or word pair, however common, fills a part of its own. Those that are frequent
enough make one stream of counts. It is laid out twice: in prefix order, where a phrase
stands next to its beginnings, and in suffix order, where it stands next to its endings.
Merge joins walk both orders in step and give every phrase the counts of its left and right
parts, and every pair of words its most frequent extension.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import durable
from starloom.llm.lm_scoring import packed, unpacked
from starloom.llm.words import mixed

BLOCK_WORDS = 2_000_000
PART_BYTES = 24 << 20  # text whose runs meet in one part
SPAN_BYTES = 1 << 20
SHARES = 256  # shares of a language's phrases that are ranked on their own first
UNKNOWN_LANGUAGE = "und"
NOTHING, BREAK = 0, 1  # numbers of the empty word and of a border between pieces
BORDERS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\x09", b"\n" * 10 + b" ")


def piece_spans(text: bytes) -> Iterator[bytes]:
    """A lower-cased text in spans of about a megabyte that end between pieces; borders become line ends, tabs spaces."""
    text, start = text.lower().translate(BORDERS), 0
    while start < len(text):
        end = text.find(b"\n", start + SPAN_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def counted_runs(first: np.ndarray, second: np.ndarray, third: np.ndarray, counts: np.ndarray | None = None) -> list[np.ndarray]:
    """The different (first, second, third) in order, with the number of times or the sum of ``counts``."""
    size = int(max(part.max(initial=0) for part in (first, second, third))) + 1
    if size ** 3 < 2 ** 63:
        keys = (first.astype(np.int64) * size + second) * size + third
        if counts is None:
            keys, totals = np.unique(keys, return_counts=True)
        else:
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, totals = keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts
        return [keys // size // size, keys // size % size, keys % size, totals]
    order = np.lexsort((third, second, first))
    parts = [part[order] for part in (first, second, third)]
    starts = np.flatnonzero(np.append(True, np.any([part[1:] != part[:-1] for part in parts], axis=0)))
    totals = np.add.reduceat(np.ones(len(first), np.int64) if counts is None else counts[order], starts)
    return [*(part[starts] for part in parts), totals]


class Block:
    """Words of several texts, numbered, per language."""

    def __init__(self) -> None:
        numbers = count()
        self.number: defaultdict[bytes, int] = defaultdict(numbers.__next__)
        self.number[b""], self.number[b"\n"]
        self.words: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str | None, span: bytes) -> None:
        found = np.array([self.number[word] for word in span.replace(b"\n", b" \n ").split(b" ")], np.int32)
        self.words[UNKNOWN_LANGUAGE if lang is None else lang] += [found[found != NOTHING], np.array([BREAK], np.int32)]
        self.size += len(found)

    def rows(self, parts: int) -> Iterator[dict]:
        """The block's runs, one per language and part: its words and, sorted, its phrases by word numbers with their counts."""
        names = np.array(list(self.number), object)
        sums = np.array([crc32(word) for word in self.number], np.uint64)
        for lang, spans in self.words.items():
            words = np.concatenate([*spans, np.full(2, BREAK, np.int32)])
            first, second, third = words[:-2], words[1:-1], words[2:]
            one, two = first != BREAK, (first != BREAK) & (second != BREAK)
            three, none = two & (third != BREAK), np.zeros(len(first), np.int32)
            columns = counted_runs(np.concatenate([first[one], first[two], first[three]]),
                                   np.concatenate([none[one], second[two], second[three]]),
                                   np.concatenate([none[one], none[two], third[three]]))
            if not len(columns[0]):
                continue
            a, b, c = (sums[column] for column in columns[:3])
            part_of = mixed(mixed(mixed(a) + b) + c) % np.uint64(parts)
            for part in np.unique(part_of).tolist():
                *runs, counts = (column[part_of == part] for column in columns)
                used, local = np.unique(np.concatenate(runs), return_inverse=True)
                yield {"lang": lang, "part": part, "words": pa.compress(b"\n".join(names[used].tolist()), codec="zstd", asbytes=True),
                       "size": int(sum(map(len, names[used])) + len(used) - 1),
                       "runs": [packed(np.diff(local[:len(counts)], prepend=0)), packed(local[len(counts):2 * len(counts)]),
                                packed(local[2 * len(counts):])], "counts": packed(counts)}


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase (up to three words) and n, its occurrences, if at least ``least``; the row without phrase counts all words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    schema = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("words", pa.binary()), ("size", pa.int64()),
                        ("runs", pa.list_(pa.binary())), ("counts", pa.binary())])

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for span in piece_spans((text.as_py() or "").encode()):
                    block.add(lang, span)
                    if block.size >= BLOCK_WORDS:
                        yield from (pa.RecordBatch.from_pylist([row], schema) for row in block.rows(parts))
                        block = Block()
        yield from (pa.RecordBatch.from_pylist([row], schema) for row in block.rows(parts))

    def total(table: pa.Table) -> pa.Table:
        words = [pa.decompress(data.as_py(), size, codec="zstd", asbytes=True).split(b"\n")
                 for data, size in zip(table["words"], table["size"].to_pylist())]
        ends = np.cumsum([0, *map(len, words)])
        known = pa.chunked_array([pa.array(run, pa.binary()) for run in words]).combine_chunks().dictionary_encode()
        # Number 0 stays the empty word's, which sorts a phrase before its continuations.
        number = known.indices.to_numpy() + 1
        number[known.dictionary.to_numpy(zero_copy_only=False)[number - 1] == b""] = 0
        columns = []
        for nth in range(3):
            local = [unpacked(runs[nth].as_py()).astype(np.int64) for runs in table["runs"]]
            local = map(np.cumsum, local) if nth == 0 else local
            columns.append(np.concatenate([number[start + run] for start, run in zip(ends, local)]))
        *columns, counts = counted_runs(*columns, np.concatenate([unpacked(run.as_py()) for run in table["counts"]]).astype(np.int64))
        all_words, often = int(counts[columns[1] == 0].sum()), counts >= least
        names = np.array([b"", *known.dictionary.to_pylist()], object)
        phrases = [b" ".join(filter(None, words)).decode() for words in zip(*(names[column[often]] for column in columns))]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * (len(phrases) + 1), pa.string()),
                         "phrase": pa.array([None, *phrases], pa.string()), "n": np.append(all_words, counts[often])})

    runs = docs.select("lang", "text").mapInArrow(
        count_blocks, "lang string, part long, words binary, size long, runs array<binary>, counts binary")
    return runs.groupBy("lang", "part").applyInArrow(total, "lang string, phrase string, n long")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, covered: int = 50) -> DataFrame:
    """The strongest phrases of two and three words of every language.

    A-Z count as a-z; phrases end at ``.,;:!?`` and line ends; words are divided by spaces
    and tabs. A phrase that occurs a >= ``least`` times is cut in two where that makes its
    score floor(1000000 * a * a / (l * r)) lowest, l and r being the occurrences of its left
    and right part. A pair of words is left out if a phrase of three words holds it and
    occurs at least ``covered`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score for the first
    ``most`` phrases of each language by score, then a, then the phrase's bytes. A null lang
    counts as ``und``, a null text as empty. Repeated rows count each. Other columns are not
    read. An empty table gives an empty result.
    """
    counts = durable(phrase_counts(docs, least))
    stream = counts.where(F.col("phrase").isNotNull())
    words = counts.where(F.col("phrase").isNull()).groupBy("lang").agg(F.sum("n").alias("n"))
    split = F.split("phrase", " ")
    phrases = stream.where(F.size(split) > 1).select(
        "lang", "phrase", F.col("n").alias("a"), split[0].alias("first"), F.element_at(split, -1).alias("last"),
        F.array_join(F.slice(split, F.lit(1), F.size(split) - 1), " ").alias("head"),
        F.array_join(F.slice(split, F.lit(2), F.size(split) - 1), " ").alias("tail"))

    def beside(df: DataFrame, part: str) -> DataFrame:
        """Walk ``df`` and the stream in the order of one part of the phrases; adds that part's count as ``n_<part>``."""
        return df.join(stream.select("lang", F.col("phrase").alias(part), F.col("n").alias(f"n_{part}")).hint("merge"), ["lang", part])

    for part in ("first", "head", "last", "tail"):
        phrases = beside(phrases, part)
    extended = phrases.where(F.size(F.split("phrase", " ")) == 3) \
        .select("lang", F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(extended.hint("merge"), ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    def cut(after: int, left: str, right: str) -> Column:
        a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", left, right))
        score = F.call_function("div", (a * a).cast("decimal(38,0)") * F.lit(1000000).cast("decimal(7,0)"), l * r)
        return F.struct(score.alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))

    lowest = F.least(cut(1, "n_first", "n_tail"), cut(2, "n_head", "n_last"))
    scored = phrases.withColumn("cut", lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score") \
        .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    # The best of each share first, so that no task ranks all phrases of a language.
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return scored.join(words, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
