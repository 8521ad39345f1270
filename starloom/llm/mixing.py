"""Mixing the sources of a corpus to target weights.

Each source's documents are put in a random order and seen as one stream of words. A
source contributes the first ``target`` words of that stream; where the target exceeds
the source, the stream starts over. The contributions are cut into blocks of equal
length, and a splitting tree deals every source's exact number of blocks out among the
output shards: at each node the blocks of the left half are one multivariate
hypergeometric draw from those of the node. Every shard is thus a fair sample of the
mix, shards differ by at most one block, and no block is dealt twice.

Only one row per source is held by the driver: the table of weights that the caller
steers. Positions in a stream come from sums over random runs of about sqrt(n)
documents, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import ceil, gcd, isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import WORD, durable, row_key, word_count

BLOCKS_PER_SHARD = 4096


def rotating_weights(sources: Iterable[str | None], cycle: tuple[int, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights that repeat ``cycle`` over the sources in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: float(cycle[i % len(cycle)]) for i, source in enumerate(ordered)}


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most_repeats: float = 2.0) -> dict[str | None, float]:
    """Share ``total`` words by weight; a source gives at most ``most_repeats`` times its size.

    What a full source cannot give is shared again by weight among the others. A source
    without a weight gets nothing.
    """
    targets = {source: 0.0 for source in sizes}
    open_sources = {s for s in sizes if weights.get(s, 0) > 0}
    left = float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most_repeats * sizes[s]}
        if not full:
            targets.update({s: left * weights[s] / weight for s in open_sources})
            break
        targets.update({s: most_repeats * sizes[s] for s in full})
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def rotating_targets(sizes: dict[str | None, int], share: float = 1.5) -> dict[str | None, float]:
    """Share ``share`` times the corpus by rotating weights."""
    return source_targets(sizes, rotating_weights(sizes), share * sum(sizes.values()))


def raised_targets(sizes: dict[str | None, int], most_repeats: float = 2.0) -> dict[str | None, float]:
    """Equal weights as far as whole passes allow: no source loses words, small ones repeat towards the largest."""
    largest = max(sizes.values(), default=0)
    return {source: min(most_repeats * size, float(largest)) for source, size in sizes.items()}


def split_blocks(quotas: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks out among the shards; returns counts[source, shard]."""
    counts = np.zeros((len(quotas), shards), dtype=np.int64)
    total = int(sum(quotas))

    def split(blocks: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            counts[:, first] = blocks
            return
        middle = (first + last) // 2
        in_left = total * middle // shards - total * first // shards
        left = rng.multivariate_hypergeometric(blocks, in_left, method="marginals")
        split(left, first, middle)
        split(blocks - left, middle, last)

    if quotas:
        split(np.asarray(quotas, dtype=np.int64), 0, shards)
    return counts


def plan_mix(docs: DataFrame, targets: Callable[[dict], dict] = rotating_targets, shards: int = 64,
             seed: int = 7, whole: bool = False) -> DataFrame:
    """One row per document with the words that the mix takes from it and where they go.

    ``targets`` makes the words wanted from each source out of the words that each has.

    Returns doc_id, source, size (words), source_size, target (of the source), taken
    (words, repeats counted) and draws: per repeat its number, shard, place (a random
    number to sort the shard by) and words, and key (of the row: doc_id, source and a digest
    of the text). The last document of a source's share may be
    taken in part, so that sources meet their targets to the word; with ``whole`` it is taken
    whole or not at all, whichever is nearer to the target. Null and empty texts
    have no words and are never drawn. A null source is a source of its own. Equal seeds
    give equal mixes. Rows that repeat doc_id, source and text count as one document;
    different texts may share a doc_id or have none. An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    sized = durable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key(F.col("text"), "source").alias("key"))
                    .dropDuplicates(["key"]).withColumn("place", F.xxhash64(F.lit(seed), "key")))
    found = {r.source: (r.words, r.n) for r in sized.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    sizes = {source: words for source, (words, _) in found.items()}
    wanted = targets(sizes)
    names = sorted(found, key=lambda s: (s is None, s or ""))
    words = [round(wanted[s]) for s in names]
    passes = max([1, *(ceil(w / sizes[s]) for s, w in zip(names, words) if sizes[s])])
    block = max(1, ceil(sum(words) / (shards * BLOCKS_PER_SHARD)))
    quotas = [ceil(w / block) for w in words]
    ends = split_blocks(quotas, shards, np.random.default_rng(seed)).cumsum(axis=1)
    table = spark.createDataFrame(
        [(s, sizes[s], float(wanted[s]), w, q, _step(q), isqrt(found[s][1]) + 1, [int(x) for x in e])
         for s, w, q, e in zip(names, words, quotas, ends, strict=True)],
        "of string, source_size long, target double, words long, blocks long, step long, runs long, ends array<long>")

    placed = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("run", F.pmod(F.shiftright("place", 16), F.col("runs")))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("source", "run").agg(F.sum("size").alias("run_size")) \
        .select(F.col("source").alias("of"), F.col("run").alias("nth"),
                F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_start"))
    inside = Window.partitionBy("source", "run").orderBy("place", "key") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("nth"))) \
        .withColumn("start", F.col("start") + F.col("run_start"))

    def draw(repeat):
        first = F.col("start") + repeat * F.col("source_size")
        drawn = F.greatest(F.lit(0), F.least("size", F.col("words") - first))
        if whole:
            drawn = F.when(drawn * 2 >= F.col("size"), F.col("size")).otherwise(0)
        nth = F.pmod(F.floor(first / block) * F.col("step"), F.greatest("blocks", F.lit(1)))
        return F.struct(repeat.alias("repeat"),
                        F.size(F.filter("ends", lambda end: end <= nth)).alias("shard"),
                        F.xxhash64(F.lit(seed), F.col("place"), repeat).alias("place"),
                        drawn.alias("words"))

    repeats = F.sequence(F.lit(0), F.lit(passes - 1))
    draws = F.filter(F.transform(repeats, draw), lambda d: d["words"] > 0)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return placed.withColumn("draws", draws).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "draws", "key")


def _step(blocks: int) -> int:
    """A stride that visits all blocks once, far apart: the permutation of a source's blocks."""
    step = max(1, round(blocks * 0.618))
    while gcd(step, max(1, blocks)) != 1:
        step += 1
    return step


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, plus mix_shard and mix_place.

    A document appears once per draw; where only part of it is drawn, its text holds that
    many words, joined by single spaces. :func:`shuffled` puts the result in order. Columns of
    ``docs`` named like the new ones are replaced. Options are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, **options)
    drawn = plan.select("key", F.col("size").alias("whole"), F.explode("draws").alias("draw"))
    kept = [c for c in docs.columns if c not in ("mix_shard", "mix_place")]
    rows = docs.select(F.struct(*kept).alias("row"), row_key(F.col("text"), "source").alias("key")).dropDuplicates(["key"])
    part = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("draw.words").cast("int")), " ")
    text = F.when(F.col("draw.words") < F.col("whole"), part).otherwise(F.col("row.text")).alias("text")
    return rows.join(drawn, "key").select(*[text if c == "text" else F.col("row")[c].alias(c) for c in kept],
                                          F.col("draw.shard").alias("mix_shard"), F.col("draw.place").alias("mix_place"))


def shuffled(mixed: DataFrame) -> DataFrame:
    """The mixed corpus in the order to train in: by shard, and at random inside it.

    Each shard goes to several tasks, by its places, so that large ones fit.
    """
    return mixed.repartition("mix_shard", F.shiftright("mix_place", 58)).sortWithinPartitions("mix_shard", "mix_place")
