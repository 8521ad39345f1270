"""Near duplicates by SetSketch signatures, verified on whole shingle sets.

1. Each text becomes a SetSketch: per register the smallest of its shingles' hashes, as an
   exponential variate on a scale of exponentially spaced steps. Texts with equal shingle
   sets are merged here, and go on as one.
2. Registers are grouped in bands. Two texts at the sought similarity share a whole band
   with a probability of all but a few millionths. Texts that share one are compared
   by all registers: the counts of larger, smaller and equal registers give the likelihood
   of each similarity, given both set sizes. Only a spanning forest of likely links leaves
   each band, so a group of n copies gives n - 1 rows, not n * n.
3. The connected texts meet once more with their whole shingle sets, and real links are
   those whose exact Jaccard similarity reaches the threshold.

Groups are handled in tiles: a group that is too large for one task is cut into parts, and
every pair of parts meets in one task, so that no link is lost and no task grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import durable, row_key
from starloom.llm.components import connected_components
from starloom.llm.exact_dedup import keep_rows
from starloom.llm.words import distinct, shingles, words

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 45, 5
REGISTERS = BANDS * BAND_REGISTERS
STEP = 1.001  # ratio of neighbouring steps of the register scale
# Similarity that a pair must look less like than the threshold to be dropped unverified.
UNLIKELY = 0.45
TILE_ROWS = 20_000
TILE_SHINGLES = 8_000_000
FACTORS = np.random.default_rng(3).integers(0, 2 ** 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; those of a union are the larger of both."""
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 1024):
        np.minimum(least, np.multiply.outer(FACTORS, keys[at:at + 1024]).min(axis=1), out=least)
    variate = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(variate) / np.log(STEP)), 0, 65535).astype("<u2")


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles (distinct), set_hash and registers of each text; the last two null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, registers = [], [], []
            for part in words(batch.column(1)):
                found, offsets = shingles(part, SHINGLE_WORDS)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    one = distinct(found[a:b])
                    sizes.append(len(one))
                    hashes.append(_set_hash(one) if len(one) else None)
                    registers.append(sketch(one).tobytes() if len(one) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
                                   pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_hash", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, registers binary")


def _set_hash(hashes: np.ndarray) -> bytes:
    turned = hashes * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.array([hashes.sum(), np.bitwise_xor.reduce(turned ^ (turned >> np.uint64(31)))], np.uint64).tobytes()


def tiled(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """Give each row the tiles it meets others in: one per pair of its group's ``parts`` parts."""
    part = F.pmod(F.xxhash64("doc_id"), parts)
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                        lambda other: F.least(part, other) * parts + F.greatest(part, other))
    return rows.withColumn("tile", F.explode(tiles))


def by_group(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to batches in which every group of ``keys`` is complete and its rows lie together."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            cut = group_starts(table, keys)[-1] if table.num_rows else 0
            if cut:
                yield from work(table.slice(0, cut)).to_batches()
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield from work(held).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(stream, schema)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def forest(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Spanning forest of ``count`` items, where ``linked(i, others)`` says which others i links with.

    Items reached once are not compared again, so a group of copies costs little more than
    one comparison each.
    """
    links, rest = [], np.arange(count)
    while len(rest):
        ahead, rest = [int(rest[0])], rest[1:]
        while ahead and len(rest):
            item = ahead.pop()
            hit = linked(item, rest)
            links += [(item, int(other)) for other in rest[hit]]
            ahead += rest[hit].tolist()
            rest = rest[~hit]
    return links


def _edges(table: pa.Table, links: list[tuple[int, int]]) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def likely_links(table: pa.Table, threshold: float, keys: list[str]) -> pa.Table:
    """Links between texts of one band that are likelier to reach ``threshold`` than UNLIKELY."""
    starts = np.append(group_starts(table, keys), table.num_rows)
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
    sizes = table["n_shingles"].to_numpy().astype(float)
    links = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a < 2:
            continue
        own, size = registers[a:b], sizes[a:b]

        def linked(i, others, own=own, size=size):
            theirs = own[others]
            more, less = (own[i] > theirs).sum(axis=1), (own[i] < theirs).sum(axis=1)
            share = size[i] / (size[i] + size[others])
            gain = (REGISTERS - more - less) * np.log(threshold / UNLIKELY)
            for count, mine in ((more, share), (less, 1 - share)):
                # Probability that this side alone holds the smallest hash, for either similarity.
                near, far = (np.maximum(mine - (1 - mine) * j, 1e-3) for j in (threshold, UNLIKELY))
                gain = gain + count * np.log(near / far)
            return gain >= 0

        links += [(a + i, a + j) for i, j in forest(b - a, linked)]
    return _edges(table, links)


def exact_links(table: pa.Table, percent: int, keys: list[str]) -> pa.Table:
    """Links whose Jaccard similarity on whole shingle sets is at least ``percent`` hundredths."""
    starts = np.append(group_starts(table, keys), table.num_rows)
    sets = []
    for part in words(table["text"]):
        found, offsets = shingles(part, SHINGLE_WORDS)
        sets += [distinct(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    links = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a < 2:
            continue
        sizes = np.array([len(s) for s in sets[a:b]])
        values, numbers = np.unique(np.concatenate(sets[a:b]), return_inverse=True)
        ends = np.cumsum(sizes)
        mine = np.zeros(len(values), bool)

        def linked(i, others, sizes=sizes, numbers=numbers, ends=ends, mine=mine):
            hit = np.zeros(len(others), bool)
            close = np.flatnonzero((100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])))
            if len(close) == 0:
                return hit
            own = numbers[ends[i] - sizes[i]:ends[i]]
            mine[own] = True
            near = others[close]
            shared = np.array([np.count_nonzero(mine[numbers[ends[j] - sizes[j]:ends[j]]]) for j in near])
            mine[own] = False
            hit[close] = 100 * shared >= percent * (sizes[i] + sizes[near] - shared)
            return hit

        links += [(a + i, a + j) for i, j in forest(b - a, linked)]
    return _edges(table, links)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The near-duplicate group of every document.

    Texts are sets of five-word shingles (all words as one where there are fewer), and are
    linked at a Jaccard similarity of ``percent`` hundredths or more. Returns per row of
    ``docs``: doc_id, n_shingles, component_id (smallest doc_id reachable over links) and
    kept (doc_id is the component_id). Texts that are null or hold no word link with
    nothing. Rows that repeat a doc_id should hold one text; one without a doc_id links only
    with equal texts. An empty table gives an empty result.
    """
    signed = durable(signatures(docs))
    classes = durable(signed.where("set_hash is not null").groupBy("set_hash", "n_shingles", "registers")
                      .agg(F.min("doc_id").alias("class_id")))
    members = signed.select("doc_id", "n_shingles", "set_hash") \
        .join(classes.select("set_hash", "n_shingles", "class_id"), ["set_hash", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))
    unique = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "registers")

    width = 2 * BAND_REGISTERS
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    banded = unique.select("doc_id", "registers", band.alias("band")).select(
        "doc_id", F.xxhash64(F.substring("registers", F.col("band") * width + 1, F.lit(width)), "band").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meeting = tiled(banded.join(shared, "bucket"), "bucket", F.floor((F.col("n") - 1) / TILE_ROWS) + 1)
    keys = ["bucket", "tile"]
    likely = by_group(meeting.select("doc_id", *keys).join(unique.select("doc_id", "n_shingles", "registers"), "doc_id"), keys,
                      lambda table: likely_links(table, percent / 100, keys), "a long, b long")

    crowds = durable(connected_components(likely).withColumnRenamed("node", "doc_id"))
    weight = crowds.join(unique.select("doc_id", "n_shingles"), "doc_id").groupBy("component") \
        .agg(F.sum("n_shingles").alias("weight"))
    keys = ["component", "tile"]
    crowded = tiled(crowds.join(weight, "component"), "component", F.floor(F.col("weight") / TILE_SHINGLES) + 1)
    texts = crowded.select(F.col("doc_id").alias("of"), *keys).join(docs.select("doc_id", "text"), F.col("of") == F.col("doc_id")) \
        .select("doc_id", *keys, "text")
    links = by_group(texts, keys, lambda table: exact_links(table, percent, keys), "a long, b long")

    linked = connected_components(links).select(F.col("node").alias("class_id"), "component")
    component = F.coalesce("component", "class_id")
    return members.join(linked, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id, all columns as they were.

    Texts are grouped under a hash of doc_id and text, so that different ones may share a
    doc_id or have none. Rows that repeat both count as one.
    """
    key, name = row_key(F.col("text")), F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"), percent).select(F.col("doc_id").alias("name"), "component_id")
    wanted = docs.select(name.alias("name"), key.alias("key")).distinct().join(groups.distinct(), "name") \
        .groupBy("component_id").agg(F.min("key").alias("key"))
    return keep_rows(docs, key, wanted)
