"""Nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks meets in one task. A
vector is stored there as int8 codes with one scale, and one matrix product of the codes
gives all distances of the pair of blocks up to a known error: the lengths of both
rounding errors bound it. Candidates whose smallest possible distance exceeds the k-th
smallest certain distance drop out; the few others are measured again on the original
vectors in double precision. A heap keeps the k nearest of each block, and those of all
blocks are merged in the end. Results are exact.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGEST_BLOCK = 32_768
BLOCK_BYTES = 32 << 20  # of vectors in double precision
SMALLEST_BLOCK = 2_048
PRODUCT_ROWS = 256


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each row, and the length of its rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((vectors - codes * scale[:, None]) ** 2).sum(axis=1))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1).astype(np.float64)


def nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k nearest of one block of candidates, for each query of one block."""
    query_ids, wanted = _matrix(queries)
    ids, vectors = _matrix(candidates)
    out: list[tuple[int, int, float]] = []
    if len(query_ids) and len(ids):
        # Equal vectors share one distance; a query needs k of them at most, and perhaps itself.
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        rows = np.ascontiguousarray(vectors + 0.0).view(f"V{vectors.shape[1] * 8}").ravel()
        _, firsts, groups = np.unique(rows, return_index=True, return_inverse=True)
        vectors, by_group = vectors[firsts], np.argsort(groups, kind="stable")
        ends = np.cumsum(np.bincount(groups))
        starts = ends - np.bincount(groups)

        exact = np.float32 if vectors.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
        codes, scale, error = quantised(vectors)
        query_codes, query_scale, query_error = quantised(wanted)
        length = (codes.astype(np.float64) ** 2).sum(axis=1) * scale ** 2
        query_length = (query_codes.astype(np.float64) ** 2).sum(axis=1) * query_scale ** 2
        codes = codes.astype(exact).T
        for at in range(0, len(wanted), PRODUCT_ROWS):
            part = slice(at, at + PRODUCT_ROWS)
            product = query_codes[part].astype(exact) @ codes
            squares = query_length[part, None] + length - 2 * product * (query_scale[part, None] * scale)
            distance = np.sqrt(np.maximum(squares, 0))
            slack = (query_error[part, None] + error) + 1e-6 * (1 + distance)
            certain = distance + slack
            limit = np.partition(certain, k, axis=1)[:, k] if certain.shape[1] > k + 1 else np.full(len(certain), np.inf)
            for i, near in enumerate(distance - slack <= limit[:, None]):
                near = np.flatnonzero(near)
                gaps = vectors[near] - wanted[at + i]
                scores = np.sqrt((gaps * gaps).sum(axis=1))
                own = query_ids[at + i]
                nearest = heapq.nsmallest(k, (
                    (score, other) for group, score in zip(near, scores.tolist())
                    for other in ids[by_group[starts[group]:min(ends[group], starts[group] + k + 1)]].tolist() if other != own))
                out += [(own, other, score) for score, other in nearest]
    columns = list(zip(*out)) or [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(rows: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query row, by Euclidean distance: query_id, rank, id, score.

    Queries are the rows where ``is_query`` holds; every row but the query's own is a
    candidate. Ties go to the smaller key. Vectors that are null or zero, or hold null or
    non-finite components, take no part, and vectors are compared only with those of equal
    length. Rows that repeat key and vector count once. With fewer than ``k`` candidates all are returned; an empty table gives an empty result.
    """
    component = F.col(vector)
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists(component, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), component.alias("vector"), F.size(component).alias("length"),
        is_query.alias("asks"))
    count = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking"), F.max("length").alias("longest")).first()
    largest = max(1, min(LARGEST_BLOCK, BLOCK_BYTES // (8 * (count["longest"] or 1))))
    slots = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(ceil(count["all"] / largest), min(2 * slots, ceil(count["all"] / SMALLEST_BLOCK)), 1)
    query_blocks = max(1, ceil(count["asking"] / largest))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    own, tile = F.xxhash64("id"), ["length", "query_block", "block"]
    def different(rows: DataFrame) -> DataFrame:
        """Each row once: copies would take the places of other neighbours in a block."""
        return rows.select("id", "vector", "length").distinct()

    queries = different(usable.where("asks")).withColumn("query_block", F.pmod(own, F.lit(query_blocks)).cast("int")) \
        .withColumn("block", every(blocks)).select(*tile, "id", "vector")
    candidates = different(usable).withColumn("block", F.pmod(own, F.lit(blocks)).cast("int")) \
        .withColumn("query_block", every(query_blocks)).select(*tile, "id", "vector")
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(
        lambda left, right: nearest_in_block(left, right, k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
