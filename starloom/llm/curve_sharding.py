"""Sharding a table along a Hilbert curve through several of its columns.

Each chosen column is cut into cells that hold about equally many rows, the cells of all
columns together form a grid, and rows are ordered by their cell's place on a Hilbert
curve. Neighbours on the curve are neighbours in the grid, so that each shard spans a
narrow range of every column, and a reader that filters on any of them skips most shards
by their minimum and maximum.

A row's exact rank is the sum of three counts: rows in earlier cells, rows in earlier
random runs of its cell, and rows before it in its run. No task sorts more than one run,
even if a single cell holds most of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import durable

ROWS_PER_RUN = 20_000


def hilbert_steps(dims: int) -> tuple[list[int], list[int]]:
    """Transition table of the curve: for each state and corner, the corner's digit and the next state.

    A state is an entry corner and an axis. The curve visits the corners of a cube in Gray
    code order; inside each corner it is the whole curve again, turned so that it enters
    next to where the previous corner's part left.
    """
    corners = 2 ** dims

    def turn(corner: int, by: int) -> int:
        by %= dims
        return ((corner << by) | (corner >> (dims - by))) & (corners - 1)

    def zeros(number: int) -> int:
        return (number & -number).bit_length() - 1

    digits, following = [], []
    for entry in range(corners):
        for axis in range(dims):
            for corner in range(corners):
                gray = turn(corner ^ entry, -(axis + 1))
                digit = reduce(lambda d, shift: d ^ (gray >> shift), range(1, dims), gray)
                pair = (digit - 1) // 2 * 2 if digit else 0
                leave = zeros(digit + digit % 2) % dims if digit else 0
                digits.append(digit)
                following.append((entry ^ turn(pair ^ (pair >> 1), axis + 1)) * dims + (axis + leave + 1) % dims)
    return digits, following


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place of a grid cell on the Hilbert curve; each coordinate has ``bits`` bits."""
    dims = len(cells)
    digits, following = (F.array(*map(F.lit, table)) for table in hilbert_steps(dims))

    def step(at, shift):
        corner = reduce(lambda total, cell: total * 2 + cell,
                        [F.expr("0")] + [F.call_function("shiftright", cell, shift) % 2 for cell in cells])
        nth = at["state"] * 2 ** dims + corner
        return F.struct(F.get(following, nth).alias("state"),
                        (at["place"] * 2 ** dims + F.get(digits, nth)).alias("place"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step)["place"]


def text_edges(texts: DataFrame, parts: int) -> list[str]:
    """Values of the only column that cut it into ``parts`` of about equally many rows; fewer where one value fills several.

    Whole values are compared, by code point. They are counted first and summed up in ranges, so
    that no task holds all different values.
    """
    counts = texts.toDF("value").dropna().groupBy("value").agg(F.count("*").alias("n"))
    counts = durable(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("n").alias("rows"))  # one row per task
    total = ranges.agg(F.sum("rows")).first()[0] or 1
    ranges = ranges.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value")) + F.col("before")
    passed = [F.floor(rows * parts / total) for rows in (F.col("upto") - F.col("n"), F.col("upto"))]
    found = counts.join(F.broadcast(ranges), "range").withColumn("upto", upto) \
        .select("value", (passed[1] - passed[0]).alias("edges")).where("edges > 0").orderBy("value").collect()
    return [row.value for row in found for _ in range(row.edges)][:parts - 1]


def shard_along_curve(rows: DataFrame, dims: list[str], size: Column, shards: int = 8, balance: str = "rows",
                      key: str = "doc_id", bits: int = 4) -> DataFrame:
    """Deal ``rows`` out into shards that are runs of the Hilbert curve through ``dims``.

    ``balance`` is "rows" (row counts differ by at most one) or "bytes" (sums of ``size``
    are near equal: a row goes where the middle of its size falls). Returns the columns of
    ``rows`` with shard and slot, the place inside the shard from 0. Nulls (and NaN) lie in
    the first cell. Ties on the curve are ordered by a hash of the key, then key and size,
    so reruns agree; rows repeated in full get slots of their own. An empty table gives an
    empty result. Columns of ``rows`` named like the new ones are replaced.
    """
    if balance not in ("rows", "bytes"):
        raise ValueError(f"balance must be rows or bytes, not {balance!r}")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    texts = [i for i, d in enumerate(dims) if isinstance(rows.schema[d].dataType, T.StringType)]
    numbers = [F.col(d) if i in texts else F.nanvl(F.col(d).cast("double"), F.lit(None)) for i, d in enumerate(dims)]
    rows = durable(rows.select(F.struct(*kept).alias("row"), size.cast("long").alias("size"), F.col(key).alias("key"),
                               F.xxhash64(key).alias("hash"), *[n.alias(f"dim{i}") for i, n in enumerate(numbers)]))
    parts = 2 ** bits
    at = [i / parts for i in range(1, parts)]
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size"),
                     *[F.percentile_approx(f"dim{i}", at, 1000).alias(f"dim{i}") for i in range(len(dims)) if i not in texts]).first()
    cells = []
    for i in range(len(dims)):
        edges = text_edges(rows.select(f"dim{i}"), parts) if i in texts else total[f"dim{i}"] or []
        inside = [F.when(F.col(f"dim{i}") > F.lit(e), 1).otherwise(0) for e in edges]
        cells.append(reduce(lambda a, b: a + b, inside, F.lit(0)))
    runs = total["n"] // ROWS_PER_RUN + 1
    rows = rows.select("row", "size", "key", "hash", *[c.alias(f"cell{i}") for i, c in enumerate(cells)]) \
        .withColumn("cell", curve_index([F.col(f"cell{i}") for i in range(len(dims))], bits)) \
        .withColumn("run", F.pmod("hash", F.lit(runs))).select("row", "size", "key", "hash", "cell", "run")

    earlier = (Window.unboundedPreceding, -1)
    per_run = rows.groupBy("cell", "run").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    per_cell = per_run.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))

    def so_far(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(*earlier)), F.lit(0))

    # One row per grid cell at most: a fixed number, whatever the size of the table.
    along = Window.partitionBy(F.lit(0)).orderBy("cell")
    per_cell = per_cell.select("cell", so_far("n", along).alias("cell_rows"), so_far("bytes", along).alias("cell_bytes"))
    in_cell = Window.partitionBy("cell").orderBy("run")
    starts = per_run.select("cell", "run", so_far("n", in_cell).alias("run_rows"),
                            so_far("bytes", in_cell).alias("run_bytes")).join(per_cell, "cell")
    in_run = Window.partitionBy("cell", "run").orderBy("hash", "key", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_run) - 1).withColumn("bytes", so_far("size", in_run)) \
        .join(starts, ["cell", "run"]) \
        .withColumn("rank", F.col("rank") + F.col("run_rows") + F.col("cell_rows")) \
        .withColumn("bytes", F.col("bytes") + F.col("run_bytes") + F.col("cell_bytes"))
    if balance == "rows":
        n = total["n"]
        # In whole numbers: the first rank of shard s is ceil(s * n / shards).
        shard = F.expr(f"cast((rank * {shards}) div {max(1, n)} as int)")
        slot = F.col("rank") - F.expr(f"(shard * cast({n} as bigint) + {shards - 1}) div {shards}")
        return ranked.withColumn("shard", shard).select("row.*", "shard", slot.alias("slot"))
    middle = F.col("bytes") + F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(1, total["size"] or 0)))).cast("int")
    ranked = durable(ranked.withColumn("shard", shard).select("row", "shard", "rank"))
    firsts = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("rank") - F.col("first")).alias("slot"))
