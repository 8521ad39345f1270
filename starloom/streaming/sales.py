"""Streaming load of the sales-line fact from arriving order lines and order states.

Order lines and order state changes arrive as two file streams. The dimensions they
bind to are stored when the stream starts, and each micro-batch reads the newest stored
ones, so :meth:`SalesStream.store_dimensions` brings new extracts into a running stream.
Each micro-batch:

1. stores its lines and its state rows under ``batch_id=<n>`` of two
   append-only logs (``_lines`` and ``_orders``);
2. finds the orders it touches (new lines or new states) and recomputes the
   fact rows of every known line of those orders, bound to the dimension
   versions valid on the order date and carrying the order's latest state;
3. stores those rows, and a tombstone for any touched line that no longer
   binds, under ``batch_id=<n>`` of the fact log.

Every write replaces only its own ``batch_id`` partitions, so a micro-batch
replayed after a failure rewrites the same files, and the checkpoint keeps
the stream's progress across a stop and restart. The line and state logs are
also partitioned by a hash bucket of ``order_id``: a micro-batch lists the
buckets it touches (at most ``ORDER_BUCKETS`` small integers) and reads only
those partitions of the logs instead of the whole history. The fact is read back as
the latest row per ``line_id`` (an upsert log), which
makes late lines and late state changes take effect whenever they arrive.

The fact log grows with every batch that touches a line. :meth:`SalesStream.compact`
writes the current fact as a snapshot by month; from then on readers take the snapshot and
later batches only. The stream may run meanwhile: only batches that its checkpoint lists
as finished are compacted, and a reader switches when the snapshot is complete. The
superseded batches are no longer read; delete them with the storage's retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import dec
from starloom.operators.latest import first_rows, latest_per_key
from starloom.plans import facts as fx
from starloom.plans.warehouse import Warehouse
from starloom.sources.catalog import SourceSet
from starloom.sources.schemas import ORDER_HEADERS, ORDER_LINES
from starloom.sources.sinks import PARTITION_COL, clustered, read_snapshot, read_table, table_path, with_month, write_snapshot

BATCH_COL = "batch_id"
BUCKET_COL = "order_bucket"
COMPACTED_COL = "compacted_to"
DIMENSIONS = {"dim_product", "dim_customer", "dim_employee"}
ORDER_BUCKETS = 64


def _write_batch(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, BATCH_COL).parquet(path))


def order_bucket(buckets: int = ORDER_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias(BUCKET_COL)


def _envelope(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Both streams in one frame, tagged by kind, so one query sees them in one order."""
    tagged_lines = lines.withColumn("_kind", F.lit("line")).withColumnRenamed("order_id", "_line_order")
    tagged_states = states.withColumn("_kind", F.lit("state"))
    return tagged_lines.unionByName(tagged_states, allowMissingColumns=True)


class SalesStream:
    """The streaming sales-fact load writing under ``target``.

    A micro-batch takes at most ``files_per_batch`` files of each stream, so
    the first run over a long history is cut into batches of bounded size.
    """

    def __init__(self, spark: SparkSession, source_root: str, target: str, files_per_batch: int = 200):
        self.spark = spark
        self.src = SourceSet(spark, source_root)
        self.target = target
        self.files_per_batch = files_per_batch

    @property
    def lines_log(self) -> str:
        return table_path(self.target, "_lines")

    @property
    def orders_log(self) -> str:
        return table_path(self.target, "_orders")

    @property
    def fact_log(self) -> str:
        return table_path(self.target, "fact_sales")

    @property
    def compacted(self) -> str:
        return table_path(self.target, "fact_sales_compacted")

    def store_dimensions(self) -> None:
        """Build the dimensions from the extracts as they are now and store them for the next micro-batches."""
        built = Warehouse(self.spark, src=self.src)
        for name in DIMENSIONS:
            write_snapshot(built.table(name), table_path(self.target, name))

    def _file_stream(self, path: str, schema) -> DataFrame:
        """A Parquet file stream over the files of a folder (or of a pattern of
        folders), or over one file where ``path`` names a file."""
        reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", self.files_per_batch)
        if self._is_file(path):
            folder, _, name = path.rstrip("/").rpartition("/")
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(path)

    def _is_file(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        found = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
        return bool(found) and len(found) == 1 and found[0].isFile()

    def input_stream(self, lines_path: str, states_path: str) -> DataFrame:
        lines = self._file_stream(lines_path, ORDER_LINES)
        states = self._file_stream(states_path, ORDER_HEADERS)
        return _envelope(lines, states)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (idempotent for a given ``batch_id``)."""
        spark = self.spark
        tag = F.lit(batch_id).cast("long").alias(BATCH_COL)
        lines = batch.filter(F.col("_kind") == "line").select(
            "line_id", F.col("_line_order").alias("order_id"), "product_id", "quantity", "unit_price",
            "tax_rate_pct").dropDuplicates(["line_id"])
        states = batch.filter(F.col("_kind") == "state").select(*ORDER_HEADERS.fieldNames())
        _write_batch(lines.select("*", order_bucket(), tag), self.lines_log, BUCKET_COL)
        _write_batch(states.select("*", order_bucket(), tag), self.orders_log, BUCKET_COL)

        touched = lines.select("order_id").unionByName(states.select("order_id")).distinct() \
            .select("order_id", order_bucket())
        keys = [BUCKET_COL, "order_id"]
        buckets = [r[0] for r in touched.select(BUCKET_COL).distinct().collect()]
        in_buckets = F.col(BUCKET_COL).isin(buckets)
        all_lines = read_table(spark, self.lines_log).filter(in_buckets).drop(BATCH_COL)
        all_states = read_table(spark, self.orders_log).filter(in_buckets).drop(BATCH_COL)
        lines_of_touched = first_rows(all_lines.join(touched, keys, "left_semi").drop(BUCKET_COL), ["order_id", "line_id"],
                                      F.col("line_id"), clustered_by=["order_id"])
        states_of_touched = all_states.join(touched, keys, "left_semi") \
            .select("order_id", "changed_at", *fx.ORDER_COLS)
        orders = latest_per_key(states_of_touched, ["order_id"], "changed_at")

        wh = Warehouse(spark, src=self.src, path=self.target, stored=DIMENSIONS)
        rows = fx.fact_sales_as_of(lines_of_touched, orders, wh.dim_product, wh.dim_customer,
                                   wh.dim_employee, wh.dim_tax)
        bound = rows.withColumn("_deleted", F.lit(False))
        gone = lines_of_touched.select("line_id").join(rows.select("line_id"), "line_id", "left_anti") \
            .withColumn("_deleted", F.lit(True))
        _write_batch(bound.unionByName(gone, allowMissingColumns=True).select("*", tag), self.fact_log)

    def start(self, lines_path: str, states_path: str, available_now: bool = True) -> StreamingQuery:
        self.store_dimensions()
        writer = (self.input_stream(lines_path, states_path).writeStream
                  .foreachBatch(self.process_batch)
                  .option("checkpointLocation", table_path(self.target, "_checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def _finished_batch(self) -> int | None:
        """The newest batch that the checkpoint lists as finished."""
        files = self.spark._jvm.org.apache.hadoop.fs
        place = files.Path(table_path(self.target, "_checkpoint/commits"))
        store = place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        names = [entry.getPath().getName() for entry in store.listStatus(place)] if store.exists(place) else []
        return max((int(name) for name in names if name.isdigit()), default=None)

    def _current(self, upto: int | None = None) -> DataFrame | None:
        """One row per line, with its batch: the compacted fact and what later batches, up to ``upto``, changed in it."""
        log = read_table(self.spark, self.fact_log)
        if log is None:
            return None
        if upto is not None:
            log = log.filter(F.col(BATCH_COL) <= upto)
        base = read_snapshot(self.spark, self.compacted)
        first = base and base.select(COMPACTED_COL).first()
        if first:
            log = log.filter(F.col(BATCH_COL) > first[0])
        changed = first_rows(log, ["line_id"], F.col(BATCH_COL).desc(), F.col("_deleted"))
        live = changed.filter(~F.col("_deleted")).select(*fx.SALES_COLUMNS, BATCH_COL)
        return live.unionByName(base.select(*live.columns).join(log.select("line_id"), "line_id", "left_anti")) if first else live

    def fact(self) -> DataFrame | None:
        """The current fact: the latest stored row per line, tombstones removed."""
        current = self._current()
        return current and current.select(*fx.SALES_COLUMNS)

    def compact(self) -> DataFrame:
        """Store every line once, if batches have come in since the last time; returns the stored fact, with its month."""
        upto, base = self._finished_batch(), read_snapshot(self.spark, self.compacted)
        first = base and base.select(COMPACTED_COL).first()
        if upto is not None and (not first or first[0] < upto):
            rows = with_month(self._current(upto), "date_key").withColumn(COMPACTED_COL, F.lit(upto).cast("long"))
            write_snapshot(clustered(rows, ["line_id"]), self.compacted, PARTITION_COL)
        return read_snapshot(self.spark, self.compacted)


def stream_sales_load(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Run the stream over the order lines and order states under ``source_root`` until
    all available input is processed, then return the resulting fact."""
    stream = SalesStream(spark, source_root, target)
    query = stream.start(table_path(source_root, "order_lines.parquet"),
                         table_path(source_root, "order_headers.parquet"))
    query.awaitTermination()
    return stream.fact()


def compact_sales_stream(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Compact the streamed fact under ``target``, after taking in what has arrived.

    Returns per order month the stored lines, their orders and their net revenue.
    """
    stream_sales_load(spark, source_root, target)
    stored = SalesStream(spark, source_root, target).compact()
    return stored.groupBy(PARTITION_COL).agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                                             F.sum("net").cast(dec(22)).alias("net"))
