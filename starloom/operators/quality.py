"""Table-wide data-quality counters.

A database rejects a bad row at write time; here each rule is a set-based
job that counts (and can return) the violating rows, so one pass over a
table checks every rule on it and nothing aborts half-way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_text(columns: list[str]) -> Column:
    """A key's parts as JSON text, instants to the microsecond; NULL where any part is NULL.

    Keys of any types thus share one column, and NULL parts never collide.
    """
    instant = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    exact = {"timestampFormat": instant, "timestampNTZFormat": instant}
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return F.when(known, F.to_json(F.struct(*[F.col(c) for c in columns]), exact))


def key_entries(rows: DataFrame, table: str, keys: list[list[str]]) -> DataFrame:
    """One (table_name, key, value) entry per row and key rule whose parts are all non-NULL."""
    entries = F.array(*[F.struct(F.lit(",".join(k)).alias("key"), key_text(k).alias("value")) for k in keys])
    return rows.select(F.lit(table).alias("table_name"), F.inline(entries)).filter(F.col("value").isNotNull())


def out_of_domain(values: Column, allowed: list[str]) -> Column:
    """True for non-NULL values outside ``allowed`` (exact text)."""
    return values.isNotNull() & ~values.isin(allowed)


def counted(rows: DataFrame, label: str, counts: dict[str, Column]) -> DataFrame:
    """One row (``label``, violations) per named aggregate, all computed in one pass over ``rows``."""
    entries = [F.struct(F.lit(name).alias(label), F.coalesce(count, F.lit(0)).cast("long").alias("violations"))
               for name, count in counts.items()]
    return rows.agg(F.array(*entries).alias("_counts")).select(F.inline("_counts"))


def count_orphans(children: dict[str, tuple[DataFrame, list[tuple[str, str, list[str]]]]],
                  parents: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows whose reference has no parent row: table_name, column_name, parent and orphans, zeros included.

    ``children`` has each table's rows and its references (name, parent, columns), and
    ``parents`` each parent's rows and key columns. A reference whose first column is NULL
    passes. Each table is read once: its rows are counted per referenced key, and these
    counts, not the rows, are compared with the parents' keys. A key that many rows refer
    to thus weighs no more than any other.
    """
    def key(columns: list[str]) -> Column:
        texts = [F.col(c).cast("string") for c in columns]
        text = texts[0] if len(texts) == 1 else F.to_json(F.array(*texts))
        return F.when(texts[0].isNotNull(), text).alias("key")

    # Rules and parents go by number: their names would be most of what each key weighs.
    rules = [(table, name, parent) for table, (_, references) in children.items() for name, parent, _ in references]
    number = {parent: n for n, parent in enumerate(parents)}

    def entries(table: str) -> DataFrame:
        rows, references = children[table]
        each = [F.struct(F.lit(rules.index((table, name, parent))).alias("rule"), key(columns)) for name, parent, columns in references]
        return rows.select(F.inline(F.array(*each)))

    used = union_all([entries(table) for table in children]).filter(F.col("key").isNotNull()) \
        .groupBy("rule", "key").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("parent", F.get(F.array(*[F.lit(number[parent]) for _, _, parent in rules]), F.col("rule")))
    known = union_all([rows.select(F.lit(number[parent]).alias("parent"), key(columns)) for parent, (rows, columns) in parents.items()])
    missing = used.join(known, ["parent", "key"], "left_anti").groupBy("rule").agg(F.sum("n").alias("n"))
    named = used.sparkSession.createDataFrame([(n, *rule) for n, rule in enumerate(rules)],
                                              "rule int, table_name string, column_name string, parent string")
    return named.join(missing, "rule", "left").select("table_name", "column_name", "parent",
                                                      F.coalesce("n", F.lit(0)).cast("long").alias("orphans"))
