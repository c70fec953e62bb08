"""Dense key assignment and key-constraint checks for tables stored without constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.session import parallelism
from tickwork.sources.sinks import cut_lineage


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def assign_keys(df: DataFrame, order_by: list[str], name: str, start: int = 1) -> DataFrame:
    """Number rows start, start + 1, ... with no gaps in the given order (NULLs first),
    as an ordered insert into an identity column does -- without a single-partition sort.

    Rows are range-partitioned on the order and sorted within partitions, then
    materialised in the checkpoint folder so that partition bounds and row
    positions are fixed. A row's number is the count of rows in earlier
    partitions (a tiny per-partition count, broadcast) plus its position in its
    partition.
    """
    n = parallelism(df.sparkSession)
    order = [_asc(c) for c in order_by]
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    mid = F.monotonically_increasing_id()
    with_pos = (ordered.withColumn("_mid", mid)
                .withColumn("_pid", F.shiftright("_mid", 33))
                .withColumn("_pos", F.col("_mid") - F.shiftleft("_pid", 33)))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_offset"))
    return (with_pos.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long"))
            .drop("_mid", "_pid", "_pos", "_offset"))


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values carried by more than one row (NULL keys excluded): key..., n_rows."""
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, foreign_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    keys = parent.select(F.col(parent_key).alias(foreign_key)).distinct()
    return child.filter(F.col(foreign_key).isNotNull()).join(keys, foreign_key, "left_anti")
