"""Writers: whole-table replacement, idempotent appends and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.session import checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write df as Parquet, replacing whatever the folder held, and read it back.

    Reading back cuts the lineage, so later steps never recompute the inputs.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_occurrences(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole stored plan with df, partitioned by day.

    Static overwrite: every earlier day is removed, including days that now have
    no rows (a dynamic partition overwrite would keep them).
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the cluster's checkpoint folder (reliable, unlike local checkpoints)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def union_new_rows(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of new whose key is in no stored row (NULL keys never match)."""
    keyed = F.lit(True)
    for k in key:
        keyed = keyed & F.col(k).isNotNull()
    stored_keys = stored.select(*key).filter(keyed).distinct()
    return new.join(stored_keys, key, "left_anti")
