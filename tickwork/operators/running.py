"""Running sums and maxima over groups that may be too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, keys: list[str], chunk: str, order: list[str], sums: dict[str, Column] | None = None,
            maxima: dict[str, Column] | None = None) -> DataFrame:
    """Add the sums and maxima of values over each row and all rows before it, within keys, in the given order.

    chunk must rise with the order; a task sorts only the rows of one chunk. What earlier chunks add is read from one
    row per chunk. Keys and chunk must not be NULL.
    """
    sums, maxima = sums or {}, maxima or {}
    totals = [F.sum(v).alias(k) for k, v in sums.items()] + [F.max(v).alias(k) for k, v in maxima.items()]
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*keys, chunk).agg(*totals)
              .select(*keys, chunk, *[F.sum(k).over(earlier).alias(f"{k}_before") for k in sums],
                      *[F.max(k).over(earlier).alias(f"{k}_before") for k in maxima]))
    here = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({k: F.sum(v).over(here) for k, v in sums.items()}
                           | {k: F.max(v).over(here) for k, v in maxima.items()})
    merged = ({k: F.col(k) + F.coalesce(F.col(f"{k}_before"), F.lit(0)) for k in sums}
              | {k: F.greatest(k, f"{k}_before") for k in maxima})
    return local.join(before, [*keys, chunk]).withColumns(merged).drop(*[f"{k}_before" for k in merged])
