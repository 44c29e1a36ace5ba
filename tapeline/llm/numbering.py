"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts to number them.
SLICE_ROWS = 100_000


def number_rows(df: DataFrame, key: str, spread: Column, rows: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key``, in no special order.

    A group may hold most of the table, so it is cut into slices by ``spread``,
    a hash of columns that tell rows apart; ``rows``, the table's size, sets how
    many. Rows are numbered within their slice and moved up by the sizes of the
    slices before it.
    """
    parts = 1 + rows // SLICE_ROWS
    cut = df.withColumn("_slice", F.pmod(spread, F.lit(parts)))
    sizes = cut.groupBy(key, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(spread)) - 1
    return (
        cut.withColumn("_within", within).join(starts, [key, "_slice"])
        .withColumn(name, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_slice", "_within", "_start")
    )
