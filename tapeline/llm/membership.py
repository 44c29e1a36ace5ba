"""A filter of fixed size that keeps rows out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, kept as 64-bit words.
BITS = 1 << 22


def likely_in(wanted: DataFrame, *keys: str) -> Column:
    """Whether a row's ``keys`` may occur in ``wanted``: always true for those that
    do, and for some others. The filter has the same size for any table; a join
    has to follow, which then moves few rows that it drops.
    """
    spark = wanted.sparkSession
    at = F.pmod(F.xxhash64(*keys), F.lit(BITS))
    bit = F.expr("shiftleft(1L, CAST(at % 64 AS INT))")
    words = wanted.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    filled = spark.range(BITS // 64).withColumnRenamed("id", "word").join(words, "word", "left").fillna(0, ["bits"])
    mask = filled.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("mask")).scalar()
    return F.getbit(F.get(mask, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
