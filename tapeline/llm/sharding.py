"""Shards balanced in bytes, words and rows at once, with equal texts together.

What is placed is a unit: a group of equal texts if it is large, else a cell of
many small groups. Units are few, whatever the corpus, and go from large to small
to the shard whose free room has the highest dot product with the unit's needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.numbering import number_rows
from tapeline.llm.text import documents
from tapeline.sources.tables import cut_lineage

#: Cells for small groups, and the part of a shard from which a group is a unit of its own.
CELLS = 4096
LARGE = 1 / 64
NEEDS = ["size", "words", "rows"]


def place_units(needs: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``needs`` holds a row per unit, a column per resource."""
    shares = needs / np.maximum(needs.sum(axis=0), 1) * shards
    room, found = np.ones((shards, needs.shape[1])), np.zeros(len(needs), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        fits = np.flatnonzero((room >= shares[i]).all(axis=1))
        among = fits if len(fits) else np.arange(shards)
        best = among[np.argmax(room[among] @ shares[i])]
        found[i] = best
        room[best] -= shares[i]
    return found


def assign_shards(docs: DataFrame, shards: int = 16, words: Column | None = None) -> DataFrame:
    """Put each row of ``docs`` (``doc_id, text``) into a shard.

    Columns: ``doc_id, size`` (UTF-8 bytes plus 1), ``text_crc32, law, shard,
    slot`` (gapless from 0 in a shard), ``grown_shard``. The law is ``bytes``:
    shards have nearly equal sizes, so another shard count moves rows between
    old shards too and ``grown_shard`` is null. ``words`` counts a text's words,
    by default its white space plus 1. Equal texts share a shard unless together
    they need over half of one; such a group is dealt out in parts. A null text
    counts as empty. Repeated rows are all placed.
    """
    text = F.coalesce("text", F.lit(""))
    spaces = F.length(text) - F.length(F.translate(text, " \t\n\r", ""))
    rows = cut_lineage(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        (spaces + 1 if words is None else words).cast("long").alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    ), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", *_placed(F.lit(None).cast("int"), F.lit(None).cast("long")))

    # Parts of a shard that a group needs, in the resource it needs most.
    share = F.greatest(*(F.col(c) / F.lit(total[c] / shards) for c in NEEDS))
    large = (
        rows.groupBy("text_key").agg(*sums).withColumn("share", share).where(F.col("share") > LARGE)
        .select("text_key", F.when(F.col("share") > 0.5, F.ceil(F.col("share") * 8)).otherwise(1).alias("parts"))
    )  # at most shards / LARGE groups for each resource
    spread = F.xxhash64("doc_id", "text_key", "size")
    units = rows.join(F.broadcast(large), "text_key", "left").withColumn(
        "unit",
        F.when(F.col("parts").isNull(), F.pmod("text_key", F.lit(CELLS)))
        .otherwise(F.xxhash64("text_key", F.pmod(spread, "parts"))),
    )
    sizes = units.groupBy("unit").agg(*sums).orderBy("unit").toPandas()
    sizes["shard"] = place_units(sizes[NEEDS].to_numpy(float), shards)
    plan = docs.sparkSession.createDataFrame(sizes[["unit", "shard"]], "unit long, shard int")
    placed = units.join(F.broadcast(plan), "unit")
    numbered = number_rows(placed, "shard", spread, total["rows"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", *_placed(F.col("shard"), F.col("slot")))


def _placed(shard: Column, slot: Column) -> list[Column]:
    return [F.lit("bytes").alias("law"), shard.alias("shard"), slot.alias("slot"), F.lit(None).cast("int").alias("grown_shard")]


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in shards 0 to 15."""
    return assign_shards(documents(spark, tables))
