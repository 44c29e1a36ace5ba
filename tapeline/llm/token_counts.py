"""Token counts of texts, kept in a cache of digests.

Counting tokens is slow and texts repeat, within a corpus and between its
versions. Counts are stored under the digest of the text and the digest of the
tokenizer file; only texts whose pair is not stored are encoded, once each, and
their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.text import chunks, documents
from tapeline.llm.tokens import token_ids, tokenizer_path
from tapeline.sources.tables import new_location, path_exists

CACHE = "tokenizer string, digest string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """The digest of a tokenizer file, which names its counts in the cache."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def encode_misses(texts: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Counts for rows ``(digest, text)``, in the columns of the cache."""

    def count(batches):
        encoder = token_ids(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            counts = [len(x) // 4 for a, b in chunks(texts) for x in encoder.encode(texts[a:b])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(texts), pa.string()), batch["digest"], pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )

    return texts.select("digest", "text").mapInArrow(count, CACHE)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_bytes, n_tokens, over_limit``.

    ``cache`` is a folder of stored counts, made if absent; ``over_limit`` tells
    texts of more than ``limit`` tokens. A null text counts as empty, with no
    tokens. Repeated rows and rows without a ``doc_id`` are all kept; other
    columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))
    stored = spark.read.schema(CACHE).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], CACHE)
    known = stored.where(F.col("tokenizer") == version).select("digest")

    # One row speaks for all copies of a text; the texts themselves move once, to the rows chosen.
    row = F.xxhash64("doc_id", "digest")
    chosen = keyed.groupBy("digest").agg(F.min(row).alias("row")).join(known, "digest", "left_anti")
    misses = keyed.withColumn("row", row).join(chosen.select("row"), "row", "left_semi")
    encode_misses(misses, tokenizer, version).dropDuplicates(["digest"]).write.mode("append").parquet(cache)

    counts = (
        spark.read.schema(CACHE).parquet(cache)
        .where(F.col("tokenizer") == version)
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    sized = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with a cache of this run's own."""
    return count_tokens(documents(spark, tables), tokenizer_path("byte_bpe_50k.json"), new_location(spark, "token-counts"))
