"""From raw documents to packed training sequences.

Five stages, each a function of ``(spark, docs, tables)`` over all that the stage
before it kept: language, near duplicates, repeated passages, benchmark leaks,
packing. ``run`` applies them in order and stores each result as Parquet, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import decontamination, language, near_duplicates, packing, repeat_removal
from tapeline.llm.text import documents
from tapeline.llm.tokens import tokenizer_path
from tapeline.sources.tables import cut_lineage

LEAK_WORDS = 5


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told, ``lang`` filled in where it is missing.

    Texts that are null or have no letter are dropped.
    """
    languages = language.learn_languages(docs)
    found = language.identify_language(docs, languages, keep=tuple(docs.columns))
    named = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near duplicates; rows without ``doc_id`` all stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    later = groups.where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents less the passages that an earlier one has; texts left blank are dropped."""
    cut = repeat_removal.remove_repeats(docs).where(F.length(F.btrim("text", F.lit(" \t\n\r"))) > 0)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark table.

    Items under ``LEAK_WORDS`` words, such as "yes", stand in ordinary texts and are no leak.
    """
    items = spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.find_contamination(docs, items, shortest=LEAK_WORDS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 2048 ids."""
    return packing.pack_sequences(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
