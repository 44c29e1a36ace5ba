"""Quality rules and a domain score for texts, in built-in functions only.

The score is a log-likelihood ratio: words and word pairs are hashed to a fixed
number of buckets, one multinomial is counted over trusted documents and one
over the whole corpus, and a text's score is the mean, over its words and
pairs, of the logarithm of trusted over corpus probability. A mean over a whole
text drowns single words, so a text also fails by one word that trusted documents
avoid, insults for example. Nothing is drawn at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.membership import likely_in
from tapeline.llm.text import documents

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Buckets in which documents are counted by word, a power of two. Trusted documents avoid a word if they
#: hold it at most this part as often as all documents do; chance alone rarely leaves it out.
WORDS, AVOIDED = 1 << 20, 1 / 8


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words`` (white-space delimited), ``hashes`` (64-bit, one a word) and ``pairs`` (one for each two neighbours)."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    rest = F.greatest(F.size("hashes") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("hashes", 1, rest), F.slice("hashes", 2, rest), lambda a, b: F.xxhash64(a, b))
    return (
        docs.withColumn("words", words).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("pairs", pairs)
    )


def bucket(h: Column, size: int) -> Column:
    """The bucket of a word or a pair."""
    return F.pmod(h, F.lit(size)).cast("int")


def word_bucket(h: Column, size: int) -> Column:
    """The bucket of a single word; they follow the ``size`` buckets of words and pairs."""
    return h.bitwiseAND(F.lit(WORDS - 1)).cast("int") + size


def score_weights(docs: DataFrame, trusted: DataFrame, size: int) -> DataFrame:
    """One row with ``weights``: for each bucket the log ratio of its smoothed
    probabilities among the documents listed in ``trusted`` and among all, and
    then for each ``word_bucket`` -1 if trusted documents avoid it, else 0.

    Counts cover every document; the result has the same length whatever the
    corpus. Without trusted words all weights are the same and favour no text.
    """
    spark = docs.sparkSession
    listed = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    wanted = docs.select("doc_id", "text").where(likely_in(listed, "doc_id")).join(listed, "doc_id", "left_semi")
    # A document counts once for each of its words, and once in a last bucket for itself.
    last = size + WORDS
    held = F.array_distinct(F.transform("hashes", lambda h: word_bucket(h, size).cast("long")))
    # Lists are put together before they are taken apart, and buckets of words and pairs found after it: both are compiled there.
    count = lambda rows, name: (
        with_words(rows.select("text"))
        .select(F.concat("hashes", "pairs").alias("scored"), F.concat(held, F.array(F.lit(last).cast("long"))).alias("held"))
        .select(F.posexplode(F.array("scored", "held")).alias("found", "list"))
        .select("found", F.explode("list").alias("h"))
        .groupBy(F.when(F.col("found") == 0, bucket(F.col("h"), size)).otherwise(F.col("h").cast("int")).alias("bucket"))
        .agg(F.count("*").alias(name))
    )
    counts = count(docs, "n_all").join(count(wanted, "n_trusted"), "bucket", "left")
    filled = (
        spark.range(last + 1).select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left").fillna(0, ["n_all", "n_trusted"])
    )
    row = filled.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n_all", "n_trusted"))).alias("rows"),
        *(F.sum(F.when(F.col("bucket") < size, F.col(n))).alias(name) for n, name in (("n_all", "all"), ("n_trusted", "trusted"))),
        (F.max(F.when(F.col("bucket") == last, F.col("n_trusted")))
         / F.greatest(F.max(F.when(F.col("bucket") == last, F.col("n_all"))), F.lit(1))).alias("share"),
    )
    ratio = lambda r: (
        F.log((r["n_trusted"] + 1) / (F.col("trusted") + size)) - F.log((r["n_all"] + 1) / (F.col("all") + size))
    )
    avoided = lambda r: r["n_trusted"] + 1 <= AVOIDED * (r["n_all"] * F.col("share") + 1)
    weight = lambda r: F.when(r["bucket"] < size, ratio(r)).when(avoided(r), -1.0).otherwise(0.0)
    return row.select(F.transform("rows", weight).alias("weights"))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many words stand in a window of five words that
    the text holds twice or more, all its occurrences included.

    Equal windows become neighbours by sorting, in texts that have some; the
    words that their starts cover are counted along the text.
    """
    at = lambda name, i: F.get(F.col(name), i)
    # Five words are two pairs and a word.
    windows = F.transform(
        F.slice("pairs", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
        lambda pair, i: F.xxhash64(pair, at("pairs", i + 2), at("hashes", i + 4)),
    )
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    repeated = lambda w, i: (at("ordered", i - 1)["h"] == w["h"]) | (at("ordered", i + 1)["h"] == w["h"])
    starts = F.sort_array(F.filter(
        F.transform("ordered", lambda w, i: F.when(repeated(w, i), w["i"])), lambda i: i.isNotNull()
    ))
    covered = F.aggregate(
        F.transform("starts", lambda p, i: F.least(F.lit(WINDOW), at("starts", i + 1) - p)),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return (
        docs.withColumn("windows", windows).withColumn("ordered", ordered).withColumn("starts", starts)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("windows", "ordered", "starts")
    )


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.08, size: int = 10_000) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with its counts and verdict.

    ``trusted`` lists the ``doc_id`` of documents that show what is wanted.
    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, score``. A text fails the base rules if
    it has under 10 words or over a fifth of them stand in repeated windows;
    any other text is kept if its score reaches ``threshold`` and it has no word
    that trusted documents avoid. A null or blank
    text has no words, a null score, and fails. Other columns are ignored.
    """
    weights = score_weights(docs, trusted, size)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    n_words = F.size("words").cast("long")
    failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    # A generator is a border to the optimizer, which would else compute the lists again for each use.
    counted = with_repeats(with_words(docs.select("doc_id", "text"))).withColumn("lines", lines).select(F.inline(F.array(F.struct(
        "doc_id", n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), F.concat("hashes", "pairs").alias("scored"),
    ))))
    # Words and pairs are weighed as rows, which stay in the task of their text and are added up there.
    # Looked up as a value, the weights are in no row; each row would copy megabytes.
    rows = counted.withColumn("row", F.monotonically_increasing_id()).select("*", F.posexplode_outer("scored").alias("at", "h"))
    weight = F.get(weights.scalar(), bucket(F.col("h"), size))
    avoided = (F.col("at") < F.col("n_words")) & (F.get(weights.scalar(), word_bucket(F.col("h"), size)) < 0)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    scored = rows.select("row", *counts, weight.alias("weight"), avoided.alias("avoided")).groupBy("row", *counts).agg(
        F.avg("weight").alias("score"), F.max("avoided").alias("avoided")
    )
    kept = ~F.col("base_failed") & ~F.col("avoided") & (F.col("score") >= threshold)
    return scored.select(*counts, F.coalesce(kept, F.lit(False)).alias("kept"), "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, scored against those labelled good and not toxic."""
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    return score_quality(documents(spark, tables), labels.where("quality = 1 AND toxic = 0"))
