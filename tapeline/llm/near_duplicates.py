"""Groups of near-identical texts by consistent weighted sampling.

A text is the set of its runs of five words, each weighted by how often the text
has it and by how rare it is in the corpus. A sample picks one run with a chance
in proportion to its weight, by numbers that depend on the run alone: two texts
pick the same with a probability equal to their weighted Jaccard similarity.
Texts that agree on a whole band of samples and on enough of the others form
families. Within a family every text is compared exactly with every other, and
links of high similarity join texts to groups.

Large buckets and families are cut into blocks, and each pair of blocks is compared
by itself: a task returns one row for each text, not one for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.components import connected_groups
from tapeline.llm.membership import likely_in
from tapeline.llm.text import chunks, documents, encoded, hashed_words, mix
from tapeline.sources.tables import cut_lineage

SHINGLE = 5
#: Bands of samples; texts of similarity 0.8 agree on one of them in 99.5 % of cases.
BANDS, ROWS = 10, 4
#: Counters for how many documents hold a run, and the blocks in which they are added up.
COUNTERS, BLOCKS = 1 << 18, 16
#: Share of all documents up to which a run has its full weight. A group of near copies may
#: hold a third of the corpus; what its texts share must not pass for common language.
COMMON = 0.5
#: Texts in a block, and about how many bytes of them.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 1 << 20
#: Runs of words that are compared at a time.
COLUMNS = 1024
_ROUND = np.uint64((1 << 42) - 1)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 42-bit key and count of each distinct run of words, in order of text.

    A text of fewer than five words, if it has any, is one run.
    """
    words, at = hashed_words(texts)
    count = np.diff(at)
    runs = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + at[text]
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    key = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE):
        inside = start + i < at[text + 1]
        key = (key + np.where(inside, padded[start + i], np.uint64(0))) * np.uint64(0x9FB21C651E98DF25)
        key ^= key >> np.uint64(31)
    both, n = np.unique((text.astype(np.uint64) << np.uint64(42)) | (mix(key) & _ROUND), return_counts=True)
    return (both >> np.uint64(42)).astype(np.int64), both & _ROUND, n


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight of each counter's runs: the logarithm of all documents over those
    that hold one, scaled so that runs in up to ``COMMON`` of them weigh 1.

    Runs share a fixed number of counters, so the table does not grow with the
    corpus. The middle counter shows what chance piles up and is taken off:
    common runs keep their true share, all others count as rare.
    """

    def count(batches):
        held, n = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            texts = encoded(batch["text"])
            n += len(texts)
            for a, b in chunks(texts):
                _, key, _ = shingles(texts[a:b])
                held += np.bincount((key % COUNTERS).astype(np.int64), minlength=COUNTERS)
        parts = [x.tobytes() for x in np.split(held.astype("<i8"), BLOCKS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary()), pa.array([n] * BLOCKS, pa.int64())],
            ["block", "held", "n"],
        )

    def add_up(block: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<i8") for x in block["held"])
        return pa.table({"block": block["block"][:1], "held": pa.array([total.tobytes()], pa.binary()),
                         "n": pa.array([sum(block["n"].to_pylist())], pa.int64())})

    schema = "block int, held binary, n long"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add_up, schema).collect()
    if not rows:
        return np.ones(COUNTERS, np.float32)
    held = np.concatenate([np.frombuffer(r["held"], "<i8") for r in sorted(rows, key=lambda r: r["block"])])
    rare = np.log1p(max(rows[0]["n"], 1) / np.maximum(held - np.median(held), 1))
    return np.minimum(rare / np.log1p(1 / COMMON), 1).astype(np.float32)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Draws that samples look up by a run's hash: 1/r, r and ln c, and a salt for each sample."""
    random = np.random.RandomState(5)
    r, c = random.gamma(2, 1, 4096), random.gamma(2, 1, 4096)
    salts = random.randint(1, 1 << 62, BANDS * ROWS, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    return (1 / r).astype(np.float32), r.astype(np.float32), np.log(c).astype(np.float32), salts


def samples(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of sampled runs (hashed with their level) for each text that has words, and its number."""
    text, key, n = shingles(texts)
    if not len(text):
        return np.zeros((0, BANDS * ROWS), np.uint64), text
    log_weight = np.log(n * weights[(key % COUNTERS).astype(np.int64)]).astype(np.float32)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.diff(first, append=len(text))
    inverse_r, rs, log_c, salts = _tables()
    low, out = np.uint64(4095), np.zeros((len(first), BANDS * ROWS), np.uint64)
    for j, salt in enumerate(salts):
        h = key * salt
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        pick = (h >> np.uint64(52)).astype(np.int32)
        beta = ((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2**-16)
        level = np.floor(log_weight * inverse_r[pick] + beta)
        rank = log_c[((h >> np.uint64(40)) & low).astype(np.int32)] - rs[pick] * (level - beta + 1)
        best = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), size))
        best = best[np.flatnonzero(np.diff(text[best], prepend=-1))]
        out[:, j] = mix(key[best] * np.uint64(31) + level[best].astype(np.int64).astype(np.uint64))
    return out, text[first]


def similarities(ones: list[bytes], others: list[bytes] | None, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each of ``ones`` with each of ``others``, or with each other."""
    size = len(ones)
    text, key, n = shingles([*ones, *(others or [])])
    weight = weights[(key % COUNTERS).astype(np.int64)].astype(np.float64)
    total = np.bincount(text, n * weight, size + len(others or []))
    # A run that a text has n times counts as n runs, so that what two texts share is a product of matrices.
    time = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    text, key, weight = (np.repeat(x, n) for x in (text, key, weight))
    _, run, held = np.unique(mix(key + (time.astype(np.uint64) << np.uint64(42))), return_inverse=True, return_counts=True)
    several = held[run] > 1
    text, weight, run = text[several], weight[several], (np.cumsum(held > 1) - 1)[run[several]]
    order = np.argsort(run, kind="stable")
    text, weight, run = text[order], weight[order], run[order]
    common = np.zeros((size, len(total) - size if others else size))
    for start in range(0, int(run[-1]) + 1 if len(run) else 0, COLUMNS):
        a, b = np.searchsorted(run, [start, start + COLUMNS])
        has, worth = np.zeros((len(total), int(run[b - 1]) - start + 1)), np.zeros(int(run[b - 1]) - start + 1)
        has[text[a:b], run[a:b] - start] = 1
        worth[run[a:b] - start] = weight[a:b]
        common += (has[:size] * worth) @ (has[size:] if others else has).T
    either = total[:size, None] + (total[size:] if others else total) - common
    return np.divide(common, either, out=np.ones_like(common), where=either > 0)


def agreement(ones: list[bytes], others: list[bytes] | None) -> np.ndarray:
    """Share of samples in which each of ``ones`` agrees with each of ``others``, or with each other."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, BANDS * ROWS) for x in (ones, others or ones))
    if len(a) * len(b) < 4096:
        return (a[:, None] == b).mean(axis=2)
    same = np.zeros((len(a), len(b)), np.uint8)
    for i in range(BANDS * ROWS):
        same += a[:, i, None] == b[:, i]
    return same / (BANDS * ROWS)


def linked_rows(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and for each column of a matrix of links the first row it is connected with, or -1."""
    rows, columns = np.full(alike.shape[0], -1), np.full(alike.shape[1], -1)
    for first in np.flatnonzero(alike.any(axis=1)):
        if rows[first] >= 0:
            continue
        reached = np.array([first])
        while len(reached):
            rows[reached] = first
            across = np.flatnonzero(alike[reached].any(axis=0) & (columns < 0))
            columns[across] = first
            reached = np.flatnonzero(alike[:, across].any(axis=1) & (rows < 0))
    return rows, columns


def sampled_bands(docs: DataFrame, weights) -> DataFrame:
    """``doc_id, text_key, bands, sample`` for each row; ``sample`` holds a byte of
    every single sample, to estimate similarity without the texts."""

    def sign(batches):
        for batch in batches:
            texts = encoded(batch["text"])
            bands, sample = [[]] * len(texts), [b""] * len(texts)
            for a, b in chunks(texts):
                found, owner = samples(texts[a:b], weights.value)
                key = np.zeros((len(found), BANDS), np.uint64)
                for i in range(ROWS):
                    key = mix(key * np.uint64(31) + found[:, i::ROWS])
                small = found.astype(np.uint8)
                for i, text in enumerate(owner.tolist()):
                    bands[a + text], sample[a + text] = key[i].view(np.int64), small[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(bands, pa.list_(pa.int64())), pa.array(sample, pa.binary())],
                ["doc_id", "text_key", "bands", "sample"],
            )

    keyed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"), "text")
    return keyed.mapInArrow(sign, "doc_id long, text_key string, bands array<long>, sample binary")


def links_within(members: DataFrame, compare, least: float) -> DataFrame:
    """``a, b, n``: for each text and each block it was compared with, how many texts
    there are like it, and one that it is connected with through them. That is the
    smallest of the block's texts in its group, so most buckets name the same one.

    ``members`` has ``family, doc_id, data, blocks``; all texts of a family are
    compared, by ``compare``, and are alike from ``least`` on.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")
    cells = cut_lineage(
        members.groupBy("family", "blocks", block).agg(F.sort_array(F.collect_list(F.struct("doc_id", "data"))).alias("ones")), "blocks")
    large = cells.where("blocks > 1")
    others = large.select("family", F.col("block").alias("other"), F.col("ones").alias("others"))
    across = large.join(others, "family").where("block < other").select("ones", "others")
    pairs = cells.select("ones", F.lit(None).cast(cells.schema["ones"].dataType).alias("others")).unionAll(across)

    def link(batches):
        for batch in batches:
            a, b, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row in range(len(batch)):  # blocks are large: only one pair is unpacked at a time
                ids, ones, other_ids, others = (batch[c][row].as_py() for c in ("ids", "ones", "other_ids", "others"))
                if others is None and len(ones) == 1:
                    continue
                alike = compare(ones, others) >= least - 1e-9
                if others is None:
                    np.fill_diagonal(alike, True)
                rows, columns = linked_rows(alike)
                ids = np.array(ids)
                sides = [(ids, rows, alike.sum(axis=1) - (others is None))]
                if others is not None:
                    sides.append((np.array(other_ids), columns, alike.sum(axis=0)))
                for side, first, count in sides:
                    some = count > 0
                    a.append(side[some])
                    b.append(ids[first[some]])
                    n.append(count[some])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (a, b, n)], ["a", "b", "n"])

    return pairs.select(
        F.col("ones.doc_id").alias("ids"), F.col("ones.data").alias("ones"),
        F.col("others.doc_id").alias("other_ids"), F.col("others.data").alias("others"),
    ).mapInArrow(link, "a long, b long, n long")


def families(texts: DataFrame, least: float) -> DataFrame:
    """``node, root`` for texts that share a band with another and agree with it in ``least`` of all samples."""
    entries = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = cut_lineage(entries.join(shared, ["band", "key"]), "buckets")
    some = texts.select("doc_id", F.col("sample").alias("data")).join(met.select("doc_id").distinct(), "doc_id")
    members = met.join(some, "doc_id").select(
        F.xxhash64("band", "key").alias("family"), "doc_id", "data", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"))
    return connected_groups(links_within(members, agreement, least).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, group_id, n_links`` for each row of ``docs`` (``doc_id, text``).

    Documents of a group are linked by exact copies or by a weighted Jaccard
    similarity of ``threshold`` or more; ``group_id`` is the smallest
    ``doc_id`` in it, the document's own if nothing is like it. ``n_links``
    counts the different texts of its family that are so similar to it. Null and empty texts
    are copies of each other; so are rows with one ``doc_id`` and one text. Of
    rows without ``doc_id`` none is linked. Other columns are ignored.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(rarity(docs))
    signed = cut_lineage(sampled_bands(docs, weights), "samples")
    groups = signed.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("first"))
    # One text for each doc_id, should several have the same.
    named = groups.groupBy(F.col("first").alias("doc_id")).agg(F.min("text_key").alias("text_key"))
    chosen = signed.join(named, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id"])
    # Three standard errors of the estimate below the threshold.
    least = threshold - 3 * (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5
    family = families(chosen, least).select(F.col("node").alias("doc_id"), F.col("root").alias("family"))

    involved = cut_lineage(family.join(named, "doc_id"), "families")
    keyed = docs.select("doc_id", "text").where(likely_in(involved, "doc_id")).select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    texts = cut_lineage(keyed.join(involved, ["doc_id", "text_key"]).dropDuplicates(["doc_id"]).drop("text_key"), "texts")
    sizes = texts.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("data")) / BLOCK_BYTES, F.lit(1))).alias("blocks"))
    compare = lambda ones, others: similarities(ones, others, weights.value)
    links = cut_lineage(links_within(texts.join(sizes, "family"), compare, threshold), "alike")
    linked = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n_links"))
    return (
        signed.select("doc_id", "text_key").join(groups, "text_key", "left")
        .join(connected_groups(links.select("a", "b")).withColumnRenamed("node", "first"), "first", "left")
        .join(linked, "first", "left")
        .select(
            "doc_id",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first")).alias("group_id"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        )
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, tables))
