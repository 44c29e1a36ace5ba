"""Token ids of a corpus in compact binary files, read back in bulk or one document at a time.

Ids are packed as Simple-8b words: the top four bits of a 64-bit word are a selector
that says how many ids the other 60 bits hold, from 240 zeros to one id of 60 bits.
Words are packed for blocks of 240 ids, whose first words are listed, so that all
blocks of an array are packed side by side and any id is found without reading those
before it. Ids too wide for a word escape: they are listed apart with their places.

The files are Parquet; a row holds some megabytes of text in ascending ``doc_id``
order. Spark commits them, so a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.llm.text import chunks, documents
from tapeline.llm.tokens import token_ids, tokenizer_path
from tapeline.sources.tables import new_location

BLOCK = 240
#: Ids in a word and bits of each, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD = 60
_SMALL = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)

FILES = "part int, start long, n long, doc_ids array<long>, lengths array<long>, words binary, blocks binary, escapes binary"


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs."""
    if len(ids) and ids.max() < len(_SMALL):
        return _SMALL[ids.astype(np.intp)]
    return np.frexp(ids.astype(np.float64))[1].astype(np.uint8)


def _places(kind: np.ndarray) -> np.ndarray:
    """For each id of words with these selectors, how many bits are right of it in its word."""
    count = COUNTS[kind]
    first = np.cumsum(count) - count
    return ((np.arange(count.sum()) - np.repeat(first, count)) * np.repeat(WIDTHS[kind], count)).astype(np.uint64)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the number of the first word of each block, and escapes (place and id) of unsigned ids."""
    ids, n = ids.astype(np.uint64), len(ids)
    wide = np.flatnonzero(ids >> np.uint64(PAYLOAD))
    escapes = np.stack([wide.astype(np.uint64), ids[wide]], axis=1)
    ids[wide] = 0
    room = np.tile(np.arange(BLOCK, 0, -1, dtype=np.uint8), -(-n // BLOCK))[:n]
    room[n - n % BLOCK :] -= np.uint8(-n % BLOCK)
    # The highest count whose ids all fit; if none has a count, none has a higher one.
    last = len(COUNTS) - 1
    choice, widest, seen = np.full(n, last, np.uint8), _widths(ids), 1
    for selector in range(last - 1, -1, -1):
        more, seen = COUNTS[selector] - seen, COUNTS[selector]
        if len(widest) <= more:
            break
        widest = np.maximum(widest[:-more], widest[more:])
        fits = (widest <= np.uint8(WIDTHS[selector])) & (room[: len(widest)] >= np.uint8(seen))
        if not fits.any():
            break
        fewer = np.uint8(last) - fits * np.uint8(last - selector)
        choice[: len(fits)] = np.minimum(choice[: len(fits)], fewer)
    # All blocks step from word to word at once.
    starts, here = np.zeros(n, bool), np.arange(0, n, BLOCK)
    ends = np.minimum(here + BLOCK, n)
    while len(here):
        starts[here] = True
        here = here + COUNTS[choice[here]]
        going = here < ends
        here, ends = here[going], ends[going]
    first = np.flatnonzero(starts)
    kind = choice[first]
    words = kind.astype(np.uint64) << np.uint64(PAYLOAD)
    if n:
        words |= np.bitwise_or.reduceat(ids << _places(kind), first)
    return words, np.searchsorted(first, np.arange(0, n, BLOCK)).astype(np.uint32), escapes


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end``; only the blocks that hold them are read."""
    block = start // BLOCK
    last = -(-end // BLOCK)
    words = words[blocks[block] : blocks[last] if last < len(blocks) else len(words)] if start < end else words[:0]
    kind = (words >> np.uint64(PAYLOAD)).astype(np.intp)
    masks = (np.uint64(1) << WIDTHS.astype(np.uint64)) - np.uint64(1)
    ids = np.repeat(words, COUNTS[kind]) >> _places(kind) & np.repeat(masks[kind], COUNTS[kind])
    first = block * BLOCK
    a, b = np.searchsorted(escapes[:, 0], [first, first + len(ids)])
    ids[escapes[a:b, 0].astype(np.int64) - first] = escapes[a:b, 1]
    return ids[start - first : end - first]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = 2) -> None:
    """Encode ``docs`` (``doc_id, text``) to files at ``path``, in ascending ``doc_id`` order.

    Each document is closed by the id ``end``. A null text counts as empty, a null
    ``doc_id`` comes first, and rows that share one stand together, ordered by
    their texts. Other columns are ignored. An empty table gives files without rows.
    """
    order = ["doc_id", "_digest"]
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = keyed.withColumn("_digest", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    closing = np.array([end], "<u4").tobytes()

    def write(batches):
        encoder, part, start = token_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            names, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for a, b in chunks(texts):
                coded = [ids + closing for ids in encoder.encode(texts[a:b])]
                ids = np.frombuffer(b"".join(coded), "<u4")
                packed = [x.tobytes() for x in pack(ids)]
                row = [part, start, len(ids), names[a:b], [len(x) // 4 for x in coded], *packed]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], k) for x, k in zip(row, kinds)], [c.split()[0] for c in FILES.split(", ")])
                start += len(ids)

    ordered.select("doc_id", "text").mapInArrow(write, FILES).write.mode("overwrite").parquet(path)


def read_token_files(spark: SparkSession, path: str, value=lambda ids: ids.tobytes(), kind: str = "ids binary") -> DataFrame:
    """``doc_id, start, n_tokens`` of every document in the files, and a ``value`` of its ids.

    ``start`` counts the ids of all documents before it. ``value`` takes an array of
    little-endian unsigned 32-bit ids and gives the column ``kind``: their bytes,
    unless told otherwise.
    """
    files = spark.read.schema(FILES).parquet(path)
    # One row for each task that wrote the files.
    sizes = files.groupBy("part").agg(F.sum("n").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    moved = files.join(F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))), "part")
    rows = moved.select((F.col("before") + F.col("start")).alias("start"), "n", "doc_ids", "lengths", "words", "blocks", "escapes")
    schema = f"doc_id long, start long, n_tokens long, {kind}"

    def read(batches):
        arrow = pa.int64() if kind.endswith(" long") else pa.binary()
        for batch in batches:
            for row in batch.to_pylist():
                numbers = [np.frombuffer(row[c], t) for c, t in (("words", "<u8"), ("blocks", "<u4"), ("escapes", "<u8"))]
                ids = unpack(numbers[0], numbers[1], numbers[2].reshape(-1, 2), 0, row["n"]).astype("<u4")
                edges = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + edges[:-1]), pa.array(row["lengths"], pa.int64()),
                    pa.array([value(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])], arrow),
                ], [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(read, schema)


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to files, and read back where each stands with its checksum."""
    path = new_location(spark, "token-files")
    write_token_files(documents(spark, tables), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path, zlib.crc32, "ids_crc32 long")
