"""Best-fit packing of texts into training sequences of a fixed length.

Lengths are whole numbers up to the length of a sequence, so documents and open
gaps fall into few classes, whatever their number. Packing goes in rounds, from
long documents to short: the documents of a length meet the smallest gap they
fit, the first of them take the first sequences with that gap, the gaps shrink,
and what is left tries the next gap or opens new sequences. Rounds need only the
size of each class; documents find their place by their rank in their class.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.numbering import number_rows
from tapeline.llm.text import chunks, documents
from tapeline.llm.tokens import token_ids, tokenizer_path
from tapeline.sources.tables import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_OF_TEXT = b"\0\0\0\0"


def cut_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Encode texts, end each with id 0, and cut those longer than ``size`` ids.

    All pieces of a cut text have ``size`` ids but the first, which takes the
    rest. A null text counts as empty and still has its closing id.
    """

    def cut(batches):
        encoder = token_ids(tokenizer)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            for a, b in chunks(texts):
                rows = []
                for doc, coded in zip(ids[a:b], encoder.encode(texts[a:b])):
                    coded += END_OF_TEXT
                    n, start = len(coded) // 4, 0
                    for piece in range(-(-n // size)):
                        end = start + ((n % size or size) if piece == 0 else size)
                        rows.append((doc, piece, start, end - start, zlib.crc32(coded[4 * start : 4 * end])))
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Place ``counts[length]`` documents of each length into sequences of ``size``.

    Returns rows ``length, rank, sequence, offset``: documents of that length,
    from that rank up to the next row's, go to consecutive sequences from
    ``sequence`` on, at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (first sequence, how many)
    sizes = np.zeros(size + 1, bool)  # gaps that some sequence has
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fits = np.flatnonzero(sizes[length:])
            if len(fits):
                gap = length + int(fits[0])
                first, many = gaps[gap].pop()
                taken = min(many, left)
                if taken < many:
                    gaps[gap].append((first + taken, many - taken))
                sizes[gap] = bool(gaps[gap])
            else:
                gap, first, taken = size, sequences, -(-left // (size // length))
                sequences += taken
            placed.append((length, rank, first, size - gap))
            rank, left = rank + taken, left - taken
            if gap > length:
                gaps[gap - length].append((first, taken))
                sizes[gap - length] = True
    return np.array(placed, np.int64).reshape(-1, 4)


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into sequences of at most ``size`` ids.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``; pieces of a sequence follow each other without gaps. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer, size), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = best_fit(counts, size)
    ranked = number_rows(pieces, "length", F.xxhash64("doc_id", "piece", "ids_crc32"), sum(counts.values()), "rank")
    starts = (plan[:, 0] << 44) + plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    def place(batches):
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(starts, (batch["length"].to_numpy() << 44) + rank, side="right") - 1
            found = [pa.array(plan[at, 2] + rank - plan[at, 1]), pa.array(plan[at, 3])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *found], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 2048 token ids."""
    return pack_sequences(documents(spark, tables), tokenizer_path("byte_bpe_50k.json"))
