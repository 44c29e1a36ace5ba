"""Passages that repeat across documents, found by a column-wise suffix sort.

A string of 50 bytes that two texts share holds the same anchors: positions
whose short code is the lowest in some window of that length. Only anchors that
occur in more than one text are followed up. Around each, a text gives a segment:
the anchor with the bytes left and right of it. Segments with one anchor line up,
so a bucket of them is sorted like a collection Burrows-Wheeler transform: column by
column from the right, each round puts one symbol before every segment and
reorders them stably. After the round for column ``s`` the strings that start
there are in order, equal ones stand together, and their common prefix tells which
belong to the same repeat.

The rounds of a bucket run in one task; buckets, anchors and spans pass between
stages as blocks of plain arrays, one row for many entries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.membership import likely_in
from tapeline.llm.text import chunks, encoded, mix
from tapeline.sources.tables import cut_lineage

#: Bytes of a repeat and of an anchor, and the bytes kept on either side of one.
LENGTH, ANCHOR = 50, 24
SIDE = LENGTH - ANCHOR
#: Bytes of text that settle common anchors by themselves.
SETTLED_BYTES = 4 << 20
#: Positions that are searched for anchors at a time; each takes some 40 bytes of memory.
PIECE = 1 << 18
_HOLES = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every run of ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the anchors in a run of bytes; every ``LENGTH`` bytes hold one."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, codes = [], []
    for start in range(0, len(text) - ANCHOR + 1, PIECE):
        # A piece is read with all windows that its positions lie in.
        first = max(start - SIDE, 0)
        at, code = _anchors_in_piece(text[first : start + PIECE + SIDE + ANCHOR - 1])
        at = at + first
        own = (at >= start) & (at < start + PIECE)
        places.append(at[own])
        codes.append(code[own])
    return np.concatenate(places), np.concatenate(codes)


def _anchors_in_piece(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = text.astype(np.uint64)
    for shift in (1, 2, 4):
        words = words[:-shift] | (words[shift:] << np.uint64(8 * shift))
    n = len(text) - ANCHOR + 1
    code = np.zeros(n, np.uint64)
    for start in range(0, ANCHOR, 8):
        code = mix(code ^ words[start : start + n])
    rank = (code >> np.uint64(32)).astype(np.uint32)
    lowest = _sliding(rank, SIDE + 1, np.minimum)
    edge = np.zeros(SIDE, np.uint32)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), SIDE + 1, np.maximum) == rank)
    return chosen, code[chosen]


def _blocks(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, each column holding the bytes of its entries' array."""
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    edges = np.append(first, len(order))
    out = [pa.array(bucket[order][first].astype(np.int32), pa.int32())]
    for values in columns.values():
        size = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
        data = np.ascontiguousarray(values[order])
        out.append(pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer((edges * size).astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]))
    return pa.RecordBatch.from_arrays(out, ["bucket", *columns])


def _entries(block: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(block[name].to_pylist()), kind)


def _by_key(keys: dict[str, np.ndarray], entries: np.ndarray, name: str) -> pa.Table:
    """One row for each distinct combination of ``keys``, with the bytes of its entries."""
    order = np.lexsort(tuple(keys.values()))
    sorted_keys, entries = [k[order] for k in keys.values()], np.ascontiguousarray(entries[order])
    first = _groups(*sorted_keys)
    edges = np.append(first, len(order)) * (entries.dtype.itemsize * (entries.shape[1] if entries.ndim > 1 else 1))
    blob = pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(edges.astype(np.int32).tobytes()), pa.py_buffer(entries.tobytes())])
    return pa.table([*(pa.array(k[first]) for k in sorted_keys), blob], names=[*keys, name])


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal entries start in sorted arrays."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """``_text_key, anchors``: positions of anchors that a different text has too.

    A chunk of texts settles what it can by itself and sends one entry for each
    anchor, so that a passage found everywhere does not fill its bucket.
    """

    def collect(batches):
        for batch in batches:
            texts = encoded(batch["text"])
            keys = batch["_text_key"].to_numpy()
            for a, b in chunks(texts, SETTLED_BYTES):
                joined = np.frombuffer(b"\0".join(texts[a:b]), np.uint8)
                start = np.cumsum([0, *(len(t) + 1 for t in texts[a : b - 1])])
                at, code = find_anchors(joined)
                if not len(at):
                    continue
                owner = np.searchsorted(start, at, side="right") - 1
                text, position = keys[a + owner], (at - start[owner]).astype(np.uint32)
                order = np.argsort(code, kind="stable")
                first = _groups(code[order])
                size = np.diff(first, append=len(order))
                several = np.minimum.reduceat(text[order], first) != np.maximum.reduceat(text[order], first)
                settled, sent = np.zeros(len(at), bool), np.zeros(len(at), bool)
                settled[order] = np.repeat(several, size)
                sent[order[first]] = True
                # Anchors of one text alone all wait for the bucket's answer.
                sent |= ~settled
                kept = np.flatnonzero(sent | settled)
                state = (sent[kept] + 2 * settled[kept]).astype(np.uint8)
                bucket = (code[kept] % np.uint64(buckets)).astype(np.int64)
                apart = state == 2
                bucket[apart] = kept[apart] % buckets
                yield _blocks(bucket, {
                    "code": (code[kept] >> np.uint64(32)).astype(np.uint32), "text": text[kept],
                    "position": position[kept], "state": state})

    def settle(block: pa.Table) -> pa.Table:
        code, text = _entries(block, "code", "<u4"), _entries(block, "text", "<i8")
        position, state = _entries(block, "position", "<u4"), _entries(block, "state", "u1")
        shared = state >= 2
        asked = np.flatnonzero(state != 2)
        order = asked[np.argsort(code[asked], kind="stable")]
        if len(order):
            first = _groups(code[order])
            several = np.minimum.reduceat(text[order], first) != np.maximum.reduceat(text[order], first)
            several |= np.maximum.reduceat(state[order], first) == 3
            shared[order] |= np.repeat(several, np.diff(first, append=len(order)))
        text = text[shared]
        return pa.Table.from_batches([_blocks(text % buckets, {"text": text, "position": position[shared]})])

    def gather(block: pa.Table) -> pa.Table:
        return _by_key({"_text_key": _entries(block, "text", "<i8")}, _entries(block, "position", "<u4"), "anchors")

    sent = docs.select("_text_key", "text").mapInArrow(
        collect, "bucket int, code binary, text binary, position binary, state binary")
    settled = sent.groupBy("bucket").applyInArrow(settle, "bucket int, text binary, position binary")
    return settled.groupBy("bucket").applyInArrow(gather, "_text_key long, anchors binary")


def repeats_in_bucket(code: np.ndarray, around: np.ndarray, doc: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """For each segment the columns at which a string starts that an earlier document has.

    ``around`` holds ``SIDE`` bytes left and right of the anchor ``code``. Bit
    ``s`` of ``valid`` says that the string from column ``s`` lies within its
    text, and bit ``s`` of the result that it is a repeat.
    """
    found = np.zeros(len(code), np.uint32)
    order = np.arange(len(code))
    for column in range(2 * SIDE - 1, SIDE - 1, -1):
        order = order[np.argsort(around[order, column], kind="stable")]
    order = order[np.argsort(code[order], kind="stable")]
    for start in range(SIDE, -1, -1):
        if start < SIDE:
            order = order[np.argsort(around[order, start], kind="stable")]
        # A string is the left side from its column on, the anchor, and as many bytes of the right side as are missing.
        string, anchor = around[order, start : start + SIDE], code[order]
        new = np.ones(len(order), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        alike = np.flatnonzero(~new)
        new[alike] = (string[alike] != string[alike - 1]).any(axis=1)
        first = np.flatnonzero(new)
        inside = (valid[order] >> np.uint32(start) & np.uint32(1)).astype(bool)
        earliest = np.minimum.reduceat(np.where(inside, doc[order], _HOLES), first)
        repeat = inside & (doc[order] > np.repeat(earliest, np.diff(first, append=len(order))))
        found[order[repeat]] |= np.uint32(1 << start)
    return found


def repeated_starts(anchored: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, _text_key, found``: pairs of position and column bits for each segment with repeats.

    ``anchored`` has ``doc_id, _text_key, text, anchors``. Of equal segments a
    chunk sends the earliest document's; for later documents they are repeats as
    they stand.
    """

    def cut(batches):
        for batch in batches:
            texts = encoded(batch["text"])
            ids, keys, anchors = batch["doc_id"].to_numpy(), batch["_text_key"].to_numpy(), batch["anchors"].to_pylist()
            for a, b in chunks(texts, 1 << 20):
                pad = bytes(LENGTH)
                joined = np.frombuffer(pad + pad.join(texts[a:b]) + pad, np.uint8)
                sizes = np.array([len(t) for t in texts[a:b]])
                start = LENGTH + np.cumsum(np.concatenate([[0], sizes[:-1] + LENGTH]))
                places = [np.frombuffer(x, "<u4").astype(np.int64) for x in anchors[a:b]]
                position, owner = np.concatenate(places), np.repeat(np.arange(b - a), [len(p) for p in places])
                if not len(position):
                    continue
                at = start[owner] + position
                sides = np.concatenate([np.arange(-SIDE, 0), np.arange(ANCHOR, ANCHOR + SIDE)])
                around = joined[at[:, None] + sides]
                word = lambda k: np.ascontiguousarray(joined[at[:, None] + np.arange(k, k + 8)]).view("<u8")[:, 0]
                code = np.zeros(len(at), np.uint64)
                for k in range(0, ANCHOR, 8):
                    code = mix(code ^ word(k))
                columns = np.arange(SIDE + 1)
                first = position[:, None] - SIDE + columns
                fits = (first >= 0) & (first + LENGTH <= sizes[owner][:, None])
                valid = (fits << columns).sum(axis=1).astype(np.uint32)
                doc, text = ids[a + owner], keys[a + owner]

                whole = np.ascontiguousarray(np.concatenate([around, np.zeros((len(at), 4), np.uint8)], axis=1)).view("<u8")
                digest = code ^ valid
                for k in range(whole.shape[1]):
                    digest = mix(digest ^ whole[:, k])
                order = np.lexsort((doc, digest))
                runs = _groups(digest[order])
                earliest = np.repeat(doc[order][runs], np.diff(runs, append=len(order)))
                settled = np.zeros(len(at), bool)
                settled[order] = doc[order] > earliest
                bucket = (code % np.uint64(buckets)).astype(np.int64)
                bucket[settled] = np.flatnonzero(settled) % buckets
                around = np.where(settled[:, None], np.uint8(0), around)
                yield _blocks(bucket, {"code": code, "around": around, "doc": doc, "text": text,
                                       "position": position.astype(np.uint32), "valid": valid, "settled": settled.astype(np.uint8)})

    def sort(block: pa.Table) -> pa.Table:
        kinds = {"code": "<u8", "doc": "<i8", "text": "<i8", "position": "<u4", "valid": "<u4", "settled": "u1"}
        code, doc, text, position, valid, settled = (_entries(block, c, k) for c, k in kinds.items())
        around = _entries(block, "around", "u1").reshape(-1, 2 * SIDE)
        found, asked = valid.copy(), np.flatnonzero(settled == 0)
        if len(asked):
            found[asked] = repeats_in_bucket(code[asked], around[asked], doc[asked], valid[asked])
        some = found > 0
        entries = np.stack([position[some], found[some]], axis=1)
        return pa.Table.from_batches([_blocks(doc[some] % buckets, {"doc": doc[some], "text": text[some], "found": entries})])

    def gather(block: pa.Table) -> pa.Table:
        keys = {"doc_id": _entries(block, "doc", "<i8"), "_text_key": _entries(block, "text", "<i8")}
        return _by_key(keys, _entries(block, "found", "<u4").reshape(-1, 2), "found")

    sent = anchored.mapInArrow(cut, "bucket int, code binary, around binary, doc binary, text binary, "
                                    "position binary, valid binary, settled binary")
    sorted_buckets = sent.groupBy("bucket").applyInArrow(sort, "bucket int, doc binary, text binary, found binary")
    return sorted_buckets.groupBy("bucket").applyInArrow(gather, "doc_id long, _text_key long, found binary")


def spans_of(found: bytes, size: int) -> list[tuple[int, int]]:
    """Byte ranges that repeats cover, from the entries of ``repeated_starts``."""
    position, bits = np.frombuffer(found, "<u4").reshape(-1, 2).T.astype(np.int64)
    change = np.zeros(size + 1, np.int64)
    for column in range(SIDE + 1):
        first = position[(bits >> column & 1) == 1] - SIDE + column
        np.add.at(change, first, 1)
        np.add.at(change, first + LENGTH, -1)
    edge = np.diff((np.cumsum(change[:-1]) > 0).astype(np.int8), prepend=0, append=0)
    return list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``_found`` and ``_copied`` to ``docs``, which has ``doc_id, text`` and any other columns.

    ``_copied`` says that a document with a smaller ``doc_id`` has the same text.
    For other texts ``_found`` lists where strings of ``LENGTH`` bytes start that
    such a document has, for ``spans_of`` to read; it is null if there are none.
    Rows without ``doc_id`` neither lose text nor make others lose it. Null
    texts count as empty. Of repeated rows none comes before the other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["doc_id", "_text_key"]
    keyed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_text_key", F.xxhash64("text"))
    searched = keyed.where((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "_text_key", "text")

    # Of equal texts the first stands for all; the others are repeats as a whole.
    same = ["_text_key", "check", "size"]
    sized = searched.select(*key, F.crc32(F.col("text").cast("binary")).alias("check"), F.octet_length("text").alias("size"))
    firsts = cut_lineage(sized.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "firsts")
    copies = cut_lineage(
        sized.join(firsts.where("n > 1").drop("n"), same).where("doc_id > first").select(*key).distinct(), "copies")

    # One row for each text, however often it occurs: only texts that may have copies are joined.
    earliest = firsts.select("_text_key", F.col("first").alias("doc_id"))
    copied = likely_in(firsts.where("n > 1"), "_text_key")
    once = searched.where(copied).join(earliest, key, "left_semi").dropDuplicates(key)
    anchors = shared_anchors(searched.where(~copied).unionAll(once), buckets)
    wanted = cut_lineage(earliest.join(anchors, "_text_key"), "anchors")
    anchored = searched.where(likely_in(wanted, *key)).join(wanted, key)
    found = cut_lineage(repeated_starts(anchored, buckets), "repeats")

    changed = found.select(*key, F.col("found").alias("_found"), F.lit(False).alias("_copied")).unionAll(
        copies.select(*key, F.lit(None).cast("binary").alias("_found"), F.lit(True).alias("_copied")))
    touched = F.coalesce(likely_in(changed, *key), F.lit(False))
    as_is = keyed.where(~touched).withColumn("_found", F.lit(None).cast("binary")).withColumn("_copied", F.lit(False))
    joined = keyed.where(touched).join(changed, key, "left").withColumn("_copied", F.coalesce("_copied", F.lit(False)))
    return joined.select(as_is.columns).unionAll(as_is).drop("_text_key")
