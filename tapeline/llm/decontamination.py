"""Benchmark items inside training texts, found through a random walk embedding.

The walk reads a run of words and writes a longer run: at each step it writes the
word it stands on and then, by a fixed coin that depends on step and word, stays
or moves on. Runs a few edits apart soon write the same words again, so edit
distance becomes Hamming distance, and runs whose written words agree at a few
sampled steps are candidates. Several walks and several starts in each item make
a miss unlikely; an edit distance over the whole item decides.

Items too short for walks are cut into one part more than they may have edits. One
part is then left whole, and its exact words lead to the item.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.text import PUNCTUATION, chunks, documents, hashed_words, mix

WALKS, STEPS, SAMPLED = 6, 12, 6
#: Starts taken in an item, at its longest words; words from which an item is found by walks.
STARTS, LONG = 8, 16
#: Punctuation and characters of scripts that put no spaces between words; each character counts as a word.
_SPACELESS = re.compile(
    "[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20]"
    "|([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3021-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
_FILTER = (1 << 24) - 1


def _low(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_FILTER)).astype(np.int64)


def _prepared(text: str | None) -> bytes:
    return _SPACELESS.sub(r" \1 ", (text or "").lower()).encode()


def _most(size: int, similarity: float) -> int:
    """Edits that an item of ``size`` words may have."""
    return int(size * (1 - similarity) + 1e-9)


def run_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A key of the ``size`` words from each start on."""
    key = np.full(len(starts), np.uint64(size))
    for i in range(size):
        key = mix(key * np.uint64(31) ^ words[starts + i])
    return key


def _plan() -> tuple[np.ndarray, list[set[int]]]:
    """Salts of the coins, and the steps each walk samples; the first is always among them."""
    random = np.random.RandomState(11)
    salts = random.randint(1, 1 << 62, (WALKS, STEPS), dtype=np.int64).astype(np.uint64)
    return salts, [{0, *random.choice(np.arange(1, STEPS), SAMPLED - 1, replace=False).tolist()} for _ in range(WALKS)]


def walk_keys(words: np.ndarray, starts: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """A key of the sampled words for each start, and the last position read."""
    salts, sampled = _plan()
    at, key, read = starts.copy(), np.full(len(starts), np.uint64(walk + 1)), starts
    for step in range(STEPS):
        word = words[np.minimum(at, len(words) - 1)]
        read = at.copy()
        if step in sampled[walk]:
            key = mix(key ^ word)
        at += (mix(word ^ salts[walk, step]) >> np.uint64(40) & np.uint64(1)).astype(np.int64)
    return key, read


@dataclass
class ItemIndex:
    """Benchmark items with the keys of their walks, sorted for lookup."""

    ids: list
    words: list[np.ndarray]
    first: np.ndarray  # by low bits, which word hashes some item start has
    some: np.ndarray  # by low bits, which keys there are
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    part_first: np.ndarray  # by low bits, which word hashes some part of a short item starts with
    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by words in a part: keys, item, offset


def index_items(items: list[tuple], similarity: float) -> ItemIndex:
    """Index ``(item_id, text)`` pairs; items without words are left out."""
    ids, found, keys, owner, offset = [], [], [], [], []
    first, part_first = np.zeros(_FILTER + 1, bool), np.zeros(_FILTER + 1, bool)
    short: dict[int, list[tuple]] = {}
    for item_id, text in items:
        lower = _prepared(text)
        words, _ = hashed_words([lower], PUNCTUATION)
        if not len(words):
            continue
        if len(words) < LONG:
            edges = np.linspace(0, len(words), min(_most(len(words), similarity) + 1, len(words)) + 1).astype(int).tolist()
            for a, b in zip(edges, edges[1:]):
                short.setdefault(b - a, []).append((run_keys(words, np.array([a]), b - a)[0], len(ids), a))
                part_first[_low(words[a : a + 1])] = True
            ids.append(item_id)
            found.append(words)
            continue
        edge = np.diff(PUNCTUATION[np.frombuffer(lower, np.uint8)].astype(np.int8), prepend=1, append=1)
        sizes = np.flatnonzero(edge == 1) - np.flatnonzero(edge == -1)
        # A walk that would leave the item is cut short in no text alike, so starts keep clear of its end where they can.
        room = np.arange(len(words)) <= max(len(words) - STEPS, 0)
        starts = np.lexsort((np.arange(len(words)), -sizes, ~room))[:STARTS]
        padded = np.concatenate([words, np.zeros(STEPS, np.uint64)])
        for walk in range(WALKS):
            key, read = walk_keys(padded, starts, walk)
            inside = read < len(words)
            keys.append(key[inside])
            offset.append(starts[inside])
            owner.append(np.full(inside.sum(), len(ids)))
            first[_low(words[starts[inside]])] = True
        ids.append(item_id)
        found.append(words)
    keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
    order = np.argsort(keys, kind="stable")
    pick = lambda parts: np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)[order]
    some = np.zeros(_FILTER + 1, bool)
    some[_low(keys)] = True
    parts = {}
    for size, entries in short.items():
        key, item, at = zip(*sorted(entries))
        parts[size] = np.array(key, np.uint64), np.array(item), np.array(at)
    return ItemIndex(ids, found, first, some, keys[order], pick(owner), pick(offset), part_first, parts)


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """Fewest word edits that turn ``item`` into some part of ``text``; over ``most``, any number above it."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        across = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i], across]) - steps) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


def find_items(texts: list[bytes], index: ItemIndex, similarity: float) -> list[tuple[int, int, float]]:
    """``(text, item, similarity)`` for each item that a text holds."""
    words, at = hashed_words(texts, PUNCTUATION)
    candidates = [np.zeros((0, 3), np.int64)]

    def look_up(starts, key, keys, item, offset):
        low, high = (np.searchsorted(keys, key, side=side) for side in ("left", "right"))
        hit = np.repeat(starts, high - low)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        text = np.searchsorted(at, hit, side="right") - 1
        candidates.append(np.stack([text, item[entry], hit - offset[entry]], axis=1))

    starts = np.flatnonzero(index.first[_low(words)]) if len(index.keys) else np.zeros(0, np.int64)
    for walk in range(WALKS if len(starts) else 0):
        key, _ = walk_keys(words, starts, walk)
        likely = np.flatnonzero(index.some[_low(key)])
        look_up(starts[likely], key[likely], index.keys, index.item, index.offset)
    starts = np.flatnonzero(index.part_first[_low(words)]) if index.parts else starts
    for size, part in index.parts.items():
        inside = starts[starts + size <= len(words)]
        look_up(inside, run_keys(words, inside, size), *part)
    best: dict[tuple[int, int], float] = {}
    for text, item, start in np.unique(np.concatenate(candidates), axis=0).tolist():
        if best.get((text, item)) == 1.0:
            continue
        wanted = index.words[item]
        most = _most(len(wanted), similarity)
        a, b = max(start, at[text]), min(start + len(wanted), at[text + 1])
        if np.array_equal(words[a:b], wanted):
            best[text, item] = 1.0
            continue
        a, b = max(start - most, at[text]), min(start + len(wanted) + most, at[text + 1])
        edits = edits_within(wanted, words[a:b], most)
        if edits <= most:
            best[text, item] = max(best.get((text, item), 0.0), 1 - edits / len(wanted))
    return [(text, item, alike) for (text, item), alike in best.items()]


def find_contamination(docs: DataFrame, items: DataFrame, similarity: float = 0.8, shortest: int = 1) -> DataFrame:
    """``doc_id, item_id, similarity`` for every item of ``items`` (``item_id,
    text``) that a text of ``docs`` (``doc_id, text``) holds.

    Similarity is 1 less the share of the item's words that must be edited;
    case and punctuation don't count. An item of one common word is found in every
    text with that word, unless ``shortest`` leaves out items of so few words; null items and those without words are never found. Where
    a script has no spaces, characters stand for words. Items are looked for in blocks of a
    bounded size, with one pass over the documents for each. Repeated rows are
    reported as often as they occur.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    kinds = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sizes = np.diff(hashed_words([_prepared(r.text) for r in rows], PUNCTUATION)[1])
        part = _search(docs, [tuple(r) for r, n in zip(rows, sizes) if n >= shortest], similarity, schema)
        found = part if found is None else found.unionAll(part)
    return found


def _search(docs: DataFrame, items: list[tuple], similarity: float, schema: str) -> DataFrame:
    def search(batches):
        index = index_items(items, similarity)
        for batch in batches:
            texts = [_prepared(t) for t in batch["text"].to_pylist()]
            rows = [
                (a + text, index.ids[item], alike)
                for a, b in chunks(texts) for text, item, alike in find_items(texts[a:b], index, similarity)
            ]
            at, item, alike = zip(*rows) if rows else [()] * 3
            out = pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(item), pa.array(alike, pa.float64())],
                ["doc_id", "item_id", "similarity"],
            )
            if rows:
                yield out

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_contamination(documents(spark, tables), spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet"))
