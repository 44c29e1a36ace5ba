"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period ``q`` ends in a square ``uu`` (``u`` of ``q`` words) that the next
word does not continue. The two suffixes that start with it, ``q`` words apart, agree
on exactly ``q`` words: they part at an interval of depth ``q`` in the array of sorted
suffixes. So at each place where such an interval parts in two, the suffixes of its
smaller side look up, in the inverse array, whether the suffix ``depth`` words before or
after them is on the other side. Each square found is rotated to the left as far as its period holds,
and squares of one stretch merge into the run with the smallest period. No suffix tree
is built; ranks of the sorting rounds serve as the table of common prefixes.

Long runs hold some 16 words twice. Texts are searched for such repeats first, and only
the stretches that they cover are sorted.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.text import chunks, encoded, hashed_words, mix

#: A run has at least so many words and so many periods.
WORDS, PERIODS = 24, 3
#: A run of ``WORDS`` and ``PERIODS`` holds a string of so many words twice.
SEED = 16
#: Places in the suffix array that are looked up at a time.
LOOKUPS = 1 << 21

SUMMARY = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")


def repeated_stretches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a string of ``SEED`` words that its text has twice or more.

    ``words`` are hashes and ``text`` numbers the texts they belong to, in order.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < SEED:
        return covered
    code, span = mix(words ^ mix(text.astype(np.uint64) + np.uint64(1))), 1
    while span < SEED:
        code = mix(code[:-span] * np.uint64(0x9FB21C651E98DF25) + code[span:])
        span *= 2
    inside = text[: len(code)] == text[SEED - 1 :]
    # Codes that are alone in their cell of a table occur once; the others are sorted.
    cell = (code & np.uint64((1 << int(8 * len(code)).bit_length()) - 1)).astype(np.int64)
    many = np.flatnonzero(inside & (np.bincount(cell[inside], minlength=int(cell.max()) + 1) > 1)[cell])
    order = many[np.argsort(code[many], kind="stable")]
    same = code[order[1:]] == code[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    change = np.zeros(len(words) + 1, np.int32)
    change[order[twice]] += 1
    change[order[twice] + SEED] -= 1
    return np.cumsum(change[:-1]) > 0


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of ``words`` in order, and for each power of two the ranks of the
    strings of that length from each place. Every suffix must differ from the others."""
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while True:
        rank, span = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(len(rank), np.int64)
        after[:-span] = rank[span:].astype(np.int64) + 1
        key = rank.astype(np.int64) * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[False], key[order[1:]] != key[order[:-1]]])
        rank = np.empty(len(key), np.int32)
        rank[order] = np.cumsum(new)
        if new[1:].all():
            return order, ranks
        ranks.append(rank)


def _alike(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the strings of ``size`` words from ``a`` and from ``b`` are equal; two overlapping powers of two cover them."""
    level = np.frexp(size.astype(np.float64))[1] - 1
    out, known = size == 0, (size > 0) & (level < len(ranks))
    for k in np.unique(level[known]):
        at = np.flatnonzero(known & (level == k))
        x, y, last = a[at], b[at], size[at] - (1 << int(k))
        out[at] = (ranks[k][x] == ranks[k][y]) & (ranks[k][x + last] == ranks[k][y + last])
    return out


def _nearest(lows: list[np.ndarray], at: np.ndarray, bound: np.ndarray, step: int) -> np.ndarray:
    """The first place left (``step`` -1) or right (1) of ``at`` whose value is below
    ``bound``; ``lows[k]`` has the least of ``2**k`` values from each place."""
    here = at + step
    for k in range(len(lows) - 1, -1, -1):
        first = here if step > 0 else here - (1 << k) + 1
        inside = np.flatnonzero((first >= 0) & (first < len(lows[k])))
        clear = inside[lows[k][first[inside]] >= bound[inside]]
        here[clear] += step << k
    return here


def runs_in(words: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of all runs of ``words``, whole numbers; ends are exclusive.

    A negative word is a boundary and must differ from every other word.
    """
    none = np.zeros((0, 3), np.int64)
    if len(words) < WORDS:
        return none
    order, ranks = sorted_suffixes(words)
    n = len(order)
    inverse = np.empty(n, np.int64)
    inverse[order] = np.arange(n)

    # Words that neighbouring suffixes share; a border at 0 and n parts nothing.
    common, a, b = np.zeros(n - 1, np.int64), order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        span = 1 << k
        ok = np.flatnonzero((a < n) & (b < n))
        ok = ok[ranks[k][a[ok]] == ranks[k][b[ok]]]
        common[ok] += span
        a[ok] += span
        b[ok] += span
    depth = np.concatenate([[-1], common, [-1]])
    lows = [depth]
    while 2 << (len(lows) - 1) <= len(depth):
        span = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-span], lows[-1][span:]))

    border = np.flatnonzero(depth > 0)
    if not len(border):
        return none
    d = depth[border]
    left, right = _nearest(lows, border, d + 1, -1), _nearest(lows, border, d, 1)
    few = border - left <= right - border
    first, size = np.where(few, left, border), np.where(few, border - left, right - border)
    other, beyond = np.where(few, border, left), np.where(few, right, border)
    squares, edges = [], np.cumsum(size)
    start = 0
    while start < len(border):
        end = max(int(np.searchsorted(edges, (edges[start - 1] if start else 0) + LOOKUPS, side="right")), start + 1)
        part = np.repeat(np.arange(start, end), size[start:end])
        turn = np.arange(len(part)) - np.repeat(np.cumsum(size[start:end]) - size[start:end], size[start:end])
        suffix, apart = order[first[part] + turn], d[part]
        for partner, begin in ((suffix + apart, suffix), (suffix - apart, suffix - apart)):
            known = np.flatnonzero((partner >= 0) & (partner < n))
            place = inverse[partner[known]]
            met = known[(place >= other[part[known]]) & (place < beyond[part[known]])]
            squares.append(np.stack([begin[met], apart[met]], axis=1))
        start = end
    at, period = np.unique(np.concatenate(squares), axis=0).T

    # Rotate to the left: the furthest start from which the period holds up to the square.
    low, high = np.zeros(len(at), np.int64), at.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            break
        middle = (low[open_] + high[open_]) // 2
        holds = _alike(ranks, middle, middle + period[open_], at[open_] - middle)
        high[open_] = np.where(holds, middle, high[open_])
        low[open_] = np.where(holds, low[open_], middle + 1)
    runs = np.stack([high, at + 2 * period, period], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[runs[:, 1] - runs[:, 0] >= np.maximum(WORDS, PERIODS * runs[:, 2])]


def word_runs(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text as rows ``start, end, period``, by start, then period."""
    hashes, at = hashed_words(texts, lower=False)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    covered = np.flatnonzero(repeated_stretches(hashes, text))
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    if not len(covered):
        return out
    # Words are numbered by their bytes, those of each text apart; a boundary follows every stretch.
    numbers = np.empty(len(covered), np.int64)
    edges, known = np.searchsorted(covered, at), 0
    for i in np.flatnonzero(np.diff(edges)):
        words, seen = texts[i].split(), {}
        inside = covered[edges[i] : edges[i + 1]] - at[i]
        numbers[edges[i] : edges[i + 1]] = [known + seen.setdefault(words[w], len(seen)) for w in inside.tolist()]
        known += len(seen)
    breaks = np.flatnonzero((np.diff(covered) > 1) | (np.diff(text[covered]) > 0)) + 1
    place = np.insert(covered, breaks, -1)
    numbers = np.insert(numbers, breaks, -1 - np.arange(len(breaks)))
    runs = runs_in(numbers)
    first = place[runs[:, 0]]
    found = np.stack([first, first + runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    edges = np.searchsorted(found[:, 0], at)
    for i in np.flatnonzero(np.diff(edges)):
        out[i] = found[edges[i] : edges[i + 1]] - [at[i], at[i], 0]
    return out


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that any run only repeats: all of a run but its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _summary(text: bytes, runs: np.ndarray) -> tuple:
    rows = [(s, e - s, q) for s, e, q in runs.tolist()]
    best = max(rows, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
    listed = "".join(f"{s},{length},{q}\n" for s, length, q in rows)
    return (len(rows), *best, 1000 * best[1] // best[2] if rows else None, hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(b" ".join(collapsed(text.split(), runs))).hexdigest())


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``) how many periodic runs it has, the one with
    the most periods, and digests of all runs and of the text without repetitions.

    A run has 24 words and three periods or more. A null text counts as empty and,
    like one without runs, has four nulls. Repeated rows and rows without ``doc_id``
    are all kept; other columns are ignored. An empty table gives no rows.
    """
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in SUMMARY.split(", ")]

    def summarize(batches):
        for batch in batches:
            texts = encoded(batch["text"])
            for a, b in chunks(texts):
                rows = [_summary(t, r) for t, r in zip(texts[a:b], word_runs(texts[a:b]))]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    ["doc_id", *(c.split()[0] for c in SUMMARY.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(summarize, f"doc_id {kind}, {SUMMARY}")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every periodic run in ``text`` cut down to its first period.

    The words of a text that has runs are joined by single spaces; all other texts and
    columns stay as they are.
    """
    names = docs.columns

    def collapse(batches):
        for batch in batches:
            texts, out = encoded(batch["text"]), batch["text"].to_pylist()
            for a, b in chunks(texts):
                for i, runs in enumerate(word_runs(texts[a:b]), a):
                    if len(runs):
                        out[i] = b" ".join(collapsed(texts[i].split(), runs)).decode()
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if c == "text" else batch[c] for c in names], names)

    return docs.mapInArrow(collapse, docs.schema)
