"""License notices in texts, found by how well each known notice compresses them.

A block of text that repeats a notice shrinks most when the compressor starts
from that notice as its dictionary. The savings rank the notices, and the best
few are compared with the block word by word; the one that differs least wins.
Line breaks, comment marks, punctuation and letter case make no difference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.license_notices import NOTICES
from tapeline.llm.text import PUNCTUATION, chunks, documents, encoded, hashed_words, mix

#: Neighbouring words that a text must share with a notice to be looked at, and the
#: words of other text, a name for example, that may stand within a notice.
SHARED, WITHIN = 4, 30
#: Notices, best saving first, that are compared word by word; others that save as much as the last are too.
COMPARED = 6
#: A notice of this many words may differ in one word, one of twice as many in two, and so on.
WORDS_PER_DIFFERENCE = 16
UNKNOWN = "unknown"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash for each ``SHARED`` neighbouring words."""
    n = max(len(words) - SHARED + 1, 0)
    found = np.zeros(n, np.uint64)
    for k in range(SHARED):
        found = mix(found + words[k : k + n])
    return found


class NoticeMatcher:
    """Finds blocks of text that share words with notices, and names the notice of each."""

    def __init__(self, notices: dict[str, list[str]]):
        import zstandard

        texts = [(name, _words(text.encode())) for name, group in notices.items() for text in group]
        texts += [(name, _words(f"SPDX-License-Identifier: {name}".encode())) for name in notices]
        raw = lambda words: zstandard.ZstdCompressionDict(b" ".join(words), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.known = [(name, words, zstandard.ZstdCompressor(level=3, dict_data=raw(words))) for name, words in texts]
        self.plain = zstandard.ZstdCompressor(level=3)
        runs = [_runs(hashed_words([b" ".join(words)], PUNCTUATION)[0]) for _, words in texts]
        self.runs = np.unique(np.concatenate(runs))
        self.openings = {tuple(words[:SHARED]) for _, words in texts}
        self.longest = 2 * max(len(words) for _, words in texts)
        self.match = lru_cache(maxsize=10_000)(self._match)

    def blocks(self, texts: list[bytes]) -> Iterator[tuple[int, int, tuple[bytes, ...], bool]]:
        """Text number, line, words, and whether the text goes on, of each block.

        A block ends where no notice's words follow for a while, where another notice
        opens, or at twice the length of the longest notice.
        """
        words, at = hashed_words(texts, PUNCTUATION)
        hits = np.flatnonzero(np.isin(_runs(words), self.runs))
        owner = np.searchsorted(at, hits, side="right") - 1
        inside = hits + SHARED <= at[owner + 1]
        hits, owner = hits[inside], owner[inside]
        owners, starts = np.unique(owner, return_index=True)
        for i, found in zip(owners, np.split(hits, starts[1:])):
            lower = texts[i].lower()
            places = [m.span() for m in _WORD.finditer(lower)]
            word = lambda a, b: tuple(lower[s:e] for s, e in places[a:b])
            first = last = None
            line = passed = 0
            for hit in [*(found - at[i]).tolist(), None]:
                if first is not None and (
                    hit is None or hit - last > SHARED + WITHIN or hit - first >= self.longest
                    or word(hit, hit + SHARED) in self.openings
                ):
                    end = last + SHARED if hit is None else min(last + SHARED, hit)
                    line += lower.count(b"\n", passed, places[first][0])
                    passed = places[first][0]
                    yield int(i), line, word(first, end), end < len(places)
                    first = None
                first, last = hit if first is None else first, hit

    def _match(self, block: tuple[bytes, ...], goes_on: bool) -> tuple:
        """License, others that fit as well, saving, rank, and the words that the block adds and lacks."""
        data = b" ".join(block)
        ranked = sorted(((len(packer.compress(data)), name, words) for name, words, packer in self.known))
        limit = ranked[min(COMPARED, len(ranked)) - 1][0]
        compared = []
        for rank, (packed, name, words) in enumerate(ranked):
            if packed > limit:
                break
            steps = SequenceMatcher(None, block, words, autojunk=False).get_opcodes()
            same = [i for i, step in enumerate(steps) if step[0] == "equal"]
            if not same:
                continue
            # A block may be an excerpt: what the notice says before it, or after the text's end, is not missing.
            added = [w for tag, a, b, _, _ in steps if tag != "equal" for w in block[a:b]]
            lacked = [w for tag, _, _, a, b in steps[same[0] : same[-1]] if tag != "equal" for w in words[a:b]]
            if goes_on:
                lacked += words[steps[same[-1]][4] :][:1]
            compared.append((len(added) + len(lacked), rank, name, packed, added, lacked))
        saving = lambda packed: 1 - packed / len(self.plain.compress(data))
        text = lambda words: b" ".join(words).decode("utf-8", "replace")
        if not compared or min(compared)[0] > len(block) // WORDS_PER_DIFFERENCE:
            return UNKNOWN, [], saving(ranked[0][0]), None, text(block), ""
        differences, rank, name, packed, added, lacked = min(compared)
        others = sorted({c[2] for c in compared if c[0] == differences} - {name})
        return name, others, saving(packed), rank, text(added), text(lacked)


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Every block of ``docs`` (``doc_id, text``) that shares four neighbouring words with a notice.

    Columns: ``doc_id, line`` (where the block starts, from 0), ``license`` (an
    identifier of ``notices``, or ``unknown`` if all notices are worded too
    differently), ``others`` (licenses whose notices fit as well, as for an
    excerpt that several share), ``saving`` (how much smaller the notice makes
    the block), ``rank`` (notices that compressed it better but differ more; null
    if unknown), ``added_words`` and ``missing_words`` (how the wording differs).
    Notices are also known by their SPDX tag. Texts without such a block, null
    texts among them, give no rows. Repeated rows are reported as often as they
    occur; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["line", "license", "others", "saving", "rank", "added_words", "missing_words"]
    types = [pa.int32(), pa.string(), pa.list_(pa.string()), pa.float64(), pa.int32(), pa.string(), pa.string()]
    schema = (
        f"doc_id {kind}, line int, license string, others array<string>, saving double, rank int, "
        "added_words string, missing_words string"
    )

    def scan(batches):
        matcher = NoticeMatcher(notices)
        for batch in batches:
            texts = encoded(batch["text"])
            for start, end in chunks(texts):
                rows = [
                    (start + i, line, *matcher.match(words, goes_on))
                    for i, line, words, goes_on in matcher.blocks(texts[start:end])
                ]
                at, *columns = zip(*rows) if rows else [()] * (1 + len(names))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                    ["doc_id", *names],
                )

    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(documents(spark, tables))
