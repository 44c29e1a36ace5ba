"""Periodic runs against a brute-force search, and texts cut down to one period."""

from __future__ import annotations

import hashlib
from random import Random

from tapeline.llm.word_runs import PERIODS, WORDS, collapse_runs, summarize_runs, word_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, the smallest first."""
    found = {}
    for q in range(1, len(words) // PERIODS + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(WORDS, PERIODS * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((s, e, q) for (s, e), q in found.items())


def looping(draw: Random) -> list[str]:
    words = []
    for _ in range(draw.randint(0, 6)):
        letters = draw.choice(["ab", "abc", "abcdefgh"])
        unit = draw.choices(letters, k=draw.randint(1, 15))
        words += (unit * draw.randint(1, 30))[: draw.randint(1, 200)]
    return words


def test_runs_equal_brute_force():
    draw, found = Random(3), 0
    for _ in range(250):
        texts = [looping(draw) for _ in range(draw.randint(1, 4))]
        for words, runs in zip(texts, word_runs([" ".join(w).encode() for w in texts])):
            expected = sorted(brute_force(words), key=lambda r: (r[0], r[2]))
            assert [tuple(r) for r in runs.tolist()] == expected
            found += len(expected)
    assert found > 500


def test_case_and_other_white_space_matter():
    same, cases, spaces = b"a b " * 12, b"a b A b " * 6, b"a\xc2\xa0b " * 24
    assert [r.tolist() for r in word_runs([same, cases, spaces])] == [[[0, 24, 2]], [[0, 24, 4]], [[0, 24, 1]]]


def test_summaries_and_odd_rows(spark):
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    loop = "start " + "go on and " * 40_000 + "end"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one  two"), (5, loop), (5, loop), (None, "x " * 24)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, runs string").repartition(3)
    got = {(r.doc_id, *tuple(r)[1:]) for r in summarize_runs(docs).collect()}
    none = (0, None, None, None, None, digest(""))
    assert got == {
        (1, *none, digest("")), (2, *none, digest("")), (3, *none, digest("")), (4, *none, digest("one two")),
        (5, 1, 1, 120_000, 3, 40_000_000, digest("1,120000,3\n"), digest("start go on and end")),
        (None, 1, 0, 24, 1, 24_000, digest("0,24,1\n"), digest("x")),
    }
    assert summarize_runs(docs).count() == len(rows)
    cut = sorted((r.doc_id or 0, r.text or "", r.runs) for r in collapse_runs(docs).collect())
    assert cut == [(0, "x", "x"), (1, "", "x"), (2, "", "x"), (3, " \n", "x"), (4, "one  two", "x"),
                   (5, "start go on and end", "x"), (5, "start go on and end", "x")]
    assert summarize_runs(docs.limit(0)).count() == 0
