"""License notices: excerpts, comment marks, changed words, and the ranking by compression."""

from __future__ import annotations

import pytest

from tapeline.llm import licenses
from tapeline.llm.license_notices import NOTICES

COLUMNS = "doc_id long, text string"


def named(spark, texts):
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), COLUMNS)).collect()
    return {(r.doc_id, r.line): r for r in rows}


def test_excerpts_tags_and_versions_are_named(spark):
    rows = named(spark, [
        "SPDX-License-Identifier: MIT",
        "it under the terms of the GNU General Public License as published by",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Redistribution and use in source and binary forms, with or without",
        "x\nReleased under the MIT License. Licensed under CC BY-NC 4.0.\nmore",
        "This work is licensed under the GNU General Public License, version 3. Thanks",
        "This work is licensed under the GNU General Public License, version 9. Thanks",
        "My license is my own", None, "", "license " * 50_000,
    ])
    assert {key: (r.license, r.others) for key, r in rows.items() if key[0] != 4} == {
        (0, 0): ("MIT", []), (1, 0): ("GPL-2.0", ["GPL-3.0"]), (2, 0): ("MIT", []),
        (3, 0): ("BSD-2-Clause", ["BSD-3-Clause"]), (5, 0): ("GPL-3.0", []), (6, 0): ("unknown", []),
    }


def test_each_notice_of_a_line_is_reported(spark):
    text = "x\nReleased under the MIT License. Licensed under CC BY-NC 4.0.\nmore"
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text), (1, text)], COLUMNS)).collect()
    assert sorted((r.line, r.license) for r in rows) == [(1, "CC-BY-NC-4.0")] * 2 + [(1, "MIT")] * 2


def test_whole_notices_in_comments_report_what_was_changed(spark):
    # A made-up holder's name stands in for the usual words.
    text = NOTICES["MIT"][0].replace("THE AUTHORS OR", "JANE DOE OR").replace("\n", "\n// ")
    (row,) = named(spark, [f"import x\n// {text}\n\nint main"]).values()
    assert (row.line, row.license, row.added_words, row.missing_words) == (1, "MIT", "jane doe", "the authors")


def test_notices_of_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", "Released under the MIT License.", "z", 0.5)], "doc_id string, text string, license string, saving double")
    assert [(r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()] == [("a", "MIT")]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("step", [7, 12])
def test_the_best_compressing_notices_hold_the_closest_wording(step, monkeypatch):
    """Comparing the few that compress a block best finds what comparing all of them finds."""
    texts = []
    for group in NOTICES.values():
        for notice in group:
            words = notice.split()
            texts += [" ".join(words[i : i + 3 * step]) for i in range(0, len(words), step)] + [notice]
    few = licenses.NoticeMatcher(NOTICES)
    blocks = [(words, goes_on) for _, _, words, goes_on in few.blocks([t.encode() for t in texts])]
    found = [few.match(*block)[0] for block in blocks]
    monkeypatch.setattr(licenses, "COMPARED", len(few.known))
    thorough = licenses.NoticeMatcher(NOTICES)
    every = [thorough.match(*block) for block in blocks]
    assert all(name in [best, *others] for name, (best, others, *_) in zip(found, every))
    # The best saving alone already names most blocks.
    assert len(few.known) > 3 * 6 and sum(e[3] == 0 for e in every) > len(every) / 2
