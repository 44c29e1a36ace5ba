"""Packed token files: exact round trips of ids and of documents."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeline.llm.token_files import BLOCK, pack, read_token_files, unpack, write_token_files
from tapeline.llm.tokens import tokenizer_path

BPE = "byte_bpe_50k.json"


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(0, 2**64 - 1), st.integers(1, 300)), max_size=12), st.data())
def test_ids_of_any_width_come_back(parts, data):
    ids = np.array([x >> (64 - bits) if bits else 0 for bits, x, n in parts for _ in range(n)], np.uint64)
    words, blocks, escapes = pack(ids)
    assert len(blocks) == -(-len(ids) // BLOCK) and len(words) <= max(len(ids), 0)
    assert (unpack(words, blocks, escapes, 0, len(ids)) == ids).all()
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert (unpack(words, blocks, escapes, start, end) == ids[start:end]).all()


def test_small_ids_share_words():
    assert len(pack(np.zeros(2400, np.uint64))[0]) == 10
    assert len(pack(np.full(240, 9000))[0]) == 60


def test_documents_come_back_in_order(spark, tmp_path):
    # Made-up texts; the column names clash with those of the files.
    texts = {None: "no number", 9: None, 2: "", 5: "a longer text, " * 3000, 7: "</s> and <unk>", -4: "first"}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(7, "another", 1, "x"), (7, "another", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, words string").repartition(4)
    write_token_files(docs, tokenizer_path(BPE), f"{tmp_path}/ids")
    got = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE))
    encode = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert [r.doc_id for r in got] == [None, -4, 2, 5, 7, 7, 7, 9]
    assert sorted(bytes(r.ids) for r in got) == sorted(encode(t) for _, t, *_ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    sums = read_token_files(spark, f"{tmp_path}/ids", zlib.crc32, "ids_crc32 long").collect()
    assert {(r.start, r.ids_crc32) for r in sums} == {(r.start, zlib.crc32(r.ids)) for r in got}


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(BPE), f"{tmp_path}/ids")
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0
