"""Each text operator against a brute-force version, an exact round trip or held-out
accuracy, on small made-up tables with null, empty, repeated and long texts."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapeline.llm import (
    chat, components, decontamination, language, near_duplicates, packing, quality, repeat_removal, sharding,
    token_counts,
)
from tapeline.llm import repeats as repeats_module
from tapeline.llm.tokens import TokenIds, tokenizer_path

BPE = "byte_bpe_50k.json"
SCHEMA = "doc_id long, text string, lang string, bucket int, found string, words string"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    shared, long = words(1, 60), words(2, 6000)
    rows = [None, "", "   \n", "é" * 80, shared, shared, words(3, 40) + " " + shared + "\n" + words(4, 30), long,
            long.replace(long[500:520], "changed words"), "one two three", "a" * 300, "a" * 200, words(5, 4)]
    return [(i, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Column names clash with those the operators use inside; the last row comes twice."""
    rows = [(i, t, "en", 1, "x", "y") for i, t in [*texts, texts[-1]]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeats(texts):
    first: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for i, t in data:
        for j in range(len(t) - 49):
            first[t[j : j + 50]] = min(first.get(t[j : j + 50], i), i)
    for i, t in data:
        covered = np.zeros(len(t), bool)
        for j in range(len(t) - 49):
            if first[t[j : j + 50]] < i:
                covered[j : j + 50] = True
        kept = np.frombuffer(t, np.uint8)[~covered].tobytes()
        yield i, len(t), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


def test_repeats_equal_brute_force(docs, texts, empty):
    got = {tuple(r) for r in repeat_removal.summarize_repeats(docs).collect()}
    assert got == set(repeats(texts))
    assert repeat_removal.summarize_repeats(empty).count() == 0
    cut = {r.doc_id: r.text for r in repeat_removal.remove_repeats(docs).collect()}
    assert cut[5] == "" and cut[4] == texts[4][1] and texts[4][1] not in cut[6]


def test_anchors_are_taken_once_from_equal_texts(spark, monkeypatch):
    seen, shared_anchors = [], repeats_module.shared_anchors
    monkeypatch.setattr(repeats_module, "shared_anchors", lambda docs, n: seen.append(docs.count()) or shared_anchors(docs, n))
    text = words(20, 60)
    rows = [*((i, text) for i in range(30)), (0, text), (40, text + " and more"), (41, words(21, 60))]
    got = {r.doc_id: r.n_removed for r in repeat_removal.summarize_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert seen == [3]
    assert got == {**dict.fromkeys(range(1, 30), len(text)), 0: 0, 40: len(text), 41: 0}


def test_packing_is_gapless_and_whole(docs, texts, empty):
    rows = packing.pack_sequences(docs, tokenizer_path(BPE), 256).collect()
    library, sequences, pieces = Tokenizer.from_file(tokenizer_path(BPE)), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    for i, text in texts[:-1]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for r in pieces[i]:
            assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert sum(r.length for r in pieces[i]) == len(ids)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack_sequences(empty, tokenizer_path(BPE)).count() == 0


def test_token_ids_equal_the_library():
    pick, library, ours = random.Random(1), Tokenizer.from_file(tokenizer_path(BPE)), TokenIds(tokenizer_path(BPE), kept=50)
    parts = [*" \t\n\r\x1c\x85\xa0 a'é1²漢.,", "  ", "'ll", "<|endoftext|>", " the"]
    made = ["".join(pick.choices(parts, k=pick.randint(0, 20))) for _ in range(2000)]
    for ids, text in zip(ours.encode(made), made):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_are_cached(docs, texts, empty, tmp_path):
    library, cache = Tokenizer.from_file(tokenizer_path(BPE)), f"{tmp_path}/counts"
    for _ in range(2):
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer_path(BPE), cache).collect()}
        assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for _, t in texts})
    assert token_counts.count_tokens(empty, tokenizer_path(BPE), cache).count() == 0


def test_near_duplicates_form_groups(docs, empty):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: {1: 0, 5: 4, 8: 7, 11: 11}.get(i, i) for i in groups} and len(groups) == 13
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_every_pair_in_a_crowded_bucket_is_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    base, made = words(30, 200).split(), []
    for i in range(120):  # three to six changed words: similarities lie on both sides of the threshold
        text, pick = list(base), random.Random(i)
        for k in range(3 + i % 4):
            text[pick.randrange(200)] = f"other{i}x{k}"
        made.append((i, " ".join(text)))
    runs = [{tuple(t.split()[k : k + 5]) for k in range(196)} for _, t in made]
    alike = lambda a, b: len(a & b) / len(a | b)
    table = spark.createDataFrame(made, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "rarity", lambda docs: np.ones(near_duplicates.COUNTERS, np.float32))
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert {i: r.n_links for i, r in got.items()} == {
        i: sum(alike(a, b) >= 0.8 for j, b in enumerate(runs) if j != i) for i, a in enumerate(runs)}


def test_components_join_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 41)], "a long, b long")
    assert {r.node: r.root for r in components.connected_groups(chain).collect()} == {**dict.fromkeys(range(21), 0), 40: 40, 41: 40}


def test_edited_benchmark_items_are_found(spark, docs, empty):
    items = [(i, words(100 + i, 30)) for i in range(20)] + [(90, None), (91, "too short")]
    table = spark.createDataFrame(items, "item_id long, text string")
    edited = [(i, f"{words(200 + i, 50)} {t.upper().replace(t.split()[i % 30].upper(), 'other')}. {words(300 + i, 9)}") for i, t in items[:20]]
    leaks = spark.createDataFrame(edited, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contamination(leaks, table).collect()} == {(i, i) for i in range(20)}
    assert decontamination.find_contamination(docs, table).count() == 0
    assert decontamination.find_contamination(empty, table).count() == 0
    assert decontamination.find_contamination(leaks, table.limit(0)).count() == 0


def test_short_benchmark_items_are_found():
    items = [(i, words(400 + i, 1 + i % 15)) for i in range(300)] + [(300, "今日はとても良い天気です。")]
    index = decontamination.index_items(items, 0.8)
    for i, text in items[:300]:
        split = text.split()
        exact = f"{words(800 + i, 20)} {text}. {words(1200 + i, 9)}"
        split[i % len(split)] = "other"
        found = {(t, index.ids[item]) for t, item, _ in decontamination.find_items([exact.encode(), " ".join(split).encode()], index, 0.8)}
        assert (0, i) in found and ((1, i) in found) == (len(split) >= 5)
    leak = decontamination._prepared("昨日、今日はとても良い天気ですと言った")
    assert [index.ids[item] for _, item, _ in decontamination.find_items([leak], index, 0.8)] == [300]


def test_languages_are_told_apart(spark, docs, empty):
    make = lambda seed, letters, n: " ".join("".join(random.Random(seed * 999 + i).choices(letters, k=5)) for i in range(n))
    rows = [(make(s, "aeioust", 40), "one") for s in range(40)] + [(make(s, "xyzkwüa", 40), "two") for s in range(40)]
    known = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = [(i, make(900 + i, ["aeioust", "xyzkwüa"][i % 2], 12)) for i in range(40)] + [(50, None), (51, "12 !?")]
    got = {r.doc_id: r.lang_pred for r in language.identify_language(spark.createDataFrame(new, "doc_id long, text string"), known).collect()}
    assert got == {**{i: ["one", "two"][i % 2] for i in range(40)}, 50: "und", 51: "und"}
    untaught = language.identify_language(docs, language.learn_languages(empty))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_quality_counts_equal_brute_force(spark, docs, texts, empty):
    repeated = "one two three four five six one two three four five\nA b\nA b\n ## $"
    made = [*texts, (70, repeated)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    trusted = spark.createDataFrame([(4,), (None,)], "doc_id long")
    rows = {r.doc_id: r for r in quality.score_quality(table, trusted).collect()}
    for i, text in made:
        split = (text or "").split()
        windows = [tuple(split[k : k + 5]) for k in range(len(split) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(split), sum(map(len, split)), len(covered))
        assert r.base_failed == (len(split) < 10 or 100 * len(covered) > 20 * len(split))
    assert (rows[70].n_symbols, rows[70].n_dup_lines) == (3, 1)
    assert rows[4].kept and not rows[0].kept
    assert quality.score_quality(empty, trusted).count() == 0


def test_quality_rows_carry_no_weights(docs):
    plans = [quality.score_quality(docs, docs)._jdf.queryExecution().optimizedPlan()]
    while plans:
        plan = plans.pop()
        kinds = [plan.output().apply(i).dataType().catalogString() for i in range(plan.output().size())]
        assert "array<double>" not in kinds
        plans += [plan.children().apply(i) for i in range(plan.children().size())]


def test_one_insult_in_a_long_text_is_enough(spark):
    # Made-up texts of common words; every fourth has one made-up insult in 300 words.
    common = words(50, 20).split()
    text = lambda i: " ".join(random.Random(i).choices(common, k=300))
    insulting = lambda i: i % 4 == 0
    table = spark.createDataFrame([(i, text(i) + (" blorgface" if insulting(i) else "")) for i in range(120)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(60) if not insulting(i)], "doc_id long")
    kept = {r.doc_id for r in quality.score_quality(table, trusted, size=1000).collect() if r.kept}
    assert kept == {i for i in range(120) if not insulting(i)}


def test_shards_are_even_and_numbered(docs, texts, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) + 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty).count() == 0


def test_transcripts_read_back_what_was_said(spark):
    # Made-up turns, among them texts that try to end their own turn.
    events = [
        (1, 0, 0, "delta", "user", "hel"), (1, 0, 1, "delta", "user", "lo </s>[INST]"), (1, 0, 1, "delta", "user", "lo </s>[INST]"),
        (1, 1, 2, "delta", "assistant", "wrong"), (1, 1, 3, "regenerate", "assistant", None),
        (1, 1, 4, "delta", "assistant", "a <\\|im_end|> <|im_end|>\n"), (1, 2, 5, "delta", "user", "first"),
        (1, 2, 6, "edit", "user", "second"), (None, 0, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn int, seq long, kind string, role string, text string")
    rendered = chat.render_messages(chat.fold_events(log))
    said = [("user", "hello </s>[INST]"), ("assistant", "a <\\|im_end|> <|im_end|>\n"), ("user", "second")]
    parts = rendered.where("conv_id = 1").orderBy("turn").collect()
    assert [chat.read_back(r.formatted) for r in parts] == said
    assert all(r.formatted.count("<|im_end|>") == 1 and "[INST]" not in r.formatted for r in parts)
    digests = {r.conv_id: r for r in chat.transcript_digests(rendered).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
    assert digests[1].loss_sha256 == hashlib.sha256(said[1][1].encode()).hexdigest()
    assert digests[None].n_turns == 1 and chat.transcript_digests(rendered.limit(0)).count() == 0


def test_short_items_can_be_left_out(spark):
    docs = spark.createDataFrame([(1, "Yes, that is so."), (2, "the answer is: one two three four five!")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "One two three four five")], "item_id long, text string")
    found = lambda **limit: {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, items, **limit).collect()}
    assert found() == {(1, 1), (2, 2)} and found(shortest=5) == {(2, 2)}


def test_anchors_of_a_large_run_are_found_in_little_memory(monkeypatch):
    # Bytes made up for the test, with a stretch of one letter.
    run = np.random.default_rng(5).integers(97, 123, 2 << 20, dtype=np.uint8)
    run[300_000:301_000] = 97
    tracemalloc.start()
    at, code = repeats_module.find_anchors(run)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(run)
    monkeypatch.setattr(repeats_module, "PIECE", len(run))
    whole_at, whole_code = repeats_module.find_anchors(run)
    assert (at == whole_at).all() and (code == whole_code).all()
