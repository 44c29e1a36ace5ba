"""The corpus pipeline end to end, and what single stages keep and drop."""

from __future__ import annotations

import corpus_pipeline as P
from tapeline.llm.text import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_documents_end_in_full_sequences(spark, data_root):
    root = f"{data_root}/sf0.001"
    given = {r.doc_id for r in documents(spark, root).collect()}
    pieces = P.run(spark, root).toPandas()
    assert 0.5 * len(given) < pieces["doc_id"].nunique() <= len(given) and set(pieces["doc_id"]) <= given
    for _, placed in pieces.sort_values("offset").groupby("sequence_id"):
        ends = placed["offset"] + placed["length"]
        assert placed["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 2048


def test_stages_drop_copies_and_leaks_alone(spark, tmp_path):
    # Made-up texts: 2 is a near copy of 1, 4 holds a benchmark item, 3 and 5 only say yes.
    long = " ".join(f"word{i}" for i in range(60))
    item = "which of these five answers is the right one"
    texts = [long, long.replace("word59", "end"), "yes, this is something else altogether", f"Question: {item}? yes", "yes"]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in enumerate(texts, 1)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, "yes")], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda kept: sorted(r.doc_id for r in kept.collect())
    assert ids(P.one_of_each(spark, docs, str(tmp_path))) == [1, 3, 4, 5]
    assert ids(P.without_benchmarks(spark, docs, str(tmp_path))) == [1, 2, 3, 5]
    empty = docs.limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
