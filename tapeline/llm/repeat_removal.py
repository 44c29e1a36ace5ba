"""Removal of passages that an earlier document already has."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapeline.llm.repeats import spans_of, with_repeats
from tapeline.llm.text import documents, encoded


def _spans(batch: pa.RecordBatch):
    for text, found, copied in zip(encoded(batch["text"]), batch["_found"].to_pylist(), batch["_copied"].to_pylist()):
        yield text, [(0, len(text))] if copied else spans_of(found, len(text)) if found else []


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Shrink spans to the UTF-8 characters that lie fully within them."""
    inner = []
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if end > start:
            inner.append((start, end))
    return inner


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage of 50 bytes or more cut from ``text`` that a
    document with a smaller ``doc_id`` has.

    Characters are cut whole. Rows and all other columns stay; a text of which
    nothing is left becomes empty. See ``with_repeats`` for nulls and repeats.
    """
    names = docs.columns
    joined = with_repeats(docs)

    def cut(batches):
        for batch in batches:
            texts = [_without(t, whole_characters(t, s)).decode() for t, s in _spans(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names], names)

    return joined.select(*names, "_found", "_copied").mapInArrow(cut, docs.schema)


def summarize_repeats(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: the bytes that
    repeats cover, in how many runs, and the digest of all others."""

    def digest(batches):
        for batch in batches:
            rows = [
                (len(t), sum(b - a for a, b in s), len(s), hashlib.sha256(_without(t, s)).hexdigest()) for t, s in _spans(batch)
            ]
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    joined = with_repeats(docs.select("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(digest, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What repeats take from every document."""
    return summarize_repeats(documents(spark, tables))
