"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of signs. A run of three letters is the
product of its letters' vectors, each rotated by its place in the run; a text is
the sum of its runs. Vectors of different runs are nearly orthogonal, so sums
can be compared: a language is the sum of its example texts, and a text takes
the language whose vector has the highest cosine with its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.text import chunks, documents

#: Dimensions of the vectors; symbols that letters are hashed to (0 stands for anything else).
DIMENSIONS = 1024
SYMBOLS = 4096
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """For each code point the symbol of its lower-case letter, 0 for other characters."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = 1 + ord(letter.lower()[0]) * 2654435761 % (1 << 32) % (SYMBOLS - 1)
    return table


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Sign vectors of all symbols, rotated for the first, second and third place."""
    signs = np.random.RandomState(7).randint(0, 2, (SYMBOLS, DIMENSIONS)).astype(np.int8) * 2 - 1
    return np.stack([np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs])


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of texts, and whether each has a letter at all."""
    vectors, lettered = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    symbols, first, second, third = _symbol_of(), *_letters()
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    if not len(points):
        return vectors, lettered
    ends = np.cumsum([len(t) + 1 for t in texts])
    s = symbols[points].astype(np.uint64)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends, prepend=0))
    lettered[doc[s > 0].astype(np.int64)] = True
    # A run lies within one text and has its middle letter; text ends are no letters, so runs may touch them.
    runs = (doc[1:-1] << np.uint64(36)) | (s[:-2] << np.uint64(24)) | (s[1:-1] << np.uint64(12)) | s[2:]
    runs, counts = np.unique(runs[s[1:-1] > 0], return_counts=True)
    kinds, place = np.unique(runs & np.uint64((1 << 36) - 1), return_inverse=True)
    part = lambda shift: (kinds >> np.uint64(shift)) & np.uint64(SYMBOLS - 1)
    bound = (first[part(24)] * second[part(12)] * third[part(0)]).astype(np.float32)
    owner = (runs >> np.uint64(36)).astype(np.int64)
    weights = counts.astype(np.float32)
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=len(texts)))
    for a, b in zip(edges, edges[1:]):
        v = weights[a:b] @ bound[place[a:b]]
        vectors[owner[a]] = v / max(np.linalg.norm(v), 1e-9)
    return vectors, lettered


def learn_languages(examples: DataFrame, most: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Language names and their unit vectors, from rows ``(text, lang)``.

    ``most`` bounds the examples read: beyond it, texts are chosen by their
    digest. Rows without text or language are ignored.
    """
    examples = examples.where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, most / max(examples.count(), 1))
    chosen = examples.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for a, b in chunks(texts, 1 << 20):
                vectors, _ = text_vectors(texts[a:b])
                for lang, vector in zip(langs[a:b], vectors):
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"],
        )

    sums = chosen.select("text", "lang").mapInArrow(add_up, "lang string, vector array<double>")
    place = F.posexplode("vector").alias("place", "value")
    profile = (
        sums.select("lang", place).groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("vector"))
        .orderBy("lang").collect()
    )
    vectors = np.array([r["vector"] for r in profile], np.float32).reshape(len(profile), DIMENSIONS)
    return [r["lang"] for r in profile], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify_language(docs: DataFrame, languages: tuple[list[str], np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row, with ``lang_pred`` and ``score``.

    ``score`` is the cosine with the language chosen, cut to 0 to 1. A text
    that is null or has no letter gets ``und`` with score 0, as does every text
    when no language was learnt. Only ``text`` decides; ties go to the name
    that sorts first. Repeated rows are all kept.
    """
    names, profiles = languages
    docs = docs.select(*keep, F.col("text").alias("_text"))
    read = docs.schema
    schema = ", ".join([f"`{c}` {read[c].dataType.simpleString()}" for c in keep] + ["lang_pred string", "score double"])

    def predict(batches):
        for batch in batches:
            texts = [t or "" for t in batch["_text"].to_pylist()]
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for a, b in chunks(texts, 1 << 20) if names else ():
                vectors, lettered = text_vectors(texts[a:b])
                cosines = vectors @ profiles.T
                best = cosines.argmax(axis=1)
                for i in np.flatnonzero(lettered):
                    langs[a + i], scores[a + i] = names[best[i]], min(1.0, max(0.0, float(cosines[i, best[i]])))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*keep, "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which no profile learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = documents(spark, tables)
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs, languages)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
