"""Token ids of texts, as a tokenizer file's own library gives them.

Byte-level BPE tokenizers encode each white-space delimited piece on its own,
so the ids of a piece are kept and looked up again: most of a corpus consists
of pieces seen before.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: White space as Unicode defines it; control characters 28 to 31 are not part of it.
_WS = "\t-\r \x85\xa0  -     　"
#: A piece: a word with the space before it, or a run of white space without its last character.
_PIECE = re.compile(f" ?[^{_WS}]++|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
#: A word of Latin letters and the punctuation behind it, which byte-level tokenizers take apart.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_ENDED = re.compile(f"( ?[{_LETTERS}]+)([!-/:-@\\[-`{{-~]+)")
_SPACED = re.compile(f" [{_LETTERS}]+")
#: Words with a space before them that are encoded as one text.
_JOINED = 64


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenIds:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    Strings of special tokens inside a text are read as the library reads them
    by default. ``kept`` bounds the pieces held in memory; pieces beyond it are
    encoded each time they occur.
    """

    def __init__(self, path: str, kept: int = 600_000):
        self.kept = kept
        self.pieces: dict[str, bytes] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: [np.array(x, "<u4").tobytes() for x in model.encode(texts, num_threads=1)]
            self.specials, self.by_piece = None, False
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self._encode = lambda texts: [
            np.array(x.ids, "<u4").tobytes() for x in model.encode_batch_fast(texts, add_special_tokens=False)
        ]
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts.get("normalizer")
        )
        #: By id: whether a token starts with a space, which the vocabulary writes as a letter of its own.
        self.opens = np.zeros(model.get_vocab_size(), bool)
        self.opens[[i for token, i in model.get_vocab().items() if token.startswith("\u0120")]] = True
        added = [re.escape(t["content"]) for t in parts.get("added_tokens") or []]
        self.specials = re.compile("|".join(added)) if added else None

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The id bytes of words that each start with a space and have no other."""
        out = []
        for ids in self._encode(["".join(words[i : i + _JOINED]) for i in range(0, len(words), _JOINED)]):
            edges = (4 * np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])).tolist()
            out += [ids[a:b] for a, b in zip(edges, [*edges[1:], len(ids)])]
        return out

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of new pieces and of their parts: a word is encoded once, whatever stands behind it."""
        cut = {p: found.groups() for p in pieces if (found := _ENDED.fullmatch(p))}
        parts = {x for both in cut.values() for x in both if x not in self.pieces}.union(p for p in pieces if p not in cut)
        words = [p for p in parts if _SPACED.fullmatch(p)]
        others = list(parts.difference(words))
        known = dict(zip(words, self._encode_words(words))) | dict(zip(others, self._encode(others)))
        of = lambda part: known.get(part) or self.pieces[part]
        return known | {p: of(word) + of(end) for p, (word, end) in cut.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The id bytes of each text, four bytes a token."""
        if not self.by_piece:
            return self._encode(texts)
        out, unfinished, new = [b""] * len(texts), [], set()
        for i, text in enumerate(texts):
            if self.specials and self.specials.search(text):
                out[i] = self._encode([text])[0]
                continue
            pieces = _PIECE.findall(text)
            ids = list(map(self.pieces.get, pieces))
            if None in ids:
                unfinished.append((i, pieces, ids))
                new.update([p for p, known in zip(pieces, ids) if known is None])
            else:
                out[i] = b"".join(ids)
        fresh = self._encode_pieces(list(new))
        for i, pieces, ids in unfinished:
            out[i] = b"".join([fresh[p] if known is None else known for p, known in zip(pieces, ids)])
        if len(self.pieces) + len(fresh) <= self.kept:
            self.pieces.update(fresh)
        return out


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder for each file and Python worker."""
    return TokenIds(path)
