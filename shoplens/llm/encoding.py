"""Token ids of whole texts, each distinct word encoded once by the tokenizer's library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.word_hashes import LOWER

#: Ends every document in token streams.
END_ID = 1
#: About so many bytes of words and ids are kept per worker before the store starts afresh.
KEPT_BYTES = 96 << 20
#: What an entry of the store takes beside the characters of its word and its ids.
_ENTRY_BYTES = 170
#: A control character that stands between words encoded in one call; it has an id of its own.
MARK = b"\x7f"
_LAST_MARKS = (b",", b".")


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer for which white space only separates words.

    Such a tokenizer gives a text the ids of its words one after the other, so a
    word's ids are looked up once and reused.  The tokenizer must lower-case its
    text, keep a run of letters together, and split punctuation from it.
    """

    def __init__(self, path: str, kept_bytes: int = KEPT_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        [self.mark] = self._ids([MARK])[0]
        self.last_marks = {mark: self._ids([mark])[0].tobytes() for mark in _LAST_MARKS}
        self.kept_bytes, self.bytes = kept_bytes, 0
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4")
                for found in self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; those of other than ASCII letters in one call, told apart at the marks."""
        others = []
        for word in words:
            letters = word[:-1] if word[-1:] in _LAST_MARKS else word
            if not (letters.isalpha() and letters.islower()):
                others.append(word)
                continue
            ids = self.known.get(letters)
            if ids is None:
                ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters.decode())])
                self.known[letters] = ids
            if letters is not word:
                self.known[word] = ids + self.last_marks[word[-1:]]
        plain = [word for word in others if MARK not in word]
        joined = self._ids([(b" " + MARK + b" ").join([*plain, b""])])[0]
        ends, start = np.flatnonzero(joined == self.mark).tolist(), 0
        for word, end in zip(plain, ends, strict=True):
            self.known[word] = joined[start:end].tobytes()
            start = end + 1
        if len(plain) < len(others):
            marked = [word for word in others if MARK in word]
            self.known.update(zip(marked, (ids.tobytes() for ids in self._ids(marked)), strict=True))

    def encode(self, data: bytes, end_id: int = END_ID) -> np.ndarray:
        """The ids of a UTF-8 text and the end id, as little-endian unsigned 32-bit integers."""
        if b"<|" not in data:  # special tokens are matched before letters are lower-cased
            data = data.translate(LOWER)
        words = data.replace(b"\n", b" ").split(b" ")
        found = list(map(self.known.get, words))
        if None in found:
            missing = {word for word, ids in zip(words, found, strict=True) if ids is None}
            if self.bytes > self.kept_bytes:
                self.known.clear()
                self.bytes = 0
            self._learn(list(missing))
            self.bytes += sum(map(len, missing)) + sum(len(self.known[word]) for word in missing) + _ENTRY_BYTES * len(missing)
            found = [self.known[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
        found.append(end_id.to_bytes(4, "little"))
        return np.frombuffer(b"".join(found), "<u4")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder."""
    return WordEncoder(path)
