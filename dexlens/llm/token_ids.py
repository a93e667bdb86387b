"""Token ids of whole texts, exactly as the tokenizers library gives them, at a fraction of its time."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from dexlens.llm import pretokens
from dexlens.llm.hashing import ragged

CACHED_WORDS = 1_500_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file, to be sent to the executors (a few MB at most)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts for a tokenizer whose tokens mark the ends of words (``</w>``).

    Each distinct word goes through the library once; a worker remembers up to ``CACHED_WORDS``
    words and starts afresh beyond that, which changes the time only. Texts with special-token
    strings, or with characters that normalising may change, are encoded by the library whole.
    """

    spaced = False  # whether a word may begin with a space

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._first = np.empty(0, np.int64)
        self._count = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word ends among them."""
        lines = [" ".join(words[i: i + 500]) for i in range(0, len(words), 500)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer doesn't end every word with a </w> token")
        return ids, ends

    def _unsure(self) -> np.ndarray:
        """Characters whose texts are left to the library."""
        return pretokens.unsettled_characters()

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, ends = self._encoded(words)
        counts = np.diff(ends, prepend=0)
        keys = np.append(self._keys, keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._first = np.append(self._first, len(self._ids) + ends - counts)[order]
        self._count = np.append(self._count, counts)[order]
        self._ids = np.append(self._ids, ids)

    def _encode_split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = pretokens.split(texts, self.spaced)
        codes, keys = pd.factorize(pieces.hashes)
        if not len(keys):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(self._keys) + len(keys) > CACHED_WORDS:
            self._forget()
        found = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = found < len(self._keys)
        new[inside] = self._keys[found[inside]] != keys[inside]
        if new.any():
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            self._learn(keys[new], [pieces.text(i) for i in example[new].tolist()])
            found = np.searchsorted(self._keys, keys)
        counts = self._count[found][codes]
        ids = self._ids[ragged(self._first[found][codes], counts)]
        return ids, np.bincount(pieces.documents, counts, len(texts)).astype(np.int64)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for part in pretokens.batches(texts):
            own = texts[part]
            unsettled = self._unsure()
            by_library = {}
            for i, text in enumerate(own):
                if pretokens.holds(text, unsettled) or any(s in text for s in self._special):
                    by_library[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            ids, counts = self._encode_split(["" if i in by_library else t for i, t in enumerate(own)])
            ends = np.cumsum(counts)
            for i, (end, count) in enumerate(zip(ends.tolist(), counts.tolist())):
                yield by_library[i] if i in by_library else ids[end - count: end]


class ByteEncoder(WordEncoder):
    """Encodes texts for a byte-level tokenizer, whose words keep the space before them."""

    spaced = True

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate([np.array(i, np.uint32) for i in encoded]), np.cumsum([len(i) for i in encoded])

    def _unsure(self) -> np.ndarray:
        return pretokens.unassigned_characters()


@functools.lru_cache(2)
def byte_encoder(source: str) -> ByteEncoder:
    """One encoder for each worker process."""
    return ByteEncoder(source)


@functools.lru_cache(2)
def word_encoder(source: str) -> WordEncoder:
    """One encoder for each worker process, so that its words stay known from task to task."""
    return WordEncoder(source)
