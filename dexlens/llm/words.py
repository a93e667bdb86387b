"""The words of a batch of texts as arrays: places, documents and hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dexlens.llm.hashing import SliceHasher

BATCH_CHARS = 2_000_000
#: Words are runs of anything but a space and the ASCII control characters tab to carriage return.
VISIBLE = np.ones(256, bool)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
#: Words as above, and runs of other visible characters as words of their own.
WORDS_AND_MARKS = np.where(ALPHANUMERIC, 1, np.where(VISIBLE, 2, 0)).astype(np.uint8)
WORDS_AND_MARKS[65:91] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def batches(texts: list[str | None], chars: int = BATCH_CHARS) -> Iterator[slice]:
    """Runs of texts of about ``chars`` characters; a longer text is a run by itself."""
    first = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if size and size + length > chars:
            yield slice(first, i)
            first, size = i, 0
        size += length
    if first < len(texts):
        yield slice(first, len(texts))


class Words:
    """Words of some texts (None: no text), in order.

    A word is a run of bytes of one kind, by the table ``kinds``; bytes of kind 0 are in no word.

    ``data`` holds the texts as UTF-8, each followed by a line break; ``ends_at`` are those breaks.
    Words ``first[i]`` to ``first[i + 1]`` belong to text i.
    """

    def __init__(self, texts: list[str | None], kinds: np.ndarray = VISIBLE, lower: bool = False):
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.ends_at = np.cumsum([len(t) + 1 for t in encoded], dtype=np.int64) - 1
        kind = np.zeros(len(self.data) + 1, np.uint8)
        kind[1:] = kinds[self.data]
        kind[self.ends_at + 1] = 0
        edges = np.flatnonzero(kind[1:] != kind[:-1])
        self.starts = edges[kind[edges + 1] > 0]
        self.ends = edges[kind[edges] > 0]
        self.bytes = SliceHasher(self.data)
        self.hashes = self.bytes.of(self.starts, self.ends)
        self.documents = np.searchsorted(self.ends_at, self.starts)
        self.first = np.searchsorted(self.documents, np.arange(len(texts) + 1))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one text, and the runs' hashes."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        at = at[self.documents[at] == self.documents[at + size - 1]]
        return at, SliceHasher(self.hashes).of(at, at + size)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the places of an array of ``size`` that lie in any of the intervals."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
