"""Splits texts into the pre-tokens of two public byte-pair tokenizers, a batch at a time.

A byte-pair tokenizer first cuts a text by a pattern and then merges inside each piece, so a piece
always gives the same tokens. Splitting is done here on whole batches with numpy; the tokenizers
library then encodes each distinct piece once (see token_ids and token_counts).
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from dexlens.llm.hashing import SliceHasher

OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
#: Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BATCH_CHARS = 1_000_000


@functools.cache
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


@functools.cache
def unsettled_characters() -> np.ndarray:
    """Code points that normalising or lower-casing may join to a neighbour, lengthen or re-sort.

    Texts that hold one are left to the library as a whole.
    """
    kinds = character_kinds()
    unsettled = np.zeros(0x110000, bool)
    for code in range(0x80, 0x110000):
        char = chr(code)
        group = unicodedata.category(char)
        if group in ("Cn", "Co", "Cs"):
            unsettled[code] = True
            continue
        lower = char.lower()
        unsettled[code] = (group[0] == "M" or unicodedata.normalize("NFC", char) != char or len(lower) != 1
                           or kinds[ord(lower)] != kinds[code])
    unsettled[0x1100:0x1200] = True  # Hangul letters, which compose to syllables
    return unsettled


@functools.cache
def unassigned_characters() -> np.ndarray:
    """Code points without a known kind: a library with newer Unicode tables may see letters in them."""
    unassigned = np.zeros(0x110000, bool)
    unassigned[[code for code in range(0x110000) if unicodedata.category(chr(code)) == "Cn"]] = True
    return unassigned


def holds(text: str, marked: np.ndarray) -> bool:
    """Whether a text has one of the marked code points."""
    return not text.isascii() and bool(marked[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any())


@dataclass
class Pieces:
    """Pre-tokens of a batch: places in ``joined``, the document of each, and their hashes."""

    joined: str
    starts: np.ndarray
    ends: np.ndarray
    documents: np.ndarray
    hashes: np.ndarray

    def text(self, i: int) -> str:
        return self.joined[self.starts[i]: self.ends[i]]


def batches(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about a million characters; a longer text is a run by itself."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield slice(first, len(texts))


def _contractions(codes: np.ndarray, kinds: np.ndarray, starts: np.ndarray, any_case: bool) -> None:
    """Cut 's 't 'm 'd 're 've 'll where an apostrophe begins a piece and a letter follows it."""
    at = np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & (kinds[1:] == LETTER))
    if not len(at):
        return
    padded = np.append(codes, [0, 0])
    one, two = padded[at + 1], padded[at + 2]
    if any_case:
        one, two = (np.where((x >= 65) & (x <= 90), x + 32, x) for x in (one, two))
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for chosen, letters in ((at[short], 1), (at[long], 2)):
        starts[chosen + 1] = False
        rest = chosen + 1 + letters
        rest = rest[rest < len(codes)]
        starts[rest[kinds[rest] == LETTER]] = True


def split(texts: list[str], spaced: bool) -> Pieces:
    """Cut texts into pre-tokens.

    ``spaced``: a piece may begin with one space and white space is kept (byte_bpe files).
    Otherwise white space is dropped, digits stand alone and case does not matter (word_bpe files).
    """
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[codes]
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[breaks] = BREAK
    starts = np.ones(len(codes), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
    starts[breaks] = True
    starts[breaks[:-1] + 1] = True
    if spaced:
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))  # white space just before a word
        starts[last] = True
        starts[last[codes[last] == 0x20] + 1] = False
    else:
        starts |= kinds == NUMBER
    _contractions(codes, kinds, starts, any_case=not spaced)
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], len(codes))
    wanted = kinds[begin] != BREAK
    if not spaced:
        wanted &= kinds[begin] != SPACE
    begin, end = begin[wanted], end[wanted]
    return Pieces(joined, begin, end, np.searchsorted(breaks, begin), SliceHasher(codes).of(begin, end))
