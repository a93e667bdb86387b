"""Finds stretches of a text that repeat themselves: loops of a sentence, a list or a few words.

A run is a stretch of words with a smallest period q (words q apart are equal) that spans at least two
periods and that no neighbouring word extends. Every run lies across the middle of some node of a
grammar for the text, so it is enough to look there:

1. Only words inside repeated windows can lie in a run. They form the stretches to compress.
2. Re-Pair replaces pairs that occur twice by new symbols until none is left; what remains is halved.
   All pairs that don't overlap a more frequent one are replaced in one round.
3. The runs across a symbol's middle are found once, at its first place.
4. They are copied to all places of the symbol, and those that a neighbour extends are dropped: they are
   part of a longer run across another symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dexlens.llm.hashing import SliceHasher, mix, ragged
from dexlens.llm.words import Words, batches, covered

MIN_WORDS = 12
#: Symbols whose middles are searched at once have up to so many words together.
SEARCHED_WORDS = 4_000_000
#: Rounds of Re-Pair end when fewer than one pair in so many can be replaced.
RARE = 16

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_SCHEMA = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
               "collapsed string")


@dataclass
class Symbols:
    """Grammar symbols: the words from ``start`` to ``end`` at a symbol's first place, cut at ``middle``.

    ``places`` are the first words of all its occurrences, those of symbol i from ``first[i]`` on.
    """

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    places: np.ndarray
    first: np.ndarray


def _replaceable(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each pair, and its rank among pairs that occur twice without overlap (0: it doesn't)."""
    codes, keys = pd.factorize(pairs)
    at = np.arange(len(pairs))
    repeats = np.append(False, codes[1:] == codes[:-1])  # only pairs of equal symbols follow themselves
    free = (at - np.maximum.accumulate(np.where(repeats, 0, at))) % 2 == 0
    counts = np.bincount(codes[free], minlength=len(keys))
    ranks = np.zeros(len(keys), np.int64)
    order = np.lexsort((mix(keys), counts))
    ranks[order] = np.arange(1, len(keys) + 1)
    ranks[counts < 2] = 0
    return codes, np.where(free, ranks[codes], 0)


def _chosen(ranks: np.ndarray) -> np.ndarray:
    """Pairs to replace: the highest ranks first, none that overlaps a chosen one."""
    left = np.concatenate([[0], ranks, [0]])
    chosen = np.zeros(len(ranks), bool)
    while left.any():
        best = (left[1:-1] > 0) & (left[1:-1] > left[:-2]) & (left[1:-1] > left[2:])
        chosen |= best
        taken = np.flatnonzero(best) + 1
        for near in (-1, 0, 1):
            left[taken + near] = 0
    return chosen


def compress(words: np.ndarray, groups: np.ndarray) -> Symbols:
    """A grammar for ``words``, whose symbols never reach across the borders of ``groups``."""
    symbols = pd.factorize(words)[0].astype(np.int64)
    starts, ends = np.arange(len(words)), np.arange(1, len(words) + 1)
    known = int(symbols.max(initial=0)) + 1
    found: list[tuple[np.ndarray, ...]] = []
    pairing = True
    while True:
        inside = np.flatnonzero(groups[1:] == groups[:-1])
        if not len(inside):
            break
        codes = ranks = np.zeros(0, np.int64)
        if pairing:
            pairs = np.full(len(symbols) - 1, -1, np.int64)
            pairs[inside] = symbols[inside] * known + symbols[inside + 1]
            codes, ranks = _replaceable(pairs)
            ranks[groups[1:] != groups[:-1]] = 0
            pairing = np.count_nonzero(ranks) * RARE >= len(symbols)
        if pairing:
            at = np.flatnonzero(_chosen(ranks))
            new = pd.factorize(codes[at])[0]
        else:
            fresh = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            nth = np.arange(len(groups)) - np.repeat(fresh, np.diff(np.append(fresh, len(groups))))
            at = inside[nth[inside] % 2 == 0]
            new = np.arange(len(at))
        found.append((new + known, starts[at], ends[at], ends[at + 1]))
        symbols[at] = new + known
        known = int(symbols[at].max()) + 1
        ends[at] = ends[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, starts, ends, groups = symbols[kept], starts[kept], ends[kept], groups[kept]
        if known > 2**31:  # keeps pairs within 64 bits
            codes, names = pd.factorize(symbols)
            symbols, known = codes.astype(np.int64), len(names)
    if not found:
        return Symbols(*[np.zeros(0, np.int64)] * 4, np.zeros(1, np.int64))
    rounds = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    names, start, middle, end = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((start, names, rounds))
    names, rounds, start, middle, end = names[order], rounds[order], start[order], middle[order], end[order]
    first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (rounds[1:] != rounds[:-1])))
    return Symbols(start[first], middle[first], end[first], start, np.append(first, len(start)))


def _reach(hashes: SliceHasher, one: np.ndarray, two: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``one`` and ``two`` on are equal, forwards or (``step`` -1) backwards."""
    low, high = np.zeros(len(one), np.int64), limit.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        half = (low[open_] + high[open_] + 1) // 2
        a, b = one[open_], two[open_]
        if step > 0:
            same = hashes.of(a, a + half) == hashes.of(b, b + half)
        else:
            same = hashes.of(a - half, a) == hashes.of(b - half, b)
        low[open_[same]] = half[same]
        high[open_[~same]] = half[~same] - 1
    return low


def _across_middles(words: np.ndarray, hashes: SliceHasher, symbols: Symbols, chosen: slice,
                    min_words: int) -> tuple[np.ndarray, ...]:
    """Runs across the middles of some symbols: symbol, first word, end, period."""
    start, middle, end = symbols.start[chosen], symbols.middle[chosen], symbols.end[chosen]
    found = []
    for right in (True, False):  # a run has a whole period on one side of the middle
        sizes = np.minimum(end - middle if right else middle - start, (end - start) // 2)
        which = np.repeat(np.arange(len(sizes)), sizes)
        period = ragged(np.ones(len(sizes), np.int64), sizes)
        cut = middle[which]
        same = words[cut - 1] == words[cut - 1 + period] if right else words[cut] == words[cut - period]
        which, period, cut = which[same], period[same], cut[same]
        low, high = (cut, cut + period) if right else (cut - period, cut)
        after = _reach(hashes, low, high, end[which] - high, 1)
        before = _reach(hashes, low, high, low - start[which], -1)
        length = before + period + after
        long = length >= np.maximum(min_words, 2 * period)
        begin = (low - before)[long]
        found.append((which[long] + chosen.start, begin, begin + length[long], period[long]))
    return tuple(np.concatenate(column) for column in zip(*found))


def runs_of(words: np.ndarray, groups: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``min_words`` words as rows (first word, length, period), in order.

    ``words`` are integers that tell words apart; runs stay inside one of the ``groups``, which are
    numbered in ascending order.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    symbols = compress(words, groups)
    hashes = SliceHasher(words)
    sizes = np.cumsum(symbols.end - symbols.start)
    found = []
    at = 0
    while at < len(sizes):
        upto = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SEARCHED_WORDS, "right"))
        part = slice(at, max(upto, at + 1))
        which, begin, end, period = _across_middles(words, hashes, symbols, part, min_words)
        copies = symbols.first[which + 1] - symbols.first[which]
        shift = symbols.places[ragged(symbols.first[which], copies)] - np.repeat(symbols.start[which], copies)
        begin, end = np.repeat(begin, copies) + shift, np.repeat(end, copies) + shift
        period = np.repeat(period, copies)
        before, after = np.maximum(begin - 1, 0), np.minimum(end, len(words) - 1)
        longer = (begin > 0) & (groups[before] == groups[begin]) & (words[before] == words[before + period])
        longer |= (end < len(words)) & (groups[after] == groups[begin]) & (words[after] == words[after - period])
        found.append(np.stack([begin, end - begin, period], 1)[~longer])
        at = part.stop
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # One stretch can be found with multiples of its period; the smallest comes first.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))
    return runs[new[: len(runs)]]


def runs_in_texts(words: Words, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs in a batch of texts, as rows (number of the first word in the batch, length, period)."""
    size = max(1, min_words // 2)
    at, windows = words.windows(size)
    repeated = pd.DataFrame({"text": words.documents[at], "window": windows}).duplicated(keep=False)
    at = at[repeated.to_numpy()]
    inside = np.flatnonzero(covered(at, at + size, len(words.starts)))
    texts = words.documents[inside]
    new = np.append(True, (np.diff(inside) > 1) | (np.diff(texts) > 0))[: len(inside)]
    runs = runs_of(words.hashes[inside], np.cumsum(new), min_words)
    runs[:, 0] = inside[runs[:, 0]]
    return runs


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every ``text``, and the text with each run cut down to its first period.

    Words are separated by spaces and ASCII control characters; they are numbered from 0, and the
    words left in ``collapsed`` are joined by one space. Works row by row, on whole texts: NULL and
    empty texts have no words, and repeated rows and rows without ``doc_id`` stay.
    """
    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            every = batch.column("text").to_pylist()
            for part in batches(every):
                texts = every[part]
                words = Words(texts)
                runs = runs_in_texts(words, min_words)
                owners = words.documents[runs[:, 0]]
                repeated = covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words.starts))
                first = words.first
                bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
                collapsed = []
                for i, text in enumerate(texts):
                    own = (text or "").encode().split()
                    if bounds[i] < bounds[i + 1]:
                        own = [w for w, drop in zip(own, repeated[first[i]: first[i + 1]].tolist()) if not drop]
                    collapsed.append(b" ".join(own))
                values = [runs[:, 0] - first[owners], runs[:, 1], runs[:, 2]]
                listed = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.start: part.stop], pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(find, RUNS_SCHEMA)
