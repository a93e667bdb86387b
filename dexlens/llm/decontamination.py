"""Finds benchmark texts inside training documents and removes the documents that hold them.

Training text is indexed, not the benchmark: every few megabytes of documents get a suffix array over
their words, and every suffix of every benchmark item is looked up there by binary search. Documents
stay where they are read, so the job shuffles nothing, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm.hashing import ragged
from dexlens.llm.texts import with_names_free
from dexlens.llm.words import ALPHANUMERIC, Words, batches, covered

WINDOW = 10
BLOCK_CHARS = 32_000_000
PART_WORDS = 1_000_000
FOUND = "_found"
FOUND_TYPE = "struct<n_words: bigint, n_hit: bigint, longest: bigint, items: array<string>, hits: binary>"


class BenchmarkSuffixes:
    """The first ``window`` words of every suffix of some items; of a shorter item only the whole.

    Each word is stored once, as a hash: about 1.5 bytes for each character. A suffix is the place of its
    first word among them.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        self.window = window
        words = Words([text for _, text in items], ALPHANUMERIC, lower=True)
        self.hashes = words.hashes
        self.first = words.first  # the first word of each item

    def describe(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word in the item, and number of words of the suffixes at some places."""
        item = np.searchsorted(self.first, places, "right") - 1
        return item, places - self.first[item], np.minimum(np.diff(self.first)[item], self.window)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All suffixes and their numbers of words, some at a time."""
        for low in range(0, len(self.hashes), PART_WORDS):
            places = np.arange(low, min(low + PART_WORDS, len(self.hashes)))
            item, _, size = self.describe(places)
            whole = places + size <= self.first[item + 1]
            yield places[whole], size[whole]


class SuffixArray:
    """The word positions of some documents, sorted by the ``window`` words that begin there."""

    def __init__(self, words: Words, window: int = WINDOW):
        self._hashes, ids = np.unique(words.hashes, return_inverse=True)
        n = len(ids)
        self._ids = np.append(ids + 1, 0)  # 0: past the end of the document
        self._ends = words.first[words.documents + 1]
        places = np.arange(n)
        ranks, known = self._ids[:n].astype(np.uint64), 1
        self.places = np.argsort(ranks, kind="stable")
        while known < window:
            step = min(known, window - known)
            later = places + step
            inside = later < self._ends
            pairs = ranks * np.uint64(n + 1)
            pairs[inside] += ranks[later[inside]]
            self.places = np.argsort(pairs)
            ordered = pairs[self.places]
            ranks = np.empty(n, np.uint64)
            ranks[self.places] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) > 0) + 1
            known += step

    def _word(self, at: np.ndarray, j: int) -> np.ndarray:
        place = self.places[at]
        return self._ids[np.where(place + j < self._ends[place], place + j, -1)]

    def _bound(self, low: np.ndarray, high: np.ndarray, j: int, word: np.ndarray) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = self._word(middle, j) < word[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low

    def find(self, suffixes: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the word where each begins, and the suffix found there."""
        done = [(np.empty(0, np.int64),) * 3]
        for alive, size in suffixes.parts() if len(self.places) else ():
            low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.places))
            for j in range(suffixes.window):
                wanted = suffixes.hashes[alive + j]
                at = np.minimum(np.searchsorted(self._hashes, wanted), len(self._hashes) - 1)
                known = self._hashes[at] == wanted
                alive, size, low, high, word = alive[known], size[known], low[known], high[known], at[known] + 1
                low, high = self._bound(low, high, j, word), self._bound(low, high, j, word + 1)
                left = low < high
                ended = left & (size == j + 1)
                done.append((alive[ended], low[ended], high[ended]))
                left &= ~ended
                alive, size, low, high = alive[left], size[left], low[left], high[left]
        found, low, high = (np.concatenate(x) for x in zip(*done))
        return self.places[ragged(low, high - low)], np.repeat(found, high - low)


def longest_matches(words: Words, suffixes: BenchmarkSuffixes) -> tuple[np.ndarray, ...]:
    """Verbatim matches that can't be made longer: item, its first word, first document word, words."""
    places, found = SuffixArray(words, suffixes.window).find(suffixes)
    item, offset, size = suffixes.describe(found)
    order = np.lexsort((places, places - offset, item))
    item, offset, size, places = item[order], offset[order], size[order], places[order]
    new = np.ones(len(order), bool)
    new[1:] = ((item[1:] != item[:-1]) | (places[1:] != places[:-1] + 1) | (offset[1:] != offset[:-1] + 1)
               | (words.documents[places[1:]] != words.documents[places[:-1]]))
    first = np.flatnonzero(new)
    last = np.append(first, len(order))[1:] - 1
    return item[first], offset[first], places[first], places[last] + size[last] - places[first]


def _search(texts: list[str | None], earlier: list[dict | None], suffixes: BenchmarkSuffixes) -> list[dict]:
    words = Words(texts, ALPHANUMERIC, lower=True)
    item, _, place, length = longest_matches(words, suffixes)
    hit = covered(place, place + length, len(words.starts))
    document = words.documents[place]
    order = np.argsort(document, kind="stable")
    item, length = item[order], length[order]
    bounds = np.searchsorted(document[order], np.arange(len(texts) + 1))
    rows = []
    for i, before in enumerate(earlier):
        own = hit[words.first[i]: words.first[i + 1]]
        of_text = slice(bounds[i], bounds[i + 1])
        names = {suffixes.names[k] for k in np.unique(item[of_text]).tolist()} - {None}
        longest = int(length[of_text].max(initial=0))
        if before:
            own = own | np.unpackbits(np.frombuffer(before["hits"], np.uint8), count=len(own)).astype(bool)
            names |= set(before["items"])
            longest = max(longest, before["longest"])
        rows.append({"n_words": len(own), "n_hit": int(own.sum()), "longest": longest, "items": sorted(names),
                     "hits": np.packbits(own).tobytes()})
    return rows


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in blocks of bounded size; one at least, which may be empty."""
    block: list[tuple[str | None, str | None]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All rows and columns, with what was found in each text in the struct column ``_found``.

    Words are runs of letters and digits, in any case for A to Z. A run of ``window`` words of an item
    counts, or the whole of a shorter item. Items without words match nothing, and rows without
    ``item_id`` mark words but aren't named. A NULL text has no words. Each block of the benchmark
    adds one pass over the rows, which are written to the shared work folder in between, so that no
    worker holds more than one block.
    """
    docs = docs.drop(FOUND).withColumn(FOUND, F.lit(None).cast(FOUND_TYPE))
    schema = docs.schema
    for number, block in enumerate(_blocks(benchmark)):
        if number:
            folder = session.new_run_dir(docs.sparkSession, "benchmark-text")
            docs.write.parquet(folder)
            docs = docs.sparkSession.read.schema(schema).parquet(folder)
        sent = docs.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(block, window))

        def search(batches_in: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches_in:
                names = batch.schema.names
                texts, found = batch.column(names.index("text")).to_pylist(), batch.column(names.index(FOUND))
                for part in batches(texts):
                    own = batch.slice(part.start, part.stop - part.start)
                    earlier = found.slice(part.start, part.stop - part.start).to_pylist()
                    column = pa.array(_search(texts[part], earlier, sent.value), found.type)
                    yield pa.RecordBatch.from_arrays(
                        [column if n == FOUND else c for n, c in zip(names, own.columns)], names)

        docs = docs.mapInArrow(search, schema)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage, with their columns unchanged."""
    return with_names_free(docs, [FOUND], lambda own: with_matches(own, benchmark, window).where(
        f"{FOUND}.n_hit = 0").drop(FOUND))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document, and of which items, is benchmark text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = with_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", f"{FOUND}.n_words", f"{FOUND}.n_hit",
                        F.size(f"{FOUND}.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(f"{FOUND}.items", ","), 256).alias("items_sha256"),
                        (F.col(f"{FOUND}.n_hit") > 0).alias("contaminated"),
                        F.col(f"{FOUND}.longest").alias("longest_match"))
