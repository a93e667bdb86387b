"""Removes every long string that occurs more than once in a corpus.

Two parts work together:

- ``SuffixIndex`` keeps sparse suffix arrays of all texts seen so far, in levels. A new batch gets an
  array of its own, is merge-scanned against the levels for suffixes that begin alike, and then equal
  levels are merged, so a corpus of n batches has about log2(n) levels. It tells which texts may share
  a long string.
- ``repeated_ranges`` finds the exact places in those texts, from coarse to fine.

Where passages of a number of words count as long too, ``short_passages`` finds those with fewer bytes.

Only some suffixes are kept: of all strings of ``length`` bytes, each contributes the place in it whose
next ``gram`` bytes have the smallest hash. Equal strings choose the same place, so none is missed, and
fewer than one suffix in a hundred bytes is stored. Arrays are sorted by the hash of those bytes, since
only equality matters here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm.hashing import SliceHasher
from dexlens.llm.texts import sent_if_few, with_names_free
from dexlens.llm.words import Words, batches, covered

LENGTH = 400
BATCHES = 4
#: Characters that a worker takes at once; their arrays take some 80 bytes each.
BATCH_CHARS = 250_000
PASSAGES_SCHEMA = "passage long, key long, check int, start int, end int"
SEGMENTS_SCHEMA = "id long, copies long, start int, strings int, gram long, span long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    n = len(values)
    blocks = np.full((-(-n // width) + 1, width), np.iinfo(np.uint64).max, np.uint64)
    blocks.reshape(-1)[:n] = values
    forward = np.minimum.accumulate(blocks, 1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(backward[: n - width + 1], forward[width - 1: n])


def segments(texts: list[bytes], length: int, gram: int, wanted: list[tuple[np.ndarray, np.ndarray]] | None = None
             ) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that choose the same place.

    Returns for each run its text, the start of its first string, the number of strings, and the hashes
    of the chosen bytes and of all bytes of the run. ``wanted`` limits the strings, by starts and counts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    text_starts = np.cumsum(sizes) - sizes
    strings = len(data) - length + 1
    if strings <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hasher = SliceHasher(data)
    places = np.arange(len(data) - gram + 1)
    grams = hasher.of(places, places + gram)
    low = np.uint64((1 << max(22, len(data).bit_length())) - 1)
    chosen = (_sliding_minimum((grams & ~low) | places.astype(np.uint64), length - gram + 1) & low).astype(np.int64)

    keep = covered(text_starts[sizes >= length], (text_starts + sizes - length + 1)[sizes >= length], strings)
    if wanted is not None:
        starts = np.concatenate([s + t for (s, _), t in zip(wanted, text_starts)])
        keep &= covered(starts, starts + np.concatenate([c for _, c in wanted]), strings)
    changes = np.ones(strings + 1, bool)
    changes[1:-1] = (chosen[1:] != chosen[:-1]) | (keep[1:] != keep[:-1])
    changes[np.minimum(text_starts, strings)] = True
    bounds = np.flatnonzero(changes)
    first, last = bounds[:-1], bounds[1:]
    first, last = first[keep[first]], last[keep[first]]
    text = np.searchsorted(text_starts, first, side="right") - 1
    # Empty texts share their start with the next one; the last of them holds the bytes.
    return text, first - text_starts[text], last - first, grams[chosen[first]], hasher.of(first, last - 1 + length)


def _grams(length: int) -> tuple[int, int, int, int]:
    """Bytes that choose the places: in the index, and in each round. In the last, strings stand for themselves."""
    return length // 4, length // 2, length - length // 20, length


def _key() -> Column:
    return F.xxhash64("text")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class SuffixIndex:
    """Sparse suffix arrays in levels that double in size; kept as tables (gram, text, n) in ``folder``.

    Equal entries are one row with their number ``n``, and a common beginning is spread over tasks by
    its texts, so copies and common passages weigh on no single task.
    """

    schema = "gram long, text long, n long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, str]] = []  # batches in the level, and its table
        self._written = 0

    def _write(self, entries: DataFrame) -> str:
        self._written += 1
        path = f"{self.folder}/level-{self._written}"
        order = ["gram", "text"]
        entries.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
        return path

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch; returns the texts, old and new, that share a suffix's beginning through it."""
        new = self._write(suffixes.groupBy("gram", "text").agg(F.sum("n").alias("n")))
        every = self._read(new).withColumn("new", F.lit(1))
        if self.levels:
            every = every.union(self._read(*(path for _, path in self.levels)).withColumn("new", F.lit(0)))
        shared = every.groupBy("gram").agg(F.sum("n").alias("n"), F.max("new").alias("new")).where("n > 1 and new = 1")
        matches = f"{self.folder}/matches-{self._written}"
        every.join(shared.select("gram"), "gram", "left_semi").select("text").distinct().write.parquet(matches)
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._write(self._read(older, newer))))
            _remove(self.spark, newer)
            _remove(self.spark, older)
        return self.spark.read.schema("text long").parquet(matches)


def text_suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The sparse suffixes of every ``text``: hash of their first bytes, and the text's own hash."""
    def find(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts, keys = batch.column("text").to_pylist(), batch.column("key").to_numpy()
            for part in batches(texts, BATCH_CHARS):
                text, _, _, gram, _ = segments([t.encode() for t in texts[part]], length, _grams(length)[0])
                entries = pd.DataFrame({"gram": gram.astype(np.int64), "text": keys[part][text]})
                yield pa.RecordBatch.from_pandas(entries.value_counts().rename("n").reset_index(), preserve_index=False)

    long = docs.where(F.octet_length("text") >= length)
    return long.select("text", _key().alias("key")).mapInArrow(find, SuffixIndex.schema)


def _round(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The segments of texts (id, copies, text, and from the second round on the wanted ranges)."""
    limited = "ranges" in texts.columns

    def find(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts_in = batch.column("text").to_pylist()
            ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
            for part in batches(texts_in, BATCH_CHARS):
                wanted = None
                if limited:
                    wanted = [(r.values.field("start").to_numpy(), r.values.field("strings").to_numpy())
                              for r in batch.column("ranges")[part.start: part.stop]]
                text, start, strings, grams, spans = segments([t.encode() for t in texts_in[part]], length, gram, wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part][text]), pa.array(copies[part][text]), pa.array(start.astype(np.int32)),
                     pa.array(strings.astype(np.int32)), pa.array(grams.astype(np.int64)), pa.array(spans.astype(np.int64))],
                    ["id", "copies", "start", "strings", "gram", "span"])

    return texts.mapInArrow(find, SEGMENTS_SCHEMA)


def _ranges(rows: DataFrame) -> DataFrame:
    """All ranges of a text in one row; a text's own length bounds them."""
    return rows.groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("ranges"))


def repeated_ranges(texts: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Places (id, start, strings) of all strings of ``length`` bytes that begin anywhere else too.

    ``texts`` are distinct texts with ``id`` and ``copies``. A run of strings whose bytes occur again as a
    whole is settled at once. Where only the chosen bytes occur again, the next round looks closer; for
    runs already settled, one of each kind goes along, so that others can still match it.
    """
    spark = texts.sparkSession
    pool, found = texts, []
    for number, gram in enumerate(_grams(length)[1:]):
        path = f"{folder}/round-{number}"
        _round(pool, length, gram).write.parquet(f"{path}-segments")
        rows = spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}-segments")
        spans = rows.groupBy("gram", "span").agg(F.sum("copies").alias("n"), F.min(F.struct("id", "start")).alias("one"))
        kinds = spans.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("n").alias("most"))
        known = spans.join(kinds.where("kinds > 1 or most > 1"), "gram")
        settled = F.col("n") > 1
        again = (F.col("kinds") > 1) & (~settled | (F.col("one") == F.struct("id", "start")))
        (rows.join(known, ["gram", "span"]).where(settled | again)
         .select("id", "start", "strings", settled.alias("settled"), again.alias("again")).write.parquet(path))
        marked = spark.read.schema("id long, start int, strings int, settled boolean, again boolean").parquet(path)
        found.append(marked.where("settled").select("id", "start", "strings"))
        pool = texts.join(_ranges(marked.where("again")), "id")
    return found[0].union(found[1]).union(found[2])


def short_passages(docs: DataFrame, words: int, length: int, folder: str) -> DataFrame:
    """Places (key, check, start, end) of all runs of ``words`` words under ``length`` bytes that occur again.

    A longer run of words that occurs again is covered by such places and by strings of ``length`` bytes.
    """
    def find(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts, keys, checks = batch.column("text").to_pylist(), batch.column("key").to_numpy(), batch.column("check").to_numpy()
            for part in batches(texts, BATCH_CHARS):
                found = Words(texts[part])
                at = np.arange(max(0, len(found.starts) - words + 1))
                last = at + words - 1
                short = (found.documents[at] == found.documents[last]) & (found.ends[last] - found.starts[at] < length)
                first, end, text = found.starts[at[short]], found.ends[last[short]], found.documents[at[short]]
                before = np.append(0, found.ends_at + 1)[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.bytes.of(first, end).astype(np.int64)), pa.array(keys[part][text]), pa.array(checks[part][text]),
                     pa.array((first - before).astype(np.int32)), pa.array((end - before).astype(np.int32))],
                    ["passage", "key", "check", "start", "end"])

    long = docs.where(F.octet_length("text") >= 2 * words - 1)
    long.select("text", _key().alias("key"), F.hash("text").alias("check")).mapInArrow(find, PASSAGES_SCHEMA).write.parquet(
        f"{folder}/passages")
    passages = docs.sparkSession.read.schema(PASSAGES_SCHEMA).parquet(f"{folder}/passages")
    again = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
    passages.join(again, "passage", "left_semi").drop("passage").distinct().write.parquet(f"{folder}/short")
    return docs.sparkSession.read.schema("key long, check int, start int, end int").parquet(f"{folder}/short")


def _cut(texts: DataFrame) -> DataFrame:
    """Texts with ``places`` of repeated strings: bytes and runs removed, and what is left."""
    def cut(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            removed, runs, kept = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = covered(places.values.field("start").to_numpy(), places.values.field("end").to_numpy(), len(data))
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0)))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("check"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                ["key", "check", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.select("key", "check", "text", "places").mapInArrow(
        cut, "key long, check int, n_removed long, n_spans long, kept string, kept_sha256 string")


def cut_texts(docs: DataFrame, length: int = LENGTH, n_batches: int = BATCHES, words: int | None = None) -> DataFrame:
    """The distinct texts that lose bytes: hashes of the text (key, check), counts, and the bytes left.

    Every byte goes that a repeated string of ``length`` bytes covers, in all places where it occurs.
    Equal texts lose everything if they are that long. NULL and shorter texts lose nothing. With ``words``,
    repeated runs of so many words count as long enough too, whatever their bytes.
    """
    spark = docs.sparkSession
    folder = session.new_run_dir(spark, "repeated-text")
    text_suffixes(docs, length).withColumn("batch", F.pmod("text", F.lit(n_batches))).write.partitionBy("batch").parquet(
        f"{folder}/suffixes")
    suffixes = spark.read.schema(SuffixIndex.schema + ", batch int").parquet(f"{folder}/suffixes")
    index = SuffixIndex(spark, folder)
    shared = [index.add(suffixes.where(F.col("batch") == i).drop("batch")) for i in range(n_batches)]
    candidates = shared[0]
    for more in shared[1:]:
        candidates = candidates.union(more)
    if words is not None:
        short = short_passages(docs, words, length, folder)
        candidates = candidates.union(short.select("key"))
    candidates = sent_if_few(candidates.distinct().withColumnRenamed("text", "key"))
    least = length if words is None else min(length, 2 * words - 1)
    own = docs.where(F.octet_length("text") >= least).select("text", _key().alias("key"), F.hash("text").alias("check"))
    (own.join(candidates, "key", "left_semi").groupBy("key", "check").agg(
        F.first("text").alias("text"), F.count("*").alias("copies"))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts"))
    texts = spark.read.schema("key long, check int, text string, copies long, id long").parquet(f"{folder}/texts")
    places = repeated_ranges(texts.select("id", "copies", "text"), folder, length).select(
        "id", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end"))
    if words is not None:
        places = places.union(short.join(texts.select("key", "check", "id"), ["key", "check"]).select("id", "start", "end"))
    return _cut(texts.join(places.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("places")), "id"))


def without_repeated_text(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """All documents with repeated strings cut out of ``text``; those that lose their whole text go.

    Cuts fall between bytes; what is left of a character that is cut in two goes as well. Other columns,
    and texts without repeated strings, stay as they are.
    """
    cuts = cut_texts(docs, length, words=words).select(F.col("key").alias("_key"), F.col("check").alias("_check"), F.col("kept").alias("_kept"))

    def cut(docs: DataFrame) -> DataFrame:
        keyed = docs.withColumns({"_key": _key(), "_check": F.hash("text")}).join(cuts, ["_key", "_check"], "left")
        left = keyed.where("_kept is null or _kept != ''").withColumn("text", F.coalesce("_kept", "text"))
        return left.select(*(F.col(f"`{c}`") for c in docs.columns))

    return with_names_free(docs, ["_key", "_check", "_kept"], cut)


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when all repeated strings of 400 bytes are removed."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    cuts = cut_texts(docs).drop("kept")
    whole = docs.select("doc_id", _key().alias("key"), F.hash("text").alias("check"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole_sha256"))
    return whole.join(cuts, ["key", "check"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
