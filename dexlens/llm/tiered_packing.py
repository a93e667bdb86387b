"""Packs tokenized documents into windows of several lengths, so that hardly any token is padding.

A document goes to the shortest window that holds it (longer ones fill whole windows first). Each window is
then filled up: with a document of a shorter tier that fits exactly, with two that do, or with the longest
that fits. Only where none fits is a document cut. So every window is full, whatever the other documents
are, and each task can pack what it reads without moving any text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dexlens.llm import token_ids

#: Lengths of windows, each half of the one before.
WINDOWS = (1024, 512, 256, 128)
#: Documents with so many tokens are packed together.
GROUP_TOKENS = 8_000_000
#: Tokens of one training step.
STEP_TOKENS = 1 << 16

PACKED_TYPES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()),
    ("step", pa.int64()), ("ids", pa.list_(pa.int32()))])
PACKED_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                 "offset long, window int, step long, ids array<int>")


class Waiting:
    """Parts of documents that are not placed yet, by length.

    ``lengths`` has one bit for each length there is, and ``mirrored`` the same bits in reverse order, so
    the best length for a gap is found by a few operations on whole numbers.
    """

    def __init__(self, longest: int):
        self.longest = longest
        self.parts: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self.lengths = self.mirrored = 0

    def add(self, length: int, document: int, start: int) -> None:
        self.parts[length].append((document, start))
        self.lengths |= 1 << length
        self.mirrored |= 1 << self.longest - length

    def take(self, length: int) -> tuple[int, int]:
        part = self.parts[length].pop()
        if not self.parts[length]:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << self.longest - length
        return part

    def upto(self, length: int) -> int:
        """The longest length there is up to ``length``; 0 if there is none."""
        return max(0, (self.lengths & (2 << length) - 1).bit_length() - 1)

    def fitting(self, gap: int) -> int:
        """The length to put into a gap: the whole gap, one of two that fill it, or the longest."""
        if self.lengths >> gap & 1:
            return gap
        pairs = self.lengths & self.mirrored >> self.longest - gap
        if not gap % 2 and pairs >> gap // 2 & 1 and len(self.parts[gap // 2]) < 2:
            pairs ^= 1 << gap // 2
        return pairs.bit_length() - 1 if pairs else self.upto(gap)


def pack_lengths(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> np.ndarray:
    """Places documents of these lengths: rows (document, start, length, sequence, offset, window).

    All windows are full but for the last documents' tokens, which are cut into windows of 1, 2, 4, ... tokens.
    """
    longest = windows[0]
    placed: list[tuple[int, int, int, int, int, int]] = []
    waiting = Waiting(longest)
    sequence = 0
    for document, length in enumerate(lengths):
        whole = length - length % longest
        for start in range(0, whole, longest):
            placed.append((document, start, longest, sequence, 0, longest))
            sequence += 1
        if whole < length:
            waiting.add(length - whole, document, whole)
    last: list[tuple[int, int, int]] = []
    for window in windows:
        shortest = window // 2 + 1 if window > windows[-1] else 1
        while (length := waiting.upto(window)) >= shortest:
            parts, gap = [(*waiting.take(length), length)], window - length
            while gap and waiting.lengths:
                if length := waiting.fitting(gap):
                    parts.append((*waiting.take(length), length))
                else:
                    length = waiting.lengths.bit_length() - 1
                    document, start = waiting.take(length)
                    parts.append((document, start, gap))
                    waiting.add(length - gap, document, start + gap)
                gap -= parts[-1][2]
            if gap:
                last = parts
                break
            offset = 0
            for document, start, length in parts:
                placed.append((document, start, length, sequence, offset, window))
                offset += length
            sequence += 1
    left = sum(length for *_, length in last)
    window, offset = 1 << left.bit_length() >> 1, 0
    for document, start, length in last:
        while length:
            own = min(length, window - offset)
            placed.append((document, start, own, sequence, offset, window))
            start, length, offset, left = start + own, length - own, offset + own, left - own
            if offset == window:
                window, offset, sequence = 1 << left.bit_length() >> 1, 0, sequence + 1
    return np.array(placed, np.int64).reshape(-1, 6)


def steps_of(windows: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A training step for each sequence: all steps get the same share of every window length."""
    steps = np.empty(len(windows), np.int64)
    steps[np.argsort(-windows, kind="stable")] = np.arange(len(windows)) % max(1, round(windows.sum() / step_tokens))
    return steps


def _packed(ids: list[np.ndarray], doc_ids: list[int | None], sequences: int, steps: int, keep_ids: bool,
            windows: tuple[int, ...]) -> tuple[pa.Table, int, int]:
    """The pieces of some documents, with the numbers of the next sequence and step."""
    document, start, length, sequence, offset, window = pack_lengths([len(i) for i in ids], windows).T
    pieces = [ids[d][s: s + n] for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())]
    first = np.flatnonzero(offset == 0)
    step = steps_of(window[first[np.argsort(sequence[first])]])
    columns = [pa.array(doc_ids, pa.int64()).take(pa.array(document)), start, length,
               [zlib.crc32(p.tobytes()) for p in pieces], np.array([len(i) for i in ids], np.int64)[document],
               sequence + sequences, offset, window, step[sequence] + steps,
               pieces if keep_ids else pa.nulls(len(pieces), PACKED_TYPES.field("ids").type)]
    table = pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type)
                                  for c, f in zip(columns, PACKED_TYPES)], schema=PACKED_TYPES)
    return table, sequences + len(first), steps + int(step.max(initial=-1)) + 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, windows: tuple[int, ...] = WINDOWS,
                   keep_ids: bool = False) -> DataFrame:
    """Encode every text (NULL: empty), append ``end_id`` and pack all documents; one row for each piece.

    A sequence has ``window`` tokens and is full. ``step`` numbers training steps of about ``STEP_TOKENS``
    tokens with the same mix of windows. ``tokenizer`` is the JSON of a byte-level tokenizer. Every row is
    packed, also repeated ones and those without ``doc_id``; an empty table gives no rows.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.byte_encoder(source.value)
        sequences = steps = TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        tokens = 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids.append(np.append(own, np.uint32(end_id)).astype("<u4"))
                doc_ids.append(doc_id)
                tokens += len(ids[-1])
                if tokens >= GROUP_TOKENS:
                    table, sequences, steps = _packed(ids, doc_ids, sequences, steps, keep_ids, windows)
                    yield from table.to_batches(max_chunksize=10_000)
                    ids, doc_ids, tokens = [], [], 0
        if ids:
            yield from _packed(ids, doc_ids, sequences, steps, keep_ids, windows)[0].to_batches(max_chunksize=10_000)

    packed = docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)
    return packed if keep_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into full windows of 128 to 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          token_ids.read_tokenizer("byte_bpe_50k.json"))
