"""Packs tokenized documents into training sequences of a fixed length.

Each piece goes where the squared counts of open sequences per remaining gap become smallest. That
keeps gaps of all sizes on offer, so later pieces of any length find an exact place, and the number
of sequences that end with a gap stays nearly constant as more pieces arrive.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm import token_ids

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 100_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


def _place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece by the sum-of-squares rule, and each sequence's remaining gap."""
    open_counts = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps: list[int] = []
    chosen = []
    for length in lengths:
        sequence = -1
        if length < capacity:
            # Moving a sequence from gap g to g - length changes the sum of squares by this much.
            leaving, arriving = open_counts[length:capacity], open_counts[: capacity - length]
            change = np.where(leaving > 0, 2 * (arriving - leaving) + 2, np.iinfo(np.int64).max)
            if leaving[0] > 0:
                change[0] = 1 - 2 * leaving[0]  # it closes, and closed sequences don't count
            best = int(change.argmin())
            if change[best] <= 2 * open_counts[capacity - length] + 1:
                sequence = by_gap[best + length].pop()
                open_counts[best + length] -= 1
        if sequence < 0:
            sequence = len(gaps)
            gaps.append(capacity)
        gaps[sequence] -= length
        if gap := gaps[sequence]:
            by_gap[gap].append(sequence)
            open_counts[gap] += 1
        chosen.append(sequence)
    return chosen, gaps


def place(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence number for each piece; pieces left in open sequences are placed again, longest first."""
    chosen, gaps = _place(lengths.tolist(), capacity)
    sequences, gaps = np.array(chosen, np.int64), np.array(gaps, np.int64)
    if not len(sequences):
        return sequences
    loose = np.flatnonzero(gaps[sequences] > 0)
    loose = loose[np.argsort(-lengths[loose], kind="stable")]
    again, fewer = _place(lengths[loose].tolist(), capacity)
    if len(fewer) < np.count_nonzero(gaps):
        sequences[loose] = len(gaps) + np.array(again, np.int64)
    return sequences


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH,
                  keep_ids: bool = False) -> DataFrame:
    """Encode every text (NULL: empty), append ``end_id``, and cut only what is longer than a sequence."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.word_encoder(source.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start: start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), own if keep_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there.

    Pieces are dealt out evenly into groups of about ``GROUP_PIECES`` and each group is packed by one
    task. A group leaves a few sequences with gaps, whatever its size.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (dealt := list(batches)):
            return
        table = pa.Table.from_batches(dealt)
        lengths = table.column("length").to_numpy()
        sequences = place(lengths, capacity)
        order = np.argsort(sequences, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        new = np.diff(sequences[order], prepend=-1) > 0
        offsets = np.empty(len(order), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(new, before, 0))
        first = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(sequences + first)).append_column("offset", pa.array(offsets))
        yield from table.to_batches(max_chunksize=10_000)

    return pieces.repartition(max(1, -(-n_pieces // GROUP_PIECES))).mapInArrow(pack, PLACED_SCHEMA)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed token sequences, from pieces that were cut with ``keep_ids``: ids and piece lengths in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH,
                   keep_ids: bool = False) -> DataFrame:
    """Cut and pack all documents; one row for each piece.

    Pieces are written to the shared work folder first, so texts are encoded once and a lost executor
    costs only its share. Every row is packed, also repeated ones and those without ``doc_id``.
    """
    folder = session.new_run_dir(docs.sparkSession, "packing")
    cut_documents(docs, tokenizer, end_id, capacity, keep_ids).write.parquet(folder)
    pieces = docs.sparkSession.read.schema(PIECE_SCHEMA).parquet(folder)
    placed = pack_pieces(pieces, pieces.count(), capacity)
    return placed if keep_ids else placed.drop("ids")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          token_ids.read_tokenizer("word_bpe_49k.json"))
