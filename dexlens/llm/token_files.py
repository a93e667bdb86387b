"""Token ids of a corpus as bit-packed binary files, and their reader.

Layout of a file: blocks of ``BLOCK`` ids, each id in the fewest bits that hold the vocabulary; then
the index (block offsets, document ids, document ends); then a JSON description and its length.
All blocks but the last are full, so any document is read by fetching and unpacking its blocks only.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm import token_ids

BLOCK = 1 << 14
READ_BLOCKS = 64
FILES_SCHEMA = "file int, path string, documents long, ids long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids, ``bits`` for each, 64 ids to ``bits`` 64-bit words; the end is filled with zeros."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits + 1), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words[:, :bits]).astype("<u8").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    rows = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        rows[:, i] = value & mask
    return rows.reshape(-1)[:count]


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


class TokenFileWriter:
    """Writes one file block by block; memory holds one block and the document index."""

    def __init__(self, uri: str, vocabulary_size: int):
        system, path = _located(uri)
        system.create_dir(path.rpartition("/")[0])
        self._file = system.open_output_stream(path)
        self._bits = max(1, (vocabulary_size - 1).bit_length())
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._offsets = [0]
        self._documents: list[int] = []
        self._known: list[bool] = []
        self._ends: list[int] = []
        self.ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids += len(ids)
        self._documents.append(doc_id or 0)
        self._known.append(doc_id is not None)
        self._ends.append(self.ids)
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= READ_BLOCKS * BLOCK:
            self._flush(self._n_waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self._waiting, np.empty(0, np.uint32)])
        for i in range(0, count, BLOCK):
            self._offsets.append(self._offsets[-1] + self._file.write(pack(ids[i: min(i + BLOCK, count)], self._bits)))
        self._waiting, self._n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self._n_waiting)
        arrays = [np.array(self._offsets, "<i8"), np.array(self._documents, "<i8"), np.array(self._ends, "<i8"),
                  np.array(self._known, "u1")]
        about = json.dumps({"bits": self._bits, "block": BLOCK, "blocks": len(self._offsets) - 1,
                            "documents": len(self._ends), "ids": self.ids}).encode()
        for part in (*(a.tobytes() for a in arrays), about, np.array([len(about)], "<i8").tobytes()):
            self._file.write(part)
        self._file.close()


class TokenFileReader:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        system, path = _located(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        n_about = int(np.frombuffer(self._file.read_at(8, size - 8), "<i8")[0])
        self.about = json.loads(self._file.read_at(n_about, size - 8 - n_about))
        n, blocks = self.about["documents"], self.about["blocks"]
        n_index = 8 * (blocks + 1) + 17 * n
        index = self._file.read_at(n_index, size - 8 - n_about - n_index)
        self._offsets = np.frombuffer(index, "<i8", blocks + 1)
        self._documents = np.frombuffer(index, "<i8", n, 8 * (blocks + 1))
        self.ends = np.frombuffer(index, "<i8", n, 8 * (blocks + 1 + n))
        self._known = np.frombuffer(index, "u1", n, 8 * (blocks + 1 + 2 * n))

    def __len__(self) -> int:
        return self.about["documents"]

    def doc_id(self, i: int) -> int | None:
        return int(self._documents[i]) if self._known[i] else None

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive) of the file, from the blocks that hold them."""
        if last <= first:
            return np.empty(0, np.uint32)
        block = self.about["block"]
        low, high = first // block, -(-last // block)
        data = self._file.read_at(int(self._offsets[high] - self._offsets[low]), int(self._offsets[low]))
        return unpack(data, self.about["bits"], last - low * block)[first - low * block:]

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start in the file, and token ids of every document, reading some blocks at a time."""
        low = high = 0
        ids = np.empty(0, np.uint32)
        start = 0
        for i, end in enumerate(self.ends.tolist()):
            if end > high:
                low, high = start, min(max(end, start + READ_BLOCKS * BLOCK), self.about["ids"])
                ids = self.ids(low, high)
            yield self.doc_id(i), start, ids[start - low: end - low]
            start = end


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode ``text`` of every row, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the table of files (place in the order, path, documents, ids), itself stored in ``folder``.
    A NULL text has only the end id; rows without a ``doc_id`` come first; rows that share one are
    ordered by their text. A task that runs again writes a new file, and the table names one file for
    each part of the order, so a lost executor leaves nothing double.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.word_encoder(source.value)
        part = TaskContext.get().partitionId()
        path = f"{folder}/files/{part:06d}-{uuid.uuid4().hex}.tokens"
        writer, documents = None, 0
        for batch in batches:
            writer = writer or TokenFileWriter(path, encoder.vocabulary_size)
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                documents += 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([path]), pa.array([documents], pa.int64()),
                 pa.array([writer.ids], pa.int64())], ["file", "path", "documents", "ids"])

    order = ["doc_id", "_hash", "_part"]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"),
                        F.spark_partition_id().alias("_part"))
    (keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/table"))
    return docs.sparkSession.read.schema(FILES_SCHEMA).parquet(f"{folder}/table")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: place of its first id in the whole corpus, length and checksum."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                rows = [(doc_id, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in TokenFileReader(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so this window is small whatever the corpus holds.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS_SCHEMA)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files in the shared work folder and list what the files hold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = session.new_run_dir(spark, "token-files")
    return read_token_files(write_token_files(docs, folder, token_ids.read_tokenizer("word_bpe_49k.json")))
