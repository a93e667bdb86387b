"""Counts the tokens of whole texts without merging most words.

Most words of a text are themselves tokens. Which vocabulary strings always encode to one token is
proved once, before the job, by encoding each of them alone; in the texts those words are only
counted. The others are merged by the tokenizers library, once for each distinct word and worker.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from dexlens.llm import pretokens
from dexlens.llm.token_ids import CACHED_WORDS, read_tokenizer

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def whole_tokens(source: str) -> np.ndarray:
    """Sorted hashes of the vocabulary strings that are one piece of text and encode to one token."""
    tokenizer = Tokenizer.from_str(source)
    decoder = decoders.ByteLevel()
    texts = [t for t in map(lambda token: decoder.decode([token]), tokenizer.get_vocab(with_added_tokens=False))
             if "�" not in t]
    pieces = pretokens.split(texts, spaced=True)
    single = np.bincount(pieces.documents, minlength=len(texts)) == 1
    single &= np.array([len(e) == 1 for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    return np.unique(pieces.hashes[single[pieces.documents]])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys in sorted keys, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class TokenCounter:
    """Counts tokens for a byte-level tokenizer, given its proven whole tokens."""

    def __init__(self, source: str, whole: np.ndarray):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._whole = whole
        self._keys, self._counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def _merge(self, keys: np.ndarray, examples: np.ndarray, pieces: pretokens.Pieces) -> np.ndarray:
        if len(self._keys) + len(keys) > CACHED_WORDS:
            self._keys, self._counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        _, known = _find(self._keys, keys)
        if not known.all():
            words = [pieces.text(i) for i in examples[~known].tolist()]
            counts = [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            every = np.append(self._keys, keys[~known])
            order = np.argsort(every)
            self._keys, self._counts = every[order], np.append(self._counts, counts).astype(np.int64)[order]
        return self._counts[_find(self._keys, keys)[0]]

    def _count_split(self, texts: list[str]) -> np.ndarray:
        pieces = pretokens.split(texts, spaced=True)
        codes, keys = pd.factorize(pieces.hashes)
        counts = np.ones(len(keys), np.int64)
        _, whole = _find(self._whole, keys)
        if not whole.all():
            examples = np.zeros(len(keys), np.int64)
            examples[codes] = np.arange(len(codes))
            counts[~whole] = self._merge(keys[~whole], examples[~whole], pieces)
        return np.bincount(pieces.documents, counts[codes], len(texts)).astype(np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special-token strings in a text count as the library counts them."""
        found = [np.empty(0, np.int64)]
        for part in pretokens.batches(texts):
            own = texts[part]
            apart = [i for i, t in enumerate(own) if any(s in t for s in self._special)
                     or pretokens.holds(t, pretokens.unassigned_characters())]
            counts = self._count_split(["" if i in set(apart) else t for i, t in enumerate(own)] if apart else own)
            for i in apart:
                counts[i] = len(self.tokenizer.encode(own[i], add_special_tokens=False))
            found.append(counts)
        return np.concatenate(found)


@functools.lru_cache(2)
def _counter(source: str, whole: bytes) -> TokenCounter:
    return TokenCounter(source, np.frombuffer(whole, np.uint64))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every ``text`` (NULL: none), and whether it has more than ``limit`` tokens.

    Works row by row: repeated rows and rows without ``doc_id`` stay, and nothing is shuffled.
    """
    # The vocabulary bounds both: a few MB of JSON and eight bytes for each token.
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(tokenizer).tobytes()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*sent.value)
        for batch in batches:
            tokens = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
                       ).mapInArrow(count, COUNTS_SCHEMA)


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with those over a context of 1024 tokens marked."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
