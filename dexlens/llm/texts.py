"""Distinct texts and their hashes, shared by the operators that compare texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that go to all executors at once. The driver holds them in several forms meanwhile, about 200 bytes each.
BROADCAST_ROWS = 200_000


def text_keys() -> list[Column]:
    """Two hashes that together tell texts apart; NULL counts as the empty text."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("key"), F.hash(text).alias("check")]


def with_names_free(docs: DataFrame, names: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``work``, which needs columns of these names for itself.

    Columns of ``docs`` that are called so have other names meanwhile, and come back unchanged.
    """
    longer = "_" * (1 + max(map(len, docs.columns)))  # no column can end like this
    own = {c: c + longer for c in docs.columns if c.lower() in names}
    return work(docs.withColumnsRenamed(own)).withColumnsRenamed({other: c for c, other in own.items()})


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Keys to join by, marked to be sent to all executors if the driver can hold them with ease."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text`` once for each (key, check) in ``wanted``, with the other columns of ``wanted``.

    Only the wanted texts are shuffled: their keys go to all executors while they are few, and are
    joined by a shuffle beyond that.
    """
    keys = sent_if_few(wanted.select("key", "check"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), *text_keys())
    return texts.join(keys, ["key", "check"], "left_semi").groupBy("key", "check").agg(
        F.first("text").alias("text")).join(wanted, ["key", "check"])


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by the keys."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        first = 0
        for i, value in enumerate(values):
            if value != current:
                if i > first:
                    waiting.append(batch.slice(first, i - first))
                if waiting:
                    yield pa.Table.from_batches(waiting)
                waiting, first, current = [], i, value
        waiting.append(batch.slice(first))
    if waiting:
        yield pa.Table.from_batches(waiting)
