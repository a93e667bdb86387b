"""Selects the documents that look like good ones, by importance resampling.

Two models count hashed words and word pairs: one over labelled good documents (the target), one over
the whole corpus. A document's weight is the ratio of its probabilities under both (Xie and others,
"Data selection for language models via importance resampling", 2023). Adding Gumbel noise to the log
weights and keeping the largest draws documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm.hashing import SliceHasher
from dexlens.llm.words import WORDS_AND_MARKS, Words, batches

BUCKETS = 1 << 18
#: Expected occurrences that a bucket's evidence is weighed against; rare words then say little.
PRIOR = 5.0
#: A bucket takes part if its count in the target is so many standard deviations from what the corpus lets
#: expect. Otherwise the chance differences of all words of a long text would hide its few telling ones.
DEVIATIONS = 4.0
SEED = 1
#: The target model is fitted on a sample of about so many good documents where more are labelled. Their
#: ids go to all executors, so texts needn't be shuffled. The corpus model counts all documents.
TARGET_DOCUMENTS = 500_000


def hashed_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs of some texts, and the text of each."""
    words = Words(texts, WORDS_AND_MARKS, lower=True)
    at, pairs = words.windows(2)
    single = SliceHasher(words.hashes).of(np.arange(len(words.hashes)), np.arange(1, len(words.hashes) + 1))
    buckets = (np.append(single, pairs) >> np.uint64(40)).astype(np.int64) % BUCKETS
    return buckets, np.append(words.documents, words.documents[at])


def _halves(texts: list[str | None]) -> np.ndarray:
    """Deals texts into two halves; copies land in the same one."""
    return np.array([zlib.crc32((t or "").encode("utf-8", "surrogatepass")) & 1 for t in texts])


def _count(docs: DataFrame) -> np.ndarray:
    """For each half of the texts: occurrences of every bucket in all rows, and in the target's rows."""
    def count(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in batches_in:
            texts, target = batch.column("text").to_pylist(), np.array(batch.column("target").to_pylist(), bool)
            for part in batches(texts):
                buckets, documents = hashed_ngrams(texts[part])
                place = _halves(texts[part])[documents] * 2 * BUCKETS + buckets
                totals[:, 0] += np.bincount(place, minlength=4 * BUCKETS).reshape(2, 2, -1)[:, 0]
                totals[:, 1] += np.bincount(place[target[part][documents]], minlength=4 * BUCKETS).reshape(2, 2, -1)[:, 0]
        totals = totals.transpose(0, 2, 1).reshape(-1, 2)
        used = np.flatnonzero(totals[:, 0])
        for first in range(0, len(used), 50_000):
            own = used[first: first + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(c) for c in totals[own].T)], ["bucket", "raw", "target"])

    rows = docs.select("text", "target").mapInArrow(count, "bucket long, raw long, target long")
    # Two rows for each bucket come back at most, whatever the size of the corpus.
    table = rows.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    counts = np.zeros((2, 2 * BUCKETS))
    counts[:, table.column("bucket").to_numpy()] = table.column("raw").to_numpy(), table.column("target").to_numpy()
    return counts.reshape(2, 2, BUCKETS).transpose(1, 0, 2)


def log_ratios(counts: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """Log ratio of target to corpus frequency for each bucket, and 0 where they may differ by chance."""
    raw, target = counts
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    ratios = np.log((target + prior) / (expected + prior))
    return np.where(np.abs(target - expected) > DEVIATIONS * np.sqrt(expected + 1), ratios, 0.0)


def with_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight) of every row; texts without words weigh least.

    ``ratios`` has a row for each half of the texts. A text is weighed by the other half's, so that
    labelled documents have no advantage from having been counted.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    def weigh(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts = batch.column("text").to_pylist()
            weights = [np.empty(0)]
            for part in batches(texts):
                buckets, documents = hashed_ngrams(texts[part])
                n = part.stop - part.start
                total = np.bincount(documents, sent.value[1 - _halves(texts[part])[documents], buckets], n)
                weights.append(np.where(np.bincount(documents, minlength=n) > 0, total, -np.inf))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(weights))], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, log_weight double")


def gumbel_top(weighted: DataFrame, count: int, folder: str, seed: int = SEED) -> DataFrame:
    """``count`` rows drawn without replacement in proportion to their weights.

    Rows are ordered in parts; only the part in which the draw ends is ranked row by row.
    """
    spark = weighted.sparkSession
    score = F.col("log_weight") - F.log(-F.log(F.rand(seed) * (1 - 2e-12) + 1e-12))
    weighted.withColumn("score", score).write.parquet(f"{folder}/scores")
    scores = spark.read.schema("doc_id long, log_weight double, score double").parquet(f"{folder}/scores")
    order = [F.desc("score"), F.desc_nulls_last("doc_id")]
    scores.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/parts")
    parts = spark.read.schema("doc_id long, log_weight double, score double, part int").parquet(f"{folder}/parts")
    whole, left = [], count
    for part, size in sorted(map(tuple, parts.groupBy("part").count().collect())):  # a row for each task
        if size > left:
            break
        whole.append(part)
        left -= size
    else:
        part = -1
    last = parts.where(F.col("part") == part).withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
    return parts.where(F.col("part") < part if part >= 0 else F.lit(True)).drop("part", "score").union(
        last.where(F.col("rank") <= left).drop("part", "score", "rank"))


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = SEED) -> DataFrame:
    """The drawn documents with their log weights.

    The target are documents labelled as good and not toxic. ``share`` of all rows is drawn, by default
    the target's share of the labelled documents. Without labels, all rows are drawn.
    """
    folder = session.new_run_dir(docs.sparkSession, "resampling")
    good = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), (F.coalesce(F.max("toxic"), F.lit(0)) == 0).alias("calm")).withColumn(
        "target", (F.col("quality") == 1) & F.col("calm"))
    if share is None:
        share = good.agg(F.avg(F.col("target").cast("int"))).first()[0]
    sampled = TARGET_DOCUMENTS / max(1, good.where("target").count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < min(1.0, sampled) * 1_000_000
    target = F.broadcast(good.where("target").where(drawn).select("doc_id", "target"))
    marked = docs.select("doc_id", "text").join(target, "doc_id", "left").withColumn(
        "target", F.coalesce("target", F.lit(False)))
    weighted = with_weights(docs, np.stack([log_ratios(half) for half in _count(marked)]))
    return gumbel_top(weighted, round(docs.count() * (1.0 if share is None else share)), folder, seed)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn from the whole corpus by their likeness to good ones."""
    drawn = resample(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return drawn.withColumn("kept", F.lit(True))
