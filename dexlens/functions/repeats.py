"""Repeating rows by a count column, and joining keys that hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000
#: A key with more rows than this is dealt out to several tasks.
PART_ROWS = 100_000


def in_chunks(rows: DataFrame, times: str) -> DataFrame:
    """Each row once for every ``CHUNK`` of its count ``times`` (a bigint), which is dealt out to these rows."""
    chunks = F.sequence(F.lit(0), F.floor((F.col(times) - 1) / CHUNK))
    return rows.where(F.col(times) > 0).withColumn("_chunk", F.explode(chunks)).withColumn(
        times, F.least(F.lit(CHUNK), F.col(times) - F.col("_chunk") * CHUNK))


def repeated_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` (a bigint) says.

    Counts are expanded in two steps of bounded size, so no count is too large for an array.
    """
    copies = F.array_repeat(F.lit(0), F.col(times).cast("int"))
    return in_chunks(rows, times).withColumn("_copy", F.explode(copies)).drop("_chunk", "_copy")


def spread_pairs(many: DataFrame, few: DataFrame, keys: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """Every pair of rows with equal keys, each as often as the sides' counts ``many_n`` and ``few_n`` say.

    Both sides hold distinct rows. A key that stands for more than ``part_rows`` rows of ``many`` is dealt into
    parts, by the rows' values, and its rows of ``few`` go to each part, so its pairs are made by many tasks.
    """
    values = [c for c in many.columns if c not in keys]
    hot = many.groupBy(*keys).agg(F.sum("many_n").alias("_n")).where(F.col("_n") > part_rows).select(
        *keys, F.ceil(F.col("_n") / part_rows).alias("_parts"))
    dealt = in_chunks(many, "many_n").join(hot, keys, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(*values, "_chunk"), "_parts"), F.lit(0))).drop("_parts", "_chunk")
    copied = few.join(hot, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    pairs = dealt.join(copied, [*keys, "_part"]).withColumn("_n", F.col("many_n") * F.col("few_n"))
    return repeated_rows(pairs, "_n").drop("_n", "_part", "many_n", "few_n")
