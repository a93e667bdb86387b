"""Deals documents into shards of equal size that keep linked documents together.

Balanced label propagation: all documents start in a shard at random. In each round, linked documents
look where most of their neighbours are and move there, as far as the shard has room. Documents without
links fill the shards up at the end, so their sizes are exactly even. Links are given as hubs, documents
of one hub being linked; the work grows with the number of memberships, not of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlens import session

SHARDS = 8
ROUNDS = 12
#: A shard with less room than this share of its capacity takes no more movers.
FULL = 0.02
#: Where nearly all documents are linked, shards may be so much too full until the end, so that any can move.
SLACK = 0.1
BUCKETS = 4096
NUMBERED_ROWS = 100_000


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The rows as a table, so that a lost executor costs no earlier round."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, name: str, n_rows: int, *group: str) -> DataFrame:
    """Number rows from 0 without gaps within each group, in many tasks also for one large group.

    Rows are dealt by ``id`` into pieces of about ``NUMBERED_ROWS``; each piece is numbered by itself
    and moved up by the rows in the pieces before it.
    """
    pieces = max(1, -(-n_rows // NUMBERED_ROWS))
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(pieces)))
    before = Window.partitionBy(*group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, "piece").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(*group, "piece").orderBy("id"))
    return (rows.withColumn(name, inside).join(sizes.drop("count"), [*group, "piece"])
            .withColumn(name, F.col("before") + F.col(name) - 1).drop("piece", "before"))


def _first_above(value: Column, bounds: list[tuple[int, int]]) -> Column:
    """The result beside the first bound that is larger than the value; there is one for each shard."""
    chosen = F.when(F.lit(False), F.lit(0))
    for bound, result in bounds:
        chosen = chosen.when(value < bound, F.lit(result))
    return chosen


def propagate(links: DataFrame, n_documents: int, folder: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """A shard for each linked document; ``links`` has (id, hub), each pair once.

    A shard takes about ``n_documents / shards`` linked documents at most. Where a hub is larger, it
    fills several shards. Rounds in which documents may move to a higher shard alternate with rounds for
    the other direction, so neighbours never just change places.
    """
    still = 0
    places = _written(links.select("id").distinct().withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")),
                      f"{folder}/round-0")
    unlinked = 1 - places.count() / max(1, n_documents)
    capacity = int(n_documents / shards * (1 + max(0.0, SLACK - unlinked)))
    for number in range(1, rounds + 1):
        filled = {r["shard"]: r["count"] for r in places.groupBy("shard").count().collect()}  # a row for each shard
        room = {s: max(0, capacity - filled.get(s, 0)) for s in range(shards)}
        upwards = F.lit(number % 2 == 1) == (F.col("to") > F.col("shard"))
        is_open = F.col("to").isin([s for s in range(shards) if room[s] > FULL * capacity]) & upwards
        stays = F.col("to") == F.col("shard")

        members = links.join(places, "id")
        hubs = members.groupBy("hub", F.col("shard").alias("to")).agg(F.count("*").alias("n"))
        votes = members.join(hubs, "hub").where(is_open | stays).groupBy("id", "shard", "to").agg(
            F.sum(F.col("n") - stays.cast("int")).alias("n"), F.min("hub").alias("hub"))  # a document is no neighbour of itself
        # Where other shards tie, all documents of a hub prefer the same one.
        best = votes.groupBy("id", "shard").agg(F.max(F.struct(
            "n", stays.alias("stays"), F.xxhash64("hub", "to").alias("tie"), "to", "hub")).alias("best"))
        wishes = _written(best.select("id", "shard", "best.to", F.pmod("best.hub", F.lit(BUCKETS)).alias("bucket")),
                          f"{folder}/wishes-{number}")
        moving = wishes.where("to != shard")

        # Hubs come in a fixed order; the one at which a shard is full moves in part.
        earlier = Window.partitionBy("to").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        free = _first_above(F.col("to"), [(s + 1, room[s]) for s in range(shards)])
        quotas = moving.groupBy("to", "bucket").agg(F.count("*").alias("n")).withColumn(
            "share", (free - F.coalesce(F.sum("n").over(earlier), F.lit(0))) / F.col("n")).select("to", "bucket", "share")
        drawn = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(1_000_000)) / 1_000_000
        moves = (F.col("to") != F.col("shard")) & (drawn < F.col("share"))
        placed = _written(wishes.join(quotas, ["to", "bucket"], "left").select(
            "id", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"),
            F.coalesce(moves, F.lit(False)).alias("moved")), f"{folder}/round-{number}")
        places = placed.select("id", "shard")
        still = still + 1 if placed.where("moved").isEmpty() else 0
        if still == 2:
            break
    return places


def balanced_shards(documents: DataFrame, links: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """(id, shard, slot) for every document: shard sizes differ by one at most, slots have no gaps."""
    total = documents.count()
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    linked = numbered(propagate(links, total, folder, shards), "slot", total, "shard")
    kept = _written(linked.where(F.col("slot") < _first_above(F.col("shard"), [(s + 1, sizes[s]) for s in range(shards)]))
                    .select("id", "shard", "slot"), f"{folder}/kept")
    filled = {r["shard"]: r["count"] for r in kept.groupBy("shard").count().collect()}
    rest = numbered(documents.select("id").join(kept, "id", "left_anti").withColumn("all", F.lit(0)), "place", total, "all")
    ends, starts, end = [], [], 0
    for s in range(shards):
        first = filled.get(s, 0) - end
        end += sizes[s] - filled.get(s, 0)
        ends.append((end, s))
        starts.append((end, first))
    place = F.col("place")
    return kept.union(rest.select("id", _first_above(place, ends).alias("shard"),
                                  (place + _first_above(place, starts)).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards with even numbers of rows; documents with equal texts are linked.

    NULL texts count as empty ones. Repeated rows get a place each.
    """
    folder = session.new_run_dir(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    documents = _written(spark.read.parquet(f"{base_dir}/documents.parquet").select(
        F.monotonically_increasing_id().alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hub")), f"{folder}/documents")
    shared = documents.groupBy("hub").count().where("count > 1").select("hub")
    links = _written(documents.select("id", "hub").join(shared, "hub", "left_semi"), f"{folder}/links")
    placed = balanced_shards(documents, links, folder)
    return documents.join(placed, "id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
