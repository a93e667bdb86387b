"""Joins texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows the chosen-path method (Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join", 2018). A run sends each text along a path of sampled shingles; texts that share the
whole path meet in a bucket. A bucket that is still large is split by further shared shingles, a small
one is compared text by text. Runs are repeated until a similar pair is missed with less than the
allowed probability.

Buckets compare short sketches and only say which texts belong together. Those groups are then checked
exactly, on all shingles of the whole texts. Large groups are compared in blocks of bounded size, and
each task returns counts and one link per text, never the pairs.

To tell which texts belong together, not all pairs of a large group are needed: texts that are linked to the
same one already are left out of further comparisons. Only the number of similar texts takes them all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm.hashing import SliceHasher, mix
from dexlens.llm.texts import groups, sent_if_few, text_keys, texts_of, with_names_free
from dexlens.llm.words import Words, batches
from dexlens.operators.graph import components

SHINGLE = 5
SIMILARITY = 0.8
MISSED = 1e-6
SKETCH = 64
#: Sketches of a similar pair agree in fewer places than this about once in a million.
SKETCH_SIMILARITY = 0.55
BUCKET = 1000
BLOCK = 500
#: Characters that a worker takes at once; their arrays take some 80 bytes each.
BATCH_CHARS = 250_000
DEPTH = 3
BRANCHES = 2
#: About so many rows of a large group are in all its parts.
SHARED = 8
_SEEDS = mix(np.arange(1, SKETCH + 1)) | np.uint64(1)


def runs_needed(similarity: float = SIMILARITY, missed: float = MISSED) -> int:
    """Runs after which a pair is missed with probability ``missed`` at most, at the greatest depth.

    A pair shares a sampled shingle with probability ``similarity``, and a further split tries
    ``BRANCHES`` shingles.
    """
    meets = similarity * (1 - (1 - similarity) ** BRANCHES) ** DEPTH
    return math.ceil(math.log(missed) / math.log(1 - meets))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs and the text of each; a shorter text is one run, an empty one none."""
    words = Words(texts)
    at, runs = words.windows(SHINGLE)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = SliceHasher(words.hashes).of(words.first[short], words.first[short + 1])
    documents = np.append(words.documents[at], short)
    order = np.argsort(documents, kind="stable")
    return np.append(runs, whole)[order], documents[order]


def _sketches(docs: DataFrame, n_runs: int) -> DataFrame:
    """For each text with words: its smallest shingle hash under many orders, some of them in full."""
    def sketch(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts = batch.column("text").to_pylist()
            for part in batches(texts, BATCH_CHARS):
                hashes, documents = shingles(texts[part])
                present, first = np.unique(documents, return_index=True)
                if not len(present):
                    continue
                smallest = np.empty((len(present), SKETCH), np.uint64)
                for i, seed in enumerate(_SEEDS):
                    spread = hashes * seed
                    spread ^= spread >> np.uint64(32)
                    spread *= seed
                    smallest[:, i] = np.minimum.reduceat(spread, first)
                own = pa.array(part.start + present)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(x).reshape(-1)), x.shape[1])
                         for x in (smallest[:, :n_runs].astype(np.int64), mix(smallest).astype(np.int16))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(own), batch.column("check").take(own),
                     lists[0].cast(pa.list_(pa.int64())), lists[1].cast(pa.list_(pa.int16()))],
                    ["key", "check", "roots", "sketch"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text"), *text_keys()).mapInArrow(
        sketch, "key long, check int, roots array<long>, sketch array<short>")


def _in_blocks(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Deal rows of a group with ``n`` rows into parts and repeat each for every other part.

    Each pair of parts is a ``block`` of about twice ``size`` rows at most; ``part`` tells its halves.
    """
    parts = F.ceil(F.col("n") / size).cast("int")
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", group), parts).cast("int"))
    others = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    return dealt.select("*", others).withColumn(
        "block", F.least("part", "other") * parts.cast("long") + F.greatest("part", "other")).drop("other")


def _by_block(rows: DataFrame, group: str, compare: Callable, schema: str) -> DataFrame:
    keys = [group, "block"]

    def run(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches_in, keys):
            yield compare(table.combine_chunks())

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row of its component."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked), dtype=np.int32)
    while True:
        lower = np.where(linked, label, len(label)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _joined(rows: DataFrame, group: str, size: int, alike: Callable[[pa.Table], np.ndarray], folder: str,
            filled: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Links (a, b) that join the rows of each group as links between all its alike rows would.

    A group of ``n`` rows is compared in parts of about ``size`` rows, and a few rows are in every part. Rows that
    a part joins to the first of these are settled. Only the others are then compared with the whole group.
    ``filled`` adds what is compared, to those rows only that are.
    """
    def compare(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("id").to_numpy()
        root = _roots(alike(table))
        shared = np.flatnonzero(table.column("shared").to_numpy())
        if table.column("n")[0].as_py() <= size:
            left = np.zeros(len(ids), bool)
        elif len(shared):
            left = root != root[shared[ids[shared].argmin()]]
        else:
            left = np.ones(len(ids), bool)
        return pa.RecordBatch.from_arrays([table.column(group).combine_chunks(), pa.array(ids), pa.array(ids[root]),
                                           pa.array(left)], [group, "a", "b", "left"])

    spark, schema = rows.sparkSession, f"{group} long, a long, b long, left boolean"
    place, parts = F.xxhash64("id", group), F.ceil(F.col("n") / size).cast("int")
    part, all_parts = F.pmod(place, parts).cast("int"), F.sequence(F.lit(0), parts - 1)
    dealt = rows.withColumn("shared", (parts > 1) & (F.pmod(F.xxhash64(place), "n") < SHARED)).withColumn(
        "block", F.explode(F.when(F.col("shared"), all_parts).otherwise(F.array(part))))
    _by_block(filled(dealt), group, compare, schema).write.parquet(folder)
    found = spark.read.schema(schema).parquet(folder)
    links = found.where("a != b").select("a", "b")
    left = found.where("left").select(group, F.col("a").alias("id")).distinct()
    if left.isEmpty():
        return links
    left_parts = F.ceil(F.col("n_left") / size).cast("int")
    whole = rows.join(left.groupBy(group).agg(F.count("*").alias("n_left")), group).withColumn("shared", F.lit(False))
    left_part = F.pmod(F.xxhash64(place), left_parts).cast("int")
    pairs = whole.withColumns({"part": part, "other": F.explode(F.sequence(F.lit(0), left_parts - 1))}).unionByName(
        whole.join(left, [group, "id"], "left_semi").withColumns({"part": F.explode(all_parts), "other": left_part}))
    blocks = pairs.withColumn("block", F.col("part") * left_parts.cast("long") + F.col("other"))
    return links.union(_by_block(filled(blocks), group, compare, schema).where("a != b").select("a", "b"))


def _like_sketches(table: pa.Table) -> np.ndarray:
    """Which rows have sketches that agree in enough places."""
    sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
    same = np.zeros((len(sketch), len(sketch)), np.uint8)
    for column in sketch.T:
        same += column[:, None] == column
    return same >= SKETCH_SIMILARITY * SKETCH


def _large_groups(sketches: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Groups of alike texts that fill large buckets: links in them, their rows (path, id, n), and those buckets.

    Such a group meets again in each run. Its texts are found by comparison with one chosen text of each bucket, and
    all buckets that it fills become one, with the other texts in them.
    """
    spark, run_root = sketches.sparkSession, F.posexplode("roots").alias("run", "root")
    path = F.xxhash64("run", "root").alias("path")
    (sketches.select("id", run_root).select("id", path).groupBy("path")
     .agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", "path")).alias("leader"))
     .where(F.col("n") > BUCKET).select("path", "leader").write.parquet(f"{folder}/leaders"))
    leaders = spark.read.schema("path long, leader long").parquet(f"{folder}/leaders").join(
        sketches.select(F.col("id").alias("leader"), F.col("sketch").alias("leader_sketch")), "leader")
    same = F.filter(F.zip_with("sketch", "leader_sketch", lambda a, b: a == b), lambda equal: equal)
    (sketches.select("id", "sketch", run_root).select("id", "sketch", path).join(sent_if_few(leaders), "path")
     .select("path", "id", "leader", (F.size(same) >= SKETCH_SIMILARITY * SKETCH).alias("alike")).write.parquet(f"{folder}/met"))
    met = spark.read.schema("path long, id long, leader long, alike boolean").parquet(f"{folder}/met")
    (met.where("alike").groupBy("id").agg(F.min("leader").alias("first"), F.collect_set("leader").alias("leaders"))
     .write.parquet(f"{folder}/led"))
    led = spark.read.schema("id long, first long, leaders array<long>").parquet(f"{folder}/led")
    between = led.select(F.explode("leaders").alias("leader"), "first").distinct()
    filled = met.groupBy("path", "leader").agg(F.avg(F.col("alike").cast("int")).alias("share")).where("share > 0.5").join(
        between.groupBy("leader").agg(F.min("first").alias("group")), "leader").select("path", "group")
    filled.write.parquet(f"{folder}/filled")
    filled = spark.read.schema("path long, group long").parquet(f"{folder}/filled")
    met.join(filled, "path").select(F.col("group").alias("path"), "id").distinct().write.parquet(f"{folder}/groups")
    rows = spark.read.schema("path long, id long").parquet(f"{folder}/groups")
    rows = rows.join(rows.groupBy("path").agg(F.count("*").alias("n")), "path").select("path", "id", "n")
    return led.select("id", "first").union(between).toDF("a", "b"), rows, filled.select("path")


def _likely_links(sketches: DataFrame, folder: str) -> DataFrame:
    """Links that join the texts which share a bucket and have similar sketches."""
    spark = sketches.sparkSession
    group_links, group_rows, filled = _large_groups(sketches, folder)
    nodes = sketches.select("id", F.posexplode("roots").alias("run", "root")).select(
        "id", F.xxhash64("run", "root").alias("path"), F.lit(None).cast("long").alias("parent_n"))
    links = [group_links]
    for depth in range(DEPTH + 1):
        sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"),
                                          F.max("parent_n").alias("parent_n")).where("n > 1")
        if depth == 0:
            sizes = sizes.join(filled, "path", "left_anti")
        # Texts that stay together when split are alike; splitting them again would not help.
        last = F.lit(depth == DEPTH) | (F.col("n") <= BUCKET) | (F.col("n") * 2 > F.coalesce("parent_n", F.lit(2**40)))
        # Runs often gather the same texts again; one such bucket is enough where it is compared whole. Each
        # is split its own way.
        sizes = sizes.withColumn("last", last).groupBy("n", "members", "last", F.when(~last, F.col("path"))).agg(
            F.min("path").alias("path")).select("path", "n", "last")
        nodes.drop("parent_n").join(sizes, "path").write.parquet(f"{folder}/depth-{depth}")
        kept = spark.read.schema("path long, id long, n long, last boolean").parquet(f"{folder}/depth-{depth}")
        whole = kept.where("last").select("path", "n", "id")
        links.append(_joined(whole.unionByName(group_rows) if depth == 0 else whole, "path", BUCKET, _like_sketches,
                             f"{folder}/links-{depth}", lambda rows: rows.join(sketches.select("id", "sketch"), "id")))
        split = kept.where("not last")
        if depth == DEPTH or split.isEmpty():
            break
        # The step is odd and SKETCH a power of two, so a bucket's branches look at different places.
        step = 2 * F.pmod(F.xxhash64("path", F.lit(1)), F.lit(SKETCH // 2)) + 1
        place = F.pmod(F.pmod(F.xxhash64("path", F.lit(0)), F.lit(SKETCH)) + F.col("branch") * step, F.lit(SKETCH)).cast("int")
        (split.join(sketches.select("id", "sketch"), "id")
         .select("path", "id", "n", "sketch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch"))
         .select("id", F.xxhash64("path", place, F.get("sketch", place)).alias("path"), F.col("n").alias("parent_n"))
         .write.parquet(f"{folder}/split-{depth}"))
        nodes = spark.read.schema("id long, path long, parent_n long").parquet(f"{folder}/split-{depth}")
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every


def _similar(table: pa.Table) -> np.ndarray:
    """Which texts have so many shingles in common that they count as similar."""
    n, texts = table.num_rows, table.column("text").to_pylist()
    parts = [(*shingles(texts[part]), part.start) for part in batches(texts, BATCH_CHARS)]
    documents = np.concatenate([own + start for _, own, start in parts])
    codes = np.unique(np.concatenate([hashes for hashes, _, _ in parts]), return_inverse=True)[1]
    pairs = np.unique(codes * np.int64(n) + documents)
    codes, documents = pairs // n, pairs % n
    sizes = np.bincount(documents, minlength=n)
    shared = np.bincount(codes)[codes] > 1
    codes, documents = np.unique(codes[shared], return_inverse=True)[1], documents[shared]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(codes.max(initial=-1)) + 1, 1024):
        own = slice(*np.searchsorted(codes, [low, low + 1024]))
        has = np.zeros((n, 1024), np.float32)
        has[documents[own], codes[own] - low] = 1
        common += has @ has.T
    return common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3


def _counted(table: pa.Table) -> pa.RecordBatch:
    """Similar texts of a block: for each text the number found here, and a link to one of its group."""
    ids, parts = table.column("id").to_numpy(), table.column("part").to_numpy()
    similar = _similar(table)
    np.fill_diagonal(similar, False)
    if parts.min() != parts.max():  # pairs inside a part are counted in that part's own block
        similar &= parts[:, None] != parts
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(similar.sum(1).astype(np.int64)),
                                       pa.array(ids[_roots(similar)])], ["id", "links", "other"])


def similar_texts(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """The texts (key, check) with similar ones: their ``class_id`` and number of similar other texts.

    Without ``count_links`` the number is NULL, and a large class takes far fewer comparisons.
    """
    spark = docs.sparkSession
    folder = session.new_run_dir(spark, "similar-texts")
    (_sketches(docs, runs_needed()).groupBy("key", "check").agg(F.first("roots").alias("roots"), F.first("sketch").alias("sketch"))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/sketches"))
    sketches = spark.read.schema("key long, check int, roots array<long>, sketch array<short>, id long").parquet(
        f"{folder}/sketches")
    keys = sketches.select("id", "key", "check")
    likely = components(_likely_links(sketches, folder))
    sizes = likely.groupBy("root").agg((F.count("*") + 1).alias("n"))
    members = likely.toDF("id", "cell").union(sizes.select("root", "root")).join(sizes.withColumnRenamed("root", "cell"), "cell")
    texts = texts_of(docs, members.join(keys, "id"))
    if count_links:
        blocks = _in_blocks(texts, "cell", BLOCK).select("cell", "block", "part", "id", "text")
        _by_block(blocks, "cell", _counted, "id long, links long, other long").write.parquet(f"{folder}/links")
        links = spark.read.schema("id long, links long, other long").parquet(f"{folder}/links").where("links > 0")
        classes = components(links.select("id", "other")).withColumnRenamed("node", "id")
        counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
        found = counts.join(classes, "id", "left").withColumn("root", F.coalesce("root", "id"))
    else:
        texts.select("cell", "n", "id", "text").write.parquet(f"{folder}/texts")
        texts = spark.read.schema("cell long, n long, id long, text string").parquet(f"{folder}/texts")
        classes = components(_joined(texts, "cell", BLOCK, _similar, f"{folder}/links")).withColumnRenamed("node", "id")
        found = classes.union(classes.select("root", "root").distinct()).withColumn("n_links", F.lit(None).cast("long"))
    root_keys = keys.select(F.col("id").alias("root"), F.col("key").alias("class_id"))
    return found.join(keys, "id").join(root_keys, "root").select("key", "check", "class_id", "n_links")


def with_classes(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """All rows and columns, with ``class_id`` and ``n_links`` (columns of these names are replaced).

    Rows with equal texts are in one class. ``n_links`` counts the other texts that are similar, not
    their copies; without ``count_links`` it means nothing. NULL counts as the empty text, which is similar to
    nothing else.
    """
    key, check = text_keys()
    found = similar_texts(docs, count_links).toDF("_key", "_check", "_class", "_links")
    keyed = docs.drop("class_id", "n_links").withColumns({"_key": key, "_check": check})
    return keyed.join(found, ["_key", "_check"], "left").select(
        *(F.col(f"`{c}`") for c in keyed.columns if c not in ("_key", "_check")),
        F.coalesce("_class", "_key").alias("class_id"), F.coalesce("_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest ``doc_id``. Columns stay as they are."""
    def keep(docs: DataFrame) -> DataFrame:
        rows = with_classes(docs, count_links=False).select("class_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
        order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id")
        return rows.groupBy("class_id").agg(F.min_by("row", order).alias("row")).select("row.*")

    return with_names_free(docs, ["class_id", "n_links", "_key", "_check", "_class", "_links"], keep)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many texts it is similar to."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_classes(docs).drop("text")
