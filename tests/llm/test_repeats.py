"""Repeated text, near copies and benchmark passages against brute-force versions, on made-up documents."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dexlens.llm import decontamination, quality_rules, repeated_text, similar_texts
from dexlens.llm.texts import texts_of
from dexlens.operators.graph import components
from dexlens.session import new_run_dir
from tests.llm.helpers import by_id, documents, prose, save


def _cut_by_force(rows, length=400):
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = collections.Counter(t[i: i + length] for _, t in data for i in range(len(t) - length + 1))
    found = []
    for doc_id, text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i: i + length]] > 1:
                gone[i: i + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        found.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return by_id(found)


def _repeats():
    rnd = random.Random(3)
    text = "".join(rnd.choice("abcdé ") for _ in range(700))
    common = "".join(rnd.choice("xyz ") for _ in range(450))
    rows = [(1, text), (2, "x" + text[:400] + "y"), (3, text[100:499]), (4, "z" * 1000), (5, None), (6, ""), (7, "ab" * 230),
            (8, text[200:650] + text[150:640]), (9, "q" * 50 + text[300:]), (9, "q" * 50 + text[300:]), (None, "w" * 399), (11, "v" * 400),
            (12, "n".join([text[:410], text[5:405], "ab" * 210]))]
    return rows + [(100 + i, prose(rnd, 60) + common + prose(rnd, 60)) for i in range(40)]


def test_repeated_text_equals_brute_force(spark, tmp_path):
    rows = _repeats()
    got = repeated_text.repeated_text(spark, save(documents(spark, rows).repartition(4), tmp_path, "documents")).collect()
    assert by_id(tuple(r) for r in got) == _cut_by_force(rows)


def test_suffix_levels_merge_and_find_matches_across_batches(spark, tmp_path):
    index = repeated_text.SuffixIndex(spark, str(tmp_path / "index"))
    sizes = []
    for batch in ([(1, 10), (2, 10)], [(2, 20), (3, 20)], [(4, 30)], [(1, 40), (4, 40)], [(9, 50), (9, 50)]):
        frame = spark.createDataFrame([(gram, text, 1) for gram, text in batch], index.schema)
        sizes.append((sorted(r.text for r in index.add(frame).collect()), [size for size, _ in index.levels]))
    assert sizes == [([], [1]), ([10, 20], [2]), ([], [2, 1]), ([10, 30, 40], [4]), ([50], [4, 1])]


def test_repeated_passages_of_many_short_words_are_cut(spark):
    rnd = random.Random(13)
    passage = " ".join(rnd.choice("abcdéfgh") for _ in range(55))
    sentence = " ".join(rnd.choice("abcdefgh") * 2 for _ in range(50))
    rows = [(i, f"é{prose(rnd, 60, 50_000)} {sentence} {prose(rnd, 9, 50_000)} {passage} {prose(rnd, 60, 50_000)}") for i in range(3)]
    rows += [(3, passage), (4, sentence), (5, None), (6, "")]
    left = {r.doc_id: r.text for r in repeated_text.without_repeated_text(documents(spark, rows), 240, 51).collect()}
    assert left == {i: t and t.replace(passage, "") for i, t in rows if i != 3}


def test_documents_keep_their_columns_without_repeats(spark):
    docs = documents(spark, _repeats()).withColumnRenamed("source", "key")
    left = repeated_text.without_repeated_text(docs)
    assert left.schema == docs.schema
    kept = {r.doc_id: r.text for r in left.collect()}
    assert 1 not in kept and 11 in kept and kept[5] is None and kept[6] == "" and len(kept[100]) < 1000


def _near_copies():
    rnd = random.Random(4)
    words = [prose(rnd, 200, 100_000).split() for _ in range(30)]
    rows = [(i, " ".join(w)) for i, w in enumerate(words)]
    for i in range(60):  # copies of one text with one or two words changed
        own = list(words[0])
        for _ in range(1 + i % 2):
            own[rnd.randrange(200)] = f"new{i}"
        rows.append((100 + i, " ".join(own)))
    passage = prose(rnd, 60, 100_000)  # shared by texts that are otherwise different
    rows += [(200 + i, f"{prose(rnd, 150, 100_000)} {passage}") for i in range(40)]
    return rows + [(300, None), (301, ""), (302, "two words"), (303, "two  words"), (304, "  "), (None, rows[1][1]), (1, rows[1][1])]


def _links_by_force(rows):
    shingles = {}
    for text in {t or "" for _, t in rows}:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        shingles[text] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {t: {u for u in shingles if u != t and len(s & shingles[u]) >= 0.8 * len(s | shingles[u]) > 0}
             for t, s in shingles.items()}
    classes, left = {}, set(links)
    while left:
        group, edge = set(), {min(left)}
        while edge:
            group |= edge
            edge = set().union(*(links[t] for t in edge)) - group
        classes |= dict.fromkeys(group, min(group))
        left -= group
    return links, classes


def _same_classes(got, rows, classes):
    mine, theirs = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        mine[r.class_id].append(str(r.doc_id))
    for doc_id, text in rows:
        theirs[classes[text or ""]].append(str(doc_id))
    return sorted(map(sorted, mine.values())) == sorted(map(sorted, theirs.values()))


def test_similar_texts_equal_brute_force(spark, monkeypatch):
    rows = _near_copies()
    links, classes = _links_by_force(rows)
    want = by_id((doc_id, len(links[t or ""])) for doc_id, t in rows)
    got = similar_texts.with_classes(documents(spark, rows)).collect()
    assert by_id((r.doc_id, r.n_links) for r in got) == want and _same_classes(got, rows, classes)
    # Small limits: buckets are split and groups compared in blocks, with the same result.
    monkeypatch.setattr(similar_texts, "BUCKET", 8)
    monkeypatch.setattr(similar_texts, "BLOCK", 7)
    got = similar_texts.with_classes(documents(spark, rows)).collect()
    assert by_id((r.doc_id, r.n_links) for r in got) == want and _same_classes(got, rows, classes)


def test_no_link_is_lost_when_many_buckets_are_split(spark, monkeypatch):
    """Groups of equal size, each in one bucket above the limit: no split bucket may stand for another one."""
    monkeypatch.setattr(similar_texts, "BUCKET", 4)
    group = F.floor(F.col("id") / 9)
    sketch = F.transform(F.sequence(F.lit(1), F.lit(similar_texts.SKETCH)), lambda i: (F.hash(group, i) % 30_000).cast("short"))
    sketches = spark.range(9 * 700).select("id", F.array(group).alias("roots"), sketch.alias("sketch"))
    links = similar_texts._likely_links(sketches, new_run_dir(spark, "tests")).distinct().collect()
    assert {r.a // 9 for r in links} == set(range(700))
    assert all(r.a // 9 == r.b // 9 for r in links)


def test_a_large_group_takes_no_more_comparisons_than_its_size(spark, monkeypatch):
    """402 equal sketches and 3 others in one bucket: the others are found, without comparing all pairs."""
    monkeypatch.setattr(similar_texts, "BUCKET", 10)
    other = F.col("id") >= 402
    sketch = F.transform(F.sequence(F.lit(1), F.lit(similar_texts.SKETCH)), lambda i: (F.hash(other, i) % 30_000).cast("short"))
    sketches = spark.range(405).select("id", F.array(F.lit(1).cast("long")).alias("roots"), sketch.alias("sketch"))
    links = similar_texts._likely_links(sketches, new_run_dir(spark, "tests"))
    assert links.count() < 4 * 405
    roots = {r.node: r.root for r in components(links).collect()}
    assert [roots.get(i, i) for i in range(405)] == [0] * 402 + [402] * 3


def test_a_large_group_that_meets_in_each_run_is_compared_once(spark, monkeypatch):
    """300 alike sketches and 5 others share a bucket in each of 12 runs; two of the others are alike."""
    monkeypatch.setattr(similar_texts, "BUCKET", 50)
    kind = F.when(F.col("id") < 300, -1).otherwise(F.least("id", F.lit(303)))
    sketch = F.transform(F.sequence(F.lit(1), F.lit(similar_texts.SKETCH)), lambda i: F.when(
        F.hash("id", i) % 10 == 0, F.hash("id", i) % 30_000).otherwise(F.hash(kind, i) % 30_000).cast("short"))
    roots = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda run: run.cast("long"))
    sketches = spark.range(305).select("id", roots.alias("roots"), sketch.alias("sketch"))
    folder = new_run_dir(spark, "tests")
    roots = {r.node: r.root for r in components(similar_texts._likely_links(sketches, folder)).collect()}
    assert [roots.get(i, i) for i in range(305)] == [0] * 300 + [300, 301, 302, 303, 303]
    assert spark.read.parquet(f"{folder}/links-*").count() < 3 * 305


def test_classes_without_counts_are_the_same(spark, monkeypatch):
    rows = _near_copies()
    classes = _links_by_force(rows)[1]
    for block in (7, 500):
        monkeypatch.setattr(similar_texts, "BLOCK", block)
        monkeypatch.setattr(similar_texts, "BUCKET", block)
        assert _same_classes(similar_texts.with_classes(documents(spark, rows), count_links=False).collect(), rows, classes)


def _peak_mb(work):
    """The most memory that arrays and Python objects take while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_long_texts_are_compared_in_little_memory():
    """1,000 made-up texts of 1,000 words, half of them near copies."""
    rng = random.Random(5)
    shared = prose(rng, 1000)
    table = pa.table({"text": [f"{i} {shared}" if i % 2 else prose(rng, 1000) for i in range(1000)]})
    similar = []
    assert _peak_mb(lambda: similar.append(similar_texts._similar(table))) < 120
    assert similar[0][1::2, 1::2].all() and not similar[0][::2, 1::2].any()


def test_stages_keep_columns_with_any_name(spark):
    rnd = random.Random(15)
    passage = prose(rnd, 90)
    rows = [(i, f"{prose(rnd, 150)} {passage}.") for i in range(6)] + [(7, None)]
    names = ["class_id", "n_links", "_key", "_check", "_kept", "_class", "_links", "_found", "_FACTS", "row", "key", "found"]
    docs = documents(spark, rows).withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in names})
    benchmark = spark.createDataFrame([("a", prose(rnd, 30, 10**6))], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    stages = {
        "near copies": similar_texts.keep_one_of_each(docs),
        "repeated text": repeated_text.without_repeated_text(docs),
        "benchmark text": decontamination.remove_contaminated(docs, benchmark),
        "quality rules": quality_rules.filter_documents(docs, labels),
    }
    for stage, left in stages.items():
        assert left.columns == docs.columns, stage
        kept = left.collect()
        assert len(kept) >= 6, stage
        assert all(r[c] == f"{c} of {r.doc_id}" for r in kept for c in names), stage


def test_one_document_of_each_class_stays(spark):
    rows = _near_copies()
    docs = documents(spark, rows)
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.schema.names == docs.schema.names
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(_links_by_force(rows)[1].values())) and ids.count(1) == 1 and 0 in ids and None not in ids
    assert not any(100 <= i < 200 for i in ids) and all(i in ids for i in range(200, 240))


def _leaks_by_force(rows, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = collections.defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i: i + size])].add(item)
    found = []
    for doc_id, text in rows:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if at := windows.get(tuple(own[i: i + size])):
                    hit |= set(range(i, i + size))
                    names |= at
        names = ",".join(sorted(str(n) for n in names if n is not None))
        found.append((doc_id, len(own), len(hit), len(names.split(",")) if names else 0,
                      hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return by_id(found)


def _benchmark():
    rnd = random.Random(5)
    texts = [prose(rnd, 40) for _ in range(12)]
    items = [(i, t) for i, t in enumerate(texts)] + [(50, "Only Four short words"), (51, "?!"), (52, None), (None, prose(rnd, 30)),
                                                     (3, texts[3]), (60, texts[0])]
    rows = [(i, f"{prose(rnd, 30)} {' '.join(texts[i % 12].upper().split()[i % 20: i % 20 + 8 + i % 9])}. {prose(rnd, 9)}")
            for i in range(80)]
    return rows + [(100, None), (101, ""), (None, texts[1]), (103, "has only-four short; words"), (104, texts[2]), (104, texts[2])], items


def test_benchmark_leaks_equal_brute_force(spark, tmp_path, monkeypatch):
    rows, items = _benchmark()
    save(documents(spark, rows), tmp_path, "documents")
    base = save(spark.createDataFrame(items, "item_id long, text string"), tmp_path, "benchmark")
    want = _leaks_by_force(rows, items)
    assert by_id(tuple(r)[:6] for r in decontamination.benchmark_leaks(spark, base).collect()) == want
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)  # several passes give the same
    assert by_id(tuple(r)[:6] for r in decontamination.benchmark_leaks(spark, base).collect()) == want


def test_longest_match_and_removal(spark):
    rows, items = _benchmark()
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    longest = {r.doc_id: r._found.longest for r in decontamination.with_matches(docs, benchmark).collect()}
    assert longest[104] == 40 and longest[103] == 4 and longest[100] == 0
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert by_id((r.doc_id,) for r in kept.collect()) == by_id((r[0],) for r in _leaks_by_force(rows, items) if not r[5])
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_empty_tables(spark, tmp_path):
    base = save(documents(spark, []), tmp_path, "documents")
    save(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    for query in (repeated_text.repeated_text, similar_texts.similar_documents, decontamination.benchmark_leaks):
        assert query(spark, base).count() == 0


def test_many_keys_are_not_held_by_the_driver(spark):
    """Keys of up to a few hundred thousand texts are sent to all executors; more are joined by a shuffle."""
    docs = spark.createDataFrame([("a",), ("b",)], "text string")
    for rows, sent in ((1000, True), (1_000_000, False)):
        wanted = spark.range(rows).select(F.xxhash64("id").alias("key"), F.hash("id").alias("check"))
        plan = texts_of(docs, wanted)._jdf.queryExecution().analyzed().toString()
        assert ("strategy=broadcast" in plan) == sent
