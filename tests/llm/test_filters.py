"""Quality rules, resampling, URL rules and sharding, on made-up rows."""

import collections
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dexlens.llm import quality_rules, resampling, sharding, url_rules
from dexlens.session import new_run_dir
from tests.llm.helpers import by_id, documents, prose, save

PARTS = ["a", "é", "word", " ", "  ", "\n", "\t", "#", "*", "!", "same line\n", "one two three four five ", "\x0b", "中", "|", "\r\n", "X"]


def _facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def _labelled(n=3000):
    """Good prose, and junk that is full of symbols; labels for most of both."""
    rnd = random.Random(6)
    rows, labels = [], []
    for i in range(n):
        text = prose(rnd, 60, 5000)
        if i % 5 == 0:
            text = text.replace(" ", " ### ")
        rows.append((i, text))
        if i % 4:
            labels.append((i, int(i % 5 != 0), 0))
    return rows, labels


def test_facts_equal_brute_force(spark, tmp_path):
    rnd = random.Random(7)
    rows = [(i, "".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 60)))) for i in range(800)]
    rows += [(None, "no id"), (9, None), (9, None), (10, ""), (11, "long words " * 20_000)]
    save(documents(spark, rows), tmp_path, "documents")
    base = save(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    got = quality_rules.judged_documents(spark, base).collect()
    assert by_id(tuple(r)[:6] for r in got) == by_id((i, *_facts(t)) for i, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept != r.base_failed


def test_exact_binomial_bound():
    assert quality_rules.binomial_tail(0, 100, 0.05) == pytest.approx(0.95 ** 100)
    assert quality_rules.binomial_tail(5, 5, 0.3) == pytest.approx(1)
    assert quality_rules.binomial_tail(2, 10, 0.5) == pytest.approx((1 + 10 + 45) / 1024)


def test_cutoffs_need_proof_and_spare_good_documents():
    good, bad = np.zeros(201), np.zeros(201)
    good[10], bad[150] = 1000, 100
    assert quality_rules.choose_cutoff(good, bad, 0.01, 0.01) == 149
    assert quality_rules.choose_cutoff(good / 10, bad, 0.01, 0.01) is None  # too few labels to prove it
    good[160] = 30  # good documents look like this too
    assert quality_rules.choose_cutoff(good, bad, 0.01, 0.01) is None


def test_languages_without_enough_labels_cost_the_others_nothing():
    assert quality_rules.count_tests([72] + [10] * 300, 0.05, 0.05) == 1
    assert quality_rules.count_tests([1000] * 4 + [50], 0.05, 0.05) == 4
    assert quality_rules.count_tests([], 0.05, 0.05) == 1


def test_scores_rise_with_the_share_of_bad_documents():
    good, bad = np.zeros(201), np.zeros(201)
    good[:20], good[60], bad[5], bad[40] = 50, 1, 30, 70
    scores = quality_rules.score_steps(good, bad)
    assert len(scores) == 201 and (np.diff(scores) >= 0).all() and scores[0] == 0
    assert scores[20] > scores[19] and scores[200] == scores[40]  # nothing is known beyond the last document
    assert not quality_rules.score_steps(np.zeros(201), np.zeros(201)).any()


def test_one_cutoff_sets_all_rules_where_labels_are_few(spark):
    """Made-up documents in two languages: one has enough good labelled ones to prove a cutoff, one has not."""
    rnd, rows, labels = random.Random(10), [], []
    for i in range(1200):
        text = prose(rnd, 60, 5000)
        if i % 5 == 0:
            text = text.replace(" ", " ### ") if i % 2 else text.upper()
        rows.append((i, text, "de" if i % 20 < 12 else "fr" if i % 20 < 14 else None))
        labels.append((i, int(i % 5 != 0), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    cutoffs = quality_rules.learn_cutoffs(quality_rules.with_facts(docs), marks)
    assert {language for _, language in cutoffs} == {"de", None}
    kept = {r.doc_id for r in quality_rules.filter_documents(docs, marks).collect()}
    assert kept == {i for i, _, language in rows if i % 5 or language == "fr"}


def test_false_rejections_stay_under_the_limit_on_unseen_documents():
    """Good documents drawn anew keep the promised bound in nearly all repetitions."""
    rnd, broken = np.random.default_rng(8), 0
    for _ in range(300):
        steps = np.minimum(200, rnd.exponential(15, 3000).astype(int))
        cutoff = quality_rules.choose_cutoff(np.bincount(steps, minlength=201), np.full(201, 1e6), 0.02, 0.05)
        broken += cutoff is not None and np.exp(-(cutoff + 1) / 15) > 0.02
    assert broken <= 300 * 0.08


def test_learned_rules_reject_junk_and_keep_good_documents(spark):
    rows, labels = _labelled()
    docs = documents(spark, rows)
    kept = quality_rules.filter_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows if i % 5}


def test_resampling_draws_what_looks_like_the_target(spark):
    rows, labels = _labelled()
    docs = documents(spark, [*rows, (None, None), (5000, "")])
    drawn = resampling.resample(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == round(3002 * sum(q for _, q, _ in labels) / len(labels)) and len(set(ids)) == len(ids)
    unseen = [i for i, _ in rows if i % 4 == 0]
    assert np.mean([i in set(ids) for i in unseen if i % 5]) > 0.98 and np.mean([i in set(ids) for i in unseen if i % 5 == 0]) < 0.1
    every = resampling.resample(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert every.count() == 3002


def test_a_few_telling_words_outweigh_a_long_text(spark):
    """Made-up documents of 300 random words; a fifth of them hold two words that good ones never have."""
    rnd = random.Random(11)
    rows = [(i, prose(rnd, 300, 3000) + (" vile nasty" if i % 5 == 0 else "")) for i in range(2500)]
    labels = [(i, 1, int(i % 5 == 0)) for i, _ in rows if i % 2]
    drawn = {r.doc_id for r in resampling.resample(
        documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    unseen = [i for i, _ in rows if i % 2 == 0]
    assert np.mean([i in drawn for i in unseen if i % 5 == 0]) < 0.15 and np.mean([i in drawn for i in unseen if i % 5]) > 0.93


def test_toxic_documents_do_not_raise_the_share_drawn(spark):
    rows, labels = _labelled(400)
    labels = [(i, 1, int(i % 5 == 0)) for i, _, _ in labels]
    drawn = resampling.resample(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert drawn.count() == round(400 * sum(not t for _, _, t in labels) / len(labels))


def test_gumbel_draw_follows_the_weights(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, np.log(3.0)).otherwise(0.0).alias("log_weight"))
    drawn = resampling.gumbel_top(rows, 2000, new_run_dir(spark, "tests"))
    heavy = drawn.where("doc_id % 2 = 0").count()
    assert drawn.count() == 2000 and heavy / 2000 == pytest.approx(0.75, abs=0.04)


def test_host_and_path(spark):
    urls = {"HTTP://WWW.Ex.com/En/a?b#c": ("www.ex.com", "/En/a"), "x://a.b": ("a.b", ""), "//a.b/c": ("", ""), None: ("", ""),
            "http://É.com#/x": ("É.com", ""), "a://b://c/d": ("b:", "//c/d"), "": ("", ""), "h://a\nb/c\nd?": ("a\nb", "/c\nd")}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r[0]: (r[1], r[2]) for r in df.select("url", *url_rules.host_and_path(F.col("url"))).collect()}
    assert got == urls


def test_listed_rules_come_first_and_learned_ones_fill_in(spark):
    bad = [f"http://x.org/casino-win/{i}" for i in range(60)]
    good = [f"http://x.org/news-{i % 7}/{i}" for i in range(200)] + [f"http://y.org/casino-guide/{i}" for i in range(60)]
    labelled = spark.createDataFrame([(u, True) for u in bad] + [(u, False) for u in good] + [(None, None)], "url string, bad boolean")
    urls = {"http://z.org/casino-win/9": "block", "http://y.org/casino-guide/99": "allow", "http://a.example.com/en/x": "block",
            "http://www.example.com/en/x": "allow", "http://example.com/": "allow", "http://example.com": "allow",
            "http://a.net/es/": "block", "http://a.net/de/casino-win": "block", None: "allow", "nonsense": "allow"}
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*urls, *urls])], "page_id long, url string, verdict string")
    got = url_rules.judge_urls(pages, labelled).collect()
    assert len(got) == 2 * len(urls) and {r.url: r.verdict for r in got} == urls
    assert {r.rule for r in got if r.url == "http://www.example.com/en/x"} == {"www.example.com/en/"}
    assert url_rules.judge_urls(pages, labelled.limit(0)).where("verdict = 'block'").count() == 4


def test_rules_need_no_more_bad_pages_in_a_larger_table(spark):
    good = spark.range(40_000).select(F.array(F.lit("host:org"), F.concat(F.lit("path:p"), F.col("id") % 50)).alias("tokens"), F.lit(False).alias("bad"))

    def learned(bad_pages):
        bad = spark.range(bad_pages).select(F.array(F.lit("host:org"), F.lit("path:casino")).alias("tokens"), F.lit(True).alias("bad"))
        return {frozenset(r.tokens): r.confidence for r in url_rules.learn_rules(good.union(bad))[0].collect()}

    assert learned(20) == {frozenset(["path:casino"]): 1}
    assert learned(19) == {}


def test_rules_give_the_verdicts_of_all_combinations(spark):
    """Made-up URLs: some words are bad only together, and one long path is shared by bad pages alone."""
    rnd = random.Random(12)
    rows = [(rnd.sample("abcdef", rnd.randrange(1, 5)), None) for _ in range(900)]
    rows = [(tokens, {"a", "b"} <= set(tokens) or {"c", "d", "e"} <= set(tokens)) for tokens, _ in rows]
    rows += [([f"long{i}" for i in range(14)] + ["a"], True)] * 25
    rules, aliases = url_rules.learn_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"))
    assert rules.count() < 100
    urls = [list(c) for n in range(1, 7) for c in itertools.combinations("abcdef", n)] + [["long3", "f"], ["long1", "long2"], ["x"]]
    table = spark.createDataFrame([(str(i), u) for i, u in enumerate(urls)], "url string, tokens array<string>")
    blocked = {int(r.url) for r in url_rules.fitting_rules(url_rules.with_names(table, aliases), rules).collect()}

    def blocks(tokens):
        for size in range(1, len(tokens) + 1):
            for combination in itertools.combinations(tokens, size):
                having = [bad for own, bad in rows if set(combination) <= set(own)]
                if sum(having) >= url_rules.MIN_PAGES and sum(having) >= url_rules.MIN_CONFIDENCE * len(having):
                    return True
        return False

    assert blocked == {i for i, u in enumerate(urls) if blocks(u)}
    assert 10 < len(blocked) < len(urls) - 10


def test_shards_are_even_and_keep_copies_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 70)
    rnd = random.Random(9)
    rows = [(i, prose(rnd, 5)) for i in range(700)] + [(1000 + i, f"group {i // 4}") for i in range(200)]
    rows += [(2000 + i, "very common") for i in range(400)] + [(None, None), (None, ""), (5, "twice"), (5, "twice")]
    got = sharding.sharded_documents(spark, save(documents(spark, rows), tmp_path, "documents")).collect()
    want = by_id((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert by_id((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = collections.defaultdict(set)
    for r in got:
        groups[r.text_crc32].add(r.shard)
    small = [groups[zlib.crc32(f"group {i}".encode())] for i in range(50)]
    assert sum(len(g) == 1 for g in small) >= 45 and len(groups[zlib.crc32(b"very common")]) <= 5


def test_documents_follow_their_neighbours_across_hubs(spark):
    """Two rings of made-up links: each document shares a hub with the next one."""
    links = [(ring * 100 + i, ring * 1000 + j) for ring in (0, 1) for i in range(40) for j in (i, (i + 1) % 40)]
    folder = new_run_dir(spark, "tests")
    frame = spark.createDataFrame(links, "id long, hub long")

    def cut(places):
        shard = {r.id: r.shard for r in places.collect()}
        hubs = collections.defaultdict(set)
        for i, hub in links:
            hubs[hub].add(shard[i])
        return sum(len(s) > 1 for s in hubs.values())

    first = frame.select("id").distinct().withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int"))
    assert cut(sharding.propagate(frame, 80, folder, shards=2)) < 0.7 * cut(first)


def test_empty_tables(spark, tmp_path):
    save(documents(spark, []), tmp_path, "documents")
    save(spark.createDataFrame([], "page_id long, url string"), tmp_path, "pages")
    base = save(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    for query in (quality_rules.judged_documents, resampling.resampled_documents, url_rules.judged_pages, sharding.sharded_documents):
        assert query(spark, base).count() == 0
