"""Repeated runs of words, repair of conversations, and packing into several window lengths."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dexlens.llm import conversation_repair, periodic_runs, tiered_packing, token_ids
from tests.llm import brute_force
from tests.llm.helpers import by_id, documents, prose

TURNS = "conv_id long, turn long, role string, text string"


def looping_texts(seed, count):
    """Made-up texts of few words, most of which repeat some stretch."""
    rnd = random.Random(seed)
    for _ in range(count):
        words = [str(rnd.randrange(rnd.choice([1, 2, 3, 60]))) for _ in range(rnd.choice([0, 3, 12, 40, 150]))]
        if words and rnd.random() < 0.7:
            first = rnd.randrange(len(words))
            period = 1 + rnd.randrange(max(1, (len(words) - first) // 2))
            words[first:] = [words[first + i % period] for i in range(len(words) - first)]
        yield rnd.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_brute_force(spark):
    texts = [None, "", " \n", "so " * 500, "a b " * 2000, *looping_texts(5, 300)]
    rows = [(None if i % 50 == 7 else i // 2, t) for i, t in enumerate(texts)]
    docs = documents(spark, rows).withColumns({"runs": F.lit("kept out"), "n_words": F.lit(None)})
    expected = []
    for doc_id, text in rows:
        words = brute_force.WORD.findall(text or "")
        runs = brute_force.runs_of(words)
        expected.append((doc_id, len(words), runs, " ".join(brute_force.without_repeats(words, runs))))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
             for r in periodic_runs.find_runs(docs).collect()]
    assert by_id(found) == by_id(expected)
    assert sum(len(r[2]) for r in found) > 50


def test_runs_of_long_texts():
    rnd = random.Random(6)
    sentence = [rnd.randrange(1000) for _ in range(25_000)]
    words = np.array([*range(5000, 5100), *sentence * 4, *range(6000, 6100)])
    assert periodic_runs.runs_of(words, np.zeros(len(words), int)).tolist() == [[100, 100_000, 25_000]]


def made_up_chats(seed, count):
    rnd = random.Random(seed)
    texts = ["", " ", "Yes.", "No!", "and then", "What?", "one two three", "ok. "]
    for conv_id in range(count):
        for turn in range(rnd.choice([1, 2, 5, 9])):
            role = rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            row = rnd.choice([turn, turn, turn + 2, None]), role, rnd.choice(texts) + rnd.choice(["", str(turn)])
            yield from [(conv_id, *row)] * rnd.choice([1, 1, 1, 2, 3])


def check_repair(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).withColumns({"key": F.lit("x"), "audit": F.lit("y")})
    reports, repaired = conversation_repair.repaired_conversations(turns)
    chats, lines = {}, {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for r in repaired.collect():
        lines.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found.keys() == chats.keys()
    for conv_id, own in chats.items():
        report, expected = brute_force.repaired(own)
        assert found[conv_id] == report
        assert [line[1:] for line in sorted(lines.get(conv_id, []))] == expected


def test_repair_equals_brute_force(spark):
    check_repair(spark, [*made_up_chats(7, 250), (None, None, None, None), (None, 1, "user", None), (900, 0, None, "Hm.")])


def test_repair_of_one_long_conversation(spark):
    """Its turns come from many tasks, and long runs of equal turns are repaired as one."""
    rnd = random.Random(8)
    rows = [(1, i, rnd.choice(["user", "assistant"]), f"Text {i}.") for i in range(800)]
    rows += [(1, 800 + i, "user", "Again.") for i in range(700)] + [(2, 0, "user", "Hello.")] * 1000
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        check_repair(spark, rows)
    finally:
        spark.conf.set(key, before)


def test_repair_without_turns(spark):
    reports, repaired = conversation_repair.repaired_conversations(spark.createDataFrame([], TURNS))
    assert (reports.count(), repaired.count()) == (0, 0)


def test_long_runs_cost_as_many_short_ones():
    for letter in "suaxSUAX-":
        assert conversation_repair.cheapest_edits([(letter, 77)]) == conversation_repair.cheapest_edits([(letter, 1)] * 77)


def check_packed(lengths, placed):
    ends = np.zeros(len(lengths), int)
    for document, start, length, *_ in sorted(placed.tolist()):
        assert start == ends[document] and length > 0
        ends[document] += length
    assert ends.tolist() == lengths
    sequences = {}
    for _, _, length, sequence, offset, window in sorted(placed.tolist(), key=lambda p: p[3:5]):
        assert sequences.get(sequence, (0, window)) == (offset, window)
        sequences[sequence] = offset + length, window
    assert all(filled == window and window.bit_count() == 1 for filled, window in sequences.values())


@pytest.mark.parametrize("windows", [tiered_packing.WINDOWS, (8, 4, 2), (16,)])
def test_every_window_is_full(windows):
    rnd = random.Random(9)
    for _ in range(300):
        lengths = [rnd.randrange(1, rnd.choice([5, 300, 3000])) for _ in range(rnd.randrange(60))]
        check_packed(lengths, tiered_packing.pack_lengths(lengths, windows))


def test_few_documents_are_cut():
    rnd = random.Random(10)
    lengths = [min(20_000, 1 + int(rnd.lognormvariate(5.5, 1))) for _ in range(10_000)]
    placed = tiered_packing.pack_lengths(lengths)
    assert len(placed) - sum(-(-n // 1024) for n in lengths) < len(lengths) / 20


def test_steps_have_equal_shares():
    windows = np.repeat([1024, 512, 128], [640, 256, 512])
    steps = tiered_packing.steps_of(windows)
    tokens = np.bincount(steps, windows)
    assert tokens.max() - tokens.min() <= 1024 and abs(tokens.mean() - tiered_packing.STEP_TOKENS) < 4096


def test_packed_ids_are_those_of_the_library(spark):
    rnd = random.Random(11)
    texts = [None, "", "  ", "I'll don't  go\n\n there", "<|endoftext|> é ü 漢字 🙂‍", prose(rnd, 5000), "x" * 3000]
    rows = [(i, t) for i, t in enumerate(texts + [prose(rnd, rnd.randrange(300)) for _ in range(60)])]
    rows += [rows[9], (None, "no id")]
    source = token_ids.read_tokenizer("byte_bpe_50k.json")
    packed = tiered_packing.pack_documents(documents(spark, rows).withColumn("step", F.lit("x")), source, keep_ids=True)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]
    pieces = packed.collect()
    for piece in pieces:
        ids = next(ids for i, ids in expected if i == piece.doc_id)
        assert piece.ids == ids[piece.start: piece.start + piece.length] and piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    assert tiered_packing.pack_documents(documents(spark, []), source).count() == 0
