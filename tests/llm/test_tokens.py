"""Token files, counts and packing against the tokenizers library itself, on made-up texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dexlens.llm import packing, pretokens, token_counts, token_files, token_ids
from tests.llm.helpers import by_id, documents, save

PARTS = ["a", "b", "S", "'", "'s", "'re", "'LL", "1", "23", " ", "  ", "\n", "\t", "é", "É", "!", "-", "中", "😀", "\0", " ", "ß",
         "İ", "ſ", "ﬁ", "<|endoftext|>", "½", "٣", "é", " don't", " the", "ö", "K", "Σ", "\x1c", "\x85", "'t's", "''s", "�",
         "Ᲊ"]
ODD = [(1, None), (2, ""), (3, " \n "), (None, "no id"), (4, "twice"), (4, "twice"), (5, "x" * 30_000), (6, "long text " * 5_000),
       (7, "<|endoftext|> inside")]


def _texts(n, seed=1):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def word():
    source = token_ids.read_tokenizer("word_bpe_49k.json")
    return source, Tokenizer.from_str(source)


@pytest.fixture(scope="module")
def byte():
    source = token_ids.read_tokenizer("byte_bpe_50k.json")
    return source, Tokenizer.from_str(source)


def test_ids_equal_the_librarys(word):
    source, library = word
    texts = _texts(20_000) + [t for _, t in ODD if t]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in token_ids.WordEncoder(source).encode(texts)] == want


def test_ids_stay_right_when_the_cache_starts_afresh(word, monkeypatch):
    source, library = word
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 50)
    encoder, texts = token_ids.WordEncoder(source), _texts(200, seed=5)
    for i in range(0, 200, 20):
        want = [e.ids for e in library.encode_batch(texts[i: i + 20], add_special_tokens=False)]
        assert [x.tolist() for x in encoder.encode(texts[i: i + 20])] == want


def test_counts_equal_the_librarys(byte):
    source, library = byte
    texts = _texts(20_000, seed=2) + [t for _, t in ODD if t]
    whole = token_counts.whole_tokens(source)
    assert 45_000 < len(whole) < 50_257
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(source, whole).count(texts).tolist() == want


def test_letters_and_numbers_are_the_librarys(byte):
    _, library = byte
    kinds, unassigned = pretokens.character_kinds(), pretokens.unassigned_characters()
    for code in [*range(0x21, 0x3000), *range(0x3001, 0x110000, 61)]:
        if 0xD800 <= code < 0xE000 or unassigned[code] or kinds[code] == pretokens.SPACE:
            continue
        places = tuple(p for _, p in library.pre_tokenizer.pre_tokenize_str(f"a{chr(code)}1"))
        seen = {((0, 2), (2, 3)): pretokens.LETTER, ((0, 1), (1, 3)): pretokens.NUMBER}.get(places, pretokens.OTHER)
        assert kinds[code] == seen, hex(code)


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    rnd = np.random.default_rng(bits)
    for n in (0, 1, 63, 64, 65, 5000):
        ids = rnd.integers(0, 1 << bits, n).astype(np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-n // 64) * 8 * bits
        assert (token_files.unpack(packed, bits, n) == ids).all()


def test_any_document_of_a_file_can_be_read_alone(tmp_path):
    rnd = np.random.default_rng(0)
    docs = [(None if i == 3 else i, rnd.integers(0, 49_408, n).astype(np.uint32))
            for i, n in enumerate([5, 0, 40_000, 1, 16_384, 2_000_000, 7])]
    writer = token_files.TokenFileWriter(str(tmp_path / "a.tokens"), 49_408)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    reader = token_files.TokenFileReader(str(tmp_path / "a.tokens"))
    assert len(reader) == len(docs) and reader.about["bits"] == 16
    for i in (6, 2, 5, 1, 0, 4, 3):
        assert reader.doc_id(i) == docs[i][0] and (reader.document(i) == docs[i][1]).all()
    start = 0
    for (doc_id, at, ids), (want_id, want) in zip(reader.documents(), docs, strict=True):
        assert doc_id == want_id and at == start and (ids == want).all()
        start += len(want)


def test_token_files_hold_all_documents_in_order(spark, tmp_path, word):
    rows = ODD + [(i, t) for i, t in enumerate(_texts(300), 100)]
    got = token_files.token_files(spark, save(documents(spark, rows).repartition(5), tmp_path, "documents")).collect()
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i for i, _ in by_id(rows)]
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    want = []
    for doc_id, text in rows:
        ids = np.array([*word[1].encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert by_id((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == by_id(want)


def test_packed_pieces_fill_sequences(spark, word):
    docs = documents(spark, ODD + [(i, t) for i, t in enumerate(_texts(200), 100)])
    placed = packing.pack_documents(docs, word[0], capacity=64, keep_ids=True).cache()
    pieces = {}
    for r in placed.collect():
        pieces.setdefault((r.doc_id, r.ids_crc32, r.piece), r)
    whole = {r.sequence_id: r for r in packing.sequences(placed).collect()}
    for r in placed.collect():
        sequence = whole[r.sequence_id]
        assert sequence.ids[r.offset: r.offset + r.length] == r.ids and len(sequence.ids) <= 64
    assert sum(len(s.ids) for s in whole.values()) == sum(r.length for r in placed.collect())
    ids = [*word[1].encode("x" * 30_000, add_special_tokens=False).ids, 0]
    own = sorted((r for r in placed.collect() if r.doc_id == 5), key=lambda r: r.piece)
    assert [x for r in own for x in r.ids] == ids and {r.length for r in own[:-1]} <= {64}


def test_packing_needs_few_sequences():
    rnd = np.random.default_rng(1)
    lengths = np.minimum(2048, rnd.lognormal(6, 1, 20_000).astype(np.int64) + 1)
    sequences = packing.place(lengths, 2048)
    filled = np.bincount(np.unique(sequences, return_inverse=True)[1], lengths)
    assert filled.max() <= 2048 and len(filled) <= 1.005 * lengths.sum() / 2048 + 1
    assert len(packing.place(np.empty(0, np.int64), 2048)) == 0


def test_empty_tables(spark, tmp_path):
    base = save(documents(spark, []), tmp_path, "documents")
    for query in (token_files.token_files, token_counts.token_counts, packing.packed_documents):
        assert query(spark, base).count() == 0


