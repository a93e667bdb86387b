"""All stages of the corpus pipeline on made-up documents with planted cases."""

import random

import corpus_pipeline
from tests.llm.helpers import documents, prose, save


def _planted():
    rnd = random.Random(11)
    rows = [(i, prose(rnd, 120, 50_000)) for i in range(60)]
    copy, near = rows[0][1], rows[1][1].split()
    passage, question = prose(rnd, 55, 50_000), prose(rnd, 30, 50_000)
    rows += [(100, copy), (101, " ".join([*near[:50], "changed", *near[51:]])), (102, "too short"), (103, "the same five words again " * 40)]
    rows += [(110 + i, f"{prose(rnd, 100, 50_000)} {passage} {prose(rnd, 20, 50_000)}") for i in range(3)]
    return rows + [(120, f"{prose(rnd, 90, 50_000)} {question}"), (None, None), (121, "")], question, passage


def test_stages_catch_planted_cases_and_keep_clean_documents(spark, tmp_path):
    rows, question, passage = _planted()
    save(documents(spark, rows), tmp_path, "documents")
    save(spark.createDataFrame([(1, question)], "item_id long, text string"), tmp_path, "benchmark")
    base = save(spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, base)
        assert result.columns == docs.columns, name
        path = f"{tmp_path}/{name}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        left.append({r.doc_id: r.text for r in docs.collect()})
    clean, shared = set(range(60)), {110, 111, 112}
    assert set(left[0]) == clean | shared | {100, 101, 120}
    assert set(left[1]) == set(left[2]) == clean | shared | {120}
    texts = dict(rows)
    assert all(left[2][i] == texts[i] for i in clean) and not any(passage[20:-20] in left[2][i] for i in shared)
    assert set(left[3]) == clean | shared
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.collect()} == clean | shared


def test_empty_documents(spark, tmp_path):
    save(documents(spark, []), tmp_path, "documents")
    save(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    base = save(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    assert corpus_pipeline.run(spark, base).count() == 0
