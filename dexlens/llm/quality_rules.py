"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects a document whose share of something (symbols, capitals, repeated lines, words that
mark toxic texts, ...) is too high. Some labelled documents show how telling each share is: how much more
often bad documents reach it than good ones. That puts all rules on one scale, so a single cutoff on it sets
them all. Others decide the cutoff for each language: an exact binomial test shows which cutoffs reject at
most a small share of good documents, and among those the one that separates best is taken. Where labels
can't prove any cutoff, only the base rule rejects.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm.texts import with_names_free
from dexlens.llm.words import ALPHANUMERIC, Words, batches, covered

WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
          "n_toxic_words"]
FACTS = "_facts"
#: What each rule measures; a document is the worse the higher the share.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
    "toxic words": ("n_toxic_words", "n_words"),
}
STEPS = 200
#: Scores are so many steps for each doubling of the odds.
STEPS_A_DOUBLING = 8
#: Documents of ordinary odds that each share's evidence is weighed against; rare shares then say little.
PRIOR = 3.0
FALSE_REJECTIONS = 0.05
ERROR = 0.05
#: Toxic words are learned from a sample of about so many labelled documents where more are labelled.
WORD_DOCUMENTS = 200_000
#: Of 64 groups that unlike toxic documents are dealt into, a toxic word must occur in so many.
SPREAD = 8
#: Texts are counted in runs of about so many characters, which bounds a worker's memory.
BATCH_CHARS = 250_000


def _per_text(marks: np.ndarray, ends_at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[ends_at + 1], prepend=0)


def _part(doc_id: Column) -> Column:
    """Deals labelled documents into eight parts: 0 to 3 teach toxic words, 4 how telling they are, the rest test."""
    return F.pmod(F.xxhash64(doc_id, F.lit("part")), F.lit(8))


def _count_words(texts: list[str | None], toxic: np.ndarray) -> pd.DataFrame:
    """For each word: the groups of toxic texts it is in, and the numbers of toxic and other texts."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    at, runs = words.windows(WINDOW)
    smallest = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(smallest, words.documents[at], runs)  # near copies mostly share it, and so their group
    group = np.uint64(1) << (smallest % np.uint64(64))
    found = pd.DataFrame({"word": words.hashes.astype(np.int64), "text": words.documents}).drop_duplicates()
    own, bad = found["text"].to_numpy(), toxic[found["text"]]
    return pd.DataFrame({"word": found["word"], "groups": np.where(bad, group[own], np.uint64(0)).astype(np.int64),
                         "toxic": bad.astype(np.int64), "other": (~bad).astype(np.int64)})


def learn_toxic_words(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sorted hashes of words that labelled documents hold almost only if they are toxic.

    Copies of one toxic text don't make its other words toxic: a word must occur in unlike texts.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = min(1.0, WORD_DOCUMENTS / max(1, marks.count())) * 1_000_000
    chosen = marks.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < sampled) & (_part(F.col("doc_id")) < 4))

    def count(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts, toxic = batch.column("text").to_pylist(), batch.column("toxic").to_numpy() == 1
            for part in batches(texts, BATCH_CHARS):
                words = _count_words(texts[part], toxic[part]).sort_values("word", ignore_index=True)
                first = np.flatnonzero(words["word"].diff().ne(0))
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words["word"].to_numpy()[first]), pa.array(np.bitwise_or.reduceat(words["groups"].to_numpy(), first)),
                         *(pa.array(np.add.reduceat(words[c].to_numpy(), first)) for c in ("toxic", "other"))],
                        ["word", "groups", "toxic", "other"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(
        count, "word long, groups long, toxic long, other long")
    found = rows.groupBy("word").agg(F.bit_or("groups").alias("groups"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # The sample bounds the words that come back.
    words = found.where((F.bit_count("groups") >= SPREAD) & (F.col("other") * 20 <= F.col("toxic"))).select("word").toArrow()
    return np.sort(words.column("word").to_numpy().astype(np.uint64))


def count_facts(texts: list[str | None], toxic_words: np.ndarray) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for each text."""
    words = Words(texts)
    n = len(texts)
    data, ends_at = words.data, words.ends_at
    inside = covered(words.starts, words.ends, len(data))
    at, runs = words.windows(WINDOW)
    # A run counts as repeated within its own text only, so the text takes part in its key.
    keys = pd.factorize(runs ^ (words.documents[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]
    again = at[np.bincount(keys)[keys] > 1] if len(at) else at
    repeated = covered(again, again + WINDOW, len(words.starts))

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.append(0, breaks[:-1] + 1)
    filled = np.searchsorted(words.starts, breaks) > np.searchsorted(words.starts, line_starts)
    line_starts, breaks = line_starts[filled], breaks[filled]
    of_text = np.searchsorted(ends_at, line_starts)
    lines = pd.DataFrame({"text": of_text, "line": words.bytes.of(line_starts, breaks)})
    plain = Words(texts, ALPHANUMERIC, lower=True)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), ends_at),
        "n_symbols": _per_text(SYMBOLS[data], ends_at),
        "n_dup_lines": np.bincount(of_text, lines.duplicated(), n),
        "n_repeat_words": np.bincount(words.documents, repeated, n),
        "n_lines": np.bincount(of_text, minlength=n),
        "n_capitals": _per_text((data >= 65) & (data <= 90), ends_at),
        "n_marks": _per_text((data == 0x21) | (data == 0x3F), ends_at),
        "n_toxic_words": np.bincount(plain.documents, np.isin(plain.hashes, toxic_words), n),
    }


def with_facts(docs: DataFrame, toxic_words: np.ndarray | None = None) -> DataFrame:
    """All rows and columns, with the counts of each text in the struct column ``_facts``.

    A column of that name is replaced. Nothing is shuffled, and whole texts are read.
    """
    docs = docs.drop(FACTS)
    listed = np.empty(0, np.uint64) if toxic_words is None else toxic_words
    kind = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"
    schema = docs.withColumn(FACTS, F.lit(None).cast(kind)).schema

    def count(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            for part in batches(texts, BATCH_CHARS):
                facts = count_facts(texts[part], listed)
                column = pa.StructArray.from_arrays([pa.array(facts[c].astype(np.int64)) for c in COUNTS], COUNTS)
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*own.columns, column], [*own.schema.names, FACTS])

    return docs.mapInArrow(count, schema)


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated runs of five."""
    words, repeated = F.col(f"{FACTS}.n_words"), F.col(f"{FACTS}.n_repeat_words")
    return (words < 10) | (100 * repeated > 20 * words)


def _step(rule: str) -> Column:
    """The rule's share of a document in steps of 1 / STEPS, at most STEPS."""
    part, whole = (F.col(f"{FACTS}.{c}") for c in RULES[rule])
    return F.least(F.lit(STEPS), F.ceil(part * STEPS / F.greatest(whole, F.lit(1)))).cast("int")


def binomial_tail(rejected: int, total: int, share: float) -> float:
    """Probability of at most ``rejected`` hits among ``total`` if each hits with probability ``share``."""
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(share) + (total - k) * math.log1p(-share) for k in range(rejected + 1)]
    return min(1.0, math.fsum(math.exp(x) for x in logs))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, share: float, error: float) -> int | None:
    """The score above which documents are rejected, from labelled documents counted by score.

    Cutoffs are tested from the mildest on, and testing stops at the first that isn't proven to
    reject at most ``share`` of good documents; so ``error`` holds for all of them together. Of the
    proven ones it takes the mildest with the best result, a good document weighing as ten bad ones.
    """
    total, best, found = int(good.sum()), 0, None
    for cutoff in range(STEPS - 1, -1, -1):
        rejected, caught = int(good[cutoff + 1:].sum()), int(bad[cutoff + 1:].sum())
        if rejected > share * total or binomial_tail(rejected, total, share) > error:
            break
        if caught - 10 * rejected > best:
            best, found = caught - 10 * rejected, cutoff
    return found


def count_tests(totals: list[int], share: float, error: float) -> int:
    """How many tests share the allowed error, given the good documents that each has.

    A test with so few documents that even no rejection at all proves nothing can't err, so it takes no
    part of the error (Tarone, "A modified Bonferroni method for discrete data", 1990).
    """
    least = [(1 - share) ** total for total in totals]
    tests = 1
    while sum(p <= error / tests for p in least) > tests:
        tests += 1
    return tests


def score_steps(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """How telling each step of a rule's share is, from labelled documents counted by step.

    The score is the logarithm of the odds that bad documents rather than good ones reach the step,
    against the odds of all labelled documents. It never falls as the share rises.
    """
    usual = (bad.sum() + 1) / (good.sum() + bad.sum() + 2)
    reach_good, reach_bad = (np.cumsum(x[::-1])[::-1] for x in (good, bad))
    odds = (reach_bad + PRIOR * usual) / (reach_good + PRIOR * (1 - usual)) * (1 - usual) / usual
    return np.maximum.accumulate(np.clip(np.floor(STEPS_A_DOUBLING * np.log2(odds)), 0, STEPS).astype(int))


def _by_step(counted: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of good and of bad documents for each value of a column of steps."""
    return tuple(np.bincount(x[column].astype(int), x["count"], STEPS + 1) for x in (
        counted[counted["quality"] == 1], counted[counted["quality"] == 0]))


def learn_cutoffs(facts: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                  error: float = ERROR) -> dict[tuple[str, str | None], int]:
    """Cutoffs by (rule, language), from all labelled documents.

    With probability 1 - ``error``, the rules together reject at most ``false_rejections`` of the good
    documents of every language; good ones are neither of low quality nor toxic. Documents that the base
    rule rejects don't take part. Several labels of one document count as the worst of them; NULL ids and
    labels are left out.
    """
    folder = session.new_run_dir(facts.sparkSession, "quality-cutoffs")
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.when(F.coalesce(F.max("toxic"), F.lit(0)) == 0, F.min("quality")).otherwise(0).alias("quality"))
    rows = facts.where(~base_failed()).select("doc_id", "lang", F.array(*map(_step, RULES)).alias("steps")).join(
        marks, "doc_id").select(_part(F.col("doc_id")).alias("part"), "lang", "quality", "steps")
    rows.write.parquet(folder)
    rows = facts.sparkSession.read.schema(rows.schema).parquet(folder)

    # At most rules x steps x 2 rows come back, and then languages x steps x 2.
    words = list(RULES).index("toxic words")  # those who taught the words can't tell how innocent they may be
    taught = rows.where("part <= 4").select("part", "quality", F.posexplode("steps").alias("rule", "step")).where(
        (F.col("part") == 4) | (F.col("rule") != words)).groupBy("quality", "rule", "step").count().toPandas()
    scores = [score_steps(*_by_step(taught[taught["rule"] == i], "step")) for i in range(len(RULES))]
    score = F.greatest(*(F.get(F.lit(own.tolist()), F.col("steps")[i]) for i, own in enumerate(scores)))
    tested = rows.where("part > 4").groupBy("lang", "quality", score.alias("score")).count().toPandas()
    counts = {None if pd.isna(language) else language: _by_step(own, "score")
              for language, own in tested.groupby("lang", dropna=False)}
    tests = count_tests([int(good.sum()) for good, _ in counts.values()], false_rejections, error)
    cutoffs = {}
    for language, (good, bad) in counts.items():
        cutoff = choose_cutoff(good, bad, false_rejections, error / tests)
        if cutoff is not None:
            # Scores rise with the share, so one on the score is one on each rule's share.
            highest = {rule: int(np.searchsorted(s, cutoff, "right")) - 1 for rule, s in zip(RULES, scores, strict=True)}
            cutoffs |= {(rule, language): step for rule, step in highest.items() if step < STEPS}
    return cutoffs


def passes(cutoffs: dict[tuple[str, str | None], int]) -> Column:
    """Neither the base rule nor a proven cutoff rejects the document."""
    rejected = base_failed()
    for (rule, language), cutoff in sorted(cutoffs.items(), key=str):
        rejected = rejected | (F.col("lang").eqNullSafe(F.lit(language)) & (_step(rule) > cutoff))
    return ~rejected


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    NULL and empty texts have no words and go. Repeated rows are judged alike.
    """
    toxic_words = learn_toxic_words(docs, labels)
    cutoffs = learn_cutoffs(with_facts(docs.select("doc_id", "lang", "text"), toxic_words).drop("text"), labels)
    return with_names_free(docs, [FACTS], lambda own: with_facts(own, toxic_words).where(passes(cutoffs)).drop(FACTS))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The facts and the verdict for every document."""
    folder = session.new_run_dir(spark, "quality-rules")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    with_facts(docs, learn_toxic_words(docs, labels)).drop("text").write.parquet(folder)
    facts = spark.read.parquet(folder)
    cutoffs = learn_cutoffs(facts, labels)
    return facts.select("doc_id", *(f"{FACTS}.{c}" for c in COUNTS[:5]), base_failed().alias("base_failed"),
                        passes(cutoffs).alias("kept"), "lang")
