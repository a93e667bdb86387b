"""Allows or blocks pages by their URL: by listed rules first, else by rules learned from labels.

Learned rules are combinations of URL tokens that mostly occur in URLs of bad pages. Spark's FP-growth
finds the combinations that enough bad pages share; those that few good pages have are kept. An inverted
index over the rules' rarest tokens finds the rules that fit a URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.functions.repeats import repeated_rows

LISTED = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
MIN_PAGES = 20
MIN_CONFIDENCE = 0.6
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL where none does."""
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for says, text in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, _, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(says))
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The host, its parts and the words of the path, marked by where they stand; plain numbers are left out."""
    parts = F.transform(F.split(host, r"[.-]"), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.translate(path, CAPITALS, SMALL), r"[/._-]"), lambda x: F.concat(F.lit("path:"), x))
    every = F.array_distinct(F.concat(F.array(F.concat(F.lit("site:"), host)), parts, words))
    return F.filter(every, lambda x: ~x.rlike(r"^\w+:[0-9]*$"))


def with_fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls`` with every rule whose tokens it has, as ``rule``; both have ``tokens``."""
    index = rules.withColumnRenamed("tokens", "rule").withColumn("token", F.explode("rule"))
    # A rule is found by its token that the fewest rules use, and then compared as a whole.
    uses = index.groupBy("token").agg(F.count("*").alias("uses"))
    index = index.join(uses, "token").groupBy(*(c for c in index.columns if c != "token")).agg(
        F.min_by("token", F.struct("uses", "token")).alias("token"))
    found = urls.withColumn("token", F.explode("tokens")).join(index, "token").drop("token")
    return found.where(F.size(F.array_except("rule", "tokens")) == 0)


def with_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows with the names that ``aliases`` (token, name) gives their ``tokens``; those without any go."""
    others = [c for c in rows.columns if c != "tokens"]
    named = rows.withColumn("own", F.col("tokens")).withColumn("token", F.explode("tokens")).join(aliases, "token")
    return named.groupBy("own", *others).agg(F.collect_set("name").alias("tokens")).drop("own")


def learn_rules(labelled: DataFrame, min_pages: int = MIN_PAGES,
                min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Token combinations (tokens, confidence) that tell bad URLs, from rows of (tokens, bad), and aliases.

    A combination must occur in ``min_pages`` bad pages, however many pages are labelled. Its confidence
    is the share of bad ones among all labelled pages that have it.

    Tokens that occur in the same labelled pages count as one, under the name that ``aliases`` (token, name)
    gives them. A token that is a rule by itself joins no combination, as that would block no other page.
    """
    spark = labelled.sparkSession
    folder = session.new_run_dir(spark, "url-rules")
    # URLs differ mostly in their numbers, so many pages have the same tokens.
    labelled.where("bad is not null and size(tokens) > 0").groupBy("tokens").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad")).write.parquet(f"{folder}/labelled")
    known = spark.read.schema("tokens array<string>, pages long, bad long").parquet(f"{folder}/labelled")
    same_pages = [F.bit_xor(F.xxhash64("tokens", F.lit(i))).alias(f"pages_{i}") for i in (1, 2)]
    each = known.select("*", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), *same_pages).where(F.col("bad") >= min_pages)
    each.groupBy("pages", "bad", "pages_1", "pages_2").agg(
        F.min("token").alias("name"), F.collect_list("token").alias("tokens")).select(
        F.explode("tokens").alias("token"), "name", (F.col("bad") / F.col("pages")).alias("confidence")).write.parquet(f"{folder}/aliases")
    aliases = spark.read.schema("token string, name string, confidence double").parquet(f"{folder}/aliases")
    alone = aliases.where(F.col("confidence") >= min_confidence).select(F.array("name").alias("tokens"), "confidence").distinct()
    with_names(known, aliases.where(F.col("confidence") < min_confidence).drop("confidence")).write.parquet(f"{folder}/open")
    known = spark.read.schema("pages long, bad long, tokens array<string>").parquet(f"{folder}/open")
    bad = repeated_rows(known, "bad").select("tokens")
    # Half a page less, so that rounding can't ask for one more.
    model = FPGrowth(itemsCol="tokens", minSupport=min(1.0, (min_pages - 0.5) / max(1, bad.count()))).fit(bad)
    model.freqItemsets.where((F.col("freq") >= min_pages) & (F.size("items") > 1)).select(
        F.col("items").alias("tokens")).write.parquet(f"{folder}/frequent")
    frequent = spark.read.schema("tokens array<string>").parquet(f"{folder}/frequent")
    with_fitting(known, frequent).groupBy(F.col("rule").alias("tokens")).agg(
        (F.sum("bad") / F.sum("pages")).alias("confidence")).where(F.col("confidence") >= min_confidence).unionByName(
        alone).write.parquet(f"{folder}/rules")
    return spark.read.schema("tokens array<string>, confidence double").parquet(f"{folder}/rules"), aliases.select("token", "name")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The URLs that a rule fits, each once with the highest confidence; ``urls`` has (url, tokens)."""
    return with_fitting(urls, rules).groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]] = LISTED) -> DataFrame:
    """All pages with host, path, listed rule and verdict.

    ``labelled`` has (url, bad). Pages that no rule fits are allowed, also those with a NULL or odd URL.
    Columns of the result replace those of the same names.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": verdict})
    learned, aliases = learn_rules(labelled.select(url_tokens(*host_and_path(F.col("url"))).alias("tokens"), "bad"))
    open_urls = judged.where("verdict is null and host != ''").select("url", "host", "path").distinct()
    tokens = open_urls.select("url", url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    blocked = fitting_rules(with_names(tokens, aliases), learned)
    return judged.drop("confidence").join(blocked, "url", "left").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow")))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict for every page.

    A page shows a document and names its id as the last number of the path, so the document's labels
    hold for the URL: low quality or toxic is bad.
    """
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    shown = F.regexp_extract(host_and_path(F.col("url"))[1], r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    labelled = pages.select("url", shown.try_cast("long").alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
