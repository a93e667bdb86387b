"""Cleaners and the validation report, driven by the feed specs.

A cleaner keeps every row that carries both keys (empty text passes), casts
the typed columns leniently (a bad value becomes NULL, the row stays), and for
users and applications keeps only rows whose seen interval is valid
(``first_seen < last_seen``, both present).  Repeated rows stay repeated: the
indicators count rows, as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from dexlens.functions.casts import lenient_cast, sql_cast


def has_keys(feed: Feed) -> Column:
    cond = F.lit(True)
    for k in feed.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def typed_columns(feed: Feed) -> list[Column]:
    return [lenient_cast(c, feed.types[c]).alias(c) if c in feed.types else F.col(c)
            for c in feed.columns]


def valid_interval(feed: Feed) -> Column:
    first, last = feed.interval
    return F.coalesce(F.col(first) < F.col(last), F.lit(False))


def clean(raw: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one feed: keys required, lenient casts, valid seen interval.

    ``keep`` names extra columns (such as a batch id) carried through unchanged.
    """
    df = raw.where(has_keys(feed)).select(*typed_columns(feed), *keep)
    if feed.interval:
        df = df.where(valid_interval(feed))
    return df


def clean_users(raw: DataFrame) -> DataFrame:
    return clean(raw, USERS)


def clean_devices(raw: DataFrame) -> DataFrame:
    return clean(raw, DEVICES)


def clean_applications(raw: DataFrame) -> DataFrame:
    return clean(raw, APPLICATIONS)


def clean_sentiments(raw: DataFrame) -> DataFrame:
    return clean(raw, SENTIMENTS)


def validation_checks(feed: Feed) -> list[tuple[str, Column]]:
    """(check name, predicate) for every check of one feed, over ``typed_for_checks`` rows."""
    keyed = F.col("_keyed")
    checks = [("missing_key", ~keyed)]
    if feed.interval:
        first, last = feed.interval
        checks.append(("bad_seen_interval", keyed & ~F.coalesce(F.col(first) < F.col(last), F.lit(False))))
    for c in feed.cast_columns:
        checks.append((f"bad_{c}", keyed & F.col(f"_given_{c}") & F.col(c).isNull()))
    return checks


def typed_for_checks(raw: DataFrame, feed: Feed) -> DataFrame:
    """Each raw row once: whether it has its keys, which cast columns were given, and their casts.

    Casting once in a projection lets every check reuse the cast value.
    """
    return raw.select(has_keys(feed).alias("_keyed"),
                      *[F.col(c).isNotNull().alias(f"_given_{c}") for c in feed.cast_columns],
                      *[lenient_cast(c, feed.types[c]).alias(c) for c in feed.cast_columns])


def validation_report(raw: DataFrame, feed: Feed) -> DataFrame:
    """One row per check of one feed with the rows failing it, in a single scan."""
    checks = validation_checks(feed)
    counts = typed_for_checks(raw, feed).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)])
    entries = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("failed_rows"))
                        for i, (name, _) in enumerate(checks)])
    return (counts.select(F.col("total_rows"), F.inline(entries))
            .select(F.lit(feed.name).alias("feed"), "check", "failed_rows", "total_rows"))


def feed_validation_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Validation reports of all feeds given, keyed by feed name, in one table."""
    out = None
    for feed in ALL_FEEDS:
        if feed.name in raws:
            rep = validation_report(raws[feed.name], feed)
            out = rep if out is None else out.unionByName(rep)
    return out


# ---------------------------------------------------------------------------
# The same cleaning in DuckDB SQL over the export tables, used to check results.

def clean_feed_sql(feed: Feed, source: str | None = None, keep: tuple[str, ...] = ()) -> str:
    cols = ",\n       ".join(
        [f"{sql_cast(c, feed.types[c])} AS {c}" if c in feed.types else c for c in feed.columns] + list(keep))
    keys = " AND ".join(f"{k} IS NOT NULL" for k in feed.keys)
    sql = f"SELECT {cols}\nFROM {source or feed.table}\nWHERE {keys}"
    if feed.interval:
        first, last = feed.interval
        sql = f"SELECT * FROM ({sql}) WHERE {first} IS NOT NULL AND {last} IS NOT NULL AND {first} < {last}"
    return sql


CLEAN_USERS_SQL = clean_feed_sql(USERS)
CLEAN_DEVICES_SQL = clean_feed_sql(DEVICES)
CLEAN_APPLICATIONS_SQL = clean_feed_sql(APPLICATIONS)
CLEAN_SENTIMENTS_SQL = clean_feed_sql(SENTIMENTS)

# Common table expressions naming the four clean feeds, for composed checks.
CLEAN_FEEDS_CTE = (
    f"WITH users AS ({CLEAN_USERS_SQL}),\n"
    f"devices AS ({CLEAN_DEVICES_SQL}),\n"
    f"apps AS ({CLEAN_APPLICATIONS_SQL}),\n"
    f"answers AS ({CLEAN_SENTIMENTS_SQL})\n"
)


def _validation_sql(feed: Feed) -> str:
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in feed.keys)
    parts = [("missing_key", f"NOT ({keyed})")]
    if feed.interval:
        first, last = feed.interval
        a, b = sql_cast(first, "timestamp"), sql_cast(last, "timestamp")
        parts.append(("bad_seen_interval", f"({keyed}) AND NOT coalesce(({a}) < ({b}), FALSE)"))
    for c in feed.cast_columns:
        parts.append((f"bad_{c}", f"({keyed}) AND {c} IS NOT NULL AND ({sql_cast(c, feed.types[c])}) IS NULL"))
    selects = [f"SELECT '{feed.name}' AS feed, '{name}' AS \"check\", "
               f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS failed_rows, "
               f"CAST(count(*) AS BIGINT) AS total_rows FROM {feed.table}" for name, pred in parts]
    return "\nUNION ALL\n".join(selects)


FEED_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(_validation_sql(f) for f in ALL_FEEDS)
