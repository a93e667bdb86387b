"""Brings the dates and times of the raw exports into one format, so that the cleaners keep them.

Exports write days as 2025-03-01, 2025/03/01 or 01/03/2025, some with a time. The repaired exports have
``yyyy-MM-dd HH:mm:ss`` throughout, and ``yyyy-MM-dd`` for reporting days. What can't be read stays as it is.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, Feed
from dexlens.session import new_run_dir
from dexlens.sources.tables import read_table

DAY = "record_date"
#: Columns that hold a day or a time, by feed.
DATED = {"users": ("first_seen", "last_seen", DAY), "devices": ("last_boot", DAY),
         "applications": ("first_seen", "last_seen", DAY), "sentiments": ("date_response", DAY)}
_TIME = r"(?:[ T]((?:[01][0-9]|2[0-3]):[0-5][0-9])(?:(:[0-5][0-9])(?:\.[0-9]+)?)?)?"
READABLE = rf"^(?:([0-9]{{4}})([-/])([0-9]{{2}})\2([0-9]{{2}})|([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})){_TIME}$"
#: The same as two patterns without a back reference, for engines that have none.
_YEAR_FIRST = rf"^([0-9]{{4}})(?:-([0-9]{{2}})-|/([0-9]{{2}})/)([0-9]{{2}}){_TIME}$"
_DAY_FIRST = rf"^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}){_TIME}$"


def uniform_time(column: str, with_time: bool = True) -> Column:
    """The value in the uniform format, NULL if it isn't a real day in one of the known formats."""
    text = F.trim(F.col(column))

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    # One pattern proves the format; from then on each part has its fixed place.
    year_first = part(5, 1).isin("-", "/")
    day = F.when(year_first, F.concat_ws("-", part(1, 4), part(6, 2), part(9, 2))).otherwise(
        F.concat_ws("-", part(7, 4), part(4, 2), part(1, 2)))
    readable = text.rlike(READABLE) & ~text.contains("\n") & day.try_cast("date").isNotNull()
    if not with_time:
        return F.when(readable, day)
    return F.when(readable, F.concat(day, F.lit(" "), F.rpad(part(12, 5), 5, "00:00"), F.rpad(part(17, 3), 3, ":00")))


def with_uniform_dates(export: DataFrame, feed: Feed) -> DataFrame:
    """An export with its readable dates rewritten; all rows and other columns as they are."""
    return export.withColumns({c: F.coalesce(uniform_time(c, c != DAY), F.col(c)) for c in DATED[feed.name]})


def date_changes(export: DataFrame, feed: Feed) -> DataFrame:
    """Each value that is rewritten or can't be read, with its new text (NULL: unreadable) and its rows."""
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), uniform_time(c, c != DAY).alias("uniform_value"))
        for c in DATED[feed.name]]))
    return (export.select(values.alias("v")).select("v.*")
            .where("raw_value is not null and not raw_value <=> uniform_value")
            .groupBy(F.lit(feed.name).alias("feed"), "column_name", "raw_value", "uniform_value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def repair_feed_dates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four exports with uniform dates below ``out_dir``, and list every change."""
    out = out_dir or new_run_dir(spark, "repaired_exports")
    exports = [read_table(spark, base_dir, feed.table) for feed in ALL_FEEDS]

    def write(feed: Feed, export: DataFrame) -> None:
        with_uniform_dates(export, feed).write.mode("overwrite").parquet(f"{out}/{feed.table}.parquet")

    with ThreadPoolExecutor(max_workers=len(ALL_FEEDS)) as pool:
        list(pool.map(write, ALL_FEEDS, exports))
    changes = None
    for feed, export in zip(ALL_FEEDS, exports):
        own = date_changes(export, feed)
        changes = own if changes is None else changes.unionByName(own)
    return changes


def _changes_sql(feed: Feed, column: str) -> str:
    day = f"""regexp_extract(v, '{_YEAR_FIRST}', 1) || '-' || regexp_extract(v, '{_YEAR_FIRST}', 2)
             || regexp_extract(v, '{_YEAR_FIRST}', 3) || '-' || regexp_extract(v, '{_YEAR_FIRST}', 4)"""
    other = f"""regexp_extract(v, '{_DAY_FIRST}', 3) || '-' || regexp_extract(v, '{_DAY_FIRST}', 2) || '-'
             || regexp_extract(v, '{_DAY_FIRST}', 1)"""
    hour = f"regexp_extract(v, '{_YEAR_FIRST}', 5) || regexp_extract(v, '{_DAY_FIRST}', 4)"
    second = f"regexp_extract(v, '{_YEAR_FIRST}', 6) || regexp_extract(v, '{_DAY_FIRST}', 5)"
    clock = "" if column == DAY else (f" || ' ' || CASE WHEN {hour} = '' THEN '00:00' ELSE {hour} END"
                                      f" || CASE WHEN {second} = '' THEN ':00' ELSE {second} END")
    return f"""
SELECT '{feed.name}' AS feed, '{column}' AS column_name, raw_value,
       CASE WHEN TRY_CAST(d AS DATE) IS NOT NULL THEN d{clock} END AS uniform_value, count(*) AS row_count
FROM (SELECT raw_value, v, CASE WHEN regexp_matches(v, '{_YEAR_FIRST}') THEN {day}
                                WHEN regexp_matches(v, '{_DAY_FIRST}') THEN {other} END AS d
      FROM (SELECT {column} AS raw_value, trim({column}, ' ') AS v FROM {feed.table}))
WHERE raw_value IS NOT NULL GROUP BY ALL HAVING uniform_value IS DISTINCT FROM raw_value"""


REPAIR_FEED_DATES_SQL = "\nUNION ALL".join(_changes_sql(feed, c) for feed in ALL_FEEDS for c in DATED[feed.name])
