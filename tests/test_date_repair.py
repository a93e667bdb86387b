"""Dates in one format: every readable one is rewritten, nothing else changes."""

import pytest
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, DEVICES
from dexlens.operators import cleaning
from dexlens.plans import date_repair
from dexlens.sources.tables import read_table
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck, rows_key

CASES = {
    "2025-03-01": "2025-03-01 00:00:00", " 2025/03/01 7": None, "2025/03/01 07:05": "2025-03-01 07:05:00",
    "  31/12/2024T23:59:58.123456789 ": "2024-12-31 23:59:58", "2025-02-30": None, "30/02/2025": None,
    "2025-03/01": None, "2025-03-01 24:00": None, "2025-03-01  10:00": None, "2025-03-01 10:00:00.": None,
    "2024-02-29T00:00:00": "2024-02-29 00:00:00", "": None, "n/a": None, "\t2025-03-01": None, "2025-03-01\n": None,
    "٢٠٢٥-03-01": None, "2025-3-1": None, "2025-03-01 10:00:60": None,
}


def test_known_formats(spark):
    rows = spark.createDataFrame([(c,) for c in [*CASES, None]], "at string")
    found = dict(rows.select("at", date_repair.uniform_time("at")).collect())
    assert found == CASES | {None: None}
    days = dict(rows.select("at", date_repair.uniform_time("at", with_time=False)).collect())
    assert days == {k: v and v[:10] for k, v in CASES.items()} | {None: None}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_and_repaired_exports(spark, tmp_path, folder):
    base, out = sf_dir(folder), str(tmp_path)
    assert_same(date_repair.repair_feed_dates(spark, base, out), duck(base), date_repair.REPAIR_FEED_DATES_SQL)
    for feed in ALL_FEEDS:
        before, after = read_table(spark, base, feed.table), read_table(spark, out, feed.table)
        assert after.schema == before.schema
        others = [c for c in before.columns if c not in date_repair.DATED[feed.name]]
        assert rows_key(after.select(*others).collect()) == rows_key(before.select(*others).collect())
        assert date_repair.date_changes(after, feed).where("uniform_value is not null").count() == 0
    boots = [cleaning.clean(read_table(spark, b, DEVICES.table), DEVICES).agg(F.count("record_date")).first()[0]
             for b in (base, out)]
    assert boots[1] > boots[0]


def test_each_value_is_matched_once(spark):
    """Patterns cost most of the time on large exports, so a value meets one only."""
    plan = spark.range(1).select(date_repair.uniform_time("id").alias("at"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1 and "regexp_extract" not in plan
