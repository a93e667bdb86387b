"""Monthly exports as versions: corrections leave nothing stale, a purge changes nothing visible."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dexlens.plans import exports, refresh
from tests.conftest import sf_dir
from tests.helpers import duck, rows_key

MARCH = exports.Export(2025, 3)
AT = "2025-04-05 00:00:00"


def stored(spark, out, at=None):
    ttl = refresh.RETENTION_SECONDS if at else None
    return {s.name: rows_key(s.table(out).current(spark, at=at, ttl_seconds=ttl).drop("_written_at").collect())
            for s in refresh.RESULTS}


def store_all(spark, raw, out, until=None):
    for export in exports.land(raw, out):
        if until is None or export.written_at <= until:
            exports.store(spark, export, out)


def test_exports_are_written_on_the_first_of_the_next_month():
    assert exports.Export(2024, 12).written_at == dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)
    assert exports.Export(2024, 2).written_at == dt.datetime(2024, 3, 1, 2, tzinfo=dt.timezone.utc)


def test_correction_equals_a_first_delivery(spark, tmp_path):
    raw = exports.raw_exports(spark, sf_dir("sf0.001"))
    in_march = "trim(year) = '2025' and trim(month) = '3'"
    corrected = raw | {
        "devices": raw["devices"].where(~(F.expr(in_march) & F.col("device_id").rlike("[02468]$"))),
        "users": raw["users"].where(~(F.expr(in_march) & F.col("record_date").startswith("2025-03-1"))),
        "sentiments": raw["sentiments"].where(~F.expr(in_march))}
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    store_all(spark, raw, one)
    before = stored(spark, one)
    exports.correct(corrected, MARCH, one)
    after = stored(spark, one)
    store_all(spark, corrected, two)
    assert after == stored(spark, two)
    assert all(before[name] != after[name] for name in ("device_load_by_model", "os_share_by_day", "satisfaction_by_day"))
    exports.correct(corrected, MARCH, one)
    assert stored(spark, one) == after


@pytest.mark.parametrize("folder", ["odd"])
def test_purge_keeps_what_readers_see(spark, tmp_path, folder):
    base, out = sf_dir(folder), str(tmp_path)
    store_all(spark, exports.raw_exports(spark, base), out, dt.datetime(2025, 4, 5, tzinfo=dt.timezone.utc))
    visible = stored(spark, out, AT)
    aside = {s.name: s.table(out).set_aside(spark).count() for s in refresh.RESULTS}
    counts = {r[0]: r[1:] for r in exports.purge(spark, out, AT).collect()}
    assert stored(spark, out, AT) == stored(spark, out) == visible
    assert {s.name: s.table(out).set_aside(spark).count() for s in refresh.RESULTS} == aside
    for name, (versions, replaced, expired, kept) in counts.items():
        assert versions == replaced + expired + kept and kept == len(visible[name])
    again = {r[0]: r[1:] for r in exports.purge(spark, out, AT).collect()}
    assert again == {name: (kept, 0, 0, kept) for name, (*_, kept) in counts.items()}
    assert stored(spark, out) == visible

    written = refresh._BATCH_LOADS_SQL + f"""
        SELECT count(*), count(DISTINCT (model, date)) FROM loads
        WHERE model IS NOT NULL AND date IS NOT NULL AND written_at <= '{AT}'"""
    versions, keys = duck(base).execute(written).fetchone()
    assert counts["device_load_by_model"][:2] == (versions, versions - keys)
    # Removed versions are gone from the files, too.
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{out}/results/device_load_by_model")
             for f in names if f.endswith(".parquet")]
    assert spark.read.parquet(*files).count() == counts["device_load_by_model"][3] + aside["device_load_by_model"]
