"""Comparison helpers shared by the tests."""

import datetime as dt
import math

import duckdb

FEED_TABLES = ("user_snapshots", "device_snapshots", "app_snapshots", "survey_answers", "feed_messages")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    return v


def rows_key(rows) -> list:
    """Rows as sorted, normalised reprs: NaN equal to NaN, dates comparable to midnights."""
    return sorted(repr(tuple(_norm(v) for v in r)) for r in rows)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def assert_same(df, con, sql):
    got = rows_key(df.collect())
    want = rows_key(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
