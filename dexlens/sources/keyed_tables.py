"""Keyed result tables on plain parquet: upsert by key, replace, append, expiry.

Each write is a batch with an id that orders it.  A batch has a folder of its
own, and writing it again overwrites that folder whole: reruns and replayed
micro-batches change nothing, and rows that a corrected batch no longer gives
are gone.  Reading resolves the table:

* ``upsert``  - per key, the row of the latest batch wins (a later write replaces
  the stored row with the same key);
* ``replace`` - the last write is the table (a top-k list recomputed whole). It goes to a second folder,
  and readers move there once it is complete;
* ``append``  - all batches together (an alert log).

Rows can carry the time they were written; with a time-to-live a stored row
is visible only from its last write until the time-to-live has passed.
Upserted rows are resolved with a grouped ``max`` over a struct, a partial
aggregate, so a key written in every batch costs one row per partition.
``compacted`` copies what is still visible into a new table with few files, ``purge`` removes replaced and
expired rows from the table itself.
"""

from __future__ import annotations

import json
import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "_batch"
WRITTEN_AT = "_written_at"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    hpath, fs = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there."""
    hpath, fs = _hadoop(spark, path)
    fs.mkdirs(hpath)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    hpath, fs = _hadoop(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath, fs = _hadoop(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


PART = "_part"


def utc_timestamp(at) -> Column:
    """A time given as text or ``datetime`` without a zone is UTC, whatever zone the session has."""
    if not isinstance(at, dt.datetime):
        at = dt.datetime.fromisoformat(str(at))
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(round(at.timestamp() * 1_000_000)))


@dataclass
class KeyedTable:
    path: str
    key: list[str]
    mode: str = "upsert"  # "upsert", "replace" or "append"
    prefer: list[str] = field(default_factory=list)  # tie-break within a batch: larger wins
    reject_null_keys: bool = False

    @property
    def _current_path(self) -> str:
        return f"{self.path}/_current"

    def _folder(self, spark: SparkSession) -> str:
        """Name of the folder that readers use; a table that is rewritten whole has two, in turn."""
        return _read_text(spark, self._current_path) if path_exists(spark, self._current_path) else "data"

    def data_path(self, spark: SparkSession) -> str:
        return f"{self.path}/{self._folder(spark)}"

    def _rewrite(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all stored ones, which stay readable until the new ones are complete."""
        spark = rows.sparkSession
        folder = "data_2" if self._folder(spark) == "data" else "data"
        rows.write.mode("overwrite").partitionBy(BATCH, PART).parquet(f"{self.path}/{folder}")
        _write_text(spark, self._current_path, folder)

    @property
    def schema_path(self) -> str:
        return f"{self.path}/_schema.json"

    def _null_key(self) -> Column:
        cond = F.lit(False)
        for k in self.key:
            cond = cond | F.col(k).isNull()
        return cond

    def _prepared(self, df: DataFrame, batch: Column, written_at: Column | None) -> DataFrame:
        out = df.withColumn(BATCH, batch.cast("long"))
        out = out.withColumn(WRITTEN_AT, written_at if written_at is not None else F.current_timestamp())
        part = F.when(self._null_key(), "set_aside").otherwise("rows") if self.reject_null_keys else F.lit("rows")
        out = out.withColumn(PART, part)
        if not path_exists(df.sparkSession, self.schema_path):
            _write_text(df.sparkSession, self.schema_path, out.schema.json())
        return out

    def write(self, df: DataFrame, batch: int, written_at: Column | None = None) -> None:
        """Write one batch, replacing what an earlier write of it left.

        Stored rows and set-aside rows (NULL key columns) land side by side in
        partitions ``_part=rows`` and ``_part=set_aside`` of the batch.
        """
        out = self._prepared(df, F.lit(int(batch)), written_at)
        if self.mode == "replace":
            self._rewrite(out)
        else:
            out.drop(BATCH).write.mode("overwrite").partitionBy(PART).parquet(
                f"{self.data_path(df.sparkSession)}/{BATCH}={int(batch)}")

    def write_all(self, df: DataFrame, batch: Column, written_at: Column | None = None) -> None:
        """Write all batches of the table in one job; ``batch`` gives the batch of each row."""
        out = self._prepared(df, batch, written_at)
        out.write.mode("overwrite").partitionBy(BATCH, PART).parquet(self.data_path(df.sparkSession))

    def _read(self, spark: SparkSession, part: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(_read_text(spark, self.schema_path)))
        if path_exists(spark, path := self.data_path(spark)):
            df = spark.read.schema(schema).parquet(path)
        else:
            df = spark.createDataFrame([], schema)
        return df.where(F.col(PART) == part).drop(PART)

    def batches(self, spark: SparkSession) -> DataFrame:
        """Every stored batch; an empty table if nothing was ever written."""
        return self._read(spark, "rows")

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Rows kept out of the table because a key column was NULL."""
        return self._read(spark, "set_aside")

    def _resolved(self, spark: SparkSession, at, ttl_seconds: int | None) -> DataFrame:
        rows = self.batches(spark)
        if at is not None or ttl_seconds is not None:
            now = utc_timestamp(dt.datetime.now(dt.timezone.utc) if at is None else at)
            rows = rows.where(F.col(WRITTEN_AT) <= now)
        if self.mode == "upsert":
            first = [BATCH, *self.prefer]
            order = first + [c for c in rows.columns if c not in self.key and c not in first]
            best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
            rows = (rows.groupBy(*[F.col(k) for k in self.key]).agg(best)
                    .select(*[F.col(c) if c in self.key else F.col(f"_best.{c}").alias(c) for c in rows.columns]))
        if ttl_seconds is not None:
            rows = rows.where(now < F.col(WRITTEN_AT) + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
        return rows

    def current(self, spark: SparkSession, at=None, ttl_seconds: int | None = None) -> DataFrame:
        """The table as seen at time ``at``.

        Without ``at`` it holds everything written; with a time-to-live, ``at`` is now by default.
        """
        return self._resolved(spark, at, ttl_seconds).drop(BATCH)

    def compacted(self, spark: SparkSession, path: str, at=None, ttl_seconds: int | None = None) -> KeyedTable:
        """A copy in the new folder ``path`` without replaced and expired rows, to be used from then on.

        The newest batch keeps a folder of its own, because a restarted stream may write it once more;
        all earlier ones share one.  Set-aside rows come along.  Nothing may write meanwhile, and the old
        folder stays until its owner deletes it.
        """
        table = KeyedTable(path, self.key, self.mode, self.prefer, self.reject_null_keys)
        newest = self.batches(spark).agg(F.max(BATCH)).first()[0] or 0
        kept = self._resolved(spark, at, ttl_seconds).withColumn(PART, F.lit("rows")).unionByName(
            self.set_aside(spark).withColumn(PART, F.lit("set_aside")))
        _write_text(spark, table.schema_path, _read_text(spark, self.schema_path))
        merged = F.when(F.col(BATCH) < newest, F.lit(newest - 1)).otherwise(F.col(BATCH))
        kept.withColumn(BATCH, merged).repartition(BATCH, PART, F.pmod(F.hash(*self.key, WRITTEN_AT), F.lit(16))).write.partitionBy(
            BATCH, PART).parquet(table.data_path(spark))
        return table

    def version_counts(self, spark: SparkSession, at, ttl_seconds: int) -> DataFrame:
        """One row: versions written until ``at``, those a later batch replaced, those expired, those visible.

        A version is a key in a batch.
        """
        at = utc_timestamp(at)
        written = self.batches(spark).where(F.col(WRITTEN_AT) <= at).groupBy(*self.key, BATCH).agg(
            F.max(WRITTEN_AT).alias(WRITTEN_AT))
        last = written.groupBy(*self.key).agg(F.count(F.lit(1)).alias("n"), F.max_by(WRITTEN_AT, BATCH).alias("last"))
        visible = at < F.col("last") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
        return last.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("versions"),
                        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("replaced"),
                        F.count_if(~visible).alias("expired"), F.count_if(visible).alias("kept"))

    def purge(self, spark: SparkSession, at=None, ttl_seconds: int | None = None) -> None:
        """Remove replaced and expired rows from storage; readers see the same rows before and after.

        Batches keep their numbers, and set-aside rows and those written after ``at`` stay. Nothing may
        write meanwhile. A run that fails leaves the table as it was.
        """
        at = dt.datetime.now(dt.timezone.utc) if at is None else at
        old = self.data_path(spark)
        kept = self._resolved(spark, at, ttl_seconds).unionByName(
            self.batches(spark).where(F.col(WRITTEN_AT) > utc_timestamp(at))).withColumn(PART, F.lit("rows"))
        self._rewrite(kept.unionByName(self.set_aside(spark).withColumn(PART, F.lit("set_aside"))))
        self.batches(spark).limit(0).write.mode("overwrite").parquet(old)
