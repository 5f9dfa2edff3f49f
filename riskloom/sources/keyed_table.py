"""Keyed writes to Parquet tables: insert-if-absent and upsert.

Plain Parquet has no ``MERGE``, so both writes are expressed as joins:

* insert-if-absent: the new rows anti-joined against the stored keys, appended.
  Writing the same rows again appends nothing.
* upsert: within the partitions the new rows touch, stored rows anti-joined
  against the new keys, unioned with the new rows, staged to a side folder and
  then swapped in with dynamic partition overwrite.  The target is never read
  while it is being written, untouched partitions are never rewritten, and a
  failed run before the swap leaves the table as it was; after a failed swap the
  staged partitions are kept.  Repeating an upsert gives the same table.

Tables are partitioned by a coarse time bucket (``month_key`` = yyyymm or a
year), so the key join prunes to the partitions a batch touches.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# An insert of more rows than this first looks for the keys that are absent, and sends up to so many to all tasks.
MANY_ROWS = 500_000
SENT_KEYS = 2_000_000


def month_key(date_col: str = "date"):
    """yyyymm as an int: the partition bucket of daily tables."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored table, or None when it has no folder (or, without ``schema``, no data yet).

    With the table's declared ``schema`` an empty declared table reads as empty.
    """
    if not table_exists(spark, path):
        return None
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    if not _has_data_file(spark, path):
        return None
    return spark.read.parquet(path)


def _has_data_file(spark: SparkSession, path: str) -> bool:
    """Whether the table holds a visible data file; the listing stops at the first one."""
    fs, jpath = filesystem(spark, path)
    root = jpath.toUri().getPath().rstrip("/")
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        rel = files.next().getPath().toUri().getPath()[len(root):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def declare(spark: SparkSession, path: str, schema: str, partition_by: str | None = None) -> None:
    """Create the table folder with its schema if it is absent (CREATE TABLE IF NOT EXISTS).

    ``schema`` includes the partition column when ``partition_by`` is given.
    """
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call."""
    fs, jpath = filesystem(spark, path)
    fs.delete(jpath, True)


def write_rows(rows: DataFrame, path: str, mode: str, keys: list[str], partition_by: str | None,
           written: Observation | None = None) -> None:
    """Write rows sorted by key, in few files per table partition.

    Rebalancing brings the rows of a table partition together and splits what is too large
    for one file; otherwise every task would write a small file into every partition.
    ``written`` observes their number as n.
    """
    if partition_by:
        rows = rows.hint("rebalance", F.col(partition_by))
    if written:
        rows = rows.observe(written, F.count(F.lit(1)).alias("n"))
    writer = rows.sortWithinPartitions(*keys).write.mode(mode)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def insert_if_absent(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                     partition_by: str | None = None, arrival: str | None = None) -> dict[str, int]:
    """Append the rows whose key is not stored yet; return offered / inserted counts.

    ``rows`` must already hold one row per key.  When ``partition_by`` is given it
    must be a column of ``rows``; only the partitions that ``rows`` touch are scanned.
    Each written file is sorted by the keys, so Parquet row-group statistics let key
    filters skip data.  With ``arrival`` a row is also appended when the stored ones of
    its key all arrived later; readers then take the earliest of a key.
    """
    rows, inserted, absent = rows.persist(), Observation("inserted"), None
    try:
        offered, stored, new = rows.count(), read_if_exists(spark, path), rows
        if stored is not None:
            if partition_by:
                # Few values (one per month or year) that prune the scan of the table.
                touched = [row[0] for row in rows.select(partition_by).distinct().collect()]
                stored = stored.where(F.col(partition_by).isin(touched))
            old = stored.select(*(F.col(c).alias(f"_old_{c}") for c in [*keys, *([arrival] if arrival else [])]))
            known = reduce(Column.__and__, (F.col(c) == F.col(f"_old_{c}") for c in keys))
            if arrival:
                known &= F.col(f"_old_{arrival}") <= F.col(arrival)
            new = rows.join(old, known, "left_anti")
            if offered > MANY_ROWS and not arrival:
                # A large run mostly offers stored rows again: only its keys are moved to find the few new ones.
                absent = rows.select(*keys).join(old, known, "left_anti").select(
                    *(F.col(c).alias(f"_new_{c}") for c in keys)).persist()
                if absent.count() <= SENT_KEYS:
                    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in keys))
                    new = rows.join(F.broadcast(absent), same, "left_semi")
        write_rows(new, path, "append", keys, partition_by, inserted)
    finally:
        rows.unpersist()
        if absent is not None:
            absent.unpersist()
    return {"offered": offered, "inserted": int(inserted.get["n"])}


def upsert(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
           partition_by: str) -> dict[str, int]:
    """Replace stored rows by key with ``rows`` (whole rows, NULLs included).

    ``rows`` must hold one row per key and the column ``partition_by``.
    """
    stored = read_if_exists(spark, path)
    offered = Observation("offered")
    rows = rows.observe(offered, F.count(F.lit(1)).alias("n"))
    if stored is None:
        write_rows(rows, path, "errorifexists", keys, partition_by)
        return {"offered": int(offered.get["n"])}
    touched = rows.select(partition_by).distinct()
    kept = (stored.join(touched, partition_by, "left_semi")
            .join(rows.select(*keys), keys, "left_anti"))
    merged = kept.unionByName(rows.select(*stored.columns))
    # Underscore folders are invisible to Parquet readers of the table.
    staging = f"{path.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    write_rows(merged, staging, "errorifexists", keys, partition_by)
    # If the swap fails part-way, the staged partitions stay: they hold all rows of the touched ones.
    (spark.read.parquet(staging).select(*stored.columns).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    remove_own_folder(spark, staging)
    return {"offered": int(offered.get["n"])}
