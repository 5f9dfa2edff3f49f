"""Helpers shared by the training-data operators: table access, folds, global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, as stored."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from the key's text; rows without a key fall in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def draw(*key: str) -> Column:
    """A repeatable number from 0 up to 1 for each key, to choose samples of an expected size."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 20)) / (1 << 20)


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def free_name(rows: DataFrame, wish: str) -> str:
    """A name for a helper column: ``wish``, made longer while a column of ``rows`` has it."""
    taken = {name.lower() for name in rows.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column],
                   with_peers: bool) -> DataFrame:
    """Add running totals over all rows of a table in one global order.

    Rows are range-partitioned by ``order`` and each partition is summed; a running
    total is then the sum of the partitions before plus a window inside the partition,
    so no task ever holds more than its range.  ``totals`` maps each new column to the
    summed expression.  With ``with_peers`` a total includes the row and all rows that
    tie with it; without, it covers the rows strictly before (ties in any fixed order).

    The partitioned rows are checkpointed: partition numbers must not change between
    the two passes, also not when an executor is lost.  Pass narrow rows.
    """
    dealt = (rows.repartitionByRange(*order)
             .withColumn("_range", F.spark_partition_id())
             .checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_range")
               .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
               .select("_range", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}")
                                   for name in totals)))
    inside = Window.partitionBy("_range").orderBy(*order)
    if not with_peers:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: the broadcast side is bounded by the partition count.
    return (dealt.join(F.broadcast(offsets), "_range")
            .withColumns({name: F.col(f"_{name}") + F.coalesce(F.sum(value).over(inside), F.lit(0))
                          for name, value in totals.items()})
            .drop("_range", *(f"_{name}" for name in totals)))
