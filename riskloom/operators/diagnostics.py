"""Data-quality profiles of the training set.

Every statistic of every feature comes from one aggregate pass over the rows
(partial aggregation, one tiny result row), which is then turned into one row
per feature.  Nothing is exploded per cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType

from riskloom.functions.columns import is_finite, is_infinite, is_missing

# A feature whose sample standard deviation exceeds 100 is flagged as suspicious.
SUSPICIOUS_STD = 100.0
TOP_VARIANCE = 10
# Splits whose distributions are compared.
SIDES = ("train", "test")
# Ranges that a column's values are counted in first, and about how many rows their bounds are taken from.
VALUE_RANGES = 2000
BOUND_ROWS = 100_000

_STATS = ("rows", "missing", "infinite", "min_value", "max_value", "variance", "std")


def _column_stats(c: str):
    finite = F.when(is_finite(c), F.col(c))
    return [F.count(F.lit(1)).alias(f"{c}__rows"),
            F.count_if(is_missing(c)).alias(f"{c}__missing"),
            F.count_if(F.coalesce(is_infinite(c), F.lit(False))).alias(f"{c}__infinite"),
            F.min(finite).cast("double").alias(f"{c}__min_value"),
            F.max(finite).cast("double").alias(f"{c}__max_value"),
            F.var_samp(finite).cast("double").alias(f"{c}__variance"),
            F.stddev_samp(finite).cast("double").alias(f"{c}__std")]


def column_profile(df: DataFrame, cols) -> DataFrame:
    """One row per column: rows, missing (NULL/NaN), infinite, finite min/max, variance, std."""
    aggs = [a for c in cols for a in _column_stats(c)]
    wide = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("feature"),
                                 *[F.col(f"{c}__{s}").alias(s) for s in _STATS]) for c in cols])
    return wide.select(F.inline(per_col))


def feature_profile_rows(df: DataFrame, cols) -> DataFrame:
    """Per feature profile with the suspicious-spread flag (false with no finite value)."""
    prof = column_profile(df, cols)
    return prof.select("feature", "rows", "missing", "infinite", "min_value", "max_value",
                       "variance",
                       F.coalesce(F.col("std") > SUSPICIOUS_STD, F.lit(False)).alias("suspicious"))


def matrix_profile(df: DataFrame, cols) -> DataFrame:
    """One row: shape, NaN and infinity cell counts, overall finite range, columns per type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    doubles = sum(isinstance(types[c], (DoubleType, FloatType)) for c in cols)
    integers = sum(isinstance(types[c], (IntegerType, LongType, ShortType, ByteType)) for c in cols)
    prof = column_profile(df, cols)
    return prof.agg(
        F.max("rows").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_features"),
        F.sum("missing").cast("bigint").alias("nan_count"),
        F.sum("infinite").cast("bigint").alias("inf_count"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.lit(doubles).cast("int").alias("double_columns"),
        F.lit(integers).cast("int").alias("integer_columns"))


def target_profile_row(df: DataFrame, label: str = "var_95") -> DataFrame:
    """One row for the label: n, NaN and infinity counts, finite min/max/mean/sample std."""
    finite = F.when(is_finite(label), F.col(label))
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_missing(label)).alias("nan_count"),
        F.count_if(F.coalesce(is_infinite(label), F.lit(False))).alias("inf_count"),
        F.min(finite).alias("min_value"), F.max(finite).alias("max_value"),
        F.avg(finite).alias("mean"), F.stddev_samp(finite).alias("std"))


def top_variance(profile: DataFrame, k: int = TOP_VARIANCE) -> DataFrame:
    """The k features with the largest variance (ties by name, NULL variance last).

    ``profile`` has one row per feature, so its ordering window is bounded by
    the feature count.
    """
    rank = F.row_number().over(Window.orderBy(F.col("variance").desc_nulls_last(),
                                              F.col("feature").asc()))
    return (profile.select("feature", "variance").withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= k))


def high_spread(profile: DataFrame) -> DataFrame:
    """Features whose sample standard deviation exceeds 100."""
    return profile.where(F.col("std") > SUSPICIOUS_STD).select("feature", "std")


def _places(column: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """The range of each value: 0 for NULL, then by ascending upper bound; NaN counts as the largest number."""
    places = np.searchsorted(bounds, column.to_numpy(zero_copy_only=False)) + 1
    return np.where(column.is_null().to_numpy(zero_copy_only=False), 0, places) if column.null_count else places


def _range_counts(sided: DataFrame, bounds: list[np.ndarray]) -> np.ndarray:
    """Rows by side, column and range, counted in one pass: an array (2, columns, ranges)."""
    size = max(map(len, bounds)) + 2

    def count(batches):
        total = np.zeros((len(bounds), 2 * size), "int64")
        for batch in batches:
            side, *columns = batch.columns
            first = side.to_numpy(zero_copy_only=False) * size
            for i, column in enumerate(columns):
                total[i] += np.bincount(first + _places(column, bounds[i]), minlength=2 * size)
        column, cell = total.nonzero()
        yield pa.RecordBatch.from_pydict({"column": column, "cell": cell, "rows": total[column, cell]})

    out = np.zeros((len(bounds), 2 * size), "int64")
    found = sided.mapInArrow(count, "column bigint, cell bigint, rows bigint").groupBy("column", "cell").agg(F.sum("rows"))
    for column, cell, rows in found.collect():
        out[column, cell] = rows
    return out.reshape(len(bounds), 2, size).swapaxes(0, 1)


def _values_within(sided: DataFrame, bounds: list[np.ndarray], wanted: np.ndarray) -> DataFrame:
    """Rows per side of each distinct value in the wanted ranges, an array (columns, ranges) of booleans."""
    def pick(batches):
        for batch in batches:
            side, *columns = batch.columns
            side = side.to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(wanted.any(axis=1)):
                places = _places(columns[i], bounds[i])
                inside = wanted[i, places]
                yield pa.RecordBatch.from_pydict({
                    "column": np.full(inside.sum(), i), "place": places[inside],
                    "value": columns[i].filter(pa.array(inside)), "side": side[inside]})

    picked = sided.mapInArrow(pick, "column bigint, place bigint, value double, side bigint")
    return picked.groupBy("column", "place", "value").agg(*(F.count_if(F.col("side") == i).alias(s)
                                                            for i, s in enumerate(SIDES)))


def distribution_shift(rows: DataFrame, cols) -> DataFrame:
    """Per column: rows and mean of the 'train' and 'test' split, and their Kolmogorov-Smirnov distance.

    The distance is the greatest difference between the shares of both splits at or below
    any value, computed exactly.  Rows are first counted in ranges of values, which gives the
    difference at every range's end and a limit for it inside.  Only the ranges whose limit is
    above the greatest difference so far are then looked at value by value.  The ranges' bounds
    come from some of the rows, which affects the work but not the result.  What needs an empty
    split is NULL.  ``rows`` is read several times, so it should be stored.
    """
    spark, cols = rows.sparkSession, list(cols)
    side = F.when(F.col("split") == SIDES[0], 0).when(F.col("split") == SIDES[1], 1).cast("bigint")
    sided = rows.select(side.alias("_side"), *(F.col(c).cast("double").alias(c) for c in cols)).where("_side is not null")
    totals = sided.agg(*(F.count_if(F.col("_side") == i) for i in (0, 1)),
                       *(F.sum(F.when(F.col("_side") == i, F.col(c))) for c in cols for i in (0, 1))).first()
    n, sums = totals[:2], totals[2:]
    means = [[total / count if count and total is not None else None for total, count in zip(sums[2 * i:2 * i + 2], n)]
             for i in range(len(cols))]
    schema = "feature string, train_rows bigint, test_rows bigint, train_mean double, test_mean double, ks double"
    if not all(n):
        return spark.createDataFrame([(c, *n, *mean, None) for c, mean in zip(cols, means)], schema)
    steps = [(i + 0.5) / VALUE_RANGES for i in range(VALUE_RANGES)]
    some = sided.sample(min(1.0, BOUND_ROWS / sum(n)), seed=0)
    bounds = [np.unique(np.array(q, "float64")) for q in some.approxQuantile(cols, steps, 0.5 / VALUE_RANGES)]
    counts = _range_counts(sided, bounds)
    after = counts.cumsum(axis=2)
    shares = after / np.reshape(n, (2, 1, 1))
    known = np.abs(shares[0] - shares[1]).max(axis=1)
    before = after - counts
    start = before / np.reshape(n, (2, 1, 1))
    limit = np.maximum(shares[0] - start[1], shares[1] - start[0])
    wanted = (limit > known[:, None]) & (counts.sum(axis=0) > 1)
    wanted[:, 0] = False  # NULL is one value
    column, place = wanted.nonzero()
    so_far = spark.createDataFrame(
        [tuple(map(int, row)) for row in zip(column, place, *before[:, column, place])],
        "column bigint, place bigint, train_before bigint, test_before bigint")
    running = Window.partitionBy("column", "place").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = [(F.col(f"{s}_before") + F.col(f"{s}_here")) / F.lit(count) for s, count in zip(SIDES, n)]
    inside = (_values_within(sided, bounds, wanted).withColumns({f"{s}_here": F.sum(s).over(running) for s in SIDES})
              .join(F.broadcast(so_far), ["column", "place"])
              .groupBy("column").agg(F.max(F.abs(share[0] - share[1]))))
    found = dict(map(tuple, inside.collect()))
    return spark.createDataFrame([(c, *n, *mean, max(float(known[i]), found.get(i, 0.0)))
                                  for i, (c, mean) in enumerate(zip(cols, means))], schema)
