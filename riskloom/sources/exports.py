"""History exports as headed CSV folders, and their readers.

Texts come back as they were written: spaces, quotes, commas and line breaks included, and an
empty text apart from a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.keyed_table import table_exists

PRICE_HISTORY_SCHEMA = ("ticker string, date date, close double, high double, low double, "
                        "volume bigint, open double")
MACRO_HISTORY_SCHEMA = ("date date, vix double, treasury_2y double, treasury_10y double, "
                        "dollar_index double, put_call_ratio double, market_regime string")
# Quotes inside a quoted text are doubled; records may span lines.
_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Spark reads an empty quoted text as missing unless that has a sign of its own.
_EMPTY = "\0"


def _texts(df: DataFrame) -> DataFrame:
    """Put empty texts back in."""
    return df.select(*(F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)).alias(name) if kind == "string"
                       else name for name, kind in df.dtypes))


def write_csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headed CSV folder at ``path``.  Dates are yyyy-MM-dd.

    By default the folder must be new, so that readers of an earlier export are never cut off;
    with ``mode='overwrite'`` the caller has it replaced.
    """
    df.write.mode(mode).options(**_FORMAT).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_csv_history(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV history with a declared schema (no inference)."""
    return _texts(spark.read.schema(schema).options(**_FORMAT).options(multiLine=True, emptyValue=_EMPTY).csv(path))


def check_csv_history(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every record of a CSV history with a declared schema, damaged ones included.

    Adds reject_reason: 'bad_record' for a wrong number of fields, 'bad_value' for a non-empty date
    or number that does not parse (a missing date, too), else NULL.  Rejected records keep their
    texts and dates as read, but no numbers; ``raw`` has their text.  An absent file is empty.
    """
    fields = StructType.fromDDL(schema)
    if not table_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, reject_reason string, raw string")
    texts = ", ".join(f"`{field.name}` string" for field in fields)
    # All fields are read as text, so only a wrong number of them makes a record corrupt.
    rows = _texts(spark.read.schema(f"{texts}, _record string").options(**_FORMAT).options(
        multiLine=True, emptyValue=_EMPTY, columnNameOfCorruptRecord="_record", columnPruning=False).csv(path))
    values = {field.name: F.col(field.name).try_cast(field.dataType) for field in fields}
    bad = F.lit(False)
    for field in fields:
        kind = field.dataType.simpleString()
        if kind != "string":
            bad |= values[field.name].isNull() & (F.lit(kind == "date") | (F.coalesce(field.name, F.lit("")) != ""))
    reason = F.when(F.col("_record").isNotNull(), "bad_record").when(bad, "bad_value")
    kept = [(value if field.dataType.simpleString() in ("string", "date") else F.when(F.col("reject_reason").isNull(), value))
            .alias(field.name) for field, value in zip(fields, values.values())]
    raw = F.when(F.col("reject_reason").isNotNull(),
                 F.coalesce("_record", F.to_csv(F.struct(*fields.names), {"escape": '"'})))
    return rows.withColumn("reject_reason", reason).select(*kept, "reject_reason", raw.alias("raw"))
