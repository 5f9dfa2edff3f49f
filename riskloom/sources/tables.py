"""Readers of the landed input tables.

Every input is a Parquet dataset ``<data_dir>/<name>.parquet``.  Reads are lazy,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.keyed_table import table_exists

QUOTES = "quote_landing"
PRICE_HISTORY = "price_history"
TOPIC_MESSAGES = "topic_messages"
NEWS_RESPONSES = "news_responses"
ARTICLE_LOGITS = "article_logits"
OPTION_CONTRACTS = "option_contracts"
YIELD_OBSERVATIONS = "yield_observations"
MACRO_HISTORY = "macro_history"
MODEL_RUNS = "model_runs"
MODEL_SPLITS = "model_splits"

# The history exports are optional; one that is absent reads as an empty table of this schema.
HISTORY_SCHEMAS = {
    PRICE_HISTORY: "ticker string, date date, close double, high double, low double, volume bigint, open double",
    MACRO_HISTORY: "date date, vix double, treasury_2y double, treasury_10y double, dollar_index double, "
                   "put_call_ratio double, market_regime string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table.  Jobs read timestamps as UTC, so the session zone is pinned."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a history export, or an empty table if it was never made."""
    if table_exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], HISTORY_SCHEMAS[name])


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before CPU-heavy parsing, over ``spark.sql.shuffle.partitions`` tasks.

    Parsing costs far more than moving the text, and landed files differ in size; one that
    cannot be split (a single row group) would otherwise parse in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
