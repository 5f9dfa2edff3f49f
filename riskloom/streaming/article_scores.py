"""Scores of news articles from two streams: arriving articles and arriving model outputs.

Both meet in one state per url, kept in Spark's state store.  An article whose outputs were all
failures simply waits there: the first usable output scores it, however late, and no stored table
is read to find out what is still open.  Every batch appends the articles whose state it touched;
readers take the latest row of an article.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import rules
from riskloom.operators import sentiment, topics
from riskloom.sources import keyed_table
from riskloom.streaming.topic_ingest import keep_state_on_disk, run_to_end

OUTPUT_SCHEMA = "url string, scored_at timestamp, model_tag string, logits array<double>"
SCORE_SCHEMA = ("url string, status string, sentiment_score double, confidence double, scored_at timestamp, "
                "failed_attempts bigint, batch_id bigint")


@dataclass
class ScoreTables:
    """Where the stream keeps its score rows, batch reports and checkpoint."""

    scores: str
    reports: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> ScoreTables:
        return cls(*(f"{folder}/{name}" for name in ("article_scores", "batch_reports", "checkpoint")))


def article_states(records: DataFrame, outputs: DataFrame) -> DataFrame:
    """One row per url that an article came under, with its status, score and failed attempts.

    ``records`` are topic records, ``outputs`` model outputs (``OUTPUT_SCHEMA``); both may be
    streams.  Of several usable outputs the earliest counts, then the smallest model_tag.  Failures
    count up to the output that counts, or all if there is none.
    """
    usable = F.coalesce(rules.logits_usable("logits"), F.lit(False))
    articles = topics.news_events(records).where("reject_reason IS NULL").select(
        "url", F.lit(True).alias("is_article"), F.lit(None).cast("struct<scored_at: timestamp, model_tag: string, "
                                                              "logits: array<double>>").alias("output"),
        F.lit(None).cast("timestamp").alias("failed_at"))
    attempts = outputs.select(
        "url", F.lit(False).alias("is_article"),
        F.when(usable, F.struct("scored_at", "model_tag", "logits")).alias("output"),
        F.when(~usable, F.col("scored_at")).alias("failed_at"))
    per_url = (articles.unionByName(attempts).groupBy("url")
               .agg(F.max("is_article").alias("is_article"), F.min("output").alias("output"),
                    F.collect_list("failed_at").alias("failures"))
               .where("is_article").select("url", "output.*", "failures"))
    before = F.filter("failures", lambda at: F.col("scored_at").isNull() | (at < F.col("scored_at")))
    status = (F.when(F.col("logits").isNotNull(), "scored").when(F.size("failures") > 0, "failed").otherwise("waiting"))
    return sentiment.scores(per_url).select(
        "url", status.alias("status"), "sentiment_score", "confidence", "scored_at",
        F.size(before).cast("bigint").alias("failed_attempts"))


def follow_articles(records: DataFrame, outputs: DataFrame, tables: ScoreTables) -> None:
    """Consume both streams up to their present ends, then stop.  A restart goes on from the checkpoint."""
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch that runs again appends the same rows under the same number.
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(tables.scores)
        written = spark.read.schema(SCORE_SCHEMA).parquet(tables.scores).where(F.col("batch_id") == batch_id)
        (written.dropDuplicates(["url"]).groupBy("batch_id", "status").agg(F.count(F.lit(1)).alias("articles"))
         .write.mode("append").json(tables.reports))

    spark = records.sparkSession
    keep_state_on_disk(spark)
    keyed_table.declare(spark, tables.scores, SCORE_SCHEMA)
    run_to_end(article_states(records, outputs).writeStream.outputMode("update").foreachBatch(store)
               .option("checkpointLocation", tables.checkpoint).trigger(availableNow=True).start())


def article_scores(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of every article."""
    rows = spark.read.schema(SCORE_SCHEMA).parquet(path)
    columns = [name for name in rows.columns if name not in ("url", "batch_id")]
    return (rows.groupBy("url").agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select("url", "row.*"))
