"""Sentiment jobs: unscored backlog, scoring, stored scores and daily aggregates.

Articles are the bronze news rows derived from the topic records; the model's
output per article comes from the landed logits table, matched by exact url.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import rules
from riskloom.operators import sentiment as sent
from riskloom.operators import topics
from riskloom.session import run_folder
from riskloom.sources import keyed_table
from riskloom.sources.tables import ARTICLE_LOGITS, TOPIC_MESSAGES, read_table, spread_for_parsing
from riskloom.streaming.topic_ingest import run_to_end

SCORING_BATCH_SIZE = 32


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.bronze_news_rows(spread_for_parsing(read_table(spark, data_dir, TOPIC_MESSAGES)))


def load_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARTICLE_LOGITS)


def scored_urls(logits_rows: DataFrame) -> DataFrame:
    """Urls with at least one usable model output."""
    return sent.usable(logits_rows).select("url").distinct()


def unscored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze articles without a usable sentiment score yet."""
    rows = sent.unscored(load_articles(spark, data_dir), scored_urls(load_logits(spark, data_dir)))
    return rows.select("url", "ticker", "published_at", "ingested_at")


def next_batch(unscored: DataFrame, batch_size: int = SCORING_BATCH_SIZE) -> DataFrame:
    """The next batch to score: NULL publish times first, then newest, then url."""
    order = [F.col("published_at").desc_nulls_first(), F.col("url").asc()]
    top = unscored.orderBy(*order).limit(batch_size)
    return top.select("url", "published_at",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def scoring_batch(spark: SparkSession, data_dir: str,
                  batch_size: int = SCORING_BATCH_SIZE) -> DataFrame:
    """The next ``batch_size`` unscored articles, ranked."""
    return next_batch(unscored_articles(spark, data_dir), batch_size)


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text the sentiment model reads for each bronze article."""
    return load_articles(spark, data_dir).select("url", sent.model_text().alias("text"))


def article_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities, signed score and confidence for every model output."""
    rows = load_logits(spark, data_dir).where(F.col("logits").isNotNull())
    return sent.scores(rows).select("url", "model_tag", "negative_prob", "neutral_prob",
                                    "positive_prob", "sentiment_score", "confidence")


def article_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning class of every usable model output."""
    rows = sent.usable(load_logits(spark, data_dir))
    return rows.select("url", "model_tag", rules.argmax_label("logits").alias("label"))


def sentiment_inference(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Apply a three-class text model to every article's text; one logits row per article.

    ``model_factory`` loads the model on each worker; by default a keyword scorer.
    """
    factory = model_factory or sent.KeywordScorer
    texts = load_articles(spark, data_dir).select("news_id", "url", sent.model_text().alias("text"))
    return texts.select("news_id", "url", sent.model_logits(F.col("text"), factory).alias("logits"))


def store_scores(spark: SparkSession, scores: DataFrame, path: str) -> dict[str, int]:
    """Insert-if-absent by url: a stored score is never replaced."""
    return keyed_table.insert_if_absent(spark, scores, path, ["url"])


def score_backlog(spark: SparkSession, articles: DataFrame, logits_rows: DataFrame,
                  path: str, failures_path: str | None = None) -> dict[str, int]:
    """Score every article absent from the stored table at ``path``; report the run.

    Returns offered (unscored articles), scored, failed (only unusable model
    rows) and no_output (no model row).  ``failures_path`` names a table that keeps each
    failed article with the text the model was given, to look into or to score again.
    """
    stored = keyed_table.read_if_exists(spark, path)
    todo = articles if stored is None else sent.unscored(articles, stored)
    todo = todo.persist()
    try:
        outcomes, failed = sent.scoring_outcomes(todo, logits_rows), F.col("has_output") & ~F.col("has_usable")
        outcome = outcomes.agg(
            F.count(F.lit(1)).alias("offered"),
            F.count_if(~F.col("has_output")).alias("no_output"),
            F.count_if(failed).alias("failed")).first()
        if failures_path:
            texts = todo.join(outcomes.where(failed), "url", "left_semi")
            keyed_table.insert_if_absent(
                spark, texts.select("news_id", "url", sent.model_text().alias("text")), failures_path, ["url"])
        written = store_scores(spark, sent.score_articles(todo, logits_rows), path)
    finally:
        todo.unpersist()
    return {"offered": int(outcome["offered"]), "scored": written["inserted"],
            "failed": int(outcome["failed"]), "no_output": int(outcome["no_output"])}


@dataclass
class ScoringTables:
    """Where the scoring stream keeps its scores, failures, reports and checkpoint."""
    scores: str
    failures: str
    reports: str
    checkpoint: str


def score_stream(articles: DataFrame, logits_rows: DataFrame, tables: ScoringTables) -> None:
    """Score a stream of bronze articles up to its present end, then stop.

    The checkpoint remembers which articles were read, and stored scores are never replaced,
    so a restart scores nothing twice.  Each batch appends its report.  Articles that the
    model has failed on or not seen yet are not read again; ``score_backlog`` picks them up.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = score_backlog(spark, batch.dropDuplicates(["url"]), logits_rows, tables.scores, tables.failures)
        spark.createDataFrame([{"batch_id": batch_id, **report}]).write.mode("append").json(tables.reports)

    run_to_end(articles.writeStream.foreachBatch(score).option("checkpointLocation", tables.checkpoint)
               .trigger(availableNow=True).start())


def score_news_sentiment(spark: SparkSession, data_dir: str,
                         table_path: str | None = None) -> DataFrame:
    """Score the whole unscored backlog and store one row per article, never rescoring."""
    folder = run_folder(spark, "news_sentiment")
    path = table_path or f"{folder}/silver_news_sentiment"
    report = score_backlog(spark, load_articles(spark, data_dir), load_logits(spark, data_dir), path,
                           failures_path=f"{folder}/failed_articles")
    spark.createDataFrame([report]).write.mode("errorifexists").json(f"{folder}/run_report")
    stored = keyed_table.read_if_exists(spark, path)
    if stored is None:
        return spark.createDataFrame([], "news_id bigint, url string, sentiment_score double, "
                                         "positive_prob double, neutral_prob double, "
                                         "negative_prob double, confidence double")
    return stored.select(*sent.SCORE_COLUMNS)


def sentiment_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of one scoring pass over the whole backlog into an empty table."""
    path = f"{run_folder(spark, 'news_sentiment')}/silver_news_sentiment"
    report = score_backlog(spark, load_articles(spark, data_dir), load_logits(spark, data_dir), path)
    return spark.createDataFrame(
        [(report["offered"], report["scored"], report["failed"], report["no_output"])],
        "offered bigint, scored bigint, failed bigint, no_output bigint")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment rows a first scoring run stores (not written), with ticker and publish time."""
    return sent.score_articles(load_articles(spark, data_dir), load_logits(spark, data_dir),
                               carry=("ticker", "published_at"))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and publication day: count, mean score and confidence, band counts."""
    return sent.daily_summary(scored_rows(spark, data_dir))


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-ticker sentiment features for the model."""
    return sent.daily_features(scored_rows(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall summary of stored sentiment; no row when nothing is scored."""
    return sent.overall_summary(scored_rows(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names).
ARTICLE_SENTIMENT_SCORES_SQL = """
WITH l AS (
    SELECT url, model_tag, logits[1] AS a, logits[2] AS b, logits[3] AS c
    FROM article_logits WHERE logits IS NOT NULL
), e AS (
    SELECT url, model_tag, (NOT isfinite(a) AND NOT isinf(a)) OR (NOT isfinite(b) AND NOT isinf(b)) OR (NOT isfinite(c) AND NOT isinf(c)) AS bad,
           exp(a - greatest(a, b, c)) AS ea, exp(b - greatest(a, b, c)) AS eb,
           exp(c - greatest(a, b, c)) AS ec
    FROM l
), p AS (
    SELECT url, model_tag,
           CASE WHEN NOT bad THEN ea / (ea + eb + ec) END AS negative_prob,
           CASE WHEN NOT bad THEN eb / (ea + eb + ec) END AS neutral_prob,
           CASE WHEN NOT bad THEN ec / (ea + eb + ec) END AS positive_prob
    FROM e
)
SELECT url, model_tag, negative_prob, neutral_prob, positive_prob,
       positive_prob - negative_prob AS sentiment_score,
       greatest(negative_prob, neutral_prob, positive_prob) AS confidence
FROM p
"""

ARTICLE_SENTIMENT_LABEL_SQL = """
WITH l AS (
    SELECT url, model_tag, logits[1] AS a, logits[2] AS b, logits[3] AS c
    FROM article_logits
    WHERE logits IS NOT NULL AND len(logits) = 3
      AND NOT ((NOT isfinite(logits[1]) AND NOT isinf(logits[1])) OR (NOT isfinite(logits[2]) AND NOT isinf(logits[2])) OR (NOT isfinite(logits[3]) AND NOT isinf(logits[3])))
)
SELECT url, model_tag,
       CASE WHEN a >= b AND a >= c THEN 'Negative' WHEN b >= c THEN 'Neutral' ELSE 'Positive' END AS label
FROM l
"""


def logit_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls scored by more than one model version: how label and score moved between them.

    One row per url and pair of consecutive usable outputs (by scored_at, then
    model_tag): the earlier and later model tags, their labels and signed scores,
    the score change and whether the label flipped.
    """
    rows = sent.scores(sent.usable(load_logits(spark, data_dir))).withColumn(
        "label", rules.argmax_label("logits"))
    order = Window.partitionBy("url").orderBy("scored_at", "model_tag")
    paired = (rows
              .withColumn("earlier_tag", F.lag("model_tag").over(order))
              .withColumn("earlier_label", F.lag("label").over(order))
              .withColumn("earlier_score", F.lag("sentiment_score").over(order))
              .where(F.col("earlier_tag").isNotNull()))
    return paired.select(
        "url", "earlier_tag", F.col("model_tag").alias("later_tag"),
        "earlier_label", F.col("label").alias("later_label"),
        "earlier_score", F.col("sentiment_score").alias("later_score"),
        (F.col("sentiment_score") - F.col("earlier_score")).alias("score_change"),
        (F.col("label") != F.col("earlier_label")).alias("label_flipped"))
