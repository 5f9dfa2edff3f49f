"""Feature table, training set, model training and model audits.

The training set is saved as Parquet (features in training order, plus the
label date used by the split) and reloaded, which also cuts the long lineage
of the feature plan before the model fits read it repeatedly.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import indicators as ind
from riskloom.operators import macro as mac
from riskloom.operators import model as mdl
from riskloom.operators.ordering import global_position
from riskloom.plans import macro as macro_plans
from riskloom.plans import options as options_plans
from riskloom.plans import sentiment as sentiment_plans
from riskloom.session import run_folder, shared_root
from riskloom.sources import keyed_table
from riskloom.sources.tables import MACRO_HISTORY, PRICE_HISTORY, QUOTES, read_history, read_table

SPLIT_CUTOFF = "2025-07-01"
CV_FOLDS = 5
CURVE_SIZES = (50, 100, 200, 300, 500)
TRAINING_COLUMNS = ("ticker", "date", *feat.FEATURES, "var_95")
REGISTRY_COLUMNS = ("model_version", "model_name", "training_date", "train_r2", "test_r2",
                    "test_rmse", "test_mae", "num_features", "status")


# --------------------------------------------------------------------------- feature table

def technical_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows of the history and of landed quotes, with their ``source``, unordered.

    Indicators are computed per ticker and source in one pass over both sources.
    """
    sourced = feat.sourced_bars(read_table(spark, data_dir, QUOTES),
                                read_history(spark, data_dir, PRICE_HISTORY))
    return ind.technical_indicators(sourced, keys=("ticker", "source"))


def technical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History indicator rows over computed ones per (ticker, date), unordered."""
    return feat.history_first(technical_series(spark, data_dir))


def technical_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported price history over computed indicators per (ticker, date), history winning."""
    out = technical_rows(spark, data_dir)
    return out.select("ticker", "date", "source", *feat.TECHNICAL_FEATURES).orderBy("ticker", "date")


def macro_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History macro rows over computed ones per date, unordered."""
    history = mac.history_regimes(read_history(spark, data_dir, MACRO_HISTORY))
    return feat.macro_union(history, macro_plans.macro_rows(spark, data_dir))


def macro_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro history export over the computed macro table per date, history winning."""
    return macro_rows(spark, data_dir).orderBy("date")


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical, sentiment, macro and options features per (ticker, day), before filling."""
    return feat.join_features(
        technical_series(spark, data_dir),
        sentiment_plans.sentiment_features(spark, data_dir),
        macro_rows(spark, data_dir),
        options_plans.options_table(spark, data_dir))


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined features with each ticker's last known value carried forward."""
    return feat.forward_fill(feature_join(spark, data_dir), set(feat.FEATURES))


def fill_features_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined features filled in one order across all tickers, as older models were trained on."""
    return feat.global_fill(feature_join(spark, data_dir), list(feat.FEATURES))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with label_date (not saved)."""
    return feat.training_rows(feature_join(spark, data_dir))


def save_training_set(spark: SparkSession, rows: DataFrame, path: str, *extra: str) -> DataFrame:
    """Write the training set (features in order, then ``extra`` columns) and return it reloaded from storage."""
    rows.select(*TRAINING_COLUMNS, "label_date", *extra).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_training_path(spark: SparkSession) -> str:
    return f"{run_folder(spark, 'training_set')}/training_set"


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and reload the training set (with label_date)."""
    return save_training_set(spark, training_frame(spark, data_dir), new_training_path(spark))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (ticker, day) with the 26 features and the next-day VaR label, saved."""
    return load_training_set(spark, data_dir).select(*TRAINING_COLUMNS)


def clip_features(spark: SparkSession, data_dir: str, columns=feat.FEATURES,
                  lo: float = feat.CLIP_LOW, hi: float = feat.CLIP_HIGH) -> DataFrame:
    """The training set with the chosen features clamped to [lo, hi]."""
    return feat.clip_columns(build_training_set(spark, data_dir), columns, lo, hi)


def split_rows(training: DataFrame, cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    return feat.date_split(training, cutoff)


def train_test_split(spark: SparkSession, data_dir: str, cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Train / test membership by a date cut-off, without label overlap."""
    return split_rows(load_training_set(spark, data_dir), cutoff).select("ticker", "date", "split")


# --------------------------------------------------------------------------- model

class TrainedModel:
    """A registered model: its version, saved pipeline and the training rows it was fitted on."""

    def __init__(self, spark: SparkSession, registry: str, version: str, training: DataFrame):
        self.spark, self.registry, self.version, self.training = spark, registry, version, training

    @property
    def model_path(self) -> str:
        return f"{self.registry}/models/{self.version}"

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.model_path)


def model_registry(spark: SparkSession) -> str:
    """The registry folder: saved models, metadata, top features and training fingerprints."""
    return f"{shared_root(spark)}/riskloom/var_model_registry"


def training_fingerprint(training: DataFrame, settings: dict) -> str:
    """Row count, an order-independent hash of every training cell, and the fit settings.

    Two training sets with the same fingerprint hold the same rows, so a model
    fitted on one is the model of the other.
    """
    r = training.select(*TRAINING_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*TRAINING_COLUMNS).cast("decimal(38,0)")).alias("h")).first()
    spec = json.dumps({"features": list(feat.FEATURES), **settings}, sort_keys=True)
    return f"{r['n']}:{r['h']}:{hashlib.sha256(spec.encode()).hexdigest()[:16]}"


def find_registered(spark: SparkSession, registry: str, fingerprint: str) -> str | None:
    """The newest registered model version fitted on rows with this fingerprint."""
    sources = keyed_table.read_if_exists(spark, f"{registry}/model_sources")
    if sources is None:
        return None
    hit = (sources.where(F.col("fingerprint") == fingerprint)
           .orderBy(F.col("registered_at").desc()).select("model_version").limit(1).collect())
    return hit[0]["model_version"] if hit else None


def train_and_register(spark: SparkSession, training: DataFrame, cutoff: str = SPLIT_CUTOFF,
                       reuse: bool = False, **overrides) -> TrainedModel:
    """Fit on the train split, save the model, predictions, registry and top features.

    With ``reuse=True`` a model already registered for the same training rows and
    settings is returned instead of fitting again.
    """
    registry = model_registry(spark)
    settings = {**mdl.GBT_SETTINGS, **overrides, "cutoff": cutoff}
    fingerprint = training_fingerprint(training, settings)
    if reuse:
        version = find_registered(spark, registry, fingerprint)
        if version is not None:
            return TrainedModel(spark, registry, version, training)
    version = "v" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S") + uuid.uuid4().hex[:6]
    trained = TrainedModel(spark, registry, version, training)
    rows = split_rows(training, cutoff)
    model = mdl.fit(rows.where(F.col("split") == "train"), feat.FEATURES, **overrides)
    model.write().save(trained.model_path)
    preds_path = f"{registry}/predictions/{version}"
    (model.transform(rows).select("ticker", "date", "split", "var_95", "prediction")
     .write.mode("errorifexists").parquet(preds_path))
    m = mdl.metrics(spark.read.parquet(preds_path), by=["split"])
    wide = m.groupBy().pivot("split", ["train", "test"]).agg(
        F.first("r2").alias("r2"), F.first("rmse").alias("rmse"), F.first("mae").alias("mae"))
    registry_row = wide.select(
        F.lit(version).alias("model_version"), F.lit(mdl.MODEL_NAME).alias("model_name"),
        F.current_date().alias("training_date"),
        F.col("train_r2"), F.col("test_r2"),
        F.col("test_rmse"), F.col("test_mae"),
        F.lit(len(feat.FEATURES)).cast("int").alias("num_features"),
        F.lit("deployed").alias("status"))
    keyed_table.insert_if_absent(spark, registry_row, f"{registry}/gold_model_metadata",
                                 ["model_version"])
    top = mdl.rank_features(mdl.split_counts(spark, trained.model_path, feat.FEATURES),
                            mdl.REGISTRY_TOP).withColumn("model_version", F.lit(version))
    keyed_table.insert_if_absent(spark, top, f"{registry}/gold_feature_importance",
                                 ["model_version", "feature_name"])
    # Registered last: a model is only found for reuse once everything above is written.
    source = spark.createDataFrame(
        [(version, fingerprint, ",".join(feat.FEATURES))],
        "model_version string, fingerprint string, features string").withColumn(
        "registered_at", F.current_timestamp())
    keyed_table.insert_if_absent(spark, source, f"{registry}/model_sources", ["model_version"])
    return trained


def train_var_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate, save and register a new VaR model version; return its registry row."""
    trained = train_and_register(spark, load_training_set(spark, data_dir))
    meta = spark.read.parquet(f"{trained.registry}/gold_model_metadata")
    return meta.where(F.col("model_version") == trained.version).select(*REGISTRY_COLUMNS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts per feature across the fitted model's trees, ranked."""
    trained = train_and_register(spark, load_training_set(spark, data_dir), reuse=True)
    return mdl.rank_features(mdl.split_counts(spark, trained.model_path, feat.FEATURES))


def top_features(scores: DataFrame) -> DataFrame:
    """Top 20 features by score for the registry, with the top 15 flagged as shown."""
    ranked = mdl.rank_features(scores, mdl.REGISTRY_TOP)
    return ranked.withColumn("shown", F.col("rank") <= mdl.DISPLAY_TOP)


def all_rows_r2(trained: TrainedModel) -> DataFrame:
    """Reload the saved model and score every training row (train and test)."""
    preds = trained.load().transform(trained.training)
    return mdl.metrics(preds).select("n", "r2")


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² over every row of the training set from the reloaded saved model."""
    trained = train_and_register(spark, load_training_set(spark, data_dir), reuse=True)
    return all_rows_r2(trained)


def newest_features(joined: DataFrame) -> DataFrame:
    """Each ticker's newest day with its 26 features: the last known value of each, else 0."""
    known = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).cast("double") for c in feat.FEATURES]
    return joined.groupBy("ticker").agg(F.max("date").alias("date"), *(
        F.coalesce(value, F.lit(0.0)).alias(c) for value, c in zip(known, feat.FEATURES)))


def store_forecasts(spark: SparkSession, trained: TrainedModel, newest: DataFrame) -> DataFrame:
    """Forecast var_95 with the saved model and store one row per ticker, day and model version.

    Returns the stored forecasts of these tickers and days.
    """
    path, keys = f"{trained.registry}/gold_var_forecasts", ["ticker", "date", "model_version"]
    forecasts = trained.load().transform(newest).select(
        "ticker", "date", F.lit(trained.version).alias("model_version"), "volatility_20d",
        F.col("prediction").alias("forecast_var_95")).checkpoint()
    keyed_table.insert_if_absent(spark, forecasts, path, keys)
    return spark.read.parquet(path).join(forecasts.select(*keys), keys, "left_semi")


def forecast_next_day_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's VaR forecast for every ticker from its newest day, by the saved model.

    age_days tells how far a ticker's newest day lies behind the newest of all, so that
    halted and delisted tickers show.
    """
    joined = feature_join(spark, data_dir).persist(StorageLevel.DISK_ONLY)  # read twice, built once
    try:
        rows = save_training_set(spark, feat.training_rows(joined), new_training_path(spark))
        newest = newest_features(joined).checkpoint()
    finally:
        joined.unpersist()
    stored = store_forecasts(spark, train_and_register(spark, rows, reuse=True), newest)
    newest_day = F.lit(stored.agg(F.max("date")).first()[0]).cast("date")
    return stored.select("ticker", "date", F.datediff(newest_day, "date").alias("age_days"),
                         "volatility_20d", "model_version", "forecast_var_95")


def ordered_rows(training: DataFrame) -> DataFrame:
    """Adds position: the 1-based place in (ticker, date) order, computed without one task."""
    return global_position(training, "ticker", F.col("ticker").asc(), [F.col("date").asc()])


def cross_validated(spark: SparkSession, training: DataFrame, folds: int = CV_FOLDS, **overrides) -> DataFrame:
    """R² of the model on each of ``folds`` contiguous folds, fitted on the others."""
    n, numbers = training.count(), range(1, folds + 1)
    # Only the keys are ordered: each fold's last key tells which fold a saved row belongs to.
    key = F.struct("ticker", "date")
    ends = (feat.contiguous_folds(ordered_rows(training.select("ticker", "date")), n, folds)
            .groupBy("fold").agg(F.max(key).alias("last")).collect())
    fold = sum((F.when(key > F.struct(F.lit(end["last"]["ticker"]).alias("ticker"), F.lit(end["last"]["date"]).alias("date")), 1)
                .otherwise(0) for end in ends), F.lit(1))
    placed = training.withColumn("fold", fold)
    models = mdl.fit_each(placed, feat.FEATURES, [F.col("fold") != k for k in numbers], **overrides)
    results = []
    for k, model in zip(numbers, models):
        r = mdl.metrics(model.transform(placed.where(F.col("fold") == k))).first()
        results.append((k, n - int(r["n"]), int(r["n"]), r["r2"]))
    return spark.createDataFrame(results, "fold int, n_train bigint, n_test bigint, r2 double")


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold contiguous cross-validated R² with the training settings."""
    return cross_validated(spark, load_training_set(spark, data_dir))


def curve(spark: SparkSession, training: DataFrame, sizes=CURVE_SIZES) -> DataFrame:
    """In-sample R² of a 50-tree model fitted on the first ``size`` rows, per size."""
    n = training.count()
    sizes = [size for size in sizes if size <= n]
    if not sizes:
        return spark.createDataFrame([], "size int, r2 double")
    # Only the first rows take part, so the others are neither sorted as a whole nor numbered.
    first = global_position(training.orderBy("ticker", "date").limit(max(sizes)), "ticker", F.asc("ticker"),
                            [F.asc("date")]).checkpoint()
    models = mdl.fit_each(first, feat.FEATURES, [F.col("position") <= size for size in sizes], maxIter=mdl.CURVE_TREES)
    results = [(int(size), mdl.metrics(model.transform(first.where(F.col("position") <= size))).first()["r2"])
               for size, model in zip(sizes, models)]
    return spark.createDataFrame(results, "size int, r2 double")


def learning_curve(spark: SparkSession, data_dir: str, sizes=CURVE_SIZES) -> DataFrame:
    """Learning curve of a smaller boosted-tree model on growing prefixes."""
    return curve(spark, load_training_set(spark, data_dir), sizes)


def check_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the saved model: all-row R², cross-validation mean and spread, verdict.

    The learning curve is written next to the model.
    """
    training = load_training_set(spark, data_dir)
    with ThreadPoolExecutor(1) as side:  # the folds' models grow beside the saved one
        folds = side.submit(cross_validated, spark, training)
        trained = train_and_register(spark, training, reuse=True)
        all_rows = all_rows_r2(trained).first()["r2"]
        cv = folds.result()
    curve(spark, training).write.mode("errorifexists").parquet(
        f"{run_folder(spark, 'overfitting_audit')}/learning_curve")
    summary = mdl.fold_summary(cv).first()
    return spark.createDataFrame(
        [(all_rows, summary["mean_r2"], summary["std_r2"])],
        "all_rows_r2 double, cv_mean double, cv_std double").withColumn(
        "verdict", mdl.verdict("cv_mean", "cv_std"))
