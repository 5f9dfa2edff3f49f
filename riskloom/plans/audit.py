"""Training-set audits: per-feature profile, matrix profile, label profile, spread checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import diagnostics as diag
from riskloom.operators.features import FEATURES
from riskloom.plans.training import build_training_set
from riskloom.session import run_folder


def profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature data-quality profile; the label profile and top-variance list are written too."""
    training = build_training_set(spark, data_dir)
    profile = diag.feature_profile_rows(training, FEATURES)
    folder = run_folder(spark, "training_profile")
    diag.target_profile_row(training).write.mode("errorifexists").parquet(f"{folder}/target_profile")
    (diag.top_variance(diag.column_profile(training, FEATURES)).write.mode("errorifexists")
     .parquet(f"{folder}/top_variance_features"))
    return profile


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and cleanliness of the training matrix in one row."""
    return diag.matrix_profile(build_training_set(spark, data_dir), FEATURES)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the VaR label."""
    return diag.target_profile_row(build_training_set(spark, data_dir))


def top_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten training features with the largest sample variance."""
    return diag.top_variance(diag.column_profile(build_training_set(spark, data_dir), FEATURES))


def suspicious_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features whose sample standard deviation exceeds 100."""
    return diag.high_spread(diag.column_profile(build_training_set(spark, data_dir), FEATURES))
