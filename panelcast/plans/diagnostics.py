"""Diagnostic jobs: the tables behind the project's figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import diagnostics, persistence
from panelcast.operators.lowess import lowess
from panelcast.plans.evaluation import pairs
from panelcast.plans.ingest import cache_panel
from panelcast.sources.store import job_folder, read_stored, write_table
from panelcast.sources.tables import read_table


def residual_normal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal curve fitted to each forecast model's residuals, on 300 points across their range."""
    return diagnostics.normal_fit(pairs(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of each forecast model's residuals in 60 equal bins, density scaled."""
    return diagnostics.histogram(pairs(spark, tables_dir))


def residual_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each forecast model's residuals on 200 points."""
    return diagnostics.kde(pairs(spark, tables_dir))


def actual_vs_predicted_hexbin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexagonal-cell counts of (actual, predicted) per forecast model, grid size 60."""
    return diagnostics.hexbin(pairs(spark, tables_dir))


def top_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 largest weights of each stored model by magnitude, with sign."""
    return diagnostics.top_weights(read_table(spark, tables_dir, "model_terms"))


def recent_alert_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the latest 720 hours of actual and persistence PM2.5 with an alert flag."""
    return diagnostics.recent_alerts(persistence.persistence_forecast(cache_panel(spark, tables_dir)))


def residual_lowess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust locally weighted trend (fraction 0.2, three robustness passes) of residuals
    against predictions, per forecast model."""
    return lowess(pairs(spark, tables_dir))


DIAGNOSTICS = {
    "residual_normal_fit": residual_normal_fit,
    "residual_histogram": residual_histogram,
    "residual_kde": residual_kde,
    "actual_vs_predicted_hexbin": actual_vs_predicted_hexbin,
    "top_feature_weights": top_feature_weights,
    "recent_alert_window": recent_alert_window,
    "residual_lowess": residual_lowess,
}


def write_diagnostics(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table and return a manifest (table, path, rows) read back from the store."""
    manifest = []
    for name, df in tables.items():
        path = os.path.join(folder, name)
        write_table(df, path)
        manifest.append((name, path, read_stored(spark, path).count()))
    return spark.createDataFrame(manifest, "table string, path string, rows bigint")


def export_diagnostics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every diagnostic table (loss curve, residual fits, histogram, density, hexbin,
    weights, recent alerts, trend) in one job; returns the manifest of what was written.

    The forecast pairs behind five of the tables are computed once and cached
    for the job.
    """
    from pyspark import StorageLevel

    from panelcast.plans.training import learning_curve

    folder = out_dir or job_folder(spark, "export_diagnostics", tables_dir)
    shared = pairs(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    tables = {
        "learning_curve": learning_curve(spark, tables_dir),
        "residual_normal_fit": diagnostics.normal_fit(shared),
        "residual_histogram": diagnostics.histogram(shared),
        "residual_kde": diagnostics.kde(shared),
        "actual_vs_predicted_hexbin": diagnostics.hexbin(shared),
        "top_feature_weights": top_feature_weights(spark, tables_dir),
        "recent_alert_window": recent_alert_window(spark, tables_dir),
        "residual_lowess": lowess(shared),
    }
    try:
        return write_diagnostics(spark, tables, folder)
    finally:
        shared.unpersist()


# DuckDB statement over the landed tables, stating independently what
# top_feature_weights returns.
TOP_FEATURE_WEIGHTS_SQL = (
    "SELECT model_id, rank::INTEGER AS rank, term, weight, sign(weight)::INTEGER AS sign FROM ("
    "SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, term ASC) AS rank "
    "FROM (SELECT DISTINCT ON (model_id, position) * FROM model_terms)) WHERE rank <= 25"
)
