"""The whole forecasting flow in one job: ingest, features, preparation,
training, evaluation and diagnostics, writing every stored table and report."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.config import KEY
from panelcast.operators import diagnostics, evaluate, persistence
from panelcast.operators.features import build_features
from panelcast.operators.lowess import lowess
from panelcast.plans import diagnostics as diag_jobs
from panelcast.plans import ingest, training
from panelcast.plans.evaluation import pairs
from panelcast.plans.models import load_model
from panelcast.sources.store import job_folder, read_if_present, read_stored, write_partitions, write_table


class Stages:
    """Remembers in a folder which stages of a run are finished."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, os.path.join(folder, "finished")

    def once(self, name: str, build: Callable[[], object]) -> None:
        """Run a stage unless it is finished. A stage that stopped half-way runs again as a whole."""
        mark = os.path.join(self.folder, name)
        if read_if_present(self.spark, mark, T.StructType([T.StructField("stage", T.StringType())])).isEmpty():
            build()
            write_table(self.spark.createDataFrame([(name,)], "stage string"), mark)


def _train_and_test(spark: SparkSession, tables_dir: str, folder: str, table: DataFrame) -> None:
    """Train on a stored feature table; store the model and its predictions for the test rows."""
    p = training.prepare_data(spark, tables_dir, table=table)
    stored = training.train_and_store(spark, tables_dir, os.path.join(folder, "model"), p)
    test = p.frame.filter(F.col("split") == "test").withColumn("x_scaled", p.scaler.x_scaled())
    pred = p.scaler.inverse(stored.model.predict())
    write_table(test.select(KEY, "ts", "city", F.col("pm2_5").alias("y"), pred.alias("pred"), F.col("pm25_lag_1").alias("base")), os.path.join(folder, "test_predictions"))


def forecast_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the project flow and return a manifest of every table written (name, path, rows).

    Stored: both repaired panels and their quarantines, the feature table,
    scaler and vocabulary, the trained model with settings and history, the
    evaluation reports and test predictions, and the diagnostic tables. Each
    stage reads what the one before it has stored. A run that stopped goes on
    from its last finished stage if it is given the same ``out_dir``; new input
    needs a new one, as every call without ``out_dir`` has.
    """
    folder = out_dir or os.path.join(job_folder(spark, "forecast_end_to_end", tables_dir), uuid.uuid4().hex)
    stages = Stages(spark, folder)
    written: dict[str, DataFrame] = {}

    stages.once("cache", lambda: ingest.load_panel_cache(spark, tables_dir, os.path.join(folder, "cache")))
    stages.once("feed", lambda: ingest.ingest_feed_payloads(spark, tables_dir, os.path.join(folder, "feed")))
    panel = read_stored(spark, os.path.join(folder, "cache", "panel"), ingest.PANEL_SCHEMA)
    stages.once("features", lambda: write_partitions(build_features(panel), os.path.join(folder, "features"), [KEY]))
    table = read_stored(spark, os.path.join(folder, "features"), build_features(panel).schema)
    stages.once("model", lambda: _train_and_test(spark, tables_dir, folder, table))

    stored = load_model(spark, os.path.join(folder, "model"))
    rows = read_stored(spark, os.path.join(folder, "test_predictions"))  # every report reads these
    written["summary"] = evaluate.headline_metrics(rows, [])
    written["class_report"] = evaluate.classification_report(rows, [])
    written["per_station"] = evaluate.per_series_table(rows, [KEY])

    history = read_stored(spark, os.path.join(stored.folder, "history"))
    written["learning_curve"] = history.withColumn("is_best", F.col("epoch") == int(stored.settings["best_epoch"]) + 1)
    written["residual_normal_fit"] = diagnostics.normal_fit(rows.withColumn("model", F.lit("ridge")))
    written["residual_histogram"] = diagnostics.histogram(rows.withColumn("model", F.lit("ridge")))
    written["residual_kde"] = diagnostics.kde(rows.withColumn("model", F.lit("ridge")))
    written["actual_vs_predicted_hexbin"] = diagnostics.hexbin(rows.withColumn("model", F.lit("ridge")))
    written["top_feature_weights"] = diagnostics.top_weights(
        stored.weights(spark).filter(F.col("position") >= 0).withColumn("model_id", F.lit(0).cast("bigint"))
    )
    written["recent_alert_window"] = diagnostics.recent_alerts(persistence.persistence_forecast(panel))
    written["residual_lowess"] = lowess(rows.withColumn("model", F.lit("ridge")))
    written["forecast_pairs"] = pairs(spark, tables_dir)

    manifest = diag_jobs.write_diagnostics(spark, written, os.path.join(folder, "reports"))
    extra = []
    paths = {name: os.path.join(folder, name) for name in ("cache/panel", "feed/panel", "features", "test_predictions")}
    paths |= {f"model/{name}": os.path.join(stored.folder, name) for name in ("weights", "scaler", "vocabulary", "inputs", "settings", "history")}
    for name, path in paths.items():
        extra.append((name, path, read_stored(spark, path).count()))
    return manifest.unionByName(spark.createDataFrame(extra, manifest.schema))
