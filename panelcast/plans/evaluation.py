"""Evaluation jobs: external forecasts against observations, the ridge model
against persistence, and batch scoring with stored models."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import ALERT_THRESHOLD, CITY, DEFAULT_TZ, KEY, TARGET, TIME
from panelcast.operators import evaluate, features, panel
from panelcast.plans.ingest import cache_panel
from panelcast.plans.training import fit_closed_form, prepare_data
from panelcast.sources.store import job_folder, read_stored, write_table
from panelcast.sources.tables import read_table


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "panel_readings")
    forecasts = read_table(spark, tables_dir, "forecasts")
    return evaluate.forecast_pairs(forecasts, panel.dedupe_readings(readings))


def forecast_actual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest external forecast with the observed PM2.5 at its target hour and the persistence base."""
    return pairs(spark, tables_dir)


def forecast_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of each forecast model."""
    return evaluate.error_summary(pairs(spark, tables_dir), ["model"]).select("model", "n", "rmse")


def forecast_r_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination of each forecast model (1 - SSE / (SST + 1e-8))."""
    return evaluate.error_summary(pairs(spark, tables_dir), ["model"]).select("model", "r2")


def forecast_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of each forecast model."""
    return evaluate.error_summary(pairs(spark, tables_dir), ["model"]).select("model", "mae")


def _with_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).filter(F.col("base").isNotNull())


def rmse_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent RMSE gain of each model over persistence from the same cycle hour."""
    e = evaluate.residual()
    eb = evaluate.residual(pred="base")
    out = _with_base(spark, tables_dir).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), evaluate.rmse_expr(e).alias("rmse_model"), evaluate.rmse_expr(eb).alias("rmse_baseline")
    )
    return out.select("model", "n", "rmse_model", "rmse_baseline", evaluate.improvement_expr(F.col("rmse_model"), F.col("rmse_baseline")).alias("rmse_improv"))


def forecast_skill_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error, bias and skill over persistence per model and lead time."""
    e = evaluate.residual()
    eb = evaluate.residual(pred="base")
    out = _with_base(spark, tables_dir).groupBy("model", "horizon_h").agg(
        F.count(F.lit(1)).alias("n"),
        evaluate.rmse_expr(e).alias("rmse"),
        evaluate.mae_expr(e).alias("mae"),
        F.avg(e).alias("bias"),
        evaluate.rmse_expr(eb).alias("rmse_base"),
    )
    skill = F.when(F.col("rmse_base") == 0, F.lit(None)).otherwise(F.lit(1.0) - F.col("rmse") / F.col("rmse_base"))
    return out.select("model", "horizon_h", "n", "rmse", "mae", "bias", "rmse_base", skill.cast("double").alias("skill"))


def alert_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healthy or unhealthy label of each forecast pair, for observation and forecast."""
    return evaluate.alert_labels(pairs(spark, tables_dir))


def alert_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of truly unhealthy hours each model flags."""
    s = evaluate.error_summary(pairs(spark, tables_dir), ["model"])
    return s.select("model", "tp", "fn", evaluate.recall_expr(F.col("tp"), F.col("fn")).alias("recall_bad"))


def alert_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of each model for the unhealthy class."""
    s = evaluate.error_summary(pairs(spark, tables_dir), ["model"])
    return s.select("model", "tp", "fp", "fn", evaluate.f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1_bad"))


def alert_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the two-class report with accuracy and macro and weighted averages."""
    return evaluate.classification_report(pairs(spark, tables_dir), ["model"])


def metrics_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and station, the per-series error and alert table."""
    return evaluate.per_series_table(pairs(spark, tables_dir), ["model", KEY])


def approx_abs_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per model (rank error under n/10000)."""
    a = F.abs(evaluate.residual())
    q = F.percentile_approx(a, [0.5, 0.9], 10000)
    out = pairs(spark, tables_dir).groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("model", "n", F.col("_q")[0].alias("mad50"), F.col("_q")[1].alias("mad90"))


# The ridge model on test hours.


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with actual y, the ridge prediction p and the persistence baseline b."""
    p = prepare_data(spark, tables_dir)
    model = fit_closed_form(p)
    pred = p.scaler.inverse(model.predict())
    data = p.frame.select(
        KEY, TIME, CITY, "split", TARGET, "pm25_lag_1", p.scaler.x_scaled().alias("x_scaled")
    ).filter(F.col("split") == "test")
    return data.select(KEY, TIME, CITY, F.col(TARGET).alias("y"), pred.alias("pred"), F.col("pm25_lag_1").alias("base"))


def evaluate_model_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Score the ridge model on test hours against per-station persistence.

    Writes the summary metrics, the two-class report, the per-station table
    and the test predictions; returns the one-row summary.
    """
    folder = out_dir or job_folder(spark, "evaluate_model_forecast", tables_dir)
    predictions = test_predictions(spark, tables_dir)
    write_table(predictions, os.path.join(folder, "test_predictions"))
    rows = read_stored(spark, os.path.join(folder, "test_predictions"), predictions.schema)
    # one pass over the predictions; the reports read its few rows
    found = evaluate.whole_and_parts(rows, KEY, threshold)
    write_table(found, os.path.join(folder, "errors"))
    errors = read_stored(spark, os.path.join(folder, "errors"), found.schema)
    summary = evaluate.headline(errors.filter("whole"), [])
    write_table(summary, os.path.join(folder, "summary"))
    write_table(evaluate.class_report(errors.filter("whole"), []), os.path.join(folder, "class_report"))
    write_table(evaluate.series_table(errors.filter("NOT whole"), [KEY]), os.path.join(folder, "per_station"))
    return spark.read.schema(summary.schema).parquet(os.path.join(folder, "summary"))


# Scoring with stored models.

_LAG = re.compile(r"^pm25_lag_(\d+)$")
_DELTA = re.compile(r"^pm25_delta_(\d+)_(\d+)$")
_ROLL = re.compile(r"^pm25_roll_(mean|std)_(\d+)h$")


def term_expression(term: str, tz: str = DEFAULT_TZ, key_column: str = CITY) -> Column:
    """The per-row value of a stored model term, defined as in the feature table."""
    w = features.series_window()
    if m := _LAG.match(term):
        return F.lag(TARGET, int(m.group(1))).over(w)
    if m := _DELTA.match(term):
        return F.lag(TARGET, int(m.group(1))).over(w) - F.lag(TARGET, int(m.group(2))).over(w)
    if m := _ROLL.match(term):
        n = int(m.group(2))
        frame = w.rowsBetween(-n, -1)
        if m.group(1) == "mean":
            return F.avg(TARGET).over(frame)
        return F.coalesce(F.stddev_samp(TARGET).over(frame), F.lit(0.0))
    if term.startswith(f"{key_column}_"):
        value = term[len(key_column) + 1 :]
        return F.when(F.col(key_column) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
    fixed = {}
    fixed.update(features.calendar_columns(tz))
    fixed.update(features.physical_columns())
    fixed.update(features.pressure_columns())
    if term in fixed:
        return fixed[term].cast("double")
    return F.col(term).cast("double")


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-score every complete station-hour with each stored ridge model and its stored scalers.

    The stored models are a small fixed table, so each model's prediction is
    one expression; all models are evaluated in one pass over the panel and
    exploded to one row per (model, station, hour). No join with the models.
    """
    models = read_table(spark, tables_dir, "saved_models").orderBy("model_id").collect()
    terms = read_table(spark, tables_dir, "model_terms").dropDuplicates(["model_id", "position"]).orderBy("model_id", "position").collect()
    by_model: dict[int, list] = {}
    for t in terms:
        by_model.setdefault(t["model_id"], []).append(t)
    names = sorted({t["term"] for t in terms})
    base = cache_panel(spark, tables_dir)
    values = base.select(KEY, TIME, *[term_expression(n).alias(f"_t{i}") for i, n in enumerate(names)])
    col_of = {n: F.col(f"_t{i}") for i, n in enumerate(names)}
    scored = []
    for m in models:
        ts_ = by_model.get(m["model_id"], [])
        acc = F.lit(float(m["intercept"]))
        ok = F.lit(True)
        for t in ts_:
            v = col_of[t["term"]]
            acc = acc + F.lit(float(t["weight"])) * (v - F.lit(float(t["mean"]))) / F.lit(float(t["std"]))
            ok = ok & v.isNotNull()
        pred = acc * F.lit(float(m["target_std"])) + F.lit(float(m["target_mean"]))
        scored.append(
            F.struct(
                F.lit(m["model_id"]).cast("bigint").alias("model_id"),
                F.when(ok, acc).alias("pred_scaled"),
                F.when(ok, pred).alias("pred"),
            )
        )
    if not scored:
        return spark.createDataFrame([], "model_id bigint, station_id bigint, ts timestamp, pred_scaled double, pred double")
    out = values.select(KEY, TIME, F.explode(F.array(*scored)).alias("_m"))
    return out.filter(F.col("_m.pred_scaled").isNotNull()).select(
        F.col("_m.model_id").alias("model_id"), KEY, TIME, F.col("_m.pred_scaled").alias("pred_scaled"), F.col("_m.pred").alias("pred")
    )


# DuckDB statements over the landed tables (views named after the tables),
# stating independently what the forecast queries above return.


def _pairs_sql() -> str:
    from panelcast.plans.ingest import DEDUPE_PANEL_READINGS_SQL

    return (
        f"WITH d AS ({DEDUPE_PANEL_READINGS_SQL}), "
        "f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, model, target_ts, horizon_h "
        "ORDER BY issued_at DESC, forecast_id DESC) AS rn FROM forecasts) "
        "WHERE rn = 1 AND pm2_5_pred IS NOT NULL AND NOT isnan(pm2_5_pred)), "
        "p AS (SELECT f.forecast_id, f.station_id, f.model, f.target_ts, f.horizon_h, d.pm2_5 AS y, "
        "f.pm2_5_pred AS pred, b.pm2_5 AS base FROM f JOIN d ON d.station_id = f.station_id AND d.ts = f.target_ts "
        "LEFT JOIN d AS b ON b.station_id = f.station_id AND b.ts = f.target_ts - to_hours(f.horizon_h) "
        "WHERE d.pm2_5 IS NOT NULL) "
    )


FORECAST_ACTUAL_PAIRS_SQL = _pairs_sql() + "SELECT * FROM p"
FORECAST_RMSE_SQL = _pairs_sql() + "SELECT model, count(*)::BIGINT AS n, sqrt(avg((pred - y) * (pred - y))) AS rmse FROM p GROUP BY model"
FORECAST_MAE_SQL = _pairs_sql() + "SELECT model, avg(abs(pred - y)) AS mae FROM p GROUP BY model"
FORECAST_R_SQUARED_SQL = (
    _pairs_sql()
    + ", m AS (SELECT model, avg(y) AS my FROM p GROUP BY model) "
    "SELECT model, 1 - sum((pred - y) * (pred - y)) / (sum((y - my) * (y - my)) + 1e-8) AS r2 FROM p JOIN m USING (model) GROUP BY model"
)
RMSE_IMPROVEMENT_SQL = (
    _pairs_sql()
    + ", s AS (SELECT model, count(*)::BIGINT AS n, sqrt(avg((pred - y) * (pred - y))) AS rmse_model, "
    "sqrt(avg((base - y) * (base - y))) AS rmse_baseline FROM p WHERE base IS NOT NULL GROUP BY model) "
    "SELECT model, n, rmse_model, rmse_baseline, (1 - rmse_model / (rmse_baseline + 1e-8)) * 100 AS rmse_improv FROM s"
)
_BAD = "(CASE WHEN {c} >= 35.4 AND NOT isnan({c}) THEN 1 ELSE 0 END)"
_CONF = (
    f"count(*) FILTER (WHERE {_BAD.format(c='y')} = 1 AND {_BAD.format(c='pred')} = 1)::BIGINT AS tp, "
    f"count(*) FILTER (WHERE {_BAD.format(c='y')} = 0 AND {_BAD.format(c='pred')} = 1)::BIGINT AS fp, "
    f"count(*) FILTER (WHERE {_BAD.format(c='y')} = 1 AND {_BAD.format(c='pred')} = 0)::BIGINT AS fn"
)
ALERT_RECALL_SQL = _pairs_sql() + f", c AS (SELECT model, {_CONF} FROM p GROUP BY model) SELECT model, tp, fn, tp / (tp + fn + 1e-8) AS recall_bad FROM c"
ALERT_F1_SQL = (
    _pairs_sql()
    + f", c AS (SELECT model, {_CONF} FROM p GROUP BY model) "
    "SELECT model, tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_bad FROM c"
)
FORECAST_SKILL_BY_HORIZON_SQL = (
    _pairs_sql()
    + ", s AS (SELECT model, horizon_h, count(*)::BIGINT AS n, sqrt(avg((pred - y) * (pred - y))) AS rmse, "
    "avg(abs(pred - y)) AS mae, avg(pred - y) AS bias, sqrt(avg((base - y) * (base - y))) AS rmse_base "
    "FROM p WHERE base IS NOT NULL GROUP BY model, horizon_h) "
    "SELECT *, CASE WHEN rmse_base = 0 THEN NULL ELSE 1 - rmse / rmse_base END AS skill FROM s"
)
