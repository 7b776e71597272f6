"""Each query against an independent DuckDB statement over the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelcast.plans import diagnostics, episodes, evaluation, ingest

TABLES = ["stations", "panel_readings", "feed_payloads", "forecasts", "run_configs", "saved_models", "model_terms"]

CASES = {
    "dedupe_panel_readings": (ingest.dedupe_panel_readings, ingest.DEDUPE_PANEL_READINGS_SQL, ["station_id", "ts"]),
    "hourly_grid_backbone": (ingest.hourly_grid_backbone, ingest.HOURLY_GRID_BACKBONE_SQL, ["station_id", "ts"]),
    "persistence_error_by_station": (ingest.persistence_error_by_station, ingest.PERSISTENCE_ERROR_BY_STATION_SQL, ["station_id"]),
    "panel_quality_report": (ingest.panel_quality_report, ingest.PANEL_QUALITY_REPORT_SQL, ["station_id"]),
    "late_reading_counts": (ingest.late_reading_counts, ingest.LATE_READING_COUNTS_SQL, ["station_id", "day"]),
    "station_registry_current": (ingest.station_registry_current, ingest.STATION_REGISTRY_CURRENT_SQL, ["station_code"]),
    "validate_payloads": (ingest.validate_payloads, ingest.VALIDATE_PAYLOADS_SQL, ["payload_id"]),
    "request_attempt_summary": (ingest.request_attempt_summary, ingest.REQUEST_ATTEMPT_SUMMARY_SQL, ["station_id", "feed", "window_start"]),
    "forecast_actual_pairs": (evaluation.forecast_actual_pairs, evaluation.FORECAST_ACTUAL_PAIRS_SQL, ["forecast_id"]),
    "forecast_rmse": (evaluation.forecast_rmse, evaluation.FORECAST_RMSE_SQL, ["model"]),
    "forecast_mae": (evaluation.forecast_mae, evaluation.FORECAST_MAE_SQL, ["model"]),
    "forecast_r_squared": (evaluation.forecast_r_squared, evaluation.FORECAST_R_SQUARED_SQL, ["model"]),
    "rmse_improvement": (evaluation.rmse_improvement, evaluation.RMSE_IMPROVEMENT_SQL, ["model"]),
    "alert_recall": (evaluation.alert_recall, evaluation.ALERT_RECALL_SQL, ["model"]),
    "alert_f1": (evaluation.alert_f1, evaluation.ALERT_F1_SQL, ["model"]),
    "forecast_skill_by_horizon": (evaluation.forecast_skill_by_horizon, evaluation.FORECAST_SKILL_BY_HORIZON_SQL, ["model", "horizon_h"]),
    "city_exceedance_days": (episodes.city_exceedance_days, episodes.CITY_EXCEEDANCE_DAYS_SQL, ["city", "day"]),
    "episode_warnings": (episodes.episode_warnings, episodes.EPISODE_WARNINGS_SQL, ["station_id", "starts", "model"]),
    "top_feature_weights": (diagnostics.top_feature_weights, diagnostics.TOP_FEATURE_WEIGHTS_SQL, ["model_id", "rank"]),
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df):
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and not isinstance(s.dropna().iloc[0], str):
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def _compare(spark_df, duck_df, key):
    a = _normalise(spark_df)
    b = _normalise(duck_df)[list(a.columns)]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    fn, sql, key = CASES[name]
    _compare(fn(spark, sf001).toPandas(), _duck(sf001).execute(sql).df(), key)


@pytest.mark.parametrize("name", ["dedupe_panel_readings", "persistence_error_by_station", "panel_quality_report", "forecast_actual_pairs", "city_exceedance_days", "episode_warnings"])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql, key = CASES[name]
    _compare(fn(spark, odd_dir).toPandas(), _duck(odd_dir).execute(sql).df(), key)
