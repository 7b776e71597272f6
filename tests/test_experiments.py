"""Experiments with many fits against one NumPy fit each, on the prepared rows themselves."""

import numpy as np
import pandas as pd
import pytest

from panelcast.config import FeatureSpec, model_feature_columns
from panelcast.operators.features import build_features
from panelcast.plans import experiments, ingest, training


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    p = training.prepare_data(spark, sf0001)
    rows = p.frame.select("station_id", "ts", "city", "split", "pm2_5", *p.scaled_names).toPandas()
    return p.scaled_names, rows


def fitted(train, names, alpha=1.0):
    """Predicts rows of a frame, with scaler and ridge model fitted on ``train`` alone."""
    x, y = train[names].to_numpy(float), train["pm2_5"].to_numpy(float)
    varies = np.ptp(x, axis=0) > 0
    mean, std = x.mean(0), np.where(varies, x.std(0, ddof=1), 1)
    z, t = (x - mean) / std * varies, (y - y.mean()) / y.std(ddof=1)
    normal = z.T @ z / len(z) + alpha * np.eye(len(names))
    beta = np.linalg.solve(normal, z.T @ t / len(z)) if alpha else np.linalg.lstsq(z, t, rcond=None)[0]
    return lambda rows: ((rows[names].to_numpy(float) - mean) / std * varies) @ beta * y.std(ddof=1) + y.mean()


def rmse(a, b):
    return float(np.sqrt(np.mean((np.asarray(a) - np.asarray(b)) ** 2)))


def test_each_week_is_predicted_from_the_weeks_before(spark, sf0001, prepared):
    names, rows = prepared
    week = rows["ts"].dt.normalize() - pd.to_timedelta(rows["ts"].dt.dayofweek, unit="D")
    found = {pd.Timestamp(r.week): r for r in experiments.weekly_retraining_backtest(spark, sf0001).collect()}
    assert sorted(found) == sorted(w for w in week.unique() if (week < w).sum() >= 2)
    for start, r in found.items():
        train, test = rows[week < start], rows[week == start]
        pred = fitted(train, names)(test)
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert r.rmse_model == pytest.approx(rmse(pred, test["pm2_5"]), rel=1e-6)
        assert r.mae == pytest.approx(np.abs(pred - test["pm2_5"]).mean(), rel=1e-6)
        assert r.rmse_baseline == pytest.approx(rmse(test["pm25_lag_1"], test["pm2_5"]), rel=1e-9)


def test_a_held_out_city_is_unknown_to_its_model(spark, sf0001, prepared):
    names, rows = prepared
    train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]
    dummies = [n for n in names if n.startswith("city_")]
    found = {r.city: r for r in experiments.unseen_city_validation(spark, sf0001).collect()}
    assert set(found) == set(test["city"].dropna())
    for city, r in found.items():
        others, own = train[train["city"] != city], test[test["city"] == city]
        assert (r.n_train, r.n_test) == (len(others), len(own))
        assert r.rmse_unseen == pytest.approx(rmse(fitted(others, names)(own.assign(**dict.fromkeys(dummies, 0.0))), own["pm2_5"]), rel=1e-6)
        assert r.rmse_known == pytest.approx(rmse(fitted(train, names)(own), own["pm2_5"]), rel=1e-6)


def test_every_configuration_is_fitted_with_its_own_settings(spark, sf0001, prepared):
    names, rows = prepared
    found = {r.run_id: r for r in experiments.run_config_experiments(spark, sf0001).collect()}
    configs = {r.run_id: r for r in training._run_configs(spark, sf0001)}
    assert set(found) == set(configs)
    test = rows[rows["split"] == "test"]
    for run in (1, 2, 3):  # the settings of the prepared rows, but for the penalty
        pred = fitted(rows[rows["split"] == "train"], names, configs[run].alpha)(test)
        assert (found[run].n_inputs, found[run].n_test) == (len(names), len(test))
        assert found[run].rmse_model == pytest.approx(rmse(pred, test["pm2_5"]), rel=1e-5)
    spec = FeatureSpec(tuple(configs[4].lags), tuple(configs[4].windows), configs[4].tz)
    assert found[4].n_inputs == len(model_feature_columns(spec)) + 1 + sum(n.startswith("city_") for n in names)


def test_new_stations_are_scored_by_the_stored_model_alone(spark, sf0001, scratch_dir):
    predictions = training.forecast_new_stations(spark, sf0001, scratch_dir).toPandas()
    stored = training.load_model(spark, scratch_dir + "/model")
    inputs = model_feature_columns(stored.spec)
    rows = build_features(ingest.feed_panel(spark, sf0001), stored.spec).toPandas().dropna(subset=inputs)
    for column, value in zip(stored.vocabulary.columns, stored.vocabulary.values, strict=True):
        rows[column] = (rows["city"] == value).astype(float)
    s = stored.scaler
    z = (rows[list(s.columns)].to_numpy(float) - np.array(s.means)) / np.array(s.stds)
    rows["expected"] = (z @ stored.model.weights + stored.model.intercept) * s.target_std + s.target_mean
    both = predictions.merge(rows[["station_id", "ts", "expected"]], on=["station_id", "ts"])
    assert len(both) == len(rows) == len(predictions) > 0
    assert np.allclose(both["pred"], both["expected"], rtol=1e-9, atol=1e-9)
