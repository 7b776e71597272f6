import pytest
from panelcast.config import FeatureSpec, feature_table_columns, model_feature_columns
from panelcast.operators import features
from helpers import series_df

SPEC = FeatureSpec(lags=(1, 2), windows=(3,))


def _col(df, name):
    return [r[name] for r in df.orderBy("station_id", "ts").collect()]


def test_lags_deltas_and_rolling_example(spark):
    panel = series_df(spark, [1, 2, 4, 8, 16])
    out = features.select_features(panel, ["pm25_lag_1", "pm25_delta_1_2", "pm25_roll_mean_3h", "pm25_roll_std_3h"], SPEC)
    assert _col(out, "pm25_lag_1") == [None, 1, 2, 4, 8]
    assert _col(out, "pm25_delta_1_2") == [None, None, 1, 2, 4]
    means = _col(out, "pm25_roll_mean_3h")
    assert means[0] is None and means[1:] == pytest.approx([1, 1.5, 7 / 3, 14 / 3])
    assert _col(out, "pm25_roll_std_3h") == pytest.approx([0, 0, 0.707107, 1.527525, 3.055050], abs=1e-6)


def test_second_series_starts_fresh(spark):
    a = series_df(spark, [1, 2, 4], station_id=1)
    b = series_df(spark, [100, 200, 300], station_id=2)
    out = features.select_features(a.unionByName(b), ["pm25_lag_1", "pm25_roll_mean_3h", "pm25_roll_std_3h"], SPEC)
    first_b = out.filter("station_id = 2").orderBy("ts").first()
    assert first_b.pm25_lag_1 is None and first_b.pm25_roll_mean_3h is None and first_b.pm25_roll_std_3h == 0.0


def test_feature_table_column_order_and_count(spark):
    panel = series_df(spark, list(range(10)))
    table = features.build_features(panel)
    assert table.columns == feature_table_columns()
    assert len(table.columns) == 56 and len(model_feature_columns()) == 49


def test_past_only_law(spark):
    """Changing the target at hour t changes no feature at or before t, except the target itself."""
    values = [float(v) for v in range(200)]
    changed = list(values)
    changed[180] = -999.0
    a = features.build_features(series_df(spark, values)).orderBy("ts").collect()
    b = features.build_features(series_df(spark, changed)).orderBy("ts").collect()
    for i in range(181):
        ra, rb = a[i].asDict(), b[i].asDict()
        ra.pop("pm2_5"), rb.pop("pm2_5")
        assert ra == rb, i
    assert a[181] != b[181]


def test_pressure_tendency(spark):
    panel = series_df(spark, [1000, 1002, 1005], column="surface_pressure")
    out = features.select_features(panel, ["pressure_lag1", "pressure_lag2", "pressure_delta"])
    rows = out.orderBy("ts").collect()
    assert [r.pressure_lag1 for r in rows] == [None, 1000, 1002]
    assert [r.pressure_delta for r in rows] == [None, None, 2]


def test_single_window_pass_plan(spark):
    """All series windows share one exchange: no more than one shuffle by station."""
    panel = series_df(spark, list(range(30))).repartition(4)
    plan = features.build_features(panel)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(station_id") <= 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
