import pytest
from pyspark.sql import functions as F

from panelcast.functions import physics
from panelcast.functions.time import local_hour, local_weekday, on_whole_hour
from helpers import hour


def test_calendar_in_local_zone(spark):
    # 2024-01-05 23:00 UTC is Saturday 06:00 in Asia/Ho_Chi_Minh.
    df = spark.createDataFrame([(1,)], "x int").select(F.timestamp_micros(F.lit(1704495600 * 1_000_000)).alias("ts"))
    cols = physics.cyclic_time("ts", "Asia/Ho_Chi_Minh")
    row = df.select(
        cols["sin_hour"].alias("sin_hour"),
        physics.weekend_flag("ts", "Asia/Ho_Chi_Minh").alias("wk"),
        local_hour("ts", "Asia/Ho_Chi_Minh").alias("h"),
        local_weekday("ts", "Asia/Ho_Chi_Minh").alias("d"),
    ).first()
    assert row.h == 6 and row.d == 5 and row.wk == 1
    assert row.sin_hour == pytest.approx(1.0)


def test_calendar_ignores_session_zone(spark):
    df = spark.createDataFrame([(hour(h),) for h in range(0, 200, 7)], "ts timestamp")
    expr = [local_hour("ts", "Europe/Berlin").alias("h"), local_weekday("ts", "Europe/Berlin").alias("d")]
    before = df.select(*expr).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(*expr).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_weekend_law_48_of_168(spark):
    df = spark.createDataFrame([(hour(h),) for h in range(168)], "ts timestamp")
    assert df.select(F.sum(physics.weekend_flag("ts", "Asia/Ho_Chi_Minh"))).first()[0] == 48


def test_stagnation(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (2.0,), (None,)], "wind_speed_10m double")
    out = [r[0] for r in df.select(physics.stagnation()).collect()]
    assert out[0] == pytest.approx(1e8) and out[1] == pytest.approx(1e8)
    assert out[2] == pytest.approx(0.5) and out[3] is None


def test_wind_components(spark):
    df = spark.createDataFrame([(10.0, 90.0), (3.0, None)], "wind_speed_10m double, wind_direction_10m double")
    rows = df.select(*[c.alias(k) for k, c in physics.wind_components().items()]).collect()
    assert rows[0].wind_u == pytest.approx(-10.0) and abs(rows[0].wind_v) < 1e-12
    assert rows[1].wind_u is None


def test_alert_classification_of_values(spark):
    df = spark.createDataFrame([(35.39,), (35.4,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(physics.is_bad(F.col("v"), 35.4)).collect()] == [0, 1, 0, 0]


def test_on_whole_hour(spark):
    df = spark.createDataFrame([(hour(1),), (hour(1 + 1 / 60),), (hour(2) ,)], "ts timestamp")
    assert [r[0] for r in df.select(on_whole_hour("ts")).collect()] == [True, False, True]
