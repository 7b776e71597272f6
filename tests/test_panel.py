from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.config import Span
from panelcast.operators import panel
from helpers import T0, naive, reading, readings_df, series_df, stations_df

SMALL = Span(T0, T0 + timedelta(hours=3))


def _values(df, column="pm2_5"):
    return [r[column] for r in df.orderBy("station_id", "ts").collect()]


def test_interpolate_linear_fills_interior_and_edges(spark):
    grid = series_df(spark, [None, 10, None, None, 40, None])
    assert _values(panel.interpolate_linear(grid)) == [10, 10, 20, 30, 40, 40]


def test_fill_carry_forward_then_back(spark):
    grid = series_df(spark, [None, 10, None, None, 40, None])
    assert _values(panel.fill_carry(grid)) == [10, 10, 10, 10, 40, 40]


def test_fill_never_crosses_stations(spark):
    a = series_df(spark, [1, None, 3], station_id=1)
    b = series_df(spark, [None, None, None], station_id=2)
    out = panel.interpolate_linear(a.unionByName(b)).orderBy("station_id", "ts").collect()
    assert [r.pm2_5 for r in out] == [1, 2, 3, None, None, None]


def test_carry_after_interpolation_changes_nothing(spark):
    grid = series_df(spark, [None, 5, None, 9, None, None, 2])
    once = panel.interpolate_linear(grid)
    assert _values(panel.fill_carry(once)) == _values(once)


def test_backbone_small_grid(spark):
    # Grid 00:00 to 03:00; readings at 00:00, 00:30 and 03:00.
    rows = [reading(1, 0, pm=1.0), reading(1, 0.5, pm=2.0), reading(1, 3, pm=4.0)]
    out = panel.hourly_backbone(readings_df(spark, rows), stations_df(spark, [(1, " Alpha ")]), SMALL)
    got = out.orderBy("ts").collect()
    assert [r.pm2_5 for r in got] == [1.0, None, None, 4.0]
    assert {r.city for r in got} == {"alpha"}


def test_backbone_unlisted_station_and_empty_station(spark):
    # Station 2 has only an off-hour reading: it still gets every grid hour.
    rows = [reading(1, 1, pm=1.0), reading(2, 1.25, pm=2.0)]
    out = panel.hourly_backbone(readings_df(spark, rows), stations_df(spark, [(1, "a")]), SMALL)
    assert out.count() == 2 * SMALL.hours
    assert out.filter("station_id = 2").filter(F.col("pm2_5").isNotNull()).count() == 0
    assert out.filter("station_id = 2").select("city").distinct().first()[0] is None


def test_dedupe_latest_delivery_and_greatest_value(spark):
    rows = [
        reading(1, 1, pm=5.0, received_h=2, city="B"),
        reading(1, 1, pm=7.0, received_h=3, city=" b "),
        reading(1, 1, pm=6.0, received_h=3, city="a"),
        reading(1, 1, pm=None, received_h=3, city="c"),
        reading(1, 2, pm=float("nan"), received_h=3),
        reading(1, 2, pm=1.0, received_h=2),
    ]
    out = {r.ts: r for r in panel.dedupe_readings(readings_df(spark, rows)).collect()}
    assert out[naive(1)].pm2_5 == 7.0 and out[naive(1)].city == "a"
    assert out[naive(1)].received_at == naive(3)
    assert out[naive(2)].pm2_5 is None  # the latest delivery was NaN, which counts as null


def test_dedupe_copies_change_nothing(spark):
    rows = [reading(1, h, pm=float(h), received_h=h + 1) for h in range(5)] + [reading(2, 3, pm=-1.0)]
    base = sorted(panel.dedupe_readings(readings_df(spark, rows)).collect())
    doubled = sorted(panel.dedupe_readings(readings_df(spark, rows + rows[::-1])).collect())
    assert base == doubled


def test_rejected_reasons(spark):
    rows = [reading(1, 0.5), reading(1, -1), reading(1, 0)]
    reasons = sorted(r.reason for r in panel.rejected_readings(readings_df(spark, rows), SMALL).collect())
    assert reasons == ["off_hour", "out_of_span"]


def test_gap_runs(spark):
    grid = series_df(spark, [None, 1, None, None, 2, None], start_h=0)
    span = Span(T0, T0 + timedelta(hours=5))
    runs = sorted((r.hours, r.edge) for r in panel.gap_runs(grid, span).collect())
    assert runs == [(1, "leading"), (1, "trailing"), (2, "interior")]
    whole = panel.gap_runs(series_df(spark, [None] * 6), span).collect()
    assert [(r.hours, r.edge) for r in whole] == [(6, "whole")]


def test_quality_report_counts(spark):
    rows = [reading(1, 0, pm=1.0), reading(1, 0, pm=1.0), reading(1, 1, pm=-1.0, received_h=40), reading(1, 1, pm=2.0, received_h=2),
            reading(1, 1.5, pm=None), reading(1, 9, pm=float("nan"))]
    r = panel.quality_report(readings_df(spark, rows), SMALL).first()
    assert (r.raw_rows, r.exact_repeats, r.off_hour, r.out_of_span) == (6, 1, 1, 1)
    assert (r.hours_present, r.hours_missing, r.resent_hours) == (2, 2, 1)
    assert (r.late_rows, r.null_pm25, r.negative_pm25) == (1, 2, 1)


@pytest.mark.parametrize("reverse", [False, True])
def test_interpolation_ignores_row_order(spark, reverse):
    values = [None, 3, None, 7, None, None, 1, None]
    grid = series_df(spark, values)
    shuffled = grid.orderBy(F.col("ts").desc() if reverse else F.rand(7)).repartition(3)
    assert _values(panel.interpolate_linear(shuffled)) == _values(panel.interpolate_linear(grid))


def test_city_tags_lose_all_outer_white_space(spark):
    tags = spark.createDataFrame([("\t New York\n",)], "city string")
    assert tags.select(panel.normalized_city("city")).first()[0] == "new york"


def test_readings_move_once_to_be_repaired(spark, capsys):
    panel.repaired_panel(readings_df(spark, []), stations_df(spark, [])).explain()
    plan = capsys.readouterr().out
    assert plan.index("Union") < plan.index("Exchange")  # readings and grid are brought together by station, and stay there


def test_measures_of_a_series_are_handed_over_as_one_array(spark, capsys):
    panel.interpolate_linear(series_df(spark, [1, None, 3])).explain()
    handed = capsys.readouterr().out.split("fill(")[1].split(")")[0]
    assert "_values" in handed and "pm2_5" not in handed
