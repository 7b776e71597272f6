"""Features made while gaps are filled, against those of the filled panel."""

from pyspark.sql import functions as F

from helpers import hour, reading, readings_df, stations_df
from panelcast.config import FeatureSpec, Span
from panelcast.operators import features, panel

SPEC = FeatureSpec(lags=(1, 2, 30), windows=(24, 3))
SPAN = Span(hour(0), hour(39))


def test_same_features_as_windows_over_the_filled_panel(spark):
    """Station 2 has no target, station 3 one value throughout, station 4 values far from 0 but near each other."""
    rows = [reading(1, h, float(h * h % 17), surface_pressure=1000.0 + h % 5) for h in range(0, 40, 3)]
    rows += [reading(2, 5, None), *[reading(3, h, 0.1) for h in range(0, 40, 7)], *[reading(4, h, 1e6 + h % 3) for h in range(40)]]
    grid = panel.hourly_backbone(readings_df(spark, rows), stations_df(spark, [(1, "a"), (3, "b")]), SPAN)
    found = features.filled_features(grid, SPEC, {"later": -2})
    filled = panel.interpolate_linear(grid).select(*panel.PANEL_COLUMNS)
    expected = features.build_features(filled, SPEC)
    assert found.columns == [*expected.columns, "later"]
    a, b = (t.orderBy("station_id", "ts").collect() for t in (found, expected))
    assert len(a) == len(b) == 160
    for x, y in zip(a, b, strict=True):
        for c in expected.columns:
            assert x[c] == y[c], (c, x.station_id, x.ts)
    later = filled.select("station_id", "ts", F.lead("pm2_5", 2).over(features.series_window()).alias("later")).orderBy("station_id", "ts")
    assert [r.later for r in a] == [r.later for r in later.collect()]


def test_the_panel_moves_once(spark):
    """Readings are gathered by station; their features need no other shuffle of the panel."""
    grid = panel.hourly_backbone(readings_df(spark, [reading(1, 0, 1.0)]), stations_df(spark, [(1, "a")]), SPAN)
    plan = features.filled_features(grid, SPEC)._jdf.queryExecution().executedPlan().toString()
    after = plan[: plan.index("FlatMapGroupsInArrow")]
    assert "Exchange" not in after and "Window" not in after
