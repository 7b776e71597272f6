"""Forecasting features over a gap-free hourly panel.

All window features of a station share one window specification, so the whole
table is one shuffle by station, one sort and one window pass. Offsets count
rows; they equal hours because the panel is complete. Where gaps are filled first,
``past_columns`` makes the same features from each filled series, so that the panel
is neither moved nor sorted again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import CITY, KEY, PRESSURE_COLUMNS, TARGET, TIME, FeatureSpec, copied_measures, feature_table_columns
from panelcast.functions import physics
from panelcast.operators.panel import interpolate_linear

DEFAULT_SPEC = FeatureSpec()


def series_window() -> Window:
    return Window.partitionBy(KEY).orderBy(TIME)


def calendar_columns(tz: str) -> dict[str, Column]:
    cols = physics.cyclic_time(TIME, tz)
    cols["is_weekend"] = physics.weekend_flag(TIME, tz)
    return cols


def physical_columns() -> dict[str, Column]:
    cols = {"heat_humidity": physics.heat_humidity(), "stagnation": physics.stagnation()}
    cols.update(physics.wind_components())
    cols["dewpoint_depression"] = physics.dewpoint_depression()
    return cols


def pressure_columns(column: str = "surface_pressure") -> dict[str, Column]:
    w = series_window()
    lag1 = F.lag(column, 1).over(w)
    lag2 = F.lag(column, 2).over(w)
    return {"pressure_lag1": lag1, "pressure_lag2": lag2, "pressure_delta": lag1 - lag2}


def lag_columns(lags, column: str = TARGET) -> dict[str, Column]:
    w = series_window()
    return {f"pm25_lag_{k}": F.lag(column, k).over(w) for k in sorted(lags)}


def delta_columns(lags, column: str = TARGET) -> dict[str, Column]:
    """Differences of adjacent sorted lags; the current value never enters."""
    w = series_window()
    ks = sorted(lags)
    return {f"pm25_delta_{a}_{b}": F.lag(column, a).over(w) - F.lag(column, b).over(w) for a, b in zip(ks, ks[1:])}


def rolling_columns(windows, column: str = TARGET) -> dict[str, Column]:
    """Mean and sample standard deviation of the previous n rows, current row excluded.

    The mean is null without a non-null value; the deviation is 0 with fewer
    than two.
    """
    out = {}
    for n in windows:
        frame = series_window().rowsBetween(-n, -1)
        out[f"pm25_roll_mean_{n}h"] = F.avg(column).over(frame)
        out[f"pm25_roll_std_{n}h"] = F.coalesce(F.stddev_samp(column).over(frame), F.lit(0.0))
    return out


def feature_expressions(spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, Column]:
    cols: dict[str, Column] = {}
    cols.update(calendar_columns(spec.tz))
    cols.update(physical_columns())
    cols.update(pressure_columns())
    cols.update(lag_columns(spec.lags))
    cols.update(delta_columns(spec.lags))
    cols.update(rolling_columns(spec.windows))
    return cols


def _back(series: pa.Array, hours: int) -> pa.Array:
    """The value so many rows earlier, or later if ``hours`` is negative."""
    n = len(series)
    gap = pa.nulls(min(abs(hours), n), series.type)
    parts = [gap, series.slice(0, max(n - hours, 0))] if hours >= 0 else [series.slice(min(-hours, n)), gap]
    return pa.concat_arrays(parts)


def _rolling(series: pa.Array, windows: tuple[int, ...]) -> dict[str, pa.Array]:
    """``rolling_columns`` of a filled series, which has all its values or none."""
    n = len(series)
    if series.null_count:
        return {f"pm25_roll_{kind}_{w}h": pa.nulls(n, series.type) if kind == "mean" else pa.array(np.zeros(n)) for w in windows for kind in ("mean", "std")}
    values, out = series.to_numpy(), {}
    for w in windows:
        total, mean, squares, count = np.zeros(n), np.zeros(n), np.zeros(n), np.minimum(np.arange(n), w)
        # oldest value first, by the steps of Spark's own aggregates, so that both give the same digits
        for k in range(min(w, n - 1), 0, -1):
            value = values[:-k]
            total[k:] += value
            off = value - mean[k:]
            step = off / (count[k:] - k + 1)
            mean[k:] += step
            squares[k:] += off * (off - step)
        out[f"pm25_roll_mean_{w}h"] = pa.array(total / np.maximum(count, 1), mask=count == 0)
        out[f"pm25_roll_std_{w}h"] = pa.array(np.sqrt(squares / np.maximum(count - 1, 1)))
    return out


def past_columns(filled: dict[str, pa.Array], spec: FeatureSpec, moved: dict[str, int]) -> dict[str, pa.Array]:
    """The features of one filled series that look at other hours than their own.

    ``moved`` names more columns that hold the target of so many hours earlier, or later if negative.
    """
    target, pressure, lags = filled[TARGET], [_back(filled["surface_pressure"], k) for k in (1, 2)], sorted(spec.lags)
    back = {k: _back(target, k) for k in {*lags, *moved.values()}}
    out = dict(zip(PRESSURE_COLUMNS, [*pressure, pc.subtract(*pressure)], strict=True))
    out |= {f"pm25_lag_{k}": back[k] for k in lags} | {c: back[k] for c, k in moved.items()}
    out |= {f"pm25_delta_{a}_{b}": pc.subtract(back[a], back[b]) for a, b in zip(lags, lags[1:])}
    return out | _rolling(target, spec.windows)


def filled_features(grid: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, moved: dict[str, int] | None = None) -> DataFrame:
    """The feature table of a grid with gaps, and the columns of ``moved`` (see ``past_columns``)."""
    moved = moved or {}
    derived = (*PRESSURE_COLUMNS, *spec.lag_columns(), *spec.delta_columns(), *spec.rolling_columns(), *moved)
    series = interpolate_linear(grid, derived=derived, derive=lambda filled: past_columns(filled, spec, moved))
    alone = calendar_columns(spec.tz) | physical_columns()
    return series.select(*[alone[c].alias(c) if c in alone else F.col(c) for c in (*feature_table_columns(spec), *moved)])


def build_features(panel: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The full feature table, warm-up rows kept with their nulls, in a fixed column order."""
    exprs = feature_expressions(spec)
    base = [F.col(c) for c in (KEY, TIME, CITY, *copied_measures())]
    ordered = [c for c in feature_table_columns(spec) if c in exprs]
    return panel.select(*base, *[exprs[c].alias(c) for c in ordered])


def select_features(panel: DataFrame, names: list[str], spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Only the key and the named feature columns."""
    exprs = feature_expressions(spec)
    return panel.select(KEY, TIME, *[exprs[n].alias(n) for n in names])
