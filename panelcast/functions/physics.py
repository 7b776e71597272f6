"""Row-wise calendar and physical features.

All are built-in column expressions, so they stay inside whole-stage code
generation. Nulls propagate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import STAGNATION_EPS
from panelcast.functions.time import local_hour, local_month, local_weekday

TWO_PI = 2.0 * math.pi


def cyclic_time(ts: str, tz: str) -> dict[str, Column]:
    """Sine and cosine of local hour (of 24), month (of 12) and weekday (of 7)."""
    h = local_hour(ts, tz)
    m = local_month(ts, tz)
    d = local_weekday(ts, tz)
    return {
        "sin_hour": F.sin(F.lit(TWO_PI) * h / F.lit(24.0)),
        "cos_hour": F.cos(F.lit(TWO_PI) * h / F.lit(24.0)),
        "sin_month": F.sin(F.lit(TWO_PI) * m / F.lit(12.0)),
        "cos_month": F.cos(F.lit(TWO_PI) * m / F.lit(12.0)),
        "sin_dow": F.sin(F.lit(TWO_PI) * d / F.lit(7.0)),
        "cos_dow": F.cos(F.lit(TWO_PI) * d / F.lit(7.0)),
    }


def weekend_flag(ts: str, tz: str) -> Column:
    """1 on a local Saturday or Sunday, else 0."""
    return (local_weekday(ts, tz) >= 5).cast("int")


def heat_humidity(temperature: str = "temperature_2m", humidity: str = "relative_humidity_2m") -> Column:
    """Temperature times relative humidity in percent."""
    return F.col(temperature) * F.col(humidity)


def stagnation(speed: str = "wind_speed_10m", eps: float = STAGNATION_EPS) -> Column:
    """1 / (max(speed, 0) + eps); a null speed stays null."""
    v = F.col(speed)
    floored = F.when(v < 0, F.lit(0.0)).otherwise(v)
    return F.lit(1.0) / (floored + F.lit(eps))


def wind_components(speed: str = "wind_speed_10m", direction: str = "wind_direction_10m") -> dict[str, Column]:
    """East-west and north-south components of a wind given as speed and direction in degrees."""
    theta = F.radians(F.col(direction))
    v = F.col(speed)
    return {"wind_u": -v * F.sin(theta), "wind_v": -v * F.cos(theta)}


def dewpoint_depression(temperature: str = "temperature_2m", dew_point: str = "dew_point_2m") -> Column:
    return F.col(temperature) - F.col(dew_point)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that comparisons behave as in the source data's intent."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_bad(value: Column, threshold: float) -> Column:
    """1 when a value reaches the alert threshold; null and NaN are never bad."""
    return F.when(~F.isnan(value) & (value >= F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))
