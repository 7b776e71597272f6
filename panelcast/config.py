"""Names and defaults shared by every job.

The panel is a long table with one row per (station_id, ts). Every operator
takes its key, time and target columns from here unless told otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

KEY = "station_id"
TIME = "ts"
TARGET = "pm2_5"
CITY = "city"

# The ten weather measures and four pollutant measures of the hourly feeds,
# in the order the feeds list them.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "precipitation",
    "cloud_cover",
    "boundary_layer_height",
    "shortwave_radiation",
)
AIR_MEASURES = ("pm2_5", "pm10", "nitrogen_dioxide", "ozone")
MEASURES = WEATHER_MEASURES + AIR_MEASURES

# Pollutants other than the target are never model inputs.
NON_FEATURE_POLLUTANTS = ("pm10", "nitrogen_dioxide", "ozone")

DEFAULT_TZ = "Asia/Ho_Chi_Minh"
DEFAULT_LAGS = (1, 2, 3, 6, 12, 24, 48, 72, 168)
DEFAULT_WINDOWS = (3, 6, 12, 24)
DEFAULT_REFERENCE_CITY = "lacvien"
ALERT_THRESHOLD = 35.4
STAGNATION_EPS = 1e-8
SCALER_STD_FLOOR = 1e-8
METRIC_EPS = 1e-8

# Observation span of the landed panel, both ends included.
SPAN_START = datetime(2024, 3, 1, 0, 0, tzinfo=timezone.utc)
SPAN_END = datetime(2024, 4, 30, 23, 0, tzinfo=timezone.utc)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def epoch_micros(t: datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    if t.tzinfo is None:
        raise ValueError("span bounds must carry a time zone")
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@dataclass(frozen=True)
class Span:
    """An hourly grid from start to end, both included."""

    start: datetime = SPAN_START
    end: datetime = SPAN_END

    @classmethod
    def of_micros(cls, start: int, end: int) -> Span:
        """The grid between two instants given in microseconds since 1970."""
        return cls(*(datetime.fromtimestamp(us / 1_000_000, timezone.utc) for us in (start, end)))

    @property
    def start_micros(self) -> int:
        return epoch_micros(self.start)

    @property
    def end_micros(self) -> int:
        return epoch_micros(self.end)

    @property
    def hours(self) -> int:
        return (self.end_micros - self.start_micros) // HOUR_MICROS + 1


@dataclass(frozen=True)
class FeatureSpec:
    """Which lag and rolling-window features to build, and in which zone."""

    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS
    tz: str = DEFAULT_TZ

    def lag_columns(self) -> list[str]:
        return [f"pm25_lag_{k}" for k in sorted(self.lags)]

    def delta_columns(self) -> list[str]:
        ks = sorted(self.lags)
        return [f"pm25_delta_{a}_{b}" for a, b in zip(ks, ks[1:])]

    def rolling_columns(self) -> list[str]:
        out = []
        for n in self.windows:
            out += [f"pm25_roll_mean_{n}h", f"pm25_roll_std_{n}h"]
        return out


CALENDAR_COLUMNS = ("sin_hour", "cos_hour", "sin_month", "cos_month", "sin_dow", "cos_dow")
PHYSICAL_COLUMNS = ("heat_humidity", "stagnation", "wind_u", "wind_v", "dewpoint_depression")
PRESSURE_COLUMNS = ("pressure_lag1", "pressure_lag2", "pressure_delta")


def copied_measures() -> list[str]:
    """Measures carried into the feature table (wind direction is replaced by its components)."""
    return [m for m in MEASURES if m != "wind_direction_10m"]


def feature_table_columns(spec: FeatureSpec = FeatureSpec()) -> list[str]:
    """Column order of the feature table."""
    return (
        [KEY, TIME, CITY]
        + copied_measures()
        + list(CALENDAR_COLUMNS)
        + ["is_weekend"]
        + list(PHYSICAL_COLUMNS)
        + list(PRESSURE_COLUMNS)
        + spec.lag_columns()
        + spec.delta_columns()
        + spec.rolling_columns()
    )


def model_feature_columns(spec: FeatureSpec = FeatureSpec()) -> list[str]:
    """Feature-table columns that are model inputs, in order (49 with the defaults)."""
    excluded = {KEY, TIME, CITY, TARGET, *NON_FEATURE_POLLUTANTS}
    return [c for c in feature_table_columns(spec) if c not in excluded]
