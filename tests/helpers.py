"""Small builders shared by the tests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

from panelcast.config import MEASURES
from panelcast.sources.tables import PANEL_READINGS, STATIONS

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def hour(h: float) -> datetime:
    return T0 + timedelta(hours=h)


def reading(station_id, h, pm=None, received_h=None, city="alpha", **measures):
    """One panel_readings row; measures default to null, pm2_5 given by ``pm``."""
    values = {m: measures.get(m) for m in MEASURES}
    values["pm2_5"] = pm
    ts = hour(h)
    recv = hour(received_h if received_h is not None else h + 0.5)
    return (station_id, ts, *[values[m] for m in MEASURES], city, recv)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, PANEL_READINGS)


def stations_df(spark, rows):
    """rows: (station_id, city) pairs."""
    full = [(sid, f"CODE{sid}", city, f"Station {sid}", 10.0, 100.0, None, 5.0, T0) for sid, city in rows]
    return spark.createDataFrame(full, STATIONS)


def series_df(spark, values, station_id=1, column="pm2_5", start_h=0):
    """A gap-free hourly series of one column for one station."""
    schema = T.StructType(
        [T.StructField("station_id", T.LongType()), T.StructField("ts", T.TimestampType()), T.StructField("city", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    )
    rows = []
    for i, v in enumerate(values):
        vals = {m: None for m in MEASURES}
        vals[column] = None if v is None else float(v)
        rows.append((station_id, hour(start_h + i), "alpha", *[vals[m] for m in MEASURES]))
    return spark.createDataFrame(rows, schema)


def naive(h: float) -> datetime:
    """The hour as collected from a UTC session (naive datetime)."""
    return hour(h).replace(tzinfo=None)
