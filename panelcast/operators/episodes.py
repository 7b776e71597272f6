"""Days and hours with unhealthy air, and who warned of them.

A computed value that lies within ``TOLERANCE`` of the limit counts as at it, so
that the order of additions never decides whether air was unhealthy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import ALERT_THRESHOLD, CITY, DEFAULT_TZ, HOUR_MICROS, KEY, TARGET, TIME
from panelcast.functions.time import local_day_number, micros
from panelcast.operators.features import series_window
from panelcast.operators.panel import normalized_city

TOLERANCE = 1e-9


def reaches(value: Column, limit: float) -> Column:
    return value >= F.lit(limit - TOLERANCE)


def exceedance_days(readings: DataFrame, stations: DataFrame, limit: float = ALERT_THRESHOLD) -> DataFrame:
    """Mean and greatest PM2.5 of each city and local calendar day, and whether the mean reaches the limit.

    ``readings`` has one row per station and hour; every reading counts once.
    Days are those of the station's own zone. Readings are summed up by station
    first, so a city with most of the stations is no burden to one task.
    """
    places = stations.select(KEY, normalized_city(CITY).alias(CITY), F.col("tz"))
    known = readings.filter(F.col(TARGET).isNotNull()).select(KEY, TIME, TARGET).join(places, KEY, "left")
    day = F.date_from_unix_date(local_day_number(TIME, F.coalesce("tz", F.lit(DEFAULT_TZ))).cast("int"))
    by_station = known.groupBy(CITY, day.alias("day"), KEY).agg(F.count("*").alias("n"), F.sum(TARGET).alias("total"), F.max(TARGET).alias("top"))
    days = by_station.groupBy(CITY, "day").agg(
        F.count("*").alias("stations"), F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_pm25"), F.max("top").alias("max_pm25")
    )
    return days.withColumn("exceeds", reaches(F.col("mean_pm25"), limit))


def unhealthy_hours(panel: DataFrame, limit: float = ALERT_THRESHOLD) -> DataFrame:
    """The unhealthy hours of a gap-free panel, each with the start of its episode and whether the next hour belongs to it too."""
    w = series_window()
    bad = F.coalesce(reaches(F.col(TARGET), limit), F.lit(False))
    marked = panel.select(KEY, TIME, TARGET, bad.alias("bad"))
    first = F.when(F.col("bad") & ~F.lag("bad", 1, False).over(w), F.col(TIME))
    marked = marked.select("*", first.alias("first"), F.lead("bad", 1, False).over(w).alias("goes_on"))
    return marked.withColumn("starts", F.last("first", ignorenulls=True).over(w)).filter("bad").select(KEY, TIME, TARGET, "starts", "goes_on")


def warned_episodes(panel: DataFrame, forecasts: DataFrame, limit: float = ALERT_THRESHOLD) -> DataFrame:
    """Each unbroken run of unhealthy hours of a station with each forecast model: its forecasts in time, warnings and lead.

    A forecast is in time if it was issued before the episode began and is meant
    for a moment from its first to its last hour. Forecasts meet the one hour
    that they are meant for, never a whole episode. The names of the models, a
    short list, are read first.
    """
    hours = unhealthy_hours(panel, limit)
    episodes = hours.groupBy(KEY, "starts").agg(F.max(TIME).alias("ends"), F.count("*").alias("hours"), F.max(TARGET).alias("peak"))
    hour = F.timestamp_micros(micros("target_ts") - F.pmod(micros("target_ts"), F.lit(HOUR_MICROS)))
    value = F.nanvl("pm2_5_pred", F.lit(None).cast("double"))
    meant = forecasts.select(KEY, "model", "issued_at", "target_ts", value.alias("value"), hour.alias(TIME)).filter("value IS NOT NULL")
    early = meant.join(hours, [KEY, TIME]).filter((F.col("issued_at") < F.col("starts")) & (F.col("goes_on") | (F.col("target_ts") == F.col(TIME))))
    warns = F.col("value") >= limit
    told = early.groupBy(KEY, "starts", F.col("model").alias("by")).agg(
        F.count("*").alias("in_time"), F.count_if(warns).alias("warnings"), F.min(F.when(warns, F.col("issued_at"))).alias("warned_at")
    )
    names = [F.lit(r["model"]).cast("string") for r in forecasts.select("model").distinct().collect()]
    asked = episodes.withColumn("model", F.explode(F.array(*names).cast("array<string>")))
    same = (asked[KEY] == told[KEY]) & (asked["starts"] == told["starts"]) & asked["model"].eqNullSafe(told["by"])
    lead = (micros(asked["starts"]) - micros("warned_at")) / F.lit(float(HOUR_MICROS))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("in_time", "warnings")]
    return asked.join(told, same, "left").select(asked[KEY], asked["starts"], asked["model"], "ends", "hours", "peak", *counts, lead.alias("lead_h"))
