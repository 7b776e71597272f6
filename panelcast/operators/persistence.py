"""Naive persistence forecast: next hour equals this hour, within each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import KEY, TARGET, TIME


def persistence_forecast(panel: DataFrame, target: str = TARGET) -> DataFrame:
    """One row per station-hour that has an earlier hour: y and the previous hour's value."""
    w = Window.partitionBy(KEY).orderBy(TIME)
    return (
        panel.select(
            KEY,
            TIME,
            F.col(target).alias("y"),
            F.lag(target, 1).over(w).alias("pred"),
            F.lag(TIME, 1).over(w).alias("_prev"),
        )
        .filter(F.col("_prev").isNotNull())
        .drop("_prev")
    )


def persistence_error(pairs: DataFrame, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Count, RMSE and MAE of the persistence forecast per group."""
    e = F.col("pred") - F.col("y")
    return (
        pairs.filter(F.col("y").isNotNull() & F.col("pred").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(F.abs(e)).alias("mae"),
        )
    )
