"""Approximate monitoring aggregates for large panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import KEY, TARGET, TIME, Span
from panelcast.functions.time import on_whole_hour, utc_date, within
from panelcast.operators import panel
from panelcast.sources.tables import read_table


def approx_pm25_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trusted PM2.5 per station.

    Rank error is below n / 10000, inside the 1% allowance; each value is one
    of the station's inputs. n is exact.
    """
    deduped = panel.dedupe_readings(read_table(spark, tables_dir, "panel_readings")).filter(F.col(TARGET).isNotNull())
    q = F.percentile_approx(TARGET, [0.5, 0.9, 0.99], 10000)
    out = deduped.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(KEY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_reporting_stations(spark: SparkSession, tables_dir: str, span: Span = Span()) -> DataFrame:
    """Approximate distinct stations reporting each UTC day (HyperLogLog++, 1% relative error)."""
    rows = read_table(spark, tables_dir, "panel_readings").filter(on_whole_hour(TIME) & within(TIME, span.start_micros, span.end_micros))
    return rows.groupBy(utc_date(TIME).alias("day")).agg(F.approx_count_distinct(KEY, 0.01).alias("stations"))
