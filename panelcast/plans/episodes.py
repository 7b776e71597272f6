"""Jobs on unhealthy air: days over the limit by city, and forecasts that warned of episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import episodes
from panelcast.plans.ingest import DEDUPE_PANEL_READINGS_SQL, REPAIRED_TARGET_SQL, cache_panel, dedupe_panel_readings
from panelcast.sources.tables import read_table


def city_exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily mean PM2.5, and the days on which it reaches the 24-hour limit."""
    return episodes.exceedance_days(dedupe_panel_readings(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def episode_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every unhealthy episode of a station, whether each forecast model warned of it, and how early."""
    return episodes.warned_episodes(cache_panel(spark, tables_dir), read_table(spark, tables_dir, "forecasts"))


# DuckDB statements over the landed tables, stating independently what the jobs return.
CITY_EXCEEDANCE_DAYS_SQL = (
    f"WITH d AS ({DEDUPE_PANEL_READINGS_SQL}), "
    "p AS (SELECT d.station_id, d.pm2_5, lower(trim(s.city)) AS city, (d.ts AT TIME ZONE coalesce(s.tz, 'Asia/Ho_Chi_Minh'))::DATE AS day "
    "FROM d LEFT JOIN stations s USING (station_id) WHERE d.pm2_5 IS NOT NULL) "
    "SELECT city, day, count(DISTINCT station_id)::BIGINT AS stations, count(*)::BIGINT AS readings, avg(pm2_5) AS mean_pm25, "
    "max(pm2_5) AS max_pm25, avg(pm2_5) >= 35.4 - 1e-9 AS exceeds FROM p GROUP BY city, day"
)
EPISODE_WARNINGS_SQL = (
    f"WITH f AS ({REPAIRED_TARGET_SQL}), "
    "u AS (SELECT station_id, ts, y, epoch_us(ts) // 3600000000 - row_number() OVER (PARTITION BY station_id ORDER BY ts) AS run FROM f WHERE y >= 35.4 - 1e-9), "
    "e AS (SELECT station_id, min(ts) AS starts, max(ts) AS ends, count(*)::BIGINT AS hours, max(y) AS peak FROM u GROUP BY station_id, run), "
    "m AS (SELECT DISTINCT model FROM forecasts) "
    "SELECT e.station_id, e.starts, m.model, any_value(e.ends) AS ends, any_value(e.hours) AS hours, any_value(e.peak) AS peak, "
    "count(c.forecast_id)::BIGINT AS in_time, count(*) FILTER (WHERE c.pm2_5_pred >= 35.4)::BIGINT AS warnings, "
    "(epoch_us(e.starts) - min(epoch_us(c.issued_at)) FILTER (WHERE c.pm2_5_pred >= 35.4)) / 3600000000.0::DOUBLE AS lead_h "
    "FROM e CROSS JOIN m LEFT JOIN (SELECT * FROM forecasts WHERE pm2_5_pred IS NOT NULL AND NOT isnan(pm2_5_pred)) c "
    "ON c.station_id = e.station_id AND c.model IS NOT DISTINCT FROM m.model AND c.target_ts BETWEEN e.starts AND e.ends AND c.issued_at < e.starts "
    "GROUP BY e.station_id, e.starts, m.model"
)
