"""Ingest jobs: the landed panel cache and the landed feed responses to a
validated, gap-free hourly panel, plus the checks that come with them.

Each job takes the folder holding the landed tables. Jobs that store tables
write under the session's shared checkpoint folder, or under ``out_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.config import CITY, DEFAULT_TZ, KEY, MEASURES, TIME
from panelcast.operators import panel, payloads, persistence
from panelcast.sources.store import job_folder, read_stored, write_partitions
from panelcast.sources.tables import read_table

PANEL_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampType()), T.StructField(CITY, T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)


def _readings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "panel_readings"), read_table(spark, tables_dir, "stations")


def dedupe_panel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one trusted reading per station and hour, latest delivery winning."""
    readings, _ = _readings(spark, tables_dir)
    return panel.dedupe_readings(readings)


def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of the cache path on the hourly grid, gaps not yet filled, as a lazy plan."""
    readings, stations = _readings(spark, tables_dir)
    return panel.hourly_backbone(readings, stations)


def hourly_grid_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station of the cache on the complete hourly grid, missing hours null."""
    return hourly_grid(spark, tables_dir).select(*panel.PANEL_COLUMNS)


def interpolate_gaps_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gridded cache panel with every gap filled on a straight line."""
    readings, stations = _readings(spark, tables_dir)
    return panel.repaired_panel(readings, stations)


def fill_edges_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gridded cache panel with gaps filled by carrying values forward, then back."""
    readings, stations = _readings(spark, tables_dir)
    return panel.fill_carry(panel.hourly_backbone(readings, stations)).select(*panel.PANEL_COLUMNS)


def cache_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired cache panel as a lazy plan, for jobs that build on it."""
    readings, stations = _readings(spark, tables_dir)
    return panel.series_panel(readings, stations)


def store_panel(panel_df: DataFrame, station_ids: DataFrame, folder: str) -> DataFrame:
    """Write a repaired panel by station and read back the stations of this run.

    Only the station partitions present are replaced; a rerun after an
    interrupted write rewrites the same partitions.
    """
    path = os.path.join(folder, "panel")
    write_partitions(panel_df, path, [KEY])
    stored = read_stored(panel_df.sparkSession, path, PANEL_SCHEMA)
    return stored.join(station_ids.select(KEY).distinct(), KEY, "left_semi").select(*panel.PANEL_COLUMNS)


def replace_rejected(rejected: DataFrame, station_ids: DataFrame, folder: str) -> T.StructType:
    """Replace the quarantined rows of every station of this run, also of those that have none any more.

    A row without contents in each station's partition makes it be replaced.
    Returns the schema of the stored rows.
    """
    stations = station_ids.select(KEY).distinct().withColumn("_live", F.lit(False))
    rows = rejected.withColumn("_live", F.lit(True)).unionByName(stations, allowMissingColumns=True)
    # stations are gathered before they are written, so that each becomes one file
    write_partitions(rows.repartition(KEY), os.path.join(folder, "quarantine"), [KEY])
    return rows.schema


def store_rejected(rejected: DataFrame, station_ids: DataFrame, folder: str) -> DataFrame:
    """``replace_rejected``, and the quarantine as stored. Opening it lists a folder for every station."""
    schema = replace_rejected(rejected, station_ids, folder)
    return read_stored(rejected.sparkSession, os.path.join(folder, "quarantine"), schema).filter("_live").drop("_live")


def load_panel_cache(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cache-path ingest: read with the declared schema, quarantine rows off the hour
    or out of the span, collapse repeats, repair the grid and store it by station."""
    readings, stations = _readings(spark, tables_dir)
    folder = out_dir or job_folder(spark, "load_panel_cache", tables_dir)
    replace_rejected(panel.rejected_readings(readings), readings, folder)
    return store_panel(panel.repaired_panel(readings, stations), readings, folder)


def persistence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's next hour forecast as its current hour, on the repaired panel."""
    return persistence.persistence_forecast(cache_panel(spark, tables_dir))


def persistence_error_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, count, RMSE and MAE of the persistence forecast."""
    return persistence.persistence_error(persistence.persistence_forecast(cache_panel(spark, tables_dir)))


def panel_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, repeats, off-hour, out-of-span, late and missing readings before repair."""
    readings, _ = _readings(spark, tables_dir)
    return panel.quality_report(readings)


def reading_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of consecutive missing target hours per station on the grid."""
    readings, stations = _readings(spark, tables_dir)
    return panel.gap_runs(panel.hourly_backbone(readings, stations))


def late_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day, readings within the 24-hour lateness allowance and after it."""
    readings, _ = _readings(spark, tables_dir)
    return panel.late_counts(readings)


def station_registry_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of each station code: the latest commissioning wins, relocations resolved."""
    stations = read_table(spark, tables_dir, "stations")
    cols = [c for c in stations.columns if c != "station_code"]
    latest = F.max_by(F.struct(*cols), F.struct("opened_at", KEY))
    out = stations.groupBy("station_code").agg(latest.alias("_s"), F.count(F.lit(1)).alias("versions"))
    return out.select(
        "station_code",
        F.col(f"_s.{KEY}").alias(KEY),
        F.lower(F.regexp_replace(F.col("_s.city"), r"^\s+|\s+$", "")).alias(CITY),
        F.regexp_replace(F.col("_s.name"), r"^\s+|\s+$", "").alias("name"),
        F.col("_s.lat").alias("lat"),
        F.col("_s.lon").alias("lon"),
        F.coalesce(F.col("_s.tz"), F.lit(DEFAULT_TZ)).alias("tz"),
        F.col("_s.elevation_m").alias("elevation_m"),
        F.col("_s.opened_at").alias("opened_at"),
        "versions",
    )


# Feed path.


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.validate(read_table(spark, tables_dir, "feed_payloads"))


def validate_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A verdict per landed response; responses other than ok go to a quarantine with their body."""
    checked = _checked(spark, tables_dir)
    folder = out_dir or job_folder(spark, "validate_payloads", tables_dir)
    replace_rejected(checked.filter(F.col("verdict") != "ok"), checked, folder)
    return checked.select("payload_id", KEY, "feed", "verdict", "n_times", "n_vars")


def latest_payload_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one response used per station, feed and window: the latest successful fetch."""
    return payloads.latest_per_window(_checked(spark, tables_dir))


def parse_hourly_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen responses exploded to one row per time point, one column per measure."""
    return payloads.parse_chosen(_checked(spark, tables_dir)).select(*payloads.PARSED_COLUMNS)


def localize_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (zone, wall-clock time) pairs of valid responses, resolved to UTC instants."""
    checked = _checked(spark, tables_dir).filter(F.col("verdict") == "ok")
    parsed = checked.select(F.from_json("body", payloads.BODY_SCHEMA).alias("_b"))
    pairs = parsed.select(F.col("_b.timezone").alias("tz"), F.explode("_b.hourly.time").alias("local_time"))
    return payloads.localize(pairs)


def join_weather_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather and air-quality rows of each station joined on the UTC hour."""
    return payloads.join_feeds(payloads.parse_chosen(_checked(spark, tables_dir)))


def request_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tries, failures, invalid responses and landing per station, feed and window."""
    return payloads.attempt_summary(_checked(spark, tables_dir))


def feed_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of the feed path on the hourly grid, gaps not yet filled, as a lazy plan."""
    landed = read_table(spark, tables_dir, "feed_payloads")
    stations = read_table(spark, tables_dir, "stations")
    joined = payloads.join_feeds(payloads.parse_chosen(payloads.validate(landed)))
    return panel.place_on_grid(landed.select(KEY), joined, stations, payloads.response_tasks(landed))


def feed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired feed panel as a lazy plan."""
    return panel.interpolate_linear(feed_grid(spark, tables_dir)).select(*panel.PANEL_COLUMNS)


def ingest_feed_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed-path ingest: validate, quarantine, choose the latest valid fetch per window,
    parse, localise, join the feeds, repair the grid and store it by station."""
    landed = read_table(spark, tables_dir, "feed_payloads")
    stations = read_table(spark, tables_dir, "stations")
    folder = out_dir or job_folder(spark, "ingest_feed_payloads", tables_dir)
    checked = payloads.validate(landed)
    replace_rejected(checked.filter(F.col("verdict") != "ok"), landed, folder)
    joined = payloads.join_feeds(payloads.parse_chosen(checked))
    repaired = panel.interpolate_linear(panel.place_on_grid(landed.select(KEY), joined, stations, payloads.response_tasks(landed)))
    return store_panel(repaired.select(*panel.PANEL_COLUMNS), landed, folder)


def union_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cache-path and feed-path panels appended by column name, tagged by source."""
    return panel.union_series({"cache": interpolate_gaps_linear(spark, tables_dir), "feed": feed_panel(spark, tables_dir)})


# DuckDB statements over the landed tables (views named after the tables),
# stating independently what the queries above return.

_M = MEASURES
_ON_GRID = (
    "epoch_us(ts) % 3600000000 = 0 "
    "AND ts BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-30 23:00:00+00'"
)
_COUNTING_SQL = (
    "SELECT station_id, ts, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in _M)
    + f", lower(trim(city)) AS city, received_at FROM panel_readings WHERE {_ON_GRID}"
)
DEDUPE_PANEL_READINGS_SQL = (
    f"WITH c AS ({_COUNTING_SQL}), "
    "l AS (SELECT *, max(received_at) OVER (PARTITION BY station_id, ts) AS mr FROM c) "
    "SELECT station_id, ts, "
    + ", ".join(f"max({m}) AS {m}" for m in _M)
    + ", min(city) AS city, max(received_at) AS received_at FROM l WHERE received_at = mr GROUP BY station_id, ts"
)
HOURLY_GRID_BACKBONE_SQL = (
    f"WITH d AS ({DEDUPE_PANEL_READINGS_SQL}), "
    "ids AS (SELECT DISTINCT station_id FROM panel_readings), "
    "grid AS (SELECT station_id, unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:00:00+00', "
    "TIMESTAMPTZ '2024-04-30 23:00:00+00', INTERVAL 1 HOUR)) AS ts FROM ids) "
    "SELECT g.station_id, g.ts, lower(trim(s.city)) AS city, "
    + ", ".join(f"d.{m}" for m in _M)
    + " FROM grid g LEFT JOIN d ON d.station_id = g.station_id AND d.ts = g.ts "
    "LEFT JOIN stations s ON s.station_id = g.station_id"
)
REPAIRED_TARGET_SQL = (
    f"WITH b AS ({HOURLY_GRID_BACKBONE_SQL}), "
    "g AS (SELECT station_id, ts, pm2_5 AS v, epoch_us(ts) // 3600000000 AS i FROM b), "
    "n AS (SELECT *, "
    "last_value(v IGNORE NULLS) OVER w1 AS v0, last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER w1 AS i0, "
    "first_value(v IGNORE NULLS) OVER w2 AS v1, first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER w2 AS i1 "
    "FROM g WINDOW w1 AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    "w2 AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) "
    "SELECT station_id, ts, coalesce(v, CASE WHEN i0 IS NOT NULL AND i1 IS NOT NULL "
    "THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0) END, v0, v1) AS y FROM n"
)
PERSISTENCE_ERROR_BY_STATION_SQL = (
    f"WITH f AS ({REPAIRED_TARGET_SQL}), "
    "p AS (SELECT station_id, y, lag(y) OVER (PARTITION BY station_id ORDER BY ts) AS pred, "
    "lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS pts FROM f) "
    "SELECT station_id, count(*)::BIGINT AS n, sqrt(avg((pred - y) * (pred - y))) AS rmse, avg(abs(pred - y)) AS mae "
    "FROM p WHERE pts IS NOT NULL AND y IS NOT NULL AND pred IS NOT NULL GROUP BY station_id"
)
PANEL_QUALITY_REPORT_SQL = (
    "WITH per AS (SELECT station_id, count(*) AS raw_rows, "
    "count(*) FILTER (WHERE epoch_us(ts) % 3600000000 <> 0) AS off_hour, "
    "count(*) FILTER (WHERE epoch_us(ts) % 3600000000 = 0 AND NOT (ts BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' "
    "AND TIMESTAMPTZ '2024-04-30 23:00:00+00')) AS out_of_span, "
    f"count(DISTINCT ts) FILTER (WHERE {_ON_GRID}) AS hours_present, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000) AS late_rows, "
    "count(*) FILTER (WHERE pm2_5 IS NULL OR isnan(pm2_5)) AS null_pm25, "
    "count(*) FILTER (WHERE pm2_5 < 0) AS negative_pm25 FROM panel_readings GROUP BY station_id), "
    "dist AS (SELECT station_id, count(*) AS d FROM (SELECT DISTINCT * FROM panel_readings) GROUP BY station_id), "
    f"res AS (SELECT station_id, count(*) AS resent_hours FROM (SELECT station_id, ts FROM panel_readings WHERE {_ON_GRID} "
    "GROUP BY station_id, ts HAVING count(DISTINCT received_at) > 1) GROUP BY station_id) "
    "SELECT per.station_id, raw_rows::BIGINT AS raw_rows, (raw_rows - dist.d)::BIGINT AS exact_repeats, off_hour::BIGINT AS off_hour, "
    "out_of_span::BIGINT AS out_of_span, hours_present::BIGINT AS hours_present, (1464 - hours_present)::BIGINT AS hours_missing, "
    "coalesce(resent_hours, 0)::BIGINT AS resent_hours, late_rows::BIGINT AS late_rows, null_pm25::BIGINT AS null_pm25, "
    "negative_pm25::BIGINT AS negative_pm25 FROM per JOIN dist USING (station_id) LEFT JOIN res USING (station_id)"
)
LATE_READING_COUNTS_SQL = (
    "SELECT station_id, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) <= 86400000000)::BIGINT AS on_time, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000)::BIGINT AS late, "
    "max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0)::DOUBLE AS max_delay_h "
    f"FROM panel_readings WHERE {_ON_GRID} GROUP BY ALL"
)
STATION_REGISTRY_CURRENT_SQL = (
    "SELECT station_code, station_id, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, "
    "regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, lat, lon, coalesce(tz, 'Asia/Ho_Chi_Minh') AS tz, "
    "elevation_m, opened_at, versions::BIGINT AS versions FROM (SELECT *, row_number() OVER "
    "(PARTITION BY station_code ORDER BY opened_at DESC, station_id DESC) AS rn, "
    "count(*) OVER (PARTITION BY station_code) AS versions FROM stations) WHERE rn = 1"
)
VERDICT_SQL = (
    "CASE WHEN status <> 200 THEN 'failed_status' "
    "WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty_body' "
    "WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR json_type(body, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'malformed' "
    "WHEN json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'missing_time' "
    "WHEN len(list_filter(json_keys(body, '$.hourly'), lambda k: k <> 'time' AND json_type(json_extract(body, '$.hourly'), '$.\"' || k || '\"') = 'ARRAY' "
    "AND json_array_length(json_extract(body, '$.hourly'), '$.\"' || k || '\"') <> json_array_length(body, '$.hourly.time'))) > 0 "
    "THEN 'unequal_lengths' ELSE 'ok' END"
)
VALIDATE_PAYLOADS_SQL = (
    f"WITH v AS (SELECT *, {VERDICT_SQL} AS verdict FROM feed_payloads) "
    "SELECT payload_id, station_id, feed, verdict, "
    "CASE WHEN verdict = 'ok' THEN json_array_length(body, '$.hourly.time') END::INTEGER AS n_times, "
    "CASE WHEN verdict = 'ok' THEN len(list_filter(json_keys(body, '$.hourly'), lambda k: k <> 'time' AND "
    "json_type(json_extract(body, '$.hourly'), '$.\"' || k || '\"') = 'ARRAY')) END::INTEGER AS n_vars FROM v"
)
REQUEST_ATTEMPT_SUMMARY_SQL = (
    f"WITH v AS (SELECT *, {VERDICT_SQL} AS verdict FROM feed_payloads) "
    "SELECT station_id, feed, window_start, window_end, count(*)::BIGINT AS attempts, "
    "count(*) FILTER (WHERE status <> 200)::BIGINT AS failed, "
    "count(*) FILTER (WHERE status = 200 AND verdict <> 'ok')::BIGINT AS invalid, "
    "min(requested_at) AS first_at, max(requested_at) AS last_at, bool_or(verdict = 'ok') AS landed "
    "FROM v GROUP BY ALL"
)
