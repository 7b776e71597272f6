"""Repair of landed hourly readings into a gap-free panel.

Shuffle plan. Readings are shuffled once, by station, after those off the hour
are gone: what is left of a high-rate station is about as much as of any other.
The grid is generated where its stations lie. Deduplication and the per-series
windows then find all their rows in place. The number of tasks grows with the
readings, so that the memory of one task does not.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.config import CITY, HOUR_MICROS, KEY, MEASURES, TARGET, TIME, Span
from panelcast.functions.physics import nan_to_null
from panelcast.functions.time import on_whole_hour, within

SPAN = Span()
#: Rows whose series are repaired in one task, about 100 MB with all features.
ROWS_PER_TASK = 250_000


def series_tasks(rows: DataFrame, hours: int = 1) -> int:
    """How many tasks to spread the series of ``rows`` over, each row standing for so many hours."""
    return tasks_for(rows.sparkSession, rows.count() * hours)


def tasks_for(spark: SparkSession, hours: int) -> int:
    """How many tasks to spread series of so many hours over."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(hours / ROWS_PER_TASK))


def normalized_city(c: Column | str) -> Column:
    """City keys are compared trimmed of white space and in lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(col, F.lit(" \t\n\r\f\v")))


def counting_readings(readings: DataFrame, span: Span = SPAN) -> DataFrame:
    """Readings on a whole hour inside the span, with NaN turned into null."""
    return readings.filter(on_whole_hour(TIME) & within(TIME, span.start_micros, span.end_micros)).select(
        KEY,
        TIME,
        *[nan_to_null(F.col(m)).alias(m) for m in MEASURES],
        normalized_city(CITY).alias(CITY),
        "received_at",
    )


def rejected_readings(readings: DataFrame, span: Span = SPAN) -> DataFrame:
    """Readings the panel ignores, each with its reason: off_hour or out_of_span."""
    reason = F.when(~on_whole_hour(TIME), F.lit("off_hour")).when(
        ~within(TIME, span.start_micros, span.end_micros), F.lit("out_of_span")
    )
    return readings.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _latest_delivery(rows: DataFrame) -> DataFrame:
    """Keep, per (station, hour), only the rows with the greatest received_at."""
    w = Window.partitionBy(KEY, TIME)
    return rows.withColumn("_latest", F.max("received_at").over(w)).filter(
        F.col("received_at") == F.col("_latest")
    )


def dedupe_readings(readings: DataFrame, span: Span = SPAN) -> DataFrame:
    """At most one trusted reading per station and hour; the latest delivery wins.

    Among the latest rows of a (station, hour), each measure is its greatest
    non-null value and the city the least normalised tag. Exact repeats
    collapse, and adding a copy of any row changes nothing.
    """
    return dedupe_counting(counting_readings(readings, span))


def dedupe_counting(rows: DataFrame) -> DataFrame:
    """The deduplication of rows already filtered and normalised by ``counting_readings``."""
    latest = _latest_delivery(rows)
    return latest.groupBy(KEY, TIME).agg(
        *[F.max(m).alias(m) for m in MEASURES],
        F.min(CITY).alias(CITY),
        F.max("received_at").alias("received_at"),
    )


def station_cities(stations: DataFrame) -> DataFrame:
    """Normalised city of each listed station."""
    return stations.select(KEY, normalized_city(CITY).alias(CITY))


def hour_grid(station_ids: DataFrame, span: Span = SPAN) -> DataFrame:
    """Every grid hour for every station row given, other columns carried along.

    A generator per station row, not a join: the grid grows with the number of
    stations times the span, and no pairs are formed.
    """
    hours = F.sequence(F.lit(span.start_micros), F.lit(span.end_micros), F.lit(HOUR_MICROS))
    others = [c for c in station_ids.columns if c != KEY]
    return station_ids.select(KEY, *others, F.explode(hours).alias("_us")).select(
        KEY, F.timestamp_micros(F.col("_us")).alias(TIME), *others
    )


def hourly_backbone(readings: DataFrame, stations: DataFrame, span: Span = SPAN) -> DataFrame:
    """Place every station of ``readings`` on the complete hourly grid.

    The grid rows are unioned with the counting readings and grouped once by
    (station, hour), so the deduplication and the left join to the grid share
    a single shuffle. City comes from ``stations``, null for unlisted ones.
    """
    tasks = series_tasks(readings)
    ids = readings.select(KEY).distinct().join(station_cities(stations), KEY, "left")
    grid = hour_grid(ids.repartition(tasks, KEY), span).select(
        KEY,
        TIME,
        *[F.lit(None).cast("double").alias(m) for m in MEASURES],
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col(CITY).alias("_grid_city"),
        F.lit(True).alias("_grid"),
    )
    obs = counting_readings(readings, span).repartition(tasks, KEY).select(
        KEY,
        TIME,
        *MEASURES,
        "received_at",
        F.lit(None).cast("string").alias("_grid_city"),
        F.lit(False).alias("_grid"),
    )
    w = Window.partitionBy(KEY, TIME)
    kept = (
        grid.unionByName(obs)
        .withColumn("_latest", F.max("received_at").over(w))
        .filter(F.col("_grid") | (F.col("received_at") == F.col("_latest")))
    )
    return kept.groupBy(KEY, TIME).agg(
        F.max("_grid_city").alias(CITY), *[F.max(m).alias(m) for m in MEASURES]
    )


def _neighbour_windows(ordered_by: str = TIME) -> tuple[Window, Window]:
    fwd = Window.partitionBy(KEY).orderBy(F.col(ordered_by).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(KEY).orderBy(F.col(ordered_by).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return fwd, bwd


def _on_lines(hours: np.ndarray, column: pa.Array) -> pa.Array:
    """One series in order of time, its nulls filled on the line between their neighbours."""
    known, values = column.is_valid().to_numpy(zero_copy_only=False), column.fill_null(0.0).to_numpy(zero_copy_only=False)
    if known.all() or not known.any():
        return column
    at = np.arange(len(values))
    before = np.maximum.accumulate(np.where(known, at, -1))
    after = np.minimum.accumulate(np.where(known, at, len(at))[::-1])[::-1]
    # beyond the ends the nearest value holds on both sides
    v0, v1 = values[np.where(before < 0, after, before)], values[np.where(after == len(at), before, after)]
    inside = ~known & (before >= 0) & (after < len(at))
    out = np.where(known, values, v0)
    i, i0, i1 = hours[inside], hours[before[inside]], hours[after[inside]]
    out[inside] = v0[inside] + (v1[inside] - v0[inside]) * (i - i0) / (i1 - i0)
    return pa.array(out)


def interpolate_linear(
    grid: DataFrame, columns: tuple[str, ...] = MEASURES, derived: tuple[str, ...] = (), derive: Callable[[dict[str, pa.Array]], dict[str, pa.Array]] | None = None
) -> DataFrame:
    """Fill each gap on the line between its non-null neighbours, ends by the nearest value.

    Series are filled whole, one station at a time; none is longer than the
    grid. The position is the hour index, so the result holds only on a complete grid.
    ``derive`` makes more columns of doubles, named in ``derived``, from the filled
    measures of a series in order of time, while it is at hand.
    """
    names = grid.columns
    schema = T.StructType([*grid.schema.fields, *[T.StructField(c, T.DoubleType()) for c in derived]])

    def fill(series: pa.Table) -> pa.Table:
        series = series.combine_chunks().sort_by(TIME).combine_chunks()
        hours = series.column(TIME).cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_numpy() // HOUR_MICROS
        values = pa.concat_arrays(series.column("_values").chunks).flatten()
        each = {c: values.take(pa.array(np.arange(i, len(values), len(columns)))) for i, c in enumerate(columns)}
        filled = {c: _on_lines(hours, each[c]) for c in columns}
        more = derive(filled) if derive else {}
        return pa.table({c: filled[c] if c in filled else series.column(c) for c in names} | {c: more[c] for c in derived})

    # the measures go as one array, since Spark sizes up every column for every row that it hands to Python
    rows = grid.select(*[c for c in names if c not in columns], F.array(*columns).alias("_values"))
    return rows.groupBy(KEY).applyInArrow(fill, schema)


def fill_carry(grid: DataFrame, columns: tuple[str, ...] = MEASURES) -> DataFrame:
    """Carry the last known value forward, then the first known value back."""
    fwd, bwd = _neighbour_windows()
    back = [F.last(c, ignorenulls=True).over(bwd).alias(f"_nv_{c}") for c in columns]
    df = grid.select(*grid.columns, *back)
    filled = [
        F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fwd), F.col(f"_nv_{c}")).alias(c) for c in columns
    ]
    fixed = [c for c in grid.columns if c not in columns]
    return df.select(*fixed, *filled).select(*grid.columns)


PANEL_COLUMNS = [KEY, TIME, CITY, *MEASURES]


def repaired_panel(readings: DataFrame, stations: DataFrame, span: Span = SPAN) -> DataFrame:
    """Gap-free hourly panel: grid, deduplicated readings, linear interpolation."""
    return interpolate_linear(hourly_backbone(readings, stations, span)).select(*PANEL_COLUMNS)


def series_panel(readings: DataFrame, stations: DataFrame, span: Span = SPAN) -> DataFrame:
    """The repaired panel laid out by station, for windows over its series."""
    return repaired_panel(readings, stations, span).repartition(series_tasks(readings), KEY)


def gap_runs(grid: DataFrame, span: Span = SPAN, column: str = TARGET) -> DataFrame:
    """Maximal runs of consecutive null hours of one measure per station.

    Gaps and islands: among the null rows of a station, hour index minus the
    running row number is constant within a run.
    """
    idx = F.floor(F.unix_micros(F.col(TIME)) / F.lit(HOUR_MICROS))
    w = Window.partitionBy(KEY).orderBy(TIME)
    nulls = grid.filter(F.col(column).isNull()).select(KEY, TIME, (idx - F.row_number().over(w)).alias("_run"))
    runs = nulls.groupBy(KEY, "_run").agg(
        F.min(TIME).alias("gap_start"), F.max(TIME).alias("gap_end"), F.count(F.lit(1)).alias("hours")
    )
    leading = F.unix_micros("gap_start") == F.lit(span.start_micros)
    trailing = F.unix_micros("gap_end") == F.lit(span.end_micros)
    edge = (
        F.when(leading & trailing, F.lit("whole"))
        .when(leading, F.lit("leading"))
        .when(trailing, F.lit("trailing"))
        .otherwise(F.lit("interior"))
    )
    return runs.select(KEY, "gap_start", "gap_end", "hours", edge.alias("edge"))


def quality_report(readings: DataFrame, span: Span = SPAN, late_hours: int = 24) -> DataFrame:
    """Per station, what the raw panel gets wrong before repair.

    Three aggregations, each shrinking the data before the next shuffle:
    identical rows (all columns, NaN equal to NaN), then (station, hour), then
    station.
    """
    cols = readings.columns
    copies = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    on_hour = on_whole_hour(TIME)
    in_span = within(TIME, span.start_micros, span.end_micros)
    late = (F.unix_micros("received_at") - F.unix_micros(TIME)) > F.lit(late_hours * HOUR_MICROS)
    pm = F.col(TARGET)
    per_row = copies.select(
        KEY,
        TIME,
        "received_at",
        "_copies",
        (on_hour & in_span).alias("_counting"),
        F.when(~on_hour, F.col("_copies")).otherwise(0).alias("_off_hour"),
        F.when(on_hour & ~in_span, F.col("_copies")).otherwise(0).alias("_out_of_span"),
        F.when(late, F.col("_copies")).otherwise(0).alias("_late"),
        F.when(pm.isNull() | F.isnan(pm), F.col("_copies")).otherwise(0).alias("_null_pm"),
        F.when(pm < 0, F.col("_copies")).otherwise(0).alias("_neg_pm"),
    )
    per_hour = per_row.groupBy(KEY, TIME, "_counting").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("received_at").alias("_deliveries"),
        F.sum("_off_hour").alias("_off_hour"),
        F.sum("_out_of_span").alias("_out_of_span"),
        F.sum("_late").alias("_late"),
        F.sum("_null_pm").alias("_null_pm"),
        F.sum("_neg_pm").alias("_neg_pm"),
    )
    counting = F.col("_counting")
    out = per_hour.groupBy(KEY).agg(
        F.sum("_rows").alias("raw_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        F.sum("_off_hour").alias("off_hour"),
        F.sum("_out_of_span").alias("out_of_span"),
        F.count(F.when(counting, F.lit(1))).alias("hours_present"),
        F.count(F.when(counting & (F.col("_deliveries") > 1), F.lit(1))).alias("resent_hours"),
        F.sum("_late").alias("late_rows"),
        F.sum("_null_pm").alias("null_pm25"),
        F.sum("_neg_pm").alias("negative_pm25"),
    )
    return out.select(
        KEY,
        *[F.col(c).cast("bigint").alias(c) for c in ("raw_rows", "exact_repeats", "off_hour", "out_of_span", "hours_present")],
        (F.lit(span.hours) - F.col("hours_present")).cast("bigint").alias("hours_missing"),
        *[F.col(c).cast("bigint").alias(c) for c in ("resent_hours", "late_rows", "null_pm25", "negative_pm25")],
    )


def late_counts(readings: DataFrame, span: Span = SPAN, allowance_hours: int = 24) -> DataFrame:
    """Per station and UTC day, readings within the lateness allowance and beyond it."""
    from panelcast.functions.time import utc_date

    delay = F.unix_micros("received_at") - F.unix_micros(TIME)
    rows = readings.filter(on_whole_hour(TIME) & within(TIME, span.start_micros, span.end_micros))
    return rows.groupBy(KEY, utc_date(TIME).alias("day")).agg(
        F.count(F.when(delay <= F.lit(allowance_hours * HOUR_MICROS), F.lit(1))).alias("on_time"),
        F.count(F.when(delay > F.lit(allowance_hours * HOUR_MICROS), F.lit(1))).alias("late"),
        F.max(delay / F.lit(float(HOUR_MICROS))).alias("max_delay_h"),
    )


def union_series(panels: dict[str, DataFrame], source_column: str = "source") -> DataFrame:
    """Append repaired panels by column name, tagging each row with its source."""
    out = None
    for name, df in panels.items():
        tagged = df.withColumn(source_column, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out.select(KEY, TIME, source_column, *[c for c in out.columns if c not in (KEY, TIME, source_column)])


def place_on_grid(station_ids: DataFrame, obs: DataFrame, stations: DataFrame, tasks: int, span: Span = SPAN) -> DataFrame:
    """Grid rows for ``station_ids`` filled from ``obs``, already unique per (station, hour).

    ``obs`` must hold only stations of ``station_ids``. Observations off the
    grid are dropped. One aggregation by (station, hour) replaces a left join.
    If ``obs`` lies in ``tasks`` partitions by station, nothing is shuffled but
    the station ids.
    """
    ids = station_ids.select(KEY).distinct().join(station_cities(stations), KEY, "left")
    grid = hour_grid(ids.repartition(tasks, KEY), span).select(
        KEY, TIME, F.col(CITY).alias("_grid_city"), *[F.lit(None).cast("double").alias(m) for m in MEASURES]
    )
    on_grid = obs.filter(on_whole_hour(TIME) & within(TIME, span.start_micros, span.end_micros))
    known = on_grid.select(KEY, TIME, F.lit(None).cast("string").alias("_grid_city"), *MEASURES)
    return grid.unionByName(known).groupBy(KEY, TIME).agg(
        F.max("_grid_city").alias(CITY), *[F.max(m).alias(m) for m in MEASURES]
    )
