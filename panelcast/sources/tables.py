"""Declared schemas of the landed tables and readers that apply them.

Reading with an explicit schema means a drifted file fails loudly instead of
silently changing types, and Spark skips schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.config import MEASURES


def _measures() -> list[T.StructField]:
    return [T.StructField(m, T.DoubleType(), True) for m in MEASURES]


PANEL_READINGS = T.StructType(
    [T.StructField("station_id", T.LongType(), False), T.StructField("ts", T.TimestampType(), False)]
    + _measures()
    + [T.StructField("city", T.StringType(), False), T.StructField("received_at", T.TimestampType(), False)]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType(), False),
        T.StructField("station_code", T.StringType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("tz", T.StringType(), True),
        T.StructField("elevation_m", T.DoubleType(), True),
        T.StructField("opened_at", T.TimestampType(), False),
    ]
)

FEED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), False),
        T.StructField("station_id", T.LongType(), False),
        T.StructField("feed", T.StringType(), False),
        T.StructField("window_start", T.DateType(), False),
        T.StructField("window_end", T.DateType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType(), False),
        T.StructField("station_id", T.LongType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("issued_at", T.TimestampType(), False),
        T.StructField("target_ts", T.TimestampType(), False),
        T.StructField("horizon_h", T.IntegerType(), False),
        T.StructField("pm2_5_pred", T.DoubleType(), True),
    ]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("alpha", T.DoubleType(), False),
        T.StructField("learning_rate", T.DoubleType(), False),
        T.StructField("max_epochs", T.IntegerType(), False),
        T.StructField("batch_size", T.IntegerType(), False),
        T.StructField("patience", T.IntegerType(), False),
        T.StructField("tol", T.DoubleType(), False),
        T.StructField("seed", T.LongType(), False),
        T.StructField("train_ratio", T.DoubleType(), False),
        T.StructField("val_ratio", T.DoubleType(), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("tz", T.StringType(), False),
        T.StructField("grid_start", T.TimestampType(), False),
        T.StructField("grid_end", T.TimestampType(), False),
        T.StructField("lags", T.ArrayType(T.IntegerType()), False),
        T.StructField("windows", T.ArrayType(T.IntegerType()), False),
        T.StructField("reference_key", T.StringType(), True),
    ]
)

SAVED_MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("trained_at", T.TimestampType(), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("target_mean", T.DoubleType(), False),
        T.StructField("target_std", T.DoubleType(), False),
        T.StructField("key_column", T.StringType(), False),
        T.StructField("reference_key", T.StringType(), True),
        T.StructField("best_epoch", T.IntegerType(), False),
        T.StructField("epochs_run", T.IntegerType(), False),
    ]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("weight", T.DoubleType(), False),
        T.StructField("mean", T.DoubleType(), False),
        T.StructField("std", T.DoubleType(), False),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "panel_readings": PANEL_READINGS,
    "stations": STATIONS,
    "feed_payloads": FEED_PAYLOADS,
    "forecasts": FORECASTS,
    "run_configs": RUN_CONFIGS,
    "saved_models": SAVED_MODELS,
    "model_terms": MODEL_TERMS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_panel_csv(spark: SparkSession, paths: str | list[str], timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX") -> DataFrame:
    """Read a CSV panel cache with a header and offset-bearing timestamps (2023-01-01 00:00:00+07:00,
    optionally with microseconds).

    The declared schema is applied, so no inference pass runs and a column
    of the wrong type fails the read. A missing file is an error.
    """
    from pyspark.sql import functions as F

    text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in PANEL_READINGS.fields])
    raw = (
        spark.read.schema(text)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    out = raw
    for f in PANEL_READINGS.fields:
        if isinstance(f.dataType, T.TimestampType):
            out = out.withColumn(f.name, F.to_timestamp(F.col(f.name), timestamp_format))
    return out.select(*[f.name for f in PANEL_READINGS.fields])


def write_panel_csv(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Write panel rows as CSV with a header and offset-bearing timestamps, replacing the partitions written."""
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)
