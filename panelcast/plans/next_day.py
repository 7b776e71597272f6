"""Forecasts for the day ahead, from what is known at a station's last hour.

Each hour ahead has a model of its own, with the same inputs but another target.
All of them come from one pass: a row's later values stand beside its inputs in
one matrix of sums of squares, of which every model takes its part. Near the end
of a series some later values are missing; those rows are summed up apart, by
how far they see, and left out where their target is missing.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_REFERENCE_CITY, HOUR_MICROS, KEY, SCALER_STD_FLOOR, TARGET, TIME, FeatureSpec, Span, model_feature_columns
from panelcast.operators import prepare, ridge
from panelcast.operators.ridge import Gram
from panelcast.plans.experiments import moments, refit
from panelcast.plans.training import prepared_features, station_city_keys
from panelcast.sources.store import job_folder, write_table

FORECASTS = "station_id long, target_ts timestamp, horizon_h int, pred double"
TERMS = "horizon_h int, position int, term string, weight double, mean double, std double"


def horizon_grams(rows: DataFrame, scaler: prepare.Scaler, horizons: int) -> dict[int, Gram]:
    """The sums of squares of each hour ahead, over the rows whose later value (``later``, an array) is known."""
    d = len(scaler.columns)
    later = [F.get("later", F.lit(i)) for i in range(horizons)]
    scaled = [F.coalesce((v - F.lit(scaler.target_mean)) / F.lit(scaler.target_std), F.lit(0.0)) for v in later]
    known = F.concat(*[F.when(v.isNull(), "-").otherwise("+") for v in later])
    wide = rows.select(F.concat(scaler.x_scaled(), F.array(*scaled)).alias("x"), F.lit(0.0).alias("y"), known.alias("known"))
    parts = ridge.gram_by_group(wide, d + horizons, "x", "y", "known")
    grams = {}
    for i in range(horizons):
        own = [*range(d), d + horizons, d + i]
        seen = [g.matrix[np.ix_(own, own)] for known, g in parts.items() if known[i] == "+"]
        if seen and (gram := Gram(np.sum(seen, axis=0))).n >= 2:
            grams[i + 1] = gram
    return grams


def model_terms(horizon: int, gram: Gram, weights: np.ndarray, scaler: prepare.Scaler) -> list[tuple]:
    """A model as stored: weights of inputs standardised over its own rows, with their mean and deviation; the target is at -1."""
    mean, variance = moments(gram)
    plain = np.array([*scaler.stds, scaler.target_std])
    std = np.maximum(np.sqrt(variance) * plain, SCALER_STD_FLOOR)
    mean = mean * plain + np.array([*scaler.means, scaler.target_mean])
    own = np.append(weights * std[:-1] / plain[:-1] * plain[-1] / std[-1], 0.0)
    places = [*range(len(scaler.columns)), -1]
    return [(horizon, at, name, *map(float, v)) for at, name, *v in zip(places, [*scaler.columns, scaler.target], own, mean, std, strict=True)]


def forecast_next_day(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    horizons: int = 24,
    alpha: float = 1.0,
    spec: FeatureSpec = FeatureSpec(),
    reference: str | None = DEFAULT_REFERENCE_CITY,
    span: Span = Span(),
) -> DataFrame:
    """PM2.5 of every station in each of the ``horizons`` hours after its last one.

    Models are trained on all stations and hours whose inputs and later value are
    known, and need no weather of the hours ahead. A station whose last hour lacks
    an input has no forecast. Weights and forecasts are stored.
    """
    folder = out_dir or job_folder(spark, "forecast_next_day", tables_dir)
    ahead = {f"later_{h}": -h for h in range(1, horizons + 1)}
    table = prepared_features(spark, tables_dir, spec, span, ahead).withColumns({"later": F.array(*ahead), "is_last": F.unix_micros(TIME) == span.end_micros})
    vocabulary = prepare.collect_vocabulary(prepare.city_vocabulary_table(station_city_keys(spark, tables_dir), reference), reference)
    names = model_feature_columns(spec)
    rows = prepare.complete_rows(table, names).withColumns(vocabulary.dummies())
    inputs = [*names, TARGET, *vocabulary.columns]
    rows = rows.select(KEY, TIME, *inputs, "later", "is_last").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = prepare.fit_scaler(rows.withColumn("split", F.lit("train")), inputs)
        floors = SCALER_STD_FLOOR / np.array([*scaler.stds, scaler.target_std])
        grams = horizon_grams(rows, scaler, horizons)
        models = {h: refit(g, alpha, floors) for h, g in grams.items()}
        terms = [t for h, (weights, _) in models.items() for t in model_terms(h, grams[h], weights, scaler)]
        write_table(spark.createDataFrame(terms, TERMS).coalesce(1), os.path.join(folder, "models"))
        each = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(weights.tolist()).alias("w"), F.lit(b).alias("b")) for h, (weights, b) in models.items()])
        last = rows.filter("is_last").select(KEY, TIME, scaler.x_scaled().alias("x"), F.explode(each).alias("m"))
        total = F.aggregate(F.zip_with("x", "m.w", lambda x, v: x * v), F.col("m.b"), lambda a, v: a + v)
        ahead = F.timestamp_micros(F.unix_micros(TIME) + F.col("m.h") * F.lit(HOUR_MICROS))
        found = last.select(KEY, ahead.alias("target_ts"), F.col("m.h").alias("horizon_h"), scaler.inverse(total).alias("pred"))
        write_table(found.repartitionByRange(KEY, "target_ts").sortWithinPartitions(KEY, "target_ts"), os.path.join(folder, "forecasts"))
    finally:
        rows.unpersist()
    return spark.read.schema(FORECASTS).parquet(os.path.join(folder, "forecasts"))
