"""Questions about a model that take many fits: other settings, other training weeks, unknown cities.

Fits need only Gram matrices, and those of disjoint groups of rows add up. So
the rows are read once for all fits, in one matrix per week or city, and once
more to score every test row with the model that it belongs to.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import CITY, SCALER_STD_FLOOR, TARGET, TIME, FeatureSpec, Span
from panelcast.functions.time import utc_date
from panelcast.operators import evaluate, prepare, ridge
from panelcast.operators.ridge import Gram
from panelcast.plans.training import Prepared, _run_configs, prepare_data, prepared_features, split_grams
from panelcast.sources.tables import read_table

#: A column whose variance is below this share of its variance over all rows is constant.
CONSTANT = 1e-12
MODELS = "fit string, weights array<double>, intercept double, n_train long"


def moments(train: Gram) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample variance of each input, then of the target."""
    n = train.n
    mean = np.append(train.sx, train.sy) / n
    squares = np.append(np.diag(train.xx), train.yy)
    return mean, np.maximum(squares / n - mean**2, 0) * n / (n - 1)


def refit(train: Gram, alpha: float, floors: np.ndarray) -> tuple[np.ndarray, float]:
    """The exact ridge model of some rows, for inputs and target on the scale that ``train`` is given in.

    The rows are standardised by their own mean and sample deviation, as if a
    scaler had been fitted on them alone; ``floors`` are the least deviations of
    inputs and target. Inputs that are constant over the rows get weight 0.
    """
    d = train.d
    mean, variance = moments(train)
    varies = variance[:d] > CONSTANT
    std = np.maximum(np.sqrt(variance), floors)
    # columns (x - mean) / std as a linear map of [x, 1, y]; constant inputs become 0
    scale = np.zeros((d + 2, d + 2))
    for i, at in enumerate([*range(d), d + 1]):
        if i == d or varies[i]:
            scale[at, at], scale[d, at] = 1 / std[i], -mean[i] / std[i]
    scale[d, d] = 1
    model = ridge.closed_form(Gram(scale.T @ train.matrix @ scale), alpha)
    weights = np.where(varies, model.weights * std[d] / std[:d], 0)
    return weights, float(mean[d] + std[d] * model.intercept - weights @ mean[:d])


def whole_scale(p: Prepared) -> tuple[prepare.Scaler, DataFrame, np.ndarray]:
    """The rows of ``p`` standardised over all of them, which keeps sums of squares exact, and the least deviations on that scale."""
    scaler = prepare.fit_scaler(p.frame.withColumn("split", F.lit("train")), p.scaled_names)
    rows = p.frame.select(*p.frame.columns, scaler.x_scaled().alias("x_scaled"), scaler.y_scaled().alias("y_scaled"))
    return scaler, rows, SCALER_STD_FLOOR / np.array([*scaler.stds, scaler.target_std])


def score_each(rows: DataFrame, fit: Column, models: list[tuple], scaler: prepare.Scaler) -> DataFrame:
    """Rows scored by the model whose name is in their ``fit``; rows of no model drop out.

    ``models`` has one entry for each week or city, so it is small.
    """
    table = F.broadcast(rows.sparkSession.createDataFrame(models, MODELS))
    products = F.aggregate(F.zip_with("x_scaled", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, v: total + v)
    return rows.withColumn("fit", fit).join(table, "fit").withColumn("pred", scaler.inverse(products + F.col("intercept"))).withColumns({"y": F.col(TARGET), "base": F.col("pm25_lag_1")})


def weekly_retraining_backtest(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """How well the model would have done each week if retrained on everything before that week.

    Weeks start on Monday 00:00 UTC. No row of a week, or after it, influences
    the model tested on that week.
    """
    p = prepare_data(spark, tables_dir)
    scaler, rows, floors = whole_scale(p)
    monday = F.date_format(F.date_trunc("week", utc_date(TIME).cast("timestamp_ntz")), "yyyy-MM-dd")
    rows = rows.withColumn("week", monday)
    weeks = ridge.gram_by_group(rows, p.d, group_col="week")
    models, before = [], None
    for week in sorted(weeks):
        if before is not None and before.n >= 2:
            weights, intercept = refit(before, alpha, floors)
            models.append((week, weights.tolist(), intercept, int(before.n)))
        before = weeks[week] if before is None else before + weeks[week]
    scored = score_each(rows, F.col("week"), models, scaler)
    return evaluate.headline_metrics(scored, ["fit", "n_train"]).select(
        F.to_date("fit").alias("week"), "n_train", "n_test", "rmse_model", "rmse_baseline", "rmse_improv", "r2", "mae"
    )


def unseen_city_validation(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """How well the model predicts a city that it was never trained on, beside the model that knows the city.

    Each city's training rows are taken out of the sums of all; its own column is
    then constant and has no weight.
    """
    p = prepare_data(spark, tables_dir)
    known = ridge.closed_form(split_grams(p)["train"], alpha)
    scaler, rows, floors = whole_scale(p)
    rows = rows.withColumn("known_pred", _predict(p, known))
    # null is a city of its own here, apart from any name
    grams = ridge.gram_by_group(rows.filter("split = 'train'").withColumn("of", F.concat(F.lit("city "), F.col(CITY))).fillna("none", ["of"]), p.d, group_col="of")
    cities = [f"city {r[0]}" for r in rows.select(CITY).filter(F.col(CITY).isNotNull()).distinct().collect()]
    models = []
    for city in cities:
        others = [g.matrix for name, g in grams.items() if name != city]
        if others and (train := Gram(np.sum(others, axis=0))).n >= 2:
            weights, intercept = refit(train, alpha, floors)
            models.append((city, weights.tolist(), intercept, int(train.n)))
    scored = score_each(rows.filter("split = 'test'"), F.concat(F.lit("city "), F.col(CITY)), models, scaler)
    rmse = {name: evaluate.rmse_expr(evaluate.residual(pred=column)).alias(name) for name, column in (("rmse_unseen", "pred"), ("rmse_known", "known_pred"), ("rmse_baseline", "base"))}
    return scored.groupBy(CITY, "n_train").agg(F.count("*").alias("n_test"), *rmse.values()).select(CITY, "n_train", "n_test", *rmse)


def _predict(p: Prepared, model: ridge.RidgeModel) -> Column:
    """The prediction of a model of the scaled inputs of ``p``, from the plain ones."""
    weights = model.weights / np.array(p.scaler.stds)
    intercept = model.intercept - float(weights @ np.array(p.scaler.means))
    total = F.lit(intercept)
    for name, weight in zip(p.scaled_names, weights, strict=True):
        total = total + F.col(name).cast("double") * F.lit(float(weight))
    return p.scaler.inverse(total)


def run_config_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One exact model per stored run configuration, each with its own settings, compared on its test rows.

    Configurations that differ only in penalty and threshold share their data:
    it is prepared once, and scored once for all their models. Without test
    rows a configuration has no metrics.
    """
    alike = defaultdict(list)
    for c in _run_configs(spark, tables_dir):
        alike[c["tz"], tuple(c["lags"]), tuple(c["windows"]), c["grid_start"], c["grid_end"], c["train_ratio"], c["val_ratio"], c["reference_key"]].append(c)
    edges = {r["run_id"]: (r["a"], r["b"]) for r in read_table(spark, tables_dir, "run_configs").select("run_id", F.unix_micros("grid_start").alias("a"), F.unix_micros("grid_end").alias("b")).collect()}
    rows = []
    for (tz, lags, windows, _, _, train_ratio, val_ratio, reference), configs in alike.items():
        spec, span = FeatureSpec(lags, windows, tz), Span.of_micros(*edges[configs[0]["run_id"]])
        table = prepared_features(spark, tables_dir, spec, span, {"base": 1})
        p = prepare_data(spark, tables_dir, spec, reference, train_ratio, val_ratio, span, table)
        grams = split_grams(p)
        models = {c["run_id"]: ridge.closed_form(grams["train"], c["alpha"]) for c in configs}
        scored = p.frame.filter("split = 'test'").select(
            F.col(TARGET).alias("y"), "base", F.explode(F.array(*[F.struct(F.lit(c["run_id"]).alias("run_id"), F.lit(c["threshold"]).alias("threshold"), _predict(p, models[c["run_id"]]).alias("pred")) for c in configs])).alias("m")
        ).select("y", "base", "m.*")
        found = {r["run_id"]: r.asDict() for r in evaluate.headline_metrics(scored, ["run_id"], F.col("threshold")).collect()}
        for c in configs:
            model, r = models[c["run_id"]], found.get(c["run_id"], {"n_test": 0})
            fit = (c["run_id"], c["name"], p.d, int(grams["train"].n), int(grams["val"].n), ridge.mse(grams["val"], model.weights, model.intercept))
            rows.append((*fit, *[r.get(m) for m in evaluate.HEADLINE]))
    columns = ", ".join(f"{m} {'long' if m == 'n_test' else 'double'}" for m in evaluate.HEADLINE)
    return spark.createDataFrame(rows, f"run_id long, name string, n_inputs int, n_train long, n_val long, val_mse double, {columns}")
