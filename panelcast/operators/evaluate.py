"""Regression and alert metrics over (y, pred) pairs, with optional grouping.

Every metric is a partial-then-final aggregation: each task folds its rows
into a few sums, so only one small row per group crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import ALERT_THRESHOLD, KEY, METRIC_EPS, TARGET, TIME
from panelcast.functions.physics import is_bad, nan_to_null


def residual(y: str = "y", pred: str = "pred") -> Column:
    return F.col(pred) - F.col(y)


def rmse_expr(e: Column) -> Column:
    return F.sqrt(F.avg(e * e))


def mae_expr(e: Column) -> Column:
    return F.avg(F.abs(e))


def r2_expr(y: Column, e: Column) -> Column:
    """1 - SSE / (SST + eps), SST from the population variance; can be negative."""
    sst = F.var_pop(y) * F.count(y)
    return F.lit(1.0) - F.sum(e * e) / (sst + F.lit(METRIC_EPS))


def improvement_expr(rmse_model: Column, rmse_baseline: Column) -> Column:
    return (F.lit(1.0) - rmse_model / (rmse_baseline + F.lit(METRIC_EPS))) * F.lit(100.0)


def confusion_exprs(y: str = "y", pred: str = "pred", threshold: float = ALERT_THRESHOLD) -> dict[str, Column]:
    yb, pb = is_bad(F.col(y), threshold), is_bad(F.col(pred), threshold)
    return {
        "tp": F.count(F.when((yb == 1) & (pb == 1), F.lit(1))),
        "fp": F.count(F.when((yb == 0) & (pb == 1), F.lit(1))),
        "fn": F.count(F.when((yb == 1) & (pb == 0), F.lit(1))),
        "tn": F.count(F.when((yb == 0) & (pb == 0), F.lit(1))),
    }


def recall_expr(tp: Column, fn: Column) -> Column:
    return tp / (tp + fn + F.lit(METRIC_EPS))


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom == 0, F.lit(0.0)).otherwise((F.lit(2.0) * tp) / denom)


def alert_labels(pairs: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    return pairs.select("forecast_id", is_bad(F.col("y"), threshold).alias("y_bad"), is_bad(F.col("pred"), threshold).alias("pred_bad"))


HEADLINE = ("rmse_model", "rmse_baseline", "rmse_improv", "r2", "mae", "f1_bad", "recall_bad", "n_test")


def headline(errors: DataFrame, keys: list[str]) -> DataFrame:
    """The headline metrics of each group of an error summary with ``rmse_baseline``."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    derived = {
        "rmse_model": F.col("rmse"),
        "rmse_improv": improvement_expr(F.col("rmse"), F.col("rmse_baseline")),
        "f1_bad": f1_expr(tp, fp, fn),
        "recall_bad": recall_expr(tp, fn),
        "n_test": F.col("n"),
    }
    return errors.withColumns(derived).select(*keys, *HEADLINE)


def headline_metrics(rows: DataFrame, keys: list[str], threshold: float | Column = ALERT_THRESHOLD) -> DataFrame:
    """Per group, a model (``pred``) and persistence (``base``) against the target (``y``), in one aggregation."""
    return headline(rows.groupBy(*keys).agg(*error_columns(threshold), baseline_column()), keys)


def error_columns(threshold: float | Column = ALERT_THRESHOLD) -> list[Column]:
    """Aggregates with every error and alert count that a report needs."""
    e = residual()
    return [
        F.count(F.lit(1)).alias("n"),
        rmse_expr(e).alias("rmse"),
        mae_expr(e).alias("mae"),
        r2_expr(F.col("y"), e).alias("r2"),
        F.avg(e).alias("bias"),
        *[c.alias(k) for k, c in confusion_exprs(threshold=threshold).items()],
    ]


def baseline_column() -> Column:
    return rmse_expr(residual(pred="base")).alias("rmse_baseline")


def whole_and_parts(rows: DataFrame, key: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """The error summary of each value of ``key``, and of all rows together (``whole``), from one pass."""
    return rows.rollup(key).agg((F.grouping(key) == 1).alias("whole"), *error_columns(threshold), baseline_column())


def error_summary(pairs: DataFrame, keys: list[str], threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One aggregation with every error and alert count a report needs."""
    return pairs.groupBy(*keys).agg(*error_columns(threshold))


def per_series_table(pairs: DataFrame, keys: list[str], threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """The per-series error and alert table: RMSE, R2, MAE, F1_Bad, Recall_Bad, n_samples, pct_bad."""
    return series_table(error_summary(pairs, keys, threshold), keys)


def series_table(errors: DataFrame, keys: list[str]) -> DataFrame:
    """The table of ``per_series_table`` from an error summary."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return errors.select(
        *keys,
        F.col("rmse").alias("RMSE"),
        F.col("r2").alias("R2"),
        F.col("mae").alias("MAE"),
        f1_expr(tp, fp, fn).alias("F1_Bad"),
        recall_expr(tp, fn).alias("Recall_Bad"),
        F.col("n").alias("n_samples"),
        (F.lit(100.0) * (tp + fn) / F.col("n")).alias("pct_bad"),
    )


def classification_report(pairs: DataFrame, keys: list[str], threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Two-class precision, recall, F1 and support, plus accuracy, macro and weighted averages.

    Undefined ratios are 0; both classes always appear. One confusion-count
    aggregation per group, expanded to five rows.
    """
    return class_report(pairs.groupBy(*keys).agg(*[v.alias(k) for k, v in confusion_exprs(threshold=threshold).items()]), keys)


def class_report(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The report of ``classification_report`` from the four alert counts of each group."""
    tp, fp, fn, tn = (F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    def cls(tp_: Column, fp_: Column, fn_: Column) -> tuple[Column, Column, Column, Column]:
        p = ratio(tp_, tp_ + fp_)
        r = ratio(tp_, tp_ + fn_)
        f = ratio(F.lit(2.0) * p * r, p + r)
        return p, r, f, tp_ + fn_

    gp, gr, gf, gs = cls(tn, fn, fp)  # Good/Moderate as positive
    up, ur, uf, us = cls(tp, fp, fn)  # Unhealthy as positive
    acc = ratio(tp + tn, total)

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * gs + b * us, total)

    rows = F.array(
        row("Good/Moderate", gp, gr, gf, gs),
        row("Unhealthy", up, ur, uf, us),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (gp + up) / 2, (gr + ur) / 2, (gf + uf) / 2, total),
        row("weighted avg", weighted(gp, up), weighted(gr, ur), weighted(gf, uf), total),
    )
    return counts.select(*keys, F.inline(rows))


# External forecasts.

FORECAST_KEY = [KEY, "model", "target_ts", "horizon_h"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest issue of each (station, model, target hour, horizon), ties to the greatest id."""
    w = Window.partitionBy(*FORECAST_KEY).orderBy(F.col("issued_at").desc(), F.col("forecast_id").desc())
    return forecasts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def forecast_pairs(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Each latest forecast with the observation at its target hour and the persistence base.

    ``readings`` is the deduplicated panel (one row per station and hour).
    base is the reading ``horizon_h`` hours before the target, null if absent.
    """
    from panelcast.config import HOUR_MICROS

    fc = latest_forecasts(forecasts).withColumn("pred", nan_to_null(F.col("pm2_5_pred"))).filter(F.col("pred").isNotNull())
    obs = readings.select(KEY, F.col(TIME).alias("target_ts"), F.col(TARGET).alias("y")).filter(F.col("y").isNotNull())
    base = readings.select(KEY, F.col(TIME).alias("_base_ts"), F.col(TARGET).alias("base"))
    with_y = fc.join(obs, [KEY, "target_ts"], "inner")
    base_ts = F.timestamp_micros(F.unix_micros("target_ts") - F.col("horizon_h").cast("long") * F.lit(HOUR_MICROS))
    return (
        with_y.withColumn("_base_ts", base_ts)
        .join(base, [KEY, "_base_ts"], "left")
        .select("forecast_id", KEY, "model", "target_ts", "horizon_h", "y", "pred", "base")
    )
