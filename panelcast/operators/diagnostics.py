"""Tables behind the diagnostic figures: residual fits, histogram, density,
hexagonal bins, top weights and recent alerts.

Per-group statistics (one small row per model) are joined back to the rows;
adaptive execution broadcasts that side when its measured size is small and
falls back to a shuffle join otherwise. Grids of evaluation points are
generated per group with ``sequence``, and per-point sums use partial
aggregation right after the generator, so the exploded rows never cross a
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import ALERT_THRESHOLD, KEY, TIME

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _e(y: str = "y", pred: str = "pred") -> Column:
    return F.col(pred) - F.col(y)


def normal_fit(pairs: DataFrame, group: str = "model", points: int = 300) -> DataFrame:
    """Residual mean and population deviation, and the normal density at ``points`` points from min to max."""
    stats = pairs.groupBy(group).agg(
        F.avg(_e()).alias("mu"), F.stddev_pop(_e()).alias("sigma"), F.min(_e()).alias("_lo"), F.max(_e()).alias("_hi")
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    x = F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    g = grid.withColumn("x", x)
    sigma = F.col("sigma")
    dens = F.exp(-((F.col("x") - F.col("mu")) ** 2) / (F.lit(2.0) * sigma * sigma)) / (sigma * F.lit(SQRT_2PI))
    return g.select(group, F.col("k").cast("int").alias("k"), "x", F.when(sigma == 0, F.lit(None)).otherwise(dens).alias("density"), "mu", "sigma")


def histogram(pairs: DataFrame, group: str = "model", bins: int = 60) -> DataFrame:
    """Equal-width bins from min to max, the last closed on the right; density = count / (n * width).

    A value's bin comes from arithmetic, then is corrected against the exact
    bin edges lo + (b - 1) * w, so edge cases follow the stated definition.
    """
    e = _e()
    stats = pairs.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min(e).alias("_lo"), F.max(e).alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    rows = pairs.select(group, e.alias("_e")).join(stats, group)
    b0 = F.least(F.floor((F.col("_e") - F.col("_lo")) / w) + 1, F.lit(bins)).cast("int")

    def left(b: Column) -> Column:
        return F.col("_lo") + (b - 1) * w

    b1 = F.when(F.col("_e") < left(b0), b0 - 1).when((b0 < bins) & (F.col("_e") >= left(b0 + 1)), b0 + 1).otherwise(b0)
    binned = rows.withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(b1))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        group,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("left"),
        (F.col("_lo") + F.col("bin") * width).alias("right"),
        cnt.alias("count"),
        F.when(width == 0, F.lit(None)).otherwise(cnt / (F.col("_n") * width)).cast("double").alias("density"),
    )


def _kernel_sums(points: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, each group's sum of kernels at every point, from rows (group, residual, least, greatest, bandwidth)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[object, np.ndarray] = {}
        kind = None
        for batch in batches:
            names, kind = batch.column(0).dictionary_encode(), batch.schema.field(0).type
            codes = names.indices.to_numpy(zero_copy_only=False)
            e, lo, hi, h = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, 5))
            there = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            for code, name in enumerate(names.dictionary.to_pylist()):
                at = np.flatnonzero(codes == code)
                first, total = at[0], sums.setdefault(name, np.zeros(points))
                x = lo[first] + np.arange(points) * (hi[first] - lo[first]) / (points - 1)
                if h[first] > 0:
                    values = e[at[there[at]]]
                    for i in range(points):
                        z = (x[i] - values) / h[first]
                        total[i] += np.exp(-0.5 * z * z).sum()
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * points, kind), pa.array(range(points), pa.int32()), pa.array(total)], names=["g", "k", "s"])

    return add


def kde(pairs: DataFrame, group: str = "model", points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` points from min to max, Scott bandwidth, every pair counted."""
    e = _e()
    stats = pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(e).alias("_lo"),
        F.max(e).alias("_hi"),
        (F.stddev_samp(e) * F.pow(F.count(F.lit(1)).cast("double"), F.lit(-0.2))).alias("_h"),
    )
    rows = pairs.select(group, e.cast("double").alias("_e")).join(stats, group).select(group, "_e", "_lo", "_hi", "_h")
    kind = pairs.schema[group].dataType.simpleString()
    sums = rows.mapInArrow(_kernel_sums(points), f"g {kind}, k int, s double").groupBy(F.col("g").alias(group), "k").agg(F.sum("s").alias("_s"))
    h = F.nullif(F.col("_h"), F.lit(0.0))  # equal values have no density
    out = sums.join(stats, group)
    x_out = F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    dens = F.col("_s") / (F.col("_n") * h * F.lit(SQRT_2PI))
    return out.select(group, F.col("k").cast("int").alias("k"), x_out.alias("x"), dens.alias("density"))


def hexbin(pairs: DataFrame, group: str = "model", nx: int = 60) -> DataFrame:
    """Counts per non-empty hexagonal cell of (actual, predicted), grid size ``nx``."""
    ny = int(math.floor(nx / math.sqrt(3.0)))
    stats = pairs.groupBy(group).agg(
        F.min("y").alias("_ax"), F.max("y").alias("_bx"), F.min("pred").alias("_ay"), F.max("pred").alias("_by")
    )
    rows = pairs.select(group, "y", "pred").join(stats, group)
    rx = F.col("_bx") - F.col("_ax")
    ry = F.col("_by") - F.col("_ay")
    u = F.when(rx == 0, F.lit(0.0)).otherwise(F.lit(float(nx)) * (F.col("y") - F.col("_ax")) / rx)
    v = F.when(ry == 0, F.lit(0.0)).otherwise(F.lit(float(ny)) * (F.col("pred") - F.col("_ay")) / ry)
    uv = rows.select(group, u.alias("u"), v.alias("v"), "_ax", "_bx", "_ay", "_by")
    au, av = F.bround("u", 0), F.bround("v", 0)
    bu, bv = F.floor("u") + F.lit(0.5), F.floor("v") + F.lit(0.5)
    da = (F.col("u") - au) ** 2 + F.lit(3.0) * (F.col("v") - av) ** 2
    db = (F.col("u") - bu) ** 2 + F.lit(3.0) * (F.col("v") - bv) ** 2
    pick_a = da < db
    cells = uv.select(
        group,
        F.when(pick_a, F.lit(1)).otherwise(F.lit(2)).alias("lattice"),
        F.when(pick_a, au).otherwise(bu).cast("double").alias("cu"),
        F.when(pick_a, av).otherwise(bv).cast("double").alias("cv"),
        F.least("_ax", "_ay").alias("lo"),
        F.greatest("_bx", "_by").alias("hi"),
    )
    return cells.groupBy(group, "lattice", "cu", "cv").agg(F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))


def top_weights(terms: DataFrame, k: int = 25) -> DataFrame:
    """The k largest weights of each model by magnitude, ties by term; stored copies collapse first."""
    unique = terms.dropDuplicates(["model_id", "position"])
    w = Window.partitionBy("model_id").orderBy(F.abs("weight").desc(), F.col("term").asc())
    ranked = unique.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("model_id", F.col("rank").cast("int").alias("rank"), "term", "weight", F.signum("weight").cast("int").alias("sign"))


def recent_alerts(pairs: DataFrame, n: int = 720, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """The latest ``n`` hours of each station with peak = max(y, pred) and an alert flag."""
    w = Window.partitionBy(KEY).orderBy(F.col(TIME).desc())
    recent = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    peak = F.greatest("y", "pred")
    return recent.select(KEY, TIME, "y", "pred", peak.alias("peak"), F.coalesce(peak >= F.lit(threshold), F.lit(False)).alias("alert"))
