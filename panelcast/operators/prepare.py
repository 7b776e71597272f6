"""From the feature table to standardised model data.

The chronological split ranks rows across the whole panel without sending
every row to one task: only the per-hour counts, bounded by the hours of the
span, pass through a global window; ranks inside an hour come from a window
partitioned by hour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import CITY, KEY, SCALER_STD_FLOOR, TARGET, TIME
from panelcast.functions.time import ts_literal

# Above this many distinct hours the per-hour offsets are joined, not broadcast.
BROADCAST_HOURS_LIMIT = 2_000_000


def complete_rows(features: DataFrame, feature_names: list[str], target: str = TARGET) -> DataFrame:
    """Rows whose target and every model feature are present."""
    cond = F.col(target).isNotNull()
    for c in feature_names:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def feature_vector(names: list[str]) -> Column:
    """The named columns as one ordered array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in names])


@dataclass(frozen=True)
class Vocabulary:
    """Dummy columns of a key: the included values in position order."""

    key: str
    reference: str | None
    values: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f"{self.key}_{v}" for v in self.values]

    def dummies(self) -> dict[str, Column]:
        """1.0 when the row's key equals the value exactly, else 0.0 (null keys give 0.0)."""
        return {
            f"{self.key}_{v}": F.when(F.col(self.key) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
            for v in self.values
        }


def city_vocabulary_table(frame: DataFrame, reference: str | None, key: str = CITY) -> DataFrame:
    """One row per distinct non-null key: its column name, whether it is included, its position.

    Positions number the included values from 0 in byte-wise order. The table
    is as small as the number of distinct keys.
    """
    values = frame.select(key).filter(F.col(key).isNotNull()).distinct()
    ref_present = F.max((F.col(key) == F.lit(reference)).cast("int")).over(Window.partitionBy()) if reference else None
    included = (F.col(key) != F.lit(reference)) | (ref_present == 0) if reference else F.lit(True)
    marked = values.select(key, included.alias("included"))
    pos = F.row_number().over(Window.partitionBy("included").orderBy(key)) - 1
    return marked.select(
        key,
        F.concat(F.lit(f"{key}_"), F.col(key)).alias("column"),
        "included",
        F.when(F.col("included"), pos).cast("int").alias("position"),
    )


def collect_vocabulary(table: DataFrame, reference: str | None, key: str = CITY) -> Vocabulary:
    rows = table.filter("included").orderBy("position").select(key).collect()
    return Vocabulary(key, reference, tuple(r[0] for r in rows))


def rank_within_hour(rows: DataFrame) -> DataFrame:
    """Each row's 0-based rank among its hour's rows by station, and its hour's row count.

    One shuffle by hour; an hour holds one row per station at most.
    """
    hour = Window.partitionBy(TIME)
    return rows.select(
        "*",
        (F.row_number().over(hour.orderBy(KEY)) - 1).alias("_in_hour"),
        F.count(F.lit(1)).over(hour).alias("_c"),
    )


def assign_split(ranked: DataFrame, train_ratio: float = 0.70, val_ratio: float = 0.15, hours_bound: int | None = None) -> DataFrame:
    """Global rank and split of rows ranked by ``rank_within_hour``.

    The per-hour counts (one row per distinct hour) pass through a global
    window for their running offsets. ``hours_bound`` is a proven upper bound
    on the distinct hours (the grid's length); below the limit the offsets
    table is broadcast. ``ranked`` is read twice, so callers cache it.
    """
    per_hour = ranked.groupBy(TIME).agg(F.first("_c").alias("_c"))
    before = Window.orderBy(TIME).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        TIME,
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    )
    if hours_bound is not None and hours_bound <= BROADCAST_HOURS_LIMIT:
        offsets = F.broadcast(offsets)
    out = ranked.join(offsets, TIME).withColumn("rank", (F.col("_start") + F.col("_in_hour")).cast("bigint"))
    cut1 = F.floor(F.col("_n").cast("double") * F.lit(float(train_ratio)))
    cut2 = F.floor(F.col("_n").cast("double") * F.lit(float(train_ratio + val_ratio)))
    split = F.when(F.col("rank") < cut1, F.lit("train")).when(F.col("rank") < cut2, F.lit("val")).otherwise(F.lit("test"))
    return out.withColumn("split", split).drop("_start", "_n", "_c", "_in_hour")


@dataclass(frozen=True)
class Cuts:
    """Where the split changes: the first (hour, key) of the validation rows and of the test rows, None if there are none."""

    val: tuple[int, int] | None
    test: tuple[int, int] | None

    def split(self) -> Column:
        """The split of a row, from its hour and key alone."""
        place = F.struct(F.unix_micros(TIME), F.col(KEY))
        val, test = (F.lit(True) if cut is None else place < F.struct(*[F.lit(v).cast("long") for v in cut]) for cut in (self.val, self.test))
        return F.when(val, "train").when(test, "val").otherwise("test")


def find_cuts(rows: DataFrame, train_ratio: float = 0.70, val_ratio: float = 0.15) -> Cuts:
    """The cuts of ``chronological_split``, found without ranking or moving the rows.

    The counts per hour, no more than the grid has hours, tell in which hour
    each cut falls and at which place; only the keys of these hours are ranked.
    ``rows`` is read twice, so callers cache it.
    """
    hours = sorted((r.us, r.n) for r in rows.groupBy(F.unix_micros(TIME).alias("us")).agg(F.count("*").alias("n")).collect())
    total, places, start = sum(n for _, n in hours), {}, 0
    ranks = [math.floor(total * ratio) for ratio in (float(train_ratio), float(train_ratio + val_ratio))]
    for us, n in hours:
        places |= {rank: (us, rank - start) for rank in ranks if start <= rank < start + n}
        start += n
    if not places:
        return Cuts(None, None)
    cut_hours = rows.select(TIME, KEY).filter(F.col(TIME).isin([ts_literal(us) for us, _ in places.values()]))
    at = F.row_number().over(Window.partitionBy(TIME).orderBy(KEY)) - 1
    ranked = cut_hours.select(F.unix_micros(TIME).alias("us"), KEY, at.alias("at"))
    found = [(F.col("us") == us) & (F.col("at") == n) for us, n in places.values()]
    keys = {(r.us, r["at"]): (r.us, r[KEY]) for r in ranked.filter(reduce(or_, found)).collect()}
    return Cuts(*[keys.get(places.get(rank)) for rank in ranks])


def chronological_split(
    rows: DataFrame, train_ratio: float = 0.70, val_ratio: float = 0.15, hours_bound: int | None = None
) -> DataFrame:
    """Rank rows by (ts, station_id) across the panel and cut at floor(n*train) and floor(n*(train+val)).

    Both products are computed in binary double precision.
    """
    return assign_split(rank_within_hour(rows), train_ratio, val_ratio, hours_bound)


def zscore_fit(frame: DataFrame, columns: list[str], target: str = TARGET, floor: float = SCALER_STD_FLOOR) -> DataFrame:
    """Mean and floored sample standard deviation of each column and the target, train rows only.

    The columns are summarised as one vector with MLlib's Summarizer: a
    numerically stable mean and unbiased variance per element, partially
    aggregated per task. The result has one row per column, the target last
    with position -1.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    names = list(columns) + [target]
    vec = array_to_vector(F.array(*[F.col(c).cast("double") for c in names]))
    train = frame.filter(F.col("split") == "train")
    summary = train.select(Summarizer.metrics("mean", "variance").summary(vec).alias("_s")).select(
        vector_to_array("_s.mean").alias("_m"), vector_to_array("_s.variance").alias("_v")
    )
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(-1 if i == len(names) - 1 else i).alias("position"),
            F.col("_m")[i].alias("mean"),
            F.sqrt(F.col("_v")[i]).alias("std"),
        )
        for i, c in enumerate(names)
    ]
    long = summary.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return long.select(
        "column",
        F.col("position").cast("int").alias("position"),
        "mean",
        F.greatest(F.coalesce(F.col("std"), F.lit(floor)), F.lit(floor)).alias("std"),
    )


def fit_scaler(frame: DataFrame, columns: list[str], target: str = TARGET, floor: float = SCALER_STD_FLOOR) -> "Scaler":
    """The statistics of ``zscore_fit`` as a Scaler, from one Summarizer pass."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    names = list(columns) + [target]
    vec = array_to_vector(F.array(*[F.col(c).cast("double") for c in names]))
    train = frame.filter(F.col("split") == "train")
    row = train.select(Summarizer.metrics("mean", "variance").summary(vec).alias("_s")).select(
        vector_to_array("_s.mean").alias("m"), vector_to_array("_s.variance").alias("v")
    ).first()
    if row is None or row["m"] is None:
        raise ValueError("no training rows to fit the scaler on")
    stds = [max(math.sqrt(v) if v is not None and v > 0 else 0.0, floor) for v in row["v"]]
    means = [float(m) for m in row["m"]]
    return Scaler(tuple(columns), tuple(means[:-1]), tuple(stds[:-1]), target, means[-1], stds[-1])


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics: feature columns in position order, and the target's."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    target: str
    target_mean: float
    target_std: float

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        rows = table.orderBy("position").collect()
        feats = [r for r in rows if r["position"] >= 0]
        tgt = [r for r in rows if r["position"] < 0]
        if not tgt:
            raise ValueError("scaler table has no target row")
        return cls(
            tuple(r["column"] for r in feats),
            tuple(float(r["mean"]) for r in feats),
            tuple(float(r["std"]) for r in feats),
            tgt[0]["column"],
            float(tgt[0]["mean"]),
            float(tgt[0]["std"]),
        )

    def x_scaled(self) -> Column:
        return F.array(
            *[(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(self.columns, self.means, self.stds)]
        )

    def y_scaled(self, column: str | None = None) -> Column:
        return (F.col(column or self.target) - F.lit(self.target_mean)) / F.lit(self.target_std)

    def inverse(self, scaled: Column) -> Column:
        return scaled * F.lit(self.target_std) + F.lit(self.target_mean)
