from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.operators import prepare
from helpers import T0


def test_vocabulary_drops_reference_only_when_present(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("a",)], "city string")
    with_ref = {r.city: (r.included, r.position) for r in prepare.city_vocabulary_table(df, "b").collect()}
    assert with_ref == {"a": (True, 0), "b": (False, None), "c": (True, 1)}
    absent = prepare.collect_vocabulary(prepare.city_vocabulary_table(df, "z"), "z")
    assert absent.values == ("a", "b", "c")


def test_dummies_null_key_gives_zeros(spark):
    vocab = prepare.Vocabulary("city", "b", ("a", "c"))
    df = spark.createDataFrame([("a",), (None,), ("zz",)], "city string")
    rows = df.select(*[c.alias(k) for k, c in vocab.dummies().items()]).collect()
    assert [tuple(r) for r in rows] == [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_split_90_rows(spark):
    rows = [(i % 3, T0 + timedelta(hours=i // 3)) for i in range(90)]
    df = spark.createDataFrame(rows, "station_id long, ts timestamp")
    out = prepare.chronological_split(df, 0.7, 0.15, hours_bound=30)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 14, "test": 14}
    ranks = sorted((r.rank, r.ts, r.station_id) for r in out.collect())
    assert [r[0] for r in ranks] == list(range(90))
    assert [r[1:] for r in ranks] == sorted(r[1:] for r in ranks)


def test_split_is_chronological(spark):
    rows = [(s, T0 + timedelta(hours=h)) for s in range(5) for h in range(20) if (s + h) % 3]
    out = prepare.chronological_split(spark.createDataFrame(rows, "station_id long, ts timestamp"), 0.6, 0.2).collect()
    last = {k: max(r.ts for r in out if r.split == k) for k in ("train", "val")}
    first = {k: min(r.ts for r in out if r.split == k) for k in ("val", "test")}
    assert last["train"] <= first["val"] and last["val"] <= first["test"]


def test_zscore_fit_floor_and_train_only(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, 10.0, "train"), (2.0, 5.0, 20.0, "train"), (3.0, 5.0, 30.0, "train"), (100.0, 7.0, 99.0, "test")],
        "a double, b double, pm2_5 double, split string",
    )
    stats = {r.column: (r.position, r.mean, r.std) for r in prepare.zscore_fit(df, ["a", "b"]).collect()}
    assert stats["a"] == (0, pytest.approx(2.0), pytest.approx(1.0))
    assert stats["b"] == (1, pytest.approx(5.0), pytest.approx(1e-8))
    assert stats["pm2_5"] == (-1, pytest.approx(20.0), pytest.approx(10.0))


def test_scale_then_inverse_round_trip(spark):
    df = spark.createDataFrame([(1.0, 12.5, "train"), (4.0, 30.0, "train"), (9.0, 41.0, "val")], "a double, pm2_5 double, split string")
    scaler = prepare.Scaler.from_table(prepare.zscore_fit(df, ["a"]))
    back = df.select(F.col("pm2_5"), scaler.inverse(scaler.y_scaled()).alias("back")).collect()
    for r in back:
        assert r.back == pytest.approx(r.pm2_5)
