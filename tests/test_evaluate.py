import pytest

from panelcast.operators import evaluate


def _pairs(spark, y, p, keys=None):
    keys = keys or ["m"] * len(y)
    return spark.createDataFrame(list(zip(keys, map(float, y), map(float, p))), "model string, y double, pred double")


def test_regression_metrics_example(spark):
    s = evaluate.error_summary(_pairs(spark, [10, 30, 40, 50], [12, 36, 34, 50]), ["model"]).first()
    assert s.rmse == pytest.approx(4.358899, abs=1e-6)
    assert s.r2 == pytest.approx(0.913143, abs=1e-6)
    assert s.mae == pytest.approx(3.5)
    assert (s.tp, s.fp, s.fn, s.tn) == (1, 1, 1, 1)


def test_alert_ratios_example(spark):
    t = evaluate.per_series_table(_pairs(spark, [10, 30, 40, 50], [12, 36, 34, 50]), ["model"]).first()
    assert t.F1_Bad == pytest.approx(0.5) and t.Recall_Bad == pytest.approx(0.5, abs=1e-8)
    assert t.n_samples == 4 and t.pct_bad == pytest.approx(50.0)


def _expand(spark, tp, fp, fn, tn, key):
    y = [40.0] * tp + [10.0] * fp + [40.0] * fn + [10.0] * tn
    p = [40.0] * tp + [40.0] * fp + [10.0] * fn + [10.0] * tn
    return list(zip([key] * len(y), y, p))


def test_confusion_counts_reproduce_published_scores(spark):
    # Confusion counts per city of one published run, with its F1 and recall.
    counts = {"danang": (662, 65, 75, 1801, 0.9044), "haiphong": (662, 53, 56, 1832, 0.9239),
              "hanoi": (637, 58, 67, 1841, 0.9107), "hcmc": (635, 63, 90, 1815, 0.8925)}
    rows = []
    for k, (tp, fp, fn, tn, _) in counts.items():
        rows += _expand(spark, tp, fp, fn, tn, k)
    df = spark.createDataFrame(rows, "model string, y double, pred double")
    table = {r.model: r for r in evaluate.per_series_table(df, ["model"]).collect()}
    for k, (_, _, _, _, f1) in counts.items():
        assert table[k].F1_Bad == pytest.approx(f1, abs=5e-5)
    total = evaluate.per_series_table(df.selectExpr("'all' AS model", "y", "pred"), ["model"]).first()
    assert total.F1_Bad == pytest.approx(0.9079, abs=5e-5) and total.Recall_Bad == pytest.approx(0.9001, abs=5e-5)


def test_class_report_keeps_both_classes(spark):
    df = _pairs(spark, [1, 2, 3], [1, 2, 40])
    rep = {r.label: r for r in evaluate.classification_report(df, ["model"]).collect()}
    assert list(rep) == ["Good/Moderate", "Unhealthy", "accuracy", "macro avg", "weighted avg"]
    assert rep["Unhealthy"].support == 0 and rep["Unhealthy"].precision == 0.0 and rep["Unhealthy"].f1 == 0.0
    assert rep["Good/Moderate"].recall == pytest.approx(2 / 3)
    assert rep["accuracy"].precision is None and rep["accuracy"].f1 == pytest.approx(2 / 3)
    assert rep["weighted avg"].f1 == pytest.approx(rep["Good/Moderate"].f1)


def test_class_report_matches_brute_force(spark):
    import random

    rnd = random.Random(2)
    y = [rnd.uniform(0, 80) for _ in range(300)]
    p = [v + rnd.gauss(0, 10) for v in y]
    rep = {r.label: r for r in evaluate.classification_report(_pairs(spark, y, p), ["model"]).collect()}
    yb = [v >= 35.4 for v in y]
    pb = [v >= 35.4 for v in p]
    for label, cls in (("Unhealthy", True), ("Good/Moderate", False)):
        tp = sum(a == cls and b == cls for a, b in zip(yb, pb))
        pp = sum(b == cls for b in pb)
        ap = sum(a == cls for a in yb)
        prec, rec = tp / pp, tp / ap
        assert rep[label].precision == pytest.approx(prec) and rep[label].recall == pytest.approx(rec)
        assert rep[label].f1 == pytest.approx(2 * prec * rec / (prec + rec)) and rep[label].support == ap


def test_reports_from_one_pass_equal_their_own_aggregations(spark):
    rows = [(k, 30.0 + i, 30.0 + i * 1.1, None if i == 3 else 33.0) for i in range(12) for k in (1, 2, None)][:-4]
    df = spark.createDataFrame(rows, "station_id long, y double, pred double, base double")
    errors = evaluate.whole_and_parts(df, "station_id")
    whole, parts = errors.filter("whole"), errors.filter("NOT whole")

    def same(a, b):
        a, b = (sorted(map(tuple, x.collect()), key=str) for x in (a, b))
        assert len(a) == len(b)
        for x, y in zip(a, b, strict=True):
            assert x == pytest.approx(y, nan_ok=True)

    same(evaluate.headline(whole, []), evaluate.headline_metrics(df, []))
    same(evaluate.class_report(whole, []), evaluate.classification_report(df, []))
    same(evaluate.series_table(parts, ["station_id"]), evaluate.per_series_table(df, ["station_id"]))
