from types import SimpleNamespace

import numpy as np
import pytest

from panelcast.operators import ridge
from panelcast.plans import training


def _frame(spark, x, y, split="train"):
    rows = [([float(v) for v in np.atleast_1d(xi)], float(yi), split) for xi, yi in zip(x, y)]
    return spark.createDataFrame(rows, "x_scaled array<double>, y_scaled double, split string")


def test_closed_form_small_case(spark):
    g = ridge.gram_by_group(_frame(spark, [-1, 0, 1], [1, 3, 5]), 1)["train"]
    m = ridge.closed_form(g, 1.0)
    assert m.weights[0] == pytest.approx(0.8) and m.intercept == pytest.approx(3.0)


def test_gradient_and_one_step(spark):
    g = ridge.gram_by_group(_frame(spark, [-1, 0, 1], [1, 3, 5]), 1)["train"]
    gb, gi = ridge.gradient(g, np.zeros(1), 0.0, 1.0)
    assert gb[0] == pytest.approx(-8 / 3) and gi == pytest.approx(-6.0)
    res = ridge.full_batch_descent(g, g, 1.0, 0.1, 1, 5, 0.0)
    assert res.model.weights[0] == pytest.approx(0.266667, abs=1e-6) and res.model.intercept == pytest.approx(0.6)


def test_closed_form_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 3.0]) + 0.7 + rng.normal(scale=0.1, size=400)
    frame = _frame(spark, x, y).repartition(4)
    g = ridge.gram_by_group(frame, 5)["train"]
    for alpha in (0.0, 0.3):
        m = ridge.closed_form(g, alpha)
        xc, yc = x - x.mean(0), y - y.mean()
        beta = np.linalg.solve(xc.T @ xc / len(y) + alpha * np.eye(5), xc.T @ yc / len(y))
        assert np.allclose(m.weights, beta, atol=1e-9)
        assert m.intercept == pytest.approx(y.mean() - x.mean(0) @ beta)
        grad_b, grad_i = ridge.gradient(g, m.weights, m.intercept, alpha)
        assert np.abs(grad_b).max() < 1e-9 and abs(grad_i) < 1e-9


def test_minimum_norm_with_collinear_columns(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=300)
    x = np.column_stack([a, 2 * a, rng.normal(size=300)])
    y = 3 * a + x[:, 2]
    g = ridge.gram_by_group(_frame(spark, x, y), 3)["train"]
    m = ridge.closed_form(g, 0.0)
    expected = np.linalg.pinv(x - x.mean(0)) @ (y - y.mean())
    assert np.allclose(m.weights, expected, atol=1e-8)


def test_stopping_rule_example():
    assert ridge.stopping_rule([5, 4, 4, 4.5, 3], patience=2, tol=0.0) == (1, 4)


def test_minibatch_descent_approaches_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3))
    y = x @ np.array([0.5, -1.0, 2.0]) + rng.normal(scale=0.05, size=600)
    frame = _frame(spark, x[:500], y[:500]).unionByName(_frame(spark, x[500:], y[500:], "val"))
    grams = ridge.gram_by_group(frame, 3)
    batches = [grams["train"]]
    res = ridge.minibatch_descent(batches, grams["val"], 0.01, 0.05, 500, 20, 1e-9, seed=4)
    exact = ridge.closed_form(grams["train"], 0.01)
    assert np.allclose(res.model.weights, exact.weights, atol=1e-3)
    assert res.history[res.best_epoch].val_loss == res.best_val_loss


def test_nonfinite_loss_raises(spark):
    g = ridge.gram_by_group(_frame(spark, [-1, 0, 1], [1, 3, 5]), 1)["train"]
    with pytest.raises(FloatingPointError):
        ridge.full_batch_descent(g, g, 0.0, 1e6, 50, 100, 0.0)


def test_batch_size_holds_for_many_rows(spark, scratch_dir, monkeypatch):
    columns = ("id AS station_id", "timestamp_seconds(id) AS ts", "array(double(id)) AS x_scaled", "double(id) AS y_scaled", "if(id < 5000, 'train', 'val') AS split")
    rows = spark.range(5100).selectExpr(*columns)
    prepared = SimpleNamespace(model_data=lambda: rows, d=1)
    batches, val = training.minibatch_grams(prepared, 2, seed=1, folder=scratch_dir)
    assert batches.total().n == 5000 and val.n == 100
    assert batches.total().n / len(batches) < 3

    # smaller blocks hold the same batches, each visited once an epoch
    monkeypatch.setattr(training, "BATCHES_PER_BLOCK", 700)
    cut, _ = training.minibatch_grams(prepared, 2, seed=1, folder=scratch_dir)
    assert len(cut.blocks) == 4 and len(cut) == len(batches)
    visited = [sorted(g.matrix.tobytes() for g in b.shuffled(np.random.default_rng(0))) for b in (batches, cut)]
    assert visited[0] == visited[1]


def test_steps_combined_ahead_equal_steps_taken_in_turn(spark, scratch_dir, monkeypatch):
    columns = ("id AS station_id", "timestamp_seconds(id) AS ts", "array(sin(id), cos(3 * id)) AS x_scaled", "2 * sin(id) + 0.5 AS y_scaled", "if(id < 900, 'train', 'val') AS split")
    prepared = SimpleNamespace(model_data=lambda: spark.range(1000).selectExpr(*columns), d=2)
    monkeypatch.setattr(training, "BATCHES_PER_BLOCK", 40)
    monkeypatch.setattr(ridge, "EPOCHS_AHEAD", 2)
    batches, val = training.minibatch_grams(prepared, 9, seed=1, folder=scratch_dir)
    assert len(batches.blocks) == 3
    result = ridge.minibatch_descent(batches, val, 0.01, 0.02, 3, 5, 0.0, seed=7)

    beta, b = np.random.default_rng(7).normal(0.0, 0.01, 2), 0.0
    for epoch in range(3):
        for at in ridge.visiting_order(3, 7, epoch):
            block = batches.block(batches.blocks[at])
            for i in ridge.visiting_order(len(block), 7, epoch, batches.blocks[at] + 1):
                gb, gi = ridge.gradient(block[i], beta, b, 0.01)
                beta, b = beta - 0.02 * gb, b - 0.02 * gi
        assert result.history[epoch].val_loss == pytest.approx(ridge.mse(val, beta, b), rel=1e-9)
