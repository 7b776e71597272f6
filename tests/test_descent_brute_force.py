import numpy as np

from panelcast.plans import training
from panelcast.sources.tables import read_table


def test_full_batch_history_matches_rowwise_numpy(spark, sf0001):
    p = training.prepare_data(spark, sf0001)
    rows = p.model_data().select("split", "x_scaled", "y_scaled").toPandas()
    cfg = read_table(spark, sf0001, "run_configs").filter("run_id = 1").first()
    got = training.ridge_full_batch_descent(spark, sf0001).orderBy("epoch").toPandas()

    def arrays(split):
        part = rows[rows.split == split]
        return np.vstack(part.x_scaled.to_numpy()), part.y_scaled.to_numpy(dtype=float)

    x, y = arrays("train")
    xv, yv = arrays("val")
    beta, b = np.zeros(x.shape[1]), 0.0
    best, waited, history, best_epoch = np.inf, 0, [], 0
    for epoch in range(cfg.max_epochs):
        e = x @ beta + b - y
        beta, b = beta - cfg.learning_rate * ((2 / len(y)) * x.T @ e + 2 * cfg.alpha * beta), b - cfg.learning_rate * (2 / len(y)) * e.sum()
        e = x @ beta + b - y
        ev = xv @ beta + b - yv
        train_loss, val_loss = float(np.mean(e * e) + cfg.alpha * beta @ beta), float(np.mean(ev * ev))
        history.append((train_loss, val_loss))
        if val_loss < best - cfg.tol:
            best, waited, best_epoch = val_loss, 0, epoch
        else:
            waited += 1
            if waited >= cfg.patience:
                break
    assert len(got) == len(history)
    assert np.allclose(got.train_loss, [h[0] for h in history], rtol=1e-9, atol=1e-12)
    assert np.allclose(got.val_loss, [h[1] for h in history], rtol=1e-9, atol=1e-12)
    assert got.is_best.sum() == 1 and int(got[got.is_best].epoch.iloc[0]) == best_epoch + 1
