"""The whole flow: what it leaves, and how a stopped run goes on."""

import os

import pytest

from panelcast.plans import end_to_end, training
from panelcast.plans.evaluation import evaluate_model_forecast
from panelcast.sources.store import read_stored


def changes(folder):
    """Every stored file with its last change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_stopped_run_goes_on_from_its_last_finished_stage(spark, sf0001, scratch_dir, monkeypatch):
    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(training, "train_and_store", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            end_to_end.forecast_end_to_end(spark, sf0001, scratch_dir)
    stored = {name: changes(os.path.join(scratch_dir, name)) for name in ("cache", "feed", "features")}
    manifest = {r.table: r for r in end_to_end.forecast_end_to_end(spark, sf0001, scratch_dir).collect()}
    assert stored == {name: changes(os.path.join(scratch_dir, name)) for name in stored}
    assert {"cache/panel", "feed/panel", "features", "test_predictions", "model/weights", "model/vocabulary", "summary", "residual_lowess"} <= set(manifest)
    assert all(read_stored(spark, r.path).count() == r.rows for r in manifest.values())
    assert manifest["features"].rows == manifest["cache/panel"].rows
    summary = read_stored(spark, manifest["summary"].path).first()
    exact = evaluate_model_forecast(spark, sf0001, scratch_dir + "/exact").first()
    assert summary.n_test == exact.n_test and summary.rmse_baseline == pytest.approx(exact.rmse_baseline, rel=1e-9)
