import os

import pytest
from pyspark.sql import functions as F

from panelcast.operators import panel
from panelcast.plans import ingest, training
from panelcast.sources.store import read_stored, write_partitions
from helpers import reading, readings_df


def test_partition_replace_keeps_other_stations(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    a = readings_df(spark, [reading(1, 0, pm=1.0), reading(2, 0, pm=2.0)]).select("station_id", "pm2_5")
    write_partitions(a, path, ["station_id"])
    write_partitions(readings_df(spark, [reading(1, 0, pm=9.0)]).select("station_id", "pm2_5"), path, ["station_id"])
    write_partitions(readings_df(spark, [reading(1, 0, pm=9.0)]).select("station_id", "pm2_5"), path, ["station_id"])
    got = sorted((r.station_id, r.pm2_5) for r in read_stored(spark, path).collect())
    assert got == [(1, 9.0), (2, 2.0)]


def test_load_panel_cache_round_trip_and_rerun(spark, sf0001, scratch_dir):
    first = ingest.load_panel_cache(spark, sf0001, scratch_dir)
    expected = ingest.interpolate_gaps_linear(spark, sf0001)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    n_first = first.count()
    again = ingest.load_panel_cache(spark, sf0001, scratch_dir)
    assert again.count() == n_first
    stations = [int(d.split("=")[1]) for d in os.listdir(os.path.join(scratch_dir, "panel")) if d.startswith("station_id=")]
    assert sorted(stations) == sorted(r[0] for r in expected.select("station_id").distinct().collect())
    reasons = {r.reason for r in read_stored(spark, os.path.join(scratch_dir, "quarantine")).filter("_live").collect()}
    assert reasons <= {"off_hour", "out_of_span"} and reasons


def test_a_clean_load_empties_the_quarantine_of_its_stations(spark, scratch_dir):
    first = readings_df(spark, [reading(1, 0.5, pm=1.0), reading(2, 0.5, pm=1.0), reading(2, 1, pm=1.0)])
    kept = ingest.store_rejected(panel.rejected_readings(first), first, scratch_dir)
    assert sorted(r.station_id for r in kept.collect()) == [1, 2]
    clean = readings_df(spark, [reading(1, 1, pm=1.0)])
    kept = ingest.store_rejected(panel.rejected_readings(clean), clean, scratch_dir)
    assert [(r.station_id, r.reason) for r in kept.collect()] == [(2, "off_hour")]


def test_loading_a_panel_does_not_open_its_quarantine(spark, sf0001, scratch_dir, monkeypatch):
    opened = []
    monkeypatch.setattr(ingest, "read_stored", lambda session, path, *schema: opened.append(os.path.basename(path)) or read_stored(session, path, *schema))
    ingest.load_panel_cache(spark, sf0001, scratch_dir)
    assert opened == ["panel"] and os.path.isdir(os.path.join(scratch_dir, "quarantine"))


def test_scaler_and_model_round_trip(spark, sf0001, scratch_dir):
    stats = training.scaler_store_roundtrip(spark, sf0001, scratch_dir)
    p = training.prepare_data(spark, sf0001)
    assert sorted(stats.collect()) == sorted(p.stats.collect())
    weights = training.model_store_roundtrip(spark, sf0001, scratch_dir)
    stored = training.load_model(spark, scratch_dir)
    model = stored.model
    assert stored.scaler == p.scaler and stored.vocabulary == p.vocabulary and stored.spec == p.spec
    direct = training.fit_closed_form(p)
    assert sorted(weights.collect()) == sorted(direct.terms(spark, p.scaled_names).collect())
    data = p.model_data()
    diff = data.select((model.predict() - direct.predict()).alias("d")).agg(F.max(F.abs("d"))).first()[0]
    assert diff == pytest.approx(0.0, abs=0.0)


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "local[2]"
    applicationId = "app-test-fallback"

    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stands in for a local session started without spark.checkpoint.dir."""

    def __init__(self):
        self.conf = _Conf()
        self.sparkContext = _Context()


def test_local_session_without_checkpoint_dir_gets_one_private_folder():
    from panelcast.sources.store import job_folder, shared_root

    session = _Session()
    first = shared_root(session)
    assert shared_root(session) == first and os.path.isdir(first)
    assert session.sparkContext.dir.startswith(first)
    assert job_folder(session, "load_panel_cache", "/data/sf0.01").startswith(first)


def test_cluster_session_without_checkpoint_dir_is_an_error():
    from panelcast.sources.store import shared_root

    session = _Session()
    session.sparkContext.master = "spark://cluster:7077"
    session.sparkContext.applicationId = "app-test-cluster"
    with pytest.raises(RuntimeError):
        shared_root(session)


def test_inputs_with_one_last_name_have_stores_of_their_own(spark):
    from panelcast.sources.store import job_folder

    assert job_folder(spark, "job", "/a/tables") != job_folder(spark, "job", "/b/tables")
    assert job_folder(spark, "job", "/a/tables/") == job_folder(spark, "job", "/a/tables")
