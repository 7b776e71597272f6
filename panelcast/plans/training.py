"""Preparation and training jobs.

The complete feature rows are cached once per job because several actions read
them: the search for the split's cuts, the scaler fit, the Gram pass and the
returned rows. Only small summaries reach the driver: the dummy
vocabulary, the scaler statistics and the Gram matrices.
"""

from __future__ import annotations

import math
import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import (
    CITY,
    DEFAULT_REFERENCE_CITY,
    KEY,
    TARGET,
    TIME,
    FeatureSpec,
    Span,
    model_feature_columns,
)
from panelcast.operators import prepare, ridge
from panelcast.operators.features import filled_features
from panelcast.operators.panel import hourly_backbone, station_cities
from panelcast.operators.prepare import Scaler, Vocabulary
from panelcast.plans.features import feature_table
from panelcast.plans.ingest import feed_grid
from panelcast.plans.models import StoredModel, load_model, save_model
from panelcast.sources.store import job_folder, read_stored, write_partitions, write_table
from panelcast.sources.tables import read_table

SPEC = FeatureSpec()
#: Summaries of so many batches are in memory at a time, about 50 MB.
BATCHES_PER_BLOCK = 2_048


_LAST_PERSISTED: list[DataFrame] = []


def _release_latest() -> None:
    """Release the table persisted by the last preparation, once nothing reads it any more."""
    while _LAST_PERSISTED:
        _LAST_PERSISTED.pop().unpersist()


def _persist_latest(df: DataFrame) -> DataFrame:
    """Persist ``df`` and release the table persisted by the previous preparation."""
    _release_latest()
    _LAST_PERSISTED.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return df


@dataclass
class Prepared:
    """Encoded, complete, split model data with its fitted scaler."""

    frame: DataFrame
    vocabulary: Vocabulary
    vocabulary_table: DataFrame
    stats: DataFrame
    scaler: Scaler
    feature_names: list[str]
    spec: FeatureSpec = SPEC

    @property
    def scaled_names(self) -> list[str]:
        return list(self.scaler.columns)

    @property
    def d(self) -> int:
        return len(self.scaler.columns)

    def model_data(self) -> DataFrame:
        return self.frame.select(
            KEY,
            TIME,
            CITY,
            "split",
            TARGET,
            self.scaler.y_scaled().alias("y_scaled"),
            self.scaler.x_scaled().alias("x_scaled"),
        )


def station_city_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city key of every station of the panel, as the feature table carries it.

    The feature table holds every grid hour of every station in the readings,
    with the station's normalised city, so its distinct cities are those of
    the distinct stations; this avoids computing the feature windows.
    """
    ids = read_table(spark, tables_dir, "panel_readings").select(KEY).distinct()
    return ids.join(station_cities(read_table(spark, tables_dir, "stations")), KEY, "left").select(CITY)


def prepared_features(spark: SparkSession, tables_dir: str, spec: FeatureSpec, span: Span, moved: dict[str, int] | None = None) -> DataFrame:
    """The feature table as a lazy plan; ``moved`` names columns with the target of other hours."""
    readings, stations = (read_table(spark, tables_dir, name) for name in ("panel_readings", "stations"))
    return filled_features(hourly_backbone(readings, stations, span), spec, moved)


def complete_feature_rows(spark: SparkSession, tables_dir: str, spec: FeatureSpec = SPEC) -> DataFrame:
    return prepare.complete_rows(feature_table(spark, tables_dir, spec), model_feature_columns(spec))


def prepare_data(
    spark: SparkSession,
    tables_dir: str,
    spec: FeatureSpec = SPEC,
    reference: str | None = DEFAULT_REFERENCE_CITY,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    span: Span = Span(),
    table: DataFrame | None = None,
) -> Prepared:
    """Model data from the landed readings, or from ``table``, a stored feature table built with ``spec``."""
    feats = prepared_features(spark, tables_dir, spec, span) if table is None else table
    vocab_table = prepare.city_vocabulary_table(station_city_keys(spark, tables_dir), reference)
    vocabulary = prepare.collect_vocabulary(vocab_table, reference)
    names = model_feature_columns(spec)
    complete = _persist_latest(prepare.complete_rows(feats, names))
    cuts = prepare.find_cuts(complete, train_ratio, val_ratio)
    frame = complete.withColumn("split", cuts.split()).withColumns(vocabulary.dummies())
    scaler = prepare.fit_scaler(frame, names + vocabulary.columns)
    stats_df = spark.createDataFrame(
        [(c, i, m, s) for i, (c, m, s) in enumerate(zip(scaler.columns, scaler.means, scaler.stds))]
        + [(scaler.target, -1, scaler.target_mean, scaler.target_std)],
        "column string, position int, mean double, std double",
    )
    return Prepared(frame, vocabulary, vocab_table, stats_df, scaler, names, spec)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-hours whose target and every model feature are present."""
    return complete_feature_rows(spark, tables_dir).select(KEY, TIME)


def select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete station-hour's model inputs as one ordered array of doubles, with its target."""
    rows = complete_feature_rows(spark, tables_dir)
    return rows.select(KEY, TIME, prepare.feature_vector(model_feature_columns(SPEC)).alias("features"), TARGET)


def one_hot_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dummy vocabulary, leaving out the baseline city (lacvien by default)."""
    return prepare.city_vocabulary_table(station_city_keys(spark, tables_dir), DEFAULT_REFERENCE_CITY)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test by time across the whole panel, 70/15/15."""
    keys = _persist_latest(complete_feature_rows(spark, tables_dir).select(KEY, TIME))
    return prepare.chronological_split(keys, 0.70, 0.15, hours_bound=Span().hours).select(KEY, TIME, "rank", "split")


def zscore_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and floored sample standard deviation of every model input and the target, train rows only."""
    return prepare_data(spark, tables_dir).stats


def zscore_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete station-hour standardised with the training statistics."""
    return prepare_data(spark, tables_dir).model_data().select(KEY, TIME, "x_scaled", "y_scaled")


def zscore_inverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised targets returned to micrograms per cubic metre."""
    p = prepare_data(spark, tables_dir)
    return p.model_data().select(KEY, TIME, p.scaler.inverse(F.col("y_scaled")).alias(TARGET))


def prepare_training_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded, complete, split and standardised model data; stores the scaler and the vocabulary."""
    p = prepare_data(spark, tables_dir)
    folder = out_dir or job_folder(spark, "prepare_training_data", tables_dir)
    write_table(p.stats, os.path.join(folder, "scaler"))
    write_table(p.vocabulary_table, os.path.join(folder, "vocabulary"))
    return p.model_data().select(KEY, TIME, CITY, "split", TARGET, "y_scaled", "x_scaled")


def scaler_store_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fitted scaler statistics and read them back unchanged."""
    p = prepare_data(spark, tables_dir)
    path = os.path.join(out_dir or job_folder(spark, "scaler_store_roundtrip", tables_dir), "scaler")
    write_table(p.stats, path)
    return read_stored(spark, path, p.stats.schema)


# Ridge.


def split_grams(p: Prepared) -> dict[str, ridge.Gram]:
    return ridge.gram_by_group(p.model_data(), p.d, group_col="split")


def fit_closed_form(p: Prepared, alpha: float = 1.0, grams: dict | None = None) -> ridge.RidgeModel:
    grams = grams or split_grams(p)
    return ridge.closed_form(grams["train"], alpha)


def ridge_closed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact pooled ridge weights on standardised training rows, alpha 1."""
    p = prepare_data(spark, tables_dir)
    return fit_closed_form(p).terms(spark, p.scaled_names)


def ridge_loss_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and gradient of the exact model on the training rows, from one data pass."""
    p = prepare_data(spark, tables_dir)
    grams = split_grams(p)
    model = ridge.closed_form(grams["train"], 1.0)
    g = grams["train"]
    gb, gi = ridge.gradient(g, model.weights, model.intercept, 1.0)
    m = ridge.mse(g, model.weights, model.intercept)
    loss = m + 1.0 * float(model.weights @ model.weights)
    rows = [(i, float(v), m, loss) for i, v in enumerate(gb)] + [(-1, float(gi), m, loss)]
    return spark.createDataFrame(rows, "position int, grad double, mse double, loss double")


def _run_configs(spark: SparkSession, tables_dir: str) -> list:
    return read_table(spark, tables_dir, "run_configs").orderBy("run_id").collect()


def _history_rows(result: ridge.DescentResult) -> list[tuple]:
    return [(h.epoch, h.train_loss, h.val_loss, h.epoch == result.best_epoch + 1) for h in result.history]


def ridge_full_batch_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-batch descent from zero weights with early stopping, settings of run 1."""
    p = prepare_data(spark, tables_dir)
    grams = split_grams(p)
    cfg = [r for r in _run_configs(spark, tables_dir) if r["run_id"] == 1][0]
    res = ridge.full_batch_descent(grams["train"], grams["val"], cfg["alpha"], cfg["learning_rate"], cfg["max_epochs"], cfg["patience"], cfg["tol"])
    return spark.createDataFrame(_history_rows(res), "epoch int, train_loss double, val_loss double, is_best boolean")


def _descent_per_run(spark: SparkSession, tables_dir: str) -> list[tuple]:
    p = prepare_data(spark, tables_dir)
    grams = split_grams(p)
    _release_latest()
    out = []
    for cfg in _run_configs(spark, tables_dir):
        res = ridge.full_batch_descent(grams["train"], grams["val"], cfg["alpha"], cfg["learning_rate"], cfg["max_epochs"], cfg["patience"], cfg["tol"])
        out.append((cfg, res))
    return out


def early_stopping_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run configuration, where full-batch training stops and which epoch it keeps."""
    rows = [
        (cfg["run_id"], res.best_epoch, len(res.history), res.best_val_loss, res.stopped_early and len(res.history) < cfg["max_epochs"])
        for cfg, res in _descent_per_run(spark, tables_dir)
    ]
    return spark.createDataFrame(rows, "run_id bigint, best_epoch int, epochs_run int, best_val_loss double, stopped_early boolean")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run configuration and epoch, training and validation loss with the kept epoch marked."""
    rows = []
    for cfg, res in _descent_per_run(spark, tables_dir):
        rows += [(cfg["run_id"], *r) for r in _history_rows(res)]
    return spark.createDataFrame(rows, "run_id bigint, epoch int, train_loss double, val_loss double, is_best boolean")


def ridge_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the exact model for every complete station-hour, scaled and in original units."""
    p = prepare_data(spark, tables_dir)
    model = fit_closed_form(p)
    scaled = model.predict()
    return p.model_data().select(KEY, TIME, "split", scaled.alias("pred_scaled"), p.scaler.inverse(scaled).alias("pred"))


def ridge_alpha_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fit per stored penalty: validation MSE (scaled) and test RMSE and MAE (original units).

    One Gram pass serves every fit; one more pass scores the test rows of all
    penalties at once.
    """
    p = prepare_data(spark, tables_dir)
    grams = split_grams(p)
    cfgs = _run_configs(spark, tables_dir)
    alphas = sorted({float(c["alpha"]) for c in cfgs})
    models = {a: ridge.closed_form(grams["train"], a) for a in alphas}
    test = p.model_data().filter(F.col("split") == "test")
    aggs = []
    for i, a in enumerate(alphas):
        e = p.scaler.inverse(models[a].predict()) - F.col(TARGET)
        aggs += [F.sqrt(F.avg(e * e)).alias(f"rmse{i}"), F.avg(F.abs(e)).alias(f"mae{i}")]
    scores = test.agg(*aggs).collect()[0]
    rows = []
    for c in cfgs:
        a = float(c["alpha"])
        i = alphas.index(a)
        m = models[a]
        rows.append((c["run_id"], a, ridge.mse(grams["val"], m.weights, m.intercept), scores[f"rmse{i}"], scores[f"mae{i}"]))
    return spark.createDataFrame(rows, "run_id bigint, alpha double, val_mse double, test_rmse double, test_mae double")


def minibatch_grams(p: Prepared, batch_size: int, seed: int, folder: str) -> tuple[ridge.StoredBatches, ridge.Gram]:
    """Training rows assigned to fixed batches by a seeded hash of (station, hour); one Gram per batch.

    There are as many batches as ``batch_size`` goes into the training rows,
    rounded up, whatever their number. Each batch is summed in one task, so that
    tasks do not hold a matrix for every batch. The matrices are stored under
    ``folder`` in blocks of ``BATCHES_PER_BLOCK``, each of which is combined in one task.
    """
    data = p.model_data()
    n_train = data.filter(F.col("split") == "train").count()
    n_batches = max(1, math.ceil(n_train / batch_size))
    batch = F.pmod(F.xxhash64(F.lit(seed), F.col(KEY), F.col(TIME)), F.lit(n_batches))
    group = F.when(F.col("split") == "train", F.concat(F.lit("b"), batch.cast("string"))).otherwise(F.col("split"))
    place = F.when(F.col("split") == "train", F.xxhash64(batch)).otherwise(F.xxhash64(KEY, TIME))
    rows = data.select("x_scaled", "y_scaled", group.alias("_g"), place.alias("_place")).repartition("_place")
    number = F.when(F.col("group").startswith("b"), F.substring("group", 2, 20).cast("long"))
    block = F.coalesce(F.floor(number / BATCHES_PER_BLOCK), F.lit(-1)).cast("int")
    path = os.path.join(folder, uuid.uuid4().hex)
    write_partitions(ridge.gram_sums(rows, p.d, group_col="_g").withColumn("batch", number).withColumn("block", block), path, ["block"])
    stored = read_stored(data.sparkSession, path)
    val = stored.filter((F.col("block") == -1) & (F.col("group") == "val")).first()
    if val is None:
        raise ValueError("no validation rows to stop training by")
    return ridge.StoredBatches(stored.filter(F.col("block") >= 0)), ridge.as_gram(val["gram"])


def _minibatch_result(spark: SparkSession, tables_dir: str, run_id: int = 1, p: Prepared | None = None):
    p = p or prepare_data(spark, tables_dir)
    cfg = [r for r in _run_configs(spark, tables_dir) if r["run_id"] == run_id][0]
    batches, val = minibatch_grams(p, cfg["batch_size"], cfg["seed"], job_folder(spark, "minibatches", tables_dir))
    res = ridge.minibatch_descent(batches, val, cfg["alpha"], cfg["learning_rate"], cfg["max_epochs"], cfg["patience"], cfg["tol"], cfg["seed"])
    settings = {k: cfg[k] for k in ("alpha", "learning_rate", "max_epochs", "batch_size", "patience", "tol", "seed")}
    settings |= {"best_epoch": res.best_epoch, "epochs_run": len(res.history), "mean_batch_rows": batches.total().n / len(batches)}
    return p, res, settings


def ridge_minibatch_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffled mini-batch descent with early stopping (run 1 settings): the loss curve."""
    _, res, _ = _minibatch_result(spark, tables_dir)
    return spark.createDataFrame(_history_rows(res), "epoch int, train_loss double, val_loss double, is_best boolean")


def store_model(spark: SparkSession, folder: str, model: ridge.RidgeModel, p: Prepared, settings: dict) -> StoredModel:
    """Store a model with its scaler, vocabulary and settings, and read it back."""
    save_model(spark, folder, model, p.stats, p.vocabulary_table, p.scaled_names, p.spec, p.vocabulary.reference, settings)
    return load_model(spark, folder)


def train_and_store(spark: SparkSession, tables_dir: str, folder: str, p: Prepared | None = None) -> StoredModel:
    """Mini-batch descent with early stopping (run 1 settings); the stored model, with its loss history."""
    p, res, settings = _minibatch_result(spark, tables_dir, p=p)
    return store_model(spark, folder, res.model, p, settings)


def train_ridge_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training job: mini-batch descent with early stopping, then store weights, intercept,
    settings, vocabulary, scaler and loss history. Returns the stored weights."""
    return train_and_store(spark, tables_dir, out_dir or job_folder(spark, "train_ridge_model", tables_dir)).weights(spark)


def model_store_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the exact model with all that it needs to score, and read its weights back."""
    p = prepare_data(spark, tables_dir)
    folder = out_dir or job_folder(spark, "model_store_roundtrip", tables_dir)
    return store_model(spark, folder, fit_closed_form(p), p, {"alpha": 1.0}).weights(spark)


def forecast_new_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the cached stations, then predict PM2.5 at the stations of the feed path.

    The predictions come from the stored model alone: nothing of the new
    stations enters its weights or statistics. They are stored by station.
    """
    folder = out_dir or job_folder(spark, "forecast_new_stations", tables_dir)
    stored = train_and_store(spark, tables_dir, os.path.join(folder, "model"))
    predictions = stored.score(filled_features(feed_grid(spark, tables_dir), stored.spec))
    write_table(predictions.repartitionByRange(KEY, TIME).sortWithinPartitions(KEY, TIME), os.path.join(folder, "predictions"))
    return read_stored(spark, os.path.join(folder, "predictions"), predictions.schema)
