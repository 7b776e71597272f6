"""Pooled ridge regression from sufficient statistics.

Squared loss and its gradient depend on the data only through the Gram matrix
``G = Z'Z`` of ``Z = [X, 1, y]``. One Spark pass computes a partial ``G`` per
task with NumPy over Arrow batches and sums them as vectors in a shuffle;
everything after that (exact solve, loss, gradient, descent epochs) works on
matrices of side d + 2, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Epochs whose steps are combined in one pass over the stored batches.
EPOCHS_AHEAD = 32
PARTIAL_GRAM = T.StructType([T.StructField("group", T.StringType()), T.StructField("gram", T.ArrayType(T.DoubleType()))])


def _partial_grams(x_col: str, y_col: str, group_col: str | None, d: int):
    """Per task: one summed Gram matrix per group, from Arrow batches without per-row Python."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[str, np.ndarray] = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = batch.column(x_col).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, d)
            y = batch.column(y_col).to_numpy(zero_copy_only=False).astype(np.float64)
            z = np.hstack([x, np.ones((n, 1)), y.reshape(-1, 1)])
            groups = np.array(batch.column(group_col).to_pylist(), dtype=object) if group_col else np.full(n, "all", dtype=object)
            order = np.argsort(groups, kind="stable")
            groups, z = groups[order], z[order]
            bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = z[a:b]
                gram = part.T @ part
                key = groups[a]
                acc[key] = acc[key] + gram if key in acc else gram
        if acc:
            keys = list(acc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([acc[k].ravel() for k in keys], pa.list_(pa.float64()))],
                names=["group", "gram"],
            )

    return run


@dataclass(frozen=True)
class Gram:
    """Sufficient statistics of one row group: G = Z'Z with Z = [X, 1, y]."""

    matrix: np.ndarray

    @property
    def d(self) -> int:
        return self.matrix.shape[0] - 2

    @property
    def n(self) -> float:
        return float(self.matrix[self.d, self.d])

    @property
    def xx(self) -> np.ndarray:
        return self.matrix[: self.d, : self.d]

    @property
    def sx(self) -> np.ndarray:
        return self.matrix[: self.d, self.d]

    @property
    def xy(self) -> np.ndarray:
        return self.matrix[: self.d, self.d + 1]

    @property
    def sy(self) -> float:
        return float(self.matrix[self.d, self.d + 1])

    @property
    def yy(self) -> float:
        return float(self.matrix[self.d + 1, self.d + 1])

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.matrix + other.matrix)


def gram_sums(frame: DataFrame, d: int, x_col: str = "x_scaled", y_col: str = "y_scaled", group_col: str | None = "split") -> DataFrame:
    """One Gram matrix per value of ``group_col`` (or one for all rows), in one pass: (group, gram).

    Each task folds its rows into one partial matrix per group (NumPy over
    Arrow batches); MLlib's Summarizer then sums the partial matrices as
    vectors with map-side combining, so no group is ever gathered in one task.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    cols = [x_col, y_col] + ([group_col] if group_col else [])
    parts = frame.select(*cols).mapInArrow(_partial_grams(x_col, y_col, group_col, d), PARTIAL_GRAM)
    summed = parts.groupBy("group").agg(Summarizer.sum(array_to_vector("gram")).alias("_s"))
    return summed.select("group", vector_to_array("_s").alias("gram"))


def as_gram(values: list[float] | np.ndarray) -> Gram:
    return Gram(square(values))


def gram_by_group(frame: DataFrame, d: int, x_col: str = "x_scaled", y_col: str = "y_scaled", group_col: str | None = "split") -> dict[str, Gram]:
    """The matrices of ``gram_sums``, for few groups: the driver receives (d + 2)^2 values for each."""
    return {r["group"]: as_gram(r["gram"]) for r in gram_sums(frame, d, x_col, y_col, group_col).collect()}


class StoredBatches:
    """The Gram matrices of any number of batches, in a stored table (block, batch, gram).

    A single block is read once and held by the driver. Of more than one, tasks
    combine the steps of a whole epoch (``epoch_maps``).
    """

    def __init__(self, table: DataFrame | None, held: list[Gram] | None = None):
        """From a stored table, or from a few matrices that are held already."""
        self.table = table
        self.held: tuple[int, list[Gram]] | None = None if held is None else (0, held)
        sizes = {0: len(held)} if held is not None else {r["block"]: r["count"] for r in table.groupBy("block").count().collect()}
        self.blocks, self.count = sorted(sizes), sum(sizes.values())

    def __len__(self) -> int:
        return self.count

    def block(self, number: int) -> list[Gram]:
        """The matrices of one block, in order of their batches."""
        if self.held is None or self.held[0] != number:
            self.held = None
            rows = self.table.filter(F.col("block") == number).select("batch", "gram").collect()
            self.held = number, [as_gram(r["gram"]) for r in sorted(rows, key=lambda r: r["batch"])]
        return self.held[1]

    def total(self) -> Gram:
        """The matrix of all rows."""
        if len(self.blocks) > 1:
            import pandas as pd

            def added(rows: pd.DataFrame) -> pd.DataFrame:
                return pd.DataFrame({"gram": [np.sum(np.stack(rows["gram"]), axis=0)]})

            sums = self.table.select("block", "gram").groupBy("block").applyInPandas(added, "gram array<double>").collect()
            return as_gram(np.sum([r["gram"] for r in sums], axis=0))
        return Gram(sum(g.matrix for number in self.blocks for g in self.block(number)))

    def shuffled(self, rng: np.random.Generator) -> Iterator[Gram]:
        """Every batch once: blocks in random order, and the batches of each in random order."""
        for at in rng.permutation(len(self.blocks)):
            batches = self.block(self.blocks[at])
            for i in rng.permutation(len(batches)):
                yield batches[i]

    def epoch_maps(self, epochs: range, alpha: float, learning_rate: float, seed: int) -> dict[int, np.ndarray]:
        """What each epoch does to the weights, as one matrix on (weights, intercept, 1).

        A step is a linear map of the weights that depends on its batch alone, so
        the steps of an epoch can be multiplied before the weights are known: per
        block in parallel, then over the blocks. Every epoch visits the blocks, and
        the batches of each, in a new seeded order (``visiting_order``).
        """
        import pandas as pd

        def of_block(rows: pd.DataFrame) -> pd.DataFrame:
            block = int(rows["block"].iloc[0])
            steps = [step_map(as_gram(g), alpha, learning_rate) for g in rows.sort_values("batch")["gram"]]
            maps = [chained(steps[i] for i in visiting_order(len(steps), seed, epoch, block + 1)) for epoch in epochs]
            return pd.DataFrame({"epoch": list(epochs), "block": block, "map": [m.ravel() for m in maps]})

        def of_epoch(rows: pd.DataFrame) -> pd.DataFrame:
            epoch, maps = int(rows["epoch"].iloc[0]), [square(m) for m in rows.sort_values("block")["map"]]
            return pd.DataFrame({"epoch": [epoch], "map": [chained(maps[i] for i in visiting_order(len(maps), seed, epoch)).ravel()]})

        by_block = self.table.select("block", "batch", "gram").groupBy("block").applyInPandas(of_block, "epoch long, block long, map array<double>")
        return {r["epoch"]: square(r["map"]) for r in by_block.groupBy("epoch").applyInPandas(of_epoch, "epoch long, map array<double>").collect()}


def visiting_order(n: int, *seeds: int) -> np.ndarray:
    return np.random.default_rng(seeds).permutation(n)


def square(values: list[float] | np.ndarray) -> np.ndarray:
    side = round(len(values) ** 0.5)
    return np.asarray(values, dtype=np.float64).reshape(side, side)


def step_map(g: Gram, alpha: float, learning_rate: float) -> np.ndarray:
    """One step of descent on a batch, as a matrix on (weights, intercept, 1)."""
    slope = (2.0 / g.n) * g.matrix
    slope[:, -1] *= -1.0
    slope[-1] = 0.0
    slope[range(g.d), range(g.d)] += 2.0 * alpha
    return np.eye(g.d + 2) - learning_rate * slope


def chained(maps: Iterable[np.ndarray]) -> np.ndarray:
    """The map that applies the given ones in turn."""
    return reduce(lambda done, m: m @ done, maps)


@dataclass(frozen=True)
class RidgeModel:
    """Weights on the standardised features and an unpenalised intercept."""

    weights: np.ndarray
    intercept: float
    alpha: float
    history: tuple = field(default=())
    best_epoch: int | None = None

    def predict(self, x_col: str = "x_scaled") -> Column:
        """x . beta + b as a native expression; not clipped."""
        w = F.array(*[F.lit(float(v)) for v in self.weights])
        products = F.zip_with(F.col(x_col), w, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(self.intercept))

    def terms(self, spark: SparkSession, names: list[str]) -> DataFrame:
        """One row per feature position with its weight, and position -1 for the intercept."""
        rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, self.weights))]
        rows.append((-1, "intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "position int, term string, weight double")


def closed_form(g: Gram, alpha: float) -> RidgeModel:
    """Exact minimiser of mean(e^2) + alpha |beta|^2 with a free intercept.

    beta = (C + alpha I)^-1 c with population covariances; for alpha 0 the
    minimum-norm least-squares solution.
    """
    n = g.n
    mx = g.sx / n
    my = g.sy / n
    cov = g.xx / n - np.outer(mx, mx)
    cxy = g.xy / n - mx * my
    if alpha > 0:
        beta = np.linalg.solve(cov + alpha * np.eye(g.d), cxy)
    else:
        beta = np.linalg.lstsq(cov, cxy, rcond=None)[0]
    return RidgeModel(beta, float(my - mx @ beta), alpha)


def mse(g: Gram, beta: np.ndarray, b: float) -> float:
    """mean((X beta + b - y)^2) from the Gram matrix."""
    w = np.concatenate([beta, [b, -1.0]])
    return float(w @ g.matrix @ w) / g.n


def gradient(g: Gram, beta: np.ndarray, b: float, alpha: float) -> tuple[np.ndarray, float]:
    """((2/n) X'e + 2 alpha beta, (2/n) sum(e)) with e = X beta + b - y."""
    xe = g.xx @ beta + g.sx * b - g.xy
    se = float(g.sx @ beta) + g.n * b - g.sy
    return (2.0 / g.n) * xe + 2.0 * alpha * beta, (2.0 / g.n) * se


@dataclass(frozen=True)
class Epoch:
    epoch: int
    train_loss: float
    val_loss: float


@dataclass(frozen=True)
class DescentResult:
    model: RidgeModel
    history: list[Epoch]
    best_epoch: int  # 0-based, as reported
    stopped_early: bool

    @property
    def best_val_loss(self) -> float:
        return self.history[self.best_epoch].val_loss


def _early_stopping_run(step, train: Gram, val: Gram, alpha: float, max_epochs: int, patience: int, tol: float, d: int, beta0=None, b0=0.0) -> DescentResult:
    beta = np.zeros(d) if beta0 is None else np.array(beta0, dtype=float)
    b = float(b0)
    best = np.inf
    best_state = (beta.copy(), b)
    best_epoch = 0
    waited = 0
    history: list[Epoch] = []
    stopped = False
    for epoch in range(max_epochs):
        beta, b = step(epoch, beta, b)
        train_loss = mse(train, beta, b) + alpha * float(beta @ beta)
        val_loss = mse(val, beta, b)
        if not (np.isfinite(train_loss) and np.isfinite(val_loss)):
            raise FloatingPointError(f"loss is not finite at epoch {epoch + 1}")
        history.append(Epoch(epoch + 1, train_loss, val_loss))
        if val_loss < best - tol:
            best = val_loss
            best_state = (beta.copy(), b)
            best_epoch = epoch
            waited = 0
        else:
            waited += 1
            if waited >= patience:
                stopped = True
                break
    model = RidgeModel(best_state[0], best_state[1], alpha, tuple(history), best_epoch)
    return DescentResult(model, history, best_epoch, stopped)


def full_batch_descent(train: Gram, val: Gram, alpha: float, learning_rate: float, max_epochs: int, patience: int, tol: float) -> DescentResult:
    """Gradient descent on all training rows from zero weights, one step per epoch, early stopping on validation MSE."""

    def step(_epoch, beta, b):
        gb, gi = gradient(train, beta, b, alpha)
        return beta - learning_rate * gb, b - learning_rate * gi

    return _early_stopping_run(step, train, val, alpha, max_epochs, patience, tol, train.d)


def minibatch_descent(
    batches: StoredBatches | list[Gram], val: Gram, alpha: float, learning_rate: float, max_epochs: int, patience: int, tol: float, seed: int, init_scale: float = 0.01
) -> DescentResult:
    """Shuffled mini-batch descent with early stopping.

    Rows were assigned to fixed batches by a seeded hash; each epoch visits
    the batches in a new seeded order, one step per batch. Weights start at
    N(0, init_scale^2), the intercept at 0.
    """
    batches = StoredBatches(None, batches) if isinstance(batches, list) else batches
    train = batches.total()
    rng = np.random.default_rng(seed)
    beta0 = rng.normal(0.0, init_scale, train.d) if init_scale > 0 else np.zeros(train.d)

    ahead: dict[int, np.ndarray] = {}

    def step(epoch, beta, b):
        if len(batches.blocks) > 1:
            if epoch not in ahead:
                ahead.clear()
                ahead.update(batches.epoch_maps(range(epoch, min(epoch + EPOCHS_AHEAD, max_epochs)), alpha, learning_rate, seed))
            moved = ahead[epoch] @ np.concatenate([beta, [b, 1.0]])
            return moved[:-2], float(moved[-2])
        for batch in batches.shuffled(rng):
            gb, gi = gradient(batch, beta, b, alpha)
            beta, b = beta - learning_rate * gb, b - learning_rate * gi
        return beta, b

    return _early_stopping_run(step, train, val, alpha, max_epochs, patience, tol, train.d, beta0=beta0)


def stopping_rule(val_losses: list[float], patience: int, tol: float) -> tuple[int, int]:
    """(best_epoch 0-based, epochs_run) of the early-stopping rule over a loss sequence."""
    best = np.inf
    best_epoch = 0
    waited = 0
    for i, v in enumerate(val_losses):
        if v < best - tol:
            best, best_epoch, waited = v, i, 0
        else:
            waited += 1
            if waited >= patience:
                return best_epoch, i + 1
    return best_epoch, len(val_losses)
