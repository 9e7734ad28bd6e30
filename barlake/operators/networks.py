"""Forecast models per target: regression networks and least squares, saved and loaded.

Rows of all targets are spread over all tasks by a hash, and models of several
targets, layouts and periods are fitted in the same passes.

* A network is trained in rounds.  Every task starts from the common weights and
  makes some passes over its own rows with Adam; the weights are then averaged by
  rows.  A network stops once its error on the latest tenth of its own period
  hasn't fallen for some rounds, and keeps the weights that were best there.
* Least squares needs one pass.  Every task reduces its rows to the triangular
  factor of their design; the factors together have the solution of all rows.

A model is a table row with everything that scoring needs: the predictors in
order, their scaling and the weights.  A linear model has no hidden layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import path_exists, stored

MODELS = ("target string, kind string, version string, predictors array<string>, means array<double>, "
          "scales array<double>, label_mean double, label_scale double, squares boolean, "
          "layers array<int>, weights array<double>, fitted_to long")

#: Share of a network's period, at its end, on which training is stopped.
CHECKED = 0.1


@dataclass(frozen=True)
class Model:
    """A forecast of one target; see ``MODELS``.

    It is fitted on the share ``until`` of the rows, the last of them at
    ``fitted_to``, in microseconds since 1970.
    """

    target: str
    kind: str
    predictors: list[str]
    means: list[float]
    scales: list[float]
    label_mean: float
    label_scale: float
    squares: bool = False
    layers: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    fitted_to: int = 0
    version: str = ""
    until: float = 1.0

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        """The scaled predictors and, with ``squares``, their squares and products."""
        x = (rows[self.predictors].to_numpy("float64") - self.means) / self.scales
        if self.squares:
            a, b = np.triu_indices(x.shape[1])
            x = np.column_stack([x, x[:, a] * x[:, b]])
        return x

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        out = _forward(np.asarray(self.weights), self.shape(), self.design(rows))[-1][:, 0]
        return out * self.label_scale + self.label_mean

    def shape(self) -> list[int]:
        k = len(self.predictors)
        return [k + k * (k + 1) // 2 * self.squares, *self.layers, 1]


def ordered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with a ``place`` from 0 to below 1 in their target's time, spread over all tasks."""
    own = Window.partitionBy("target")
    placed = rows.select("target", "datetime", "label", *columns, (
        (F.row_number().over(own.orderBy("datetime")) - 1) / F.count("*").over(own)).alias("place"))
    placed = stored(placed, "model-rows")
    # Tasks of few rows would fit noise, and those of too many would not fit into memory.
    count, cores = placed.count(), rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(count // 500, cores), count // 200_000)
    return stored(placed.repartition(tasks, F.xxhash64("target", "datetime")), "model-rows")


def unfitted(rows: DataFrame, predictors: dict[str, list[str]], until: float = 1.0) -> list[Model]:
    """A model without weights for every target, scaled by its rows placed before ``until``.

    Predictors without quotes or changes there are left out.  A target without
    labels has no model.
    """
    names = sorted({p for own in predictors.values() for p in own})
    found = rows.where((F.col("place") < until) & F.col("label").isNotNull()).groupBy("target").agg(
        *[f(c).alias(f"{kind}_{c}") for c in ["label", *names]
          for kind, f in (("mean", F.avg), ("scale", F.stddev_pop))],
        F.max(F.unix_micros("datetime")).alias("fitted_to")).collect()
    models = []
    for r in sorted(found, key=lambda r: r.target):
        own = [p for p in predictors.get(r.target, []) if (r[f"scale_{p}"] or 0) > 1e-12 * abs(r[f"mean_{p}"] or 0)]
        models.append(Model(r.target, "", own, [r[f"mean_{p}"] for p in own], [r[f"scale_{p}"] for p in own],
                            r.mean_label, r.scale_label or 1.0, fitted_to=r.fitted_to, until=until))
    return models


def _own_rows(frames: Iterator[pd.DataFrame]) -> dict[str, pd.DataFrame]:
    """The labelled rows of a task by target, in order of time."""
    held = [f[f["label"].notna()] for f in frames]
    if not held:
        return {}
    return {t: rows for t, rows in pd.concat(held).sort_values("datetime").groupby("target")}


def fit_least_squares(rows: DataFrame, models: list[Model], kind: str = "linear",
                      squares: bool = False) -> list[Model]:
    """The models fitted by least squares with an intercept.

    Among equally good fits the one with the smallest squared coefficients counts.
    """
    models = [replace(m, kind=kind, squares=squares) for m in models]

    def factor(frames):
        held = _own_rows(frames)
        for i, m in enumerate(models):
            if m.target in held:
                own = held[m.target]
                own = own[own["place"] < m.until]
                y = (own["label"].to_numpy() - m.label_mean) / m.label_scale
                table = np.column_stack([np.ones(len(own)), m.design(own), y])
                yield pd.DataFrame({"model": [i], "factor": [np.linalg.qr(table, "r").ravel().tolist()]})

    # A few numbers for every model and task.
    factors = {i: [] for i in range(len(models))}
    for i, values in rows.mapInPandas(factor, "model int, factor array<double>").collect():
        factors[i].append(np.reshape(values, (-1, models[i].shape()[0] + 2)))
    fitted = []
    for i, m in enumerate(models):
        whole = np.linalg.qr(np.concatenate(factors[i]), "r")
        # The first row belongs to the intercept, which doesn't count among the coefficients.
        coefficients = np.linalg.lstsq(whole[1:, 1:-1], whole[1:, -1], rcond=1e-10)[0] \
            if len(whole) > 1 else np.zeros(whole.shape[1] - 2)
        intercept = (whole[0, -1] - whole[0, 1:-1] @ coefficients) / whole[0, 0]
        fitted.append(replace(m, weights=[*coefficients.tolist(), float(intercept)]))
    return fitted


def _views(weights: np.ndarray, shape: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix and the offsets of every layer within the one vector of weights."""
    found, at = [], 0
    for a, b in zip(shape, shape[1:]):
        found.append((weights[at: at + a * b].reshape(a, b), weights[at + a * b: at + (a + 1) * b]))
        at += (a + 1) * b
    return found


def _forward(weights: np.ndarray, shape: list[int], x: np.ndarray) -> list[np.ndarray]:
    """What enters every layer, and the output."""
    values, layers = [x], _views(weights, shape)
    for i, (matrix, offsets) in enumerate(layers):
        x = x @ matrix + offsets
        if i < len(layers) - 1:
            x = np.maximum(x, 0.0)
        values.append(x)
    return values


def _slope(weights: np.ndarray, shape: list[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The gradient of the mean squared error."""
    values, slope = _forward(weights, shape, x), np.empty_like(weights)
    layers, slopes = _views(weights, shape), _views(slope, shape)
    back = (values[-1] - y[:, None]) * (2 / len(y))
    for i in reversed(range(len(layers))):
        np.matmul(values[i].T, back, out=slopes[i][0])
        back.sum(axis=0, out=slopes[i][1])
        if i:
            back = (back @ layers[i][0].T) * (values[i] > 0)
    return slope


def _passes(weights, shape, x, y, passes: int, rate: float, rng, batch: int = 64) -> np.ndarray:
    """The weights after some passes over the rows, in steps by Adam."""
    weights, mean, square, step = weights.copy(), 0.0, 0.0, 0
    for _ in range(passes):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            chosen, step = order[at: at + batch], step + 1
            slope = _slope(weights, shape, x[chosen], y[chosen])
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit_networks(rows: DataFrame, models: list[Model], rounds: int = 10, passes: int = 50,
                 patience: int = 2, rate: float = 2e-3, seed: int = 42) -> list[Model]:
    """The models as networks with their ``layers``, after at most ``rounds * passes`` passes."""
    rng = np.random.default_rng(seed)
    weights = []
    for m in models:
        start = np.zeros(sum((a + 1) * b for a, b in zip(m.shape(), m.shape()[1:])))
        for matrix, _ in _views(start, m.shape()):
            matrix[:] = rng.normal(0, np.sqrt(2 / max(1, len(matrix))), matrix.shape)
        weights.append(start)
    best = [(np.inf, w, 0) for w in weights]
    active = set(range(len(models)))
    for number in range(rounds + 1):
        if not active:
            break
        sent = rows.sparkSession.sparkContext.broadcast({i: weights[i] for i in active})

        def train(frames, sent=sent, number=number):
            held = _own_rows(frames)
            for i, own in sent.value.items():
                m = models[i]
                if m.target not in held:
                    continue
                part = held[m.target]
                part = part[part["place"] < m.until]
                x, y = m.design(part), (part["label"].to_numpy() - m.label_mean) / m.label_scale
                late = part["place"].to_numpy() >= (1 - CHECKED) * m.until
                error = ((_forward(own, m.shape(), x[late])[-1][:, 0] - y[late]) ** 2).sum()
                new = _passes(own, m.shape(), x[~late], y[~late], passes, rate,
                              np.random.default_rng([seed, number, i])) if number < rounds else own
                yield pd.DataFrame({"model": [i], "checked": [int(late.sum())], "error": [float(error)],
                                    "n": [int((~late).sum())], "weights": [new.tolist()]})

        # One vector of weights for every model and task.
        found = {i: [] for i in active}
        for r in rows.mapInPandas(train, "model int, checked long, error double, n long, "
                                         "weights array<double>").collect():
            found[r.model].append(r)
        for i in sorted(active):
            checked, n = sum(r.checked for r in found[i]), sum(r.n for r in found[i])
            error = sum(r.error for r in found[i]) / checked if checked else np.inf
            if error < best[i][0] or not checked:
                best[i] = (error, weights[i], number)
            if not n or number - best[i][2] >= patience:
                active.discard(i)
            else:
                weights[i] = sum(np.array(r.weights) * (r.n / n) for r in found[i])
    return [replace(m, weights=w.tolist()) for m, (_, w, _) in zip(models, best)]


def predictions(rows: DataFrame, models: list[Model], columns: list[str],
                kinds: list[str]) -> DataFrame:
    """``columns`` of ``rows`` and ``<kind>_prediction`` of each kind of model; null without a model."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(columns).schema]
                       + [f"`{k}_prediction` double" for k in kinds])

    def run(frames):
        for frame in frames:
            out = frame[columns].copy()
            for k in kinds:
                out[f"{k}_prediction"] = np.nan
            for m in models:
                own = frame["target"] == m.target
                out.loc[own, f"{m.kind}_prediction"] = m.predict(frame[own])
            yield out

    found = rows.mapInPandas(run, schema)
    return found.withColumns({f"{k}_prediction": F.nanvl(f"{k}_prediction", F.lit(None)) for k in kinds})


def save_models(spark: SparkSession, models: list[Model], path: str, version: str) -> None:
    """Add the models to the table at ``path`` as ``version``, which must be new there."""
    if path_exists(spark, f"{path}/version={version}"):
        raise ValueError(f"version {version} is already saved")
    names = [c.split()[0] for c in MODELS.split(", ")]
    rows = [tuple({**vars(m), "version": version}[n] for n in names) for m in models]
    spark.createDataFrame(rows, MODELS).coalesce(1).drop("version") \
        .write.parquet(f"{path}/version={version}")


def load_models(spark: SparkSession, path: str, version: str | None = None) -> list[Model]:
    """The models of a version, by default the last one by name."""
    table = spark.read.schema(MODELS).parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    return [Model(**r.asDict()) for r in table.where(F.col("version") == version)
            .orderBy("target", "kind").collect()]
