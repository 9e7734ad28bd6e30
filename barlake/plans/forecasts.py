"""Forecasts of every modelled coin's next close: training, comparison and trading.

The rows of a coin are its 15-minute bars beside the filled closes of its
predictors.  The first 70 % train, the later ones test; the newest bar has no
next close yet and is only forecast.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import networks
from barlake.operators.strategies import stop_take_signals
from barlake.plans.series import COIN_PREDICTORS, coin_panels
from barlake.session import checkpoint_dir, stored
from barlake.sources.sinks import export_csv

#: Neurons in the hidden layers of the networks to choose from.
LAYOUTS = {"4-4-4": [4, 4, 4], "8-7-4": [8, 7, 4], "10-8-5": [10, 8, 5], "20-13-10": [20, 13, 10]}
PREDICTORS = {coin: [f"{p}_close" for p in own] for coin, own in COIN_PREDICTORS.items()}
COLUMNS = sorted({p for own in PREDICTORS.values() for p in own})


def coin_rows(spark: SparkSession, root: str, share: float = 0.7) -> DataFrame:
    """The panel of every coin with the ``part`` of each row: train, test or newest."""
    own = Window.partitionBy("target")
    place, last = F.row_number().over(own.orderBy("datetime")), F.count("*").over(own)
    part = F.when(place == last, "newest").when(place <= F.floor(share * (last - 1)), "train")
    return stored(coin_panels(spark, root, newest=True).withColumn(
        "part", F.coalesce(part, F.lit("test"))), "coin-rows")


def rmse(forecast: str) -> Column:
    return F.sqrt(F.avg((F.col("label") - F.col(forecast)) ** 2))


def _fitted(rows: DataFrame, layout: str, *others: str) -> list[networks.Model]:
    """A network for every coin and, by name, least-squares models beside it."""
    train = networks.ordered(rows.where("part = 'train'"), COLUMNS)
    models = networks.unfitted(train, PREDICTORS)
    found = networks.fit_networks(
        train, [replace(m, kind="network", layers=LAYOUTS[layout]) for m in models])
    for kind in others:
        found += networks.fit_least_squares(train, models, kind, squares=kind == "polynomial")
    return found


def fit_mlp(spark: SparkSession, root: str, layout: str = "8-7-4") -> DataFrame:
    """Errors of a network for each coin's next close on later bars, beside those of the last close."""
    rows = coin_rows(spark, root)
    columns = ["target", "part", "close", "label"]
    scored = networks.predictions(rows, _fitted(rows, layout), columns, ["network"]).where("part != 'newest'")
    test = F.col("part") == "test"
    return scored.withColumn("kept", F.when(test, F.col("network_prediction"))).groupBy("target").agg(
        F.lit(layout).alias("layout"), F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
        rmse("kept").alias("rmse"), F.avg(F.abs(F.col("label") - F.col("kept"))).alias("mae"),
        (1 - F.try_divide(F.sum((F.col("label") - F.col("kept")) ** 2), F.count_if(test) * F.var_pop(
            F.when(test, F.col("label"))))).alias("r2"),
        F.sqrt(F.avg(F.when(test, (F.col("label") - F.col("close")) ** 2))).alias("last_close_rmse")) \
        .withColumn("beats_last_close", F.col("rmse") < F.col("last_close_rmse"))


def compare_models(spark: SparkSession, root: str, layout: str = "8-7-4") -> DataFrame:
    """Which model forecasts each coin's next close best on later bars that it hasn't seen."""
    rows = coin_rows(spark, root)
    models = _fitted(rows, layout, "linear", "polynomial")
    kinds = ["last_close", "linear", "polynomial", "network"]
    scored = networks.predictions(rows, models, ["target", "part", "close", "label"], kinds[1:]).select(
        "target", F.when(F.col("part") == "test", F.col("label")).alias("label"), "part",
        F.col("close").alias("last_close"), *[F.col(f"{k}_prediction").alias(k) for k in kinds[1:]])
    errors = scored.groupBy("target").agg(F.count_if(F.col("part") == "test").alias("n_test"), *[
        rmse(k).alias(f"{k}_rmse") for k in kinds])
    ranked = F.array(*[F.struct(F.col(f"{k}_rmse").alias("rmse"), F.lit(i).alias("at"), F.lit(k).alias("kind"))
                       for i, k in enumerate(kinds)])
    return errors.withColumn("best_model", F.array_min(F.filter(
        ranked, lambda x: x["rmse"].isNotNull()))["kind"])


def grid_search_mlp(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """The layout with the best mean R squared for every coin, and its errors on later bars.

    Folds follow each other in time: a network is fitted on the rows before its
    fold and never on later ones.  Only the chosen layout is fitted on all
    training rows.
    """
    rows = coin_rows(spark, root)
    train = networks.ordered(rows.where("part = 'train'"), COLUMNS)
    tried = [replace(m, kind=f"{name}#{fold}", layers=layers) for fold in range(1, folds + 1)
             for m in networks.unfitted(train, PREDICTORS, fold / (folds + 1))
             for name, layers in LAYOUTS.items()]
    tried = networks.fit_networks(train, tried, rounds=4)
    kinds = sorted({m.kind for m in tried})
    scored = networks.predictions(train, tried, ["target", "label", "place"], kinds)
    sums = scored.groupBy("target", F.floor(F.col("place") * (folds + 1)).alias("fold")).agg(*[
        F.try_divide(F.sum((F.col("label") - F.col(f"{k}_prediction")) ** 2),
                     F.count("label") * F.var_pop("label")).alias(k) for k in kinds]) if tried else scored.where("false").withColumn("fold", F.lit(0))
    means = {}
    for r in sums.where("fold > 0").collect():
        for name in LAYOUTS:
            if r[f"{name}#{r.fold}"] is not None:
                means.setdefault(r.target, {}).setdefault(name, []).append(1 - r[f"{name}#{r.fold}"])
    means = {t: {name: sum(v) / len(v) for name, v in own.items()} for t, own in means.items()}
    best = {t: max(own, key=own.get) for t, own in means.items()}
    chosen = networks.fit_networks(train, [
        replace(m, kind="network", layers=LAYOUTS[best[m.target]])
        for m in networks.unfitted(train, PREDICTORS) if m.target in best])
    later = networks.predictions(rows.where("part = 'test'"), chosen, ["target", "close", "label"],
                                 ["network"]) \
        .groupBy("target").agg(rmse("network_prediction").alias("rmse"), rmse("close").alias("last")) \
        .collect()
    errors = {r.target: (r.rmse, r.last) for r in later}
    return spark.createDataFrame(
        [(t, name, own[name], name == best[t], *(errors.get(t, (None, None)) if name == best[t] else (None, None)))
         for t, own in sorted(means.items()) for name in own],
        "target string, layout string, cv_r2 double, selected boolean, rmse double, last_close_rmse double")


def model_signals(spark: SparkSession, root: str, layout: str = "8-7-4", stop: float = 0.05,
                  take: float = 0.10) -> DataFrame:
    """Stop/take signals of every coin on the forecasts of its network, from its first bar on."""
    rows = coin_rows(spark, root)
    found = networks.predictions(rows, _fitted(rows, layout), ["target", "datetime"], ["network"])
    return stop_take_signals(found.withColumnsRenamed(
        {"target": "symbol", "network_prediction": "prediction"}), "prediction", stop, take)


def save_coin_models(spark: SparkSession, root: str, path: str, version: str = "1",
                     layout: str = "8-7-4") -> None:
    """Train a linear model and a network for every coin and save them at ``path``."""
    networks.save_models(spark, _fitted(coin_rows(spark, root), layout, "linear"), path, version)


def trade_with_saved_models(spark: SparkSession, root: str, path: str, version: str | None = None,
                            stop: float = 0.05, take: float = 0.10) -> DataFrame:
    """Forecasts and stop/take signals by saved models for all bars after those they were fitted on.

    Trains nothing.  The signals, tagged with their strategy, are also exported
    as CSV beside the models.
    """
    models = networks.load_models(spark, path, version)
    known = F.lit(False)  # bars that a target's models were fitted on
    for m in models:
        known = known | ((F.col("target") == m.target) & (F.unix_micros("datetime") <= m.fitted_to))
    later = coin_panels(spark, root, newest=True).where(~known)
    kinds = ["linear", "network"]
    found = stored(networks.predictions(later, models, ["target", "datetime", "close"], kinds),
                   "model-forecasts")
    signals = found.select("target", "datetime", F.explode(F.array(*[F.struct(
        F.lit(k).alias("kind"), F.col(f"{k}_prediction").alias("prediction")) for k in kinds])).alias("x")) \
        .select("target", "datetime", "x.*")
    signals = stored(stop_take_signals(signals, "prediction", stop, take, ("target", "kind")), "model-signals")
    tagged = signals.join(found.select("target", "datetime", "close"), ["target", "datetime"]).select(
        "datetime", "close", "signal", F.lit("ml").alias("model_type"), F.col("kind").alias("model_name"),
        F.lit(models[0].version if models else "").alias("model_version"), F.col("target").alias("symbol"),
        F.lit("15min").alias("frequency"))
    export_csv(tagged, f"{path}-signals-{uuid.uuid4().hex}")
    wide = signals.groupBy("target", "datetime").agg(*[F.max(F.when(
        F.col("kind") == k, F.col("signal"))).alias(f"{k}_signal") for k in kinds])
    return found.join(wide, ["target", "datetime"]).select(
        "target", "datetime", "close", *[f"{k}_{x}" for k in kinds for x in ("prediction", "signal")])


def run_saved_models(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save every coin's models, load them again and trade the later bars with what was loaded."""
    path = path or f"{checkpoint_dir(spark)}/coin-models-{uuid.uuid4().hex}"
    save_coin_models(spark, root, path)
    return trade_with_saved_models(spark, root, path)
