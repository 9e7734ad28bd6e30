"""Forecast models of several targets: fits against NumPy, saving, and trading with what is loaded."""

from dataclasses import replace

import numpy as np
import pytest

from barlake.operators import networks
from barlake.operators.strategies import stop_take_path
from barlake.plans import forecasts
from tests.conftest import data_root


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    table = []
    for i in range(1200):
        for target in ("A", "B"):
            a, b = (rng.normal(size=2) * (3, 100)).tolist()
            label = 500 + 2 * a - 0.1 * b if target == "A" else abs(a) * 10
            # c repeats a, d never changes, and a few labels are missing
            table.append((target, i, None if i % 100 == 7 else float(label), a, b, 2 * a + 1, 5.0))
    df = spark.createDataFrame(table, "target string, t long, label double, a double, b double, c double, d double")
    return networks.ordered(df.selectExpr("*", "timestamp_seconds(900 * t) AS datetime"), ["a", "b", "c", "d"])


def test_least_squares_takes_the_smallest_coefficients(rows):
    models = networks.unfitted(rows, {"A": ["a", "b", "c", "d"], "B": ["a", "b"]})
    assert [m.predictors for m in models] == [["a", "b", "c"], ["a", "b"]]
    held = rows.toPandas().dropna()
    for m in networks.fit_least_squares(rows, models) + networks.fit_least_squares(rows, models, squares=True):
        own = held[held["target"] == m.target]
        x, y = m.design(own), own["label"].to_numpy()
        if m.squares:
            x, y = x - x.mean(axis=0), y
        best = np.linalg.lstsq(x, (y - y.mean()) / m.label_scale, rcond=1e-10)[0]
        assert np.allclose(m.weights[:-1], best, atol=1e-8)
        if m.target == "A":
            assert np.allclose(m.predict(own), y)


def test_networks_of_two_targets_learn_and_are_saved(spark, rows, scratch_dir):
    models = [replace(m, kind="network", layers=[8, 4], until=0.8)
              for m in networks.unfitted(rows, {"A": ["a", "b"], "B": ["a", "b"]}, 0.8)]
    fitted = networks.fit_networks(rows, models, rate=5e-3)
    columns = ["target", "place", "label"]
    found = networks.predictions(rows, fitted, columns, ["network"])
    later = found.where("place >= 0.8").dropna().toPandas()
    for _, own in later.groupby("target"):
        left = ((own["label"] - own["network_prediction"]) ** 2).mean()
        assert left < 0.1 * own["label"].var()
    networks.save_models(spark, fitted, f"{scratch_dir}/models", "a")
    with pytest.raises(ValueError):
        networks.save_models(spark, fitted, f"{scratch_dir}/models", "a")
    loaded = networks.load_models(spark.newSession(), f"{scratch_dir}/models")
    again = networks.predictions(rows, loaded, columns, ["network"])
    assert {m.version for m in loaded} == {"a"} and again.exceptAll(found).isEmpty()


def test_rows_after_the_period_have_no_influence(rows):
    changed = rows.selectExpr("target", "datetime", "place", "a", "b", "IF(place < 0.5, label, 0) AS label")
    found = []
    for table in (rows, changed):
        models = networks.unfitted(table, {"A": ["a", "b"]}, 0.5)
        models = [replace(m, layers=[4]) for m in models if m.target == "A"]
        found.append(networks.fit_networks(table, models, rounds=1, passes=2)[0].predictors)
        found.append(networks.fit_least_squares(table, [replace(m, layers=[]) for m in models])[0].weights)
    assert found[0] == found[2] and np.allclose(found[1], found[3])


def test_comparison_matches_plain_least_squares(spark):
    found = {r.target: r for r in forecasts.compare_models(spark, data_root()).collect()}
    held = forecasts.coin_rows(spark, data_root()).toPandas().sort_values("datetime")
    for target, own in held.groupby("target"):
        own = own[own["part"] != "newest"]
        n = int(np.floor(0.7 * len(own)))
        test = own[n:]
        x = own[forecasts.PREDICTORS[target]].to_numpy("float64")
        x = x[:, np.isfinite(x).all(axis=0) & (x[:n].std(axis=0) > 1e-9)]
        x = np.column_stack([np.ones(len(x)), (x - x[:n].mean(axis=0)) / x[:n].std(axis=0)])
        use = own["label"][:n].notna().to_numpy()
        best = np.linalg.lstsq(x[:n][use], own["label"][:n][use], rcond=None)[0]
        r = found[target]
        assert r.n_test == len(test)
        assert np.isclose(r.last_close_rmse, np.sqrt(((test["label"] - test["close"]) ** 2).mean()))
        assert np.isclose(r.linear_rmse, np.sqrt(((test["label"] - x[n:] @ best) ** 2).mean()), rtol=1e-6)
        errors = [r.last_close_rmse, r.linear_rmse, r.polynomial_rmse, r.network_rmse]
        assert r.best_model == ["last_close", "linear", "polynomial", "network"][int(np.argmin(errors))]


def test_trading_with_saved_models(spark, scratch_dir):
    first = forecasts.run_saved_models(spark, data_root(), f"{scratch_dir}/models").toPandas()
    again = forecasts.trade_with_saved_models(spark, data_root(), f"{scratch_dir}/models").toPandas()
    order = ["target", "datetime"]
    assert first.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    held = forecasts.coin_rows(spark, data_root()).where("part != 'train'")
    assert len(first) == held.count()
    for _, own in first.sort_values("datetime").groupby("target"):
        for kind in ("linear", "network"):
            signals, _ = stop_take_path(own[f"{kind}_prediction"].to_numpy(), 0.05, 0.10)
            assert own[f"{kind}_signal"].tolist() == signals.tolist()
