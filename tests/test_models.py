"""Numeric checks of the model and statistics operators against NumPy on seeded data."""

import datetime as dt
import math

import numpy as np
import pytest

from barlake.functions.distributions import f_sf, t_sf
from barlake.operators import indicators, models as mdl

T0 = dt.datetime(2024, 1, 1)


def frame(spark, cols: dict, with_time=True):
    n = len(next(iter(cols.values())))
    names = list(cols)
    rows = []
    for i in range(n):
        row = [float(cols[c][i]) for c in names]
        if with_time:
            row = [T0 + dt.timedelta(days=i), *row]
        rows.append(tuple(row))
    schema = ", ".join((["datetime timestamp"] if with_time else []) + [f"{c} double" for c in names])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def regression(spark):
    rng = np.random.default_rng(3)
    n = 200
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 2 + 1
    y = 1.5 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.3, size=n)
    return frame(spark, {"y": y, "x1": x1, "x2": x2}), y, np.column_stack([np.ones(n), x1, x2])


def test_ols_matches_numpy(regression):
    df, y, X = regression
    got = {r.term: r for r in mdl.ols_fit(df, "y", ["x1", "x2"]).collect()}
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    s2 = resid @ resid / (n - k)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    r2 = 1 - resid @ resid / ((y - y.mean()) ** 2).sum()
    for i, term in enumerate(["intercept", "x1", "x2"]):
        assert abs(got[term].coef - beta[i]) < 1e-8
        assert abs(got[term].std_err - se[i]) < 1e-8
        assert got[term].p_value < 1e-6
    assert abs(got["x1"].r2 - r2) < 1e-10 and got["x1"].n == n


def test_collinear_design_gives_null_coefficients(spark):
    x = np.arange(20, dtype=float)
    df = frame(spark, {"y": x * 3, "a": x, "b": 2 * x})
    assert all(r.coef is None for r in mdl.ols_fit(df, "y", ["a", "b"]).collect())


def test_leverage_and_studentized_match_numpy(regression):
    df, y, X = regression
    fit = mdl.inverse_gram(df, "y", ["x1", "x2"]).drop("_all")
    got = mdl.residuals(df, "y", ["x1", "x2"], fit).orderBy("datetime").collect()
    hat = X @ np.linalg.inv(X.T @ X) @ X.T
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    s = math.sqrt(e @ e / (len(y) - 3))
    for i, r in enumerate(got):
        assert abs(r.leverage - hat[i, i]) < 1e-9
        assert abs(r.studentized - e[i] / (s * math.sqrt(1 - hat[i, i]))) < 1e-7


def test_tail_probabilities():
    # known values: t(10) two-sided 5% point 2.228; F(2, 20) 5% point 3.493
    assert abs(2 * t_sf(2.228138852, 10) - 0.05) < 1e-6
    assert abs(f_sf(3.492828476, 2, 20) - 0.05) < 1e-6


def test_random_split_is_stable_and_close_to_share(spark):
    rows = [("S%d" % (i % 7), T0 + dt.timedelta(minutes=15 * i)) for i in range(20000)]
    df = spark.createDataFrame(rows, "symbol string, datetime timestamp")
    a = mdl.random_split(df, ["symbol", "datetime"], 0.3, 42)
    b = mdl.random_split(df.repartition(13), ["symbol", "datetime"], 0.3, 42)
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / 20000
    assert abs(share - 0.3) < 0.01
    c = mdl.random_split(df, ["symbol", "datetime"], 0.3, 7)
    assert a.exceptAll(c).count() > 0


def test_qq_table_matches_brute_force(spark):
    from statistics import NormalDist
    from barlake.plans import indicators
    from conftest import data_root
    root = data_root("sf0.01")
    got = {(r.symbol, r.rank): (r.value, r.theoretical)
           for r in indicators.qq_table(spark, root).collect()}
    rets = indicators.bar_returns(spark, root).select("symbol", "ret").toPandas()
    for sym, grp in rets.groupby("symbol"):
        values = np.sort(grp["ret"].to_numpy())
        n = len(values)
        for i, v in enumerate(values, start=1):
            value, theo = got[(sym, i)]
            assert value == v
            assert abs(theo - NormalDist().inv_cdf(i / (n + 1))) < 1e-12


def test_running_average_equals_the_recursion():
    rng = np.random.default_rng(12)
    for alpha in (1.0, 0.5, 2 / 15, 0.001):
        for n in (0, 1, 2, 37, 3000):
            x = rng.normal(scale=50, size=n) + 1000
            want = x.copy()
            for t in range(1, n):
                want[t] = alpha * x[t] + (1 - alpha) * want[t - 1]
            assert np.allclose(indicators.running_average(x, alpha), want, rtol=1e-12, atol=0)
