"""ARIMA fits against published estimates, the normal density, and exact trends."""

from __future__ import annotations

import numpy as np
import pytest

from barlake.operators import arima

# Luteinizing hormone in blood samples taken every ten minutes (Diggle, 1990).
HORMONE = np.array("""2.4 2.4 2.4 2.2 2.1 1.5 2.3 2.3 2.5 2.0 1.9 1.7 2.2 1.8 3.2 3.2 2.7 2.2 2.2 1.9 1.9 1.8 2.7
3.0 2.3 2.0 2.0 2.9 2.9 2.7 2.7 2.3 2.6 2.4 1.8 1.7 1.5 1.4 2.1 3.3 3.5 3.5 3.1 2.6 2.1 3.4 3.0 2.9""".split(), float)

# Level of Lake Huron in feet, every year from 1875 to 1972 (Brockwell and Davis, 1991).
LAKE = np.array("""580.38 581.86 580.97 580.80 579.79 580.39 580.42 580.82 581.40 581.32 581.44 581.68 581.17 580.53
580.01 579.91 579.14 579.16 579.55 579.67 578.44 578.24 579.10 579.09 579.35 578.82 579.32 579.01 579.00 579.80
579.83 579.72 579.89 580.01 579.37 578.69 578.19 578.67 579.55 578.92 578.09 579.37 580.13 580.14 579.51 579.24
578.66 578.86 578.05 577.79 576.75 576.75 577.82 578.64 580.58 579.48 577.38 576.90 576.94 576.24 576.84 576.85
576.90 577.79 578.18 577.51 577.23 578.42 579.61 579.05 579.26 579.22 579.38 579.10 577.95 578.12 579.75 580.85
580.41 579.96 579.61 578.76 578.18 577.21 577.13 579.10 578.25 577.91 576.89 575.96 576.80 577.68 578.38 578.52
579.74 579.31 579.89 579.96""".split(), float)

# Users of a server, every minute for 100 minutes (Makridakis et al., 1998).
USERS = np.array("""88 84 85 85 84 85 83 85 88 89 91 99 104 112 126 138 146 151 150 148 147 149 143 132 131 139 147 150
148 145 140 134 131 131 129 126 126 132 137 140 142 150 159 167 170 171 172 172 174 175 172 172 174 174 169 165 156
142 131 121 112 104 102 99 99 95 88 84 84 87 89 88 85 86 89 91 91 94 101 110 121 135 145 149 156 165 171 175 177 182
193 204 208 210 215 222 228 226 222 220""".split(), float)


@pytest.mark.parametrize("y, order, x, constant, ar, ma, const, sigma2, log_likelihood", [
    (HORMONE, (1, 0, 0), None, True, [0.5739], [], 2.4133, 0.1975, -29.38),
    (HORMONE, (3, 0, 0), None, True, [0.6448, -0.0634, -0.2198], [], 2.3931, 0.1787, -27.09),
    (HORMONE, (1, 0, 1), None, True, [0.4522], [0.1982], 2.4101, 0.1923, -28.76),
    (LAKE, (2, 0, 0), np.arange(-45.0, 53)[:, None], True, [1.0048, -0.2913], [], 579.0993, 0.4566, -101.2),
    (USERS, (3, 1, 0), None, False, [1.1513, -0.6612, 0.3407], [], 0, 9.363, -252),
])
def test_published_estimates(y, order, x, constant, ar, ma, const, sigma2, log_likelihood):
    model = arima.fit(y, order, x, constant)
    assert np.allclose(model.ar, ar, atol=6e-4) and np.allclose(model.ma, ma, atol=6e-4)
    assert model.const == pytest.approx(const, abs=2e-3)
    assert model.sigma2 == pytest.approx(sigma2, rel=1e-3)
    assert model.log_likelihood == pytest.approx(log_likelihood, abs=0.05 if log_likelihood > -200 else 0.5)
    if x is not None:
        assert model.beta == pytest.approx([-0.0216], abs=1e-4)


def test_recovers_the_coefficient_of_made_up_differences():
    rng = np.random.default_rng(9)
    w = np.zeros(800)
    for t in range(1, 800):
        w[t] = 0.5 * w[t - 1] + rng.normal()
    model = arima.fit(np.cumsum(w) + 50, (1, 1, 0))
    assert abs(model.ar[0] - 0.5) < 0.08 and len(arima.forecast(model, 3)[0]) == 3


def test_forecasts_continue_exact_trends():
    t = np.arange(62.0)
    for d, y in ((0, np.full(60, 5.0)), (1, 3 * t[:60]), (2, t[:60] ** 2)):
        want = {0: [5, 5], 1: [180, 183], 2: [3600, 3721]}[d]
        assert np.allclose(arima.forecast(arima.fit(y, (0, d, 0)), 2)[0], want)


def covariances(ar, ma, n):
    """Covariance matrix of n values of an ARMA process with unit noise, from its response to one shock."""
    echo = np.zeros(3000)
    for t in range(len(echo)):
        echo[t] = (1.0 if t == 0 else ma[t - 1] if t <= len(ma) else 0.0) + sum(
            a * echo[t - 1 - i] for i, a in enumerate(ar) if t > i)
    lags = np.array([echo[:len(echo) - k] @ echo[k:] for k in range(n)])
    return lags[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]


@pytest.mark.parametrize("d", [0, 1, 2])
def test_likelihood_and_forecasts_equal_the_normal_density(d):
    rng = np.random.default_rng(d)
    n, ahead = 60, 4
    noise = rng.normal(size=n + ahead + 1)
    x = rng.normal(size=(n + ahead, 2)).cumsum(axis=0)
    y = noise[1:] + 0.6 * noise[:-1]
    for _ in range(d):
        y = np.cumsum(y)
    y = y + x @ [2.0, -1.0]
    model = arima.fit(y[:n], (1, d, 1), x[:n], constant=False)
    w = np.diff(y[:n], n=d) - np.diff(x[:n], n=d, axis=0) @ model.beta
    every = model.sigma2 * covariances(model.ar, model.ma, n - d + ahead)
    seen, cross = every[:n - d, :n - d], every[n - d:, :n - d]
    density = -0.5 * (len(w) * np.log(2 * np.pi) + np.linalg.slogdet(seen)[1] + w @ np.linalg.solve(seen, w))
    assert model.log_likelihood == pytest.approx(density, abs=1e-6)

    # Sum the expected differences, and their covariances, up to levels.
    levels, total = cross @ np.linalg.solve(seen, w), np.linalg.matrix_power(np.tri(ahead), d)
    spread = total @ (every[n - d:, n - d:] - cross @ np.linalg.solve(seen, cross.T)) @ total.T
    rest = y[:n] - x[:n] @ model.beta
    for k in reversed(range(d)):
        levels = np.diff(rest, n=k)[-1] + np.cumsum(levels)
    values, low, high = arima.forecast(model, ahead, x[n:])
    assert np.allclose(values, levels + x[n:] @ model.beta, atol=1e-6)
    assert np.allclose((high - low) / 2, 1.959964 * np.sqrt(np.diag(spread)), rtol=1e-3)


@pytest.fixture(scope="module")
def bars(spark, tmp_path_factory):
    """Daily bars of three symbols, made up for these tests: AAA follows BBB, CCC has three bars."""
    rng = np.random.default_rng(3)
    other = 100 + rng.normal(size=80).cumsum()
    closes = {"AAA": 2 * other + rng.normal(scale=0.1, size=80).cumsum(), "BBB": other, "CCC": other[:3]}
    root = str(tmp_path_factory.mktemp("bars"))
    rows = [(s, "1day", i, float(v)) for s, own in closes.items() for i, v in enumerate(own)]
    silver = spark.createDataFrame(rows, "symbol string, frequency string, day int, close double").selectExpr(
        "symbol", "'USD' base_currency", "'cryptos' type", "frequency",
        "timestamp'2024-01-01' + make_dt_interval(day) datetime", "close open", "close high", "close low",
        "close", "1D volume", "1 trades", "date'2024-06-01' audit_time")
    silver.write.parquet(f"{root}/silver_bars.parquet")
    return root
