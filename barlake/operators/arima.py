"""ARIMA models with regressors, fitted to one series by exact maximum likelihood.

A Kalman filter turns the differenced series into independent innovations.  It
is linear, so the same gains filter the regressors too: their coefficients and
the variance then follow from least squares, and the search runs over the
autoregressive and moving-average terms alone.  Every array has a leading axis
for several sets of terms, which are filtered side by side.

A series has one value a day, so its length is bounded by the calendar; Spark
spreads the series over tasks (see ``barlake.plans.modeling``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barlake.functions.normal import ppf


@dataclass
class ArimaFit:
    """A fitted model.

    ``const`` is the mean of the differenced series and ``beta`` holds the
    coefficients of the regressors.  ``innovations`` are the errors of the
    one-step predictions, from the first value that differencing leaves.
    """

    order: tuple[int, int, int]
    const: float
    beta: np.ndarray
    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    log_likelihood: float
    innovations: np.ndarray
    state: np.ndarray
    last_levels: list[float]
    last_x: np.ndarray


def _stationary(free: np.ndarray) -> np.ndarray:
    """Coefficients of stationary autoregressions, one for each row of any real numbers.

    The numbers become partial autocorrelations between -1 and 1, from which
    the Durbin-Levinson recursion gives the coefficients.
    """
    partial = np.tanh(free)
    coef = np.zeros_like(partial)
    for k in range(free.shape[1]):
        r = partial[:, k:k + 1]
        coef[:, :k] = coef[:, :k] - r * coef[:, :k][:, ::-1]
        coef[:, k] = r[:, 0]
    return coef


def _filter(data: np.ndarray, ar: np.ndarray, ma: np.ndarray):
    """Innovations (sets, rows, columns) of ``data``, their variances in units of
    the noise's, and the predicted state after the last row."""
    sets, size = len(ar), max(ar.shape[1], ma.shape[1] + 1)
    move = np.zeros((sets, size, size))
    move[:, :ar.shape[1], 0] = ar
    move[:, np.arange(size - 1), np.arange(1, size)] = 1.0
    load = np.zeros((sets, size, 1))
    load[:, 0], load[:, 1:ma.shape[1] + 1, 0] = 1.0, ma
    noise = load @ load.transpose(0, 2, 1)
    # The variance of the state before any value is seen: the sum of move^k noise move'^k.
    spread, power = noise, move
    for _ in range(40):
        more = power @ spread @ power.transpose(0, 2, 1)
        spread, power = spread + more, power @ power
        if np.abs(more).max() <= 1e-14 * np.abs(spread).max():
            break
    state = np.zeros((sets, size, data.shape[1]))
    found, variances = np.empty((len(data), sets, data.shape[1])), np.ones((len(data), sets))
    steady = False
    for t, row in enumerate(data):
        if not steady:
            variance = spread[:, :1, :1]
            gain = move @ spread[:, :, :1] / variance
            variances[t] = variance[:, 0, 0]
            spread = move @ spread @ move.transpose(0, 2, 1) + noise - gain @ gain.transpose(0, 2, 1) * variance
            steady = np.abs(spread - noise).max() < 1e-13
            if steady:
                gain = move @ load
        error = row - state[:, :1]
        found[t] = error[:, 0]
        state = move @ state + gain * error
    return found.transpose(1, 0, 2), variances.T, state


def _log_likelihoods(free: np.ndarray, data: np.ndarray, p: int) -> np.ndarray:
    """The log-likelihood of every row of ``free``, at its best regression and variance."""
    errors, variances, _ = _filter(data, _stationary(free[:, :p]), -_stationary(free[:, p:]))
    scaled = errors / np.sqrt(variances)[:, :, None]
    left = scaled[:, :, :1]
    if data.shape[1] > 1:
        basis, _ = np.linalg.qr(scaled[:, :, 1:])
        left = left - basis @ (basis.transpose(0, 2, 1) @ left)
    n, floor = len(data), 1e-24 * (data[:, 0] ** 2).sum() + 1e-300
    squares = np.maximum((left ** 2).sum(axis=(1, 2)), floor)
    return -0.5 * (n * np.log(2 * np.pi * squares / n) + n + np.log(variances).sum(axis=1))


def _maximize(value, size: int, steps: int = 200) -> np.ndarray:
    """The best point found by BFGS steps from the best of 32 fixed starts.

    ``value`` takes many points at once: those of a gradient, or of a line search.
    """
    starts = np.vstack([np.zeros(size), np.random.default_rng(0).normal(scale=0.5, size=(31, size))])
    at = starts[np.argmax(value(starts))]
    shift, lengths = 1e-4 * np.eye(size), 0.5 ** np.arange(-1, 14)[:, None]

    def slope(x):
        both = value(np.vstack([x + shift, x - shift]))
        return (both[:size] - both[size:]) / 2e-4

    best, grad, curve = value(at[None])[0], slope(at), np.eye(size) / size
    fresh = True
    for _ in range(steps):
        tried = at + lengths * np.clip(curve @ grad, -2, 2)
        values = value(tried)
        i = int(np.argmax(values))
        gain = values[i] - best
        if not gain > 1e-9:
            if fresh:
                break
            curve, fresh = np.eye(size) / size, True  # the curvature may be out of date: once more without it
            continue
        moved, new = tried[i] - at, slope(tried[i])
        turned = grad - new
        at, best, grad, fresh = tried[i], values[i], new, False
        along = moved @ turned
        if along > 1e-12:
            side = np.eye(size) - np.outer(moved, turned) / along
            curve = side @ curve @ side.T + np.outer(moved, moved) / along
    return at


def fit(y: np.ndarray, order: tuple[int, int, int], x: np.ndarray | None = None,
        constant: bool = True) -> ArimaFit:
    """ARIMA(p, d, q) errors around a regression of ``y`` on the columns of ``x``.

    ``constant`` adds a mean to the differenced series: a level for d = 0, a
    trend for d = 1.  There must be more rows than coefficients.
    """
    p, d, q = order
    x = np.empty((len(y), 0)) if x is None else np.asarray(x, dtype="float64")
    columns = np.column_stack([np.diff(y, n=d), np.diff(x, n=d, axis=0)])
    if constant:
        columns = np.column_stack([columns, np.ones(len(columns))])
    # Columns of like size keep the regression well-conditioned.
    size = np.sqrt((columns ** 2).mean(axis=0))
    size[size == 0] = 1.0
    data = columns / size
    free = np.zeros(p + q)
    if p + q:
        free = _maximize(lambda sets: _log_likelihoods(sets, data, p), p + q)
    free = free[None]
    ar, ma = _stationary(free[:, :p]), -_stationary(free[:, p:])
    errors, variances, state = _filter(data, ar, ma)
    scaled = errors[0] / np.sqrt(variances[0])[:, None]
    coef = np.linalg.lstsq(scaled[:, 1:], scaled[:, 0], rcond=None)[0]
    weights = np.concatenate([[1.0], -coef]) * size[0]
    beta = coef * size[0] / size[1:]
    return ArimaFit(
        order=order, const=float(beta[-1]) if constant else 0.0, beta=beta[:x.shape[1]], ar=ar[0], ma=ma[0],
        sigma2=float(((scaled @ weights) ** 2).mean()),
        log_likelihood=float(_log_likelihoods(free, data, p)[0] - len(data) * np.log(size[0])),
        innovations=errors[0] @ weights, state=state[0] @ weights,
        last_levels=[float(np.diff(y, n=k)[-1]) for k in range(d)], last_x=x[len(x) - d:])


def forecast(model: ArimaFit, steps: int, x: np.ndarray | None = None, level: float = 0.95):
    """Forecasts of the next ``steps`` values with the bounds of their ``level`` intervals.

    ``x`` holds the regressors of those steps.  The intervals allow for the
    noise to come, not for errors of the coefficients.
    """
    d, size = model.order[1], len(model.state)
    x = np.empty((steps, 0)) if x is None else np.asarray(x, dtype="float64")
    means = np.diff(np.vstack([model.last_x, x]), n=d, axis=0) @ model.beta + model.const
    ar, shock = np.zeros(size), np.zeros(size)
    ar[:len(model.ar)], shock[0], shock[1:len(model.ma) + 1] = model.ar, 1.0, model.ma
    ahead, echo = np.empty(steps), np.empty(steps)  # of the state, and of one unit of noise
    state = model.state
    for h in range(steps):
        ahead[h], echo[h] = state[0], shock[0]
        state = ar * state[0] + np.append(state[1:], 0.0)
        shock = ar * shock[0] + np.append(shock[1:], 0.0)
    values = means + ahead
    for last in reversed(model.last_levels):
        values, echo = last + np.cumsum(values), np.cumsum(echo)
    width = ppf(0.5 + level / 2) * np.sqrt(model.sigma2 * np.cumsum(echo ** 2))
    return values, values - width, values + width
