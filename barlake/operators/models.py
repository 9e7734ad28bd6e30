"""Model fitting, scoring and evaluation as Spark jobs.

Linear models are solved from Gram-matrix aggregates: one distributed pass
computes ``X'X``, ``X'y`` and ``y'y`` per key (map-side partial sums, so a
hot key is pre-reduced), and the tiny ``k x k`` systems are solved per key in
an Arrow-batched pandas function.  Nothing row-level reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.columns import safe_div


def error_metrics(pairs: DataFrame, y: str = "y", yhat: str = "yhat", keys=()) -> DataFrame:
    """MSE, RMSE, R squared, WAPE, MAE and MAPE of forecast pairs, per key.

    ``r2 = 1 - SSE / SST`` with SST about the mean of ``y``; WAPE is
    ``100 * sum|e| / sum|y|``; MAPE averages ``|e| / |y|`` over non-zero ``y``.
    Undefined values are null.
    """
    keys = list(keys)
    e = F.col(y) - F.col(yhat)
    x = pairs.withColumn("_e", e)
    grouped = x.groupBy(*keys) if keys else x.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        F.sum(F.abs("_e")).alias("_sae"),
        F.sum(F.abs(y)).alias("_say"),
        F.avg(F.abs("_e")).alias("mae"),
        F.avg(F.when(F.col(y) != 0, F.abs("_e") / F.abs(y))).alias("_ape"),
    )
    return out.select(
        *keys, "n", "mse", F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - safe_div(F.col("_sse"), F.col("_sst"))).alias("r2"),
        (F.lit(100.0) * safe_div(F.col("_sae"), F.col("_say"))).alias("wape"),
        "mae", (F.lit(100.0) * F.col("_ape")).alias("mape"))


def compare_forecast(actual: DataFrame, predicted: DataFrame, keys) -> DataFrame:
    """Actual values beside predictions joined on keys and time (never by position);
    ``difference = actual - predicted``."""
    keys = list(keys)
    return (actual.join(predicted, keys, "left")
            .withColumn("difference", F.col("actual") - F.col("predicted")))


# ---------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------

def random_split(df: DataFrame, id_cols, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Reproducible holdout: a row is 'test' when a hash of its id and the seed
    falls below ``test_size``.

    The side depends only on the row's id columns and the seed, so rerunning,
    reordering or repartitioning never moves a row, and each seed gives an
    independent split.
    """
    cols = [F.col(c).cast("string") for c in id_cols]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    # 53 uniform bits of the hash as a fraction in [0, 1).
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
    return df.withColumn("split", F.when(u < F.lit(float(test_size)), F.lit("test"))
                         .otherwise(F.lit("train")))


def time_split(df: DataFrame, keys, n_train: int | None = 592, cutoff=None) -> DataFrame:
    """Ordered split per series: the first ``n_train`` rows (or rows before
    ``cutoff``) train, the rest test."""
    keys = list(keys)
    if cutoff is not None:
        train = F.to_date("datetime") < F.lit(cutoff).cast("date")
    else:
        w = Window.partitionBy(*keys).orderBy("datetime")
        train = F.row_number().over(w) <= F.lit(int(n_train))
    return df.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def positional_cutoff(panel: DataFrame, share: float = 0.7, date_col: str = "date") -> DataFrame:
    """One-row frame holding the date at 1-based position ``floor(share * n) + 1``
    of the panel in date order (the first date of the holdout).

    The position is found from per-date counts, which are bounded by the
    calendar, with a running count rather than a global sort of the rows.
    """
    counts = panel.groupBy(date_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = panel.agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).crossJoin(F.broadcast(n))
    target = F.floor(F.lit(share) * F.col("_n")) + 1
    return (ranked.filter(F.col("_cum") >= target)
            .agg(F.min(date_col).alias("cutoff")))


# ---------------------------------------------------------------------------
# Scaling and features
# ---------------------------------------------------------------------------

def fit_scaler(train: DataFrame, cols) -> DataFrame:
    """Training mean and population standard deviation of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
                 F.count(c).alias(f"{c}__n")]
    wide = train.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`, `{c}__n`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (feature, mean, std, n)")


def scale(df: DataFrame, stats: DataFrame, cols) -> DataFrame:
    """Z-score columns with fitted statistics; null where the std is 0.

    The statistics table has one row per feature, so it is pivoted to one row
    and broadcast.
    """
    row = stats.groupBy().pivot("feature", list(cols)).agg(
        F.first("mean").alias("mean"), F.first("std").alias("std"))
    out = df.crossJoin(F.broadcast(row))
    for c in cols:
        out = out.withColumn(c, safe_div(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_std")))
    return out.drop(*[f"{c}_mean" for c in cols], *[f"{c}_std" for c in cols])


def polynomial_features(df: DataFrame, cols, degree: int = 2) -> DataFrame:
    """Degree-2 terms ``a * b`` for every pair with ``a`` at or before ``b``
    (squares included), named ``<a>_x_<b>``; no constant."""
    if degree != 2:
        raise ValueError("only degree 2 is supported")
    cols = list(cols)
    out = df
    for i, a in enumerate(cols):
        for b in cols[i:]:
            out = out.withColumn(f"{a}_x_{b}", F.col(a) * F.col(b))
    return out


# ---------------------------------------------------------------------------
# Least squares from Gram aggregates
# ---------------------------------------------------------------------------

def gram(df: DataFrame, y: str, xs, keys=()) -> DataFrame:
    """Per key: n, sums of the design columns ``[1, xs...]`` products and with ``y``.

    Only rows with ``y`` and every ``x`` non-null count.  The result has one
    row per key with ``(k+1)^2 + (k+1) + 2`` numeric columns.
    """
    keys = list(keys)
    xs = list(xs)
    names = ["1", *xs]
    cols = {"1": F.lit(1.0), **{x: F.col(x).cast("double") for x in xs}}
    complete = df.dropna(subset=[y, *xs])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.sum(cols[a] * cols[b]).alias(f"xx_{i}_{names.index(b)}"))
        aggs.append(F.sum(cols[a] * F.col(y)).alias(f"xy_{i}"))
    aggs += [F.sum(F.col(y) * F.col(y)).alias("yy"), F.sum(F.col(y)).alias("sy")]
    grouped = complete.groupBy(*keys) if keys else complete.groupBy()
    return grouped.agg(*aggs)


def _solve_row(row: pd.Series, k: int):
    """Solve the normal equations held in one Gram row; None when singular."""
    p = k + 1
    a = np.empty((p, p))
    b = np.empty(p)
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = row[f"xx_{i}_{j}"]
        b[i] = row[f"xy_{i}"]
    n = int(row["n"])
    if n == 0:
        return None
    # Rank check on the correlation-scaled matrix so units do not matter.
    d = np.sqrt(np.clip(np.diag(a), 1e-300, None))
    scaled = a / np.outer(d, d)
    if np.linalg.matrix_rank(scaled, tol=1e-10) < p:
        return None
    inv = np.linalg.inv(a)
    beta = inv @ b
    sse = float(row["yy"] - 2 * beta @ b + beta @ a @ beta)
    sse = max(sse, 0.0)
    sst = float(row["yy"] - row["sy"] ** 2 / n)
    return beta, inv, sse, sst, n


def ols_fit(df: DataFrame, y: str, xs, keys=(), summary: bool = True) -> DataFrame:
    """Ordinary least squares with an intercept, per key.

    Returns one row per key and term: coef and, with ``summary``, std_err, t,
    two-sided p-value, n, r2, adj_r2, F and its p-value.  Collinear designs
    give null coefficients.
    """
    from barlake.functions.distributions import f_sf, t_sf

    keys = list(keys)
    xs = list(xs)
    k = len(xs)
    terms = ["intercept", *xs]
    g = gram(df, y, xs, keys)
    key_fields = [f for f in g.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields,
                           T.StructField("term", T.StringType()),
                           T.StructField("coef", T.DoubleType()),
                           T.StructField("std_err", T.DoubleType()),
                           T.StructField("t", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("r2", T.DoubleType()),
                           T.StructField("adj_r2", T.DoubleType()),
                           T.StructField("f_stat", T.DoubleType()),
                           T.StructField("f_p_value", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            base = {kk: row[kk] for kk in keys}
            n = int(row["n"]) if not pd.isna(row["n"]) else 0
            fit = _solve_row(row, k) if n > 0 else None
            if fit is None:
                for t in terms:
                    out.append({**base, "term": t, "coef": None, "std_err": None, "t": None,
                                "p_value": None, "n": n, "r2": None, "adj_r2": None,
                                "f_stat": None, "f_p_value": None})
                continue
            beta, inv, sse, sst, n = fit
            dof = n - k - 1
            s2 = sse / dof if dof > 0 else None
            r2 = 1 - sse / sst if sst > 0 else None
            adj = 1 - (1 - r2) * (n - 1) / dof if (r2 is not None and dof > 0) else None
            fstat = ((r2 / k) / ((1 - r2) / dof)
                     if (r2 is not None and dof > 0 and k > 0 and r2 < 1) else None)
            fp = f_sf(fstat, k, dof) if fstat is not None else None
            for i, t in enumerate(terms):
                se = math.sqrt(s2 * inv[i, i]) if (s2 is not None and inv[i, i] > 0) else None
                tv = beta[i] / se if se else None
                pv = 2 * t_sf(abs(tv), dof) if tv is not None else None
                out.append({**base, "term": t, "coef": float(beta[i]), "std_err": se, "t": tv,
                            "p_value": pv, "n": n, "r2": r2, "adj_r2": adj, "f_stat": fstat,
                            "f_p_value": fp})
        cols = [f.name for f in schema.fields]
        return pd.DataFrame(out, columns=cols)

    grouped = g.groupBy(*keys) if keys else g.withColumn("_all", F.lit(1)).groupBy("_all")
    res = grouped.applyInPandas(solve, schema)
    return res if summary else res.select(*keys, "term", "coef", "n")


def inverse_gram(df: DataFrame, y: str, xs, keys=()) -> DataFrame:
    """Per key: coefficients, ``(X'X)^-1`` entries and ``s^2``, one row per key.

    Columns ``b_i`` (i over intercept and xs), ``m_i_j`` and ``s2``; null when
    the design is singular.  The row is tiny, so it is safe to broadcast.
    """
    keys = list(keys)
    xs = list(xs)
    k = len(xs)
    p = k + 1
    g = gram(df, y, xs, keys)
    key_fields = [f for f in g.schema.fields if f.name in keys]
    fields = [*key_fields, T.StructField("n", T.LongType()), T.StructField("s2", T.DoubleType())]
    fields += [T.StructField(f"b_{i}", T.DoubleType()) for i in range(p)]
    fields += [T.StructField(f"m_{i}_{j}", T.DoubleType()) for i in range(p) for j in range(p)]
    schema = T.StructType(fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, row in pdf.iterrows():
            rec = {kk: row[kk] for kk in keys}
            n = int(row["n"]) if not pd.isna(row["n"]) else 0
            rec["n"] = n
            fit = _solve_row(row, k) if n > 0 else None
            if fit is not None:
                beta, inv, sse, _, _ = fit
                rec["s2"] = sse / (n - p) if n > p else None
                for i in range(p):
                    rec[f"b_{i}"] = float(beta[i])
                    for j in range(p):
                        rec[f"m_{i}_{j}"] = float(inv[i, j])
            rows.append(rec)
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    grouped = g.groupBy(*keys) if keys else g.withColumn("_all", F.lit(1)).groupBy("_all")
    return grouped.applyInPandas(solve, schema)


def residuals(df: DataFrame, y: str, xs, fit: DataFrame, keys=()) -> DataFrame:
    """Fitted values, residuals, leverage and internally studentized residuals.

    ``fit`` is :func:`inverse_gram` output (one row per key, broadcast).
    leverage is ``x' (X'X)^-1 x`` with the intercept in ``x``.
    """
    keys = list(keys)
    xs = list(xs)
    p = len(xs) + 1
    design = [F.lit(1.0), *[F.col(x).cast("double") for x in xs]]
    complete = df.dropna(subset=[y, *xs])
    joined = (complete.join(F.broadcast(fit), keys, "inner") if keys
              else complete.crossJoin(F.broadcast(fit)))
    fitted = sum((F.col(f"b_{i}") * design[i] for i in range(p)), F.lit(0.0))
    lev = sum((design[i] * F.col(f"m_{i}_{j}") * design[j] for i in range(p) for j in range(p)),
              F.lit(0.0))
    out = (joined.withColumn("fitted", fitted)
           .withColumn("residual", F.col(y) - F.col("fitted"))
           .withColumn("leverage", lev))
    denom = F.sqrt(F.col("s2") * (F.lit(1.0) - F.col("leverage")))
    out = out.withColumn("studentized", F.when((F.lit(1.0) - F.col("leverage")) > 0,
                                               safe_div(F.col("residual"), denom)))
    drop = ["n", "s2", *[f"b_{i}" for i in range(p)],
            *[f"m_{i}_{j}" for i in range(p) for j in range(p)]]
    return out.drop(*drop)


def score_linear(df: DataFrame, coefs: DataFrame, xs, out: str = "prediction") -> DataFrame:
    """Apply a saved coefficient table (term, coef) to rows with every predictor
    present: ``intercept + sum coef * x``.  The table is pivoted to one row and
    broadcast."""
    xs = list(xs)
    terms = ["intercept", *xs]
    row = coefs.groupBy().pivot("term", terms).agg(F.first("coef"))
    row = row.select(*[F.col(t).alias(f"_c_{i}") for i, t in enumerate(terms)])
    complete = df.dropna(subset=xs)
    pred = F.col("_c_0") + sum((F.col(f"_c_{i + 1}") * F.col(x) for i, x in enumerate(xs)),
                               F.lit(0.0))
    return (complete.crossJoin(F.broadcast(row)).withColumn(out, pred)
            .drop(*[f"_c_{i}" for i in range(len(terms))]))
