"""What a fitted vector autoregression says about the future, and how far to trust it.

* :func:`forecast_intervals` -- forecasts with error bands from the residual covariance;
* :func:`impulse_responses` -- how a shock to one variable moves all of them;
* :func:`backtest` -- forecast errors at many past origins of every series;
* :func:`auto_forecast` -- differencing and lag order chosen for each series by itself.

All of them take series on a regular grid (see :mod:`orchard.plans.series`) and solve small
systems made from triangular factors, so no task holds a whole series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions import series_stats as st
from orchard.operators.sequences import DEFAULT_BLOCK, block_of, with_halo
from orchard.plans.series import HOLDOUT, KEY, VALUES, forecast_wide, last_periods, solve_per_series, to_long
from orchard.session import materialize

K = st.K


def lag_effects(coef: np.ndarray, periods: int) -> list[np.ndarray]:
    """Effect of a one-unit shock 0..``periods`` periods later (row: response, column: impulse)."""
    lags = [coef[1 + K * i : 1 + K * (i + 1)].T for i in range((len(coef) - 1) // K)]
    effects = [np.eye(K)]
    for h in range(1, periods + 1):
        effects.append(sum((effects[h - 1 - i] @ a for i, a in enumerate(lags[:h])), np.zeros((K, K))))
    return effects


def _fit_row(m: st.Moments, p: int, steps: int) -> dict:
    fit = st.var_ols(m, p, p)
    if fit is None:
        return {"coef": None, "errors": None}
    coef = st.var_coefficients(m, fit, p)
    free = fit.n - (K * p + 1)
    if free <= 0:
        return {"coef": coef.ravel().tolist(), "errors": None}
    spread = np.cumsum([np.diag(e @ (fit.ee / free) @ e.T) for e in lag_effects(coef, steps - 1)], axis=0)
    return {"coef": coef.ravel().tolist(), "errors": np.sqrt(spread).ravel().tolist()}


def forecast_intervals(split_grid: DataFrame, mom: DataFrame, names: list[str], unit: str, p: int = 1,
                       steps: int = HOLDOUT, level: float = 0.95) -> DataFrame:
    """Forecasts of the periods after each training end with their standard error and bounds.

    Series whose fit is singular keep their rows, with nulls; so do the errors of a fit
    without spare periods.  Series without training periods have no rows.
    """
    fits = solve_per_series(mom.where("t_train > 0"), lambda m: [_fit_row(m, p, steps)],
                            f"{KEY} bigint, coef array<double>, errors array<double>")
    z = NormalDist().inv_cdf((1 + level) / 2)
    wide = forecast_wide(last_periods(split_grid, p), fits, unit, steps)
    errors = [F.get("errors", F.col("step") * K + i).alias(f"s{i}") for i in range(K)]
    rows = to_long(wide.select("*", *errors), names,
                   {"forecast": ["f1", "f2", "f3"], "std_error": ["s0", "s1", "s2"]}, [KEY, "ts"])
    band = F.lit(z) * F.col("std_error")
    return rows.select("*", (F.col("forecast") - band).alias("lower"), (F.col("forecast") + band).alias("upper"))


def _response_rows(m: st.Moments, p: int, horizon: int, names: list[str]) -> list[dict]:
    fit = st.var_ols(m, p, p)
    unit = total = shocks = None
    if fit is not None:
        unit = np.array(lag_effects(st.var_coefficients(m, fit, p), horizon))
        total = np.cumsum(unit, axis=0)
        free = fit.n - (K * p + 1)
        try:
            shocks = unit @ np.linalg.cholesky(fit.ee / free) if free > 0 else None
        except np.linalg.LinAlgError:
            shocks = None

    def at(effects, h: int, response: int, impulse: int) -> float | None:
        return None if effects is None else float(effects[h, response, impulse])

    return [
        {"impulse": names[i], "response": names[r], "period": h, "unit_response": at(unit, h, r, i),
         "cumulative_response": at(total, h, r, i), "orthogonal_response": at(shocks, h, r, i)}
        for i in range(K) for r in range(K) for h in range(horizon + 1)
    ]


def impulse_responses(mom: DataFrame, names: list[str], p: int = 1, horizon: int = 10) -> DataFrame:
    """Responses to a one-unit shock, their running sums, and responses to uncorrelated shocks.

    Uncorrelated shocks come from the Cholesky factor of the residual covariance, variables in
    table order; where it has none they are null.  A singular fit gives nulls in every period.
    """
    return solve_per_series(
        mom.where("t_train > 0"), lambda m: _response_rows(m, p, horizon, names),
        f"{KEY} bigint, impulse string, response string, period int, unit_response double, "
        "cumulative_response double, orthogonal_response double")


# ------------------------------------------------------------------ backtest


def _with_lagged(values: np.ndarray, at: np.ndarray, p: int) -> np.ndarray:
    """Rows [1, y_t, y_{t-1}, ..., y_{t-p}] for the given positions, all of them p or more."""
    return np.hstack([np.ones((len(at), 1)), *(values[at - j] for j in range(p + 1))])


def _levels(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows in time order and their values, counted from the first value of the series."""
    pdf = pdf.sort_values("period")
    first = pdf[[f"{v}_first" for v in VALUES]].to_numpy(float)
    return pdf, np.nan_to_num(pdf[VALUES].to_numpy(float) - first)


def _block_factor(p: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _levels(pdf)
        own = np.flatnonzero((~pdf["_halo"] & (pdf["period"] >= p)).to_numpy())
        factor = st.triangle(_with_lagged(y, own, p))
        return pd.DataFrame({KEY: [pdf[KEY].iloc[0]], "_block": [pdf["_block"].iloc[0]], "factor": [factor.ravel()]})

    return run


def _running_factors(p: int):
    """For each block of a series, the factor of all periods before it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block")
        width = 1 + K * (p + 1)
        before, out = np.zeros((0, width)), []
        for factor in pdf["factor"]:
            out.append(before.ravel())
            before = st.triangle(np.vstack([before, np.reshape(factor, (-1, width))]))
        return pd.DataFrame({KEY: pdf[KEY], "_block": pdf["_block"], "factor": out})

    return run


def _origin_errors(p: int, steps: int, block: int):
    """Squared errors of the forecasts made at the origins within a block.

    The factor grows from origin to origin by the periods in between.
    """
    width = 1 + K * (p + 1)
    pick = np.eye(width)
    x_rows, y_rows = np.vstack([pick[:1], pick[1 + K :]]), pick[1 : 1 + K]

    def run(before: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _levels(pdf)
        total, start = int(pdf["periods"].iloc[0]), int(pdf["period"].iloc[0])
        first = int(pdf["_block"].iloc[0]) * block
        factor = np.reshape(before["factor"].iloc[0], (-1, width))
        seen = max(first, p)
        fits, squares, naive = 0, np.zeros((steps, K)), np.zeros((steps, K))
        earliest = max(first, math.ceil(total / 2), 1)
        last = min(total - steps, first + block - 1)
        for origin in range(earliest + (total - earliest) % steps, last + 1, steps):
            if origin > seen:
                factor = st.triangle(np.vstack([factor, _with_lagged(y, np.arange(seen, origin) - start, p)]))
                seen = origin
            fit = st.ols(factor, origin - p, x_rows, y_rows)
            if fit is None:
                continue
            here = origin - start
            actual = y[here : here + steps]
            fits += 1
            squares += (st.forecast(fit.beta, y[here - p : here], steps) - actual) ** 2
            naive += (y[here - 1] - actual) ** 2
        if earliest + (total - earliest) % steps > last:
            return pd.DataFrame(columns=[KEY, "step", "origins", "squares", "naive"])
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "step": range(1, steps + 1), "origins": fits,
                             "squares": squares.tolist(), "naive": naive.tolist()})

    return run


def backtest(grid: DataFrame, names: list[str], p: int = 1, steps: int = HOLDOUT,
             block: int = DEFAULT_BLOCK) -> DataFrame:
    """Forecast errors per step ahead over many past origins, beside repeating the last value.

    Origins lie ``steps`` periods apart in the later half of each series; at each of them a
    model is fitted to all periods before it.  Periods are reduced to one triangular factor a
    block, and the factors of earlier blocks are merged in order, so each fit costs the same
    however long the series is.  Origins with a singular fit are left out.
    """
    base = materialize(grid.select(KEY, "period", "periods", *VALUES, *[f"{v}_first" for v in VALUES]))
    inside = F.col("_block") * block < F.col("periods")
    factors = with_halo(base, "period", p, block).where(inside).groupBy(KEY, "_block").applyInPandas(
        _block_factor(p), f"{KEY} bigint, _block bigint, factor array<double>")
    before = factors.groupBy(KEY).applyInPandas(
        _running_factors(p), f"{KEY} bigint, _block bigint, factor array<double>")
    # a block also needs the periods before and after it that its forecasts start from and end at
    reach = F.sequence(F.greatest(block_of(F.col("period") - (steps - 1), block), F.lit(0)),
                       block_of(F.col("period") + max(p, 1), block))
    around = base.select("*", F.explode(reach).alias("_block")).where(inside)
    sums = before.groupBy(KEY, "_block").cogroup(around.groupBy(KEY, "_block")).applyInPandas(
        _origin_errors(p, steps, block),
        f"{KEY} bigint, step int, origins bigint, squares array<double>, naive array<double>")
    per_variable = sums.select(KEY, "step", "origins", F.posexplode(F.arrays_zip("squares", "naive")).alias("v", "e"))
    variable = F.element_at(F.array(*map(F.lit, names)), F.col("v") + 1).alias("variable")
    total = per_variable.groupBy(KEY, variable, "step").agg(
        F.sum("origins").alias("origins"), F.sum("e.squares").alias("squares"), F.sum("e.naive").alias("naive"))

    def rmse(squares: str):
        return F.when(F.col("origins") > 0, F.sqrt(F.col(squares) / F.col("origins")))

    out = total.select(KEY, "variable", "step", "origins", rmse("squares").alias("rmse"), rmse("naive").alias("naive_rmse"))
    return out.withColumn("skill", F.when(F.col("naive_rmse") > 0, 1 - F.col("rmse") / F.col("naive_rmse")))


# ------------------------------------------------------------------ automatic choice


def _automatic_fit(m: st.Moments, max_order: int) -> dict:
    """Differencing, lag order and coefficients that suit one series."""
    differenced = not all(st.adf_row(m, v)["stationary"] for v in range(K))

    def fit(p: int, skip: int) -> st.Fit | None:
        if not differenced:
            return st.var_ols(m, p, skip)
        f, n = m.sample(skip + 1, whole=False)
        x = [m.const()] + [m.diff(j, v) for j in range(1, p + 1) for v in range(K)]
        return st.ols(f, n, np.array(x), np.array([m.diff(0, v) for v in range(K)]))

    out = {"differenced": differenced, "lag_order": None, "coef": None}
    scores = [(st.criteria(fit(p, max_order), p)["aic"], p) for p in range(max_order + 1)]
    known = [s for s in scores if s[0] is not None]
    if known:
        order = min(known)[1]
        best = fit(order, order)
        out["lag_order"] = order
        if best is not None:
            coef = best.beta if differenced else st.var_coefficients(m, best, order)
            out["coef"] = coef.ravel().tolist()
    return out


def auto_forecast(split_grid: DataFrame, mom: DataFrame, names: list[str], unit: str,
                  max_order: int = 12, steps: int = HOLDOUT) -> DataFrame:
    """Forecast every series with a model chosen for it.

    Unless the unit-root test calls all variables stationary, changes from one period to the
    next are modelled, and the forecast changes are added up onto the last value.  The lag
    order has the least AIC; an order whose fit is singular is never chosen.  ``mom`` must
    reach back ``max_order + 1`` periods.
    """
    fits = solve_per_series(mom.where("t_train > 0"), lambda m: [_automatic_fit(m, max_order)],
                            f"{KEY} bigint, differenced boolean, lag_order int, coef array<double>")
    wide = forecast_wide(last_periods(split_grid, max_order + 1), fits, unit, steps)
    return to_long(wide, names, {"forecast": ["f1", "f2", "f3"]}, [KEY, "ts", "differenced", "lag_order"]).select(
        KEY, "ts", "variable", "differenced", "lag_order", "forecast")
