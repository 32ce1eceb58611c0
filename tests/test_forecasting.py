"""Forecast bands, impulse responses, backtests and automatic models against plain NumPy."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from orchard import jobs
from orchard.plans import forecasting, series
from test_series import brute_grid, close, lag_design

NAMES = ["a", "b", "c"]
H = 7


def full_rank(x):
    length = np.linalg.norm(x, axis=0)
    return len(x) >= x.shape[1] and length.all() and np.linalg.matrix_rank(x / length) == x.shape[1]


def fit(y, p):
    """Coefficients (row: regressor) and residuals, or None where the regressors depend on each other."""
    if len(y) <= p:
        return None
    x, target = lag_design(y, p, p) if p else (np.ones((len(y), 1)), y)
    if not full_rank(x):
        return None
    beta = np.linalg.lstsq(x, target, rcond=None)[0]
    return beta, target - x @ beta


def forecast(beta, y, steps):
    p = (len(beta) - 1) // 3
    y = list(y)
    for _ in range(steps):
        y.append(np.concatenate([[1.0], *(y[-j] for j in range(1, p + 1))]) @ beta)
    return np.array(y[-steps:])


def companion_powers(beta, count):
    """Effects of shocks from powers of the companion matrix."""
    p = (len(beta) - 1) // 3
    big = np.eye(3 * p, k=-3)
    big[:3] = beta[1:].T
    return [np.linalg.matrix_power(big, h)[:3, :3] for h in range(count)]


def made_up_series():
    """Random walks and noise around a mean; series 3 has a constant variable, 4 and 5 are short."""
    draw = np.random.default_rng(11)
    walk = draw.normal(size=(90, 3)).cumsum(axis=0) + 50
    noise = np.zeros((90, 3))
    for t in range(1, 90):
        noise[t] = noise[t - 1] @ np.diag([0.5, -0.3, 0.2]) + draw.normal(size=3)
    flat = walk.copy()
    flat[:, 1] = 5.0
    return {1: walk, 2: noise + 1e6, 3: flat, 4: walk[:9], 5: noise[:5], 6: walk[:12]}


@pytest.fixture(scope="module")
def made_up(spark):
    start = dt.datetime(2024, 2, 20)
    rows = [(k, start + dt.timedelta(days=t), *map(float, v)) for k, y in made_up_series().items() for t, v in enumerate(y)]
    grid = series.regular_grid(spark.createDataFrame(rows, "series_key long, ts timestamp_ntz, v1 double, v2 double, v3 double"), "DAY")
    return grid.cache()


def by_key(df):
    out = {}
    for row in df.collect():
        out.setdefault(row.series_key, []).append(row)
    return out


@pytest.mark.parametrize("p", [1, 2])
def test_bands_and_responses_against_companion_matrices(made_up, p):
    split = series.holdout(made_up)
    mom = series.moments(split)
    bands = by_key(forecasting.forecast_intervals(split, mom, NAMES, "DAY", p, level=0.9))
    effects = by_key(forecasting.impulse_responses(mom, NAMES, p, 4))
    data = made_up_series()
    assert set(bands) == set(effects) == {1, 2, 3, 4, 6}  # series 5 has no training periods
    for key in bands:
        assert len(bands[key]) == 3 * H and len(effects[key]) == 9 * 5
        train = data[key][:-H]
        found = fit(train, p)
        if found is None:
            assert all(r.forecast is r.std_error is r.lower is r.upper is None for r in bands[key])
            assert all(r.unit_response is r.cumulative_response is r.orthogonal_response is None for r in effects[key])
            continue
        beta, e = found
        free = len(e) - len(beta)
        powers = companion_powers(beta, H)
        ahead = forecast(beta, train, H)
        for r in bands[key]:
            step = (r.ts - dt.datetime(2024, 2, 20)).days - len(train)
            v = NAMES.index(r.variable)
            assert close(r.forecast, ahead[step, v])
            if not free:
                assert r.std_error is r.lower is r.upper is None
                continue
            cov = sum(f @ (e.T @ e / free) @ f.T for f in powers[: step + 1])
            assert close(r.std_error, math.sqrt(cov[v, v]), 1e-5)
            assert close(r.upper - r.lower, 2 * 1.6448536269514722 * r.std_error)
        for r in effects[key]:
            at = NAMES.index(r.response), NAMES.index(r.impulse)
            assert close(r.unit_response, powers[r.period][at], 1e-5)
            assert close(r.cumulative_response, sum(f[at] for f in powers[: r.period + 1]), 1e-5)
            if free:
                shocks = np.linalg.cholesky(e.T @ e / free)
                assert close(r.orthogonal_response, (powers[r.period] @ shocks)[at], 1e-5)


def test_error_bands_match_a_simulation(made_up):
    """Paths drawn from the fitted model of series 2 spread as the bands say."""
    split = series.holdout(made_up.where("series_key = 2"))
    rows = forecasting.forecast_intervals(split, series.moments(split), NAMES, "DAY").orderBy("variable", "ts").collect()
    beta, e = fit(made_up_series()[2][:-H], 1)
    draw = np.random.default_rng(0)
    shocks = draw.multivariate_normal(np.zeros(3), e.T @ e / (len(e) - 4), (40_000, H))
    paths, last = [], np.zeros((40_000, 3))
    for h in range(H):
        last = last @ beta[1:] + shocks[:, h]
        paths.append(last.std(axis=0))
    errors = np.array([r.std_error for r in rows]).reshape(3, H)
    assert np.allclose(errors, np.array(paths).T, rtol=0.02)
    assert (np.diff(errors, axis=1) >= -1e-12).all()


def brute_backtest(y, p):
    """(origins, rmse, naive rmse) by step and variable; None without an origin."""
    origins = [o for o in range(len(y) - H, 0, -H) if o >= len(y) / 2]
    errors = []
    for o in origins:
        found = fit(y[:o], p)
        if found is not None:
            errors.append((forecast(found[0], y[:o], H) - y[o : o + H], y[o - 1] - y[o : o + H]))
    if not origins:
        return None
    if not errors:
        return 0, None, None
    model, naive = (np.sqrt(np.mean(np.square(e), axis=0)) for e in zip(*errors))
    return len(errors), model, naive


@pytest.mark.parametrize(("p", "block"), [(1, 1 << 16), (1, 8), (3, 5)])
def test_backtest_against_refits(made_up, p, block):
    got = by_key(forecasting.backtest(made_up, NAMES, p, block=block))
    want = {k: brute_backtest(y, p) for k, y in made_up_series().items()}
    assert set(got) == {k for k, w in want.items() if w}
    for key, rows in got.items():
        count, model, naive = want[key]
        assert len(rows) == 3 * H
        for r in rows:
            at = r.step - 1, NAMES.index(r.variable)
            assert r.origins == count
            if not count:
                assert r.rmse is r.naive_rmse is r.skill is None
                continue
            assert close(r.rmse, model[at], 1e-5) and close(r.naive_rmse, naive[at])
            assert close(r.skill, 1 - model[at] / naive[at], 1e-5)


def test_last_origin_is_the_forecast(spark, sf001):
    """With a series just long enough for one origin, the errors are those of the usual forecast."""
    grid, names = brute_grid(sf001, "stock_prices")
    key = min(grid)
    rows = jobs.var_backtest(spark, sf001).where(f"series_key = {key}").collect()
    count, model, _ = brute_backtest(grid[key], 1)
    assert {r.origins for r in rows} == {count} and count > 20
    assert all(close(r.rmse, model[r.step - 1, names.index(r.variable)], 1e-5) for r in rows)
    short = series.regular_grid(spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1 + t), *map(float, v)) for t, v in enumerate(grid[key][:14])],
        "series_key long, ts timestamp_ntz, v1 double, v2 double, v3 double"), "DAY")
    split = series.holdout(short)
    ahead = series.var_forecast(split, series.var_coefficients(series.moments(split)), NAMES, "DAY")
    pairs = series.forecast_vs_actual(ahead, split, NAMES).orderBy("ts", "variable").collect()
    only = forecasting.backtest(short, NAMES).orderBy("step", "variable").collect()
    assert [r.origins for r in only] == [1] * 21
    assert all(close(r.rmse, abs(f.forecast - f.actual)) for r, f in zip(only, pairs))


def brute_auto(y, stationary):
    """(differenced, order, forecasts) by trying all orders on the rows."""
    z = y if stationary else np.diff(y, axis=0)
    best = None
    for p in range(13):
        if len(z) <= 12:
            break
        x, target = lag_design(z, p, 12) if p else (np.ones((len(z) - 12, 1)), z[12:])
        n, q = x.shape
        if n <= q or not full_rank(x):
            continue
        e = target - x @ np.linalg.lstsq(x, target, rcond=None)[0]
        det = np.linalg.det(e.T @ e / n)
        if det > 1e-20 and (best is None or math.log(det) + 6 * q / n < best[0] - 1e-9):
            best = math.log(det) + 6 * q / n, p
    if best is None:
        return None, None
    ahead = forecast(fit(z, best[1])[0], z, H)
    return best[1], ahead if stationary else y[-1] + np.cumsum(ahead, axis=0)


def test_automatic_models(made_up):
    split = series.holdout(made_up)
    mom = series.moments(split)
    stationary = {k: all(r.stationary for r in rows) for k, rows in by_key(series.adf(mom, NAMES)).items()}
    got = by_key(forecasting.auto_forecast(split, mom, NAMES, "DAY"))
    assert set(got) == {1, 2, 3, 4, 6}
    assert stationary[2] and not stationary[1]
    for key, rows in got.items():
        order, ahead = brute_auto(made_up_series()[key][:-H], stationary[key])
        assert {(r.differenced, r.lag_order) for r in rows} == {(not stationary[key], order)} and len(rows) == 3 * H
        for r in sorted(rows, key=lambda r: r.ts):
            step = (r.ts - dt.datetime(2024, 2, 20)).days - (len(made_up_series()[key]) - H)
            assert close(r.forecast, None if ahead is None else ahead[step, NAMES.index(r.variable)], 1e-5)


def test_series_without_a_fit_keep_their_rows(made_up):
    split = series.holdout(made_up)
    coefs = series.var_coefficients(series.moments(split))
    residuals = series.var_residuals(split, coefs, NAMES)
    ahead = series.var_forecast(split, coefs, NAMES, "DAY")
    watson = by_key(series.durbin_watson(residuals))
    accuracy = by_key(series.forecast_accuracy(series.forecast_vs_actual(ahead, split, NAMES)))
    assert {r.residual for r in by_key(residuals)[3]} == {None} == {r.dw for r in watson[3]}
    assert set(accuracy) == set(by_key(ahead)) == set(made_up_series())
    assert all(v is None for r in accuracy[3] + accuracy[5] for v in r[2:])
    assert all(r.rmse is not None for r in accuracy[1])


def test_accuracy_job_equals_the_query(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        job, query = jobs.var_forecast_job(spark, path), jobs.forecast_accuracy(spark, path)
        assert sorted(map(str, job.collect())) == sorted(map(str, query.collect()))
