"""Time-series jobs checked against direct computations on the rows.

The grid is rebuilt with pandas (reindex, forward then backward fill) and every
regression is refitted with ``numpy.linalg.lstsq`` on explicit design matrices,
so the Spark route through per-series factors is compared with the plain
definitions.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from orchard import jobs
from orchard.functions import series_stats as st
from orchard.plans import series

TOL = 1e-6


def brute_grid(data_dir, table):
    key, unit = {"stock_prices": ("watchlist_id", "D"), "city_temperatures": ("station_group", "D"),
                 "web_traffic": ("site_group", "h")}[table]
    raw = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
    names = list(raw.columns[2:])
    raw["ts"] = pd.to_datetime(raw["ts"])
    raw = raw.drop_duplicates([key, "ts"])
    out = {}
    for k, g in raw.groupby(key):
        g = g.set_index("ts").sort_index()
        full = pd.date_range(g.index.min(), g.index.max(), freq=unit)
        vals = g[names].reindex(full).astype(float)
        out[int(k)] = vals.ffill().bfill().to_numpy()
    return out, names


def lstsq_ssr(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    return beta, e


def lag_design(y, p, start):
    """Rows t = start..T-1: [1, y_{t-1}, ..., y_{t-p}] and y_t."""
    t = len(y)
    x = np.column_stack([np.ones(t - start)] + [y[start - j: t - j] for j in range(1, p + 1)])
    return x, y[start:]


def close(a, b, tol=TOL):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


@pytest.fixture(scope="module")
def stock(sf001):
    return brute_grid(sf001, "stock_prices")


def test_grid_matches_pandas(spark, sf001, stock):
    grid, names = stock
    rows = jobs.series_grid(spark, sf001).orderBy("series_key", "ts").toPandas()
    for k, vals in grid.items():
        mine = rows[rows.series_key == k][["v1", "v2", "v3"]].to_numpy()
        assert mine.shape == vals.shape
        assert np.allclose(mine, vals, rtol=0, atol=1e-12)


def test_grid_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    grid, _ = brute_grid(odd, "stock_prices")
    rows = jobs.series_grid(spark, odd).toPandas()
    assert len(rows) == sum(len(v) for v in grid.values())
    assert rows[["series_key", "ts"]].duplicated().sum() == 0
    assert rows[["v1", "v2", "v3"]].notna().all().all()
    for k, vals in grid.items():
        mine = rows[rows.series_key == k].sort_values("ts")[["v1", "v2", "v3"]].to_numpy()
        assert np.allclose(mine, vals)


def test_small_blocks_give_same_grid_and_lags(spark):
    # made-up series with gaps, nulls before the first value and a repeated row
    data = [(1, f"2023-01-{d:02d}", *(None if (d + i) % 4 == 0 else float(d * 10 + i) for i in range(3)))
            for d in range(1, 29) if d not in (5, 6, 17)]
    data.append(data[3])
    data.append((2, "2023-02-01", None, 1.0, 2.0))
    data.append((2, "2023-02-03", 5.0, None, 3.0))
    df = spark.createDataFrame(data, "k long, ts string, a double, b double, c double")
    std = series.standardize(df.withColumn("ts", df.ts.cast("date")), "k", ["a", "b", "c"])
    big = series.regular_grid(std, "DAY").orderBy("series_key", "ts").toPandas()
    small = series.regular_grid(std, "DAY", block=4).orderBy("series_key", "ts").toPandas()
    pd.testing.assert_frame_equal(big.drop(columns=[]), small)
    assert len(big) == 28 + 3
    first = big[big.series_key == 2].iloc[0]
    assert (first.v1, first.filled) == (5.0, 1)
    lag_big = series.lagged(series.regular_grid(std, "DAY"), ["a", "b", "c"], 5) \
        .orderBy("series_key", "ts", "variable").toPandas()
    lag_small = series.lagged(series.regular_grid(std, "DAY", block=4), ["a", "b", "c"], 5, block=4) \
        .orderBy("series_key", "ts", "variable").toPandas()
    for col in ("lags", "diff_lags"):
        assert [list(x) for x in lag_big[col]] == [list(x) for x in lag_small[col]]


def test_var_fit_and_summary(spark, sf001, stock):
    grid, names = stock
    fit = jobs.var_fit(spark, sf001).toPandas()
    summ = jobs.var_summary(spark, sf001).toPandas().set_index("series_key")
    for k, y in grid.items():
        train = y[:-7]
        x, yy = lag_design(train, 1, 1)
        beta, e = lstsq_ssr(x, yy)
        n, q = x.shape
        s_dof = e.T @ e / (n - q)
        cov_diag = np.diag(np.linalg.inv(x.T @ x))
        mine = fit[fit.series_key == k]
        for ei, eq in enumerate(names):
            for ri, reg in enumerate(["const"] + [f"L1.{v}" for v in names]):
                r = mine[(mine.equation == eq) & (mine.regressor == reg)].iloc[0]
                assert close(r.estimate, beta[ri, ei], 1e-6)
                se = math.sqrt(s_dof[ei, ei] * cov_diag[ri])
                assert close(r.std_error, se, 1e-6)
                assert close(r.p_value, math.erfc(abs(beta[ri, ei] / se) / math.sqrt(2)), 1e-5)
        sigma = e.T @ e / n
        det = np.linalg.det(sigma)
        row = summ.loc[k]
        assert row.nobs == n
        assert close(row.det_sigma, det)
        assert close(row.aic, math.log(det) + 2 * 3 * q / n)
        assert close(row.llf, -(n / 2) * (3 * math.log(2 * math.pi) + math.log(det) + 3))
        c = np.corrcoef(e.T)
        assert close(row.corr_13, c[0, 2])


def test_lag_scan_and_select_order(spark, sf001, stock):
    grid, _ = stock
    scan = jobs.var_lag_scan(spark, sf001).toPandas()
    sel = jobs.var_select_order(spark, sf001).toPandas()
    for k, y in grid.items():
        train = y[:-7]
        for p in (1, 4, 9):
            x, yy = lag_design(train, p, p)
            _, e = lstsq_ssr(x, yy)
            n, q = x.shape
            det = np.linalg.det(e.T @ e / n)
            r = scan[(scan.series_key == k) & (scan.lag_order == p)].iloc[0]
            assert close(r.bic, math.log(det) + 3 * q * math.log(n) / n)
            assert close(r.fpe, ((n + q) / (n - q)) ** 3 * det)
        aics = []
        for p in range(13):
            x, yy = lag_design(train, p, 12)
            _, e = lstsq_ssr(x, yy)
            n, q = x.shape
            aics.append(math.log(np.linalg.det(e.T @ e / n)) + 2 * 3 * q / n)
            r = sel[(sel.series_key == k) & (sel.lag_order == p)].iloc[0]
            assert close(r.aic, aics[-1])
        best = int(np.argmin(aics))
        assert sel[(sel.series_key == k) & sel.best_aic].lag_order.tolist() == [best]


def test_granger(spark, sf001, stock):
    grid, names = stock
    tests = jobs.granger_tests(spark, sf001).toPandas()
    assert len(tests) == len(grid) * 6 * 12
    for k, y in grid.items():
        for lag in (1, 5, 12):
            yv, xv = 0, 2
            t = len(y)
            own = np.column_stack([np.ones(t - lag)] + [y[lag - j: t - j, yv] for j in range(1, lag + 1)])
            joint = np.column_stack([own] + [y[lag - j: t - j, xv] for j in range(1, lag + 1)])
            _, er = lstsq_ssr(own, y[lag:, yv])
            _, eu = lstsq_ssr(joint, y[lag:, yv])
            n = t - lag
            stat = n * (er @ er - eu @ eu) / (eu @ eu)
            r = tests[(tests.series_key == k) & (tests.response == names[yv])
                      & (tests.predictor == names[xv]) & (tests.lag == lag)].iloc[0]
            assert close(r.statistic, stat, 1e-6)
            assert close(r.p_value, st.chi2_sf(stat, lag), 1e-9)


def test_johansen(spark, sf001, stock):
    grid, _ = stock
    out = jobs.johansen_trace(spark, sf001).toPandas()
    k = 5
    for key, y in grid.items():
        dy = np.diff(y, axis=0)
        z = np.column_stack([dy[k - j: len(dy) - j] for j in range(1, k + 1)])
        d0 = dy[k:]
        lv = y[k: len(y) - 1]
        r0 = d0 - z @ np.linalg.lstsq(z, d0, rcond=None)[0]
        r1 = lv - z @ np.linalg.lstsq(z, lv, rcond=None)[0]
        n = len(r0)
        s00, s01, s11 = r0.T @ r0 / n, r0.T @ r1 / n, r1.T @ r1 / n
        lam = np.sort(np.real(np.linalg.eigvals(np.linalg.inv(s11) @ s01.T @ np.linalg.inv(s00) @ s01)))[::-1]
        for rank in range(3):
            trace = -n * np.sum(np.log(1 - lam[rank:]))
            r = out[(out.series_key == key) & (out["rank"] == rank)].iloc[0]
            assert close(r.trace, trace, 1e-5)
            assert r.reject == (trace > r.critical_value)


def check_adf(out, grid, names):
    for key, y in grid.items():
        for v, name in enumerate(names):
            x = y[:-7, v]
            t = len(x)
            kmax = st.adf_kmax(t)
            dx = np.diff(x)

            def design(k, start):
                rows = range(start, t)
                cols = [np.ones(len(rows)), x[start - 1: t - 1]]
                cols += [dx[start - 1 - j: t - 1 - j] for j in range(1, k + 1)]
                return np.column_stack(cols), dx[start - 1:]

            ics = []
            for k in range(kmax + 1):
                xx, yy = design(k, kmax + 1)
                _, e = lstsq_ssr(xx, yy)
                n = len(yy)
                ics.append(n * math.log(e @ e / n) + 2 * (k + 2))
            k = int(np.argmin(ics))
            xx, yy = design(k, k + 1)
            beta, e = lstsq_ssr(xx, yy)
            n, q = xx.shape
            se = math.sqrt(e @ e / (n - q) * np.linalg.inv(xx.T @ xx)[1, 1])
            r = out[(out.series_key == key) & (out.variable == name)].iloc[0]
            assert r.used_lag == k and r.nobs == n
            assert close(r.statistic, beta[1] / se, 1e-6)
            assert close(r.p_value, st.adf_p_value(beta[1] / se), 1e-6)


def test_adf(spark, sf001, stock):
    grid, names = stock
    check_adf(jobs.adf_test(spark, sf001).toPandas(), grid, names)


def test_adf_and_granger_on_hourly_counts(spark, sf0001):
    grid, names = brute_grid(sf0001, "web_traffic")
    check_adf(jobs.adf_test(spark, sf0001, table="web_traffic").toPandas(), grid, names)
    tests = jobs.granger_tests(spark, sf0001, table="web_traffic").toPandas()
    for k, y in grid.items():
        lag = 12
        t = len(y)
        own = np.column_stack([np.ones(t - lag)] + [y[lag - j: t - j, 2] for j in range(1, lag + 1)])
        joint = np.column_stack([own] + [y[lag - j: t - j, 1] for j in range(1, lag + 1)])
        _, er = lstsq_ssr(own, y[lag:, 2])
        _, eu = lstsq_ssr(joint, y[lag:, 2])
        stat = (t - lag) * (er @ er - eu @ eu) / (eu @ eu)
        r = tests[(tests.series_key == k) & (tests.response == names[2])
                  & (tests.predictor == names[1]) & (tests.lag == lag)].iloc[0]
        assert close(r.statistic, stat, 1e-6)


def test_forecasts_residuals_and_accuracy(spark, sf001, stock):
    grid, names = stock
    fc = jobs.forecast_vs_actual(spark, sf001).toPandas()
    res = jobs.var_residuals(spark, sf001).toPandas()
    dw = jobs.durbin_watson(spark, sf001).toPandas()
    acc = jobs.forecast_accuracy(spark, sf001).toPandas()
    job = jobs.var_forecast_job(spark, sf001).toPandas()
    for k, y in grid.items():
        train = y[:-7]
        x, yy = lag_design(train, 1, 1)
        beta, e = lstsq_ssr(x, yy)
        last = train[-1]
        preds = []
        for _ in range(7):
            last = np.concatenate([[1.0], last]) @ beta
            preds.append(last)
        preds = np.array(preds)
        for v, name in enumerate(names):
            mine = fc[(fc.series_key == k) & (fc.variable == name)].sort_values("ts")
            assert np.allclose(mine.forecast.to_numpy(), preds[:, v], rtol=1e-8)
            assert np.allclose(mine.actual.to_numpy(), y[-7:, v])
            r = res[(res.series_key == k) & (res.variable == name)].sort_values("ts")
            assert np.allclose(r.residual.to_numpy(), e[:, v], atol=1e-7)
            d = np.sum(np.diff(e[:, v]) ** 2) / np.sum(e[:, v] ** 2)
            assert dw[(dw.series_key == k) & (dw.variable == name)].dw.iloc[0] == round(d, 2)
            f, a = preds[:, v], y[-7:, v]
            rmse = round(math.sqrt(np.mean((f - a) ** 2)), 4)
            assert acc[(acc.series_key == k) & (acc.variable == name)].rmse.iloc[0] == rmse
            assert job[(job.series_key == k) & (job.variable == name)].rmse.iloc[0] == rmse


def test_accuracy_worked_example(spark):
    rows = [(1, i, "v", f, a) for i, (f, a) in enumerate(zip((2.0, 4.0, 6.0), (1.0, 5.0, 4.0)))]
    df = spark.createDataFrame(rows, "series_key long, ts int, variable string, forecast double, actual double")
    r = series.forecast_accuracy(df).collect()[0]
    assert (r.me, r.mae, r.mape, r.mpe, r.rmse, r.corr, r.minmax) == (
        0.6667, 1.3333, 0.5667, 0.4333, 1.4142, 0.7206, 0.3444)


def test_near_copies_are_solved_and_copies_are_not(spark):
    """Made-up walks: the second variable follows the first but for tiny noise, or without any."""
    draw = np.random.default_rng(3)
    walk, other = draw.normal(size=(2, 400)).cumsum(axis=1)
    sets = {k: np.column_stack([walk, walk + noise * draw.normal(size=400), other])
            for k, noise in enumerate((1e-4, 1e-5, 0.0))}
    days = pd.date_range("2020-01-01", periods=400)
    rows = [(k, d.to_pydatetime(), *map(float, v)) for k, y in sets.items() for d, v in zip(days, y)]
    raw = spark.createDataFrame(rows, "series_key long, ts timestamp_ntz, a double, b double, c double")
    split = series.holdout(series.regular_grid(series.standardize(raw, "series_key", ["a", "b", "c"]), "DAY"))
    for block in (50, 1 << 16):
        out = series.granger(series.moments(split, block=block), ["a", "b", "c"]).toPandas()
        got = out.set_index(["series_key", "response", "predictor", "lag"])["statistic"]
        for k in (0, 1):
            for lag in (1, 12):
                x, y = lag_design(sets[k], lag, lag)
                own = x[:, [0] + [1 + 3 * j for j in range(lag)]]
                joint = np.hstack([own, x[:, [2 + 3 * j for j in range(lag)]]])
                ssr = [float(e @ e) for e in (lstsq_ssr(m, y[:, 0])[1] for m in (own, joint))]
                assert close(got[k, "a", "b", lag], len(y) * (ssr[0] - ssr[1]) / ssr[1])
        assert np.isnan(got[2, "a", "b", 1]) and not np.isnan(got[2, "a", "c", 1])


def test_chi2_tail_closed_forms():
    for x in (0.5, 3.0, 20.0):
        assert close(st.chi2_sf(x, 2), math.exp(-x / 2), 1e-12)
        assert close(st.chi2_sf(x, 1), math.erfc(math.sqrt(x / 2)), 1e-12)
        assert close(st.chi2_sf(x, 4), math.exp(-x / 2) * (1 + x / 2), 1e-12)


def test_hourly_series_runs(spark, sf0001):
    grid, names = brute_grid(sf0001, "web_traffic")
    acc = jobs.var_forecast_job(spark, sf0001, table="web_traffic").toPandas()
    assert len(acc) == len(grid) * 3
    adf = jobs.adf_test(spark, sf0001, table="web_traffic").toPandas()
    assert adf.nobs.notna().all()


def test_moments_do_not_depend_on_blocks(spark, sf001):
    from orchard.sources.tables import read_table
    raw = series.standardize(read_table(spark, sf001, "stock_prices"), "watchlist_id",
                             ["company_a", "company_b", "company_c"])
    names = ["a", "b", "c"]
    out = []
    for block in (series.DEFAULT_BLOCK, 50):
        split = series.holdout(series.regular_grid(raw, "DAY", block))
        mom = series.moments(split, block=block)
        out.append((series.granger(mom, names).orderBy("series_key", "response", "predictor", "lag")
                    .toPandas(),
                    series.adf(mom, names).orderBy("series_key", "variable").toPandas()))
    for a, b in zip(out[0], out[1]):
        pd.testing.assert_frame_equal(a, b, rtol=1e-6)


@pytest.mark.parametrize("name", ["series_grid", "holdout_split", "series_correlation", "lagged_series"])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_grid_jobs_match_reference_sql(spark, data_root, name, folder):
    from orchard.plans import series_reference_sql as sref
    from reference import assert_same_rows
    data_dir = os.path.join(data_root, folder)
    sql = getattr(sref, f"{name.upper()}_SQL")
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql, digits=9)


def test_f_tail_closed_form_and_symmetry():
    for x in (0.3, 1.0, 4.0):
        for d2 in (5, 40, 300):
            assert close(st.f_sf(x, 2, d2), (1 + 2 * x / d2) ** (-d2 / 2), 1e-10)
    # F(1, d) is the square of Student's t(d); for d = 1 (Cauchy) the tail is closed-form
    for t in (0.5, 2.0):
        assert close(st.f_sf(t * t, 1, 1), 1 - 2 * math.atan(t) / math.pi, 1e-10)
    assert close(st.beta_reg(2.5, 4.0, 0.3) + st.beta_reg(4.0, 2.5, 0.7), 1.0, 1e-12)


@pytest.mark.parametrize("test", ["lrtest", "ssr_ftest", "params_ftest"])
def test_granger_variants(spark, sf001, stock, test):
    grid, names = stock
    out = jobs.granger_tests(spark, sf001, test=test).toPandas()
    for k, y in grid.items():
        for lag in (2, 7):
            t = len(y)
            own = np.column_stack([np.ones(t - lag)] + [y[lag - j: t - j, 1] for j in range(1, lag + 1)])
            joint = np.column_stack([own] + [y[lag - j: t - j, 0] for j in range(1, lag + 1)])
            _, er = lstsq_ssr(own, y[lag:, 1])
            _, eu = lstsq_ssr(joint, y[lag:, 1])
            n = t - lag
            r_ssr, u_ssr = er @ er, eu @ eu
            if test == "lrtest":
                stat, p = n * math.log(r_ssr / u_ssr), None
            else:
                dof = n - 2 * lag - 1
                stat = ((r_ssr - u_ssr) / lag) / (u_ssr / dof)
            r = out[(out.series_key == k) & (out.response == names[1])
                    & (out.predictor == names[0]) & (out.lag == lag)].iloc[0]
            assert close(r.statistic, stat, 1e-6)
            assert 0.0 <= r.p_value <= 1.0
