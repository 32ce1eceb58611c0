"""Multivariate time-series jobs: regular grids, hold-out splits, lagged inputs,
vector autoregressions, Granger, Johansen and unit-root tests, and forecasts.

Each input table holds many independent series of three variables: a key column,
a time column and three value columns.  Everything is keyed by series and runs
on all series at once:

* the grid, lags and residual windows run per (series, block) of consecutive
  periods, so a single very long series is still spread over many tasks;
* every regression needs only the triangular factor (QR) of the lagged levels, so
  Spark factors each (series, block) in Arrow batches, merges the factors per
  series, and one small solve per series (``mapInPandas``) produces estimates
  and test statistics;
* residuals, forecasts and accuracy are joins and aggregates on the keyed rows.
  Coefficient tables are small (one row per series); adaptive query execution
  broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions import series_stats as st
from orchard.functions.statistics import pearson
from orchard.operators.sequences import DEFAULT_BLOCK, fill_gaps, regular_periods, with_halo, with_lags

KEY = "series_key"
VALUES = ["v1", "v2", "v3"]
HOLDOUT = 7

# Series tables: key column and grid step.  The three value columns follow the
# time column ``ts`` in table order.
SERIES_TABLES = {
    "stock_prices": ("watchlist_id", "DAY"),
    "city_temperatures": ("station_group", "DAY"),
    "web_traffic": ("site_group", "HOUR"),
}


def standardize(df: DataFrame, key: str, names: list[str]) -> DataFrame:
    """(series_key, ts timestamp_ntz, v1, v2, v3 double) from a raw series table."""
    return df.select(F.col(key).cast("long").alias(KEY),
                     F.col("ts").cast("timestamp_ntz").alias("ts"),
                     *[F.col(n).cast("double").alias(v) for n, v in zip(names, VALUES)])


# ------------------------------------------------------------------ grid


def regular_grid(series: DataFrame, unit: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every series on its complete grid from its first to its last time.

    Repeated (series, time) rows count once.  Missing periods and null values
    take the latest earlier value of the same variable, or the earliest later
    one before the first observation.  Keeps the internal columns ``period``
    (0-based index), ``periods`` (grid length) and ``{v}_first`` (first observed
    value of each variable, used to centre sums).
    """
    obs = series.dropDuplicates([KEY, "ts"])
    bounds = obs.groupBy(KEY).agg(F.min("ts").alias("_start"), F.max("ts").alias("_end"))
    bounds = bounds.select(KEY, "_start",
                           (F.timestamp_diff(unit, F.col("_start"), F.col("_end")) + 1)
                           .cast("long").alias("periods"))
    grid = regular_periods(bounds, [KEY], "_start", unit, "periods", block)
    placed = grid.join(obs, on=[KEY, "ts"], how="left")
    filled = fill_gaps(placed, [KEY], "period", VALUES, block)
    filled_count = sum((F.col(f"{v}_was_null") & F.col(v).isNotNull()).cast("int") for v in VALUES)
    return filled.select(KEY, "ts", "period", "periods", *VALUES,
                         filled_count.alias("filled"), *[f"{v}_first" for v in VALUES])


def grid_rows(grid: DataFrame) -> DataFrame:
    return grid.select(KEY, "ts", *VALUES, "filled")


def holdout(grid: DataFrame, n: int = HOLDOUT) -> DataFrame:
    """Tag each key's last ``n`` periods 'test' and the rest 'train'."""
    return grid.withColumn(
        "split", F.when(F.col("period") >= F.col("periods") - n, "test").otherwise("train"))


def train_periods(n: int = HOLDOUT):
    return F.greatest(F.col("periods") - n, F.lit(0))


def holdout_rows(split: DataFrame) -> DataFrame:
    return split.select(KEY, "ts", *VALUES, "split")


def to_long(df: DataFrame, names: list[str], cols: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """Unpivot per-variable columns into one row per variable.

    ``cols`` maps output column -> the three per-variable input columns.
    """
    structs = [F.struct(F.lit(name).alias("variable"),
                        *[F.col(src[i]).alias(out) for out, src in cols.items()])
               for i, name in enumerate(names)]
    return (df.select(*keep, F.explode(F.array(*structs)).alias("_v"))
            .select(*keep, "_v.*"))


def lagged(grid: DataFrame, names: list[str], p: int = 12, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Lagged levels and first differences of every variable."""
    lags = with_lags(grid.select(KEY, "ts", "period", *VALUES), [KEY], "period",
                     VALUES, p + 1, block)
    parts = []
    for v in VALUES:
        lv = F.col(f"{v}_lags")
        parts += [
            F.col(v).alias(f"{v}_value"),
            (F.col(v) - lv[0]).alias(f"{v}_diff"),
            F.slice(lv, 1, p).alias(f"{v}_lag"),
            F.transform(F.sequence(F.lit(0), F.lit(p - 1)), lambda i: lv[i] - lv[i + 1])
            .alias(f"{v}_dlag"),
        ]
    wide = lags.select(KEY, "ts", *parts)
    return to_long(wide, names, {
        "value": [f"{v}_value" for v in VALUES],
        "diff": [f"{v}_diff" for v in VALUES],
        "lags": [f"{v}_lag" for v in VALUES],
        "diff_lags": [f"{v}_dlag" for v in VALUES],
    }, [KEY, "ts"])


def correlations(grid: DataFrame, names: list[str]) -> DataFrame:
    """Pearson correlation of each pair of variables per series (null when constant)."""
    pairs = [(0, 1), (0, 2), (1, 2)]
    agg = grid.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[pearson(F.col(VALUES[a]), F.col(VALUES[b])).alias(f"c{a}{b}") for a, b in pairs])
    structs = []
    for a, b in pairs:
        structs.append(F.struct(F.lit(names[a]).alias("variable_a"),
                                F.lit(names[b]).alias("variable_b"),
                                F.col(f"c{a}{b}").alias("corr")))
    return (agg.select(KEY, "n", F.explode(F.array(*structs)).alias("_p"))
            .select(KEY, "_p.variable_a", "_p.variable_b", "_p.corr", "n"))


# ------------------------------------------------------------------ moments

# blocks of a series whose factors are merged in one group
MERGED_BLOCKS = 64

FACTOR_SCHEMA = (
    "series_key bigint, _block bigint, periods bigint, t_train bigint, depth bigint, shift array<double>, "
    "kind string, period bigint, m array<double>")  # kind: train / test factors, or head_train / head_test rows


def _block_factors(pdf: pd.DataFrame) -> pd.DataFrame:
    """Triangular factors of z for one (series, block), z = [1, y_t, y_{t-1}, ..., y_{t-L}]."""
    pdf = pdf.sort_values("period", kind="stable")
    first = pdf.iloc[0]
    depth, t_train = int(first["depth"]), int(first["t_train"])
    shift = np.array([first[f"{v}_first"] for v in VALUES], dtype=float)
    y = pdf[VALUES].to_numpy(dtype=float) - shift
    y = np.nan_to_num(y, nan=0.0)
    period = pdf["period"].to_numpy()
    own = ~pdf["_halo"].to_numpy(dtype=bool)
    idx = np.nonzero(own)[0]
    d = 1 + st.K * (depth + 1)
    z = np.zeros((len(idx), d))
    z[:, 0] = 1.0
    for j in range(depth + 1):
        src = idx - j
        ok = src >= 0
        z[ok, 1 + st.K * j: 1 + st.K * (j + 1)] = y[src[ok]]
    per = period[idx]
    out = []
    tail = per >= depth
    for split, mask in (("train", tail & (per < t_train)), ("test", tail & (per >= t_train))):
        if mask.any():
            out.append((split, -1, st.triangle(z[mask]).ravel()))
    for i in np.nonzero(~tail)[0]:
        out.append(("head_train" if per[i] < t_train else "head_test", int(per[i]), z[i]))
    about = (int(first[KEY]), int(first["_block"]) // MERGED_BLOCKS, int(first["periods"]), t_train, depth, shift)
    return pd.DataFrame([about + row for row in out],
                        columns=[KEY, "_block", "periods", "t_train", "depth", "shift", "kind", "period", "m"])


def _merge_factors(pdf: pd.DataFrame) -> pd.DataFrame:
    """One factor per split for the blocks of a group; head rows stay as they are."""
    out = [pdf[pdf["period"] >= 0]]
    for _, rows in pdf[pdf["period"] < 0].groupby("kind"):
        width = 1 + st.K * (int(rows["depth"].iloc[0]) + 1)
        merged = rows.iloc[:1].copy()
        stacked = np.vstack([np.reshape(m, (-1, width)) for m in rows["m"]])
        merged["m"] = [st.triangle(stacked).ravel()]
        out.append(merged)
    return pd.concat(out)


def moments(split_grid: DataFrame, n_test: int = HOLDOUT, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per series with everything its regressions need.

    Columns: series_key, periods, t_train, depth, shift (3) and parts: the factors of
    the training and test periods and the head rows (kind, period, values).
    """
    t_train = train_periods(n_test)
    # 12 lags of changes reach back 13 periods
    depth = F.greatest(F.lit(13), F.least(
        F.ceil(F.lit(12.0) * F.pow(t_train / 100.0, 0.25)),
        F.floor(t_train / 2) - 2) + 1).cast("long")
    base = split_grid.select(KEY, "period", "periods", *VALUES,
                             *[f"{v}_first" for v in VALUES],
                             t_train.alias("t_train"), depth.alias("depth"))
    halo = with_halo(base, "period", F.col("depth"), block)
    factors = halo.groupBy(KEY, "_block").applyInPandas(_block_factors, FACTOR_SCHEMA)
    merged = factors.groupBy(KEY, "_block").applyInPandas(_merge_factors, FACTOR_SCHEMA)
    return merged.groupBy(KEY, "periods", "t_train", "depth").agg(
        F.first("shift").alias("shift"), F.collect_list(F.struct("kind", "period", "m")).alias("parts"))


def _to_moments(row) -> st.Moments:
    depth = int(row["depth"])
    d = 1 + st.K * (depth + 1)
    factors, head = {}, []
    for part in row["parts"]:
        values = np.asarray(part["m"], dtype=float)
        if part["kind"].startswith("head_"):
            head.append((int(part["period"]), part["kind"].removeprefix("head_"), values))
        else:
            factors.setdefault(part["kind"], []).append(values.reshape(-1, d))
    return st.Moments(periods=int(row["periods"]), train_periods=int(row["t_train"]), depth=depth,
                      shift=np.asarray(row["shift"], dtype=float),
                      factors={split: np.vstack(f) for split, f in factors.items()}, head=head)


def solve_per_series(mom: DataFrame, solver, schema: str) -> DataFrame:
    """Apply ``solver(Moments) -> list[dict]`` to every series' moment row.

    ``schema`` is the DDL of the output rows (flat columns, series_key first).
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                for r in solver(_to_moments(row)):
                    r[KEY] = int(row[KEY])
                    out.append(r)
            yield pd.DataFrame(out, columns=names)

    return mom.mapInPandas(run, schema)


def _schema(ddl: str) -> str:
    return ddl


VAR_FIT_SCHEMA = _schema("series_key bigint, equation string, regressor string, estimate double, "
                         "std_error double, t_stat double, p_value double")
CRITERIA_SCHEMA = _schema("series_key bigint, lag_order int, aic double, bic double, fpe double, "
                          "hqic double")
SELECT_SCHEMA = _schema("series_key bigint, lag_order int, aic double, bic double, fpe double, "
                        "hqic double, best_aic boolean, best_bic boolean, best_fpe boolean, "
                        "best_hqic boolean")
SUMMARY_SCHEMA = _schema("series_key bigint, nobs int, llf double, aic double, bic double, "
                         "hqic double, fpe double, det_sigma double, corr_12 double, "
                         "corr_13 double, corr_23 double")
COEF_SCHEMA = _schema("series_key bigint, coef array<double>")
GRANGER_SCHEMA = _schema("series_key bigint, response string, predictor string, lag int, "
                         "statistic double, p_value double")
JOHANSEN_SCHEMA = _schema("series_key bigint, rank int, trace double, critical_value double, "
                          "reject boolean")
ADF_SCHEMA = _schema("series_key bigint, variable string, statistic double, p_value double, "
                     "used_lag int, nobs int, crit_1pct double, crit_5pct double, "
                     "crit_10pct double, stationary boolean")


def var_fit(mom: DataFrame, names: list[str], p: int = 1) -> DataFrame:
    return solve_per_series(mom, lambda m: st.var_fit_rows(m, p, names), VAR_FIT_SCHEMA)


def var_summary(mom: DataFrame, p: int = 1) -> DataFrame:
    return solve_per_series(mom, lambda m: [st.var_summary_row(m, p)], SUMMARY_SCHEMA)


def var_lag_scan(mom: DataFrame, max_order: int = 9) -> DataFrame:
    return solve_per_series(mom, lambda m: st.lag_scan_rows(m, range(1, max_order + 1)),
                            CRITERIA_SCHEMA)


def var_select_order(mom: DataFrame, maxlag: int = 12) -> DataFrame:
    return solve_per_series(mom, lambda m: st.select_order_rows(m, maxlag), SELECT_SCHEMA)


def _coef_row(m: st.Moments, p: int) -> list[dict]:
    fit = st.var_ols(m, p, p)
    if fit is None:
        return [{"coef": None}]
    return [{"coef": st.var_coefficients(m, fit, p).ravel().tolist()}]


def var_coefficients(mom: DataFrame, p: int = 1) -> DataFrame:
    """Per series the VAR(p) coefficients, flattened (q rows × 3 equations), or null."""
    return solve_per_series(mom, lambda m: _coef_row(m, p), COEF_SCHEMA)


def granger(mom: DataFrame, names: list[str], maxlag: int = 12,
            test: str = "ssr_chi2test") -> DataFrame:
    """Granger causality per series, ordered pair and lag; ``test`` is one of
    ssr_chi2test (default), lrtest, ssr_ftest or params_ftest."""
    if test not in st.GRANGER_TESTS:
        raise ValueError(f"unknown Granger test {test!r}; use one of {st.GRANGER_TESTS}")
    return solve_per_series(mom, lambda m: st.granger_rows(m, names, maxlag, test), GRANGER_SCHEMA)


def granger_matrix(tests: DataFrame, names: list[str]) -> DataFrame:
    """Least lag p-value (each rounded to 4 places first) per ordered pair, self-pairs 1.0."""
    pairs = [(a, b) for a in names for b in names]

    def least(response: str, predictor: str):
        chosen = (F.col("response") == response) & (F.col("predictor") == predictor)
        return F.lit(1.0) if response == predictor else F.min(F.when(chosen, F.bround("p_value", 4)))

    best = tests.groupBy(KEY).agg(F.array(*[least(a, b) for a, b in pairs]).alias("_best"))
    cells = F.array(*[F.struct(F.lit(f"{a}_y").alias("response"), F.lit(f"{b}_x").alias("predictor"),
                               F.col("_best")[i].alias("p_value")) for i, (a, b) in enumerate(pairs)])
    return best.select(KEY, F.explode(cells).alias("_c")).select(KEY, "_c.*")


def johansen(mom: DataFrame, k: int = 5, alpha: float = 0.05) -> DataFrame:
    return solve_per_series(mom, lambda m: st.johansen_rows(m, k, alpha), JOHANSEN_SCHEMA)


def adf(mom: DataFrame, names: list[str]) -> DataFrame:
    def rows(m):
        out = []
        for i, name in enumerate(names):
            r = st.adf_row(m, i)
            r["variable"] = name
            out.append(r)
        return out
    return solve_per_series(mom, rows, ADF_SCHEMA)


# ------------------------------------------------------------------ residuals and forecasts


def _dot(x, w):
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def var_residuals(split_grid: DataFrame, coefs: DataFrame, names: list[str], p: int = 1,
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Actual, one-step fitted value and residual for every training period with p
    earlier periods.  A series whose fit is singular keeps its rows, without fitted values."""
    train = split_grid.where(F.col("split") == "train").select(KEY, "ts", "period", *VALUES)
    lags = with_lags(train, [KEY], "period", VALUES, p, block).where(F.col("period") >= p)
    x = F.concat(F.array(F.lit(1.0)), F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(p - 1)),
        lambda j: F.array(*[F.col(f"{v}_lags")[j] for v in VALUES]))))
    q = st.K * p + 1
    joined = lags.join(coefs, KEY)
    fitted = []
    for e in range(st.K):
        w = F.transform(F.sequence(F.lit(0), F.lit(q - 1)), lambda i: F.col("coef")[i * st.K + e])
        fitted.append(_dot(x, w).alias(f"f{e}"))
    wide = joined.select(KEY, "ts", "period", *VALUES, *fitted)
    out = to_long(wide, names, {"actual": VALUES, "fitted": ["f0", "f1", "f2"],
                                "period": ["period"] * 3}, [KEY, "ts"])
    return out.select(KEY, "ts", "variable", "actual", "fitted",
                      (F.col("actual") - F.col("fitted")).alias("residual"), "period")


def durbin_watson(residuals: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Σ(e_t − e_{t−1})² / Σe_t² per series and variable, rounded half-even to 2 places;
    null without residuals or where all are 0."""
    lags = with_lags(residuals.select(KEY, "variable", "period", "residual"),
                     [KEY, "variable"], "period", ["residual"], 1, block)
    step = F.col("residual") - F.col("residual_lags")[0]
    agg = lags.groupBy(KEY, "variable").agg(
        F.sum(step * step).alias("num"), F.sum(F.col("residual") ** 2).alias("den"))
    return agg.select(KEY, "variable",
                      F.when(F.col("den") > 0, F.bround(F.col("num") / F.col("den"), 2))
                      .alias("dw"))


def last_periods(split_grid: DataFrame, count: int, n_test: int = HOLDOUT) -> DataFrame:
    """Per series the time of its first period, its training length and the last ``count``
    training periods (fewer if it has no more)."""
    t_train = train_periods(n_test)
    known = F.col("period") < t_train
    # the first period tells when the series starts, also where nothing is left for training
    return (split_grid.where((F.col("period") >= t_train - count) & known | (F.col("period") == 0))
            .groupBy(KEY).agg(
                F.array_sort(F.collect_list(F.when(known & (F.col("period") >= t_train - count),
                                                   F.struct("period", *VALUES)))).alias("hist"),
                F.min("ts").alias("start"), F.first(t_train).alias("t_train")))


def forecast_wide(last: DataFrame, fits: DataFrame, unit: str, steps: int = HOLDOUT) -> DataFrame:
    """``ts``, ``step`` (from 0) and forecasts f1..f3 of the ``steps`` periods after each training
    end, beside the columns of ``fits``.

    ``fits`` has one row per series with ``coef``, whose length tells the number of lags; if it
    also has ``differenced`` true, the coefficients are for changes, which are added up onto the
    last value.  Series without coefficients or with too short a history get null forecasts.
    """
    ready = last.join(fits, KEY)
    changes = F.col("differenced") if "differenced" in fits.columns else F.lit(False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                found = np.full((steps, st.K), None)
                if row["coef"] is not None:
                    coef = np.asarray(row["coef"], dtype=float).reshape(-1, st.K)
                    hist = np.array([[h[v] for v in VALUES] for h in row["hist"]], dtype=float).reshape(-1, st.K)
                    past = np.diff(hist, axis=0) if row["changes"] else hist
                    if len(past) >= (len(coef) - 1) // st.K and len(hist):
                        found = st.forecast(coef, past, steps)
                        found = hist[-1] + np.cumsum(found, axis=0) if row["changes"] else found
                out += [(row[KEY], s, *f) for s, f in enumerate(found.tolist())]
            yield pd.DataFrame(out, columns=[KEY, "step", "f1", "f2", "f3"])

    steps_ahead = ready.select(KEY, "hist", "coef", changes.alias("changes")).mapInPandas(
        run, f"{KEY} bigint, step int, f1 double, f2 double, f3 double")
    ahead = F.col("t_train") + F.col("step")
    return steps_ahead.join(ready.drop("hist"), KEY).select(
        KEY, F.timestamp_add(unit, ahead, F.col("start")).alias("ts"), "step", "f1", "f2", "f3",
        *[c for c in fits.columns if c != KEY])


def var_forecast(split_grid: DataFrame, coefs: DataFrame, names: list[str], unit: str,
                 p: int = 1, steps: int = HOLDOUT, n_test: int = HOLDOUT) -> DataFrame:
    """Recursive forecasts of the ``steps`` periods after each series' training end.

    Every series has its rows; they are null where the fit is singular or too short.
    """
    wide = forecast_wide(last_periods(split_grid, p, n_test), coefs, unit, steps)
    return to_long(wide, names, {"forecast": ["f1", "f2", "f3"]}, [KEY, "ts"])


def actual_long(split_grid: DataFrame, names: list[str], split: str) -> DataFrame:
    rows = split_grid.where(F.col("split") == split).select(KEY, "ts", *VALUES)
    return to_long(rows, names, {"actual": VALUES}, [KEY, "ts"])


def forecast_vs_actual(forecasts: DataFrame, split_grid: DataFrame, names: list[str]) -> DataFrame:
    test = actual_long(split_grid, names, "test")
    return forecasts.join(test, [KEY, "ts", "variable"]).select(
        KEY, "ts", "variable", "forecast", "actual")


def forecast_accuracy(pairs: DataFrame) -> DataFrame:
    """MAPE, ME, MAE, MPE, RMSE, correlation and min-max error per series and variable; null
    for series without forecasts."""
    f, a = F.col("forecast"), F.col("actual")
    e = f - a
    # greatest and least skip nulls, so an absent forecast must hide the actual value too
    hi, lo = (F.when(f.isNotNull(), pick(f, a)) for pick in (F.greatest, F.least))
    agg = pairs.groupBy(KEY, "variable").agg(
        F.avg(F.when(a != 0, F.abs(e) / F.abs(a))).alias("mape"),
        F.avg(e).alias("me"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(a != 0, e / a)).alias("mpe"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        pearson(f, a).alias("corr"),
        F.avg(F.when(hi != 0, lo / hi)).alias("mm"),
        F.max((a == 0).cast("int")).alias("zero_a"),
        F.max((hi == 0).cast("int")).alias("zero_hi"))
    def r(c):
        return F.bround(c, 4)

    return agg.select(
        KEY, "variable",
        F.when(F.col("zero_a") == 0, r(F.col("mape"))).alias("mape"),
        r(F.col("me")).alias("me"),
        r(F.col("mae")).alias("mae"),
        F.when(F.col("zero_a") == 0, r(F.col("mpe"))).alias("mpe"),
        r(F.col("rmse")).alias("rmse"),
        r(F.col("corr")).alias("corr"),
        F.when(F.col("zero_hi") == 0, r(1 - F.col("mm"))).alias("minmax"))
