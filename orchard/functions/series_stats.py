"""Small per-series statistics solved from triangular factors of the lagged levels.

Every regression on a three-variable series (vector autoregression, Granger tests,
Johansen's trace test, augmented Dickey-Fuller) has lagged levels or their differences
as regressors.  Spark reduces the rows of a series to the triangular factor of their
QR decomposition, which gives the same least-squares solutions as the rows, also where
variables nearly copy each other; the functions here turn one series' factor into
estimates, which is a few small solves per series.

A series' moments describe the vectors ``z_t = [1, y_t, y_{t-1}, ..., y_{t-L}]``
(``y`` three values, shifted by a per-series constant ``c``) for every period ``t``:

* ``factors[split]`` -- a matrix ``R`` with ``RᵀR`` the sum of ``z_t z_tᵀ`` over periods
  ``t >= L`` of that split;
* ``head`` -- the vectors of periods ``t < L`` one by one, with the lags they do
  not have set to zero.

Any sample ``start <= t < end`` with ``start <= L`` follows exactly from these, and
every regression below uses such a sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

K = 3  # variables per series

# Regressors of unit length whose smallest singular value is below this share of the
# largest one depend on each other, but for rounding: such a fit has no unique solution.
ROUNDING = 1e-12


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def two_sided_normal_p(t: float) -> float:
    return math.erfc(abs(t) / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square law with an integer number of degrees of freedom.

    Uses the closed forms of the regularized upper incomplete gamma function at
    integer and half-integer shape, summed in log space.
    """
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        total = 0.0
        for i in range(df // 2):
            total += math.exp(-h + i * math.log(h) - math.lgamma(i + 1))
        return min(1.0, total)
    total = math.erfc(math.sqrt(h))
    for i in range(1, (df - 1) // 2 + 1):
        total += math.exp(-h + (i - 0.5) * math.log(h) - math.lgamma(i + 0.5))
    return min(1.0, total)


def beta_reg(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b), by its continued fraction
    (modified Lentz), using the symmetry I_x(a, b) = 1 - I_{1-x}(b, a) where
    the fraction converges slowly."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - beta_reg(b, a, 1.0 - x)
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return math.exp(log_front) * h / a


def f_sf(x: float, d1: int, d2: int) -> float:
    """Upper tail of the F law with d1 and d2 degrees of freedom."""
    if x <= 0:
        return 1.0
    return beta_reg(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * x))


def adf_kmax(t_train: int) -> int:
    """Largest augmentation lag the unit-root test searches (Schwert's rule, capped)."""
    return min(math.ceil(12.0 * (t_train / 100.0) ** 0.25), t_train // 2 - 2)


def triangle(rows: np.ndarray) -> np.ndarray:
    """A matrix of at most as many rows as columns with the cross-products of ``rows``."""
    if len(rows) <= rows.shape[1] or not np.isfinite(rows).all():
        return rows
    return np.linalg.qr(rows, mode="r")


@dataclass
class Moments:
    periods: int          # T, whole grid
    train_periods: int    # periods before the held-out tail
    depth: int            # L
    shift: np.ndarray     # c, (3,)
    factors: dict         # split -> (rows, d) factor of the periods >= L
    head: list            # (period, split, vector (d,)) for periods < L

    @property
    def dim(self) -> int:
        return 1 + K * (self.depth + 1)

    def sample(self, start: int, whole: bool) -> tuple[np.ndarray, int]:
        """Triangular factor and row count of periods start <= t < end, where end
        is the training end, or the grid end when ``whole``."""
        end = self.periods if whole else self.train_periods
        rows = [f for split, f in self.factors.items() if whole or split == "train"]
        rows += [vec[None, :] for period, split, vec in self.head
                 if start <= period < end and (whole or split == "train")]
        if not rows:
            return np.zeros((0, self.dim)), 0
        stacked = np.vstack(rows)
        # every row vector opens with a one
        return triangle(stacked), int(round(float(stacked[:, 0] @ stacked[:, 0])))

    def level(self, lag: int, var: int) -> np.ndarray:
        """Selector row of y_{t-lag}[var] in z."""
        row = np.zeros(self.dim)
        row[1 + K * lag + var] = 1.0
        return row

    def const(self) -> np.ndarray:
        row = np.zeros(self.dim)
        row[0] = 1.0
        return row

    def diff(self, lag: int, var: int) -> np.ndarray:
        """Selector of Δy_{t-lag}[var] = y_{t-lag} - y_{t-lag-1}."""
        return self.level(lag, var) - self.level(lag + 1, var)

    def unshift(self) -> np.ndarray:
        """Map from shifted z to unshifted z (levels plus c times the constant)."""
        a = np.eye(self.dim)
        for j in range(self.depth + 1):
            for k in range(K):
                a[1 + K * j + k, 0] = self.shift[k]
        return a


@dataclass
class Fit:
    beta: np.ndarray      # (r, m)
    ee: np.ndarray        # (m, m) residual cross-products
    gxx_inv: np.ndarray   # (r, r)
    n: int


def ols(f: np.ndarray, n: int, x_rows: np.ndarray, y_rows: np.ndarray) -> Fit | None:
    """Least squares of the y combinations on the x combinations of the factored columns.

    None if there are fewer rows than regressors or the regressors depend on each other.
    """
    r = len(x_rows)
    x, y = f @ x_rows.T, f @ y_rows.T
    length = np.linalg.norm(x, axis=0)
    if n < r or len(f) < r or not np.isfinite(x).all() or not np.isfinite(y).all() or not length.all():
        return None
    both = np.linalg.qr(np.hstack([x / length, y]), mode="r")
    spread = np.linalg.svd(both[:r, :r], compute_uv=False)
    if spread[-1] <= ROUNDING * spread[0]:
        return None
    inv = np.linalg.inv(both[:r, :r]) / length[:, None]
    rest = both[r:, r:]
    return Fit(beta=inv @ both[:r, r:], ee=rest.T @ rest, gxx_inv=inv @ inv.T, n=n)


# ------------------------------------------------------------------ VAR


def var_design(mom: Moments, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Regressor rows [const, L1.v1, L1.v2, L1.v3, L2.v1, ...] and responses y_t."""
    x = [mom.const()] + [mom.level(j, k) for j in range(1, p + 1) for k in range(K)]
    y = [mom.level(0, k) for k in range(K)]
    return np.array(x), np.array(y)


def var_ols(mom: Moments, p: int, start: int) -> Fit | None:
    if start < p or mom.train_periods - start <= 0:
        return None
    f, n = mom.sample(start, whole=False)
    x, y = var_design(mom, p)
    return ols(f, n, x, y)


def criteria(fit: Fit | None, p: int) -> dict:
    nulls = {"aic": None, "bic": None, "hqic": None, "fpe": None, "det_sigma": None, "llf": None}
    if fit is None:
        return nulls
    n = fit.n
    q = K * p + 1
    m = K * q
    sigma = fit.ee / n
    det = float(np.linalg.det(sigma))
    if not det > 0 or n <= q:
        return nulls
    ld = math.log(det)
    out = {
        "aic": ld + 2.0 * m / n,
        "bic": ld + m * math.log(n) / n,
        "hqic": ld + 2.0 * m * math.log(math.log(n)) / n if n > math.e else None,
        "fpe": ((n + q) / (n - q)) ** K * det,
        "det_sigma": det,
        "llf": -(n / 2.0) * (K * math.log(2 * math.pi) + ld + K),
    }
    return out


def var_coefficients(mom: Moments, fit: Fit, p: int) -> np.ndarray:
    """Coefficients in original units: (q, 3), row 0 the intercept."""
    beta = fit.beta.copy()
    lag_sum = np.zeros((K, K))
    for j in range(p):
        lag_sum += beta[1 + K * j: 1 + K * (j + 1), :].T
    beta[0, :] = beta[0, :] + (np.eye(K) - lag_sum) @ mom.shift
    return beta


def var_fit_rows(mom: Moments, p: int, names: list[str]) -> list[dict]:
    regressors = ["const"] + [f"L{j}.{names[k]}" for j in range(1, p + 1) for k in range(K)]
    fit = var_ols(mom, p, p)
    rows = []
    if fit is None:
        for e in range(K):
            for r in regressors:
                rows.append({"equation": names[e], "regressor": r, "estimate": None,
                             "std_error": None, "t_stat": None, "p_value": None})
        return rows
    q = K * p + 1
    coef = var_coefficients(mom, fit, p)
    # the intercept in original units is a linear combination of the shifted estimates
    w = np.zeros(q)
    w[0] = 1.0
    for j in range(p):
        w[1 + K * j: 1 + K * (j + 1)] = -mom.shift
    dof = fit.n - q
    for e in range(K):
        s2 = fit.ee[e, e] / dof if dof > 0 else float("nan")
        for i, r in enumerate(regressors):
            if i == 0:
                var = s2 * float(w @ fit.gxx_inv @ w)
            else:
                var = s2 * fit.gxx_inv[i, i]
            se = math.sqrt(var) if var > 0 else None
            est = float(coef[i, e])
            t = est / se if se else None
            rows.append({"equation": names[e], "regressor": r, "estimate": est,
                         "std_error": se, "t_stat": t,
                         "p_value": two_sided_normal_p(t) if t is not None else None})
    return rows


def var_summary_row(mom: Moments, p: int) -> dict:
    fit = var_ols(mom, p, p)
    out = {"nobs": None, "corr_12": None, "corr_13": None, "corr_23": None}
    out.update(criteria(fit, p))
    if fit is None:
        return out
    out["nobs"] = fit.n
    # residuals have mean zero (the model has an intercept), so their correlation
    # follows from the residual cross-products
    d = np.sqrt(np.diag(fit.ee))
    for (a, b), name in (((0, 1), "corr_12"), ((0, 2), "corr_13"), ((1, 2), "corr_23")):
        out[name] = float(fit.ee[a, b] / (d[a] * d[b])) if d[a] > 0 and d[b] > 0 else None
    return out


def lag_scan_rows(mom: Moments, orders: range) -> list[dict]:
    rows = []
    for p in orders:
        c = criteria(var_ols(mom, p, p), p)
        rows.append({"lag_order": p, "aic": c["aic"], "bic": c["bic"],
                     "fpe": c["fpe"], "hqic": c["hqic"]})
    return rows


def select_order_rows(mom: Moments, maxlag: int) -> list[dict]:
    rows = []
    for p in range(maxlag + 1):
        c = criteria(var_ols(mom, p, maxlag), p)
        rows.append({"lag_order": p, "aic": c["aic"], "bic": c["bic"],
                     "fpe": c["fpe"], "hqic": c["hqic"]})
    for crit in ("aic", "bic", "fpe", "hqic"):
        vals = [(r[crit], r["lag_order"]) for r in rows if r[crit] is not None]
        best = min(vals)[1] if vals else None
        for r in rows:
            r[f"best_{crit}"] = r["lag_order"] == best if best is not None else None
    return rows


def forecast(coef: np.ndarray, history: np.ndarray, steps: int) -> np.ndarray:
    """Recursive forecasts; history holds the last p periods oldest first, (p, 3)."""
    p = (coef.shape[0] - 1) // K
    hist = [row for row in history]
    out = []
    for _ in range(steps):
        x = np.concatenate([[1.0]] + [hist[-j] for j in range(1, p + 1)])
        nxt = x @ coef
        out.append(nxt)
        hist.append(nxt)
    return np.array(out)


# ------------------------------------------------------------------ tests


GRANGER_TESTS = ("ssr_chi2test", "lrtest", "ssr_ftest", "params_ftest")


def granger_statistic(ssr_r: float, ssr_u: float, n: int, lag: int, test: str):
    """Statistic and p-value of one Granger test from the restricted and full fits.

    ssr_chi2test: n(SSRr − SSRu)/SSRu against χ²(L); lrtest: n·ln(SSRr/SSRu)
    against χ²(L); ssr_ftest and params_ftest (equal for least squares):
    ((SSRr − SSRu)/L)/(SSRu/(n − 2L − 1)) against F(L, n − 2L − 1).
    """
    if test == "ssr_chi2test":
        stat = n * (ssr_r - ssr_u) / ssr_u
        return stat, chi2_sf(stat, lag)
    if test == "lrtest":
        stat = n * math.log(ssr_r / ssr_u)
        return stat, chi2_sf(stat, lag)
    if test in ("ssr_ftest", "params_ftest"):
        dof = n - 2 * lag - 1
        if dof <= 0:
            return None, None
        stat = ((ssr_r - ssr_u) / lag) / (ssr_u / dof)
        return stat, f_sf(stat, lag, dof)
    raise ValueError(f"unknown Granger test {test!r}; use one of {GRANGER_TESTS}")


def granger_rows(mom: Moments, names: list[str], maxlag: int,
                 test: str = "ssr_chi2test") -> list[dict]:
    if test not in GRANGER_TESTS:
        raise ValueError(f"unknown Granger test {test!r}; use one of {GRANGER_TESTS}")
    rows = []
    too_short = mom.periods <= 3 * maxlag + 1
    samples = {} if too_short else {lag: mom.sample(lag, whole=True) for lag in range(1, maxlag + 1)}
    for yv in range(K):
        for xv in range(K):
            if xv == yv:
                continue
            for lag in range(1, maxlag + 1):
                stat = pval = None
                if not too_short:
                    f, n = samples[lag]
                    own = [mom.const()] + [mom.level(j, yv) for j in range(1, lag + 1)]
                    joint = own + [mom.level(j, xv) for j in range(1, lag + 1)]
                    y = np.array([mom.level(0, yv)])
                    fr = ols(f, n, np.array(own), y)
                    fu = ols(f, n, np.array(joint), y)
                    if fr is not None and fu is not None and fu.ee[0, 0] > 0:
                        stat, pval = granger_statistic(fr.ee[0, 0], fu.ee[0, 0], n, lag, test)
                rows.append({"response": names[yv], "predictor": names[xv], "lag": lag,
                             "statistic": stat, "p_value": pval})
    return rows


JOHANSEN_CRITICAL = {
    # trace-test critical values by number of non-cointegrating directions K - r = 3, 2, 1
    0.10: (21.7781, 10.4741, 2.9762),
    0.05: (24.2761, 12.3212, 4.1296),
    0.01: (29.5147, 16.3640, 6.9406),
}


def johansen_rows(mom: Moments, k: int, alpha: float) -> list[dict]:
    crit = JOHANSEN_CRITICAL[alpha]
    nulls = [{"rank": r, "trace": None, "critical_value": crit[r], "reject": None}
             for r in range(K)]
    start = k + 1
    if start > mom.depth:
        return nulls
    f, n = mom.sample(start, whole=True)
    if n <= K * k + 1:
        return nulls
    u = mom.unshift()  # no deterministic term, so the test needs the unshifted levels
    z = np.array([mom.diff(j, v) for j in range(1, k + 1) for v in range(K)])
    dy = np.array([mom.diff(0, v) for v in range(K)])
    ly = np.array([mom.level(1, v) for v in range(K)])
    both = np.vstack([dy, ly])
    fit = ols(f, n, z @ u, both @ u)
    if fit is None:
        return nulls
    s = fit.ee / n
    s00, s01, s11 = s[:K, :K], s[:K, K:], s[K:, K:]
    try:
        mat = np.linalg.solve(s11, s01.T @ np.linalg.solve(s00, s01))
    except np.linalg.LinAlgError:
        return nulls
    lam = np.sort(np.real(np.linalg.eigvals(mat)))[::-1]
    if np.any(lam >= 1) or not np.all(np.isfinite(lam)):
        return nulls
    rows = []
    for r in range(K):
        trace = float(-n * np.sum(np.log(1.0 - lam[r:])))
        rows.append({"rank": r, "trace": trace, "critical_value": crit[r],
                     "reject": trace > crit[r]})
    return rows


ADF_SMALL_P = (2.1659, 1.4412, 0.038269)          # constant-only model, tau <= -1.61
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)  # constant-only model, tau > -1.61
ADF_TAU_MIN, ADF_TAU_STAR, ADF_TAU_MAX = -18.83, -1.61, 2.74
ADF_CRITICAL = {
    # b0, b1, b2, b3 of the finite-sample critical value b0 + b1/n + b2/n² + b3/n³
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def adf_p_value(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if tau <= ADF_TAU_STAR else ADF_LARGE_P
    return norm_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def adf_critical(n: int, level: str) -> float:
    b = ADF_CRITICAL[level]
    return b[0] + b[1] / n + b[2] / n ** 2 + b[3] / n ** 3


def _adf_design(mom: Moments, var: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    x = [mom.const(), mom.level(1, var)] + [mom.diff(j, var) for j in range(1, k + 1)]
    return np.array(x), np.array([mom.diff(0, var)])


def adf_row(mom: Moments, var: int) -> dict:
    nulls = {"statistic": None, "p_value": None, "used_lag": None, "nobs": None,
             "crit_1pct": None, "crit_5pct": None, "crit_10pct": None, "stationary": None}
    t = mom.train_periods
    kmax = adf_kmax(t)
    if kmax < 0 or kmax + 1 > mom.depth:
        return nulls
    f, n = mom.sample(kmax + 1, whole=False)
    best = None
    for k in range(kmax + 1):
        x, y = _adf_design(mom, var, k)
        fit = ols(f, n, x, y)
        if fit is None or not fit.ee[0, 0] > 0:
            continue
        ic = n * math.log(fit.ee[0, 0] / n) + 2 * (k + 2)
        if best is None or ic < best[0]:
            best = (ic, k)
    if best is None:
        return nulls
    k = best[1]
    f, n = mom.sample(k + 1, whole=False)
    x, y = _adf_design(mom, var, k)
    fit = ols(f, n, x, y)
    dof = n - (k + 2)
    if fit is None or dof <= 0:
        return nulls
    s2 = fit.ee[0, 0] / dof
    se = math.sqrt(s2 * fit.gxx_inv[1, 1])
    if not se > 0:
        return nulls
    tau = float(fit.beta[1, 0] / se)
    p = adf_p_value(tau)
    return {"statistic": tau, "p_value": p, "used_lag": k, "nobs": n,
            "crit_1pct": adf_critical(n, "1%"), "crit_5pct": adf_critical(n, "5%"),
            "crit_10pct": adf_critical(n, "10%"), "stationary": round(p, 4) <= 0.05}
