"""A small automatic ARIMA for short yearly count series, in NumPy.

It runs inside ``applyInPandas`` on one genre's series (one point per
observed year, so at most a few hundred values), never on fact rows.

Method, from the published literature:

* d (0..2) by repeated KPSS level-stationarity tests at the 5% level
  (Kwiatkowski, Phillips, Schmidt and Shin, 1992), as in Hyndman and
  Khandakar (2008);
* for every p, q in 0..5, with a constant exactly when d < 2, fitted by
  conditional least squares started from the Hannan-Rissanen (1982)
  regression, keeping stationary and invertible fits only;
* the model with the smallest BIC wins (AIC and AICc are reported);
* forecasts by the ARMA recursion on the differenced series, integrated back,
  with intervals from the psi weights of the integrated model.

The series is treated as consecutive observations: missing years are not
filled, matching the way the history is counted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

KPSS_CRITICAL_5PCT = 0.463
Z_975 = 1.959963984540054


@dataclass
class ArimaFit:
    p: int
    d: int
    q: int
    constant: float
    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    aic: float
    aicc: float
    n_used: int

    @property
    def bic(self) -> float:
        """The AIC with a penalty that grows with the series, so that noise keeps the lowest order."""
        return self.aic + (self.p + self.q + int(self.d < 2) + 1) * (math.log(self.n_used) - 2)


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Bartlett long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(3.0 * math.sqrt(n) / 13.0))
    lrv = float(np.dot(e, e)) / n
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(np.dot(e[k:], e[:-k])) / n
    if lrv <= 0:
        return 0.0
    return float(np.dot(s, s)) / (n * n * lrv)


def choose_d(x: np.ndarray, max_d: int = 2) -> int:
    d = 0
    y = x.astype(float)
    while d < max_d and len(y) > 3 and np.ptp(y) > 0 and kpss_statistic(y) > KPSS_CRITICAL_5PCT:
        y = np.diff(y)
        d += 1
    return d


def _roots_outside(coefs: np.ndarray, sign: float) -> bool:
    """True when 1 + sign*(c1 z + c2 z^2 + ...) has all roots outside the unit circle."""
    if len(coefs) == 0 or not np.any(coefs):
        return True
    poly = np.concatenate(([1.0], sign * coefs))[::-1]
    roots = np.roots(poly)
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _ma_filter(values: list[float], thetas: list[float]) -> list[float]:
    """out[t] = values[t] - sum_j thetas[j] * out[t-1-j] (pre-sample out = 0)."""
    q = len(thetas)
    out = [0.0] * len(values)
    for t, acc in enumerate(values):
        for j in range(min(q, t)):
            acc -= thetas[j] * out[t - 1 - j]
        out[t] = acc
    return out


def _ar_filtered(w: np.ndarray, c: float, ar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(u, v): u = w - c and v[t] = u[t] - sum_i ar[i] u[t-1-i]."""
    n = len(w)
    u = w - c
    v = u.copy()
    for i, a in enumerate(ar):
        v[i + 1 :] -= a * u[: n - i - 1]
    return u, v


def _residuals(w: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Conditional residuals of an ARMA with mean ``c`` (pre-sample values are 0).

    The AR part is a vectorised filter; only the short MA recursion steps
    through time, on plain floats.
    """
    _, v = _ar_filtered(w, c, ar)
    if len(ma) == 0:
        return v
    return np.array(_ma_filter(v.tolist(), [float(b) for b in ma]))


def _residuals_and_jacobian(
    w: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray, with_c: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Conditional residuals and their derivatives (columns: c, ar..., ma...).

    Every derivative obeys the residuals' own moving-average recursion, so
    each column is the MA filter applied to a simple input: -(1 - sum of the
    AR terms in range) for the mean, -u[t-1-i] for ar[i], -e[t-1-j] for ma[j].
    """
    n, p, q = len(w), len(ar), len(ma)
    u, v = _ar_filtered(w, c, ar)
    thetas = [float(b) for b in ma]
    e = _ma_filter(v.tolist(), thetas) if q else v.tolist()
    columns = []
    if with_c:
        in_range = np.concatenate(([0.0], np.cumsum(ar)))[np.minimum(np.arange(n), p)] if p else np.zeros(n)
        columns.append(-(1.0 - in_range))
    for i in range(p):
        shifted = np.zeros(n)
        shifted[i + 1 :] = -u[: n - i - 1]
        columns.append(shifted)
    for j in range(q):
        shifted = [0.0] * (j + 1) + [-x for x in e[: n - j - 1]]
        columns.append(np.array(shifted[:n]))
    if q:
        columns = [np.array(_ma_filter(col.tolist(), thetas)) for col in columns]
    jac = np.column_stack(columns) if columns else np.zeros((n, 0))
    return np.array(e), jac


def _fit_css(
    w: np.ndarray, p: int, q: int, with_c: bool, start: int = 0
) -> tuple[float, np.ndarray, np.ndarray, float] | None:
    """Conditional-sum-of-squares fit of an ARMA(p, q), optionally with a mean.

    The squares are summed from observation ``start``, or from the first one
    with a full history where that is later.
    """
    n = len(w)
    start = max(p, q, start)
    if n - start <= p + q + int(with_c) + 1:
        return None
    if q == 0:
        # Pure AR: the conditional sum of squares is minimised by least squares.
        cols = [w[start - i - 1 : n - i - 1] for i in range(p)]
        if with_c:
            cols.append(np.ones(n - start))
        if not cols:
            return 0.0, np.zeros(0), np.zeros(0), float(np.dot(w[start:], w[start:])) / (n - start)
        beta, *_ = np.linalg.lstsq(np.column_stack(cols), w[start:], rcond=None)
        ar = beta[:p]
        c = 0.0
        if with_c:
            denom = 1.0 - ar.sum()
            if abs(denom) < 1e-8:
                return None
            c = float(beta[p] / denom)
        if not _roots_outside(ar, -1.0):
            return None
        e = _residuals(w, c, ar, np.zeros(0))[start:]
        return c, ar, np.zeros(0), float(np.dot(e, e)) / len(e)
    c0 = float(w.mean()) if with_c else 0.0
    ar0, ma0 = np.zeros(p), np.zeros(q)
    # Hannan-Rissanen: a long AR gives residual estimates, then one regression.
    m = min(max(p + q + 2, int(math.log(n) ** 2)), n // 2)
    z = w - c0
    if m >= 1 and n - m > m + 1:
        xs = np.column_stack([z[m - k - 1 : n - k - 1] for k in range(m)])
        coef, *_ = np.linalg.lstsq(xs, z[m:], rcond=None)
        resid = np.zeros(n)
        resid[m:] = z[m:] - xs @ coef
        s = max(m + q, p)
        if n - s > p + q + 1:
            cols = [z[s - i - 1 : n - i - 1] for i in range(p)] + [resid[s - j - 1 : n - j - 1] for j in range(q)]
            beta, *_ = np.linalg.lstsq(np.column_stack(cols), z[s:], rcond=None)
            ar0, ma0 = beta[:p], beta[p:]
            if not _roots_outside(ma0, 1.0):
                ma0 = np.zeros(q)
    theta = np.concatenate(([c0] if with_c else [], ar0, ma0))

    def unpack(th):
        off = 1 if with_c else 0
        c = th[0] if with_c else 0.0
        return c, th[off : off + p], th[off + p :]

    def sse(th) -> float:
        c, ar, ma = unpack(th)
        with np.errstate(all="ignore"):
            e = _residuals(w, c, ar, ma)[start:]
            v = float(np.dot(e, e))
        return v if math.isfinite(v) else math.inf

    # Gauss-Newton on the conditional residuals, with step halving.
    base = sse(theta)
    for _ in range(20):
        c, ar, ma = unpack(theta)
        with np.errstate(all="ignore"):
            e, jac = _residuals_and_jacobian(w, c, ar, ma, with_c)
        e, jac = e[start:], jac[start:]
        if not (np.all(np.isfinite(e)) and np.all(np.isfinite(jac))):
            return None
        step, *_ = np.linalg.lstsq(jac, -e, rcond=None)
        lam = 1.0
        improved = False
        while lam > 1e-3:
            cand = theta + lam * step
            value = sse(cand)
            if value < base:
                improved = True
                break
            lam /= 2
        if not improved:
            break
        gain = base - value
        theta, base = cand, value
        if gain <= 1e-8 * max(base, 1e-12):
            break
    c, ar, ma = unpack(theta)
    if not (_roots_outside(ar, -1.0) and _roots_outside(ma, 1.0)):
        return None
    e = _residuals(w, c, ar, ma)[start:]
    return c, ar, ma, float(np.dot(e, e)) / len(e)


def _information(sigma2: float, n_used: int, k: int) -> tuple[float, float]:
    """AIC and AICc of a Gaussian fit with ``k`` parameters (variance included)."""
    aic = n_used * (math.log(2 * math.pi * sigma2) + 1.0) + 2 * k
    return aic, aic + (2 * k * (k + 1)) / max(n_used - k - 1, 1)


def auto_arima(y: np.ndarray, max_p: int = 5, max_q: int = 5, max_d: int = 2) -> ArimaFit | None:
    """Exhaustive search over p <= max_p, q <= max_q at the KPSS-chosen d, by BIC.

    A constant is fitted exactly when d < 2.  All orders are scored on the same
    observations, those after the longest history that any of them needs (at
    most a third of the series); otherwise their criteria could not be compared.
    """
    y = np.asarray(y, dtype=float)
    if len(y) < 4 or np.ptp(y) == 0:
        return None
    d = choose_d(y, max_d)
    w = np.diff(y, n=d) if d else y
    with_c = d < 2
    best: ArimaFit | None = None
    start = min(max(max_p, max_q), len(w) // 3)
    n_used = len(w) - start
    for p in range(min(max_p, start) + 1):
        for q in range(min(max_q, start) + 1):
            with np.errstate(all="ignore"):
                fit = _fit_css(w, p, q, with_c, start)
            if fit is None:
                continue
            c, ar, ma, sigma2 = fit
            sigma2 = max(sigma2, 1e-12)
            aic, aicc = _information(sigma2, n_used, p + q + int(with_c) + 1)
            found = ArimaFit(p, d, q, float(c), np.array(ar), np.array(ma), sigma2, aic, aicc, n_used)
            if best is None or found.bic < best.bic:
                best = found
    return best


def fit_arima(y: np.ndarray, p: int, d: int, q: int, constant: bool | None = None) -> ArimaFit | None:
    """Fit one given order; the constant defaults to "when d < 2"."""
    y = np.asarray(y, dtype=float)
    w = np.diff(y, n=d) if d else y
    with_c = (d < 2) if constant is None else constant
    with np.errstate(all="ignore"):
        fit = _fit_css(w, p, q, with_c)
    if fit is None:
        return None
    c, ar, ma, sigma2 = fit
    sigma2 = max(sigma2, 1e-12)
    n_used = len(w) - max(p, q)
    aic, aicc = _information(sigma2, n_used, p + q + int(with_c) + 1)
    return ArimaFit(p, d, q, float(c), np.array(ar), np.array(ma), sigma2, aic, aicc, n_used)


def forecast(y: np.ndarray, fit: ArimaFit, h: int, z: float = Z_975) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point forecasts and (lower, upper) bounds for ``h`` steps ahead."""
    y = np.asarray(y, dtype=float)
    w = np.diff(y, n=fit.d) if fit.d else y.copy()
    e = _residuals(w, fit.constant, fit.ar, fit.ma)
    w_ext = list(w)
    e_ext = list(e)
    for _ in range(h):
        t = len(w_ext)
        pred = fit.constant
        for i, a in enumerate(fit.ar):
            if t - 1 - i >= 0:
                pred += a * (w_ext[t - 1 - i] - fit.constant)
        for j, b in enumerate(fit.ma):
            if t - 1 - j >= 0:
                pred += b * e_ext[t - 1 - j]
        w_ext.append(pred)
        e_ext.append(0.0)
    fw = np.array(w_ext[len(w):])
    levels = fw
    history = y
    for level in range(fit.d, 0, -1):
        base = np.diff(history, n=level - 1) if level - 1 else history
        levels = base[-1] + np.cumsum(levels)
    # psi weights of the integrated model: ARMA psi convolved with (1-B)^-d.
    psi = np.zeros(h)
    psi[0] = 1.0
    for k in range(1, h):
        v = fit.ma[k - 1] if k - 1 < len(fit.ma) else 0.0
        for i, a in enumerate(fit.ar):
            if k - 1 - i >= 0:
                v += a * psi[k - 1 - i]
        psi[k] = v
    for _ in range(fit.d):
        psi = np.cumsum(psi)
    se = np.sqrt(fit.sigma2 * np.cumsum(psi ** 2))
    return levels, levels - z * se, levels + z * se
