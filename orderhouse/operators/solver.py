"""Per-series MAP solve of the additive forecast model (runs inside tasks).

This module imports nothing from the package, and is pickled by value, so
executors need only NumPy and pandas to run it.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def _lasso_cd(Q: np.ndarray, b: np.ndarray, lam: float, d: np.ndarray,
              sweeps: int = 500, tol: float = 1e-12) -> np.ndarray:
    """Coordinate descent for ``min 0.5 d'Qd - b'd + lam |d|_1`` with PSD ``Q``."""
    d = d.copy()
    diag = np.diag(Q)
    for _ in range(sweeps):
        change = 0.0
        for j in range(d.size):
            qjj = diag[j]
            if qjj <= 1e-14:
                new = 0.0
            else:
                r = b[j] - Q[j] @ d + qjj * d[j]
                new = math.copysign(max(abs(r) - lam, 0.0), r) / qjj
            change = max(change, abs(new - d[j]))
            d[j] = new
        if change < tol:
            break
    return d


def map_solve(X: np.ndarray, y: np.ndarray, prior_sd: np.ndarray, laplace: np.ndarray,
              tau: float, sigma_sd: float, max_iter: int = 300, tol: float = 1e-10,
              sigma_floor: float = 1e-4) -> tuple[np.ndarray, float]:
    """Most probable coefficients and noise scale of the linear model.

    Minimises ``n log s + |y - X b|^2 / (2 s^2) + sum_g b_g^2 / (2 sd_g^2)
    + sum_l |b_l| / tau + s^2 / (2 sigma_sd^2)`` by alternating the
    coefficients given ``s`` and ``s`` given the coefficients (closed form).
    Given ``s``, the Gaussian block is profiled out exactly with a QR
    factorisation of the prior-augmented design ``[X_g; s / sd_g]``; what is
    left for the Laplace (changepoint) block is a lasso on the projection
    residuals, solved by coordinate descent.  The QR keeps the steps stable
    when trend and long seasons are nearly collinear.
    """
    n, p = X.shape
    gi = np.where(~laplace)[0]
    li = np.where(laplace)[0]
    Xg, Xl = X[:, gi], X[:, li]
    inv_sd = 1.0 / prior_sd[gi]
    pg = gi.size
    y_aug = np.concatenate([y, np.zeros(pg)])
    l_aug = np.vstack([Xl, np.zeros((pg, li.size))])
    theta = np.zeros(p)
    delta = np.zeros(li.size)
    sigma2 = max(float(np.var(y)), sigma_floor ** 2)
    v = sigma_sd ** 2
    for _ in range(max_iter):
        s = math.sqrt(sigma2)
        M = np.vstack([Xg, np.diag(s * inv_sd)])
        Qm, Rm = np.linalg.qr(M)
        ry = y_aug - Qm @ (Qm.T @ y_aug)
        if li.size:
            RL = l_aug - Qm @ (Qm.T @ l_aug)
            delta = _lasso_cd(RL.T @ RL, RL.T @ ry, sigma2 / tau, delta)
        g = np.linalg.solve(Rm, Qm.T @ (y_aug - l_aug @ delta))
        new_theta = np.empty(p)
        new_theta[gi] = g
        new_theta[li] = delta
        resid = y - X @ new_theta
        rss = float(resid @ resid)
        # d/ds [n log s + rss/(2 s^2) + s^2/(2 v)] = 0  ->  s^4/v + n s^2 - rss = 0
        new_sigma2 = max((-n + math.sqrt(n * n + 4.0 * rss / v)) * v / 2.0, sigma_floor ** 2)
        done = (np.max(np.abs(new_theta - theta)) < tol
                and abs(new_sigma2 - sigma2) <= tol * max(sigma2, 1e-12))
        theta, sigma2 = new_theta, new_sigma2
        if done:
            break
    return theta, math.sqrt(sigma2)


def prior_scales(n_knots: int, n_hol: int, priors: dict) -> tuple[np.ndarray, np.ndarray]:
    """Prior scale of every coefficient and the mask of Laplace (changepoint) ones."""
    sd = np.concatenate([[priors["trend"]] * 2, [priors["tau"]] * n_knots,
                         [priors["season"]] * priors["n_season"],
                         [priors["holiday"]] * n_hol]).astype(float)
    lap = np.zeros(sd.size, dtype=bool)
    lap[2:2 + n_knots] = True
    return sd, lap


def solve_group(pdf: pd.DataFrame, keys: list, priors: dict) -> pd.DataFrame:
    """Fit one series: rows hold ``y_s``, the feature array ``x`` and block sizes."""
    X = np.vstack(pdf["x"].to_numpy()).astype(float)
    y = pdf["y_s"].to_numpy(dtype=float)
    sd, lap = prior_scales(int(pdf["n_knots"].iloc[0]), int(pdf["n_hol"].iloc[0]), priors)
    theta, sigma = map_solve(X, y, sd, lap, priors["tau"], priors["sigma"])
    out = pdf.iloc[:1][list(keys)].copy()
    out["theta"] = [theta.tolist()]
    out["sigma"] = sigma
    return out.reset_index(drop=True)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
