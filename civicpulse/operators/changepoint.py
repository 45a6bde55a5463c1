"""Piecewise-linear trend with changepoints plus yearly seasonality for one series.

Pure NumPy, so it runs inside a pandas group function on the executors: a
ridge least-squares fit of level, slope, hinge terms at candidate
changepoints and yearly Fourier terms (Taylor and Letham, *Forecasting at
Scale*, 2018, with an L2 in place of their Laplace prior).
"""

from __future__ import annotations

import numpy as np


def changepoint_design(t: np.ndarray, month: np.ndarray, changepoints: np.ndarray,
                       harmonics: int) -> np.ndarray:
    """Columns: intercept, slope, one hinge per changepoint, yearly sine/cosine pairs."""
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    angle = 2.0 * np.pi * (month - 1) / 12.0
    for k in range(1, harmonics + 1):
        cols += [np.sin(k * angle), np.cos(k * angle)]
    return np.column_stack(cols)


def fit_changepoint_trend(offsets: np.ndarray, months: np.ndarray, values: np.ndarray,
                          future_offsets: np.ndarray, future_months: np.ndarray,
                          n_changepoints: int = 25, harmonics: int = 6,
                          changepoint_ridge: float = 0.01,
                          season_ridge: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Piecewise-linear trend plus yearly seasonality by ridge least squares.

    ``offsets`` are months since the series start (gaps keep their
    distance), ``months`` the calendar months. Candidate changepoints sit
    evenly in the first 80% of the history; their hinge slopes and the
    Fourier terms are shrunk towards zero (Taylor and Letham, *Forecasting
    at Scale*), the base level and slope are not. Harmonics are capped by
    what the series can identify. Returns fitted history and future values.
    """
    values = values.astype(float)
    n = len(values)
    if n < 3 or np.all(values == values[0]):
        level = values[-1] if n else 0.0
        return np.full(n, level) if n else values, np.full(len(future_offsets), level)
    scale = max(float(np.max(np.abs(values))), 1.0)
    span = max(float(offsets[-1]), 1.0)
    t, tf = offsets / span, future_offsets / span
    k = min(n_changepoints, max(n - 3, 0))
    changepoints = np.linspace(0.0, 0.8, k + 2)[1:-1] if k else np.array([])
    h = min(harmonics, max((len(np.unique(months)) - 1) // 2, 0))
    design = changepoint_design(t, months, changepoints, h)
    penalty = np.concatenate([[0.0, 0.0], np.full(len(changepoints), changepoint_ridge),
                              np.full(2 * h, season_ridge)])
    gram = design.T @ design + np.diag(penalty)
    coef = np.linalg.lstsq(gram, design.T @ (values / scale), rcond=None)[0]
    future = changepoint_design(tf, future_months, changepoints, h) @ coef
    return design @ coef * scale, future * scale
