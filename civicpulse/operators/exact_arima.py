"""ARIMA(1,1,1) without constant by exact maximum likelihood, fitted per series on the executors.

The changes of a series are a stationary ARMA(1,1) process. Its one-step predictions and
their variances follow from a short recursion (the Kalman filter of this model), which
gives the exact Gaussian likelihood of any two coefficients. It is computed for a
whole grid of them at once, and the grid is narrowed around its best points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# The autoregressive coefficient of a stationary process is below 1.
MAX_PHI = 1 - 1e-6
GRID = 61
STARTS = 6
ROUNDS = 40


def innovations(changes: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-step predictions of ``changes`` and their variances over that of the noise, for each pair of coefficients."""
    predicted = np.zeros((len(changes), *np.shape(phi)))
    ratio = np.empty_like(predicted)
    ratio[0] = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    for t in range(1, len(changes)):
        predicted[t] = phi * changes[t - 1] + theta * (changes[t - 1] - predicted[t - 1]) / ratio[t - 1]
        ratio[t] = 1 + theta**2 - theta**2 / ratio[t - 1]
    return predicted, ratio


def cost(changes: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood but for a constant, with the noise variance at its best value."""
    predicted, ratio = innovations(changes, phi, theta)
    squares = ((changes.reshape(-1, *[1] * np.ndim(phi)) - predicted) ** 2 / ratio).mean(0)
    return np.log(squares) + np.log(ratio).mean(0)


def fit(changes: np.ndarray) -> tuple[float, float]:
    """The coefficients of greatest likelihood, the moving-average one within [-1, 1]."""
    phis, thetas = np.meshgrid(np.linspace(-0.999, 0.999, GRID), np.linspace(-1, 1, GRID), indexing="ij")
    costs = cost(changes, phis, thetas)
    padded = np.pad(costs, 1, constant_values=np.inf)
    around = np.min([padded[1 + i:1 + i + GRID, 1 + j:1 + j + GRID] for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j], axis=0)
    lows = np.flatnonzero((costs <= around).ravel())
    best = []
    for start in lows[np.argsort(costs.ravel()[lows], kind="stable")][:STARTS]:
        phi, theta, step = phis.ravel()[start], thetas.ravel()[start], 2 / (GRID - 1)
        offsets = np.linspace(-1, 1, 7)
        for _ in range(ROUNDS):
            near_phi, near_theta = np.meshgrid(np.clip(phi + step * offsets, -MAX_PHI, MAX_PHI), np.clip(theta + step * offsets, -1, 1))
            found = cost(changes, near_phi, near_theta)
            at = found.argmin()
            moved = abs(near_phi.ravel()[at] - phi) > 0.9 * step or abs(near_theta.ravel()[at] - theta) > 0.9 * step
            phi, theta = near_phi.ravel()[at], near_theta.ravel()[at]
            step *= 1 if moved else 0.5  # follow a valley before narrowing
        best.append((found.min(), phi, theta))
    return min(best)[1:]


def one_step_expectations(series: DataFrame, keys: list[str]) -> DataFrame:
    """``expected`` and ``standard_error`` of each ``count`` of a series but its first, given all earlier ones.

    ``series`` has one row per period without gaps, in columns ``keys``, ``period`` and
    ``count``. Series whose count always changes by the same amount, or with fewer than three
    periods, have no rows.
    """
    def expect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period", ignore_index=True)
        changes = np.diff(rows["count"].to_numpy(float))
        if len(changes) < 2 or np.ptp(changes) == 0:
            return rows.iloc[:0].assign(expected=0.0, standard_error=0.0)
        phi, theta = fit(changes)
        predicted, ratio = innovations(changes, np.float64(phi), np.float64(theta))
        noise = ((changes - predicted) ** 2 / ratio).mean()
        return rows.iloc[1:].assign(expected=rows["count"].to_numpy()[:-1] + predicted, standard_error=np.sqrt(noise * ratio))

    schema = ", ".join(f"`{c}` {kind}" for c, kind in series.select(*keys, "period", "count").dtypes)
    return series.select(*keys, "period", "count").groupBy(*keys).applyInPandas(expect, schema + ", expected double, standard_error double")
