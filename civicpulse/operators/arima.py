"""ARIMA(1,1,1) without constant for one short series, by conditional sum of squares.

Pure NumPy, so it can run inside a pandas group function on the executors.
After one difference ``d``, the one-step errors are
``e_t = d_t - phi*d_(t-1) - theta*e_(t-1)`` with ``e = 0`` at the first
difference; ``phi`` and ``theta`` in the open interval (-1, 1) minimise their
sum of squares (Box and Jenkins, *Time Series Analysis*). Forecasts continue
the recursion with future errors 0 and undo the difference.
"""

from __future__ import annotations

import numpy as np

_BOUND = 0.9999


def _css(diffs: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Sum of squared one-step errors for many (phi, theta) pairs at once.

    ``e_t = d_t - phi*d_(t-1) - theta*e_(t-1)`` with ``e = 0`` at the first
    difference.
    """
    err = np.zeros_like(phi)
    total = np.zeros_like(phi)
    for t in range(1, len(diffs)):
        err = diffs[t] - phi * diffs[t - 1] - theta * err
        total += err * err
    return total


def fit_111(values: np.ndarray, rounds: int = 6) -> tuple[float, float]:
    """Minimise the conditional sum of squares over the open square (-1, 1)^2.

    A deterministic coarse grid finds the basin, then each round searches a
    grid about five times finer around the best point so far.
    """
    diffs = np.diff(values.astype(float))
    centre, half, steps = (0.0, 0.0), 0.99, 199
    for _ in range(rounds):
        ph = np.clip(np.linspace(centre[0] - half, centre[0] + half, steps), -_BOUND, _BOUND)
        th = np.clip(np.linspace(centre[1] - half, centre[1] + half, steps), -_BOUND, _BOUND)
        grid_phi, grid_theta = np.meshgrid(ph, th, indexing="ij")
        sse = _css(diffs, grid_phi.ravel(), grid_theta.ravel())
        best = int(np.argmin(sse))
        centre = (float(grid_phi.ravel()[best]), float(grid_theta.ravel()[best]))
        half = half / 10 * 2
        steps = 41
    return centre


def css_111(values: np.ndarray, phi: float, theta: float) -> float:
    """Conditional sum of squares of one (phi, theta) pair on a series."""
    diffs = np.diff(values.astype(float))
    return float(_css(diffs, np.array([phi]), np.array([theta]))[0])


def parameters_111(values: np.ndarray) -> tuple[float, float] | None:
    """Fitted (phi, theta), or None for the short and constant series that repeat their last value."""
    values = values.astype(float)
    if len(values) < 4 or np.all(values == values[0]):
        return None
    return fit_111(values)


def forecast_111(values: np.ndarray, horizon: int = 3) -> np.ndarray:
    """Forecast ``horizon`` steps; short (< 4 points) or constant series repeat their last value."""
    values = values.astype(float)
    if len(values) < 4 or np.all(values == values[0]):
        return np.repeat(values[-1], horizon)
    phi, theta = fit_111(values)
    diffs = np.diff(values)
    err = 0.0
    for t in range(1, len(diffs)):
        err = diffs[t] - phi * diffs[t - 1] - theta * err
    out, level, prev_d, prev_e = [], values[-1], diffs[-1], err
    for _ in range(horizon):
        d = phi * prev_d + theta * prev_e
        level += d
        out.append(level)
        prev_d, prev_e = d, 0.0
    return np.array(out)
