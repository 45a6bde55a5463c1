"""The per-battalion forecasts on the real tables against independent computations.

The monthly series come from DuckDB; the ARIMA fit must reach the smallest
conditional sum of squares of a dense brute-force grid, and the forecasts
must follow the model's recursion from the fitted parameters.
"""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from civicpulse.operators import forecast as models
from civicpulse.plans import forecasts
from tests.conftest import duck_rows

SERIES_SQL = """
SELECT battalion, CAST(date_trunc('month', hospital_timestamp) AS DATE) AS period, count(*) AS n
FROM fire_calls WHERE unit_type = 'MEDIC' AND hospital_timestamp IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def brute_force_css(values: np.ndarray, step: float = 0.005) -> float:
    diffs = np.diff(values)
    grid = np.arange(-0.995, 0.9951, step)
    phi, theta = (g.ravel() for g in np.meshgrid(grid, grid, indexing="ij"))
    err, total = np.zeros_like(phi), np.zeros_like(phi)
    for t in range(1, len(diffs)):
        err = diffs[t] - phi * diffs[t - 1] - theta * err
        total += err * err
    return float(total.min())


def recursion_forecast(values: np.ndarray, phi: float, theta: float, horizon: int = 3):
    diffs, err = np.diff(values), 0.0
    for t in range(1, len(diffs)):
        err = diffs[t] - phi * diffs[t - 1] - theta * err
    out, level, d_prev, e_prev = [], values[-1], diffs[-1], err
    for _ in range(horizon):
        d_prev, e_prev = phi * d_prev + theta * e_prev, 0.0
        level += d_prev
        out.append(level)
    return out


@pytest.fixture(scope="module")
def series_by_battalion(data_root):
    rows = duck_rows(f"{data_root}/sf0.01", SERIES_SQL)
    out: dict = {}
    for battalion, _, n in rows:
        out.setdefault(battalion, []).append(float(n))
    return {k: np.array(v) for k, v in out.items()}


def test_arima_fit_reaches_brute_force_minimum(spark, data_root, series_by_battalion):
    fitted = forecasts.arima_fit_parameters(spark, f"{data_root}/sf0.01").collect()
    assert {r.battalion for r in fitted} == set(series_by_battalion)
    for r in fitted:
        values = series_by_battalion[r.battalion]
        assert r.points == len(values)
        assert r.css <= brute_force_css(values) + 1e-9


def test_arima_forecasts_follow_the_fitted_recursion(spark, data_root, series_by_battalion):
    data_dir = f"{data_root}/sf0.01"
    params = {r.battalion: r for r in models.arima_parameters(
        forecasts.battalion_medic_series(spark, data_dir), ["battalion"]).collect()}
    got: dict = {}
    for r in forecasts.arima_forecast(spark, data_dir).orderBy("battalion", "period").collect():
        got.setdefault(r.battalion, []).append(r.forecast)
    for battalion, values in series_by_battalion.items():
        p = params[battalion]
        expected = [values[-1]] * 3 if p.phi is None else recursion_forecast(values, p.phi, p.theta)
        assert got[battalion] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


def _match(rows, expected, key_len):
    got = {tuple(r[:key_len]): tuple(r[key_len:]) for r in rows}
    want = {tuple(r[:key_len]): tuple(r[key_len:]) for r in expected}
    assert got.keys() == want.keys()
    for k, values in got.items():
        assert all(_close(a, b) for a, b in zip(values, want[k])), (k, values, want[k])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seasonal_forecast_matches_sql_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = forecasts.seasonal_forecast(spark, data_dir).collect()
    _match([tuple(r) for r in rows], duck_rows(data_dir, forecasts.BATTALION_TREND_SEASON_SQL), 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_matches_sql_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = forecasts.forecast_backtest(spark, data_dir).collect()
    _match([tuple(r) for r in rows], duck_rows(data_dir, forecasts.BATTALION_BACKTEST_SQL), 1)


def test_calls_without_a_battalion_have_an_accuracy(spark, scratch):
    """Made-up medic arrivals of 30 months, half of them without a battalion."""
    from civicpulse.sources.schemas import CALLS_SCHEMA

    rows = [{"battalion": b, "unit_type": "MEDIC", "hospital_timestamp": datetime.datetime(2020 + m // 12, m % 12 + 1, 3)}
            for m in range(30) for b in ("B01", None) for _ in range(3 + m % 4)]
    spark.createDataFrame([tuple(r.get(f.name) for f in CALLS_SCHEMA) for r in rows], CALLS_SCHEMA).write.parquet(f"{scratch}/fire_calls.parquet")
    assert {r.battalion for r in forecasts.changepoint_backtest(spark, scratch).collect()} == {"B01", None}
