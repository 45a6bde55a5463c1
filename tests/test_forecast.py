"""Series utilities and both forecast models on made-up series with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from civicpulse.operators import arima, changepoint
from civicpulse.operators import forecast as models
from civicpulse.operators.series import future_calendar, gap_fill, trim_series


def month(t: int, start: int = 2021) -> dt.date:
    return dt.date(start + t // 12, t % 12 + 1, 1)


@pytest.fixture(scope="module")
def series(spark):
    rows = []
    for t in range(36):
        rows += [("const", month(t), 50), ("line", month(t), 100 + 2 * t)]
    rows += [("single", dt.date(2024, 2, 1), 7), (None, dt.date(2023, 11, 1), 9)]
    return spark.createDataFrame(rows, "k string, period date, count long")


def future(df, value="count"):
    return {(r.k, r.period): r[value] for r in df.collect()}


def test_seasonal_laws(series):
    out = future(models.seasonal_forecast(series, ["k"], include_history=False))
    assert [out[("line", month(t))] for t in (36, 37, 38)] == [172, 174, 176]
    assert [out[("const", month(t))] for t in (36, 37, 38)] == [50, 50, 50]
    assert [out[("single", dt.date(2024, m, 1))] for m in (3, 4, 5)] == [7, 7, 7]
    assert out[(None, dt.date(2023, 12, 1))] == 9


def test_seasonal_history_rows_and_flags(series):
    out = models.seasonal_forecast(series, ["k"]).where("k = 'line'")
    assert out.count() == 39
    assert out.where("is_forecast").count() == 3


def test_seasonal_forecast_recovers_calendar_effect(spark):
    bump = {1: 30.0, 7: -30.0}
    rows = [("s", month(t), 200 + 3 * t + bump.get(t % 12 + 1, 0.0)) for t in range(48)]
    df = spark.createDataFrame(rows, "k string, period date, count double")
    raw = future(models.seasonal_forecast(df, ["k"], include_history=False), "raw")
    january = raw[("s", month(48))]
    february = raw[("s", month(49))]
    # The +30 January effect shows up against February, less one month of trend.
    assert 20 < january - february < 30


def test_backtest_scores_heldout_months(spark, series):
    out = {r.k: r for r in models.seasonal_backtest(series, ["k"]).collect()}
    assert out["line"].mae == pytest.approx(0.0, abs=1e-9)
    assert out["const"].mape == pytest.approx(0.0, abs=1e-9)
    assert "single" not in out


def test_arima_recovers_parameters():
    rng = np.random.default_rng(42)
    noise = rng.normal(size=501)
    diffs = np.zeros(501)
    for t in range(1, 501):
        diffs[t] = 0.6 * diffs[t - 1] + noise[t] + 0.3 * noise[t - 1]
    phi, theta = arima.fit_111(100 + np.cumsum(diffs))
    assert abs(phi - 0.6) < 0.15 and abs(theta - 0.3) < 0.15


def test_arima_short_and_constant_series_repeat_last_value():
    assert list(arima.forecast_111(np.array([5.0]))) == [5.0, 5.0, 5.0]
    assert list(arima.forecast_111(np.array([1.0, 2.0, 3.0]))) == [3.0, 3.0, 3.0]
    assert list(arima.forecast_111(np.full(36, 50.0))) == [50.0, 50.0, 50.0]


def test_arima_forecast_is_the_same_alone_or_among_others(spark, series):
    together = future(models.arima_forecast(series, ["k"]), "forecast")
    alone = future(models.arima_forecast(series.where("k = 'line'"), ["k"]), "forecast")
    assert {k: v for k, v in together.items() if k[0] == "line"} == alone
    assert sorted(p for k, p in together if k == "single") == [
        dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)]


def test_future_calendar_after_february(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 2, 1), 2)],
                               "k string, period date, count long")
    out = sorted((r.period, r.step) for r in future_calendar(df, ["k"]).collect())
    assert out == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 4, 1), 2), (dt.date(2024, 5, 1), 3)]


def test_gap_fill_adds_zero_months_per_key(spark):
    df = spark.createDataFrame([(None, dt.date(2024, 1, 1), 4), (None, dt.date(2024, 4, 1), 1)],
                               "k string, period date, count long")
    out = sorted((r.period.month, r["count"]) for r in gap_fill(df, ["k"]).collect())
    assert out == [(1, 4), (2, 0), (3, 0), (4, 1)]


def test_trim_series_drops_head_and_tail(spark):
    df = spark.createDataFrame([(f"2020-{m:02d}", m) for m in range(1, 13)],
                               "month_year string, count long")
    kept = sorted(r.month_year for r in trim_series(df, [], "month_year", 3, 2).collect())
    assert kept == [f"2020-{m:02d}" for m in range(4, 11)]
    assert trim_series(df, [], "month_year", 10, 2).count() == 0


def test_changepoint_model_follows_a_slope_break():
    t = np.arange(36.0)
    months = (t % 12 + 1).astype(int)
    kink = 100 + np.where(t < 24, 2 * t, 48 + 6 * (t - 24))
    _, ahead = changepoint.fit_changepoint_trend(t, months, kink, np.array([36.0, 37.0, 38.0]),
                                           np.array([1, 2, 3]))
    assert np.all(np.abs(ahead - np.array([220.0, 226.0, 232.0])) < 3)


def test_changepoint_model_laws(series):
    out = future(models.changepoint_forecast(series, ["k"]).where("is_forecast"))
    assert [out[("line", month(t))] for t in (36, 37, 38)] == [172, 174, 176]
    assert [out[("const", month(t))] for t in (36, 37, 38)] == [50, 50, 50]
    assert [out[("single", dt.date(2024, m, 1))] for m in (3, 4, 5)] == [7, 7, 7]
    history = models.changepoint_forecast(series, ["k"]).where("k = 'line' AND NOT is_forecast")
    assert history.count() == 36
