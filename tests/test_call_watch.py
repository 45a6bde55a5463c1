"""Exact ARIMA likelihood and the months it marks. All series are made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from civicpulse.operators import exact_arima
from civicpulse.plans import call_watch, request_history
from civicpulse.sources.schemas import REQUESTS_FEED_SCHEMA
from tests.conftest import as_bag


def test_likelihood_equals_that_of_the_whole_covariance():
    y, phi, theta = np.random.default_rng(3).normal(size=12), 0.6, -0.3
    lags = np.r_[(1 + 2 * phi * theta + theta**2), (1 + phi * theta) * (phi + theta) * phi ** np.arange(11)] / (1 - phi**2)
    covariance = lags[np.abs(np.subtract.outer(np.arange(12), np.arange(12)))]
    expected = np.log(y @ np.linalg.solve(covariance, y) / 12) + np.linalg.slogdet(covariance)[1] / 12
    assert exact_arima.cost(y, np.float64(phi), np.float64(theta)) == pytest.approx(expected)


@pytest.mark.parametrize("phi,theta", [(0.7, -0.2), (-0.5, 0.8), (0.2, -1.0)])
def test_known_coefficients_are_recovered(phi, theta):
    noise, y = np.random.default_rng(3).normal(size=2001), np.zeros(2000)
    for t in range(1, 2000):
        y[t] = phi * y[t - 1] + noise[t] + theta * noise[t - 1]
    assert exact_arima.fit(y[200:]) == pytest.approx((phi, theta), abs=0.08)


def test_a_series_is_judged_alike_alone_and_among_others(spark):
    pick = np.random.default_rng(5)
    rows = []
    for kind, months in (("a", 40), ("b", 40), ("short", 5), (None, 30)):
        for m in range(months):
            n = int(20 + pick.integers(0, 5) + 60 * (kind == "a" and m == 33))
            rows += [(kind, dt.datetime(2020 + m // 12, m % 12 + 1, 2), f"{kind}-{m}-{i}") for i in range(n)]
    rows += rows[:100]
    responses = spark.createDataFrame(rows, "call_type string, received_timestamp timestamp_ntz, row_id string")
    found = call_watch.unusual_call_months_of(responses).collect()
    assert {r.call_type for r in found} == {"a", "b", None}
    assert [r.period for r in found if r.unusual and r.call_type == "a"][0] == dt.date(2022, 10, 1)
    last = dt.datetime(2023, 4, 2)
    alone = responses.where("call_type = 'a'").union(spark.createDataFrame([("z", last, "z")], responses.schema))
    assert as_bag(call_watch.unusual_call_months_of(alone).collect()) == as_bag(r for r in found if r.call_type == "a")
    assert call_watch.unusual_call_months_of(responses.limit(0)).count() == 0


def test_later_rows_end_versions_once(spark, scratch):
    def row(status, day, loaded):
        values = {"unique_key": 1, "status": status, "updated_date": day and dt.datetime(2024, 3, day), "data_loaded_at": dt.datetime(2024, 3, loaded)}
        return tuple(values.get(f.name) for f in REQUESTS_FEED_SCHEMA)

    table = request_history.history_table(spark, scratch)
    first = spark.createDataFrame([row("New", None, 1), row("Open", 2, 3), row("Open", 2, 2)], REQUESTS_FEED_SCHEMA)
    later = spark.createDataFrame([row("Closed", 5, 6), row("Solved", 5, 6)], REQUESTS_FEED_SCHEMA)
    for rows in (first, later, later, first):
        request_history.extend_history(table, rows)
    found = {r.status: (r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.first_loaded_at.day) for r in table.read().collect()}
    assert found == {"New": (None, 2, 1), "Open": (2, 5, 2), "Closed": (5, None, 6), "Solved": (5, None, 6)}
