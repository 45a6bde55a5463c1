"""Each query with DuckDB SQL beside it returns exactly the SQL's rows.

The SQL constants live next to the queries (``<NAME>_SQL`` beside ``name``);
they are found by scanning the library, so every new pair is tested.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import as_bag, duck_rows

MODULES = (
    "civicpulse.plans.incidents", "civicpulse.plans.calls", "civicpulse.plans.requests",
    "civicpulse.plans.forecasts", "civicpulse.plans.ingest", "civicpulse.plans.maintenance",
    "civicpulse.plans.jobs", "civicpulse.plans.addresses", "civicpulse.plans.typed_tables",
    "civicpulse.plans.refresh", "civicpulse.plans.request_history", "civicpulse.streaming.feeds",
)


def _pairs():
    pairs = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_SQL") and callable(getattr(module, attr[:-4].lower(), None)):
                pairs.append((name, attr[:-4].lower(), getattr(module, attr)))
    return pairs


PAIRS = _pairs()


def test_every_report_family_has_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_query_matches_sql(spark, data_root, folder, module, query, sql):
    data_dir = f"{data_root}/{folder}"
    df = getattr(importlib.import_module(module), query)(spark, data_dir)
    expected = duck_rows(data_dir, sql)
    assert as_bag(df.collect()) == as_bag(expected)
