"""civicpulse: Spark jobs over municipal event logs.

The package loads police incidents, fire-unit responses and service requests,
keeps the collections current from upstream change feeds (batch or Structured
Streaming), reports pattern shares, leading categories, top-k places and time
profiles, and forecasts monthly demand for many series in parallel.

Layout:

* ``sources``   - declared table schemas, readers, sinks and append-only collections
* ``functions`` - column expressions: predicates, safe date parsing, shares
* ``operators`` - reusable DataFrame operators (ranking, series, forecasts, versions)
* ``plans``     - the named reports, loads and weekly/daily jobs
* ``streaming`` - Structured Streaming loads and continuously maintained reports
"""

__version__ = "0.1.0"
