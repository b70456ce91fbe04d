"""fundcast: funding forecasts for a retail deposit book on Spark.

The library turns month-end deposit cohorts, new-business inflows, account
extracts, the interest ledger and transfer-price feeds into forecasts and
reports.  Every operator takes and returns DataFrames; books, scenarios and
forecast origins are ordinary key columns, so many of them run in one job.

Layout:

* ``functions``  - column expressions shared by all operators (dates, codes).
* ``sources``    - readers and cleaners for the raw tables, and sinks.
* ``operators``  - DataFrame-in, DataFrame-out building blocks.
* ``plans``      - named jobs that read the tables and compose operators.
* ``streaming``  - incremental loading of newly exported monthly snapshots.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
