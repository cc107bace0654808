"""ontime: delivery-performance analytics on Spark DataFrames.

The package measures how late deliveries arrive and reports on it at any
scale Spark can read.  It is organised in layers:

* ``ontime.functions`` - Column expressions (delay, severity, text keys,
  strict date parsing, Python-compatible rounding, KPI aggregates).
* ``ontime.operators`` - DataFrame-to-DataFrame transformations built from
  those expressions (rankings, breakdowns, trends, lookups, models).
* ``ontime.sources`` - scans, CSV order ingest and result sinks.
* ``ontime.plans`` - ready-made jobs that read a folder of tables and return
  one result DataFrame each.
* ``ontime.streaming`` - Structured Streaming versions of ingest, alerts and
  rolling metrics.

The caller owns the SparkSession; nothing here collects order rows to the
Spark driver.
"""

__version__ = "0.1.0"
