"""skyledger: hourly weather history and live weather observations on Spark.

The batch half turns per-city CSV exports into one hourly fact table, keeps
three summary tables (winter, wind, cloud and rain) over it and answers
climate ranking and trend reports.  The live half decodes a topic of JSON
observations into flat tables and keeps watermarked sliding-window
aggregates.  Everything is expressed with DataFrame and Structured Streaming
operators; no Python UDF runs on the data path.

Layout:

* ``skyledger.sources``    reading tables, CSV exports and message records
* ``skyledger.functions``  column expressions (calendar, compass, ranking)
* ``skyledger.operators``  DataFrame -> DataFrame transforms
* ``skyledger.streaming``  the live consumer and its idempotent sinks
* ``skyledger.plans``      jobs that wire sources, operators and storage
"""

__version__ = "0.1.0"
