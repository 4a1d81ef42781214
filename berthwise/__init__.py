"""berthwise: berth-schedule analytics on Spark.

Container terminals publish their berth schedules every hour, each in its own
file format and column layout.  This package turns those snapshots into one
integrated schedule, a history of what changed between snapshots, hourly
workload estimates per terminal, a daily operating schedule and throughput
forecasts.  Every step is a DataFrame-to-DataFrame function, so Spark plans
and distributes the whole pipeline.

Layers:

* ``sources``   - landing files and staged tables into DataFrames
* ``functions`` - reusable column expressions (cleaning, parsing, keys)
* ``operators`` - bronze, silver, gold and the reports built on them
* ``sinks``     - idempotent table writes
* ``plans``     - end-to-end jobs over a folder of input tables
* ``streaming`` - incremental refresh with Structured Streaming
"""

__version__ = "0.1.0"
