"""Trajectory audits for road-traffic simulation output, built on Spark DataFrames.

The package turns floating-car-data traces (XML) and their CSV exports into typed
observation tables, and audits them: observations per lane, vehicles stuck at one
spot, gaps in a vehicle's clock and position jumps that disagree with the reported
speed.  Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst plans the work and the same code runs on one machine
or a cluster.

Sub-packages:

* ``roadscan.functions`` - column expressions (ticks, haversine, text forms).
* ``roadscan.operators`` - the audits and the scalable ordered-scan helpers.
* ``roadscan.sources``   - trace lines, CSV lines and file readers/writers.
* ``roadscan.plans``     - report rendering, end-to-end jobs and named queries.
* ``roadscan.streaming`` - incremental versions of ingest and the audits.
"""

__version__ = "0.1.0"
