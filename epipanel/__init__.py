"""Spark analytics for daily panel data such as public-health figures per country and state.

Subpackages:

* ``sources``   -- feed schemas, file and JDBC readers and writers, the table store;
* ``functions`` -- column expressions (number parsing, rounding, dates, labels, keys);
* ``operators`` -- cleaning, per-entity windows, distributed ranking, checks, reports;
* ``plans``     -- loads, staging, marts, warehouse build and the runnable jobs;
* ``streaming`` -- incremental landing of the feeds with Structured Streaming.
"""
