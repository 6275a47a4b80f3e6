"""ledgerlight: everyday analyst workloads as Spark DataFrame jobs.

The package turns a set of hand-run analyses (daily epidemic panels, a
property-sales cleaning job, a film correlation study, a worksheet
comparison, and record extraction from stored web pages) into composable
``DataFrame -> DataFrame`` functions that run on any Spark cluster.

Layout:

* ``sources``    reading named tables, CSV logs, staging tables and views
* ``functions``  column expressions (text parsing, ratios, HTML text helpers)
* ``operators``  reusable table operators (running totals, cumulative sums,
                 correlation, cell comparison, page extraction, link chains)
* ``plans``      the end-to-end jobs, one function per job, each taking
                 ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  the continuous price log and price alerts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
