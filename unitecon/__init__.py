"""Merchant unit economics on Spark.

The package turns general-ledger, CRM, workforce, agent-compensation and
fulfillment tables into monthly cost pools and activity drivers, then
allocates those pools to merchants. Every job is a composition of built-in
DataFrame operations, so Catalyst plans it and it runs the same on a laptop
and on a large cluster.

Layout:

* ``sources``    typed, schema-checked loads of the twelve raw tables
* ``functions``  reusable column expressions (ordered rule lists, guarded
                 division, month arithmetic)
* ``operators``  table-level transformations grouped by business area
* ``plans``      the jobs: one function per report, taking
                 ``(spark, source_dir, cfg)`` and returning a DataFrame
* ``streaming``  incremental versions of three jobs on Structured Streaming
"""

from unitecon.config import Config

__all__ = ["Config"]
