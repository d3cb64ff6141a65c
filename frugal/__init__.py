"""frugal: keep analytical tables current without redoing work, and show what each piece of work cost.

The package is organised by role:

* ``frugal.sources``   readers for raw inputs (typed Parquet tables, raw CSV lines, JSON run
                        uploads, engine event logs) and the staged Parquet table store.
* ``frugal.functions`` column expressions shared by every job (null-safe change tests,
                        collation helpers, time conversions, cost formulas).
* ``frugal.operators`` reusable table-maintenance operators: latest-version selection, keyed
                        merges, change-aware merges, SCD2 snapshots, self-repairing facts,
                        partition-level merges, contracts and data tests, graph closures.
* ``frugal.plans``     the named jobs of the finance warehouse, each a function of
                        ``(spark, root)`` returning a DataFrame.
* ``frugal.streaming`` Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
