"""Prediction-monitoring analytics on Spark.

The package scores a three-card football prediction model (both teams to
score, team strength, match result) from daily tracker snapshots:

* ``sources``    read the snapshot history, the engine registry and the raw
                 daily export files (CSV lines) with declared schemas.
* ``functions``  column builders: text folding, bands, rates and gaps.
* ``operators``  DataFrame operators: unique snapshots, latest row per
                 fixture, the canonical evaluation set, card unpivot,
                 two-scope rollups, percentiles and rolling windows,
                 merge and refresh of stored tables.
* ``plans``      the report definitions, each a function of the evaluation
                 DataFrame (or of the raw snapshots for load checks).
* ``streaming``  a Structured Streaming import of export files that keeps
                 the stored tables current.
* ``jobs``       one ``(spark, root)`` entry point per report and job, where
                 ``root`` is a folder holding the tables as Parquet.
"""

__all__ = ["jobs"]
