"""Growth analytics for subscription products, built on Spark DataFrames.

From three tables -- users, their product events and their paid subscriptions --
the package computes conversion funnels, time to convert, confidence intervals and
significance tests between channels, censored cohort retention, revenue movements
and lifetime value against acquisition cost, together with the data-quality checks
those analyses rely on.

Every analysis is a function from DataFrames to a DataFrame that triggers no
action, so the same code runs on a laptop or a cluster and Catalyst sees the
whole plan. ``cohortflow.jobs`` wraps each analysis as ``job(spark, base_dir)``
over a folder holding one Parquet file per table.
"""

__version__ = "0.1.0"
