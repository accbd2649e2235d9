"""Subscription analytics on Spark.

From one table of subscription events this package computes revenue, volume,
payment and cancellation reports by day, month and country; package mix; user
lifetimes, conversion delays and cohort retention; and daily forecasts of
revenue, volume and churn.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL and MLlib, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
