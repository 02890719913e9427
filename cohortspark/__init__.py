"""cohortspark: first-year customer revenue analytics and modelling on Apache Spark.

The library builds a per-client cohort table from CRM, shipment, billing and
customs-import feeds, cleans and profiles it, prepares model features and
selects a revenue regressor by cross-validated search.  Every stage is a
DataFrame operator or a ``pyspark.ml`` stage, so the same code runs on a
laptop and on a large cluster.
"""

__all__ = ["sources", "functions", "operators", "features", "models", "plans", "streaming"]
