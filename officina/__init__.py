"""Pharmacy sales analytics and medicine demand forecasting on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``officina.sources``   typed loading and storage of the network tables;
* ``officina.functions`` column expressions (regulated pricing, seasons, calendar);
* ``officina.operators`` joins, KPIs, rankings, exact quantiles, demand tables,
  MLlib forecasting and request scoring;
* ``officina.streaming`` the continuous request-scoring job;
* ``officina.plans``     ready-made jobs of ``(spark, location) -> DataFrame``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
