"""revlens: product-review analytics on Spark.

The library turns stored product and review-listing pages into review records,
stores them as CSV or Parquet, filters them by dashboard facets and computes the
dashboard's KPIs and sales breakdowns, and moves review messages through topics
with Structured Streaming. Every job is a DataFrame plan: Spark partitions,
shuffles and aggregates the work, and no data rows pass through the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
