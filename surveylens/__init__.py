"""surveylens: labour-force survey analytics on Apache Spark.

Typed loading of survey deliveries, profiling, cleaning (missing incomes,
3-sigma outliers), cohort comparisons by year, area and gender, data
quality checks and streaming ingestion, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
