"""Spark-native processing of public-procurement notices.

The library turns raw scraped listings, inbox JSON files, logs and a relational
notice store into typed notices, client feeds and operational reports.  Every job
is a plain function from DataFrames to DataFrames so that Catalyst can prune,
push down and re-plan it; the ``*_job(spark, root)`` helpers read the Parquet
tables under ``root`` and apply the job with its default parameters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
