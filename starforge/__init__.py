"""starforge: batch and streaming ETL on Spark.

Turns raw music-streaming activity (song catalogue JSON, activity-log JSON,
daily event CSV files) and border-arrival extracts (decoded arrival records,
city census CSV, SAS ``proc format`` label text) into query-ready tables:
a listening star schema, three query-specific keyed serving tables and an
arrivals star, with merge policies, partitioned layouts and quality gates.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["session", "specs", "sources", "functions", "operators", "plans", "streaming"]
