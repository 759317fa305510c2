"""pubflow: bibliographic analytics on Apache Spark.

The library turns a raw XML publication dump into typed paper tables,
tags conference papers with research areas, merges curated area changes
by key, and answers questions about authors, venues, decades and
co-authorship. Every job is a function from DataFrames to a DataFrame,
built from Spark's own operators so that Catalyst plans it and the work
scales with the cluster.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming", "jobs"]
