"""tidemark: user-activity analytics for an online content community, on Spark.

The package turns delimited landing files and topic messages into typed detail
tables, builds one profile per active user, archives and deletes expired
activity, reports on engagement and data quality, and ranks article
recommendations. Every job is a lazy DataFrame plan; I/O sits at the edges.
"""

__all__ = ["schemas", "catalog"]
