"""shopstream: real-time e-commerce analytics on Apache Spark.

Daily active devices, revenue, coupon-abuse alerts and searchable sale details,
computed from app logs, a database change stream and a user table.  Every
operator is a DataFrame transformation built from Spark's own functions, and
the same transformations run in batch jobs and in Structured Streaming jobs.
"""

__version__ = "0.1.0"
