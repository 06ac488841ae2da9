"""ferry: stream ingestion and analytics on Spark.

Read partitioned topic records (or text files and database change logs), decode
them into typed tables, tokenize, aggregate and query them, and land the results
in topics, time-bucketed Parquet, rolling text files, SequenceFiles and JDBC
tables with checkpointed restarts.

Every transform is a function from DataFrame to DataFrame that works the same on
a batch and a streaming DataFrame wherever Spark allows it; sources return
DataFrames and streaming sinks return a ``StreamingQuery``.
"""

__version__ = "0.1.0"
