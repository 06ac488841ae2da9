"""Starting streaming queries: unbounded with a processing-time trigger, or
bounded (process what is there, then stop) for backfills and tests.

Progress is saved to ``checkpointLocation`` with every micro-batch, so the
trigger interval is the save interval; a restarted query on the same
checkpoint continues from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Default save intervals: topic and file jobs, and the database job.
CHECKPOINT_INTERVAL = "5 seconds"
DATABASE_CHECKPOINT_INTERVAL = "50 seconds"


def start(writer: DataStreamWriter, checkpoint: str, bounded: bool = False,
          interval: str = CHECKPOINT_INTERVAL, name: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; a bounded one processes all available input and stops.

    A stateful query fixes its number of state partitions (its shuffle
    partitions) when it first starts, and keeps it for the life of the
    checkpoint.  It is ``state_partitions``, else the session's setting
    ``spark.ferry.statePartitions``, else the cluster's parallelism at that
    moment; where executors come and go, set it.  It holds for this query only:
    the stream runs on a copy of the session taken at start, so the session
    itself is left as it was.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)
    spark = writer._spark
    chosen = state_partitions or spark.conf.get("spark.ferry.statePartitions", None)
    partitions = int(chosen or max(1, spark.sparkContext.defaultParallelism))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if bounded:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
