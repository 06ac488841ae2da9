"""As-of lookups: for each row, the best of what its key had up to that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 600


def largest_so_far(rows: DataFrame, key: str, time: str, value: str, out: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``rows`` with the largest ``value`` of their key up to and at their time (null if there is none).

    Rows are sorted within a key and a chunk of time, and each chunk goes on from the largest value of the earlier ones,
    so no task holds all rows of a busy key.  ``value`` may be a struct; rows to look up for have none.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.unix_seconds(F.col(time)) / chunk_seconds))
    best = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_best"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    best = best.select(key, "_chunk", F.max("_best").over(earlier).alias("_before"))
    own = Window.partitionBy(key, "_chunk").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = chunked.withColumn("_own", F.max(value).over(own)).join(best, [key, "_chunk"])
    return found.withColumn(out, F.greatest("_own", "_before")).drop("_chunk", "_own", "_before")
