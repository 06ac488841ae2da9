"""Merging many small landed files into fewer large ones.

A landing with a folder per minute leaves thousands of small files.  A merge
takes the batches that landed since the last one, writes their rows into hourly
folders with files of about ``MERGED_BYTES``, and commits a marker last.  Readers
take only what markers name, so a stopped merge is invisible and is done again,
and a merge without new batches changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sinks.batchlog import BatchLog

MERGED_BYTES = 16 << 20
_FILE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _hour(minute: str) -> Column:
    return F.regexp_replace(F.substring(minute, 1, 13), "-", "")


def merge_minutes(spark: SparkSession, landed: str, out: str, after_write=None) -> bool:
    """Merge minute folders (``yyyy-MM-dd-HH-mm``) into hourly ones (``yyyyMMddHH``); False when nothing is new."""
    log = BatchLog(spark, out)
    merged = log.last()
    new = [e for e in BatchLog(spark, landed).entries() if merged is None or e["batch_id"] > merged["batch_id"]]
    files = [path for e in new for path in e["files"]]
    if not files:
        return False
    rows = spark.read.schema("user string, bucket string").option("basePath", landed).parquet(*files)
    rows = rows.select(_hour("bucket").alias("bucket"), F.col("bucket").alias("minute"), "user")
    folder = log.new_folder(new[-1]["batch_id"], "_merged")
    before = spark.conf.get(_FILE_SIZE)
    spark.conf.set(_FILE_SIZE, str(MERGED_BYTES))
    try:
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    finally:
        spark.conf.set(_FILE_SIZE, before)
    if after_write:
        after_write()
    log.commit(new[-1]["batch_id"], {"data": folder})
    return True


def read_merged(spark: SparkSession, out: str) -> DataFrame:
    """``(bucket, minute, user)`` of all merged batches."""
    folders = [entry["data"] for entry in BatchLog(spark, out).entries()]
    if not folders:
        return spark.createDataFrame([], "bucket string, minute string, user string")
    # Folder names of several merges don't form one partitioned table; the minute gives the hour.
    rows = spark.read.schema("minute string, user string").option("recursiveFileLookup", "true").parquet(*folders)
    return rows.select(_hour("minute").alias("bucket"), "minute", "user")
