"""Topic records in the fixed envelope schema of Spark's Kafka source.

``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``.  ``(topic, partition, offset)``
identifies a record; order exists only within a partition.

Where a broker is reachable, ``kafka_reader_options`` builds the reader
options and Spark's Kafka source yields this schema directly.  Everywhere
else the same records come from Parquet files of envelopes, read batch or as a
stream, so every operator downstream takes a DataFrame of envelopes whatever
transport produced it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferry.streaming.captures import first_captures

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of envelope Parquet files at ``path`` with the fixed schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of envelope Parquet files landing in ``folder``.

    New files are picked up as they appear; each file is read once and the
    stream's checkpoint remembers which were read.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_records(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``, keeping ``cols`` (default:
    all columns).

    The capture is at-least-once and a repeated record is an identical row, so
    grouping on the kept columns themselves removes repeats: the work stays in
    a hash aggregate with a map-side partial step (payloads in an aggregate
    buffer would force a sort-based one), and only the kept columns are read.
    The shuffle is on the record's columns, which spreads evenly even when one
    message key dominates.  On a stream, state holds one bit per offset.
    """
    wanted = {*RECORD_ID, *(cols if cols is not None else df.columns)}
    keep = [c for c in df.columns if c in wanted]
    if df.isStreaming:
        return first_captures(df.select(*keep))
    return df.select(*keep).distinct()


def kafka_reader_options(bootstrap_servers: str, topic: str, starting_offsets: str | dict | None = None,
                         starting_timestamp_ms: int | None = None, extra: dict | None = None) -> dict:
    """Options for ``spark.read/readStream.format("kafka")``.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a per-partition map
    ``{topic: {partition: offset}}`` in which -2 means earliest and -1 latest.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "failOnDataLoss": "true"}
    if isinstance(starting_offsets, dict):
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()})
    elif starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    opts.update(extra or {})
    return opts
