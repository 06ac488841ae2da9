"""The streaming jobs run once over the tables of a folder, bounded, with
their output read back.

Each function streams ``<tables>/<topic>.parquet`` (the folder is the
stream's source, filtered to that one file), runs the job until the input
present is processed, and returns what its sinks landed.  Outputs and
checkpoints go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fs
from ferry.functions.avro import USER_SCHEMA
from ferry.functions.text import MINUTE_BUCKET_PATTERN
from ferry.plans import streams
from ferry.plans.csv_topic import TABLE_NAME
from ferry.plans.wordcount import roster_batch_table
from ferry.sinks.batchlog import BatchLog
from ferry.sinks.compaction import merge_minutes, read_merged
from ferry.sinks.files import published_files, read_published, read_rolled_lines, read_sequence_files
from ferry.sources.tables import table_path
from ferry.session import work_dir


def _glob(name: str) -> str:
    return f"{name}.parquet"


def _groups(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "group_offsets"))


def json_field_relay(spark: SparkSession, tables: str) -> DataFrame:
    """Field ``k`` of each JSON record relayed as text; every record of the
    table arrives after the job's start at the latest position."""
    root = work_dir(spark, "json-field-relay")
    streams.run_json_field_relay(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("json_topic"), bounded=True)
    return streams.read_relayed(spark, f"{root}/out")


def avro_offset_replay(spark: SparkSession, tables: str) -> DataFrame:
    root = work_dir(spark, "avro-replay")
    streams.run_avro_replay(spark, tables, f"{root}/out", f"{root}/checkpoint", _groups(spark, tables),
                            _glob("avro_topic"), bounded=True)
    return streams.read_replayed(spark, f"{root}/out", USER_SCHEMA)


def avro_replay_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Records in the replayed range that are no single user datum, with the reason."""
    root = work_dir(spark, "avro-replay")
    streams.run_avro_replay(spark, tables, f"{root}/out", f"{root}/checkpoint", _groups(spark, tables),
                            _glob("avro_topic"), bounded=True)
    return streams.read_rejects(spark, f"{root}/out")


def _hourly_token_run(spark: SparkSession, tables: str) -> str:
    root = work_dir(spark, "hourly-token-parquet")
    streams.run_hourly_token_parquet(spark, tables, f"{root}/out", f"{root}/checkpoint", _groups(spark, tables),
                                     _glob("string_topic"), bounded=True)
    return root


def hourly_token_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Token rows landed in hourly Parquet folders, read back."""
    root = _hourly_token_run(spark, tables)
    return read_published(spark, f"{root}/out", "user string, bucket string").select("bucket", "user")


def minute_landing_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Token rows landed in a folder per minute and merged into hourly folders."""
    root = work_dir(spark, "minute-landing")
    streams.run_hourly_token_parquet(spark, tables, f"{root}/minutes", f"{root}/checkpoint", _groups(spark, tables),
                                     _glob("string_topic"), bounded=True, pattern=MINUTE_BUCKET_PATTERN)
    merge_minutes(spark, f"{root}/minutes", f"{root}/hours")
    return read_merged(spark, f"{root}/hours")


def named_part_files(spark: SparkSession, tables: str) -> DataFrame:
    """The published part files of the hourly landing with their row counts."""
    root = _hourly_token_run(spark, tables)
    rows = read_published(spark, f"{root}/out", "user string, bucket string")
    return rows.groupBy("bucket", "file_name").agg(F.count(F.lit(1)).alias("rows"))


def saved_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition, the position the hourly landing saved for its restart."""
    root = _hourly_token_run(spark, tables)
    starts = streams.saved_starts(spark, f"{root}/checkpoint", lambda: None)
    return streams.saved_positions(spark, f"{root}/out", starts)


def _archive_run(spark: SparkSession, tables: str) -> str:
    root = work_dir(spark, "rolling-archive")
    streams.run_rolling_text_archive(spark, tables, f"{root}/out", f"{root}/checkpoint", _groups(spark, tables),
                                     _glob("string_topic"), bounded=True)
    return root


def rolling_text_archive(spark: SparkSession, tables: str) -> DataFrame:
    root = _archive_run(spark, tables)
    return read_rolled_lines(spark, f"{root}/out").select("bucket", "line")


def rolling_file_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Each rolled file of the archive with its line count and byte size."""
    return rolled_file_sizes(spark, f"{_archive_run(spark, tables)}/out")


def rolled_file_sizes(spark: SparkSession, out: str) -> DataFrame:
    """``(bucket, file_name, lines, bytes)`` of an archive's published files."""
    lines = read_rolled_lines(spark, out)
    counted = lines.groupBy("bucket", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    published = {"/".join(p.rsplit("/", 2)[-2:]) for p in published_files(spark, out)}
    sizes = [(f["path"].rsplit("/", 2)[-2].split("=", 1)[-1], f["name"], f["size"])
             for f in fs.list_files(spark, out, recursive=True)
             if "/".join(f["path"].rsplit("/", 2)[-2:]) in published]
    bytes_df = spark.createDataFrame(sizes, "bucket string, file_name string, bytes bigint")
    return counted.join(bytes_df, ["bucket", "file_name"]).select("bucket", "file_name", "lines", "bytes")


def sequence_file_archive(spark: SparkSession, tables: str) -> DataFrame:
    root = work_dir(spark, "sequence-files")
    streams.run_sequence_file_archive(spark, tables, f"{root}/out", f"{root}/checkpoint", _groups(spark, tables),
                                      _glob("string_topic"), bounded=True)
    return read_sequence_files(spark, f"{root}/out")


def topic_to_database(spark: SparkSession, tables: str) -> DataFrame:
    root = work_dir(spark, "topic-to-database")
    streams.run_topic_to_database(spark, tables, f"{root}/out", f"{root}/checkpoint", _groups(spark, tables),
                                  _glob("string_topic"), bounded=True)
    return streams.read_database_table(spark, f"{root}/out")


def csv_topic_sql(spark: SparkSession, tables: str) -> DataFrame:
    """``SELECT *`` over the CSV topic table as a stream, malformed records
    rejected and reported."""
    root = work_dir(spark, "csv-topic-sql")
    streams.run_csv_topic_sql(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("csv_topic"),
                              on_malformed="reject", bounded=True)
    return BatchLog(spark, f"{root}/out/result").read(
        "src_partition int, src_offset bigint, user_id bigint, item_id bigint")


ORDERS_WITH_NAMES_SQL = f"""
SELECT o.src_partition, o.src_offset, o.user_id, o.item_id, p.name
FROM {TABLE_NAME} o LEFT JOIN people p ON o.user_id = p.id
"""


def csv_orders_with_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each order of the CSV topic, read as a stream, with the names that the roster has for its user."""
    root = work_dir(spark, "csv-orders-with-names")
    roster_batch_table(spark, tables, view_name="people")
    streams.run_csv_topic_sql(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("csv_topic"),
                              query=ORDERS_WITH_NAMES_SQL, on_malformed="reject", bounded=True)
    return BatchLog(spark, f"{root}/out/result").read(
        "src_partition int, src_offset bigint, user_id bigint, item_id bigint, name string")


def parquet_stream_landing(spark: SparkSession, tables: str) -> DataFrame:
    root = work_dir(spark, "parquet-landing")
    streams.run_parquet_landing(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("string_topic"),
                                bounded=True)
    return spark.read.schema("src_partition int, src_offset bigint, timestamp timestamp, text string").parquet(
        f"{root}/out")


def fan_out_relay(spark: SparkSession, tables: str) -> DataFrame:
    root = work_dir(spark, "fan-out")
    streams.run_fan_out_relay(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("string_topic"),
                              bounded=True)
    t = BatchLog(spark, f"{root}/out/topic").read(streams.TOPIC_RECORDS_SCHEMA)
    return t.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                    F.col("value").cast("string").alias("text"))


def string_topic_write(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded texts written to a string topic as UTF-8 values, read back."""
    root = work_dir(spark, "string-topic-write")
    streams.run_topic_relay(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("string_topic"),
                            topic="user-tokens-copy", decode_text=True, bounded=True)
    t = streams.read_file_topic(spark, f"{root}/out")
    return t.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "value")


def timestamp_carry(spark: SparkSession, tables: str) -> DataFrame:
    """JSON records relayed unchanged; each output keeps its input timestamp."""
    root = work_dir(spark, "timestamp-carry")
    streams.run_topic_relay(spark, tables, f"{root}/out", f"{root}/checkpoint", _glob("json_topic"),
                            topic="sensor-json-copy", bounded=True)
    t = streams.read_file_topic(spark, f"{root}/out")
    return t.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                    "timestamp", "value")
