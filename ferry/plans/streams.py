"""The streaming jobs: topic relays, landings and the change-log totals.

Every job reads envelope records as a stream, starts each partition where
its start-position rule says (resolved once at first start and saved beside
the checkpoint, so restarts keep it), de-duplicates repeated captures, and
writes through sinks that are safe to replay.  ``bounded=True`` processes the
input present and stops; otherwise the job runs with a processing-time trigger
that is also its progress-save interval.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fs
from ferry.functions.avro import USER_SCHEMA
from ferry.functions.json import accept_repeated_members, classify_member, member_as_text, parse
from ferry.functions.text import PARQUET_BUCKET_PATTERN, TEXT_BUCKET_PATTERN, hour_bucket, utf8_text
from ferry.operators.tokens import tokenize
from ferry.plans.avro_topic import decode_users, encode_users
from ferry.plans.csv_topic import TABLE_NAME, csv_rejects, register_csv_table
from ferry.sinks.batchlog import BatchLog, drain
from ferry.sinks.console import print_rows
from ferry.sinks.database import KeyedTableSink, write_jdbc_batch
from ferry.sinks.files import write_named_parts, write_rolling_text, write_sequence_files
from ferry.sinks.topic import kafka_writer, to_topic_records
from ferry.sources.envelope import (ENVELOPE_SCHEMA, distinct_records, kafka_reader_options, read_topic,
                                    read_topic_stream)
from ferry.sources.positions import (EARLIEST, KAFKA_EARLIEST, KAFKA_LATEST, LATEST, commits_ahead, group_starts,
                                     latest_starts, offsets_for_timestamp, read_from, specific_starts)
from ferry.streaming.runner import CHECKPOINT_INTERVAL, DATABASE_CHECKPOINT_INTERVAL, start

TOPIC_RECORDS_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, " \
                       "timestamp timestamp, timestampType int"


# ---------------------------------------------------------------- sources and starts

def source_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return read_topic_stream(spark, source, file_glob, max_files_per_trigger)


def source_snapshot(spark: SparkSession, source: str, file_glob: str | None = None) -> DataFrame:
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def saved_starts(spark: SparkSession, checkpoint: str, compute: Callable[[], DataFrame | None]) -> DataFrame | None:
    """Start positions saved at first start and reused by every restart.

    The table is written to a folder of its own, whose name is saved when it
    is complete, so a stop in between leaves nothing that a restart reads.
    """
    named = f"{checkpoint.rstrip('/')}/_starts"
    folder = fs.read_text(spark, named)
    if folder is None:
        starts = compute()
        if starts is None:
            return None
        folder = f"{named}-{uuid.uuid4().hex[:12]}"
        starts.select("topic", "partition", "start_offset").write.parquet(folder)
        fs.write_text(spark, named, folder)
    return spark.read.schema("topic string, partition int, start_offset bigint").parquet(folder)


def start_rule(spark: SparkSession, source: str, file_glob: str | None = None, start: str = LATEST,
               at: dt.datetime | None = None, group_offsets: DataFrame | None = None,
               group_id: str | None = None, policy: str = EARLIEST) -> Callable[[], DataFrame | None]:
    """How a job's first start finds its position: ``earliest``, ``latest``, ``timestamp`` (the first record stamped at
    or after ``at``, else latest) or ``group`` (a consumer group's commit, else what ``policy`` says).

    A partition that appears later is read from the group's commit or else from its first record."""
    def compute() -> DataFrame | None:
        if start == EARLIEST:
            return None
        records = source_snapshot(spark, source, file_glob)
        if start == "group":
            return group_starts(records, group_offsets, group_id, policy).unionByName(
                commits_ahead(records, group_offsets, group_id))
        ends = latest_starts(records)
        if start == LATEST:
            return ends
        found = offsets_for_timestamp(records, at).withColumnRenamed("start_offset", "found")
        return ends.join(found, ["topic", "partition"]).select(
            "topic", "partition", F.coalesce("found", "start_offset").alias("start_offset"))

    if start not in (EARLIEST, LATEST, "timestamp", "group"):
        raise ValueError(f"unknown start position {start!r}")
    return compute


def started(stream: DataFrame, starts: DataFrame | None) -> DataFrame:
    """Distinct records at or after their partition's start.

    A partition without a saved start appeared after the job's first start and
    is read from its first record.
    """
    return distinct_records(stream if starts is None else read_from(stream, starts, "all"))


def job_records(spark: SparkSession, source: str | DataFrame, checkpoint: str, file_glob: str | None = None,
                starts: DataFrame | Callable[[], DataFrame | None] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """What a job reads: distinct records of a topic's folder from where its first start began.

    ``starts`` is a ``start_rule``, or a table of start offsets for who knows them.  ``source`` may also be a stream of
    records from a broker, whose reader has its own start position (``broker_stream``)."""
    if isinstance(source, DataFrame):
        return distinct_records(source)
    first = saved_starts(spark, checkpoint, starts) if callable(starts) else starts
    return started(source_stream(spark, source, file_glob, max_files_per_trigger), first)


def broker_stream(spark: SparkSession, bootstrap_servers: str, topic: str, start: str = "group",
                  at: dt.datetime | None = None, group_offsets: DataFrame | None = None, group_id: str | None = None,
                  policy: str = EARLIEST, offsets: dict[int, int] | None = None) -> DataFrame:
    """Records of a broker's topic through Spark's Kafka source, from the same start positions that ``start_rule`` has.

    The position counts at the first start; after that the checkpoint has its own.  Commits and given ``offsets`` need a
    value for every partition of the topic, so partitions without one are asked for and follow ``policy``."""
    return spark.readStream.format("kafka").options(**broker_options(
        spark, bootstrap_servers, topic, start, at, group_offsets, group_id, policy, offsets)).load()


def broker_options(spark: SparkSession, bootstrap_servers: str, topic: str, start: str, at: dt.datetime | None,
                   group_offsets: DataFrame | None, group_id: str | None, policy: str,
                   offsets: dict[int, int] | None, partitions: list[int] | None = None) -> dict:
    """Reader options for a start position; ``partitions`` are the topic's, looked up on the broker if not given."""
    if start == "timestamp":
        return kafka_reader_options(bootstrap_servers, topic, None, int(at.timestamp() * 1000))
    if start != "group" and not offsets:
        return kafka_reader_options(bootstrap_servers, topic, start)
    if partitions is None:
        one_each = kafka_reader_options(bootstrap_servers, topic, EARLIEST)
        partitions = [r[0] for r in spark.read.format("kafka").options(**one_each).load().select("partition").distinct().collect()]
    chosen = dict.fromkeys(partitions, KAFKA_LATEST if policy == LATEST else KAFKA_EARLIEST)
    if group_offsets is not None:
        own = group_offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        chosen |= {r["partition"]: r["committed_offset"] for r in own.collect() if r["partition"] in chosen}
    chosen |= {p: o for p, o in (offsets or {}).items() if p in chosen}
    return kafka_reader_options(bootstrap_servers, topic, {topic: chosen})


def _positions(batch: DataFrame) -> dict:
    """Next offset per partition after a batch (one value per partition)."""
    rows = batch.groupBy("partition").agg((F.max("offset") + 1).alias("n")).collect()
    return {str(r["partition"]): int(r["n"]) for r in rows}


# ---------------------------------------------------------------- J2: JSON field relay

def run_json_field_relay(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, file_glob: str | None = None,
                         field: str = "k", topic: str = "relayed-k", bounded: bool = False, echo: bool = False,
                         starts: Callable[[], DataFrame | None] | None = None, max_files_per_trigger: int | None = None,
                         after_commit=None):
    """Relay the text of JSON field ``field`` of each record to a string topic,
    keeping record timestamps; rejected records go to ``<out>/rejects`` with
    partition, offset and reason.  ``starts`` is a ``start_rule``; without one
    the relay reads from the earliest record."""
    accept_repeated_members(spark)
    recs = job_records(spark, source, checkpoint, file_glob, starts, max_files_per_trigger)
    text = F.col("value").cast("string")
    shaped = recs.withColumn("_doc", parse(text)).select(
        "partition", "offset", "timestamp", member_as_text(text, field, "_doc").alias("k_text"),
        classify_member(text, field, "_doc").alias("_class"))
    topic_log, reject_log = BatchLog(spark, f"{out}/topic"), BatchLog(spark, f"{out}/rejects")

    def relay(batch: DataFrame, batch_id: int) -> None:
        if topic_log.committed(batch_id):
            drain(batch)
            return
        batch.persist()
        good = batch.filter(F.col("k_text").isNotNull())
        rejected = batch.filter(F.col("k_text").isNull()).select(
            F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
            F.when(F.col("_class") == "missing", F.lit("missing_k")).otherwise(F.col("_class")).alias("reason"))
        if echo:
            print_rows(good.select("k_text"))
        reject_log.write(rejected, batch_id)
        topic_log.write(to_topic_records(good, topic, F.encode("k_text", "UTF-8")), batch_id)
        batch.unpersist()
        if after_commit:
            after_commit(batch_id)

    return start(shaped.writeStream.foreachBatch(relay), checkpoint, bounded, CHECKPOINT_INTERVAL, None)


def relayed_field(records: DataFrame, field: str, topic: str) -> DataFrame:
    """Envelope rows of a field relay: the field's text for ``topic``, and for ``<topic>-rejects`` the reason why a
    record has none."""
    text = F.col("value").cast("string")
    shaped = records.withColumn("_doc", parse(text)).select(
        "partition", "offset", "timestamp", member_as_text(text, field, "_doc").alias("_text"),
        classify_member(text, field, "_doc").alias("_class"))
    target = F.when(F.col("_text").isNull(), f"{topic}-rejects").otherwise(topic)
    reason = F.when(F.col("_class") == "missing", f"missing_{field}").otherwise(F.col("_class"))
    return to_topic_records(shaped, target, F.encode(F.coalesce("_text", reason), "UTF-8"))


def run_broker_json_relay(spark: SparkSession, bootstrap_servers: str, source_topic: str, topic: str, checkpoint: str,
                          field: str = "k", starting_offsets: str | dict | None = LATEST,
                          starting_timestamp_ms: int | None = None, bounded: bool = False):
    """The field relay between two topics of a message broker, through Spark's Kafka source and sink (at least once).

    The source keeps its positions in the checkpoint; ``starting_offsets`` counts at first start only."""
    accept_repeated_members(spark)
    options = kafka_reader_options(bootstrap_servers, source_topic, starting_offsets, starting_timestamp_ms)
    records = spark.readStream.format("kafka").options(**options).load()
    return start(kafka_writer(relayed_field(records, field, topic), bootstrap_servers), checkpoint, bounded)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Records that a relay or replay could not pass on, with position and reason."""
    return BatchLog(spark, f"{out}/rejects").read("src_partition int, src_offset bigint, reason string")


def read_relayed(spark: SparkSession, out: str) -> DataFrame:
    """Relayed records read back: src_partition, src_offset, timestamp, value text."""
    t = BatchLog(spark, f"{out}/topic").read(TOPIC_RECORDS_SCHEMA)
    return t.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "timestamp",
                    F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- J3: Avro replay

def run_avro_replay(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                    group_offsets: DataFrame | None = None,
                    file_glob: str | None = None, offsets: dict[int, int] | None = None,
                    group_id: str = "avro-replay", schema_json: str = USER_SCHEMA, topic: str = "user-avro-replay",
                    bounded: bool = False, echo: bool = False):
    """Replay an Avro topic from given offsets (others from the group's
    position), decode each datum and write it again to another topic."""
    offsets = {0: 348} if offsets is None else offsets

    def compute():
        snap = source_snapshot(spark, source, file_glob)
        fallback = group_starts(snap, group_offsets, group_id, EARLIEST)
        return specific_starts(snap, offsets, fallback).unionByName(commits_ahead(snap, group_offsets, group_id, offsets))

    recs = job_records(spark, source, checkpoint, file_glob, compute)
    decoded = decode_users(recs, schema_json)
    topic_log, reject_log = BatchLog(spark, f"{out}/topic"), BatchLog(spark, f"{out}/rejects")

    def replay(batch: DataFrame, batch_id: int) -> None:
        if topic_log.committed(batch_id):
            drain(batch)
            return
        batch.persist()
        good = batch.filter(F.col("reject_reason").isNull())
        if echo:
            print_rows(good.select("src_partition", "src_offset", "name", "age", "idno"))
        reject_log.write(batch.filter(F.col("reject_reason").isNotNull())
                         .select("src_partition", "src_offset", F.col("reject_reason").alias("reason")), batch_id)
        encoded = encode_users(good.select(F.col("src_partition").alias("partition"),
                                           F.col("src_offset").alias("offset"), "timestamp", "name", "age", "idno"),
                               schema_json)
        topic_log.write(to_topic_records(encoded, topic, F.col("value")), batch_id)
        batch.unpersist()

    return start(decoded.writeStream.foreachBatch(replay), checkpoint, bounded, CHECKPOINT_INTERVAL, None)


def read_replayed(spark: SparkSession, out: str, schema_json: str = USER_SCHEMA) -> DataFrame:
    """The replayed topic read back and decoded again."""
    t = BatchLog(spark, f"{out}/topic").read(TOPIC_RECORDS_SCHEMA)
    decoded = decode_users(t, schema_json)
    return decoded.join(t.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                                 "value"), ["src_partition", "src_offset"]) \
        .select("src_partition", "src_offset", "timestamp", "name", "age", "idno", "value")


# ---------------------------------------------------------------- J4: hourly token Parquet

def token_rows(recs: DataFrame, pattern: str = PARQUET_BUCKET_PATTERN) -> DataFrame:
    """One ``(bucket, user)`` row per comma token of each non-null value."""
    texts = recs.filter(F.col("value").isNotNull()).select(
        "partition", "offset", hour_bucket("timestamp", pattern).alias("bucket"),
        utf8_text("value").alias("text"))
    return tokenize(texts, "text", ",", keep=["partition", "offset", "bucket"], token_col="user")


def run_hourly_token_parquet(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                             group_offsets: DataFrame | None = None,
                             file_glob: str | None = None, group_id: str = "tokens-parquet",
                             prefix: str = "prefix", suffix: str = ".ext", bounded: bool = False,
                             echo: bool = False, starts: DataFrame | Callable | None = None,
                             max_files_per_trigger: int | None = None, after_commit=None,
                             pattern: str = PARQUET_BUCKET_PATTERN):
    """Split values into user rows and land them as Parquet in a folder per
    hour (or what ``pattern`` makes of the record time), with named part files
    published at each completed batch."""
    starts = start_rule(spark, source, file_glob, "group", None, group_offsets, group_id) if starts is None else starts
    recs = job_records(spark, source, checkpoint, file_glob, starts, max_files_per_trigger)
    recs = recs.select("partition", "offset", "timestamp", "value")
    positions = BatchLog(spark, f"{out}/_positions")

    def land(batch: DataFrame, batch_id: int) -> None:
        if positions.committed(batch_id):
            drain(batch)
            return
        batch.persist()
        rows = token_rows(batch, pattern)
        if echo:
            print_rows(rows.select("bucket", "user"))
        write_named_parts(rows, batch_id, out, prefix, suffix, source_cols=("partition", "offset"))
        positions.commit(batch_id, {"positions": _positions(batch)})
        batch.unpersist()
        if after_commit:
            after_commit(batch_id)

    return start(recs.writeStream.foreachBatch(land), checkpoint, bounded, CHECKPOINT_INTERVAL, None)


def saved_positions(spark: SparkSession, out: str, starts: DataFrame) -> DataFrame:
    """Next offset per partition: one past the last offset landed, or the
    partition's start when nothing was landed from it."""
    landed: dict = {}
    for e in BatchLog(spark, f"{out}/_positions").entries():
        for p, n in e.get("positions", {}).items():
            landed[int(p)] = max(landed.get(int(p), 0), int(n))
    rows = spark.createDataFrame(list(landed.items()) or [], "partition int, landed bigint")
    return (starts.join(rows, "partition", "left")
            .select("partition", F.greatest("start_offset", F.coalesce("landed", F.lit(0))).alias("next_offset")))


# ---------------------------------------------------------------- J5: rolling text archive

def run_rolling_text_archive(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                             group_offsets: DataFrame | None = None,
                             file_glob: str | None = None, group_id: str = "tokens-archive",
                             prefix: str = "archive", suffix: str = ".txt", bounded: bool = False,
                             echo: bool = False, starts: DataFrame | Callable | None = None):
    """Archive each record's text as one line in hourly folders, files rolled
    by size (and by the trigger for age and idle time)."""
    starts = start_rule(spark, source, file_glob, "group", None, group_offsets, group_id) if starts is None else starts
    recs = job_records(spark, source, checkpoint, file_glob, starts)
    lines = recs.filter(F.col("value").isNotNull()).select(
        hour_bucket("timestamp", TEXT_BUCKET_PATTERN).alias("bucket"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), utf8_text("value").alias("text"))

    def archive(batch: DataFrame, batch_id: int) -> None:
        if echo:
            print_rows(batch.select("text"))
        write_rolling_text(batch, batch_id, out, prefix=prefix, suffix=suffix)

    return start(lines.writeStream.foreachBatch(archive), checkpoint, bounded, CHECKPOINT_INTERVAL, None)


# ---------------------------------------------------------------- J6: SequenceFiles

def run_sequence_file_archive(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                              group_offsets: DataFrame | None = None,
                              file_glob: str | None = None, group_id: str = "tokens-seqfile",
                              prefix: str = "prefix", suffix: str = ".ext", bounded: bool = False,
                              echo: bool = False, starts: DataFrame | Callable | None = None):
    """Land each record's text as a (null key, text value) SequenceFile pair."""
    starts = start_rule(spark, source, file_glob, "group", None, group_offsets, group_id) if starts is None else starts
    recs = job_records(spark, source, checkpoint, file_glob, starts)
    texts = recs.filter(F.col("value").isNotNull()).select(utf8_text("value").alias("value"))

    def land(batch: DataFrame, batch_id: int) -> None:
        if echo:
            print_rows(batch)
        write_sequence_files(batch, batch_id, out, prefix=prefix, suffix=suffix)

    return start(texts.writeStream.foreachBatch(land), checkpoint, bounded, CHECKPOINT_INTERVAL, None)


# ---------------------------------------------------------------- J7: database landing

def run_topic_to_database(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                          group_offsets: DataFrame | None = None,
                          file_glob: str | None = None, group_id: str = "tokens-db", jdbc_url: str | None = None,
                          jdbc_table: str | None = None, jdbc_properties: dict | None = None, bounded: bool = False,
                          echo: bool = False, starts: DataFrame | Callable | None = None,
                          max_files_per_trigger: int | None = None, after_commit=None):
    """Insert each record's text into a database table in write batches of
    101, every record once.  Without ``jdbc_url`` the table is kept under
    ``out`` on the file system.  The group has no reset policy, so partitions
    without a usable commit start at their end (latest)."""
    if starts is None:
        starts = start_rule(spark, source, file_glob, "group", None, group_offsets, group_id, LATEST)
    recs = job_records(spark, source, checkpoint, file_glob, starts, max_files_per_trigger)
    rows = recs.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                       utf8_text("value").alias("value"))
    table = KeyedTableSink(spark, out)

    def land(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartition("src_partition").sortWithinPartitions("src_partition", "src_offset")
        if echo:
            print_rows(ordered.select("value"))
        if jdbc_url:
            write_jdbc_batch(ordered, batch_id, jdbc_url, jdbc_table, ["src_partition", "src_offset"], jdbc_properties)
        else:
            table.write(ordered, batch_id)
        if after_commit:
            after_commit(batch_id)

    return start(rows.writeStream.foreachBatch(land), checkpoint, bounded, DATABASE_CHECKPOINT_INTERVAL, None)


def read_database_table(spark: SparkSession, out: str) -> DataFrame:
    return KeyedTableSink(spark, out).read("src_partition int, src_offset bigint, value string")


# ---------------------------------------------------------------- J8: SQL over the CSV topic

def run_csv_topic_sql(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
                      query: str | None = None, on_malformed: str = "fail", bounded: bool = False,
                      echo: bool = False):
    """Register the CSV topic (from the earliest offset) as a streaming table,
    run SQL over it and land the result as Parquet; rejects (when chosen) go
    to ``<out>/rejects`` with partition, offset and text."""
    recs = distinct_records(source_stream(spark, source, file_glob))
    register_csv_table(spark, recs, TABLE_NAME, on_malformed)
    result = spark.sql(query or f"SELECT src_partition, src_offset, user_id, item_id FROM {TABLE_NAME}")
    log = BatchLog(spark, f"{out}/result")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if echo:
            print_rows(batch)
        log.write(batch, batch_id)
        batch.unpersist()

    q = start(result.writeStream.foreachBatch(land), f"{checkpoint}/result", bounded)
    if on_malformed == "reject":
        start(csv_rejects(recs).writeStream.format("parquet").option("path", f"{out}/rejects"),
              f"{checkpoint}/rejects", bounded)
    return q


# ---------------------------------------------------------------- landings and relays

def run_parquet_landing(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
                        bounded: bool = False):
    """Land decoded records as Parquet through Spark's file sink, whose files
    become visible only with the batch's commit."""
    recs = distinct_records(source_stream(spark, source, file_glob))
    rows = recs.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                       "timestamp", utf8_text("value").alias("text"))
    return start(rows.writeStream.format("parquet").option("path", out), checkpoint, bounded)


def run_fan_out_relay(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
                      topic: str = "user-tokens-text", bounded: bool = False, echo: bool = True):
    """One decoded stream to two sinks: each batch is computed once
    (persisted), printed, and written to a topic; both are replay-safe."""
    recs = distinct_records(source_stream(spark, source, file_glob)).filter(F.col("value").isNotNull())
    texts = recs.select("partition", "offset", "timestamp", utf8_text("value").alias("text"))
    topic_log = BatchLog(spark, f"{out}/topic")

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        if topic_log.committed(batch_id):
            drain(batch)
            return
        batch.persist()
        if echo:
            print_rows(batch.select("partition", "offset", "text"))
        topic_log.write(to_topic_records(batch, topic, F.encode("text", "UTF-8")), batch_id)
        batch.unpersist()

    return start(texts.writeStream.foreachBatch(fan_out), checkpoint, bounded)


def run_topic_relay(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
                    topic: str = "relay", decode_text: bool = False, bounded: bool = False):
    """Relay every record with a value to another topic, keeping its
    timestamp; with ``decode_text`` the value is re-encoded from its UTF-8
    text (invalid bytes replaced)."""
    recs = distinct_records(source_stream(spark, source, file_glob)).filter(F.col("value").isNotNull())
    value = F.encode(utf8_text("value"), "UTF-8") if decode_text else F.col("value")
    out_records = to_topic_records(recs, topic, value)
    return start(out_records.writeStream.format("parquet").option("path", out), checkpoint, bounded)


def read_file_topic(spark: SparkSession, path: str) -> DataFrame:
    return read_topic(spark, path)
