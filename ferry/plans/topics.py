"""Batch queries over topic records: decoding, tokens, start positions,
per-partition statistics, skew and size profiles.

Each query reads envelope tables ``<tables>/<name>.parquet`` and counts a
record once per ``(topic, partition, offset)``: captures are at-least-once
and a repeat is an identical row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.json import accept_repeated_members, classify_member, minified, parse
from ferry.functions.text import PARQUET_BUCKET_PATTERN, TEXT_BUCKET_PATTERN, hour_bucket, utf8_text
from ferry.operators.ordinal import global_ordinals, running_max_before
from ferry.operators.repartitioned import repartition_topic
from ferry.operators.tokens import tokenize
from ferry.session import checkpoint_root, work_dir
from ferry.sinks.topic import to_topic_records
from ferry.sources.envelope import distinct_records, read_topic
from ferry.sources.positions import (EARLIEST, LATEST, group_starts, offsets_for_timestamp as _offsets_at,
                                     read_from, resolve_group_starts, specific_starts)
from ferry.sources.tables import table_path

TOPIC_TABLES = ["string_topic", "json_topic", "avro_topic", "csv_topic"]
# Reset policy of each consumer group when its commit is unusable: the shared
# consumer settings reset to earliest; the database job sets none, so Kafka's
# default (latest) applies to it.
GROUP_RESET_POLICY = {"tokens-db": LATEST}
# Cut-off time used by the timestamp start and the as-of queries.
CUTOFF = dt.datetime(2026, 3, 5, 0, 0, tzinfo=dt.timezone.utc)
WINDOW_SIZE = 100
GROWN_PARTITIONS = 24  # twice those of the token topic
LAG_CHUNK = 1 << 16  # offsets whose records are counted together
HEAVY_HITTER_SHARE = 0.005


def topic(spark: SparkSession, tables: str, name: str = "string_topic") -> DataFrame:
    return read_topic(spark, table_path(tables, name))


def all_topics(spark: SparkSession, tables: str, names: list[str] | None = None) -> DataFrame:
    return reduce(DataFrame.unionByName, [topic(spark, tables, n) for n in (names or TOPIC_TABLES)])


def src_cols(*extra):
    return [F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), *extra]


# ---------------------------------------------------------------- records

def record_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per record, all seven envelope columns unchanged."""
    return distinct_records(topic(spark, tables))


def topic_repartition(spark: SparkSession, tables: str) -> DataFrame:
    """The token topic copied into one with twice its partitions, each key in
    one partition and in order; one row per record with its new and old place.

    The copy is a folder of envelopes that any job can take as its topic.
    """
    root = work_dir(spark, "topic-repartition")
    repartition_topic(distinct_records(topic(spark, tables)), GROWN_PARTITIONS).write.parquet(f"{root}/places")
    placed = spark.read.parquet(f"{root}/places")
    to_topic_records(placed, f"user-tokens-{GROWN_PARTITIONS}", F.col("value"), F.col("key")).write.parquet(f"{root}/topic")
    return placed.select("partition", "offset", "src_partition", "src_offset", "key", "value", "timestamp")


def string_value_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's value as UTF-8 text (invalid bytes replaced), with position."""
    recs = distinct_records(topic(spark, tables), ["timestamp", "value"])
    return recs.select(*src_cols("timestamp", utf8_text("value").alias("text")))


def value_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per comma token of each value, with its 1-based place."""
    recs = distinct_records(topic(spark, tables), ["value"]).select(*src_cols(utf8_text("value").alias("text")))
    return tokenize(recs, "text", ",", keep=["src_partition", "src_offset"], pos_col="pos")


def _bucket_tokens(spark: SparkSession, tables: str) -> DataFrame:
    recs = distinct_records(topic(spark, tables), ["timestamp", "value"])
    recs = recs.select(hour_bucket("timestamp").alias("bucket"), utf8_text("value").alias("text"))
    return tokenize(recs, "text", ",", keep=["bucket"], token_col="user")


def hourly_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each comma token per hourly bucket of record time."""
    return _bucket_tokens(spark, tables).groupBy("bucket", "user").agg(F.count(F.lit(1)).alias("n"))


def top_users_per_hour(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty tokens of each hourly bucket.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per bucket.
    """
    counts = hourly_token_counts(spark, tables).filter(F.col("user") != "")
    w = Window.partitionBy("bucket").orderBy(F.col("n").desc(), F.col("user").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("bucket", F.col("rank").cast("int"), "user", "n")


def distinct_users_per_hour_approx(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tokens per hourly bucket from mergeable HLL sketches.

    Small sets are held exactly in the sketch's coupon mode; with ``lg_k`` 14
    the relative standard error above that is about 0.8%.  The sketch skips
    empty input, so each token enters as its UTF-8 bytes behind a one-byte
    prefix and the empty token is counted like any other.
    """
    toks = _bucket_tokens(spark, tables)
    item = F.concat(F.lit(b"\x01"), F.encode("user", "UTF-8"))
    return toks.groupBy("bucket").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).cast("bigint").alias("users"))


def heavy_hitter_tokens(spark: SparkSession, tables: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tokens that each make up at least ``share`` of all tokens, with counts.

    Counts are exact: a grouped count with a map-side partial aggregate ships
    at most one row per token and task.  The counts are checkpointed once, so
    the total (a scalar subquery) reads that table instead of the records.
    """
    checkpoint_root(spark)
    recs = distinct_records(topic(spark, tables), ["value"]).select(utf8_text("value").alias("text"))
    counts = tokenize(recs, "text", ",").groupBy("token").agg(F.count(F.lit(1)).alias("n_est"))
    counts = counts.checkpoint(eager=True)
    total = counts.select(F.sum("n_est")).scalar()
    return counts.filter(F.col("n_est") >= total * F.lit(share)).select("token", "n_est")


def hot_key_share(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Message keys holding at least ``min_share`` of a topic's records.

    Counting per (key, partition) first keeps a hot key from landing in one
    task: the partial aggregate collapses it before the shuffle.  Per-key
    counts are checkpointed once and the total is read from them.
    """
    checkpoint_root(spark)
    recs = distinct_records(topic(spark, tables), ["key"])
    per_part = recs.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_part.groupBy("key").agg(F.sum("_n").alias("records"),
                                          F.count(F.lit(1)).cast("int").alias("partitions"))
    per_key = per_key.checkpoint(eager=True)
    total = per_key.select(F.sum("records")).scalar()
    share = (F.col("records") / total).cast("double")
    return per_key.select("key", "records", share.alias("share"), "partitions").filter(F.col("share") >= min_share)


def count_window_batches(spark: SparkSession, tables: str, size: int = WINDOW_SIZE) -> DataFrame:
    """Tumbling windows of ``size`` records in (timestamp, partition, offset)
    order; only full windows fire."""
    recs = with_token_count(topic(spark, tables)).select("topic", "partition", "offset", "timestamp", "tokens")
    # Repeated captures are identical rows: they are removed inside the range layout.
    numbered = global_ordinals(recs, ["timestamp", "partition", "offset"], deduplicate=True)
    return summarize_count_windows(numbered, size)


def with_token_count(records: DataFrame) -> DataFrame:
    """``records`` with ``tokens``, the number of comma tokens of the value (none for null)."""
    count = F.when(F.col("value").isNotNull(), F.size(F.split(utf8_text("value"), ",", -1))).otherwise(0)
    return records.withColumn("tokens", count)


def summarize_count_windows(numbered: DataFrame, size: int = WINDOW_SIZE, base: int = 0) -> DataFrame:
    """Full windows of ``size`` consecutive ordinals: window_id, first_ts,
    last_ts and the sum of ``tokens``."""
    w = numbered.select(F.floor((F.col("ordinal") + base) / size).cast("bigint").alias("window_id"),
                        "timestamp", F.col("tokens").alias("_t"))
    agg = w.groupBy("window_id").agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("first_ts"),
                                     F.max("timestamp").alias("last_ts"), F.sum("_t").cast("bigint").alias("tokens"))
    return agg.filter(F.col("_n") == size).select("window_id", "first_ts", "last_ts", "tokens")


def hourly_bucket_assign(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write each record into one folder per hour for both folder patterns and
    report records per folder, reading folder names back as text."""
    out = out or work_dir(spark, "hourly-buckets")
    recs = distinct_records(topic(spark, tables), ["timestamp"]).select("partition", "offset", "timestamp").persist()
    parts = []
    for label, pattern in (("parquet", PARQUET_BUCKET_PATTERN), ("text", TEXT_BUCKET_PATTERN)):
        path = f"{out}/{label}"
        # Rebalancing brings an hour's rows together, and splits an hour that is too large for one task.
        (recs.select("partition", "offset", hour_bucket("timestamp", pattern).alias("bucket")).hint("rebalance", "bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(path))
        back = spark.read.schema("partition int, offset bigint, bucket string").parquet(path)
        parts.append(back.groupBy("bucket").agg(F.count(F.lit(1)).alias("records"))
                     .select(F.lit(pattern).alias("pattern"), "bucket", "records"))
    recs.unpersist()
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- positions

def start_earliest(spark: SparkSession, tables: str) -> DataFrame:
    """Every retained record, whatever its timestamp."""
    recs = distinct_records(topic(spark, tables), ["timestamp"])
    return recs.select(*src_cols("timestamp"))


def start_group_offsets(spark: SparkSession, tables: str, group_id: str = "tokens-archive") -> DataFrame:
    """Records from a consumer group's usable commits, else from the earliest."""
    raw = topic(spark, tables)
    starts = group_starts(raw, spark.read.parquet(table_path(tables, "group_offsets")), group_id, EARLIEST)
    return read_from(distinct_records(raw, ["timestamp"]), starts).select(*src_cols("timestamp"))


def start_specific_offsets(spark: SparkSession, tables: str, offsets: dict[int, int] | None = None,
                           group_id: str = "avro-replay") -> DataFrame:
    """Records from given per-partition offsets; unlisted partitions start at
    the group's position."""
    offsets = {0: 348} if offsets is None else offsets
    raw = topic(spark, tables, "avro_topic")
    fallback = group_starts(raw, spark.read.parquet(table_path(tables, "group_offsets")), group_id, EARLIEST)
    starts = specific_starts(raw, offsets, fallback)
    return read_from(distinct_records(raw, ["timestamp"]), starts).select(*src_cols("timestamp"))


def offsets_for_timestamp(spark: SparkSession, tables: str, at: dt.datetime = CUTOFF) -> DataFrame:
    """Per partition, the first offset stamped at or after ``at``."""
    return _offsets_at(topic(spark, tables, "json_topic"), at).select("partition", "start_offset")


def start_from_timestamp(spark: SparkSession, tables: str, at: dt.datetime = CUTOFF) -> DataFrame:
    """Records from each partition's first offset stamped at or after ``at``;
    later offsets with older stamps are read too."""
    raw = topic(spark, tables, "json_topic")
    starts = _offsets_at(raw, at).filter(F.col("start_offset").isNotNull())
    return read_from(distinct_records(raw, ["timestamp"]), starts).select(*src_cols("timestamp"))


def resolved_start_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Start offset of every group on every partition of its topic."""
    return resolve_group_starts(all_topics(spark, tables), spark.read.parquet(table_path(tables, "group_offsets")),
                                GROUP_RESET_POLICY, EARLIEST)


def consumer_lag(spark: SparkSession, tables: str, chunk: int = LAG_CHUNK) -> DataFrame:
    """Records each group has left to read per partition.

    Records are counted once per chunk of offsets, whatever the number of groups.  A group's lag is the sum of the
    chunks after its start, and only in the chunk that holds the start are single records compared with it.
    """
    recs = distinct_records(all_topics(spark, tables), []).withColumn("chunk", F.floor(F.col("offset") / chunk))
    starts = resolve_group_starts(all_topics(spark, tables), spark.read.parquet(table_path(tables, "group_offsets")),
                                  GROUP_RESET_POLICY, EARLIEST)
    starts = starts.select("group_id", "topic", "partition", "start_offset").withColumn(
        "chunk", F.floor(F.col("start_offset") / chunk))
    key = ["group_id", "topic", "partition"]
    chunks = recs.groupBy("topic", "partition", "chunk").agg(F.count(F.lit(1)).alias("n"))
    later = chunks.join(starts.withColumnRenamed("chunk", "first"), ["topic", "partition"]).filter(F.col("chunk") > F.col("first"))
    # One start per group and partition, so a copy on every executor is small.
    same = recs.join(F.broadcast(starts), ["topic", "partition", "chunk"]).filter(F.col("offset") >= F.col("start_offset"))
    left = later.select(*key, "n").unionByName(same.select(*key, F.lit(1).cast("bigint").alias("n")))
    left = left.groupBy(*key).agg(F.sum("n").alias("lag"))
    return starts.join(left, key, "left").select(*key, "start_offset", F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"))


# ---------------------------------------------------------------- statistics

def partition_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """First and last offset, distinct records and missing positions per partition."""
    recs = distinct_records(all_topics(spark, tables), [])
    agg = recs.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"),
                                                 F.max("offset").alias("last_offset"),
                                                 F.count(F.lit(1)).alias("records"))
    return agg.withColumn("gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))


def late_record_report(spark: SparkSession, tables: str, chunk: int | None = None) -> DataFrame:
    """Out-of-order timestamps per partition: a record is late when a lower
    offset carries a later timestamp."""
    recs = all_topics(spark, tables).select("topic", "partition", "offset",
                                            F.unix_micros("timestamp").alias("ts_us"))
    kw = {"chunk": chunk} if chunk else {}
    # Repeated captures are identical rows; they are removed within the chunk layout (one shuffle).
    marked = running_max_before(recs, "ts_us", deduplicate=True, **kw)
    lateness = F.when(F.col("max_before") > F.col("ts_us"), F.col("max_before") - F.col("ts_us"))
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(lateness).alias("late"),
        F.coalesce(F.max(lateness) / F.lit(1e6), F.lit(0.0)).cast("double").alias("max_lateness_s"))


def hourly_topic_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Records, tombstones and payload bytes per topic and hour of record time."""
    # Repeats are identical rows, so a payload's size stands for the payload in the shuffle.
    sized = all_topics(spark, tables).withColumn("size", F.octet_length("value"))
    recs = distinct_records(sized, ["timestamp", "size"])
    return recs.groupBy("topic", hour_bucket("timestamp").alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"))


def topic_volume_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Records, tombstones and payload bytes for every combination of topic, hour and partition, subtotals included.

    Records are added up for all three first, so what is copied to the eight groupings is one row per combination."""
    sized = all_topics(spark, tables).withColumn("size", F.octet_length("value"))
    volumes = distinct_records(sized, ["timestamp", "size"]).groupBy("topic", hour_bucket("timestamp").alias("bucket"), "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("size").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("value_bytes"))
    return volumes.cube("topic", "bucket", "partition").agg(*[F.sum(c).alias(c) for c in ("records", "tombstones", "value_bytes")])


def value_size_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: records with a value, approximate p50/p90/p99 of value size
    (actual sizes, rank error about 1/accuracy) and the exact maximum."""
    sized = all_topics(spark, tables).withColumn("size", F.octet_length("value").cast("bigint"))
    sized = distinct_records(sized, ["size"]).filter(F.col("size").isNotNull())
    agg = sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("size").alias("max_bytes"))
    return agg.select("topic", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "max_bytes")


# ---------------------------------------------------------------- JSON topic

def json_k_type_profile(spark: SparkSession, tables: str, field: str = "k") -> DataFrame:
    """Records per class of the relayed field: its JSON kind, or why a relay
    would reject the record."""
    accept_repeated_members(spark)
    text = F.col("value").cast("string")
    kinds = topic(spark, tables, "json_topic").withColumn("_doc", parse(text)).withColumn(
        "kind", classify_member(text, field, "_doc")).drop("_doc")
    return distinct_records(kinds, ["kind"]).groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"))


def json_reject_report(spark: SparkSession, tables: str, field: str = "k") -> DataFrame:
    """Records a relay of ``field`` rejects, with position and reason."""
    accept_repeated_members(spark)
    text = F.col("value").cast("string")
    kinds = topic(spark, tables, "json_topic").withColumn("_doc", parse(text)).withColumn(
        "_kind", classify_member(text, field, "_doc")).drop("_doc")
    recs = distinct_records(kinds, ["_kind"])
    cls = F.col("_kind")
    reason = F.when(cls == "missing", F.lit("missing_k")).otherwise(cls)
    return (recs.select(*src_cols(), cls.alias("_c"), reason.alias("reason"))
            .filter(F.col("_c").isin("null_value", "malformed", "not_object", "missing"))
            .drop("_c"))


def json_record_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Keys and values as whitespace-free JSON text with a metadata struct;
    records whose non-null key or value is empty or malformed are left out."""
    accept_repeated_members(spark)
    recs = distinct_records(topic(spark, tables, "json_topic"), ["key", "value"])
    key_json = minified(F.col("key").cast("string"))
    value_json = minified(F.col("value").cast("string"))
    ok = ((F.col("key").isNull() | key_json.isNotNull()) & (F.col("value").isNull() | value_json.isNotNull()))
    meta = F.struct(F.col("offset"), F.col("topic"), F.col("partition")).alias("metadata")
    return recs.filter(ok).select(meta, key_json.alias("key_json"), value_json.alias("value_json"))


# Reference SQL (DuckDB) over the topic tables registered under their names.
_ALL_TOPICS = " UNION ALL ".join(f"SELECT * FROM {t}" for t in TOPIC_TABLES)
_DISTINCT = "(SELECT DISTINCT ON (topic, partition, \"offset\") * FROM ({src}))"
RECORD_DEDUP_SQL = "SELECT DISTINCT * FROM string_topic"
START_EARLIEST_SQL = f"""
SELECT partition AS src_partition, "offset" AS src_offset, "timestamp"
FROM {_DISTINCT.format(src='SELECT * FROM string_topic')}
"""
PARTITION_OFFSET_RANGES_SQL = f"""
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset")::BIGINT AS records,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS gaps
FROM ({_ALL_TOPICS}) GROUP BY topic, partition
"""
HOURLY_TOPIC_VOLUME_SQL = f"""
SELECT topic, strftime(timezone('UTC', "timestamp"), '%Y%m%d%H') AS bucket, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM {_DISTINCT.format(src=_ALL_TOPICS)} GROUP BY ALL
"""
TOPIC_VOLUME_CUBE_SQL = f"""
WITH records AS (SELECT *, strftime(timezone('UTC', "timestamp"), '%Y%m%d%H') AS bucket FROM {_DISTINCT.format(src=_ALL_TOPICS)})
SELECT topic, bucket, partition, count(*)::BIGINT AS records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM records GROUP BY CUBE (topic, bucket, partition)
"""
OFFSETS_FOR_TIMESTAMP_SQL = """
SELECT partition, min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00') AS start_offset
FROM json_topic GROUP BY partition
"""
START_FROM_TIMESTAMP_SQL = f"""
WITH s AS ({OFFSETS_FOR_TIMESTAMP_SQL})
SELECT r.partition AS src_partition, r."offset" AS src_offset, r."timestamp"
FROM {_DISTINCT.format(src='SELECT * FROM json_topic')} r JOIN s ON r.partition = s.partition
WHERE r."offset" >= s.start_offset
"""
_RESOLVED = f"""
WITH r AS (SELECT topic, partition, min("offset") AS f, max("offset") AS l FROM ({_ALL_TOPICS}) GROUP BY ALL),
     g AS (SELECT DISTINCT group_id, topic FROM group_offsets)
SELECT g.group_id, g.topic, r.partition,
       CASE WHEN o.committed_offset BETWEEN r.f AND r.l + 1 THEN o.committed_offset
            WHEN g.group_id = 'tokens-db' THEN r.l + 1 ELSE r.f END AS start_offset,
       CASE WHEN o.committed_offset BETWEEN r.f AND r.l + 1 THEN 'committed' ELSE 'reset' END AS source
FROM g JOIN r ON g.topic = r.topic
LEFT JOIN group_offsets o ON o.group_id = g.group_id AND o.topic = g.topic AND o.partition = r.partition
"""
RESOLVED_START_OFFSETS_SQL = _RESOLVED
CONSUMER_LAG_SQL = f"""
WITH s AS ({_RESOLVED}), d AS {_DISTINCT.format(src=_ALL_TOPICS)}
SELECT s.group_id, s.topic, s.partition, s.start_offset,
       (SELECT count(*) FROM d WHERE d.topic = s.topic AND d.partition = s.partition
                                 AND d."offset" >= s.start_offset)::BIGINT AS lag
FROM s
"""
LATE_RECORD_REPORT_SQL = f"""
WITH d AS {_DISTINCT.format(src=_ALL_TOPICS)},
     m AS (SELECT topic, partition, "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT topic, partition, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE before > "timestamp")::BIGINT AS late,
       coalesce(max(CASE WHEN before > "timestamp" THEN (epoch_us(before) - epoch_us("timestamp")) / 1e6 END),
                0)::DOUBLE AS max_lateness_s
FROM m GROUP BY topic, partition
"""
HOT_KEY_SHARE_SQL = f"""
WITH d AS {_DISTINCT.format(src='SELECT * FROM string_topic')},
     k AS (SELECT key, count(*)::BIGINT AS records, count(DISTINCT partition)::INT AS partitions FROM d GROUP BY key)
SELECT key, records, (records / (SELECT count(*) FROM d))::DOUBLE AS share, partitions
FROM k WHERE records / (SELECT count(*) FROM d) >= 0.01
"""
