"""Streaming jobs about time: sessions, hours that close, and pairs of events within an hour."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import hour_bucket, utf8_text
from ferry.operators.changelog import CHANGE_SCHEMA
from ferry.operators.ordinal import running_max_before
from ferry.plans.csv_topic import REJECT, csv_table
from ferry.plans.streams import TOPIC_RECORDS_SCHEMA, source_snapshot, source_stream
from ferry.sinks.batchlog import BatchLog
from ferry.sinks.merged_table import MergedTable
from ferry.sources.envelope import distinct_records
from ferry.streaming.runner import start

# ---------------------------------------------------------------- sessions

SESSION_GAP = 30 * 60  # seconds without a visit that end a session


def _visits(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, out, "user string, slot bigint, first timestamp, last timestamp, visits bigint", ["user", "slot"],
                       {"first": F.min("first"), "last": F.max("last"), "visits": F.sum("visits")})


def run_user_sessions(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
                      bounded: bool = False, max_files_per_trigger: int | None = None):
    """Keep each user's visits: records that name the user, whenever they arrive.

    Visits within one slot as long as the session gap can't be in different sessions, so the first, the last and the number
    of a slot's visits are all there is to keep, even of a user that most records name."""
    recs = distinct_records(source_stream(spark, source, file_glob, max_files_per_trigger), ["timestamp", "value"])
    table = _visits(spark, out)

    def visits(batch: DataFrame) -> DataFrame:
        texts = batch.where("value is not null").select("partition", "offset", "timestamp", utf8_text("value").alias("text"))
        users = texts.select("timestamp", F.explode(F.array_distinct(F.split("text", ",", -1))).alias("user")).where("user <> ''")
        slot = F.floor(F.unix_seconds("timestamp") / SESSION_GAP).alias("slot")
        return users.groupBy("user", slot).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                                               F.count(F.lit(1)).alias("visits"))

    return start(recs.writeStream.foreachBatch(lambda batch, batch_id: table.write(visits(batch), batch_id)), checkpoint, bounded)


def read_user_sessions(spark: SparkSession, out: str) -> DataFrame:
    """``(user, session_start, session_end, visits)`` of all visits so far."""
    by_time = Window.partitionBy("user").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    slots = _visits(spark, out).read().withColumn("begins", (F.coalesce(gap, F.lit(0)) > SESSION_GAP * 1_000_000).cast("int"))
    sessions = slots.withColumn("session", F.sum("begins").over(by_time)).groupBy("user", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("visits").alias("visits"))
    return sessions.drop("session")


# ---------------------------------------------------------------- hourly counts

HOUR = 3_600_000_000  # microseconds
ALLOWED_LATENESS = HOUR


def _hourly_counts(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/counts", "bucket string, hour bigint, key binary, on_time bigint, late bigint",
                       ["bucket", "hour", "key"], {"on_time": F.sum("on_time"), "late": F.sum("late")})


def run_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
                      partitions: Iterable[int] | None = None, bounded: bool = False,
                      max_files_per_trigger: int | None = None, after_commit=None):
    """Count records per hour and message key, and set aside those that come too late.

    An hour closes in a partition once a record there is stamped an hour or more after its end; what follows at higher
    offsets is late, is counted apart and goes unchanged to ``<out>/late``.  When an hour has closed in all ``partitions``
    (those of the records there at the start, if not given), its on-time counts are final and are published once, to
    ``<out>/closed``."""
    if partitions is None:
        partitions = [r[0] for r in source_snapshot(spark, source, file_glob).select("partition").distinct().collect()]
    expected = sorted(partitions)
    recs = distinct_records(source_stream(spark, source, file_glob, max_files_per_trigger))
    table, late_log, closed_log = _hourly_counts(spark, out), BatchLog(spark, f"{out}/late"), BatchLog(spark, f"{out}/closed")

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not table.log.committed(batch_id):
            # The newest time of each partition so far: one value per partition.
            before = table.log.last() or {"newest": {}, "closed": None}
            newest = {int(p): t for p, t in before["newest"].items()}
            known = spark.createDataFrame(list(newest.items()), "partition int, _newest bigint")
            timed = running_max_before(batch.withColumn("_at", F.unix_micros("timestamp")), "_at").join(
                F.broadcast(known), "partition", "left")
            hour = F.floor(F.col("_at") / HOUR)
            late = F.coalesce(F.greatest("max_before", "_newest") >= (hour + 1) * HOUR + ALLOWED_LATENESS, F.lit(False))
            timed = timed.select(*batch.columns, hour.alias("hour"), late.alias("_late")).persist()
            late_log.write(timed.where("_late").select(batch.columns), batch_id)
            for p, t in batch.groupBy("partition").agg(F.unix_micros(F.max("timestamp"))).collect():
                newest[p] = max(t, newest.get(p, t))
            reached = min(newest[p] for p in expected) if expected and newest.keys() >= set(expected) else None
            counts = timed.groupBy(hour_bucket("timestamp").alias("bucket"), "hour", "key").agg(
                F.count(F.when(~F.col("_late"), 1)).alias("on_time"), F.count(F.when(F.col("_late"), 1)).alias("late"))
            table.write(counts, batch_id, newest=newest, closed=reached, closed_before=before["closed"])
            timed.unpersist()
        if not closed_log.committed(batch_id):
            marker = table.log.last()
            end = (F.col("hour") + 1) * HOUR + ALLOWED_LATENESS
            closed = end <= F.lit(marker["closed"]).cast("bigint")
            if marker["closed_before"] is not None:
                closed &= end > marker["closed_before"]
            closed_log.write(table.read().where(closed & (F.col("on_time") > 0)).select("bucket", "key", "on_time"), batch_id)
        batch.unpersist()
        if after_commit:
            after_commit(batch_id)

    return start(recs.writeStream.foreachBatch(count), checkpoint, bounded)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(bucket, key, on_time, late)`` of all hours, open ones included."""
    return _hourly_counts(spark, out).read().drop("hour")


def read_closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """The published on-time counts, ``(bucket, key, on_time)``."""
    return BatchLog(spark, f"{out}/closed").read("bucket string, key binary, on_time bigint")


def read_late_records(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/late").read(TOPIC_RECORDS_SCHEMA)


# ---------------------------------------------------------------- orders after a change

WITHIN = "60 minutes"


def run_orders_after_change(spark: SparkSession, orders: str, changes: str, out: str, checkpoint: str,
                            orders_glob: str | None = None, changes_glob: str | None = None, bounded: bool = False,
                            max_files_per_trigger: int | None = None):
    """Pair each order with the changes of its buyer's database row in the hour before it.

    Both streams arrive in order of time.  Their watermarks say what can still match; older orders and changes, and the
    addresses kept against repeats, leave the state.  An order meets a change by id and hour, so that those of a busy id are
    spread over tasks and only near ones are compared."""
    records = source_stream(spark, orders, orders_glob, max_files_per_trigger)
    made = csv_table(records, REJECT).withColumnRenamed("timestamp", "order_ts").withWatermark("order_ts", "0 seconds")
    made = made.dropDuplicates(["src_partition", "src_offset", "order_ts"])
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    for option, value in (("pathGlobFilter", changes_glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        reader = reader.option(option, value) if value else reader
    changed = reader.parquet(changes).where(F.col("op").isin("c", "u", "d")).select(
        F.col("id").cast("bigint").alias("id"), "seq", "op", F.col("ts").alias("change_ts")).withWatermark("change_ts", "0 seconds")
    changed = changed.dropDuplicates(["seq", "change_ts"])
    hour = lambda at: F.floor(F.unix_micros(at) / HOUR)
    made = made.withColumn("order_hour", hour("order_ts"))
    changed = changed.withColumn("hour", F.explode(F.array(hour("change_ts"), hour("change_ts") + 1)))
    soon = F.expr(f"user_id = id AND order_hour = hour AND order_ts >= change_ts AND order_ts <= change_ts + INTERVAL {WITHIN}")
    pairs = made.join(changed, soon).select("src_partition", "src_offset", "user_id", "item_id", "order_ts", "seq", "op", "change_ts")
    return start(pairs.writeStream.format("parquet").option("path", out), checkpoint, bounded)


def read_orders_after_change(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("src_partition int, src_offset bigint, user_id bigint, item_id bigint, order_ts timestamp, "
                             "seq bigint, op string, change_ts timestamp").parquet(out)
