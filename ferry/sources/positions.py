"""Where a topic read starts: earliest, latest, specific offsets, a consumer
group's committed offsets, or a timestamp.

On a broker these map to Spark's Kafka options (``startingOffsets``,
``startingTimestamp``); over envelope files they are a filter
``offset >= start`` per ``(topic, partition)``.  A start table holds one row
per topic partition, so it is small by construction and the join against it
is planned as a broadcast by adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARLIEST, LATEST = "earliest", "latest"
# Kafka's sentinel offsets in a startingOffsets map.
KAFKA_EARLIEST, KAFKA_LATEST = -2, -1


def partition_ranges(records: DataFrame) -> DataFrame:
    """``(topic, partition, first_offset, last_offset)`` of retained records.

    Min and max are not changed by repeated captures, so no de-duplication is
    needed; the partial aggregate leaves one row per task and partition.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def resolve_group_starts(records: DataFrame, group_offsets: DataFrame,
                         reset_policy: dict[str, str] | None = None, default_policy: str = EARLIEST) -> DataFrame:
    """Start offset for each group and each partition holding its topic's records.

    A committed offset between the partition's first offset and one past its
    last is used (source ``committed``).  Otherwise the group's reset policy
    decides (source ``reset``): ``earliest`` gives the first offset, ``latest``
    one past the last.  Columns: group_id, topic, partition, start_offset, source.
    """
    reset_policy = reset_policy or {}
    ranges = partition_ranges(records)
    groups = group_offsets.select("group_id", "topic").distinct()
    commits = group_offsets.select("group_id", "topic", "partition", "committed_offset").dropDuplicates(
        ["group_id", "topic", "partition"])
    grid = groups.join(ranges, "topic").join(commits, ["group_id", "topic", "partition"], "left")
    policy = F.lit(default_policy)
    for group, pol in reset_policy.items():
        policy = F.when(F.col("group_id") == group, F.lit(pol)).otherwise(policy)
    usable = F.col("committed_offset").between(F.col("first_offset"), F.col("last_offset") + 1)
    reset_start = F.when(policy == LATEST, F.col("last_offset") + 1).otherwise(F.col("first_offset"))
    return grid.select(
        "group_id", "topic", "partition",
        F.when(usable, F.col("committed_offset")).otherwise(reset_start).cast("bigint").alias("start_offset"),
        F.when(usable, F.lit("committed")).otherwise(F.lit("reset")).alias("source"))


def group_starts(records: DataFrame, group_offsets: DataFrame, group_id: str, policy: str = EARLIEST) -> DataFrame:
    """``(topic, partition, start_offset)`` for one group."""
    return (resolve_group_starts(records, group_offsets.filter(F.col("group_id") == group_id),
                                 {group_id: policy})
            .select("topic", "partition", "start_offset"))


def commits_ahead(records: DataFrame, group_offsets: DataFrame, group_id: str,
                  listed: dict[int, int] | None = None) -> DataFrame:
    """Start offsets of partitions that hold no record yet: those that ``listed`` has, else the group's commits."""
    commits = group_offsets.where(F.col("group_id") == group_id).select(
        "topic", "partition", F.col("committed_offset").cast("bigint").alias("start_offset"))
    if listed:
        given = F.array(*[F.struct(F.lit(int(p)).alias("partition"), F.lit(int(o)).cast("bigint").alias("start_offset"))
                          for p, o in listed.items()])
        own = commits.select("topic").distinct().select("topic", F.inline(given))
        commits = own.unionByName(commits.where(~F.col("partition").isin(list(listed))))
    return commits.join(partition_ranges(records), ["topic", "partition"], "left_anti")


def specific_starts(records: DataFrame, offsets: dict[int, int], fallback: DataFrame) -> DataFrame:
    """Listed partitions start at their given offset (never before the first
    retained one); the others take their start from ``fallback``."""
    spark = records.sparkSession
    listed = spark.createDataFrame([(int(p), int(o)) for p, o in offsets.items()],
                                   "partition int, listed_offset bigint")
    ranges = partition_ranges(records)
    return (ranges.join(F.broadcast(listed), "partition", "left")
            .join(fallback.select("topic", "partition", F.col("start_offset").alias("fallback_offset")),
                  ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.when(F.col("listed_offset").isNotNull(),
                           F.greatest("listed_offset", "first_offset"))
                    .otherwise(F.col("fallback_offset")).alias("start_offset")))


def offsets_for_timestamp(records: DataFrame, at: dt.datetime) -> DataFrame:
    """Per partition, the smallest offset stamped at or after ``at`` (null if none)."""
    ts = F.lit(at).cast("timestamp")
    return records.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= ts, F.col("offset"))).alias("start_offset"))


def latest_starts(records_so_far: DataFrame) -> DataFrame:
    """Start positions of a first start at ``latest``: one past the largest
    offset seen so far in each partition."""
    return records_so_far.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))


def read_from(records: DataFrame, starts: DataFrame, missing: str = "skip") -> DataFrame:
    """Records at or after their partition's start offset.

    ``missing`` says what happens to partitions absent from ``starts``:
    ``skip`` reads nothing from them, ``all`` reads everything.
    """
    # One row per topic partition, so a copy on every executor is small whatever the topic's size.
    s = F.broadcast(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
    if missing == "all":
        joined = records.join(s, ["topic", "partition"], "left")
        return joined.filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")
    return records.join(s, ["topic", "partition"]).filter(F.col("offset") >= F.col("_start")).drop("_start")


def kafka_starting_offsets(starts_rows: list[tuple[str, int, int]]) -> dict:
    """``{topic: {partition: offset}}`` for Kafka's ``startingOffsets`` from
    collected start rows (one per partition, so a handful of values)."""
    out: dict = {}
    for topic, partition, offset in starts_rows:
        out.setdefault(topic, {})[int(partition)] = int(offset)
    return out
