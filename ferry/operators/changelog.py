"""Change logs of a keyed table: rebuild current rows and keep per-key totals.

Events are ``(seq, op, id, ip, size, ts)`` with ``op`` in ``r`` (snapshot
read), ``c``, ``u`` and ``d``.  Delivery is at-least-once and out of order, and
a repeated event is identical, so the state of an id is simply its event with
the largest ``seq``: ``max_by`` is order-free and idempotent, and its partial
aggregate collapses a busy id before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.ordinal import global_ordinals

CHANGE_SCHEMA = "seq bigint, op string, id int, ip string, size int, ts timestamp"
DELETE = "d"
CHANGE_OPS = ["c", "u", "d"]


def latest_per_id(events: DataFrame) -> DataFrame:
    """``(id, seq, op, ip, size, ts)`` of each id's largest-seq event, deletes
    included (they are tombstones for later batches)."""
    last = F.max_by(F.struct("seq", "op", "ip", "size", "ts"), F.col("seq"))
    return events.groupBy("id").agg(last.alias("_e")).select("id", "_e.*")


def current_rows(events: DataFrame) -> DataFrame:
    """Current rows ``(id, ip, size, seq)``: ids whose latest event is not a
    delete, with that event's values."""
    return latest_per_id(events).filter(F.col("op") != DELETE).select("id", "ip", "size", "seq")


def ip_totals(rows: DataFrame) -> DataFrame:
    """Per ip over current rows: row count and the BIGINT sum of non-null sizes
    (null when all are null).  ip is compared exactly; null ip is a group."""
    return rows.groupBy("ip").agg(F.count(F.lit(1)).alias("row_count"),
                                  F.sum(F.col("size").cast("bigint")).alias("size_sum"))


def deleted_ids(events: DataFrame) -> DataFrame:
    """Ids whose latest event is a delete, with the values of their latest
    non-delete event."""
    agg = events.groupBy("id").agg(
        F.max_by(F.struct("seq", "op", "ts"), F.col("seq")).alias("_last"),
        F.max_by(F.struct("ip", "size"), F.when(F.col("op") != DELETE, F.col("seq"))).alias("_kept"))
    return agg.filter(F.col("_last.op") == DELETE).select(
        "id", F.col("_last.seq").alias("deleted_seq"), F.col("_last.ts").alias("deleted_ts"),
        F.col("_kept.ip").alias("last_ip"), F.col("_kept.size").alias("last_size"))


def row_history(events: DataFrame) -> DataFrame:
    """``(id, ip, size, from_seq, from_ts, to_seq, to_ts)``: every version of every row, begun by an event that is no
    delete and ended by the id's next event of any kind.

    Events are numbered in (id, seq) order over range partitions, and each is joined to the next number, so the events
    of a busy id are spread over as many tasks as they need.
    """
    cols = ["id", "seq", "op", "ip", "size", "ts"]
    numbered = global_ordinals(events.select(*cols), ["id", "seq"], deduplicate=True)
    later = numbered.select((F.col("ordinal") - 1).alias("ordinal"), F.col("id").alias("_id"), F.col("seq").alias("_seq"),
                            F.col("ts").alias("_ts"))
    same = F.col("_id") == F.col("id")
    return numbered.join(later, "ordinal", "left").filter(F.col("op") != DELETE).select(
        "id", "ip", "size", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"),
        F.when(same, F.col("_seq")).alias("to_seq"), F.when(same, F.col("_ts")).alias("to_ts"))


def upsert_changes(before: DataFrame, after: DataFrame, key: str = "ip") -> DataFrame:
    """Keyed changes that move a totals table from ``before`` to ``after``:
    ``insert`` for a new key, ``delete`` for a vanished one (with its earlier
    values), ``update`` when the values differ.  Null keys match each other."""
    b = before.select(F.col(key).alias("_bk"), F.struct("row_count", "size_sum").alias("before"))
    a = after.select(F.col(key).alias("_ak"), F.struct("row_count", "size_sum").alias("after"))
    j = b.join(a, b["_bk"].eqNullSafe(a["_ak"]), "full_outer")
    return changes_between(j.select(F.coalesce("_bk", "_ak").alias(key), "before", "after"), key)


def changes_between(pairs: DataFrame, key: str = "ip") -> DataFrame:
    """The changes of ``upsert_changes`` from one row per key with its totals ``before`` and ``after``, null where it has none."""
    before, after = F.col("before"), F.col("after")
    change = (F.when(before.isNull(), F.lit("insert")).when(after.isNull(), F.lit("delete"))
              .when(~before.eqNullSafe(after), F.lit("update")))
    values = F.coalesce(after, before)
    return pairs.filter(before.isNotNull() | after.isNotNull()).select(
        key, change.alias("change"), values["row_count"].alias("row_count"), values["size_sum"].alias("size_sum"),
    ).filter(F.col("change").isNotNull())
