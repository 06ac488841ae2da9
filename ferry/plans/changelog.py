"""Queries over a database change log ``binlog_events``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import hour_bucket
from ferry.operators.changelog import CHANGE_OPS, DELETE, current_rows, deleted_ids, ip_totals, row_history, upsert_changes
from ferry.sources.tables import table_path

CUTOFF = dt.datetime(2026, 3, 5, 0, 0, tzinfo=dt.timezone.utc)


def read_changes(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "binlog_events")).select("seq", "op", "id", "ip", "size", "ts")


def before(events: DataFrame, at: dt.datetime) -> DataFrame:
    return events.filter(F.col("ts") < F.lit(at).cast("timestamp"))


def cdc_current_rows(spark: SparkSession, tables: str) -> DataFrame:
    return current_rows(read_changes(spark, tables))


def cdc_rows_as_of(spark: SparkSession, tables: str, at: dt.datetime = CUTOFF) -> DataFrame:
    return current_rows(before(read_changes(spark, tables), at))


def cdc_row_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every source row, with when it began and ended."""
    return row_history(read_changes(spark, tables))


def cdc_ip_totals(spark: SparkSession, tables: str) -> DataFrame:
    return ip_totals(current_rows(read_changes(spark, tables)))


def cdc_deleted_ids(spark: SparkSession, tables: str) -> DataFrame:
    return deleted_ids(read_changes(spark, tables))


def cdc_ip_upserts(spark: SparkSession, tables: str, at: dt.datetime = CUTOFF) -> DataFrame:
    """Keyed changes from the totals at ``at`` to the final totals.

    Both states of each id come from one aggregation (the latest event
    overall, and the latest stamped before ``at``), so the log is read and
    shuffled once; the two per-ip totals reuse that exchange.
    """
    events = read_changes(spark, tables)
    row = F.struct("op", "ip", "size")
    early = F.when(F.col("ts") < F.lit(at).cast("timestamp"), F.col("seq"))
    per_id = events.groupBy("id").agg(F.max_by(row, F.col("seq")).alias("now"), F.max_by(row, early).alias("then"))
    now = per_id.filter(F.col("now.op") != DELETE).select(F.col("now.ip").alias("ip"), F.col("now.size").alias("size"))
    then = per_id.filter(F.col("then").isNotNull() & (F.col("then.op") != DELETE)).select(
        F.col("then.ip").alias("ip"), F.col("then.size").alias("size"))
    return upsert_changes(ip_totals(then), ip_totals(now))


def cdc_op_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct events per operation and hour of commit time."""
    events = read_changes(spark, tables).dropDuplicates(["seq"])
    return events.groupBy(hour_bucket("ts").alias("bucket"), "op").agg(F.count(F.lit(1)).alias("events"))


def cdc_busy_rows(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most change events (snapshot reads excluded).

    The global top-k is a per-task top-k followed by a merge of ``k`` rows per
    task, so the final ranking window sees only ``k`` rows.
    """
    events = read_changes(spark, tables).dropDuplicates(["seq"]).filter(F.col("op").isin(CHANGE_OPS))
    per_id = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"), F.max("seq").alias("last_seq"),
        (F.max_by(F.col("op"), F.col("seq")) == DELETE).alias("deleted"))
    top = per_id.orderBy(F.col("changes").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "changes", "last_seq", "deleted")


# Reference SQL (DuckDB) over the table ``binlog_events``: the latest event
# per id decides, repeats are identical, deletes drop the row.
_CURRENT_SQL = """
SELECT id, ip, size, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM binlog_events {where}
) WHERE rn = 1 AND op <> 'd'
"""
CDC_CURRENT_ROWS_SQL = _CURRENT_SQL.format(where="")
CDC_ROWS_AS_OF_SQL = _CURRENT_SQL.format(where="WHERE ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'")
CDC_ROW_HISTORY_SQL = """
SELECT id, ip, size, seq AS from_seq, ts AS from_ts, to_seq, to_ts
FROM (SELECT *, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts FROM (SELECT DISTINCT * FROM binlog_events)
      WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE op <> 'd'
"""
CDC_IP_TOTALS_SQL = f"""
SELECT ip, count(*)::BIGINT AS row_count, sum(size)::BIGINT AS size_sum
FROM ({CDC_CURRENT_ROWS_SQL}) GROUP BY ip
"""
CDC_IP_UPSERTS_SQL = f"""
WITH a AS (SELECT ip, count(*)::BIGINT AS rc, sum(size)::BIGINT AS ss FROM ({CDC_CURRENT_ROWS_SQL}) GROUP BY ip),
     b AS (SELECT ip, count(*)::BIGINT AS rc, sum(size)::BIGINT AS ss FROM ({CDC_ROWS_AS_OF_SQL}) GROUP BY ip)
SELECT coalesce(a.ip, b.ip) AS ip,
       CASE WHEN b.rc IS NULL THEN 'insert' WHEN a.rc IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN a.rc IS NULL THEN b.rc ELSE a.rc END AS row_count,
       CASE WHEN a.rc IS NULL THEN b.ss ELSE a.ss END AS size_sum
FROM a FULL OUTER JOIN b ON a.ip IS NOT DISTINCT FROM b.ip
WHERE a.rc IS DISTINCT FROM b.rc OR a.ss IS DISTINCT FROM b.ss
"""
CDC_OP_COUNTS_HOURLY_SQL = """
SELECT strftime(timezone('UTC', ts), '%Y%m%d%H') AS bucket, op, count(DISTINCT seq)::BIGINT AS events
FROM binlog_events GROUP BY ALL
"""
CDC_DELETED_IDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM binlog_events),
     l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM e) WHERE rn = 1),
     k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM e
                          WHERE op <> 'd') WHERE rn = 1)
SELECT l.id, l.seq AS deleted_seq, l.ts AS deleted_ts, k.ip AS last_ip, k.size AS last_size
FROM l LEFT JOIN k ON l.id = k.id WHERE l.op = 'd'
"""
CDC_BUSY_ROWS_SQL = """
WITH e AS (SELECT DISTINCT * FROM binlog_events WHERE op IN ('c', 'u', 'd')),
     p AS (SELECT id, count(*)::BIGINT AS changes, max(seq) AS last_seq, arg_max(op, seq) = 'd' AS deleted
           FROM e GROUP BY id)
SELECT (row_number() OVER (ORDER BY changes DESC, id))::INT AS rank, id, changes, last_seq, deleted
FROM p QUALIFY rank <= 20
"""
