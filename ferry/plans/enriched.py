"""Records joined with what other sources know about the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.asof import largest_so_far
from ferry.operators.changelog import DELETE
from ferry.plans.avro_topic import avro_user_decode
from ferry.plans.changelog import read_changes
from ferry.plans.csv_topic import REJECT, csv_table
from ferry.plans.topics import value_tokens
from ferry.plans.wordcount import colon_token_count
from ferry.sources.envelope import distinct_records, read_topic
from ferry.sources.tables import table_path

def rows_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` (with ``user_id`` and ``order_ts``) with seq, ip and size of the user's database row at that time.

    Of the changes stamped at or before the order, the one with the largest ``seq`` counts.  A deleted row, no row or no
    user gives nulls.
    """
    order = F.struct(*orders.columns)
    row = F.struct("seq", "op", "ip", "size")
    known = orders.where("user_id is not null").select(
        F.col("user_id").alias("id"), F.col("order_ts").alias("at"), order.alias("order"))
    both = known.unionByName(changes.select(F.col("id").cast("bigint").alias("id"), F.col("ts").alias("at"), row.alias("row")), True)
    found = largest_so_far(both, "id", "at", "row", "last").where("order is not null")
    last = F.when(F.col("last.op") != DELETE, F.col("last"))
    found = found.select("order.*", last["seq"].alias("seq"), last["ip"].alias("ip"), last["size"].alias("size"))
    return found.unionByName(orders.where("user_id is null"), True)


def _orders(spark: SparkSession, tables: str) -> DataFrame:
    records = distinct_records(read_topic(spark, table_path(tables, "csv_topic")), ["timestamp", "value"])
    return csv_table(records, REJECT).select("src_partition", "src_offset", "user_id", "item_id", F.col("timestamp").alias("order_ts"))


def orders_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Each order of the CSV topic with the buyer's database row as it stood when the order was made."""
    return rows_as_of(_orders(spark, tables), read_changes(spark, tables))


def user_profiles_with_activity(spark: SparkSession, tables: str) -> DataFrame:
    """The latest Avro profile of each user name, with its mentions in the token topic and its entries in the log files."""
    latest = F.max(F.struct("timestamp", "src_partition", "src_offset", "age", "idno"))
    profiles = avro_user_decode(spark, tables).groupBy("name").agg(latest.alias("p"))
    mentions = value_tokens(spark, tables).groupBy(F.col("token").alias("name")).agg(F.count(F.lit(1)).alias("mentions"))
    entries = colon_token_count(spark, tables).select(F.col("token").alias("name"), F.col("n").alias("log_entries"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return profiles.join(mentions, "name", "left").join(entries, "name", "left").select(
        "name", "p.age", "p.idno", F.col("p.timestamp").alias("profile_ts"), count("mentions"), count("log_entries"))
