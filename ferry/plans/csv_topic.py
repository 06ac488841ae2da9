"""The CSV topic as a typed table ``(user_id BIGINT, item_id BIGINT)`` and
SQL over it.

A value is one CSV record of two fields.  One trailing line break is
ignored, an empty field is null and an empty record gives two nulls.  Another
field count, or a non-empty field that is not an optionally signed 64-bit
integer, makes the record malformed.  By default a malformed record fails the
query, as a connector without a lenient option does; with ``on_malformed=
"reject"`` it is left out of the table and reported instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.csv import strip_line_break, two_int_fields
from ferry.functions.text import utf8_text
from ferry.sources.envelope import distinct_records, read_topic
from ferry.sources.tables import table_path

TABLE_NAME = "orders_csv"
FAIL, REJECT = "fail", "reject"


def decode_csv_records(records: DataFrame) -> DataFrame:
    """Envelopes to ``(src_partition, src_offset, timestamp, text, user_id,
    item_id, malformed)``; null values give no row.  Works on streams."""
    base = records.filter(F.col("value").isNotNull()).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "timestamp",
        utf8_text("value").alias("text"))
    user_id, item_id, malformed = two_int_fields(strip_line_break("text"), "bigint")
    return base.select("src_partition", "src_offset", "timestamp", "text", user_id.alias("user_id"),
                       item_id.alias("item_id"), malformed.alias("malformed"))


def csv_table(records: DataFrame, on_malformed: str = FAIL) -> DataFrame:
    """Well-formed records as ``(src_partition, src_offset, timestamp, user_id,
    item_id)``; a malformed record raises unless ``on_malformed`` is reject."""
    decoded = decode_csv_records(records)
    if on_malformed == FAIL:
        decoded = decoded.withColumn("malformed", F.when(
            F.col("malformed"),
            F.raise_error(F.concat(F.lit("malformed CSV record at partition "), F.col("src_partition").cast("string"),
                                   F.lit(" offset "), F.col("src_offset").cast("string")))).otherwise(F.lit(False)))
    return decoded.filter(~F.col("malformed")).select("src_partition", "src_offset", "timestamp", "user_id", "item_id")


def csv_rejects(records: DataFrame) -> DataFrame:
    """Malformed records with partition, offset and text."""
    return decode_csv_records(records).filter("malformed").select("src_partition", "src_offset", "text")


def register_csv_table(spark: SparkSession, records: DataFrame, name: str = TABLE_NAME,
                       on_malformed: str = FAIL) -> DataFrame:
    """Register the topic as a named table with typed columns."""
    table = csv_table(records, on_malformed)
    table.createOrReplaceTempView(name)
    return table


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_records(read_topic(spark, table_path(tables, "csv_topic")), ["timestamp", "value"])


def csv_record_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every record decoded, malformed ones flagged instead of failing."""
    return decode_csv_records(_records(spark, tables)).select(
        "src_partition", "src_offset", "user_id", "item_id", "malformed")


ITEM_POPULARITY_SQL = f"""
SELECT item_id, count(*) AS records, count(DISTINCT user_id) AS users
FROM {TABLE_NAME}
WHERE item_id IS NOT NULL
GROUP BY item_id
"""


def csv_item_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Per item: records and distinct users, by SQL over the table."""
    register_csv_table(spark, _records(spark, tables), TABLE_NAME, REJECT)
    return spark.sql(ITEM_POPULARITY_SQL)
