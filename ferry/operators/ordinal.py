"""Record numbering without a single-task window.

A window ``ORDER BY`` with no ``PARTITION BY`` moves every row into one task,
and one topic partition can hold a third of a topic.  Two distributed forms:

* ``offset_ordinals``: within each topic partition in offset order.  Records
  are cut into chunks of a fixed offset span, so a window task holds at most
  ``chunk`` records; chunk counts are summed over earlier chunks on the small
  table of chunks.
* ``global_ordinals``: over any total order.  Rows are range-partitioned on
  the order, numbered within each range as they leave the sort, and offset by
  the counts of earlier ranges.  The numbered rows are checkpointed so that
  counts and rows come from one evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import checkpoint_root

DEFAULT_CHUNK = 1 << 18
TASK_ROWS = 1 << 19  # rows that one task is to hold
_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def offset_chunks(df: DataFrame, keys: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("bigint"))


def offset_ordinals(df: DataFrame, keys: list[str] | None = None, chunk: int = DEFAULT_CHUNK,
                    out: str = "ordinal", ties: list[str] | None = None) -> DataFrame:
    """0-based place of each record in offset order within ``keys``
    (default: topic and partition).  Offsets must be unique within ``keys``,
    or together with the columns ``ties``, which then order equal offsets."""
    keys = keys or ["topic", "partition"]
    c = offset_chunks(df, keys, chunk)
    sizes = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys, "_chunk").orderBy("offset", *(ties or []))
    numbered = c.withColumn("_local", F.row_number().over(within) - 1)
    return (numbered.join(prefix, [*keys, "_chunk"])
            .withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint"))
            .drop("_chunk", "_base", "_local"))


def running_max_before(df: DataFrame, value: str, keys: list[str] | None = None, chunk: int = DEFAULT_CHUNK,
                       out: str = "max_before", deduplicate: bool = False) -> DataFrame:
    """Largest ``value`` among records with a lower offset within ``keys``
    (null for the first record), computed chunk by chunk.

    With ``deduplicate``, repeated identical rows are removed inside the
    chunk partitioning: rows are shuffled once by (keys, chunk), and the
    de-duplication, the window and the chunk maxima all reuse that layout.
    Such rows shrink to a few bytes in the shuffle, so the number of tasks is
    set by their count: by bytes, very many would be put into one task.
    """
    keys = keys or ["topic", "partition"]
    c = offset_chunks(df, keys, chunk)
    if deduplicate:
        tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))
        c = c.repartition(tasks, *keys, "_chunk").distinct()
    maxima = c.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(*keys, "_chunk", F.max("_cmax").over(before).alias("_prior"))
    within = Window.partitionBy(*keys, "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local", F.max(value).over(within))
    return (local.join(prior, [*keys, "_chunk"])
            .withColumn(out, F.greatest("_local", "_prior"))
            .drop("_chunk", "_prior", "_local"))


def global_ordinals(df: DataFrame, order: list[str], num_ranges: int | None = None,
                    out: str = "ordinal", deduplicate: bool = False) -> DataFrame:
    """0-based place of each row in the total order ``order`` (which must be
    unique per distinct row).  Work is spread over ``num_ranges`` range
    partitions.  With ``deduplicate``, identical rows (which share a sort key
    and so a range) are removed inside the range layout, without another
    shuffle."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), *order)
    if deduplicate:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_range"),
                           F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    tagged = tagged.drop("_mid").checkpoint(eager=True)
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: the window over it is tiny by construction.
    prefix = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (tagged.join(F.broadcast(prefix), "_range")
            .withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_base"))
