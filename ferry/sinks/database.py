"""Database sink: rows inserted in write batches of 101, each record once.

``write_jdbc_batch`` writes one micro-batch through Spark's JDBC writer into a
staging table (``batchsize`` rows per JDBC batch, the last partial batch
flushed when each task closes), then moves only unseen keys into the target
in one transaction, so a replayed micro-batch inserts nothing twice.

``KeyedTableSink`` keeps the same guarantees on a file system, for runs where
no database is reachable: each micro-batch is committed once by marker and
keys are unique by construction of the source positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.ordinal import offset_ordinals
from ferry.sinks.batchlog import BatchLog

WRITE_BATCH_ROWS = 101  # a write buffer is flushed once it holds more than 100 rows


def write_batches(records: DataFrame, rows: int = WRITE_BATCH_ROWS) -> DataFrame:
    """Adds ``batch_no`` (1-based): how a sink writing each source partition
    in offset order cuts it into write batches of ``rows``."""
    numbered = offset_ordinals(records, keys=["topic", "partition"])
    return numbered.withColumn("batch_no", (F.floor(F.col("ordinal") / rows) + 1).cast("int"))


def write_jdbc_batch(df: DataFrame, batch_id: int, url: str, table: str, key_cols: list[str],
                     properties: dict | None = None, rows: int = WRITE_BATCH_ROWS) -> None:
    """Insert one micro-batch into ``table``, skipping keys already present."""
    spark = df.sparkSession
    props = dict(properties or {})
    props["batchsize"] = str(rows)
    staging = f"{table}_stage_{int(batch_id)}"
    df.write.mode("overwrite").jdbc(url, staging, properties=props)
    cols = ", ".join(df.columns)
    match = " AND ".join(f"t.{k} = s.{k}" for k in key_cols)
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
                           f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})")
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()


class KeyedTableSink:
    """A table of committed micro-batches on a file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        return self.log.write(df, batch_id)

    def read(self, schema: str) -> DataFrame:
        return self.log.read(schema)
