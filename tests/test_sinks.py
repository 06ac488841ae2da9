import re

import pytest
from pyspark.sql import functions as F

from ferry import fs
from ferry.sinks.batchlog import BatchLog
from ferry.sinks.database import write_batches


def test_unpublished_staging_is_invisible(spark, tmp_path):
    out = str(tmp_path / "log")
    log = BatchLog(spark, out)
    spark.range(3).write.parquet(log.new_folder(0))  # written but never committed
    assert log.read("id bigint").count() == 0
    log.write(spark.range(2), 1)
    assert log.read("id bigint").count() == 2


def test_write_batches_of_101(spark):
    df = spark.createDataFrame([("t", 0, o) for o in range(250)], "topic string, partition int, offset bigint")
    got = write_batches(df).groupBy("batch_no").agg(F.count(F.lit(1)).alias("n")).orderBy("batch_no").collect()
    assert [(r.batch_no, r.n) for r in got] == [(1, 101), (2, 101), (3, 48)]
