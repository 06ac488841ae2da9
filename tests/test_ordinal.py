import random

from pyspark.sql import functions as F

from ferry.operators import ordinal
from ferry.operators.ordinal import global_ordinals, offset_ordinals, running_max_before


def _records(spark, n=500, seed=7):
    rnd = random.Random(seed)
    data = []
    for p in range(3):
        offsets = sorted(rnd.sample(range(10 * n), n))
        data += [("t", p, o, rnd.randint(0, 10_000)) for o in offsets]
    rnd.shuffle(data)
    return data, spark.createDataFrame(data, "topic string, partition int, offset bigint, ts bigint")


def test_offset_ordinals_across_chunks(spark):
    data, df = _records(spark)
    got = {(r.partition, r.offset): r.ordinal for r in offset_ordinals(df, chunk=97).collect()}
    for p in range(3):
        offs = sorted(o for _, q, o, _ in data if q == p)
        assert [got[(p, o)] for o in offs] == list(range(len(offs)))


def test_running_max_before_across_chunks(spark):
    data, df = _records(spark)
    got = {(r.partition, r.offset): r.max_before for r in running_max_before(df, "ts", chunk=53).collect()}
    for p in range(3):
        best = None
        for _, _, o, ts in sorted((d for d in data if d[1] == p), key=lambda d: d[2]):
            assert got[(p, o)] == best
            best = ts if best is None else max(best, ts)


def test_global_ordinals_follow_total_order(spark):
    data, df = _records(spark)
    got = global_ordinals(df, ["ts", "partition", "offset"], num_ranges=5).orderBy("ordinal").collect()
    assert [r.ordinal for r in got] == list(range(len(data)))
    assert [(r.ts, r.partition, r.offset) for r in got] == sorted((d[3], d[1], d[2]) for d in data)


def test_tasks_of_the_running_maximum_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "TASK_ROWS", 100)
    df = spark.createDataFrame([("t", 0, i, i % 7) for i in range(3000)], "topic string, partition int, offset bigint, ts bigint")
    marked = running_max_before(df, "ts", chunk=10, deduplicate=True).withColumn("task", F.spark_partition_id())
    spread = marked.groupBy("task").agg(F.count("ts").alias("n"), F.max("max_before")).collect()
    assert sum(r.n for r in spread) == 3000 and max(r.n for r in spread) <= 500
