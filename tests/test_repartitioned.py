import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.operators.repartitioned import key_hash, repartition_topic
from ferry.plans.topics import GROWN_PARTITIONS, topic_repartition

# Signed hashes that the public producer client gives for these keys.
KNOWN = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536,
         b"a-little-bit-longer-string": -1486304829, b"abc": 479470107}


def plain_hash(key):
    m, h = 0x5BD1E995, 0x9747B28C ^ len(key)
    for at in range(0, len(key), 4):
        k = int.from_bytes(key[at:at + 4], "little")
        if at + 4 <= len(key):
            k = k * m & 0xFFFFFFFF
            k = (k ^ k >> 24) * m & 0xFFFFFFFF
            h = h * m & 0xFFFFFFFF ^ k
        else:
            h = (h ^ k) * m & 0xFFFFFFFF
    h = (h ^ h >> 13) * m & 0xFFFFFFFF
    return h ^ h >> 15


def check_places(rows, partitions):
    """Each key where producers send it, no gaps, and old order within each old partition."""
    places = {}
    for r in rows:
        assert r.key is None or r.partition == (plain_hash(bytes(r.key)) & 0x7FFFFFFF) % partitions
        places.setdefault(r.partition, []).append((r.offset, r.src_partition, r.src_offset))
    for found in places.values():
        found.sort()
        assert [offset for offset, _, _ in found] == list(range(len(found)))
        last = {}
        for _, partition, offset in found:
            assert offset > last.get(partition, -1)
            last[partition] = offset
    keyless = Counter(r.partition for r in rows if r.key is None)
    assert max(keyless.values(), default=0) <= 100 + 2 * keyless.total() / partitions


def test_hashes_equal_the_producers(spark):
    rng = random.Random(4)
    keys = [*KNOWN, b"", *(rng.randbytes(n % 23) for n in range(200))]
    found = spark.createDataFrame([(k,) for k in keys], "key binary").select("key", key_hash(F.col("key")).alias("h")).collect()
    assert {bytes(r.key): r.h for r in found} == {k: plain_hash(k) for k in keys}
    assert {k: plain_hash(k) for k in KNOWN} == {k: h & 0xFFFFFFFF for k, h in KNOWN.items()}


def test_a_common_key_is_numbered_over_chunks(spark):
    rng = random.Random(8)
    rows = [(rng.choice([b"hot", b"", None, rng.randbytes(3)]), p, o) for p in range(3) for o in rng.sample(range(5000), 400)]
    records = spark.createDataFrame(rows, "key binary, partition int, offset bigint")
    found = repartition_topic(records, 7, chunk=100).collect()
    assert Counter((None if r.key is None else bytes(r.key), r.src_partition, r.src_offset) for r in found) == Counter(rows)
    check_places(found, 7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_record_of_the_topic_is_copied_once(spark, data_root, folder):
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    found = topic_repartition(spark, str(data_root / folder))
    records = spark.read.parquet(str(data_root / folder / "string_topic.parquet")).selectExpr(
        "partition src_partition", "offset src_offset", "key", "value", "timestamp").distinct()
    assert found.drop("partition", "offset").exceptAll(records).isEmpty() and found.count() == records.count()
    check_places(found.collect(), GROWN_PARTITIONS)
