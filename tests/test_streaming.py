import datetime as dt

import pytest

from ferry import fs
from ferry.plans import streams
from ferry.sources.envelope import ENVELOPE_SCHEMA


def _env(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _rec(p, o, value, s=0):
    return (None, value, "t", p, o, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s), 0)


def test_json_relay_restart_relays_each_record_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = [_rec(0, 0, b'{"k":"a"}'), _rec(0, 1, b'{"x":1}')]
    second = [_rec(0, 0, b'{"k":"a"}'), _rec(0, 2, b'{"k":2.0}')]
    for piece in (first, second):
        _env(spark, piece).write.mode("append").parquet(src)
        streams.run_json_field_relay(spark, src, out, ck, bounded=True)
    got = sorted((r.src_offset, r.value) for r in streams.read_relayed(spark, out).collect())
    assert got == [(0, "a"), (2, "2.0")]
    rejects = spark.read.parquet(*[e["data"] for e in streams.BatchLog(spark, f"{out}/rejects").entries()])
    assert [(r.src_offset, r.reason) for r in rejects.collect()] == [(1, "missing_k")]


GROUPS = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"
