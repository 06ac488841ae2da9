"""Keyed tables merged level by level, and de-duplication state of a fixed size."""

import datetime as dt

import pytest
from ferry.sources.envelope import ENVELOPE_SCHEMA, distinct_records
from ferry.streaming import captures
from ferry.streaming.runner import start

SCHEMA = "k string, n bigint"


@pytest.mark.parametrize("step", [1, 3])
def test_state_does_not_grow_with_the_records(spark, tmp_path, monkeypatch, step):
    monkeypatch.setattr(captures, "CHUNK_OFFSETS", 64)
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    stamp = dt.datetime(2026, 3, 2)
    deliver = lambda offsets: spark.createDataFrame(
        [(None, b"v", "t", p, o, stamp, 0) for o in offsets for p in (0, 1)], ENVELOPE_SCHEMA).write.mode("append").parquet(source)
    rows = []
    for offsets in (range(0, 60, 2 * step), range(0, 64, step), range(0, 64, step)):  # the last two repeat records
        deliver([*offsets, *offsets])
        records = distinct_records(spark.readStream.schema(ENVELOPE_SCHEMA).parquet(source))
        query = start(records.writeStream.format("parquet").option("path", out), checkpoint, bounded=True)
        rows.append(query.lastProgress["stateOperators"][0]["numRowsTotal"] if query.lastProgress["stateOperators"] else None)
    assert sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect()) == [
        (p, o) for p in (0, 1) for o in range(0, 64, step)]
    assert rows == [2, 2, 2]  # one per partition and chunk
