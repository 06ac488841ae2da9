"""What is handed to the broker's source and sink; no broker is needed."""

import datetime as dt
import json

from ferry.plans import streams
from ferry.plans.streams import relayed_field
from ferry.sources.envelope import ENVELOPE_SCHEMA, kafka_reader_options
from ferry.sources.positions import kafka_starting_offsets


def test_reader_options():
    assert kafka_reader_options("b:1", "t", "latest") == {
        "kafka.bootstrap.servers": "b:1", "subscribe": "t", "failOnDataLoss": "true", "startingOffsets": "latest"}
    offsets = kafka_starting_offsets([("t", 0, 348), ("t", 1, -2)])
    assert kafka_reader_options("b:1", "t", offsets)["startingOffsets"] == '{"t": {"0": 348, "1": -2}}'
    assert kafka_reader_options("b:1", "t", starting_timestamp_ms=5)["startingTimestamp"] == "5"


def test_relayed_and_rejected_records_go_to_their_topics(spark):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(None, v, "in", 0, i, at, 0) for i, v in enumerate([b'{"k":"a"}', b"{}", None])],
                                    ENVELOPE_SCHEMA)
    found = [(r.topic, bytes(r.value), r.offset) for r in relayed_field(records, "k", "out").orderBy("offset").collect()]
    assert found == [("out", b"a", 0), ("out-rejects", b"missing_k", 1), ("out-rejects", b"null_value", 2)]


def test_start_positions_as_reader_options(spark):
    groups = spark.createDataFrame([("g", "t", 0, 7), ("g", "t", 5, 9), ("other", "t", 1, 3), ("g", "u", 1, 4)],
                                   "group_id string, topic string, partition int, committed_offset bigint")
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    options = lambda start, policy="earliest", offsets=None: streams.broker_options(
        spark, "host:9092", "t", start, at, groups, "g", policy, offsets, partitions=[0, 1, 2])
    chosen = lambda found: json.loads(found["startingOffsets"])["t"]
    assert chosen(options("group")) == {"0": 7, "1": -2, "2": -2}  # partition 5 is gone
    assert chosen(options("group", "latest", {1: 348})) == {"0": 7, "1": 348, "2": -1}
    assert options("latest")["startingOffsets"] == "latest"
    assert options("timestamp")["startingTimestamp"] == str(int(at.timestamp() * 1000))
