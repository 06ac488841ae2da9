"""Batch statistics of topics against plain Python over the same records."""

from collections import Counter, defaultdict

import pytest

from ferry.plans import csv_topic, topics


@pytest.fixture(scope="module")
def tokens(spark, tables):
    """The comma tokens of each record, by hour, decoded and split in Python."""
    records = {}
    for r in spark.read.parquet(f"{tables}/string_topic.parquet").selectExpr(
            "partition", "offset", "value", "date_format(timestamp, 'yyyyMMddHH') as hour").collect():
        records[r.partition, r.offset] = r.hour, r.value
    by_hour = defaultdict(Counter)
    for hour, value in records.values():
        if value is not None:
            by_hour[hour].update(bytes(value).decode("utf-8", "replace").split(","))
    return by_hour


def test_top_users_per_hour(spark, tables, tokens):
    expected = [(hour, rank, user, n) for hour, counts in tokens.items() for rank, (user, n) in enumerate(
        sorted(((u, n) for u, n in counts.items() if u), key=lambda x: (-x[1], x[0].encode()))[:10], 1)]
    assert sorted(map(tuple, topics.top_users_per_hour(spark, tables).collect())) == sorted(expected)


def test_distinct_users_per_hour_within_two_percent(spark, tables, tokens):
    found = dict(map(tuple, topics.distinct_users_per_hour_approx(spark, tables).collect()))
    assert found.keys() == tokens.keys()
    assert all(abs(n - len(tokens[hour])) <= 0.02 * len(tokens[hour]) for hour, n in found.items())


def test_heavy_hitters(spark, tables, tokens):
    counts = sum(tokens.values(), Counter())
    least = 0.005 * sum(counts.values())
    found = dict(map(tuple, topics.heavy_hitter_tokens(spark, tables).collect()))
    assert found == {token: n for token, n in counts.items() if n >= least}


def test_value_sizes(spark, tables):
    sizes = {}
    for r in topics.all_topics(spark, tables).selectExpr("topic", "partition", "offset", "octet_length(value) as n").collect():
        if r.n is not None:
            sizes.setdefault(r.topic, {})[r.partition, r.offset] = r.n
    for r in topics.value_size_quantiles(spark, tables).collect():
        ordered = sorted(sizes[r.topic].values())
        assert (r.records, r.max_bytes) == (len(ordered), ordered[-1])
        for share, size in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, up_to = sum(n < size for n in ordered), sum(n <= size for n in ordered)
            assert below - 1 <= share * len(ordered) <= up_to + 1


def test_item_popularity(spark, tables):
    users, records = defaultdict(set), Counter()
    for r in csv_topic.csv_record_decode(spark, tables).collect():
        if not r.malformed and r.item_id is not None:
            records[r.item_id] += 1
            users[r.item_id] |= {r.user_id} - {None}
    found = sorted(map(tuple, csv_topic.csv_item_popularity(spark, tables).collect()))
    assert found == sorted((item, n, len(users[item])) for item, n in records.items())


@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
def test_consumer_lag_for_any_chunk_size(spark, tables, chunk):
    records = {(r.topic, r.partition, r.offset) for r in topics.all_topics(spark, tables).select("topic", "partition", "offset").collect()}
    offsets = defaultdict(list)
    for topic, partition, offset in records:
        offsets[topic, partition].append(offset)
    for r in topics.consumer_lag(spark, tables, chunk).collect():
        assert r.lag == sum(o >= r.start_offset for o in offsets[r.topic, r.partition])
