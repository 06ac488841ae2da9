import datetime as dt


from ferry.sources.positions import offsets_for_timestamp, read_from, resolve_group_starts, specific_starts

ENV = "topic string, partition int, offset bigint, timestamp timestamp"


def _ts(s):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)


def test_specific_offsets_inclusive(spark):
    recs = spark.createDataFrame([("t", 0, o, _ts(o)) for o in range(346, 351)], ENV)
    fallback = spark.createDataFrame([], "topic string, partition int, start_offset bigint")
    starts = specific_starts(recs, {0: 348}, fallback)
    assert sorted(r.offset for r in read_from(recs, starts).collect()) == [348, 349, 350]


def test_specific_offset_below_first_reads_from_first(spark):
    recs = spark.createDataFrame([("t", 0, o, _ts(o)) for o in range(300, 303)], ENV)
    fallback = spark.createDataFrame([], "topic string, partition int, start_offset bigint")
    assert sorted(r.offset for r in read_from(recs, specific_starts(recs, {0: 5}, fallback)).collect()) == [300, 301, 302]


def test_timestamp_start_keeps_later_offsets_stamped_before(spark):
    recs = spark.createDataFrame([("t", 0, o, _ts(s)) for o, s in [(0, 100), (1, 120), (2, 105), (3, 130)]], ENV)
    starts = offsets_for_timestamp(recs, _ts(111))
    assert starts.first().start_offset == 1
    assert sorted(r.offset for r in read_from(recs, starts).collect()) == [1, 2, 3]


def test_group_starts_and_reset_policies(spark):
    recs = spark.createDataFrame([("t", p, o, _ts(0)) for p in range(4) for o in range(10, 20)], ENV)
    commits = spark.createDataFrame(
        [("g", "t", 0, 15, None), ("g", "t", 1, 20, None), ("g", "t", 2, 21, None), ("h", "t", 0, 5, None)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp")
    got = {(r.group_id, r.partition): (r.start_offset, r.source)
           for r in resolve_group_starts(recs, commits, {"h": "latest"}).collect()}
    assert got[("g", 0)] == (15, "committed")
    assert got[("g", 1)] == (20, "committed")   # one past the last offset is usable
    assert got[("g", 2)] == (10, "reset")       # beyond the end: earliest
    assert got[("g", 3)] == (10, "reset")       # no commit: earliest
    assert got[("h", 0)] == (20, "reset")       # before the first offset: latest
    assert got[("h", 1)] == (20, "reset")
