"""What each streaming job lands from a whole topic, against plain Python on the same records."""

from collections import Counter

from ferry.plans import stream_queries


def records(spark, tables, name):
    """(partition, offset) of each record with its timestamp and value."""
    rows = spark.read.parquet(f"{tables}/{name}.parquet").select("partition", "offset", "timestamp", "value").collect()
    return {(r.partition, r.offset): (r.timestamp, None if r.value is None else bytes(r.value)) for r in rows}


def from_commits(spark, tables, found, group, unusable, fixed=None):
    """The records from each partition's start on: its commit, or else ``unusable``, the first or the last position."""
    commits = {r.partition: r.committed_offset for r in spark.read.parquet(f"{tables}/group_offsets.parquet").where(
        f"group_id = '{group}'").collect()}
    starts = {}
    for partition in {p for p, _ in found}:
        offsets = [o for p, o in found if p == partition]
        first, end = min(offsets), max(offsets) + 1
        commit = commits.get(partition, -1)
        starts[partition] = commit if first <= commit <= end else first if unusable == "first" else end
    starts |= fixed or {}
    return {at: record for at, record in found.items() if at[1] >= starts[at[0]]}


def text(value):
    return None if value is None else value.decode("utf-8", "replace")


def landed(spark, tables, query):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in query(spark, tables).collect())


def test_relayed_records_keep_their_timestamp(spark, tables):
    expected = Counter((*at, stamp, value) for at, (stamp, value) in records(spark, tables, "json_topic").items() if value is not None)
    assert landed(spark, tables, stream_queries.timestamp_carry) == expected


def test_parquet_landing_holds_every_record(spark, tables):
    expected = Counter((*at, stamp, text(value)) for at, (stamp, value) in records(spark, tables, "string_topic").items())
    assert landed(spark, tables, stream_queries.parquet_stream_landing) == expected


def test_fan_out_topic_gets_every_text(spark, tables):
    expected = Counter((*at, text(value)) for at, (_, value) in records(spark, tables, "string_topic").items() if value is not None)
    assert landed(spark, tables, stream_queries.fan_out_relay) == expected


def test_written_topic_holds_texts_as_utf8(spark, tables):
    expected = Counter((*at, text(value).encode()) for at, (_, value) in records(spark, tables, "string_topic").items() if value is not None)
    assert landed(spark, tables, stream_queries.string_topic_write) == expected


def test_sequence_files_hold_texts_from_the_commit(spark, tables):
    found = from_commits(spark, tables, records(spark, tables, "string_topic"), "tokens-seqfile", "first")
    expected = Counter((text(value),) for _, value in found.values() if value is not None)
    assert landed(spark, tables, stream_queries.sequence_file_archive) == expected


def test_database_rows_start_at_the_commit_or_the_end(spark, tables):
    found = from_commits(spark, tables, records(spark, tables, "string_topic"), "tokens-db", "end")
    assert landed(spark, tables, stream_queries.topic_to_database) == Counter((*at, text(value)) for at, (_, value) in found.items())


def test_replayed_users_and_rejects_are_all_records_from_the_start(spark, tables):
    found = from_commits(spark, tables, records(spark, tables, "avro_topic"), "avro-replay", "first", {0: 348})
    users = stream_queries.avro_offset_replay(spark, tables).collect()
    rejects = stream_queries.avro_replay_rejects(spark, tables).collect()
    assert users and Counter((r.src_partition, r.src_offset) for r in [*users, *rejects]) == Counter(list(found))
    for r in users:
        assert (r.timestamp, bytes(r.value)) == found[r.src_partition, r.src_offset]
        assert r.name.encode() in bytes(r.value)
