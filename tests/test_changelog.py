from ferry.operators.changelog import current_rows, deleted_ids, ip_totals, upsert_changes

from sorted_rows import rows

SCHEMA = "seq bigint, op string, id int, ip string, size int, ts timestamp"
# The worked change log: snapshot reads, an update moving id 2, an insert
# with a null size, and a delete of id 1.
EVENTS = [(1, "r", 1, "a", 10), (2, "r", 2, "a", 5), (3, "r", 3, "b", 7), (4, "u", 2, "b", 6),
          (5, "c", 4, "c", None), (6, "d", 1, None, None)]


def _events(spark, evs):
    return spark.createDataFrame([(*e, None) for e in evs], SCHEMA)


def test_totals_after_each_step(spark):
    totals = lambda n: rows(ip_totals(current_rows(_events(spark, EVENTS[:n]))))
    assert totals(3) == [("a", 2, 15), ("b", 1, 7)]
    assert totals(5) == [("a", 1, 10), ("b", 2, 13), ("c", 1, None)]
    assert totals(6) == [("b", 2, 13), ("c", 1, None)]


def test_repeats_and_order_change_nothing(spark):
    shuffled = [EVENTS[3], EVENTS[0], *EVENTS[::-1], EVENTS[0]]
    assert rows(ip_totals(current_rows(_events(spark, shuffled)))) == [("b", 2, 13), ("c", 1, None)]


def test_deleted_ids_keep_last_values(spark):
    got = rows(deleted_ids(_events(spark, EVENTS)))
    assert [(r[0], r[1], r[3], r[4]) for r in got] == [(1, 6, "a", 10)]


def test_upsert_changes_null_keys_match(spark):
    before = spark.createDataFrame([("a", 2, 15), (None, 1, 3), ("z", 1, 1)], "ip string, row_count bigint, size_sum bigint")
    after = spark.createDataFrame([("a", 1, 10), (None, 1, 3), ("c", 1, None)], "ip string, row_count bigint, size_sum bigint")
    assert rows(upsert_changes(before, after)) == [("a", "update", 1, 10), ("c", "insert", 1, None),
                                                   ("z", "delete", 1, 1)]
