"""Jobs about time give what plain Python gives, however the input is cut into batches."""

import datetime as dt
import random
from collections import Counter

import pytest

from ferry.operators.changelog import CHANGE_SCHEMA
from ferry.plans.enriched import rows_as_of
from ferry.sources.envelope import ENVELOPE_SCHEMA
from ferry.streaming import timed

DAY = dt.datetime(2026, 3, 2)
HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


def records(seed, n=400):
    """Records of three partitions, mostly in order of time, some hours late, some captured twice."""
    rng, rows = random.Random(seed), []
    for p in range(3):
        for o in range(n // 3):
            late = rng.choice([0] * 8 + [40, 90, 200, 600])
            value = rng.choice([b"a", b"b,a", b"a,a,", b"c", b"", None])
            rows.append((rng.choice([None, b"", b"k", b"q"]), value, "t", p, o, DAY + MINUTE * (5 * o - late + rng.random()), 0))
    return rows + rng.sample(rows, n // 10)


def run_in_pieces(spark, tmp_path, rows, pieces, run):
    """Deliver rows piece by piece, each to a new start of the job on the same checkpoint."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    for i in range(pieces):
        spark.createDataFrame(rows[len(rows) * i // pieces:len(rows) * (i + 1) // pieces],
                              ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run(spark, source, out, checkpoint, bounded=True)
    return out


@pytest.mark.parametrize("pieces", [1, 3])
def test_sessions(spark, tmp_path, pieces):
    rows = records(1)
    random.Random(pieces).shuffle(rows)  # arrival order doesn't count
    visits = {}
    for _, value, _, p, o, at, _ in rows:
        for user in {*(value or b"").decode().split(",")} - {""}:
            visits.setdefault(user, {})[p, o] = at
    expected = []
    for user, times in visits.items():
        for at in sorted(times.values()):
            if expected and expected[-1][0] == user and at - expected[-1][2] <= 30 * MINUTE:
                expected[-1][2:] = [at, expected[-1][3] + 1]
            else:
                expected.append([user, at, at, 1])
    out = run_in_pieces(spark, tmp_path, rows, pieces, timed.run_user_sessions)
    assert sorted(map(list, timed.read_user_sessions(spark, out).collect())) == sorted(expected)


@pytest.mark.parametrize("pieces", [1, 4])
def test_hourly_counts(spark, tmp_path, pieces):
    rows = sorted(records(2), key=lambda r: r[4])  # each partition in order of offset
    counts, late_records, newest = {}, Counter(), {}
    for key, _, _, p, o, at, _ in sorted(dict.fromkeys(rows), key=lambda r: r[3:5]):
        end = at.replace(minute=0, second=0, microsecond=0) + HOUR
        late = p in newest and newest[p] >= end + HOUR
        counts.setdefault((f"{at:%Y%m%d%H}", key), [0, 0])[late] += 1
        late_records[p, o] += late
        newest[p] = max(at, newest.get(p, at))
    run = lambda *args, **options: timed.run_hourly_counts(*args, partitions=[0, 1, 2], **options)
    out = run_in_pieces(spark, tmp_path, rows, pieces, run)
    plain = lambda key: None if key is None else bytes(key)
    assert {(r.bucket, plain(r.key)): [r.on_time, r.late] for r in timed.read_hourly_counts(spark, out).collect()} == counts
    assert Counter((r.partition, r.offset) for r in timed.read_late_records(spark, out).collect()) == +late_records
    reached = f"{min(newest.values()) - 2 * HOUR:%Y%m%d%H}"
    closed = [(r.bucket, plain(r.key), r.on_time) for r in timed.read_closed_hours(spark, out).collect()]
    assert Counter(closed) == Counter((*key, n) for key, (n, _) in counts.items() if key[0] <= reached and n)


def test_rows_as_of(spark):
    rng = random.Random(3)
    time = lambda: DAY + MINUTE * rng.randrange(600)
    changes = [(seq, rng.choice("ruuud"), rng.randrange(5), rng.choice(["x", None]), rng.choice([1, None]), time()) for seq in range(200)]
    orders = [(i, rng.choice([None, 0, 1, 2, 3, 4, 9]), time()) for i in range(200)]
    expected = set()
    for i, user, at in orders:
        last = max((c for c in changes if c[2] == user and c[5] <= at), default=None)
        expected.add((i, user, at, *((last[0], last[3], last[4]) if last and last[1] != "d" else (None,) * 3)))
    found = rows_as_of(spark.createDataFrame(orders, "n int, user_id bigint, order_ts timestamp"),
                       spark.createDataFrame(changes + changes[:20], CHANGE_SCHEMA))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(orders)
