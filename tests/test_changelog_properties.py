"""Change-log totals do not depend on repeats, delivery order or how the log
is cut into batches."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferry.operators.changelog import current_rows, ip_totals
from ferry.sources.changelog import change_events

SCHEMA = "seq bigint, op string, id int, ip string, size int, ts timestamp"

event = st.tuples(st.sampled_from(["r", "c", "u", "d"]), st.integers(1, 6),
                  st.sampled_from(["a", "b", "a ", None]), st.one_of(st.none(), st.integers(0, 2 ** 31 - 1)))


def _totals(spark, events):
    df = spark.createDataFrame([(*e, None) for e in events], SCHEMA)
    return sorted((tuple(r) for r in ip_totals(current_rows(df)).collect()), key=lambda t: (t[0] is not None, t[0] or "", t[1:]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_totals_ignore_repeats_and_order(spark, evs, rnd):
    log = [(seq, op, i, ip, size) for seq, (op, i, ip, size) in enumerate(evs)]
    delivered = log + [rnd.choice(log) for _ in range(len(log) // 2)]
    rnd.shuffle(delivered)
    assert _totals(spark, delivered) == _totals(spark, log)


def test_change_events_from_json(spark):
    texts = [json.dumps({"seq": 1, "op": "c", "id": 4, "ip": "x", "size": 3, "ts": "2026-03-02T00:00:00Z"}),
             "{bad", json.dumps({"op": "u", "id": 1})]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [(r.seq, r.op, r.id, r.ip, r.size) for r in change_events(df).collect()]
    assert got == [(1, "c", 4, "x", 3)]
