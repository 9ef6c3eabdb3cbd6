"""Sessions, the last event before a payment, replayed stretches and the loaded events, on rows made for these tests."""

import datetime as dt
import json

import pytest

from keyspan.plans.account_jobs import payments_with_last_event, sessions
from keyspan.plans.order_load import load_order_events, parsed_orders
from keyspan.sources.offsets import replayed_stretches
from keyspan.sources.records import MARKER_SCHEMA, PLAIN_RECORD_SCHEMA, RECORD_SCHEMA
from keyspan.sources.versions import VersionedTables
from pyspark.sql import functions as F

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def after(ms):
    return START + dt.timedelta(milliseconds=ms)


def event(id, type="order_created", **more):
    return json.dumps({"event_id": id, "type": type, "currency": "EUR", "amount": 1, **more})


def test_a_pause_of_exactly_the_gap_goes_on(spark):
    times = [0, 999, 1999, 2999, 4000, 4000, 9000]
    actions = spark.createDataFrame([("a", after(t)) for t in times] + [("", after(5))], "who string, at timestamp")
    out = sessions(actions, "who", "at", 1000, n=F.lit(True))
    ms = {(r.who, (r.session_start.timestamp() * 1000 - r.session_end.timestamp() * 1000), r.n) for r in out.collect()}
    assert ms == {("a", -2999, 4), ("a", 0, 2), ("a", 0, 1), ("", 0, 1)}


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_the_last_event_before_a_payment(spark, scratch):
    hour = 3_600_000
    write(spark, scratch, "topic_records", [
        ("t", 0, 0, after(0), "a", event("1", "first"), None),
        ("t", 0, 1, after(5 * hour), "a", event("1", "first"), None),      # a copy, which does not count
        ("t", 0, 2, after(9 * hour), "a", event("2", "tie"), None),
        ("t", 1, 0, after(9 * hour), "a", event("3", "later partition"), None),
        ("t", 1, 1, after(0), None, event("4"), None),
        ("t", 1, 2, after(0), "a", "[1]", None),
    ], RECORD_SCHEMA)
    write(spark, scratch, "right_records", [
        ("p", 0, 0, after(8 * hour), "a", "early"), ("p", 0, 0, after(8 * hour), "a", "early"),
        ("p", 0, 1, after(9 * hour), "a", "same time"), ("p", 0, 2, after(9 * hour), None, "no key"),
        ("p", 0, 3, after(-1), "a", "before all"), ("p", 0, 4, after(0), "a", None),
    ], PLAIN_RECORD_SCHEMA)
    out = payments_with_last_event(spark, scratch).collect()
    assert sorted((r.offset, r.event_type, r.age_ms) for r in out) == [
        (0, "first", 8 * hour), (1, "later partition", 0), (2, None, None), (3, None, None)]


@pytest.mark.parametrize("low,high", [(0, 1), (3, 11), (32_760, 32_776), (5, 100_000), (32_768, 65_536), (200_000, 200_001)])
def test_replayed_records_are_counted_exactly(spark, low, high):
    offsets = [o for o in range(0, 100_000) if o % 7 and o % 5]
    log = spark.createDataFrame([("t", 0, o) for o in offsets + offsets[:50]], "topic string, partition int, offset long")
    commits = spark.createDataFrame(
        [("g", "t", 0, high, after(0), None), ("g", "t", 0, low, after(1), None), ("g", "t", 0, low, after(1), "again"),
         ("g", "t", 1, 5, after(0), None), ("g", "t", 1, 6, after(1), None)],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string")
    row, = replayed_stretches(commits, log).collect()
    assert (row.from_offset, row.to_offset, row.moved_at) == (low, high, after(1).replace(tzinfo=None))
    assert row.records == sum(low <= o < high for o in offsets)


def test_events_and_quarantine_hold_every_committed_record(spark, scratch):
    at = "2026-06-01T08:30:00.000Z"
    values = [event("1", note=" n ", occurred_at=at), event("1", note="resent"), event("2", amount=2.345, account=5),
              event("3", amount="1"), event("4", amount=1e60), event(5), "[]", "{", "", None, event("6", occurred_at="2026-06-31T08:30:00.000Z")]
    rows = [("t", 0, i, after(i), "k", v, None) for i, v in enumerate(values)]
    write(spark, scratch, "topic_records", [*rows, rows[0], ("t", 0, 99, after(9), "k", event("7"), 1)], RECORD_SCHEMA)
    write(spark, scratch, "txn_markers", [("t", 0, 100, after(9), 1, "ABORT")], MARKER_SCHEMA)
    for _ in range(2):   # the second load is a retry
        events = {r.event_id: r for r in load_order_events(spark, scratch, f"{scratch}/out").collect()}
    kept = VersionedTables(spark, f"{scratch}/out").read(
        "quarantine", parsed_orders(spark.createDataFrame([], RECORD_SCHEMA)).select(*RECORD_SCHEMA.names, "reason").schema)
    reasons = {r.offset: r.reason for r in kept.collect()}
    assert {k: r.copies for k, r in events.items()} == {"1": 2, "2": 1, "6": 1}
    assert events["1"].note == " n " and events["1"].occurred_at == dt.datetime(2026, 6, 1, 8, 30)
    assert (str(events["2"].amount), events["2"].account, events["6"].occurred_at) == ("2.35", None, None)
    assert sorted(reasons) == [3, 4, 5, 6, 7, 8, 9] and kept.count() == 7
    assert reasons[9] == "no value" and reasons[7] == "not JSON" and reasons[6] == "not a JSON object"
    assert reasons[3].endswith(": amount") and reasons[5].endswith(": event_id")
