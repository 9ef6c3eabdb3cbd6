"""Re-keying, counts, transactions and offsets on small hand-made logs."""

import random

from pyspark.sql import functions as F
from keyspan.sources.offsets import consumer_lag, latest_commits, offset_gaps, resume_from_commits
from keyspan.sources.transactions import read_committed, transaction_outcomes

BASE = 1_700_000_000_000


def recs(spark, rows):
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, "
                                     "producer_id long")
    return df.withColumn("timestamp", F.timestamp_millis(F.lit(BASE)))


def _txn_model(records, markers):
    """Brute force: next marker of the same producer in the same log."""
    out = {}
    for (tp, p, o, pid) in records:
        if pid is None:
            out[(p, o)] = (None, None)
            continue
        nxt = [(mo, c) for (mtp, mp, mo, mpid, c) in markers if (mtp, mp, mpid) == (tp, p, pid) and mo > o]
        out[(p, o)] = min(nxt) if nxt else (None, None)
    return out


def test_read_committed_and_outcomes_match_brute_force(spark):
    rnd = random.Random(3)
    records, markers, used = [], [], set()
    for p in range(2):
        for o in range(120):
            if rnd.random() < 0.1:
                markers.append(("t", p, o, rnd.choice([1, 2]), rnd.choice(["COMMIT", "COMMIT", "ABORT"])))
            else:
                records.append(("t", p, o, rnd.choice([None, 1, 2])))
    rdf = recs(spark, [(tp, p, o, f"k{o}", f"v{o}", pid) for tp, p, o, pid in records])
    mdf = spark.createDataFrame(markers, "topic string, partition int, offset long, producer_id long, control string")
    model = _txn_model(records, markers)
    visible = {(r["partition"], r["offset"]) for r in read_committed(rdf, mdf, chunk_span=16).collect()}
    want = {k for k, (mo, c) in model.items() if c == "COMMIT" or
            [pid for (tp, p, o, pid) in records if (p, o) == k][0] is None}
    assert visible == want
    got = {(r["partition"], r["producer_id"], r["marker_offset"]): (r["outcome"], r["records"])
           for r in transaction_outcomes(rdf, mdf, chunk_span=16).collect()}
    for (tp, p, mo, pid, c) in markers:
        n = sum(1 for (rp, ro), (m, _) in model.items() if rp == p and m == mo and
                [x for x in records if (x[1], x[2]) == (rp, ro)][0][3] == pid)
        assert got[(p, pid, mo)] == (c, n)
    opens = {(p, pid) for (tp, p, o, pid) in records if pid is not None and model[(p, o)][0] is None}
    assert {(p, pid) for (p, pid, mo), (c, n) in got.items() if c == "OPEN"} == opens


def test_offset_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    occupied = sorted({rnd.randrange(100, 400) for _ in range(150)})
    df = spark.createDataFrame([("t", 0, o) for o in occupied + occupied[:5]],
                               "topic string, partition int, offset long")
    got = sorted((r["first_missing"], r["last_missing"], r["missing"])
                 for r in offset_gaps(df, chunk_span=32).collect())
    want = [(a + 1, b - 1, b - a - 1) for a, b in zip(occupied, occupied[1:]) if b > a + 1]
    assert got == want


def test_latest_commit_wins_even_when_it_moves_back(spark):
    commits = spark.createDataFrame([
        ("g", "t", 0, 50, BASE), ("g", "t", 0, 80, BASE + 10), ("g", "t", 0, 30, BASE + 20),
        ("g", "t", 1, 10, BASE), ("g", "t", 1, 12, BASE)],
        "group_id string, topic string, partition int, committed_offset long, ms long").withColumn(
        "commit_time", F.timestamp_millis("ms")).drop("ms")
    latest = {r["partition"]: r["committed_offset"] for r in latest_commits(commits).collect()}
    assert latest == {0: 30, 1: 12}
    rdf = recs(spark, [("t", p, o, "k", "v", None) for p in (0, 1, 2) for o in (5, 29, 30, 31)])
    resumed = sorted((r["partition"], r["offset"]) for r in resume_from_commits(rdf, commits, "g", "t").collect())
    assert resumed == [(0, 30), (0, 31), (1, 29), (1, 30), (1, 31), (2, 5), (2, 29), (2, 30), (2, 31)]
    lag = {r["partition"]: r["lag"] for r in consumer_lag(commits, rdf.select("topic", "partition", "offset"))
           .collect()}
    assert lag == {0: 2, 1: 20}
