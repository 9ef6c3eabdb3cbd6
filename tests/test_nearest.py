"""Distances to the nearest earlier arrival, against a plain search over all pairs."""

import random

from pyspark.sql import functions as F

from keyspan.operators.dedupe import flag_duplicates
from keyspan.operators.nearest import nearest_sightings

BASE = 1_700_000_000_000


def test_nearest_sightings_match_a_search_over_all_pairs(spark):
    rnd = random.Random(11)
    rows = [(rnd.randrange(2), seq, rnd.choice(["a", "a", "b", "", None]), BASE + rnd.randrange(0, 900, 3))
            for seq in range(500)]
    df = spark.createDataFrame(rows + rows[:40], "part int, seq long, id string, ms long").withColumn(
        "ts", F.timestamp_millis("ms"))
    reach, retention = 50, 300
    got = {(r["part"], r["seq"]): (r["back_ms"], r["ahead_ms"])
           for r in nearest_sightings(df, "id", "ts", "seq", ["part"], reach, retention).collect()}
    want = {}
    for p, s, i, t in rows:
        earlier = [(bi, bt) for bp, bs, bi, bt in rows if bp == p and bs < s and bi is not None]
        newest = max((bt for _, bt in earlier), default=0)
        near = [bt - t for bi, bt in earlier if bi == i and abs(bt - t) <= reach and bt >= newest - retention]
        if i is not None:
            want[p, s] = (min((-d for d in near if d <= 0), default=None), min((d for d in near if d >= 0), default=None))
    assert got == want


def test_records_that_share_a_position_do_not_precede_each_other(spark):
    rows = [(1, "a", 0), (2, "a", 3_000), (2, "a", 90_000), (2, "b", 90_000), (3, "b", 95_000)]
    df = spark.createDataFrame(rows, "seq long, id string, ms long").withColumn("ts", F.timestamp_millis("ms"))
    flags = flag_duplicates(df, "id", "ts", ["seq"], 10_000, retention_ms=1_000)
    dropped = {(r["seq"], r["id"], r["ms"]) for r in flags.where("is_duplicate").collect()}
    # the second row is judged by the first alone: stream time is then still 0
    assert dropped == {(2, "a", 3_000), (3, "b", 95_000)}
