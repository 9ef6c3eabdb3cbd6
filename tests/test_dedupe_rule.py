"""The dedupe rule on small hand-made cases, including odd ones."""

import random

import pytest
from pyspark.sql import functions as F

from keyspan.operators.dedupe import dedupe, flag_duplicates
from tests.helpers import cases_df, kept_seqs

CASES = [
    ("D1", 300000, "A@0 B@1000 A@2000 A@3000 B@4000 C@5000 C@6000 A@7000 B@8000", [0, 1, 5]),
    ("D2", 300000, "M@0 M@1000", [0]),
    ("D3", 300000, "A@0 A@150000 B@0 B@150001", [0, 2, 3]),
    ("D4", 300000, "A@0 A@120000 A@240000 A@360000 A@480000 A@600000 A@720000 A@840000 A@1000000", [0, 8]),
    ("D5", 300000, "A@200000 A@50000 B@200000 B@49999 C@0 C@900000 C@1000", [0, 2, 3, 4, 5]),
    ("D6", 300000, "A@0 A@240000 A@120000", [0, 1]),
    ("D7", 5, "A@10 A@12 B@10 B@13 C@10 C@7 D@10 D@6", [0, 2, 3, 4, 6, 7]),
    ("D8", 1, "A@10 A@10 A@11 A@9", [0, 2]),
    ("D9", 300000, "NULL@0 NULL@0 EMPTY@0 EMPTY@0", [0, 1, 2]),
]


@pytest.mark.parametrize("name,duration,spec,kept", CASES, ids=[c[0] for c in CASES])
def test_fixture_cases(spark, name, duration, spec, kept):
    df = cases_df(spark, spec)
    out = dedupe(df, "id", "ts", ["seq"], duration_ms=duration)
    assert kept_seqs(out) == kept


@pytest.mark.parametrize("name,duration,spec,kept", CASES, ids=[c[0] for c in CASES])
def test_fixture_cases_with_retention(spark, name, duration, spec, kept):
    # no case spans an hour, so a 60-minute retention changes nothing
    df = cases_df(spark, spec)
    out = dedupe(df, "id", "ts", ["seq"], duration_ms=duration, retention_ms=3_600_000, chunk_span=2)
    assert kept_seqs(out) == kept


def test_duration_below_one_ms_is_rejected(spark):
    df = cases_df(spark, "A@0")
    with pytest.raises(ValueError):
        dedupe(df, "id", "ts", ["seq"], duration_ms=0)


def test_late_data_retention(spark):
    spec = "A@0 B@36000000 C@36000001 A@1000 A@1000 Z@2000"
    df = cases_df(spark, spec)
    with_ret = dedupe(df, "id", "ts", ["seq"], retention_ms=3_600_000, chunk_span=2)
    assert kept_seqs(with_ret) == [0, 1, 2, 3, 4, 5]
    without = dedupe(df, "id", "ts", ["seq"])
    assert kept_seqs(without) == [0, 1, 2, 5]


def test_partition_scope(spark):
    same = cases_df(spark, "X@0 X@0 X@0", scope=[0, 0, 0])
    assert kept_seqs(dedupe(same, "id", "ts", ["seq"], scope=["part"])) == [0]
    own = cases_df(spark, "X@0 X@0 X@0", scope=[0, 1, 2])
    assert kept_seqs(dedupe(own, "id", "ts", ["seq"], scope=["part"])) == [0, 1, 2]
    assert kept_seqs(dedupe(own, "id", "ts", ["seq"])) == [0]


def test_incremental_against_context(spark):
    d4 = CASES[3][2].split()
    first = cases_df(spark, " ".join(d4[:4]))
    kept1 = dedupe(first, "id", "ts", ["seq"])
    assert kept_seqs(kept1) == [0]
    ledger = first.select("part", F.col("id"), F.col("t").alias("t"))
    ledger = ledger.withColumn("t", F.col("t") + 1_700_000_000_000)
    second = cases_df(spark, " ".join(d4)).where("seq >= 4")
    kept2 = dedupe(second, "id", "ts", ["seq"], context=ledger, scope=["part"])
    assert kept_seqs(kept2) == [8]


def _model(rows, duration, retention=None):
    """Sequential model of the rule: rows are (seq, id, t, scope) in any order."""
    look_back, look_ahead = duration // 2, duration - duration // 2
    kept = []
    seen = {}
    stream = {}
    for seq, ident, t, sc in sorted(rows):
        s = stream.get(sc)
        dup = False
        if ident is not None:
            for bt in seen.get((sc, ident), []):
                if t - look_back <= bt <= t + look_ahead and (retention is None or s is None or bt >= s - retention):
                    dup = True
                    break
            seen.setdefault((sc, ident), []).append(t)
            stream[sc] = t if s is None else max(s, t)
        if not dup:
            kept.append(seq)
    return sorted(kept)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("retention", [None, 40])
def test_random_against_sequential_model(spark, seed, retention):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        ident = rnd.choice(["a", "b", "c", None, ""])
        rows.append((rnd.randrange(0, 10_000) * 1000 + i, ident, rnd.randrange(0, 200), rnd.randrange(0, 3)))
    duration = rnd.choice([1, 5, 10, 21])
    df = spark.createDataFrame(rows, "seq long, id string, t long, part int").withColumn(
        "ts", F.timestamp_millis("t"))
    out = dedupe(df, "id", "ts", ["seq"], duration_ms=duration, scope=["part"],
                 retention_ms=retention, chunk_span=1_000_000)
    assert kept_seqs(out) == _model(rows, duration, retention)


def test_flag_keeps_every_row(spark):
    df = cases_df(spark, CASES[0][2])
    flagged = flag_duplicates(df, "id", "ts", ["seq"])
    assert flagged.count() == 9
    assert flagged.where("is_duplicate").count() == 6
    assert flagged.where("is_duplicate is null").count() == 0


@pytest.mark.parametrize("retention", [None, 3_600_000])
def test_exact_repeats_count_once(spark, retention):
    # every row of D4 and D5 delivered twice, as a dump may repeat records
    for spec, kept in [(CASES[3][2], [0, 8]), (CASES[4][2], [0, 2, 3, 4, 5])]:
        df = cases_df(spark, spec)
        doubled = df.unionByName(df)
        out = dedupe(doubled, "id", "ts", ["seq"], retention_ms=retention, exact_repeats=True, chunk_span=2)
        assert sorted(r["seq"] for r in out.collect()) == kept


@pytest.mark.parametrize("seed", [4, 5])
def test_random_with_staged_retention_pass(spark, scratch, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        ident = rnd.choice(["a", "b", None, ""])
        rows.append((rnd.randrange(0, 10_000) * 1000 + i, ident, rnd.randrange(0, 200), rnd.randrange(0, 2)))
    df = spark.createDataFrame(rows, "seq long, id string, t long, part int").withColumn(
        "ts", F.timestamp_millis("t"))
    out = dedupe(df, "id", "ts", ["seq"], duration_ms=11, scope=["part"], retention_ms=30,
                 chunk_span=1_000_000, stage_dir=f"{scratch}/stage")
    assert kept_seqs(out) == _model(rows, 11, 30)


@pytest.mark.parametrize("seed", [6, 7])
@pytest.mark.parametrize("repeats", [False, True])
def test_time_first_order_against_model(spark, seed, repeats):
    # arrival order (t, seq): the time-ordered form of the operator; many equal times
    rnd = random.Random(seed)
    rows = []
    for i in range(500):
        t = rnd.randrange(0, 400)
        rows.append((t * 1_000_000 + i, rnd.choice(["a", "b", "c", None, ""]), t, rnd.randrange(0, 2)))
    df = spark.createDataFrame(rows, "seq long, id string, t long, part int").withColumn(
        "ts", F.timestamp_millis("t"))
    if repeats:
        df = df.unionByName(df.limit(100))
    for duration, scope in [(21, ["part"]), (4, [])]:
        out = dedupe(df, "id", "ts", ["ts", "seq"], duration_ms=duration, scope=scope, exact_repeats=repeats)
        model_rows = [(s, i, t, p if scope else 0) for s, i, t, p in rows]
        assert kept_seqs(out) == _model(model_rows, duration)


def test_staged_pass_with_shuffled_joins(spark, scratch, no_broadcasts):
    # neither repeats nor late records are small enough to be broadcast
    rnd = random.Random(9)
    rows = [(rnd.randrange(0, 10_000) * 1000 + i, rnd.choice(["a", "b", None]), rnd.randrange(0, 200), 0)
            for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, id string, t long, part int").withColumn(
        "ts", F.timestamp_millis("t"))
    out = dedupe(df, "id", "ts", ["seq"], duration_ms=11, scope=["part"], retention_ms=30,
                 stage_dir=f"{scratch}/stage")
    assert kept_seqs(out) == _model(rows, 11, 30)


@pytest.mark.parametrize("retention", [None, 3_600_000])
def test_busy_id_within_one_window(spark, no_broadcasts, retention):
    # a third of all records are one id, hundreds of them in each of a few milliseconds
    busy = [(i, "busy", (i * 7919) % 300_000 // 1000 * 1000) for i in range(0, 60_000, 3)]
    others = [(i, f"id-{i // 4}", i % 300_000) for i in range(60_000) if i % 3]
    df = spark.createDataFrame(busy + others, "seq long, id string, t long").withColumn(
        "ts", F.timestamp_millis("t"))
    seen, kept = {}, []
    for seq, ident, t in sorted(busy + others):
        earlier = seen.setdefault(ident, set())
        if not any(t - 150_000 <= b <= t + 150_000 for b in earlier):
            kept.append(seq)
        earlier.add(t)
    out = dedupe(df, "id", "ts", ["seq"], retention_ms=retention)
    assert kept_seqs(out) == kept


def test_only_narrow_rows_are_staged(spark, scratch):
    """Texts and other columns are joined to the verdict in the end; exact repeats of kept and dropped records count once."""
    rows = [(0, 0, 1_000, "a", "x"), (0, 0, 1_000, "a", "x"), (0, 1, 2_000, "a", "y"), (0, 1, 2_000, "a", "y"),
            (0, 2, 3_000, "b", None), (0, 3, 4_000, None, "z"), (0, 3, 4_000, None, "z")]
    records = spark.createDataFrame(rows, "partition int, offset long, ms long, value string, note string")
    records = records.withColumn("timestamp", F.timestamp_millis("ms"))
    flags = flag_duplicates(records, "value", "timestamp", ["offset"], scope=["partition"], retention_ms=3_600_000,
                            stage_dir=f"{scratch}/stage", exact_repeats=True)
    assert sorted((r.offset, r.note, r.is_duplicate) for r in flags.where("note IS NOT NULL").collect()) == [
        (0, "x", False), (1, "y", True), (3, "z", False)]
    assert flags.count() == 4
    assert not {"value", "note", "timestamp"} & set(spark.read.parquet(f"{scratch}/stage").columns)
