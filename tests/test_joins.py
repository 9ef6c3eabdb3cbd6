"""The windowed key join on small hand-made cases."""

from pyspark.sql import functions as F

from keyspan.operators.join import joined_records, partner_counts, window_join

BASE = 1_700_000_000_000


def side(spark, rows, partition=0):
    data = [("t", partition, i, BASE + t, k, v) for i, (k, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, ms long, key string, value string")
    return df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")


def pairs(spark, left, right, window_ms=300_000):
    l = side(spark, left, 0).where("value is not null")
    r = side(spark, right, 1).where("value is not null")
    return joined_records(window_join(l, r, window_ms=window_ms))


def test_keys_that_differ_do_not_join(spark):
    assert pairs(spark, [("4", "test9", 0)], [("5", "test10", 10000)]).count() == 0
    got = pairs(spark, [("4", "test9", 0)], [("4", "test10", 10000)]).select("key", "value").collect()
    assert [tuple(r) for r in got] == [("4", "left=test9, right=test10")]


def test_bounds_are_inclusive(spark):
    right = [("k", f"r{t}", t) for t in (-300001, -300000, 0, 300000, 300001)]
    got = sorted(r["value"] for r in pairs(spark, [("k", "x", 0)], right).collect())
    assert got == ["left=x, right=r-300000", "left=x, right=r0", "left=x, right=r300000"]


def test_every_pair_and_nulls(spark):
    left = [("k", "a", 0), ("k", "b", 1), ("k", None, 2), (None, "c", 0)]
    right = [("k", "x", 0), ("k", "y", 1), (None, "z", 0)]
    got = sorted(r["value"] for r in pairs(spark, left, right).collect())
    assert got == ["left=a, right=x", "left=a, right=y", "left=b, right=x", "left=b, right=y"]


def test_later_timestamp_is_kept(spark):
    row = pairs(spark, [("k", "a", 5000)], [("k", "b", 1000)]).collect()[0]
    assert int(row["timestamp"].timestamp() * 1000) == BASE + 5000


def test_matches_brute_force_across_cells(spark):
    import random
    rnd = random.Random(7)
    left = [(rnd.choice("ab"), f"l{i}", rnd.randrange(0, 3000)) for i in range(150)]
    right = [(rnd.choice("ab"), f"r{i}", rnd.randrange(0, 3000)) for i in range(150)]
    got = sorted(r["value"] for r in pairs(spark, left, right, window_ms=100).collect())
    want = sorted(f"left={lv}, right={rv}" for lk, lv, lt in left for rk, rv, rt in right
                  if lk == rk and abs(lt - rt) <= 100)
    assert got == want


def test_partner_counts_equal_the_listed_pairs(spark):
    # dense and negative times, equal times, gaps of exactly the window and one more, a key on one side only
    side = "SELECT {key} key, timestamp_millis({t}) timestamp, id n FROM range({rows})"
    left = spark.sql(side.format(key="if(id % 9 = 0, null, id % 3)", t="(id * 7919) % 400 - 200", rows=300))
    right = spark.sql(side.format(key="id % 2", t="(id * 104729) % 350 - 100", rows=200))
    for window in (0, 1, 10, 1000):
        pairs = window_join(left, right, window_ms=window)
        want = pairs.groupBy("l.key").agg(F.count("*"), F.count_distinct("l.n"), F.count_distinct("r.n"))
        got = partner_counts(left, right, window_ms=window)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_busy_cell_is_joined_by_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000"}
    before = {name: spark.conf.get(name, None) for name in settings}
    busy, rare = "id < 6000", F.concat(F.lit("k"), F.col("id"))
    frames = [spark.range(0, n, numPartitions=8).select(
        F.when(F.expr(busy) & (F.col("id") % 3 != 0), "busy").otherwise(rare).alias("key"), F.col("id").alias("n"),
        F.timestamp_millis(F.col("id") % 1000).alias("timestamp")) for n in (6000, 60)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = window_join(*frames).select("l.n", F.col("r.n").alias("m"))
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan
    assert len(rows) == len(set(rows)) == 4000 * 40 + 20
