"""Runs of a consumer group that build on each other."""

import os

import pytest
from pyspark.sql import functions as F

from keyspan.plans import restart
from keyspan.plans.common import input_topic, table
from keyspan.plans.topic_dedupe import project_dedupe
from keyspan.sources.topics import read_topic_folder
from tests.sqlcheck import compare, duck


def test_first_run_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    missing, extra = compare(restart.restart_dedupe(spark, folder), duck(folder), restart.RESTARTED_DEDUPE_SQL)
    assert not missing and not extra


def test_runs_over_a_growing_topic_write_what_one_run_would(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    records, none = input_topic(spark, folder), table(spark, folder, "committed_offsets").limit(0)
    cut = {r["partition"]: r["cut"] for r in records.groupBy("partition").agg(
        F.percentile_approx("offset", 0.5).alias("cut")).collect()}
    half = F.create_map(*[F.lit(x) for pair in cut.items() for x in pair])[F.col("partition")]
    output, state = f"{scratch}/output", f"{scratch}/state"

    def run(rows):
        return restart.continue_dedupe(rows, none, "g", "shop.orders.v1", output, state)

    first = run(records.where(F.col("offset") < half))
    written = first.count()

    # the second run stops after its output is written, and is run again
    publish = restart.publish_atomic

    def stop_before_commits(df, path, *args):
        if path.endswith("/commits"):
            raise InterruptedError("stopped for the test")
        return publish(df, path, *args)

    monkeypatch.setattr(restart, "publish_atomic", stop_before_commits)
    with pytest.raises(InterruptedError):
        run(records)
    monkeypatch.setattr(restart, "publish_atomic", publish)
    second = run(records)
    assert written and second.count()
    assert run(records).count() == 0

    together = read_topic_folder(spark, output, records.schema)
    whole = project_dedupe(records)
    assert sorted(map(str, together.collect())) == sorted(map(str, whole.select(*together.columns).collect()))
