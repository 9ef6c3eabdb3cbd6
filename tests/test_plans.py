"""Physical plans of the table operators: built-in expressions only, no pair explosion."""

import os

from keyspan.operators.dedupe import flag_duplicates
from keyspan.plans import join_jobs, log_jobs, topic_dedupe

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_windows_see_one_row_for_each_millisecond(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "topic_records.parquet")).distinct()
    flagged = flag_duplicates(df, "value", "timestamp", ["timestamp", "partition", "offset"])
    plan = plan_of(flagged)
    for word in FORBIDDEN:
        assert word not in plan
    # sightings are combined before they are shuffled, and again before the windows
    windows = plan[plan.rindex("Window"):]
    assert "partial_min(__ks_seq" in windows and windows.index("partial_min(__ks_seq") > windows.index("Exchange hashpartitioning")


def test_table_jobs_use_no_python_or_cartesian(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in [topic_dedupe.flag_topic_duplicates(spark, folder), join_jobs.joined_counts_by_key(spark, folder),
               log_jobs.read_committed_records(spark, folder), log_jobs.offset_gaps_job(spark, folder),
               topic_dedupe.late_records(spark, folder)]:
        plan = plan_of(df)
        for word in FORBIDDEN:
            assert word not in plan, word


def test_scan_prunes_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = log_jobs.offset_gaps_job(spark, folder)
    plan = plan_of(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "topic_records" in line]
    assert scans and all("value" not in s.split("ReadSchema:")[1] for s in scans)


def test_running_values_shuffle_no_records_for_a_join(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in [topic_dedupe.late_records(spark, folder), log_jobs.read_committed_records(spark, folder)]:
        assert "Join" not in plan_of(df)
