"""Every batch job against its reference SQL in DuckDB, on the shared tables."""

import os

import pytest

from keyspan.plans import account_jobs as A
from keyspan.plans import events_jobs as E
from keyspan.plans import join_jobs as J
from keyspan.plans import ledger_jobs
from keyspan.plans import log_jobs as L
from keyspan.plans import order_jobs as O
from keyspan.plans import order_load
from keyspan.plans import topic_dedupe as T
from tests.sqlcheck import compare, duck

JOBS = {
    "dedupe_topic": (T.dedupe_topic, T.PARTITION_DEDUPE_SQL),
    "flag_duplicates": (T.flag_topic_duplicates, T.PARTITION_FLAGS_SQL),
    "sightings_ledger": (T.sightings_ledger, T.SIGHTINGS_SQL),
    "dedupe_global": (T.dedupe_global, T.GLOBAL_VALUE_DEDUPE_SQL),
    "dedupe_by_event_id": (T.dedupe_by_event_id, T.EVENT_ID_DEDUPE_SQL),
    "dedupe_by_key_value": (T.dedupe_by_key_value, T.KEY_VALUE_DEDUPE_SQL),
    "late_records": (T.late_records, T.LATE_RECORDS_SQL),
    "duplicate_summary": (T.duplicate_summary, T.DUPLICATE_SUMMARY_SQL),
    "top_duplicate_ids": (T.top_duplicate_ids, T.TOP_DUPLICATE_IDS_SQL),
    "kept_count_by_value": (T.kept_count_by_value, T.KEPT_COUNT_BY_VALUE_SQL),
    "resends_by_account": (T.resends_by_account, T.RESENDS_BY_ACCOUNT_SQL),
    "compare_dedupe_durations": (T.compare_dedupe_durations, T.COMPARED_DURATIONS_SQL),
    "dedupe_delay_profile": (T.dedupe_delay_profile, T.DELAY_PROFILE_SQL),
    "dedupe_incremental": (ledger_jobs.dedupe_incremental, ledger_jobs.INCREMENTAL_DEDUPE_SQL),
    "merge_sightings_ledger": (ledger_jobs.merge_sightings_ledger, ledger_jobs.MERGED_LEDGER_SQL),
    "prune_sightings_ledger": (T.prune_sightings_ledger, T.PRUNED_LEDGER_SQL),
    "read_topic_records": (L.read_topic_records, L.DISTINCT_RECORDS_SQL),
    "inspect_records": (L.inspect_records, L.INSPECT_SQL),
    "rekey_topic": (L.rekey_topic, L.REKEYED_SQL),
    "count_by_value": (L.count_by_value, L.COUNT_BY_VALUE_SQL),
    "count_by_key": (L.count_by_original_key, L.COUNT_BY_KEY_SQL),
    "read_committed_records": (L.read_committed_records, L.READ_COMMITTED_SQL),
    "transaction_outcomes": (L.transaction_outcomes_job, L.TRANSACTION_OUTCOMES_SQL),
    "dedupe_committed": (L.dedupe_committed, L.COMMITTED_DEDUPE_SQL),
    "resume_from_commits": (L.resume_from_commits_job, L.RESUME_FROM_COMMITS_SQL),
    "consumer_lag": (L.consumer_lag_job, L.CONSUMER_LAG_SQL),
    "offset_gaps": (L.offset_gaps_job, L.OFFSET_GAPS_SQL),
    "publish_atomic": (L.publish_atomic_job, L.DISTINCT_RECORDS_SQL),
    "write_idempotent": (L.write_idempotent_job, L.DISTINCT_RECORDS_SQL),
    "compact_topic": (L.compact_topic, L.COMPACTED_SQL),
    "daily_order_totals": (O.daily_order_totals, O.DAILY_ORDER_TOTALS_SQL),
    "reconcile_orders": (O.reconcile_orders, O.RECONCILED_ORDERS_SQL),
    "load_order_events": (order_load.load_order_events, order_load.LOADED_ORDER_EVENTS_SQL),
    "account_sessions": (A.account_sessions, A.ACCOUNT_SESSIONS_SQL),
    "payments_with_last_event": (A.payments_with_last_event, A.PAYMENTS_WITH_LAST_EVENT_SQL),
    "replayed_stretches": (L.replayed_stretches_job, L.REPLAYED_STRETCHES_SQL),
    "window_join": (J.window_join_job, J.WINDOW_JOIN_SQL),
    "joined_counts_by_key": (J.joined_counts_by_key, J.JOINED_COUNTS_SQL),
    "dedupe_then_join": (J.dedupe_then_join, J.DEDUPED_JOIN_SQL),
    "join_unmatched_checkouts": (J.join_unmatched_checkouts, J.UNMATCHED_CHECKOUTS_SQL),
    "dedupe_events_by_type": (E.dedupe_events_by_type, E.EVENTS_BY_TYPE_SQL),
    "dedupe_events_null_ids": (E.dedupe_events_null_ids, E.EVENTS_NULL_IDS_SQL),
    "dedupe_events_out_of_order": (E.dedupe_events_out_of_order, E.EVENTS_OUT_OF_ORDER_SQL),
    "dedupe_events_scoped_delayed": (E.dedupe_events_scoped_delayed, E.EVENTS_SCOPED_DELAYED_SQL),
    "join_events_view_click": (E.join_events_view_click, E.VIEW_CLICK_PAIRS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    job, sql = JOBS[name]
    missing, extra = compare(job(spark, folder), duck(folder), sql)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


@pytest.mark.parametrize("name,counts", [
    ("dedupe_events_by_type", {"sf0.001": 988, "sf0.01": 8925}),
    ("dedupe_events_null_ids", {"sf0.001": 992, "sf0.01": 9149}),
    ("dedupe_events_out_of_order", {"sf0.001": 988, "sf0.01": 8947}),
    ("dedupe_events_scoped_delayed", {"sf0.001": 1000, "sf0.01": 9905}),
    ("join_events_view_click", {"sf0.001": 1, "sf0.01": 6}),
])
def test_events_row_counts(spark, data_dir, name, counts):
    for sf, n in counts.items():
        assert JOBS[name][0](spark, os.path.join(data_dir, sf)).count() == n


def test_events_row_counts_of_the_largest_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    assert E.dedupe_events_by_type(spark, folder).count() == 31_335
    assert E.dedupe_events_scoped_delayed(spark, folder).count() == 92_514


def test_scoped_delayed_without_retention(spark, data_dir):
    out = E.dedupe_events_scoped_delayed(spark, os.path.join(data_dir, "sf0.01"), retention_ms=None)
    assert out.count() == 9879


def test_approx_distinct_within_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["partition"], r["hour"]): r["distinct_ids"] for r in T.approx_distinct_ids(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT \"partition\", date_trunc('hour', \"timestamp\"), count(DISTINCT value) "
        "FROM topic_records GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for p, h, n in exact:
        key = (p, h.replace(tzinfo=None))
        assert abs(got[key] - n) <= (0.05 * n if n >= 900 else 0)
