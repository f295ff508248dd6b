"""Physical plans of the jobs use built-in expressions only: no Python UDF
evaluation, and no cartesian or nested-loop joins."""

import pytest

from chainmart.plans import ingest, marts, stores, warehouse

LAZY_JOBS = [
    ingest.normalize_addresses, ingest.validate_addresses, ingest.scale_amounts, ingest.eth_to_wei,
    ingest.add_surrogate_key, ingest.invalid_address_report, ingest.token_transfer_totals,
    ingest.token_wallet_net_flows, ingest.fetch_outcome_daily, ingest.read_explorer_responses,
    ingest.fetch_outcomes, ingest.scan_raw_wallets, ingest.scan_raw_transactions, ingest.normalize_transactions,
    ingest.normalize_transactions_lenient, ingest.normalize_token_transfers, ingest.discover_counterparties,
    ingest.counterparty_tx_counts, ingest.changed_transactions_since, ingest.changed_wallets_since,
    stores.refresh_fetch_counts, stores.lookup_wallets, stores.merge_report,
    marts.stg_transactions, marts.ods_transactions, marts.running_volume_raw, marts.int_wallet_transactions,
    marts.int_daily_transactions, marts.wallet_daily_activity, marts.wallet_daily_balance,
    marts.expected_vs_actual_counts, marts.raw_warehouse_reconcile, marts.approx_daily_unique_wallets,
    marts.approx_wallet_counterparties, marts.wallet_stats, marts.overall_stats, marts.raw_stats,
    marts.load_statistics, marts.warehouse_statistics, marts.recently_loaded_count, marts.table_counts,
    marts.top_wallets_by_volume, marts.account_history, marts.check_unique, marts.check_not_null,
    marts.check_accepted_values, marts.check_relationships, marts.score_anomalies, marts.freshness_anomalies,
    marts.event_freshness_anomalies, marts.all_columns_anomalies, marts.column_anomalies,
    warehouse.daily_summary_replayed_runs,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f.__name__)
def test_plan_stays_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__} plans {op}"
