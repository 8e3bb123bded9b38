"""Registry of all jobs, indexed by category and by name."""

from rollbook.models import (
    credit_loss,
    inflow_risk,
    markov,
    nowcast,
    recoveries,
    roll_risk,
    segments,
)
from rollbook.plans.audits import duplicates, feeds, lookups, reports
from rollbook.plans.cure import alerts, rates, rechecks, stages
from rollbook.plans.cure import report as cure
from rollbook.plans.episodes import origins, spells
from rollbook.plans.inflow import breakdowns, sampling, trends
from rollbook.plans.inflow import report as inflow
from rollbook.plans.portfolio import (
    ageing,
    borrower_groups,
    customers,
    migration,
    sketches,
    versions,
)
from rollbook.plans.upkeep import (
    archive,
    corrections,
    loading,
    month_end,
    publishing,
    status,
)
from rollbook.plans.valuation import attributes, balances
from rollbook.streaming import crossings, ingest, mismatches, monitor, overdue_trend

JOBS_BY_CATEGORY = {
    "Valuation": (
        attributes.eligible_loans,
        attributes.enrich_loans,
        balances.principal_balance,
        balances.legacy_balance,
        balances.fx_revalue_daily,
        balances.fx_revalue_fixed,
        balances.fx_revalue_last_known,
        balances.cutover_balance,
    ),
    "Cure": (
        cure.cure_report,
        cure.cure_report_backfill,
        stages.baseline_state,
        stages.scope_overdue_feed,
        stages.reconcile_dpd,
        stages.fill_balance_gaps,
        stages.daily_loan_state,
        stages.threshold_crossings,
        stages.first_bucket_entries,
        stages.worst_entry_by_period,
        stages.product_groups,
        rates.roll_cure_rates,
        rates.roll_rate_trend,
        rates.entry_transition_matrix,
        rates.matured_roll_rates,
        rates.cure_status_by_cutoff,
        rechecks.false_cure_audit,
        rechecks.cure_report_restatement,
        alerts.branch_entry_spikes,
        alerts.collection_worklist,
    ),
    "Inflow": (
        inflow.inflow_report,
        inflow.inflow_rate,
        inflow.routed_dpd,
        inflow.performing_cohort,
        inflow.first_delinquency,
        inflow.exposure_at_delinquency,
        breakdowns.inflow_rate_by_segment,
        breakdowns.inflow_top_customers,
        breakdowns.inflow_fx_effect,
        breakdowns.inflow_outcomes,
        breakdowns.inflow_mix_decomposition,
        trends.inflow_rate_backfill,
        trends.inflow_daily_curve,
        trends.inflow_rolling_rate,
        trends.inflow_rate_as_known,
        sampling.cohort_audit_sample,
    ),
    "Episodes": (
        spells.delinquency_episodes,
        spells.default_spells,
        spells.time_to_cure_curve,
        spells.relapse_rates,
        origins.new_loan_vintages,
        origins.restructuring_resets,
        origins.loan_exits,
    ),
    "Portfolio": (
        ageing.daily_bucket_balances,
        ageing.portfolio_at_risk,
        migration.month_end_migration,
        migration.overdue_balance_bridge,
        customers.customer_cross_default,
        customers.exposure_concentration,
        borrower_groups.related_borrower_groups,
        versions.loan_attribute_history,
        sketches.approx_balance_quantiles,
        sketches.approx_overdue_customers,
    ),
    "Audits": (
        duplicates.duplicate_key_audit,
        duplicates.inflow_duplicate_impact,
        lookups.lookup_coverage_audit,
        lookups.loan_type_mismatches,
        feeds.dpd_source_agreement,
        feeds.dpd_jump_audit,
        feeds.snapshot_gaps,
        feeds.branch_snapshot_outages,
        feeds.booked_rate_drift,
        feeds.cutover_reconciliation,
        reports.scope_exclusion_waterfall,
        reports.report_reconciliation,
    ),
    "Upkeep": (
        loading.load_source_tables,
        publishing.publish_reports,
        month_end.catalog_month_end,
        corrections.apply_overdue_corrections,
        status.incremental_loan_status,
        archive.archive_by_loan,
    ),
    "Streams": (
        ingest.stream_snapshot_ingest,
        crossings.stream_threshold_crossings,
        monitor.stream_inflow_monitor,
        overdue_trend.stream_overdue_trend,
        mismatches.stream_dpd_mismatches,
    ),
    "Models": (
        markov.default_probability_curve,
        markov.bucket_balance_forecast,
        markov.migration_backtest,
        recoveries.loss_given_default,
        credit_loss.expected_credit_loss,
        nowcast.inflow_rate_nowcast,
        inflow_risk.inflow_risk_scores,
        roll_risk.roll_risk_scores,
        segments.arrears_behaviour_segments,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
