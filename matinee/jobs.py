"""Registry of jobs that can be run by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.history import change_feed, restatement, timelines, upsert
from matinee.models import abuse, demand, recommendations, risk, segmentation
from matinee.plans import publish
from matinee.quality import (
    consistency,
    feed_profiles,
    landing_checks,
    lost_records,
    rule_metrics,
    tie_outs,
)
from matinee.reports import (
    audience,
    dashboard,
    finance,
    gateways,
    revenue,
    scheduling,
    sketches,
)
from matinee.sources.warehouse import Warehouse
from matinee.streaming import bookings, payments

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        publish.silver_theaters,
        publish.silver_movies,
        publish.silver_customers,
        publish.silver_shows,
        publish.silver_payments,
        publish.silver_bookings,
        publish.gold_executive_kpis,
        publish.gold_revenue_daily,
        publish.gold_payment_performance_daily,
        publish.gold_occupancy_daily,
        publish.gold_operational_health_daily,
        feed_profiles.parse_feed_times,
        feed_profiles.latest_record_per_key,
        feed_profiles.feed_delivery_health,
        feed_profiles.feed_column_profile,
        landing_checks.landing_schema_inference,
        landing_checks.landing_line_quarantine,
        rule_metrics.bronze_rule_metrics,
        rule_metrics.silver_rule_metrics,
        rule_metrics.gold_rule_metrics,
        lost_records.silver_rejected_records,
        lost_records.orphan_references,
        lost_records.booking_row_accounting,
        tie_outs.gold_revenue_tie_out,
        tie_outs.payment_fanout_audit,
        consistency.booking_consistency_audit,
        change_feed.silver_customers_change_feed,
        change_feed.silver_bookings_change_feed,
        upsert.silver_payments_upsert,
        restatement.gold_revenue_restatement,
        timelines.customer_tier_history,
        timelines.revenue_by_tier_at_booking,
        timelines.booking_status_transitions,
        finance.booking_payment_reconciliation,
        finance.gateway_settlement_daily,
        finance.cancelled_show_refunds_due,
        finance.refund_turnaround,
        gateways.payment_retry_recovery,
        gateways.gateway_failure_spikes,
        gateways.gateway_outages,
        scheduling.oversold_shows,
        scheduling.screen_schedule_conflicts,
        scheduling.theater_scorecard,
        scheduling.occupancy_by_slot,
        scheduling.advance_booking_curve,
        revenue.revenue_rollup,
        revenue.city_revenue_trend,
        revenue.top_movies_by_city_week,
        revenue.movie_run_curve,
        revenue.coupon_performance,
        audience.audience_segment_revenue,
        audience.customer_value_summary,
        audience.customer_cohort_retention,
        audience.movie_audience_overlap,
        audience.customer_identity_clusters,
        dashboard.executive_dashboard_extracts,
        sketches.approx_active_customers,
        sketches.approx_gateway_latency_percentiles,
        sketches.approx_heavy_booking_keys,
        bookings.stream_drop_replayed_bookings,
        bookings.stream_show_seat_counts,
        bookings.stream_hourly_city_demand,
        bookings.stream_customer_sessions,
        payments.stream_gateway_health,
        payments.stream_booking_payment_match,
        demand.theater_movie_demand_factors,
        demand.show_demand_forecast,
        risk.payment_failure_model,
        risk.booking_cancellation_model,
        recommendations.movie_recommendations,
        segmentation.customer_behavior_segments,
        abuse.booking_abuse_scores,
    )
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def run_job(name: str, data_dir: str, output: Warehouse) -> DataFrame:
    """Run a job and write its result to ``output``, under the job's name unless the job writes its own tables."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(output.spark, data_dir, output_dir=output.root)
    return output.replace(name, job(output.spark, data_dir))
