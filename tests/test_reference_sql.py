"""Each query against its reference SQL, run on DuckDB over the same tables.

Compared as a multiset of rows (order-insensitive), values rounded to six
decimals, on a regular table set and on the small set full of nulls, repeats
and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duck_rows, rows_of, same_rows, tables
from tarmac.plans import analytics, comparisons, feed, gold, quality, refresh, reports, streams

CASES = {
    "airline_performance": (gold.airline_performance_from_tables, gold.AIRLINE_PERFORMANCE_SQL),
    "delay_causes": (gold.delay_causes_from_tables, gold.DELAY_CAUSES_SQL),
    "airport_rankings": (gold.airport_rankings_from_tables, gold.AIRPORT_RANKINGS_SQL),
    "yearly_trends": (gold.yearly_trends_from_tables, gold.YEARLY_TRENDS_SQL),
    "carrier_year_kpis": (analytics.carrier_year_kpis, analytics.CARRIER_YEAR_KPIS_SQL),
    "airport_kpis_by_name_variant": (analytics.airport_kpis_by_name_variant, analytics.AIRPORT_KPIS_BY_NAME_VARIANT_SQL),
    "carrier_airport_kpis": (analytics.carrier_airport_kpis, analytics.CARRIER_AIRPORT_KPIS_SQL),
    "monthly_kpis": (analytics.monthly_kpis, analytics.MONTHLY_KPIS_SQL),
    "calendar_month_seasonality": (analytics.calendar_month_seasonality, analytics.CALENDAR_MONTH_SEASONALITY_SQL),
    "carrier_rank_by_year": (analytics.carrier_rank_by_year, analytics.CARRIER_RANK_BY_YEAR_SQL),
    "airport_rank_by_year": (analytics.airport_rank_by_year, analytics.AIRPORT_RANK_BY_YEAR_SQL),
    "carrier_yoy_trends": (analytics.carrier_yoy_trends, analytics.CARRIER_YOY_TRENDS_SQL),
    "carrier_cancellation_trend": (analytics.carrier_cancellation_trend, analytics.CARRIER_CANCELLATION_TREND_SQL),
    "flight_weighted_carrier_kpis": (analytics.flight_weighted_carrier_kpis, analytics.FLIGHT_WEIGHTED_CARRIER_KPIS_SQL),
    "airport_cause_mix": (analytics.airport_cause_mix, analytics.AIRPORT_CAUSE_MIX_SQL),
    "yearly_cause_mix": (analytics.yearly_cause_mix, analytics.YEARLY_CAUSE_MIX_SQL),
    "dominant_cause_counts": (analytics.dominant_cause_counts, analytics.DOMINANT_CAUSE_COUNTS_SQL),
    "delay_category_by_year": (analytics.delay_category_by_year, analytics.DELAY_CATEGORY_BY_YEAR_SQL),
    "carrier_market_share": (analytics.carrier_market_share, analytics.CARRIER_MARKET_SHARE_SQL),
    "rolling_twelve_month_delay": (analytics.rolling_twelve_month_delay, analytics.ROLLING_TWELVE_MONTH_DELAY_SQL),
    "route_service_spans": (analytics.route_service_spans, analytics.ROUTE_SERVICE_SPANS_SQL),
    "missing_service_months": (analytics.missing_service_months, analytics.MISSING_SERVICE_MONTHS_SQL),
    "routes_added_dropped": (analytics.routes_added_dropped, analytics.ROUTES_ADDED_DROPPED_SQL),
    "cancellation_hotspots": (analytics.cancellation_hotspots, analytics.CANCELLATION_HOTSPOTS_SQL),
    "worst_month_per_carrier": (analytics.worst_month_per_carrier, analytics.WORST_MONTH_PER_CARRIER_SQL),
    "overall_cause_totals": (analytics.overall_cause_totals, analytics.OVERALL_CAUSE_TOTALS_SQL),
    "carrier_delay_trend_slope": (analytics.carrier_delay_trend_slope, analytics.CARRIER_DELAY_TREND_SLOPE_SQL),
    "airport_delay_percentile": (analytics.airport_delay_percentile, analytics.AIRPORT_DELAY_PERCENTILE_SQL),
    "cancellation_anomalies": (analytics.cancellation_anomalies, analytics.CANCELLATION_ANOMALIES_SQL),
    "data_quality_report": (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    "quarantine_invalid_rows": (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    "grain_duplicates": (quality.grain_duplicates, quality.GRAIN_DUPLICATES_SQL),
    "exact_duplicate_rows": (quality.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    "carrier_name_conflicts": (quality.carrier_name_conflicts, quality.CARRIER_NAME_CONFLICTS_SQL),
    "shared_carrier_names": (quality.shared_carrier_names, quality.SHARED_CARRIER_NAMES_SQL),
    "airport_name_variants": (quality.airport_name_variants, quality.AIRPORT_NAME_VARIANTS_SQL),
    "cause_reconciliation": (quality.cause_reconciliation, quality.CAUSE_RECONCILIATION_SQL),
    "feed_latest_versions": (feed.feed_latest_versions, feed.FEED_LATEST_VERSIONS_SQL),
    "stats_upsert_merge": (feed.stats_upsert_merge, feed.STATS_UPSERT_MERGE_SQL),
    "merged_airline_performance": (feed.merged_airline_performance, feed.MERGED_AIRLINE_PERFORMANCE_SQL),
    "incremental_feed_load": (feed.incremental_feed_load, feed.INCREMENTAL_FEED_LOAD_SQL),
    "feed_duplicate_report": (feed.feed_duplicate_report, feed.FEED_DUPLICATE_REPORT_SQL),
    "revision_impact": (feed.revision_impact, feed.REVISION_IMPACT_SQL),
    "feed_delivery_lag": (feed.feed_delivery_lag, feed.FEED_DELIVERY_LAG_SQL),
    "stats_version_history": (feed.stats_version_history, feed.STATS_VERSION_HISTORY_SQL),
    "stats_as_of": (feed.stats_as_of, feed.STATS_AS_OF_SQL),
    "delivery_file_withdrawal": (feed.delivery_file_withdrawal, feed.DELIVERY_FILE_WITHDRAWAL_SQL),
    "carrier_peer_comparison": (comparisons.carrier_peer_comparison, comparisons.CARRIER_PEER_COMPARISON_SQL),
    "delay_change_drivers": (comparisons.delay_change_drivers, comparisons.DELAY_CHANGE_DRIVERS_SQL),
    "region_city_rollup": (comparisons.region_city_rollup, comparisons.REGION_CITY_ROLLUP_SQL),
    "severe_delay_episodes": (comparisons.severe_delay_episodes, comparisons.SEVERE_DELAY_EPISODES_SQL),
    "reports_after_year_reload": (refresh.reports_after_year_reload, refresh.REPORTS_AFTER_YEAR_RELOAD_SQL),
    "worst_records": (reports.worst_records, reports.WORST_RECORDS_SQL),
    "top_carriers": (reports.top_carriers, reports.TOP_CARRIERS_SQL),
    "top_cause_mix": (reports.top_cause_mix, reports.TOP_CAUSE_MIX_SQL),
    "worst_airports": (reports.worst_airports, reports.WORST_AIRPORTS_SQL),
    "best_airports": (reports.best_airports, reports.BEST_AIRPORTS_SQL),
    "trend_summary": (reports.trend_summary, reports.TREND_SUMMARY_SQL),
    "filter_accounting": (refresh.filter_accounting, refresh.FILTER_ACCOUNTING_SQL),
    "silver_year_slice": (refresh.silver_year_slice, refresh.SILVER_YEAR_SLICE_SQL),
    "silver_year_reload": (refresh.silver_year_reload, refresh.SILVER_YEAR_RELOAD_SQL),
    "streaming_enrich": (streams.streaming_enrich, streams.STREAMING_ENRICH_SQL),
    "streaming_severe_alerts": (streams.streaming_severe_alerts, streams.STREAMING_SEVERE_ALERTS_SQL),
    "streaming_upsert_sink": (streams.streaming_upsert_sink, streams.STREAMING_UPSERT_SINK_SQL),
    "streaming_carrier_kpis": (streams.streaming_carrier_kpis, streams.STREAMING_CARRIER_KPIS_SQL),
    "streaming_daily_delivery_counts": (streams.streaming_daily_delivery_counts, streams.STREAMING_DAILY_DELIVERY_COUNTS_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, table_set):
    fn, sql = CASES[name]
    folder = tables(table_set)
    ours = rows_of(fn(spark, folder))
    theirs = duck_rows(sql, folder)
    assert len(ours) == len(theirs)
    assert same_rows(ours, theirs)
