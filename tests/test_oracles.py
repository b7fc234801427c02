"""Every job with a SQL statement of its result must match DuckDB on the same tables."""

from __future__ import annotations

import pytest

from orderhouse.plans import audits, figures, forecasting, geography, hubs, loads, partners, reports, segmentation, series_jobs, staging
from tests.oracle import assert_same

CASES = [
    (staging.clean_orders, staging.CLEAN_ORDERS_SQL),
    (staging.clean_deliveries, staging.CLEAN_DELIVERIES_SQL),
    (staging.clean_payments, staging.CLEAN_PAYMENTS_SQL),
    (staging.clean_hubs, staging.CLEAN_HUBS_SQL),
    (staging.clean_stores, staging.CLEAN_STORES_SQL),
    (staging.clean_staging_tables, staging.CLEAN_STAGING_TABLES_SQL),
    (staging.backfill_store_coordinates, staging.BACKFILL_STORE_COORDINATES_SQL),
    (staging.coerce_order_moments, staging.COERCE_ORDER_MOMENTS_SQL),
    (staging.dedup_by_order_id, staging.DEDUP_BY_ORDER_ID_SQL),
    (staging.dedup_keep_first, staging.DEDUP_KEEP_FIRST_SQL),
    (staging.keep_columns_job, staging.KEEP_COLUMNS_SQL),
    (staging.drop_columns_job, staging.DROP_COLUMNS_SQL),
    (staging.duplicate_count, staging.DUPLICATE_COUNT_SQL),
    (staging.preview_rows, staging.PREVIEW_ROWS_SQL),
    (staging.table_shape, staging.TABLE_SHAPE_SQL),
    (loads.build_fact_orders, loads.FACT_ORDERS_SQL),
    (loads.build_dim_date, loads.DIM_DATE_SQL),
    (loads.build_fact_deliveries, loads.FACT_DELIVERIES_SQL),
    (loads.build_fact_payments, loads.FACT_PAYMENTS_SQL),
    (series_jobs.daily_order_counts, series_jobs.DAILY_ORDER_COUNTS_SQL),
    (series_jobs.daily_order_series, series_jobs.DAILY_ORDER_SERIES_SQL),
    (series_jobs.series_summary_job, series_jobs.SERIES_SUMMARY_SQL),
    (geography.reverse_geocode_job, geography.REVERSE_GEOCODE_SQL),
    (geography.resolve_address_job, geography.RESOLVE_ADDRESS_SQL),
    (geography.pending_geocode_stores, geography.PENDING_GEOCODE_STORES_SQL),
    (geography.enrich_store_geography, geography.ENRICH_STORE_GEOGRAPHY_SQL),
    (reports.hub_daily_revenue, reports.HUB_DAILY_REVENUE_SQL),
    (reports.channel_daily_orders, reports.CHANNEL_DAILY_ORDERS_SQL),
    (reports.delivery_range_mix, reports.DELIVERY_RANGE_MIX_SQL),
    (reports.city_order_volume, reports.CITY_ORDER_VOLUME_SQL),
    (reports.driver_delivery_stats, reports.DRIVER_DELIVERY_STATS_SQL),
    (reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    (reports.order_payment_reconciliation, reports.ORDER_PAYMENT_RECONCILIATION_SQL),
    (reports.order_fulfilment_times, reports.ORDER_FULFILMENT_TIMES_SQL),
    (reports.late_export_report, reports.LATE_EXPORT_REPORT_SQL),
    (reports.resent_order_changes, reports.RESENT_ORDER_CHANGES_SQL),
    (reports.channel_daily_payments, reports.CHANNEL_DAILY_PAYMENTS_SQL),
    (reports.courier_daily_load, reports.COURIER_DAILY_LOAD_SQL),
    (forecasting.future_calendar, forecasting.FUTURE_CALENDAR_SQL),
    (forecasting.backtest_folds, forecasting.BACKTEST_FOLDS_SQL),
    (segmentation.cluster_inertia, segmentation.CLUSTER_INERTIA_SQL),
    (segmentation.silhouette_score, segmentation.SILHOUETTE_SCORE_SQL),
    (forecasting.holiday_calendar, forecasting.HOLIDAY_CALENDAR_SQL),
    (forecasting.holiday_features, forecasting.HOLIDAY_FEATURES_SQL),
    (forecasting.seasonal_features, forecasting.SEASONAL_FEATURES_SQL),
    (forecasting.trend_features, forecasting.TREND_FEATURES_SQL),
    (forecasting.horizon_metrics, forecasting.HORIZON_METRICS_SQL),
    (forecasting.accuracy_verdict, forecasting.ACCURACY_VERDICT_SQL),
    (loads.build_dim_store, loads.DIM_STORE_SQL),
    (loads.warehouse_refresh, loads.WAREHOUSE_REFRESH_SQL),
    (staging.table_rewrite_swap, staging.TABLE_REWRITE_SWAP_SQL),
    (hubs.hub_peak_load, hubs.HUB_PEAK_LOAD_SQL),
    (hubs.hub_outages, hubs.HUB_OUTAGES_SQL),
    (partners.store_settlement, partners.STORE_SETTLEMENT_SQL),
    (partners.courier_shifts, partners.COURIER_SHIFTS_SQL),
    (figures.sales_cube, figures.SALES_CUBE_SQL),
    (audits.warehouse_key_audit, audits.WAREHOUSE_KEY_AUDIT_SQL),
    (audits.store_state_check, audits.STORE_STATE_CHECK_SQL),
    (staging.first_valid_profile, staging.FIRST_VALID_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
