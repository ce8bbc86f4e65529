"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from compare import duckdb_rows, mismatches
from shopstream import jobs
from shopstream.operators import dimensions, ordering, parse
from shopstream.plans import (behaviour, customers, maintenance, quality, repairs,
                              sales)
from shopstream.streaming import live

REFERENCE_SQL = {
    "monthly_sales_by_region": sales.MONTHLY_SALES_BY_REGION_SQL,
    "sales_breakdown_rollup": sales.SALES_BREAKDOWN_ROLLUP_SQL,
    "hourly_sales_profile": sales.HOURLY_SALES_PROFILE_SQL,
    "payment_method_mix": sales.PAYMENT_METHOD_MIX_SQL,
    "supplier_performance": sales.SUPPLIER_PERFORMANCE_SQL,
    "customer_lifetime_value": sales.CUSTOMER_LIFETIME_VALUE_SQL,
    "cohort_retention": sales.COHORT_RETENTION_SQL,
    "repeat_purchase_rate": sales.REPEAT_PURCHASE_RATE_SQL,
    "country_sales_ranking": sales.COUNTRY_SALES_RANKING_SQL,
    "top_customers_per_country": sales.TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "daily_revenue_trend": sales.DAILY_REVENUE_TREND_SQL,
    "rfm_scores": sales.RFM_SCORES_SQL,
    "category_monthly_growth": sales.CATEGORY_MONTHLY_GROWTH_SQL,
    "customer_behavior": customers.CUSTOMER_BEHAVIOR_SQL,
    "inactive_customers": customers.INACTIVE_CUSTOMERS_SQL,
    "monthly_new_shoppers": customers.MONTHLY_NEW_SHOPPERS_SQL,
    "derive_shopper_emails": customers.DERIVE_SHOPPER_EMAILS_SQL,
    "time_to_first_purchase": customers.TIME_TO_FIRST_PURCHASE_SQL,
    "duplicate_dimension_keys": quality.DUPLICATE_DIMENSION_KEYS_SQL,
    "restored_batch_duplicates": quality.RESTORED_BATCH_DUPLICATES_SQL,
    "reused_transaction_ids": quality.REUSED_TRANSACTION_IDS_SQL,
    "region_of_country": quality.REGION_OF_COUNTRY_SQL,
    "orphan_event_keys": quality.ORPHAN_EVENT_KEYS_SQL,
    "compact_purchase_store": maintenance.COMPACT_PURCHASE_STORE_SQL,
    "compact_view_store": maintenance.COMPACT_VIEW_STORE_SQL,
    "resume_purchase_ids": maintenance.RESUME_PURCHASE_IDS_SQL,
    "resume_view_ids": maintenance.RESUME_VIEW_IDS_SQL,
    "latest_purchases": maintenance.LATEST_PURCHASES_SQL,
    "conform_shoppers": dimensions.CONFORM_SHOPPERS_SQL,
    "conform_product_catalog": dimensions.CONFORM_PRODUCT_CATALOG_SQL,
    "product_keys": dimensions.PRODUCT_KEYS_SQL,
    "product_lookup": dimensions.PRODUCT_LOOKUP_SQL,
    "view_sessions": behaviour.VIEW_SESSIONS_SQL,
    "browse_abandonment": behaviour.BROWSE_ABANDONMENT_SQL,
    "purchase_rejects": parse.PURCHASE_REJECTS_SQL,
    "view_rejects": parse.VIEW_REJECTS_SQL,
    "assign_purchase_ids": ordering.ASSIGN_PURCHASE_IDS_SQL,
    "live_sales_kpis": live.LIVE_SALES_KPIS_SQL,
    "live_view_kpis": live.LIVE_VIEW_KPIS_SQL,
    "late_purchase_report": live.LATE_PURCHASE_REPORT_SQL,
    "dedupe_purchase_stream": live.DEDUPE_PURCHASE_STREAM_SQL,
    "view_to_purchase_attribution": behaviour.VIEW_TO_PURCHASE_ATTRIBUTION_SQL,
    "feed_quality_summary": quality.FEED_QUALITY_SUMMARY_SQL,
    "merge_purchases_into_history": maintenance.MERGE_PURCHASES_INTO_HISTORY_SQL,
    "weekly_category_trend": sales.WEEKLY_CATEGORY_TREND_SQL,
    "live_region_totals": live.LIVE_REGION_TOTALS_SQL,
    "demographic_sales": sales.DEMOGRAPHIC_SALES_SQL,
    "customer_churn_flags": behaviour.CUSTOMER_CHURN_FLAGS_SQL,
    "repair_lost_prices": repairs.REPAIR_LOST_PRICES_SQL,
    "restate_daily_sales": repairs.RESTATE_DAILY_SALES_SQL,
}


@pytest.mark.parametrize("data", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, request, name, data):
    tables = request.getfixturevalue(data)
    if not os.path.exists(f"{tables}/purchase_history.parquet"):
        pytest.skip("data set not present")
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, REFERENCE_SQL[name])
    assert df.columns == cols
    got = [tuple(r[c] for c in df.columns) for r in df.collect()]
    assert mismatches(got, expected) == []
