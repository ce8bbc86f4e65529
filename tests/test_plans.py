"""Physical plans of the batch jobs: no Python evaluation, no cartesian products."""

import pytest

from shopstream import jobs

BATCH_JOBS = [
    "monthly_sales_by_region", "sales_breakdown_rollup", "category_monthly_growth",
    "country_sales_ranking", "daily_revenue_trend", "hourly_sales_profile", "payment_method_mix",
    "supplier_performance", "top_customers_per_country", "customer_lifetime_value", "rfm_scores",
    "cohort_retention", "repeat_purchase_rate", "demographic_sales",
    "approx_order_value_quantiles", "customer_behavior", "inactive_customers",
    "monthly_new_shoppers", "derive_shopper_emails", "time_to_first_purchase",
    "product_popularity_top10", "catalog_category_stats", "rating_sales_correlation",
    "product_conversion_rate", "view_duration_by_category", "price_drift_vs_catalog",
    "co_viewed_product_pairs", "bought_together_pairs", "trending_products_sliding",
    "heavy_hitter_products", "approx_distinct_viewers_per_product", "stratified_view_sample",
    "view_sessions", "browse_abandonment", "view_to_purchase_attribution",
    "feed_quality_summary", "orphan_event_keys", "duplicate_dimension_keys",
    "restored_batch_duplicates", "reused_transaction_ids", "region_of_country",
    "conform_shoppers", "conform_product_catalog", "product_keys", "product_lookup",
    "resume_purchase_ids", "resume_view_ids", "latest_purchases", "assign_purchase_ids",
    "parse_user_interactions", "parse_system_logs", "interaction_summary_by_product",
    "error_log_rate_per_hour", "error_spike_hours", "traceback_signatures",
    "funnel_by_category", "merge_purchases_into_history", "late_purchase_report",
    "weekly_category_trend", "category_demand_forecast",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_evaluation_or_cartesian_product(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_sales_filter_reaches_the_parquet_scan(spark, small):
    from shopstream.plans import sales
    from shopstream.sources.tables import ShopTables
    df = sales.hourly_sales_profile(ShopTables(spark, small).purchases)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,completed)" in plan


def test_scans_read_only_the_columns_a_job_uses(spark, small):
    from shopstream.operators.dimensions import project_keys
    from shopstream.sources.tables import ShopTables
    df = project_keys(ShopTables(spark, small).product_catalog, "product_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:bigint>" in plan
