"""Registry of jobs that require only a SparkSession and a staging location, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.maintenance.sales_lines import backfill_history_region
from starmart.models import channel, churn, demand, recommendations, segments, uplift
from starmart.plans import invoices, prices, sales, sales_lines, staging_area, stock
from starmart.quality import columns, duplicates, keys, outliers, reconciliation
from starmart.quality import invoices as invoice_audits
from starmart.reports import (
    baskets,
    customers,
    discounts,
    employees,
    inventory,
    products,
    returns,
    revenue,
)
from starmart.warehouse import dimensions
from starmart.warehouse import jobs as warehouse

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        staging_area.build_staging_area,
        sales_lines.merged_sales_lines,
        prices.latest_price,
        prices.price_validity_ranges,
        prices.priced_sales_lines,
        invoices.invoice_totals,
        invoices.discounted_invoices,
        invoices.eligible_discounts,
        sales.processed_sales,
        stock.processed_stock,
        stock.running_stock,
        stock.top_daily_movement,
        dimensions.assign_customer_keys,
        warehouse.load_dim_date,
        warehouse.load_dim_product,
        warehouse.load_dim_customer,
        warehouse.load_dim_employee,
        warehouse.load_dim_geography,
        warehouse.load_fact_sales,
        warehouse.load_fact_stock,
        warehouse.load_warehouse,
        warehouse.verify_warehouse,
        warehouse.check_unknown_members,
        warehouse.rejected_sales,
        warehouse.star_join_sales,
        warehouse.star_join_stock,
        backfill_history_region,
        keys.check_primary_keys,
        keys.check_foreign_keys,
        columns.check_columns,
        columns.check_text_conversions,
        reconciliation.reconcile_sales_feeds,
        reconciliation.reconcile_sales_quantities,
        reconciliation.price_coverage_gaps,
        invoice_audits.conflicting_invoices,
        invoice_audits.invoice_number_gaps,
        duplicates.similar_customers,
        duplicates.customer_identity_clusters,
        outliers.stock_issue_outliers,
        outliers.approx_dominant_keys,
        revenue.sales_calendar_rollup,
        revenue.litres_cube,
        revenue.net_revenue_by_branch,
        revenue.holiday_weekend_effect,
        revenue.approx_invoice_quantiles,
        discounts.allocate_invoice_discount,
        discounts.discount_rule_usage,
        discounts.discount_near_misses,
        returns.traced_returns,
        products.top_products_by_region,
        products.product_mix_trend,
        products.monthly_product_growth,
        products.moving_product_demand,
        products.price_volume_variance,
        baskets.product_pair_affinity,
        baskets.frequent_product_sets,
        customers.customer_abc_classes,
        customers.customer_rfm_scores,
        customers.customer_cohort_retention,
        customers.consumption_by_customer_age,
        customers.approx_distinct_customers,
        employees.employee_performance,
        inventory.daily_stock_snapshot,
        inventory.month_end_stock_value,
        inventory.stockout_spells,
        inventory.stock_days_of_cover,
        inventory.stock_shelf_time,
        inventory.reorder_points,
        demand.demand_forecast,
        demand.price_elasticity,
        segments.customer_segments,
        churn.customer_churn_scores,
        recommendations.product_recommendations,
        channel.infer_invoice_branch,
        uplift.discount_campaign_uplift,
    )
}
