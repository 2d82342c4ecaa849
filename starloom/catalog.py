"""Job registry. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from starloom.analytics.baskets import (
    basket_pairs,
    frequent_product_sets,
    product_copurchase_rank,
)
from starloom.analytics.customers import (
    campaign_control_sample,
    cohort_retention,
    cross_channel_customers,
    customer_rfm,
    loyalty_cards,
    referral_age_sales,
)
from starloom.analytics.fulfilment import order_shipment_lag, shipping_cost_allocation
from starloom.analytics.inventory import (
    stock_ageing,
    stock_ledger,
    stock_month_end,
    stockout_periods,
    supplier_scorecard,
)
from starloom.analytics.pricing import (
    channel_price_gap,
    discount_and_return_rates,
    price_change_impact,
    price_elasticity,
)
from starloom.analytics.products import product_abc_classes, top_products_by_category
from starloom.analytics.sales import (
    daily_channel_sales,
    sales_by_state,
    sales_cube,
    store_productivity,
)
from starloom.analytics.sketches import (
    approx_best_sellers,
    approx_distinct_buyers,
    approx_price_quantiles,
)
from starloom.analytics.stored_ledger import inventory_files_to_ledger
from starloom.ingest.extract import extract_stage_batch
from starloom.ingest.instore import ingest_instore_extract
from starloom.ingest.inventory import ingest_inventory_csv
from starloom.learning.categories import product_category_fill
from starloom.learning.forecast import demand_forecast
from starloom.learning.propensity import (
    order_cancellation_scores,
    repeat_purchase_scores,
)
from starloom.learning.recommendations import product_recommendations
from starloom.learning.segments import customer_segments
from starloom.plans.backfill import warehouse_backfill
from starloom.plans.customer_dimension import (
    customer_dim_apply_batch,
    customer_dim_full_reload,
    customer_dim_resume,
    warehouse_run,
)
from starloom.plans.customer_history import customer_dim_history
from starloom.plans.customer_preview import (
    customer_transform,
    dim_read_by_keys,
    incremental_keys,
    load_rejects,
    new_rows,
    updated_rows,
)
from starloom.plans.cycle import cycle_readiness, star_schema_cycle
from starloom.plans.date_dimension import date_dim_build
from starloom.plans.erasure import customer_erasure
from starloom.plans.feeds import feeds_to_star_schema
from starloom.plans.load_log import transform_load_staged
from starloom.plans.locations import location_standardize
from starloom.plans.masking import customer_dim_masked
from starloom.plans.point_in_time import sales_point_in_time
from starloom.plans.price_history import product_price_history
from starloom.plans.product_dimension import product_dim_load
from starloom.plans.receipts import store_receipts
from starloom.plans.replica import ecommerce_replica_upsert
from starloom.plans.sale_lines import sales_harmonize
from starloom.plans.sales_fact import sales_fact_load
from starloom.plans.sales_summary import sales_summary_refresh
from starloom.plans.star_schema import adhoc_star_sql
from starloom.plans.store_dimension import store_dim_load
from starloom.quality.copied_values import dq_xref_consistency
from starloom.quality.customer_loads import (
    activation_changes,
    address_update_counts,
    batch_load_metrics,
    customer_dim_diff,
    email_pattern_counts,
)
from starloom.quality.customers import (
    decode_referral,
    dq_address_without_customer,
    dq_bad_address,
    dq_batch_duplicates,
    dq_dimension_rules,
    parse_address,
)
from starloom.quality.duplicates import customer_identity_groups, similar_addresses
from starloom.quality.keys import (
    dq_late_rows,
    dq_primary_keys,
    dq_stale_overwrites,
    source_key_marks,
)
from starloom.quality.links import (
    children_per_parent,
    dq_parent_orphans,
    dq_xref_orphans,
)
from starloom.quality.sales import (
    dq_sales_rules,
    late_dimension_members,
    sales_reconciliation,
    sales_restatements,
)
from starloom.quality.values import column_profile, dq_overlong_text
from starloom.streaming.customers import (
    stream_customer_dim,
    stream_topic_to_customer_dim,
)
from starloom.streaming.sessions import stream_order_sessions
from starloom.streaming.topic import ingest_ecommerce_topic
from starloom.streaming.totals import (
    stream_hourly_orders,
    stream_store_daily_sales,
    stream_web_sales,
)

JOBS_BY_AREA = {
    "Ingestion": (
        extract_stage_batch,
        ingest_instore_extract,
        ingest_inventory_csv,
        inventory_files_to_ledger,
    ),
    "Warehouse loads": (
        warehouse_run,
        customer_dim_apply_batch,
        customer_dim_resume,
        customer_dim_full_reload,
        customer_dim_history,
        incremental_keys,
        dim_read_by_keys,
        customer_transform,
        new_rows,
        updated_rows,
        load_rejects,
        cycle_readiness,
        star_schema_cycle,
        feeds_to_star_schema,
        transform_load_staged,
        date_dim_build,
        location_standardize,
        customer_dim_masked,
        sales_point_in_time,
        product_price_history,
        product_dim_load,
        ecommerce_replica_upsert,
        sales_harmonize,
        sales_fact_load,
        adhoc_star_sql,
        store_dim_load,
        sales_summary_refresh,
        store_receipts,
    ),
    "Repair and erasure": (
        warehouse_backfill,
        customer_erasure,
    ),
    "Continuous jobs": (
        stream_customer_dim,
        stream_topic_to_customer_dim,
        stream_order_sessions,
        ingest_ecommerce_topic,
        stream_store_daily_sales,
        stream_web_sales,
        stream_hourly_orders,
    ),
    "Checks and audits": (
        dq_xref_consistency,
        batch_load_metrics,
        customer_dim_diff,
        activation_changes,
        address_update_counts,
        email_pattern_counts,
        parse_address,
        decode_referral,
        dq_dimension_rules,
        dq_bad_address,
        dq_address_without_customer,
        dq_batch_duplicates,
        customer_identity_groups,
        similar_addresses,
        dq_late_rows,
        dq_primary_keys,
        dq_stale_overwrites,
        source_key_marks,
        dq_xref_orphans,
        dq_parent_orphans,
        children_per_parent,
        dq_sales_rules,
        late_dimension_members,
        sales_reconciliation,
        sales_restatements,
        dq_overlong_text,
        column_profile,
    ),
    "Reports": (
        basket_pairs,
        frequent_product_sets,
        product_copurchase_rank,
        referral_age_sales,
        customer_rfm,
        cohort_retention,
        cross_channel_customers,
        loyalty_cards,
        campaign_control_sample,
        shipping_cost_allocation,
        order_shipment_lag,
        stock_ledger,
        stockout_periods,
        stock_month_end,
        stock_ageing,
        supplier_scorecard,
        channel_price_gap,
        discount_and_return_rates,
        price_change_impact,
        price_elasticity,
        top_products_by_category,
        product_abc_classes,
        daily_channel_sales,
        sales_cube,
        sales_by_state,
        store_productivity,
        approx_distinct_buyers,
        approx_price_quantiles,
        approx_best_sellers,
    ),
    "Models": (
        product_category_fill,
        demand_forecast,
        repeat_purchase_scores,
        order_cancellation_scores,
        product_recommendations,
        customer_segments,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
