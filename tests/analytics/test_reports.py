"""Tests for sampling, report parameters and the code paths for very large groups."""

import math
from collections import Counter
from datetime import date

from starloom.analytics.customers import assign_control_group, customer_rfm
from starloom.analytics.fulfilment import allocate_shipping_costs
from starloom.plans.sale_lines import web_sales
from starloom.quality.customer_loads import count_email_patterns
from tests.support.compare import assert_meets_specification, collect_sorted_rows


def test_control_group_depends_on_seed_not_row_order(spark, as_if_large):
    customers_df = spark.range(3000).selectExpr(
        "id AS customer_key",
        "true AS is_active",
        "'None' AS referral_type",
        "true AS is_preferred",
    )

    def get_control_keys(df, seed):
        return {
            row.customer_key
            for row in assign_control_group(df, 0.1, seed).collect()
            if row[-1]
        }

    control_keys = get_control_keys(customers_df, seed=1)
    assert len(control_keys) == 300
    assert all(
        70 <= count <= 130
        for count in Counter(key // 1000 for key in control_keys).values()
    )
    assert get_control_keys(customers_df.repartition(5), seed=1) == control_keys
    assert len(get_control_keys(customers_df, seed=2) & control_keys) < 60


def test_shipping_allocation_matches_specification_for_oversized_orders(
    odd_source, odd_dir, as_if_large
):
    result_df = allocate_shipping_costs(web_sales(odd_source), max_lines=5)
    assert_meets_specification(result_df, "shipping_cost_allocation", odd_dir)


def test_rfm_is_empty_when_report_date_precedes_all_sales(spark, odd_dir):
    assert customer_rfm(spark, odd_dir, report_date=date(2000, 1, 1)).collect() == []


def test_email_pattern_treats_backslash_as_literal(spark):
    emails_df = spark.createDataFrame([("a\\b",), ("a_",), (None,)], "email string")
    assert collect_sorted_rows(
        count_email_patterns(emails_df, ["a\\_", "a\\_", "__"])
    ) == [
        ("__", 1, 1, 1),
        ("a\\_", 1, 1, 1),
    ]
