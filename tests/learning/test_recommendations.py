"""Tests for product recommendations."""

from collections import Counter, defaultdict
from itertools import islice

import pytest

from starloom.learning import CUTOFF_DATE
from starloom.learning.recommendations import (
    PRIOR_WEIGHT,
    product_recommendations,
    generate_recommendations,
)
from starloom.plans.product_dimension import get_product_attributes
from starloom.plans.sale_lines import sale_lines
from tests.support.compare import assert_same_rows, fetch_sql_rows

PURCHASES = """
SELECT DISTINCT customer_id, product_id, category FROM {{purchases}}
JOIN {{product_dim_load}} USING (product_id) WHERE sale_date
"""
BEFORE = f"{PURCHASES} < DATE '2024-06-03'"
AFTER = f"{PURCHASES} >= DATE '2024-06-03'"


def get_purchased_products(purchases):
    products_by_customer = defaultdict(dict)
    for customer, product, category in purchases:
        products_by_customer[customer][product] = category
    return products_by_customer


def brute_force_recommendations(data_dir, top_k):
    purchases = fetch_sql_rows(data_dir, BEFORE)
    buyer_counts = Counter((product, category) for _, product, category in purchases)
    category_counts = Counter(category for *_, category in purchases)
    expected = []
    for customer, purchased in get_purchased_products(purchases).items():
        category_affinity = Counter(purchased.values())
        scores = {
            product: category_affinity[category] * (n / category_counts[category])
            + PRIOR_WEIGHT * n / len(purchases)
            for (product, category), n in buyer_counts.items()
            if product not in purchased
        }
        top_products = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[
            :top_k
        ]
        expected += [
            (customer, rank, *item) for rank, item in enumerate(top_products, 1)
        ]
    return expected


def test_recommendations_match_brute_force(spark, data_dir):
    result_df = product_recommendations(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force_recommendations(data_dir, 10))


@pytest.mark.parametrize("page_size", [3, 4])
def test_matches_brute_force_when_candidate_pages_are_fully_purchased(
    odd_source, odd_dir, page_size
):
    sales_df = sale_lines(odd_source)
    products_df = get_product_attributes(odd_source)
    result_df = generate_recommendations(
        sales_df, products_df, CUTOFF_DATE, 3, page_size
    )
    assert_same_rows(result_df.collect(), brute_force_recommendations(odd_dir, 3))


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    purchases = fetch_sql_rows(large_sample_dir, BEFORE)
    holdout_pairs = {row[:2] for row in fetch_sql_rows(large_sample_dir, AFTER)}
    buyer_counts = Counter(product for _, product, _ in purchases)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in get_purchased_products(purchases).items()
        for product in islice(
            (product for product in popular_products if product not in purchased), 10
        )
    }
    result_df = product_recommendations(spark, large_sample_dir).select(
        "customer_id", "product_id"
    )
    assert len(holdout_pairs & set(map(tuple, result_df.collect()))) > len(
        holdout_pairs & baseline
    )
