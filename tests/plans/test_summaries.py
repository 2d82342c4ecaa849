"""Tests that incrementally maintained sales summaries and receipts match a full recomputation."""

from pyspark.sql.functions import count

from starloom.functions.numbers import total
from starloom.model.operational import CUSTOMER
from starloom.plans.receipts import StoreReceipts
from starloom.plans.sale_lines import get_card_holders
from starloom.plans.sales_summary import SalesSummary
from tests.support.compare import assert_meets_specification, collect_sorted_rows
from tests.support.faults import dies_before_commit
from tests.support.odd_tables import BATCH_IDS


def test_summary_matches_fact_after_each_refresh(warehouse, odd_source, odd_dir):
    def refresh_and_verify(batch_count):
        summary = SalesSummary(warehouse)
        applied_batch_ids = summary.refresh(odd_source, BATCH_IDS[:batch_count])
        daily_groups = summary.fact.sale_lines().groupBy("channel", "sale_date")
        expected_df = daily_groups.agg(
            count("*"), total("quantity"), total("amount_cents")
        )
        assert collect_sorted_rows(
            summary.read().drop("last_batch_id")
        ) == collect_sorted_rows(expected_df)
        return applied_batch_ids

    refresh_and_verify(1)
    with dies_before_commit("sales_summary"):
        refresh_and_verify(2)
    assert [refresh_and_verify(3), refresh_and_verify(3), refresh_and_verify(5)] == [
        [*BATCH_IDS[1:3]],
        [],
        [*BATCH_IDS[3:]],
    ]
    assert_meets_specification(
        SalesSummary(warehouse).read(), "sales_summary_refresh", odd_dir
    )


def test_receipts_reflect_line_corrections(warehouse, odd_source, odd_dir):
    job = StoreReceipts(warehouse)
    job.load(odd_source, BATCH_IDS[:1])
    with dies_before_commit("receipt_lines"):
        job.load(odd_source, BATCH_IDS[:3])
    for batch_count in (2, 5):
        job.load(odd_source, BATCH_IDS[:batch_count])
    receipts_df = job.receipts(get_card_holders(odd_source.read(CUSTOMER)))
    assert_meets_specification(receipts_df, "store_receipts", odd_dir)
    line_counts_df = job.read().groupBy("receipt_id").count()
    assert collect_sorted_rows(line_counts_df) == collect_sorted_rows(
        receipts_df, "receipt_id", "line_count"
    )
