"""Tests that backfilling a batch leaves the warehouse as if the original load had been correct."""

import pytest

from starloom.model.operational import ADDRESS, CUSTOMER, POS_LINE
from starloom.plans.backfill import Backfill
from starloom.plans.customer_rules import rejected_addresses
from tests.support.compare import collect_sorted_rows
from tests.support.odd_tables import BATCH_IDS
from tests.support.tables import (
    account,
    make_address_row,
    make_change_row,
    create_source,
)

# A made-up address.
HOME_ADDRESS = "Ada Quill\n1 Elm Row\nFarwick, ZD 04302"


def run_backfill(warehouse, source):
    backfill = Backfill(warehouse)
    backfill.dimension.catch_up(source)
    backfill.fact.load(source)
    return backfill


def test_correction_with_same_row_count_does_not_overwrite_later_batches(
    spark, warehouse
):
    def build_source(*second_batch):
        other_batches = [account(key, name="first") for key in (5, 6, 7)] + [
            account(6, 3, name="last")
        ]
        pos_lines = [
            make_change_row(POS_LINE, key, store_sales_loyalty_number=key)
            for key in (1, 2)
        ]
        rows_by_table = {
            ADDRESS: [make_address_row(1, 2, "S", HOME_ADDRESS, batch=3)],
            POS_LINE: pos_lines,
        }
        return create_source(
            spark, {CUSTOMER: [*other_batches, *second_batch], **rows_by_table}
        )

    faulty_batch = [
        account(5, 2, loyalty_number=1),
        account(6, 2),
        account(9, 2, loyalty_number=2),
    ]
    corrected_batch = [account(5, 2, name="mended"), account(6, 2, name="old")]
    corrected_batch.append(account(2, 2, loyalty_number=1))
    backfill = run_backfill(warehouse, build_source(*faulty_batch))
    assert backfill.run(build_source(*corrected_batch), 2)
    columns = (
        "surrogate_key",
        "customer_key",
        "name",
        "shipping_city",
        "outcome",
        "sale_lines",
    )
    assert collect_sorted_rows(backfill.outcomes(), *columns) == [
        (1, 5, "mended", "N/A", "repaired", 0),
        (2, 6, "last", "N/A", "unchanged", 0),
        (3, 7, "first", "N/A", "unchanged", 0),
        (5, 2, None, "Farwick", "inserted", 1),
    ]
    assert collect_sorted_rows(backfill.fact.read(), "sale_id", "customer_sk") == [
        (1, 5),
        (2, 0),
    ]
    assert backfill.dimension.quarantined().collect() == []


def test_backfills_missing_batch(spark, warehouse):
    rows = [account(1), account(3, 3), account(2, 2), account(4, 4)]
    backfill = run_backfill(warehouse, create_source(spark, {CUSTOMER: rows[:2]}))
    backfill.run(create_source(spark, {CUSTOMER: rows}), 2)
    dimension = run_backfill(
        warehouse, create_source(spark, {CUSTOMER: rows})
    ).dimension.read()
    assert collect_sorted_rows(dimension, "surrogate_key", "customer_key") == [
        (1, 1),
        (2, 3),
        (3, 2),
        (4, 4),
    ]


def test_rejects_batch_when_earlier_batches_are_pending(spark, warehouse, odd_source):
    with pytest.raises(LookupError):
        Backfill(warehouse).run(odd_source, BATCH_IDS[2])
