"""Tests for sales fact loads with corrections, cancellations and late-arriving rows."""

import re
from datetime import date

import pytest

from starloom.analytics.sales import compute_daily_totals
from starloom.model.operational import (
    CUSTOMER,
    ORDER,
    ORDER_LINE,
    PRODUCT,
    STORE,
    POS_LINE,
)
from starloom.plans.customer_dimension import (
    customer_dim_apply_batch,
    customer_dim_full_reload,
    warehouse_run,
)
from starloom.plans.sales_fact import HELD, SalesFact, sales_fact_load
from starloom.storage.warehouse import Warehouse
from tests.support.compare import assert_meets_specification, collect_sorted_rows
from tests.support.faults import dies_before_commit, recorded_writes
from tests.support.odd_tables import BATCH_IDS
from tests.support.tables import (
    account,
    make_change_row,
    on_day,
    create_source,
    write_tables,
)

SCENARIO_TABLES = {
    ORDER: [
        make_change_row(ORDER, 1, customer_id=5, order_execution_time=on_day(1)),
        make_change_row(ORDER, 1, batch=2, customer_id=5, order_cancelled=True),
        make_change_row(
            ORDER, 1, batch=3, customer_id=5, order_execution_time=on_day(3)
        ),
        make_change_row(
            ORDER, 2, batch=2, customer_id=5, order_execution_time=on_day(1)
        ),
    ],
    ORDER_LINE: [
        make_change_row(ORDER_LINE, 1, order_id=1),
        make_change_row(ORDER_LINE, 2, order_id=2),
    ],
    POS_LINE: [
        make_change_row(POS_LINE, 3, store_sales_transaction_date=date(2024, 2, 28)),
        make_change_row(
            POS_LINE, 3, batch=2, store_sales_transaction_date=date(2024, 3, 2)
        ),
        make_change_row(POS_LINE, 4, store_sales_product_id=7, store_sales_store_id=8),
        make_change_row(POS_LINE, 5, store_sales_loyalty_number=99),
    ],
    CUSTOMER: [
        account(5),
        account(6, 2, loyalty_number=99),
        account(4, 3, loyalty_number=99),
    ],
    PRODUCT: [make_change_row(PRODUCT, 7, batch=2)],
    STORE: [make_change_row(STORE, 8, batch=4)],
}


def load(warehouse, source, batch_ids):
    fact = SalesFact(warehouse)
    fact.load(source, batch_ids)
    return fact


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Return a snapshot per scenario batch: fact rows keyed by sale ID, and IDs of held lines."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("story")))
    source = create_source(spark, SCENARIO_TABLES)
    snapshots = []
    for batch_id in (1, 2, 3, 4):
        fact = load(warehouse, source, [batch_id])
        held_ids = [row.sale_id for row in fact.lines(HELD).collect()]
        snapshots.append(
            ({row.sale_id: row for row in fact.read().collect()}, held_ids)
        )
    return snapshots


def get_column_history(snapshots, sale_id, column):
    return [rows[sale_id][column] if sale_id in rows else None for rows, _ in snapshots]


def test_cancellation_removes_lines_until_order_is_reinstated(story):
    assert get_column_history(story, 1, "date_key") == [
        20240301,
        None,
        20240303,
        20240303,
    ]


def test_line_is_held_until_order_arrives(story):
    assert [held_ids for _, held_ids in story] == [[2], [], [], []]
    assert get_column_history(story, 2, "customer_sk") == [None, 1, 1, 1]


def test_date_correction_updates_date_key(story):
    assert get_column_history(story, 3, "date_key") == [
        20240228,
        20240302,
        20240302,
        20240302,
    ]


def test_late_arriving_dimension_keys_are_backfilled(story):
    assert get_column_history(story, 4, "product_sk") == [0, 1, 1, 1]
    assert get_column_history(story, 4, "store_sk") == [0, 0, 0, 1]


def test_shared_loyalty_card_resolves_to_lowest_customer_id(story):
    assert get_column_history(story, 5, "customer_sk") == [0, 2, 3, 3]


@pytest.mark.parametrize("dying_table", ["order_headers", "sales_fact"])
def test_incremental_load_is_idempotent_and_recovers_from_crash(
    warehouse, odd_source, odd_dir, dying_table
):
    load(warehouse, odd_source, BATCH_IDS[:1])
    with dies_before_commit(dying_table):
        load(warehouse, odd_source, BATCH_IDS[:4])
    for batch_count in (2, 2, 5):
        fact = load(warehouse, odd_source, BATCH_IDS[:batch_count])
    assert_meets_specification(fact.read(), "sales_fact_load", odd_dir)
    assert_meets_specification(
        compute_daily_totals(fact.sale_lines()), "daily_channel_sales", odd_dir
    )


def test_fact_is_rekeyed_when_surrogate_keys_change(spark, warehouse, tmp_path):
    tables = {
        CUSTOMER: [account(9), account(8, batch=2)],
        ORDER: [make_change_row(ORDER, key, customer_id=key) for key in (8, 9)],
        ORDER_LINE: [make_change_row(ORDER_LINE, key, order_id=key) for key in (8, 9)],
    }
    data_dir = write_tables(tmp_path, tables)

    def load_and_collect_keys(dimension_job):
        dimension_job(spark, data_dir, warehouse_dir=warehouse.folder)
        fact_df = sales_fact_load(spark, data_dir, warehouse_dir=warehouse.folder)
        return collect_sorted_rows(fact_df, "sale_id", "customer_sk")

    assert load_and_collect_keys(customer_dim_apply_batch) == [(8, 0), (9, 1)]
    assert load_and_collect_keys(warehouse_run) == [(8, 2), (9, 1)]
    assert load_and_collect_keys(customer_dim_full_reload) == [(8, 1), (9, 2)]


def test_incremental_load_prunes_scans_and_skips_house_card_lines(
    spark, warehouse, monkeypatch
):
    house_card_lines = [
        make_change_row(POS_LINE, key, store_sales_loyalty_number=1)
        for key in range(100, 150)
    ]
    source = create_source(
        spark,
        {**SCENARIO_TABLES, POS_LINE: SCENARIO_TABLES[POS_LINE] + house_card_lines},
    )
    fact = load(warehouse, source, [1])
    resolved_ids = []

    def spy_resolve(lines_df, resolve=fact._resolved):
        resolved_ids.extend(row.sale_id for row in lines_df.collect())
        return resolve(lines_df)

    monkeypatch.setattr(fact, "_resolved", spy_resolve)
    with recorded_writes(spark) as writes:
        fact.load(source, [2])
    assert sorted(resolved_ids) == [1, 2, 3, 4, 5]
    scans = [scan for write in writes for scan in write.scans if "/sales_fact/" in scan]
    pruning_pattern = r"PartitionFilters: \[[^]]*(is_waiting|channel.*GreaterThanOrEqual\((sale|order)_id)"
    assert scans and all(re.search(pruning_pattern, scan) for scan in scans)
