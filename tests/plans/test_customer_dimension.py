"""Tests for multi-batch loads of the customer dimension and its history, with crash recovery."""

import pytest

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.plans.customer_dimension import (
    CustomerDimension,
    customer_dim_apply_batch,
    customer_dim_full_reload,
)
from starloom.plans.customer_history import CustomerHistory
from starloom.plans.customer_preview import new_rows
from starloom.sources.base import FrameSource
from tests.support import by_hand
from tests.support.compare import (
    assert_meets_specification,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.faults import dies_before_commit
from tests.support.odd_tables import BATCH_IDS
from tests.support.tables import (
    account,
    make_address_row,
    create_df,
    on_day,
    create_source,
)

# Synthetic address.
HOME_ADDRESS = "Ada Quill\n1 Elm Row\nFarwick, ZD 04302"


def expected_dimension_as_of(rows_by_table, batch_id):
    customers, addresses = (
        [row for row in rows_by_table[table] if row["batch_id"] <= batch_id]
        for table in (CUSTOMER, ADDRESS)
    )
    return by_hand.build_customer_dimension(
        rows_by_table[PRIOR_CUSTOMER_DIM], customers, addresses
    )


@pytest.fixture
def adopted(warehouse, odd_source):
    dimension = CustomerDimension(warehouse)
    dimension.adopt(odd_source.read(PRIOR_CUSTOMER_DIM))
    return dimension


@pytest.mark.parametrize("batches_per_pass", [1, 8])
def test_stores_snapshot_after_each_batch(
    adopted, odd_source, odd_rows, batches_per_pass
):
    assert adopted.catch_up(odd_source, batches_per_pass=batches_per_pass) == list(
        BATCH_IDS
    )
    for batch_id in BATCH_IDS:
        snapshot_rows = adopted.read_after_batch(batch_id).collect()
        assert_same_rows(snapshot_rows, expected_dimension_as_of(odd_rows, batch_id))


def test_restart_resumes_after_last_committed_batch(
    warehouse, adopted, odd_source, odd_rows
):
    with dies_before_commit("customer_dim", after=2):
        adopted.catch_up(odd_source)
    restarted = CustomerDimension(warehouse)
    assert_same_rows(
        restarted.read().collect(), expected_dimension_as_of(odd_rows, BATCH_IDS[1])
    )

    assert restarted.catch_up(odd_source) == list(BATCH_IDS[2:])
    assert_same_rows(
        restarted.read().collect(), expected_dimension_as_of(odd_rows, BATCH_IDS[-1])
    )
    rejected = restarted.quarantined().collect()
    assert len(set(rejected)) == len(rejected) > 0
    assert len(rejected) == sum(
        report.rejected_addresses for report in restarted.reports()
    )

    last_commit = restarted.table.head()
    assert restarted.catch_up(odd_source) == []
    assert restarted.table.head() == last_commit


def test_batch_reports_match_source_metrics(warehouse, odd_source, odd_dir):
    dimension = CustomerDimension(warehouse)
    dimension.catch_up(odd_source, batches_per_pass=3)
    reported = [
        (
            r.batch_id,
            r.customer_rows,
            r.address_rows,
            r.inserted_rows,
            r.updated_rows,
            r.total_rows,
        )
        for r in dimension.reports()
    ]
    columns = (
        "batch_id, customer_rows, address_rows, inserted_rows, updated_keys, total_rows"
    )
    assert_same_rows(
        reported,
        fetch_sql_rows(odd_dir, f"SELECT {columns} FROM {{{{batch_load_metrics}}}}"),
    )


def test_four_days_of_inserts_and_updates(spark, warehouse):
    """Each inserted or updated account also has an address row. Day 3 contains only addresses."""
    keys_by_day = {1: range(1, 201), 2: range(201, 241), 4: range(180, 266)}
    accounts = [
        account(
            key,
            day,
            email=f"{key}@mail.example" + ("_UPD" if day == 4 and key < 241 else ""),
        )
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    addresses = [
        make_address_row(1000 * day + key, key, "S", HOME_ADDRESS, batch=day)
        for day, keys in {**keys_by_day, 3: range(1, 11)}.items()
        for key in keys
    ]
    dimension = CustomerDimension(warehouse)
    dimension.catch_up(create_source(spark, {CUSTOMER: accounts, ADDRESS: addresses}))
    assert [
        (r.inserted_rows, r.updated_rows, r.total_rows) for r in dimension.reports()
    ] == [
        (200, 0, 200),
        (40, 0, 240),
        (0, 10, 240),
        (25, 61, 265),
    ]
    assert collect_sorted_rows(dimension.read(), "surrogate_key") == [
        (key,) for key in range(1, 266)
    ]
    assert dimension.read().where("email LIKE '%_UPD'").count() == 61


def test_columns_missing_from_batch_keep_existing_values(spark, warehouse):
    dimension = CustomerDimension(warehouse)
    dimension.load(
        create_source(spark, {CUSTOMER: [account(1, name="Ada", is_active=True)]})
    )
    partial_df = spark.createDataFrame(
        [(1, "F", on_day(2), 2)],
        "customer_id int, customer_sex string, customer_updated_at timestamp_ntz, batch_id int",
    )
    dimension.load(FrameSource(spark, {CUSTOMER: partial_df}))
    assert collect_sorted_rows(dimension.read(), "name", "is_active", "sex") == [
        ("Ada", True, "F")
    ]


def test_batch_with_only_rejected_addresses_is_recorded(spark, warehouse):
    dimension = CustomerDimension(warehouse)
    assert dimension.load(
        create_source(spark, {ADDRESS: [make_address_row(1, 5, "B", HOME_ADDRESS)]})
    ) == [1]
    assert dimension.read().collect() == []
    assert [(r.rejected_addresses, r.total_rows) for r in dimension.reports()] == [
        (1, 0)
    ]


def test_empty_or_replayed_batch_is_noop(spark, warehouse, odd_dir):
    for batch_id in (None, BATCH_IDS[0], 1):
        result = customer_dim_apply_batch(
            spark, odd_dir, batch_id=batch_id, warehouse_dir=warehouse.folder
        )
        assert_meets_specification(result, "customer_dim_apply_batch", odd_dir)


def test_full_reload_overwrites_existing_rows(
    spark, warehouse, adopted, odd_source, odd_dir
):
    result = customer_dim_full_reload(spark, odd_dir, warehouse_dir=warehouse.folder)
    assert_meets_specification(result, "customer_dim_full_reload", odd_dir)
    assert {"no_customer", "line_count"} <= {
        row.reason for row in adopted.quarantined().collect()
    }
    assert adopted.pending(odd_source) == []


def test_incremental_history_load_matches_specification(warehouse, odd_source, odd_dir):
    CustomerHistory(warehouse).load(odd_source, BATCH_IDS[:2])
    with dies_before_commit("customer_history"):
        CustomerHistory(warehouse).load(odd_source, BATCH_IDS[:3])
    for batch_count in (3, 3, 5):
        CustomerHistory(warehouse).load(odd_source, BATCH_IDS[:batch_count])
    assert_meets_specification(
        CustomerHistory(warehouse).read(), "customer_dim_history", odd_dir
    )


def test_late_customer_for_applied_batch_is_quarantined(spark, warehouse):
    dimension = CustomerDimension(warehouse)
    for rows in ([account(1)], [account(1), account(2), account(3, batch=2)]):
        dimension.catch_up(create_source(spark, {CUSTOMER: rows}))
    assert collect_sorted_rows(dimension.read(), "customer_key") == [(1,), (3,)]
    assert "Join" not in get_final_plan(dimension.read())
    assert collect_sorted_rows(
        warehouse.stage.late_rows("ecommerce").read(CUSTOMER), "customer_id"
    ) == [(2,)]


def test_updates_all_prior_rows_with_same_customer_key(spark, warehouse):
    prior_rows = [
        {"surrogate_key": 4, "customer_key": 1, "name": "old", "is_active": True},
        {"surrogate_key": 9, "customer_key": 1, "name": "new", "is_active": False},
    ]
    dimension = CustomerDimension(warehouse)
    dimension.adopt(create_df(spark, PRIOR_CUSTOMER_DIM, prior_rows))
    accounts = [account(1, 2, sex="F", is_active=True), account(2, 2)]
    dimension.load(create_source(spark, {CUSTOMER: accounts}))
    assert collect_sorted_rows(
        dimension.read(), "surrogate_key", "name", "sex", "activation_date"
    ) == [
        (4, "old", "F", None),
        (9, "new", "F", on_day(2).date()),
        (10, None, None, on_day(1).date()),
    ]


def test_dry_run_previews_inserts_from_pending_batches(
    spark, warehouse, odd_source, odd_dir
):
    dimension = CustomerDimension(warehouse)
    key_cols = ("surrogate_key", "customer_key")
    dimension.load(odd_source, BATCH_IDS[:1])
    before = collect_sorted_rows(dimension.read(), *key_cols)
    preview = collect_sorted_rows(
        new_rows(spark, odd_dir, warehouse_dir=warehouse.folder), *key_cols
    )
    dimension.load(odd_source)
    assert preview and before + preview == collect_sorted_rows(
        dimension.read(), *key_cols
    )
