"""Tests that erasure removes personal data from every file. All personal data here is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from starloom.catalog import JOBS
from starloom.model.operational import (
    ADDRESS,
    CUSTOMER,
    INVENTORY,
    LANDING_FEED,
    ORDER,
    ORDER_LINE,
    POS_LINE,
)
from starloom.model.personal import ERASURE_REQUESTS
from starloom.plans.customer_dimension import CustomerDimension
from starloom.plans.erasure import Erasure, customer_erasure
from starloom.plans.sales_fact import SalesFact
from tests.support.compare import collect_sorted_rows
from tests.support.faults import dies_before_commit
from tests.support.tables import (
    account,
    make_address_row,
    make_change_row,
    create_df,
    on_day,
    write_tables,
)

CSV_TIMESTAMPS = "2024-03-01 12:00:00,2024-03-01 12:00:00"
RAW_RECORDS = [
    ("ecommerce", '{"customer_id": 1, "customer_name": "ERASE cut off'),
    (
        "ecommerce",
        json.dumps({"customer_address_id": 1, "customer_address": "ERASE no time"}),
    ),
    ("ecommerce", '{"customer_id": 12, "customer_name": "KEEP message'),
    ("inventory", f'9,shipment,,,,many,"ERASE, record",1,{CSV_TIMESTAMPS}'),
    ("inventory", f"9,shipment,,,,1,ERASE, unquoted,1,{CSV_TIMESTAMPS}"),
    ("inventory", f'8,shipment,,,,many,"KEEP, record",2,{CSV_TIMESTAMPS}'),
]
TABLES = {
    CUSTOMER: [
        account(1, name="ERASE name", loyalty_number=7),
        account(2, name="KEEP name"),
    ],
    ADDRESS: [
        make_address_row(1, 1, "B", "ERASE\n1 Elm Row\nFarwick, ZD 04302"),
        make_address_row(1, None, "B", "ERASE customerless", at=on_day(2)),
        make_address_row(2, 1, "S", "ERASE malformed"),
        make_address_row(2, 2, "S", "KEEP handed on", at=on_day(2)),
        make_address_row(3, 3, "S", "ERASE orphan"),
    ],
    ORDER: [
        make_change_row(
            ORDER, 1, customer_id=1, order_special_instructions="ERASE note"
        )
    ],
    ORDER_LINE: [
        make_change_row(ORDER_LINE, 1, order_id=1, order_line_item_total_price=2.5)
    ],
    INVENTORY: [
        make_change_row(
            INVENTORY, 1, inventory_ship_customer_id=1, inventory_ship_address="ERASE"
        )
    ],
    POS_LINE: [
        make_change_row(POS_LINE, key, at=on_day(day))
        | {
            "store_sales_loyalty_number": loyalty_number,
            "store_sales_cc_number": cc_number,
        }
        for key, day, loyalty_number, cc_number in (
            (1, 3, 7, "ERASE card"),
            (1, 2, None, "ERASE cardless"),
            (1, 1, 99, "ERASE house card"),
            (2, 1, 99, "KEEP card"),
        )
    ],
    LANDING_FEED: [
        dict(
            record_id=n,
            source_system=system,
            entity=ADDRESS.name,
            payload=payload,
            batch_id=2,
        )
        for n, (system, payload) in enumerate(RAW_RECORDS)
    ],
}
REQUESTS = [
    {"request_id": n, "customer_id": key} for n, key in enumerate([1, 1, 3, None])
]


def find_values_with_marker(root_dir, marker, excluded=()):
    """Return values containing `marker` in Parquet files under `root_dir`, skipping `excluded`."""
    files = [
        f
        for f in Path(root_dir).rglob("*.parquet")
        if not any(map(f.is_relative_to, excluded))
    ]
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    return {value for row in rows for value in row.values() if marker in str(value)}


def test_erasure_covers_all_tables_and_persists_across_loads(
    spark, warehouse, tmp_path
):
    def run_jobs(*names):
        for name in names:
            JOBS[name](spark, str(tmp_path), warehouse_dir=warehouse.folder)

    write_tables(tmp_path, TABLES)
    run_jobs("customer_erasure", "ecommerce_replica_upsert")
    run_jobs("ingest_ecommerce_topic", "ingest_inventory_csv")
    sales = SalesFact(warehouse).read().collect()
    retained_values = find_values_with_marker(warehouse.folder, "KEEP")
    assert len(retained_values) == 5

    erasure = Erasure(warehouse)
    requests_df = create_df(spark, ERASURE_REQUESTS, REQUESTS)
    with dies_before_commit("customer_history"):
        erasure.run(requests_df)
    erasure.run(requests_df)
    assert (
        find_values_with_marker(warehouse.folder, "ERASE", erasure.leftovers()) == set()
    )
    assert collect_sorted_rows(erasure.log.read(), "request_id", "customer_id") == [
        (0, 1),
        (1, 1),
        (2, 3),
    ]
    state_after_erasure = erasure.log.head(), erasure.leftovers()
    erasure.run(requests_df)
    assert (erasure.log.head(), erasure.leftovers()) == state_after_erasure

    next_batch = {
        CUSTOMER: [account(1, 2, email="ERASE@mail.example", is_active=True)],
        ADDRESS: [make_address_row(1, None, "B", "ERASE sent later", batch=2)],
    }
    write_tables(
        tmp_path,
        {table: rows + next_batch.get(table, []) for table, rows in TABLES.items()},
    )
    run_jobs(
        "warehouse_run",
        "customer_dim_history",
        "ecommerce_replica_upsert",
        "ingest_inventory_csv",
    )
    assert (
        find_values_with_marker(warehouse.folder, "ERASE", state_after_erasure[1])
        == set()
    )
    assert (
        find_values_with_marker(warehouse.folder, "KEEP", erasure.leftovers())
        == retained_values
    )
    assert SalesFact(warehouse).read().collect() == sales
    dimension = CustomerDimension(warehouse)
    assert collect_sorted_rows(dimension.read(), "name", "is_active") == [
        ("KEEP name", None),
        (None, True),
    ]
    assert collect_sorted_rows(dimension.read_after_batch(1), "name") == [
        ("KEEP name",),
        (None,),
    ]
    assert warehouse.stage.late_rows("ecommerce").row_counts([CUSTOMER, ADDRESS]) == {}


def test_temporary_warehouse_retains_no_superseded_files(spark, tmp_path):
    report_df = customer_erasure(
        spark, write_tables(tmp_path, {**TABLES, ERASURE_REQUESTS: REQUESTS})
    )
    (warehouse_dir,) = {
        path.split("/tables/")[0]
        for path in report_df.inputFiles()
        if "/tables/" in path
    }
    warehouse_dir = warehouse_dir.removeprefix("file:")
    assert find_values_with_marker(
        warehouse_dir, "KEEP"
    ) and not find_values_with_marker(warehouse_dir, "ERASE")
    assert ("sales_fact", 1, True, 2, 0, 250) in collect_sorted_rows(report_df)
