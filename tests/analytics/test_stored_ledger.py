"""Tests for loading daily CSV files into the stored ledger, using synthetic records."""

from starloom.analytics.stored_ledger import StockLedger, inventory_files_to_ledger
from starloom.ingest.inventory import REJECTED_RECORDS, ingest_inventory_files
from starloom.model.operational import INVENTORY
from tests.ingest.test_inventory import HEADER
from tests.support.compare import collect_sorted_rows
from tests.support.faults import dies_before_commit
from tests.support.tables import make_change_row, write_tables


def make_csv_record(event_id, event_type, quantity, day):
    timestamp = f"2024-03-0{day} 08:00:00"
    return f'{event_id},{event_type},5,,1,{quantity},"1 Elm Row,\nNorby",,{timestamp},{timestamp}'


def test_ledger_handles_new_modified_and_redelivered_files(spark, warehouse, tmp_path):
    stock_key = {"inventory_product_id": 5, "inventory_warehouse_id": 1}
    opening_row = make_change_row(
        INVENTORY, 1, inventory_event_type="supply", inventory_quantity=100, **stock_key
    )
    data_dir = write_tables(tmp_path, {INVENTORY: [opening_row]})
    csv_dir = tmp_path / "files"

    def write_and_ingest(file_name, *lines):
        (csv_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
        (csv_dir / file_name).write_text("".join(f"{line}\n" for line in lines))
        ledger_df = inventory_files_to_ledger(
            spark, data_dir, csv_dir=str(csv_dir), warehouse_dir=warehouse.folder
        )
        return {
            day.day: on_hand
            for day, on_hand in collect_sorted_rows(
                ledger_df, "movement_date", "on_hand"
            )
        }

    assert write_and_ingest(
        "batch_id=2/_unfinished.csv", make_csv_record(9, "supply", 1, 9)
    ) == {1: 100}
    assert write_and_ingest(
        "batch_id=2/fifth.csv", HEADER, make_csv_record(3, "shipment", 7, 5)
    ) == {1: 100, 5: 93}
    special_char_name = "batch_id=2/third [1]+50% é.csv"
    with dies_before_commit("stock_ledger"):
        write_and_ingest(
            special_char_name,
            make_csv_record(2, "shipment", 10, 3),
            HEADER,
            "4,cut off",
        )
    assert write_and_ingest(
        "batch_id=2/again.csv", make_csv_record(3, "shipment", 6, 5)
    ) == {1: 100, 3: 90, 5: 83}
    quarantine = warehouse.quarantine(REJECTED_RECORDS)
    reasons = collect_sorted_rows(
        quarantine.read(REJECTED_RECORDS), "file_name", "reason"
    )
    assert reasons == [(special_char_name, "field_count")]

    table = StockLedger(warehouse).table
    previous_version = table.head().number
    assert write_and_ingest(special_char_name, make_csv_record(2, "return", 1, 4)) == {
        1: 100,
        4: 101,
        5: 94,
    }
    assert table.written_since(previous_version).count() == 2
    assert quarantine.read(REJECTED_RECORDS).collect() == []
    assert ingest_inventory_files(str(csv_dir), warehouse) == []
