"""Tests for inventory CSV ingestion. The malformed records are synthetic."""

from starloom.ingest.inventory import REJECTED_RECORDS, ingest_inventory_records
from starloom.model.operational import INVENTORY, LANDING_FEED
from starloom.sources.csv_records import read_csv_files
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df, on_day

HEADER = ",".join(column.name for column in INVENTORY.payload_fields)
CSV_TIMESTAMPS = "2024-03-01 12:00:00,03/02/2024 12:00:00"
VALID_PAYLOAD = f'1, shipment,2,,3,+4,"1 ""Elm"" Row,\nNorby",5,{CSV_TIMESTAMPS}'
EXPECTED_VALUES = (
    1,
    " shipment",
    2,
    None,
    3,
    4,
    '1 "Elm" Row,\nNorby',
    5,
    on_day(1),
    on_day(2),
)


def create_landing_df(spark, payloads, batch_id=7):
    rows = [
        {
            "record_id": record_id,
            "file_name": "day.csv",
            "payload": payload,
            "batch_id": batch_id,
        }
        for record_id, payload in enumerate(payloads)
    ]
    return create_df(spark, LANDING_FEED, rows)


def quarantined(warehouse, *columns):
    return collect_sorted_rows(
        warehouse.quarantine(REJECTED_RECORDS).read(REJECTED_RECORDS), *columns
    )


def test_stages_valid_records_and_quarantines_invalid_with_reason(spark, warehouse):
    expected_reasons = {
        None: "null_payload",
        "1,supply,2": "field_count",
        f"{VALID_PAYLOAD},": "field_count",
        "," * 30_000: "field_count",
        f",supply,,,,,,,{CSV_TIMESTAMPS}": "missing:inventory_event_id",
        f"1,supply,,,,2.0,,,{CSV_TIMESTAMPS}": "invalid:inventory_quantity",
        f"1,supply,{2**63},,,,,,{CSV_TIMESTAMPS}": "invalid:inventory_product_id",
        "1,,,,,,,,2024-02-30 00:00:00,2024-03-01 00:00:00": "invalid:inventory_inserted_at",
    }
    result_df = ingest_inventory_records(
        create_landing_df(
            spark, [HEADER, VALID_PAYLOAD, VALID_PAYLOAD, *expected_reasons]
        ),
        warehouse,
    )
    assert result_df.count() == 2 + len(expected_reasons)
    assert (
        collect_sorted_rows(warehouse.stage.read(INVENTORY))
        == [(*EXPECTED_VALUES, 7)] * 2
    )
    assert dict(quarantined(warehouse, "payload", "reason")) == expected_reasons


def test_reingesting_batch_overwrites_its_staged_and_quarantined_rows(spark, warehouse):
    ingest_inventory_records(
        create_landing_df(spark, [VALID_PAYLOAD, "old"], batch_id=6), warehouse
    )
    ingest_inventory_records(
        create_landing_df(spark, [VALID_PAYLOAD, "first try"]), warehouse
    )
    ingest_inventory_records(create_landing_df(spark, ["second try"]), warehouse)
    assert collect_sorted_rows(warehouse.stage.read(INVENTORY), "batch_id") == [(6,)]
    assert quarantined(warehouse, "batch_id", "payload") == [
        (6, "old"),
        (7, "second try"),
    ]


def test_daily_files_are_ingested_like_landing_records(spark, warehouse, tmp_path):
    (tmp_path / "monday.csv").write_text(
        f"{VALID_PAYLOAD}\r\n2,cut off\r\n", newline=""
    )
    (tmp_path / "tuesday.csv").write_text(
        f"{HEADER}\n3,supply,,,,many,,,{CSV_TIMESTAMPS}\n"
    )
    records_df = read_csv_files(spark, f"{tmp_path}/*.csv", INVENTORY, batch_id=7)
    ingest_inventory_records(records_df, warehouse)
    assert collect_sorted_rows(warehouse.stage.read(INVENTORY)) == [
        (*EXPECTED_VALUES, 7)
    ]
    assert quarantined(warehouse, "file_name", "reason") == [
        ("monday.csv", "field_count"),
        ("tuesday.csv", "invalid:inventory_quantity"),
    ]


def test_special_characters_do_not_truncate_records(spark, warehouse):
    special_chars = "\uffff \ue000b \ue000a\ue000"
    payloads = [
        VALID_PAYLOAD.replace("Norby", special_chars),
        f"{VALID_PAYLOAD}\uffff,x,y",
    ]
    result_df = ingest_inventory_records(create_landing_df(spark, payloads), warehouse)
    assert collect_sorted_rows(
        result_df, "record_id", "accepted", "inventory_ship_address"
    ) == [
        (0, True, f'1 "Elm" Row,\n{special_chars}'),
        (1, False, None),
    ]
