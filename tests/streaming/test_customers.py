"""Tests for streaming messages and staged batches into the customer dimension."""

import json

import pytest

from starloom.ingest.extract import extract
from starloom.model.operational import ADDRESS, CUSTOMER, LANDING_FEED
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.plans.customer_dimension import CustomerDimension
from starloom.plans.customer_rules import CUSTOMER_TABLES
from starloom.storage import batch_store
from starloom.streaming.customers import StageCustomerJob, stream_topic_to_customer_dim
from starloom.streaming.topic import REJECTED_MESSAGES, ingest_ecommerce_topic
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import dies_before_commit
from tests.support.tables import account, append_file, read_table, create_source


def assert_ingested(result_df, warehouse, records):
    outcomes, staged = by_hand.validate_messages(records)
    assert_same_rows(result_df.collect(), outcomes)
    for table, rows in staged.items():
        assert_same_rows(
            warehouse.stage.read(table).collect(), [row.values() for row in rows]
        )
    rejected_ids = {
        record_id for record_id, _, status, *_ in outcomes if status == "rejected"
    }
    quarantined_df = warehouse.quarantine(REJECTED_MESSAGES).read(REJECTED_MESSAGES)
    assert_same_rows(
        collect_sorted_rows(quarantined_df, "record_id", "payload"),
        [
            (r["record_id"], r["payload"])
            for r in records
            if r["record_id"] in rejected_ids
        ],
    )


def build_expected_dimension(prior_rows, records):
    _, staged = by_hand.validate_messages(records)
    return by_hand.build_customer_dimension(
        prior_rows, staged[CUSTOMER], staged[ADDRESS]
    )


def run_out_of_order(job, spark, warehouse, feed_dir, records, crash_args):
    """Deliver the records in three overlapping chunks, simulating a crash during the second."""

    def deliver_and_run(chunk):
        append_file(feed_dir, LANDING_FEED, chunk)
        return job(spark, str(feed_dir), warehouse_dir=warehouse.folder)

    deliver_and_run(records[len(records) // 2 :] * 2)
    with dies_before_commit(*crash_args):
        deliver_and_run(records[::2])
    return deliver_and_run(records[1::2])


def test_messages_are_validated_and_staged_or_quarantined(spark, warehouse, data_dir):
    result_df = ingest_ecommerce_topic(spark, data_dir, warehouse_dir=warehouse.folder)
    assert_ingested(result_df, warehouse, read_table(data_dir, LANDING_FEED))


@pytest.mark.parametrize("dying", ["ecommerce", "ecommerce_messages"])
def test_deduplication_keeps_lowest_record_id_in_any_order(
    spark, warehouse, tmp_path, odd_rows, dying
):
    records = odd_rows[LANDING_FEED]
    result_df = run_out_of_order(
        ingest_ecommerce_topic, spark, warehouse, tmp_path, records, [dying]
    )
    assert_ingested(result_df, warehouse, records)


def test_messages_are_applied_to_customer_dimension(spark, data_dir):
    prior_rows, records = (
        read_table(data_dir, table) for table in (PRIOR_CUSTOMER_DIM, LANDING_FEED)
    )
    result_df = stream_topic_to_customer_dim(spark, data_dir)
    assert_same_rows(result_df.collect(), build_expected_dimension(prior_rows, records))


def test_batch_split_across_deliveries_is_treated_as_one_batch(
    spark, warehouse, tmp_path, odd_rows
):
    prior_rows = odd_rows[PRIOR_CUSTOMER_DIM]
    records = odd_rows[LANDING_FEED]
    append_file(tmp_path, PRIOR_CUSTOMER_DIM, prior_rows)
    result_df = run_out_of_order(
        stream_topic_to_customer_dim,
        spark,
        warehouse,
        tmp_path,
        records,
        ["customer_dim", 1],
    )
    assert_same_rows(result_df.collect(), build_expected_dimension(prior_rows, records))


def test_superseded_delivery_is_not_applied(spark, warehouse):
    for keys in ([1, 2], [2]):
        source = create_source(spark, {CUSTOMER: [account(key) for key in keys]})
        extract(source, warehouse.stage, CUSTOMER_TABLES, [1])
    job = StageCustomerJob(warehouse)
    assert collect_sorted_rows(
        job.drain(job.input()), "surrogate_key", "customer_key"
    ) == [(1, 2)]


def test_new_messages_rewrite_only_affected_customers_and_shifted_surrogate_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_store, "MAX_PARTS_PER_SLOT", 3)
    append_file(tmp_path, PRIOR_CUSTOMER_DIM, [])
    dimension = CustomerDimension(warehouse)
    records = []

    def ingest_and_get_written_keys(*customer_ids):
        prior_version = dimension.table.head().number
        prior_count = len(records)
        for customer_id in customer_ids:
            row = {
                "customer_id": customer_id,
                "customer_inserted_at": "2024-03-01T12:00:00",
            }
            row["customer_updated_at"] = f"{2024 + prior_count}-03-01T12:00:00"
            metadata = {
                "source_system": "ecommerce",
                "entity": CUSTOMER.name,
                "batch_id": 7,
            }
            records.append(
                {"record_id": len(records), "payload": json.dumps(row), **metadata}
            )
        append_file(tmp_path, LANDING_FEED, records[prior_count:])
        result_df = stream_topic_to_customer_dim(
            spark, str(tmp_path), warehouse_dir=warehouse.folder
        )
        assert_same_rows(result_df.collect(), build_expected_dimension([], records))
        return [
            key
            for (key,) in collect_sorted_rows(
                dimension.table.written_since(prior_version), "customer_key"
            )
        ]

    ingest_and_get_written_keys(*range(0, 200, 2))
    assert ingest_and_get_written_keys(50, 300) == [50, 300]
    assert ingest_and_get_written_keys(197) == [197, 198, 300]
    assert len(ingest_and_get_written_keys(400)) < 5
    parts = warehouse.stage.of_system("ecommerce").parts([CUSTOMER])
    assert [part.row_count for part in parts] == [100, 4]
    assert [
        (r.customer_rows, r.inserted_rows, r.total_rows) for r in dimension.reports()
    ] == [(104, 103, 103)]
