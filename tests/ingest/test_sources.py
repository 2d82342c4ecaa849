"""Tests for schema drift in staged files, JDBC and Kafka sources, and JSON message parsing."""

import json
from datetime import date, datetime, timezone
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starloom.model.operational import CUSTOMER, ECOMMERCE_TABLES, LANDING_FEED, ORDER
from starloom.sources.drifting import SchemaDriftStage, MissingRequiredColumnError
from starloom.sources.jdbc import JdbcSource
from starloom.sources.json_messages import parse_json_messages
from starloom.sources.kafka import read_topic
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df, on_day


def write_batch_file(stage_dir, batch_id, name="part", **values):
    batch_dir = stage_dir / CUSTOMER.name / f"batch_id={batch_id}"
    batch_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([values]), batch_dir / f"{name}.parquet")


def test_drifted_files_are_conformed_to_table_schema(spark, tmp_path):
    timestamp_field = {"customer_updated_at": on_day(1)}
    write_batch_file(tmp_path, 1, customer_id=1, **timestamp_field)
    write_batch_file(
        tmp_path, 2, customer_loyalty_number=20, customer_id=2, **timestamp_field
    )
    write_batch_file(
        tmp_path,
        3,
        **timestamp_field,
        customer_nickname="extra",
        customer_date_of_birth="1990-02-03",
        customer_loyalty_number="30",
        customer_id=3,
    )
    stage = SchemaDriftStage(spark, str(tmp_path))
    customers_df = stage.read(CUSTOMER)
    assert customers_df.schema == CUSTOMER.schema
    assert collect_sorted_rows(
        customers_df, "batch_id", "customer_loyalty_number", "customer_date_of_birth"
    ) == [
        (1, None, None),
        (2, 20, None),
        (3, 30, date(1990, 2, 3)),
    ]
    assert collect_sorted_rows(stage.read(CUSTOMER, [2]), "customer_id") == [(2,)]
    assert stage.read(ORDER).collect() == []


@pytest.mark.parametrize(
    "values", [{"customer_id": 2}, {"customer_updated_at": on_day(2)}]
)
def test_file_missing_key_or_timestamp_column_is_rejected(spark, tmp_path, values):
    write_batch_file(tmp_path, 1, customer_id=1, customer_updated_at=on_day(1))
    write_batch_file(tmp_path, 1, name="unusable", **values)
    with pytest.raises(MissingRequiredColumnError, match="unusable.parquet"):
        SchemaDriftStage(spark, str(tmp_path)).read(CUSTOMER)


@pytest.fixture
def jdbc_requests(spark, odd_source):
    """Mock JDBC reads by running their SQL against a temp view, and record their options."""
    requests = []

    def fake_load(_reader, **options):
        requests.append(options)
        return spark.sql(f"SELECT * FROM {options['dbtable']}")

    odd_source.read(CUSTOMER).createOrReplaceTempView("accounts")
    with patch.object(DataFrameReader, "load", fake_load):
        yield requests
    spark.catalog.dropTempView("accounts")


def test_jdbc_source_pushes_down_filters_and_counts(spark, odd_source, jdbc_requests):
    table_names = {CUSTOMER.name: "accounts"}
    jdbc_source = JdbcSource(spark, {"url": "jdbc:made-up"}, table_names, connections=4)
    expected = odd_source.read(CUSTOMER, [0, 3]).collect()
    assert_same_rows(jdbc_source.read(CUSTOMER, [0, 3]).collect(), expected)

    request = jdbc_requests[-1]
    ids = [row.customer_id for row in expected]
    assert "WHERE batch_id IN (0, 3)" in request["dbtable"]
    assert (request["partitionColumn"], request["numPartitions"]) == ("customer_id", 4)
    assert (request["lowerBound"], request["upperBound"]) == (min(ids), max(ids))
    assert jdbc_source.row_counts([CUSTOMER]) == odd_source.row_counts([CUSTOMER])
    assert jdbc_source.read(CUSTOMER, []).collect() == []


def test_kafka_messages_are_converted_to_landing_records(spark):
    sent_at = datetime(2024, 3, 3, 23, 59, tzinfo=timezone.utc)
    messages_df = spark.createDataFrame(
        [(b"ecom_order:5", "{é}".encode(), 1, 7, sent_at), (None, None, 2, 7, sent_at)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    with patch.object(DataStreamReader, "load", return_value=messages_df) as mock_load:
        records_df = read_topic(
            spark, "broker.example:9092", "changes", first_day=date(2024, 3, 1)
        )
    assert (
        mock_load.call_args.kwargs.items()
        >= {"format": "kafka", "subscribe": "changes"}.items()
    )
    assert records_df.dtypes == [
        (c.name, c.dataType.simpleString()) for c in LANDING_FEED.schema
    ]
    assert collect_sorted_rows(records_df, "entity", "payload", "batch_id") == [
        ("", None, 3),
        ("ecom_order", "{é}", 3),
    ]
    assert records_df.select("record_id").distinct().count() == 2


def test_invalid_json_messages_report_rejection_reason(spark):
    def make_order_json(**fields):
        return json.dumps(
            {"order_id": 1, ORDER.updated_at: "2024-03-01T12:00:00.5", **fields}
        )

    # The malformed messages are synthetic.
    expected_reasons = {
        make_order_json(
            order_shipping_cost=3,
            order_special_instructions=7,
            unknown=[1],
            batch_id="x",
        ): None,
        f" {make_order_json(malformed='no', _seal=5)}\n": None,
        None: "null_payload",
        "": "unreadable",
        make_order_json()[:-1]: "unreadable",
        make_order_json() + "}": "unreadable",
        make_order_json() + '], "more": [1': "unreadable",
        make_order_json() + ', {"_seal": "1"}]}': "unreadable",
        f"{make_order_json()},{make_order_json()}": "unreadable",
        make_order_json().replace('"', "'"): "unreadable",
        make_order_json(customer_id="5"): "unreadable",
        make_order_json(customer_id=5.5): "unreadable",
        make_order_json(order_cancelled=0): "unreadable",
        make_order_json(order_shipping_cost="Infinity"): "unreadable",
        make_order_json(order_id=None): "missing:order_id",
        make_order_json(
            order_execution_time=1709294400
        ): "invalid:order_execution_time",
        make_order_json(
            order_execution_time="2024-03-01T12:00:00+01:00"
        ): "invalid:order_execution_time",
        make_order_json(
            order_execution_time="2024-02-30T12:00:00"
        ): "invalid:order_execution_time",
    }
    records_df = create_df(
        spark,
        LANDING_FEED,
        [{"entity": ORDER.name, "payload": p} for p in expected_reasons],
    )
    parsed_df = parse_json_messages(records_df, ECOMMERCE_TABLES)
    assert dict(collect_sorted_rows(parsed_df, "payload", "reason")) == expected_reasons
