"""Tests for table definitions."""

import dataclasses

import pytest

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.tables import LONG, ForeignKey, StoredTable, columns
from tests.support.tables import ALL_TABLES


@pytest.mark.parametrize("table", ALL_TABLES, ids=lambda table: table.name)
def test_declared_schema_matches_sample_files(spark, sample_dir, table):
    assert (
        spark.read.parquet(f"{sample_dir}/{table.name}.parquet").schema == table.schema
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"key": "nope"},
        {"parent": ForeignKey("nope", CUSTOMER, "customer_id")},
        {"text_limits": {"nope": 1}},
    ],
)
def test_rejects_references_to_undeclared_columns(mistake):
    with pytest.raises(ValueError, match="nope"):
        dataclasses.replace(ADDRESS, **mistake)


def test_stored_table_requires_key():
    with pytest.raises(ValueError, match="needs a key"):
        StoredTable("keyless", columns(value=LONG), key=())


def test_text_columns_have_default_max_length():
    assert ADDRESS.max_lengths == {"customer_address": 255, "customer_address_type": 80}
