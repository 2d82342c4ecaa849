"""Tests that key sets that grow with the data are shuffled, not broadcast, regardless of compression."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from starloom.model.operational import ORDER
from starloom.model.star import CUSTOMER_DIM
from starloom.model.tables import LONG, StoredTable, columns
from starloom.operators.joins import shuffle_if_large_files
from starloom.plans.member_keys import MemberKeys
from tests.support.compare import get_final_plan

ROW_COUNT = 200_000
VALUES_TABLE = StoredTable("values", columns(k=LONG, value=LONG), key=("k",))


@pytest.fixture
def keys(spark):
    return spark.range(ROW_COUNT).select(xxhash64("id").alias("k"))


@pytest.fixture
def table(warehouse, keys):
    table = warehouse.table(VALUES_TABLE)
    table.upsert(keys.withColumn("value", lit(1)))
    return table


def sum_and_detect_broadcast(df, column="value"):
    result_df = df.agg(F.sum(column))
    is_broadcast = "Broadcast" in get_final_plan(result_df)
    return result_df.collect()[0][0], is_broadcast


def test_large_lookup_is_shuffled_and_small_lookup_is_broadcast(table):
    large_df = table.read()
    small_df = table.read().where("k % 1000 = 0")
    assert sum_and_detect_broadcast(table.read_matching(large_df)) == (ROW_COUNT, False)
    assert sum_and_detect_broadcast(table.read_matching(small_df)) == (
        small_df.count(),
        True,
    )


def test_large_set_of_updated_keys_is_shuffled(table, keys):
    for value in (2, 3):
        table.upsert(keys.withColumn("value", lit(value)))
    assert sum_and_detect_broadcast(table.read()) == (3 * ROW_COUNT, False)
    assert sum_and_detect_broadcast(table.written_since(1)) == (3 * ROW_COUNT, False)
    assert table.written_since(2).count() == ROW_COUNT


def test_large_dimension_keys_are_shuffled(warehouse, table, keys):
    warehouse.table(CUSTOMER_DIM).upsert(
        keys.selectExpr("k AS customer_key", "7 AS surrogate_key")
    )
    id_columns = ("sale_id", "customer_id", "product_id", "store_id")
    lines_df = MemberKeys(warehouse).attach(
        table.read().selectExpr(*[f"k AS {c}" for c in id_columns])
    )
    assert sum_and_detect_broadcast(lines_df, "customer_sk") == (7 * ROW_COUNT, False)


def test_small_files_are_broadcast_from_path_with_special_characters(spark, tmp_path):
    orders_df = spark.range(3).toDF(ORDER.key)
    path = str(tmp_path / "100% of orders")
    orders_df.withColumn("value", lit(1)).write.parquet(path)
    joined_df = orders_df.join(
        shuffle_if_large_files(spark.read.parquet(path)), ORDER.key, "left"
    )
    assert sum_and_detect_broadcast(joined_df) == (3, True)
