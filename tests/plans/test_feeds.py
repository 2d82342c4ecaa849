"""Tests for loading the star schema from raw feeds and from already staged data."""

import pytest

from starloom.model.operational import CUSTOMER, LANDING_FEED, ORDER_LINE, SOURCE_TABLES
from starloom.plans.feeds import feeds_to_star_schema
from starloom.plans.load_log import load_staged, transform_load_staged
from starloom.plans.star_schema import StarSchema
from tests.plans.test_cycle import SPECIFICATIONS
from tests.support import by_hand
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.odd_tables import BATCH_IDS
from tests.support.tables import account, create_df, read_table, write_tables

FACT_WITH_DIMENSIONS = """
SELECT f.*, c.email, c.shipping_zip, p.category, s.state, d.week_start
FROM {{sales_fact_load}} f
LEFT JOIN {{warehouse_run}} c ON c.surrogate_key = f.customer_sk
LEFT JOIN {{product_dim_load}} p ON p.surrogate_key = f.product_sk
LEFT JOIN {{store_dim_load}} s ON s.surrogate_key = f.store_sk
LEFT JOIN {{date_dim_build}} d ON d.date_key = f.date_key
"""


def with_staged_messages(data_dir, output_dir):
    """Write the source tables plus any staged message rows whose version they do not yet contain."""
    _, staged = by_hand.validate_messages(read_table(data_dir, LANDING_FEED))
    tables = {}
    for table in SOURCE_TABLES:
        rows = [*staged.get(table, []), *read_table(data_dir, table)]
        versions = {
            (row[table.key], row["batch_id"], row[table.updated_at]): row
            for row in rows
        }
        tables[table] = list(versions.values())
    return write_tables(output_dir, tables)


def build_change_log_from_snapshots(warehouse, rows_by_table, output_dir):
    keys_by_table = {
        loader.table.declaration.name: loader.table.key
        for loader in StarSchema(warehouse).loads
    }
    snapshots = {name: {} for name in keys_by_table}
    for batch_id in BATCH_IDS[:3]:
        rows = {
            t: [r for r in rows_by_table[t] if r["batch_id"] <= batch_id]
            for t in SOURCE_TABLES
        }
        data_dir = write_tables(output_dir, rows)
        for name, key_cols in keys_by_table.items():
            query = f"SELECT row({', '.join(key_cols)}), * FROM {{{{{SPECIFICATIONS[name]}}}}}"
            old, new = snapshots[name], {
                row[0]: repr(row) for row in fetch_sql_rows(data_dir, query)
            }
            updated_count = sum(old[key] != new[key] for key in old.keys() & new)
            yield batch_id, name, len(new.keys() - old), updated_count, len(
                old.keys() - new
            ), len(new)
            snapshots[name] = new


@pytest.mark.parametrize("job", [feeds_to_star_schema, transform_load_staged])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_late_message_for_loaded_batch_is_quarantined(spark, warehouse):
    system_stage = warehouse.stage.of_system(CUSTOMER.system)
    star = StarSchema(warehouse)
    for keys in ([1], [1, 2], [1, 2]):
        system_stage.replace(
            {CUSTOMER: create_df(spark, CUSTOMER, [*map(account, keys)])}, [1], "feed"
        )
        star.load_staged()
    assert collect_sorted_rows(star.customers.read(), "customer_key") == [(1,)]
    late_df = warehouse.stage.late_rows(CUSTOMER.system).read(CUSTOMER)
    assert collect_sorted_rows(late_df, "customer_id") == [(2,)]
