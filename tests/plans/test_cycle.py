"""End-to-end tests for the load cycle."""

import pytest
from pyspark.sql.functions import lit

from starloom.analytics.inputs import load_report_inputs
from starloom.catalog import JOBS, JOBS_BY_AREA
from starloom.ingest.inventory import ingest_inventory_csv
from starloom.model.operational import (
    CUSTOMER,
    INVENTORY,
    ORDER,
    PRODUCT,
    SOURCE_TABLES,
    STORE,
)
from starloom.plans.cycle import (
    stage_all_systems,
    star_schema_cycle,
    transform_runnable_batches,
)
from starloom.plans.star_schema import DanglingKeyError, StarSchema, adhoc_star_sql
from starloom.specifications import has_specification
from starloom.storage.warehouse import Warehouse
from starloom.streaming.topic import ingest_ecommerce_topic
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.faults import dies_before_commit
from tests.support.odd_tables import BATCH_IDS
from tests.support.tables import account, make_change_row, create_source, write_tables

SPECIFICATIONS = {
    "customer_dim": "warehouse_run",
    "product_dim": "product_dim_load",
    "store_dim": "store_dim_load",
    "date_dim": "date_dim_build",
    "sales_fact": "sales_fact_load",
}
REPORTS = [
    job.__name__ for job in JOBS_BY_AREA["Reports"] if has_specification(job.__name__)
]


@pytest.fixture(scope="module")
def complete_dir(tmp_path_factory, odd_rows):
    """Write the edge-case tables with the in-store system's missing batch added."""
    stores = [
        *odd_rows[STORE],
        {**make_change_row(STORE, 77), "batch_id": BATCH_IDS[3]},
    ]
    return write_tables(
        tmp_path_factory.mktemp("complete"), {**odd_rows, STORE: stores}
    )


@pytest.fixture(scope="module")
def cycled(spark, tmp_path_factory, odd_dir, complete_dir):
    """Return a warehouse after a crash, a restart and a late batch, with control totals for each."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("cycled")))
    with dies_before_commit("product_dim"):
        star_schema_cycle(spark, odd_dir, warehouse_dir=warehouse.folder)
    totals = [StarSchema(warehouse).control_totals()]
    for data_dir in (odd_dir, complete_dir):
        totals.append(
            star_schema_cycle(spark, data_dir, warehouse_dir=warehouse.folder)
        )
    return warehouse, totals


def test_fact_is_not_loaded_until_dimensions_commit(cycled):
    _, (after_crash, _, _) = cycled
    row_counts = dict(collect_sorted_rows(after_crash, "table_name", "row_count"))
    assert row_counts["customer_dim"] > 0
    assert row_counts["product_dim"] == row_counts["sales_fact"] == 0


def test_rerun_creates_no_new_commits(spark, cycled, complete_dir):
    warehouse, _ = cycled

    def get_commit_state():
        return StarSchema(warehouse).sales.table.head(), warehouse.stage.row_counts(
            SOURCE_TABLES
        )

    before = get_commit_state()
    star_schema_cycle(spark, complete_dir, warehouse_dir=warehouse.folder)
    assert get_commit_state() == before


def test_adhoc_sql_queries_star_schema_without_sensitive_columns(
    spark, cycled, complete_dir
):
    def run_query(sql):
        return adhoc_star_sql(spark, cycled[0].folder, sql=sql)

    weekend_sql = "SELECT count(*) FROM sales_fact JOIN date_dim USING (date_key) WHERE is_weekend"
    expected_sql = (
        "SELECT count(*) FROM {{sales_harmonize}} WHERE isodow(sale_date) > 5"
    )
    assert collect_sorted_rows(run_query(weekend_sql)) == fetch_sql_rows(
        complete_dir, expected_sql
    )
    assert not {"password", "credit_card_number"} & set(
        run_query("TABLE customer_dim").columns
    )


@pytest.mark.parametrize("name", ["campaign_control_sample", "product_category_fill"])
def test_sampling_and_model_jobs_match_on_warehouse_and_source(
    spark, cycled, complete_dir, name
):
    assert collect_sorted_rows(
        JOBS[name](spark, cycled[0].folder)
    ) == collect_sorted_rows(JOBS[name](spark, complete_dir))


def test_reports_exclude_pending_batches(spark, warehouse, odd_dir):
    star_schema_cycle(spark, odd_dir, warehouse_dir=warehouse.folder)
    assert warehouse.stage.batch_ids([ORDER]) == list(BATCH_IDS)
    assert load_report_inputs(spark, warehouse.folder).source.batch_ids(
        [ORDER]
    ) == list(BATCH_IDS[:3])


def test_missing_source_system_blocks_transform(spark, warehouse):
    stage_all_systems(
        create_source(spark, {ORDER: [make_change_row(ORDER, 1)]}), warehouse
    )
    assert warehouse.stage.batch_ids([ORDER]) == [1]
    with pytest.raises(FileNotFoundError, match="no star schema"):
        adhoc_star_sql(spark, warehouse.folder)
    with pytest.raises(LookupError, match="never been staged"):
        JOBS["dq_xref_orphans"](spark, warehouse.folder)
    assert transform_runnable_batches(warehouse) == []


def test_dangling_foreign_key_in_fact_raises(spark, warehouse):
    star = StarSchema(warehouse)
    line = {
        "channel": "web",
        "sale_id": 1,
        "status": "loaded",
        "product_sk": 4,
        "store_sk": 0,
    }
    star.sales.table.upsert(
        spark.range(1).withColumns({k: lit(v) for k, v in line.items()})
    )
    with pytest.raises(DanglingKeyError, match="{'product_sk': 1}"):
        star.check_keys()


def test_cycle_preserves_ingested_rows(spark, warehouse, test_data):
    data_dir = str(test_data / "sf0.001")
    tables = (INVENTORY, ORDER)
    for job in (ingest_inventory_csv, ingest_ecommerce_topic):
        job(spark, data_dir, warehouse_dir=warehouse.folder)
    ingested = [set(warehouse.stage.read(table).collect()) for table in tables]
    star_schema_cycle(spark, data_dir, warehouse_dir=warehouse.folder)
    for table, rows in zip(tables, ingested, strict=True):
        assert rows and rows < set(warehouse.stage.read(table).collect())


def test_correction_in_pending_batch_is_applied_to_dimension(spark, warehouse):
    other_systems = {
        PRODUCT: [make_change_row(PRODUCT, 1)],
        STORE: [make_change_row(STORE, 1)],
    }
    for name, extra_tables in (("mistyped", {}), ("corrected", other_systems)):
        stage_all_systems(
            create_source(spark, {CUSTOMER: [account(1, name=name)], **extra_tables}),
            warehouse,
        )
        transform_runnable_batches(warehouse)
    assert collect_sorted_rows(StarSchema(warehouse).customers.read(), "name") == [
        ("corrected",)
    ]
