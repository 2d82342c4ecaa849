"""Test that hot keys do not skew shuffles, even with broadcast joins and skew handling disabled."""

import pytest

from starloom.analytics.fulfilment import order_shipment_lag
from starloom.model.operational import CUSTOMER, INVENTORY, ORDER, ORDER_LINE, POS_LINE
from starloom.operators.frames import conform_to_schema
from starloom.plans.sale_lines import sales_harmonize
from starloom.quality.duplicates import customer_identity_groups
from starloom.quality.keys import find_duplicate_keys
from starloom.sources.base import FrameSource

ROW_COUNT = 330_000
NUM_PARTITIONS = 16


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed Parquet tables and return their directory.

    A third of the rows share one email, or one customer and product. Half of the POS lines have
    a null loyalty number.
    """
    data_dir = tmp_path_factory.mktemp("hot")
    skewed_key_expr = "IF(id % 3 = 0, 0, id)"
    exprs_by_table = {
        CUSTOMER: [
            f"{skewed_key_expr} AS customer_email",
            "id AS customer_loyalty_number",
        ],
        ORDER: [
            f"{skewed_key_expr} AS customer_id",
            "timestamp_seconds(id) AS order_execution_time",
        ],
        ORDER_LINE: [
            "id AS order_id",
            f"{skewed_key_expr} AS order_line_item_product_id",
        ],
        POS_LINE: ["IF(id % 2 = 0, NULL, id) AS store_sales_loyalty_number"],
        INVENTORY: [],
    }
    for table, table_exprs in exprs_by_table.items():
        audit_exprs = [
            f"current_date() AS {name}"
            for name in (table.inserted_at, table.updated_at)
        ]
        df = spark.range(ROW_COUNT).selectExpr(
            f"id AS {table.key}", "1 AS batch_id", *audit_exprs, *table_exprs
        )
        conform_to_schema(df, table.schema).write.parquet(
            f"{data_dir}/{table.name}.parquet"
        )
    return str(data_dir)


def get_shuffle_read_counts(spark, job_group):
    """Yield the number of shuffle records read per task for each stage in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = context.statusStore().taskList(stage_id, 0, 1000)
        task_metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
        yield [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]


@pytest.mark.parametrize(
    "job", [sales_harmonize, customer_identity_groups, order_shipment_lag]
)
def test_each_task_reads_under_20_percent_of_large_shuffle(
    spark, hot_dir, as_if_large, configure, job
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": NUM_PARTITIONS})
    spark.sparkContext.setJobGroup(job.__name__, "hot keys")
    job(spark, hot_dir).write.format("noop").mode("append").save()
    large_shuffles = [
        reads
        for reads in get_shuffle_read_counts(spark, job.__name__)
        if sum(reads) > ROW_COUNT / 4
    ]
    assert large_shuffles and all(
        max(reads) < sum(reads) / 5 for reads in large_shuffles
    )


@pytest.mark.parametrize("n_copies", [2, 600_000])
def test_find_duplicate_keys_bounds_shuffle_reads_per_task(spark, configure, n_copies):
    configure({"spark.sql.shuffle.partitions": 1})
    pos_lines_df = spark.range(700_000).selectExpr(
        f"IF(id < {n_copies}, 0, id) AS {POS_LINE.key}",
        "1 AS batch_id",
        f"timestamp_seconds(0) AS {POS_LINE.updated_at}",
    )
    spark.sparkContext.setJobGroup(job_group := f"{n_copies} copies", "repeated keys")
    duplicates = find_duplicate_keys(
        FrameSource(spark, {POS_LINE: pos_lines_df}), [POS_LINE]
    ).collect()
    assert duplicates == [(POS_LINE.name, 1, 0, n_copies, 1, "copies")]
    assert (
        max(
            n_rows
            for reads in get_shuffle_read_counts(spark, job_group)
            for n_rows in reads
        )
        < 300_000
    )
