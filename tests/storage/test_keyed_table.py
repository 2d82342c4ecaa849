"""Tests for atomic upserts into keyed tables."""

import dataclasses
import random

import pytest
from pyspark.sql.functions import col, lit

from starloom.model.tables import LONG, TEXT, StoredTable, columns
from starloom.storage.commit_log import ConcurrentWriteError
from starloom.storage.keyed_table import MAX_LAYERS, BatchOrderError
from tests.support.compare import get_final_plan, collect_sorted_rows
from tests.support.faults import dies_before_commit
from tests.support.tables import create_df

NAMES_TABLE = StoredTable(
    "names", columns(k=LONG, name=TEXT), key=("k",), rising=("k",)
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(NAMES_TABLE)


@pytest.fixture
def names(spark):
    return lambda *rows: create_df(
        spark, NAMES_TABLE, [{"k": k, "name": name} for k, name in rows]
    )


def test_new_table_is_empty_with_declared_schema(table):
    table.create()
    assert table.read().dtypes == [("k", "bigint"), ("name", "string")]
    assert table.read().collect() == []


def test_upsert_inserts_new_keys_and_updates_only_matching_rows(table, names):
    table.upsert(names((1, "a"), (2, "b")))
    table.upsert(names((3, "c"), (4, "d")))
    table.upsert(names((1, "A"), (4, None)))
    assert collect_sorted_rows(table.read()) == [
        (1, "A"),
        (2, "b"),
        (3, "c"),
        (4, None),
    ]


def test_rows_flagged_as_new_are_read_without_join(table, names):
    table.upsert(names((1, "a")))
    table.upsert(names((2, "b")), is_new=col("k") > 1)
    assert "Join" not in get_final_plan(table.read())
    table.upsert(names((1, "A"), (2, "B"), (3, "c")), is_new=col("k") > 2)
    table.upsert(names(), is_new=lit(True))
    assert collect_sorted_rows(table.read()) == [(1, "A"), (2, "B"), (3, "c")]


def test_deleted_row_can_be_reinserted(table, names):
    table.upsert(names((1, "a"), (2, "b"), (3, "gone")), remove=col("name") == "gone")
    table.upsert(names((1, "gone"), (2, None)), remove=col("name") == "gone")
    assert collect_sorted_rows(table.read()) == [(2, None)]
    table.upsert(names((1, "back")))
    assert collect_sorted_rows(table.read()) == [(1, "back"), (2, None)]


def test_read_matching_on_non_key_columns_uses_only_current_values(table, names):
    table.upsert(names((1, "old"), (2, "old"), (3, "x")))
    table.upsert(names((1, "new"), (3, "old")))
    table.upsert(names((3, "newer")))
    assert collect_sorted_rows(
        table.read_matching(names((1, ""), (1, ""), (9, "")))
    ) == [(1, "new")]
    assert collect_sorted_rows(table.read_matching(names((0, "old")), on=["name"])) == [
        (2, "old")
    ]


def test_lookup_key_range_is_pushed_down_to_scan(table, names, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table.upsert(names((1, "a"), (5, "b"), (6, "c")))
    plan = get_final_plan(table.read_matching(names((5, ""), (8, ""))))
    assert "GreaterThanOrEqual(k,5), LessThanOrEqual(k,8)" in plan
    assert table.read_matching(names()).collect() == []


def test_folders_are_unused_once_no_retained_version_references_them(table, names):
    table.upsert(names((1, "a")))
    table.upsert(names((2, "b")))
    assert table.unused_folders(versions_kept=1) == []
    layers = table.head().layers
    table.compact(max_layers=1)
    assert table.unused_folders(versions_kept=2) == []
    assert [path.split("/names/")[1] for path in table.unused_folders(1)] == sorted(
        layers
    )


def test_compaction_preserves_rows_and_commit_metadata(table, names):
    for batch_id in range(1, 5):
        table.upsert(
            names((0, str(batch_id)), (batch_id, "x")), [batch_id], progress=batch_id
        )
    rows_before = collect_sorted_rows(table.read())
    table.compact(max_layers=2)
    head = table.head()
    assert (len(head.layers), head.batches, head.progress) == (1, [1, 2, 3, 4], 4)
    assert collect_sorted_rows(table.read()) == rows_before
    table.upsert(names((0, "later")))
    assert collect_sorted_rows(table.read())[0] == (0, "later")


def test_readers_have_snapshot_isolation(table, names):
    table.upsert(names((1, "first")), [1])
    snapshot_df = table.read()
    table.replace(names((2, "second")), [1, 2])
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(table.before_batch(2)))
        == [(1, "first")]
    )
    assert collect_sorted_rows(table.read()) == [(2, "second")]


def test_no_version_exists_between_batches_in_same_commit(table, names):
    table.upsert(names((1, "a")), [1, 2])
    with pytest.raises(LookupError):
        table.before_batch(2)


def test_uncommitted_files_are_not_visible_to_readers(warehouse, table, names):
    table.upsert(names((1, "a")), [1])
    with dies_before_commit("names"):
        table.upsert(names((1, "half"), (2, "done")), [2])
    reopened = warehouse.table(NAMES_TABLE)
    assert collect_sorted_rows(reopened.read()) == [(1, "a")]
    assert reopened.pending([1, 2]) == [2]


def test_concurrent_write_is_rejected(warehouse, table):
    stale_head = table.head()
    warehouse.table(NAMES_TABLE).create()
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_head)


def test_out_of_order_batch_is_rejected(table, names):
    table.upsert(names((1, "a")), [1, 3])
    with pytest.raises(BatchOrderError):
        table.pending([2, 4])


def test_reset_clears_rows_and_applied_batches(table, names):
    table.upsert(names((1, "a")), [1])
    table.reset()
    assert (table.read().count(), table.pending([1])) == (0, [1])


def test_new_reader_finds_latest_commit(warehouse, table):
    for version in range(1, 20):
        table.commit(table.head())
        assert warehouse.table(NAMES_TABLE).head().number == version


def test_many_small_upserts_do_not_rewrite_large_table(spark, table, names):
    table.upsert(spark.range(100_000).selectExpr("id AS k", "md5(string(id)) AS name"))
    original_files = set(table.read().inputFiles())
    for step in range(30):
        table.upsert(
            names((step, "corrected"), (-1 - step, "new")), is_new=col("k") < 0
        )
    assert original_files < set(table.read().inputFiles())
    assert len(table.head().layers) <= MAX_LAYERS
    counts = table.read().selectExpr("count(*)", "count_if(name = 'corrected')").first()
    assert counts == (100_030, 30)


@pytest.mark.parametrize("partitioned_by", [(), ("name",)])
def test_compacting_small_layers_preserves_rows(
    spark, warehouse, names, partitioned_by
):
    table = warehouse.table(
        dataclasses.replace(NAMES_TABLE, partitioned_by=partitioned_by)
    )
    table.upsert(
        spark.range(30_000).selectExpr(
            "IF(id < 5, id, xxhash64(id)) AS k", "'a' AS name"
        )
    )
    rng, expected, base_layer = (
        random.Random(1),
        dict.fromkeys(range(5), "a"),
        table.head().layers[0],
    )
    for _ in range(8):
        changes = {
            key: rng.choice(["b", "c", "gone"]) for key in rng.sample(range(9), 4)
        }
        is_new = ~col("k").isin(list(expected))
        table.upsert(
            names(*changes.items()), remove=col("name") == "gone", is_new=is_new
        )
        expected = {
            key: name for key, name in (expected | changes).items() if name != "gone"
        }
        assert table.compact(max_layers=5).layers[0] == base_layer
    assert collect_sorted_rows(table.read().where("k BETWEEN 0 AND 9")) == sorted(
        expected.items()
    )


def test_commit_stores_only_its_own_reports(table):
    for batch_id in (1, 2, 3):
        table.commit(table.head(), batches=[batch_id], reports=[{"batch_id": batch_id}])
        table.note(anything=batch_id)
    assert table.head().reports == [{"batch_id": 3}]
    assert [report["batch_id"] for report in table.reports()] == [1, 2, 3]
