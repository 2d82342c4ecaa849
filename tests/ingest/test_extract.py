"""Tests for extracting source batches into the staging area."""

from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starloom.ingest.extract import extract, extract_changed, extract_stage_batch
from starloom.ingest.instore import InstoreExtract, ManifestMismatchError
from starloom.model.operational import (
    CUSTOMER,
    INSTORE_TABLES,
    ORDER,
    PRODUCT,
    STORE,
    POS_LINE,
)
from starloom.runtime.files import Folder
from starloom.sources.base import FrameSource
from starloom.storage.batch_store import COMMITS_PER_SNAPSHOT, Slot
from starloom.storage.commit_log import ConcurrentWriteError
from starloom.storage.warehouse import Warehouse
from tests.support.compare import (
    assert_meets_specification,
    get_final_plan,
    collect_sorted_rows,
)
from tests.support.faults import dies_before_commit
from tests.support.tables import account, make_change_row, create_source


def customers(spark, *keys_and_batches):
    return create_source(
        spark, {CUSTOMER: [make_change_row(CUSTOMER, *row) for row in keys_and_batches]}
    )


def test_tables_from_multiple_systems_are_staged_as_gzip_parquet(spark, warehouse):
    products = [make_change_row(PRODUCT, 1), make_change_row(PRODUCT, 2, batch=2)]
    rows = {CUSTOMER: [make_change_row(CUSTOMER, 1)] * 2, PRODUCT: products}
    counts = extract(
        create_source(spark, rows), warehouse.stage, [CUSTOMER, PRODUCT], [1]
    )
    assert counts == {("ecom_customer", 1): 2, ("product", 1): 1}
    for uri in warehouse.stage.read(CUSTOMER).inputFiles():
        parquet_file = pq.ParquetFile(urlparse(uri).path)
        assert parquet_file.schema_arrow.names == CUSTOMER.schema.names
        assert parquet_file.metadata.row_group(0).column(0).compression == "GZIP"


def test_reextract_overwrites_only_requested_batches(spark, warehouse):
    stage = warehouse.stage
    extract(customers(spark, (1, 1), (2, 2), (3, 3)), stage, [CUSTOMER], [1, 2, 3])
    extract(customers(spark, (9, 2)), stage, [CUSTOMER], [2, 3])
    assert collect_sorted_rows(stage.read(CUSTOMER), "customer_id", "batch_id") == [
        (1, 1),
        (9, 2),
    ]
    assert stage.batch_ids([CUSTOMER]) == [1, 2]


def test_interrupted_extract_preserves_committed_data(spark, warehouse):
    extract(customers(spark, (1, 1)), warehouse.stage, [CUSTOMER], [1])
    with dies_before_commit("ecommerce"):
        extract(customers(spark, (2, 1)), warehouse.stage, [CUSTOMER], [1])
    staged_df = warehouse.stage.read(CUSTOMER)
    assert collect_sorted_rows(staged_df, "customer_id") == [(1,)]
    (orphaned_folder,) = warehouse.stage.of_system("ecommerce").unused_folders()
    assert not any(orphaned_folder in uri for uri in staged_df.inputFiles())


def test_only_changed_open_batches_are_reextracted(spark, warehouse, caplog):
    stage = warehouse.stage
    initial_rows = [(1, 1), (2, 2), (3, 3)]
    extract_changed(customers(spark, *initial_rows), stage, [CUSTOMER])
    updated_source = customers(spark, *initial_rows, (4, 1), (5, 3), (6, 4))
    counts = extract_changed(
        updated_source, stage, [CUSTOMER], loaded_through={CUSTOMER: 1}
    )
    assert counts == {("ecom_customer", 3): 2, ("ecom_customer", 4): 1}
    assert "batch 1 is closed" in caplog.text
    assert (
        extract_changed(updated_source, stage, [CUSTOMER], loaded_through={CUSTOMER: 1})
        == {}
    )


def test_closed_batch_accepts_previously_unstaged_table(spark, warehouse):
    source = create_source(
        spark,
        {CUSTOMER: [make_change_row(CUSTOMER, 1)], ORDER: [make_change_row(ORDER, 1)]},
    )
    extract(source, warehouse.stage, [CUSTOMER], [1])
    counts = extract_changed(
        source, warehouse.stage, [CUSTOMER, ORDER], {CUSTOMER: 1, ORDER: 1}
    )
    assert counts == {("ecom_order", 1): 1}


def test_empty_table_in_closed_batch_is_not_reextracted(spark, warehouse):
    tables = [CUSTOMER, ORDER]
    rows = {CUSTOMER: [make_change_row(CUSTOMER, 1)]}
    extract_changed(create_source(spark, rows), warehouse.stage, tables)
    late_source = create_source(spark, {**rows, ORDER: [make_change_row(ORDER, 1)]})
    assert (
        extract_changed(late_source, warehouse.stage, tables, loaded_through={ORDER: 2})
        == {}
    )


def test_open_batch_deleted_from_source_is_removed_from_stage(spark, warehouse):
    extract_changed(customers(spark, (1, 1), (2, 2)), warehouse.stage, [CUSTOMER])
    extract_changed(
        customers(spark, (2, 3)), warehouse.stage, [CUSTOMER], {CUSTOMER: 1}
    )
    assert warehouse.stage.batch_ids([CUSTOMER]) == [1, 3]


def test_concurrent_stage_write_is_rejected(spark, warehouse):
    store = warehouse.stage.of_system("ecommerce")
    dfs_by_table = {CUSTOMER: customers(spark, (1, 1)).read(CUSTOMER)}
    first_write = store.write(dfs_by_table)
    second_write = store.write(dfs_by_table)
    store.publish(first_write, progress=0)
    with pytest.raises(ConcurrentWriteError):
        store.publish(second_write, progress=0)
    assert warehouse.stage.read(CUSTOMER).count() == 1


def test_empty_batch_stages_nothing(spark, sample_dir):
    assert extract_stage_batch(spark, sample_dir, batch_id=99).collect() == []


def test_scan_pushes_down_batch_filter_and_prunes_columns(odd_source):
    plan = get_final_plan(odd_source.read(CUSTOMER, [3]).select("customer_id"))
    assert "EqualTo(batch_id,3)" in plan
    assert "ReadSchema: struct<customer_id:bigint,batch_id:bigint>" in plan


def test_instore_extract_resumes_incomplete_batches(warehouse, odd_source, odd_dir):
    assert InstoreExtract(warehouse).run(odd_source.up_to(0)) == [-2, 0]
    with dies_before_commit("instore_manifest"):
        InstoreExtract(warehouse).run(odd_source)
    job = InstoreExtract(warehouse)
    assert job.run(odd_source) == [3, 2**33]
    assert job.run(odd_source) == []
    assert extract_changed(odd_source, warehouse.stage, INSTORE_TABLES) == {}
    assert_meets_specification(job.manifest.read(), "ingest_instore_extract", odd_dir)
    assert (
        warehouse.stage.read(POS_LINE).count()
        == odd_source.read(POS_LINE).distinct().count()
    )


def test_instore_batch_is_not_published_on_manifest_mismatch(spark, warehouse):
    complete_source = create_source(
        spark, {STORE: [make_change_row(STORE, 1), make_change_row(STORE, 2)]}
    )

    class LossySource(FrameSource):
        row_versions = staticmethod(complete_source.row_versions)

    lossy_source = LossySource(
        spark, {STORE: complete_source.read(STORE).where("store_id = 1")}
    )
    with pytest.raises(ManifestMismatchError):
        InstoreExtract(warehouse).run(lossy_source)
    assert warehouse.stage.batch_ids(INSTORE_TABLES) == []


def test_update_with_same_row_count_is_reextracted_or_quarantined(spark, warehouse):
    def create_source_with_names(*names):
        rows = [
            account(batch_id, batch_id, name=name)
            for batch_id, name in enumerate(names, 1)
        ]
        return create_source(spark, {CUSTOMER: rows})

    stage = warehouse.stage
    extract_changed(create_source_with_names("a", "b", "c"), stage, [CUSTOMER])
    assert (
        extract_changed(
            create_source_with_names("a", "b", "c"), stage, [CUSTOMER], {CUSTOMER: 2}
        )
        == {}
    )
    extract_changed(
        create_source_with_names("a", "B", "C"), stage, [CUSTOMER], {CUSTOMER: 2}
    )
    staged_rows = collect_sorted_rows(stage.read(CUSTOMER), "batch_id", "customer_name")
    assert staged_rows == [(1, "a"), (2, "b"), (3, "C")]
    assert collect_sorted_rows(
        stage.late_rows("ecommerce").read(CUSTOMER), "customer_name"
    ) == [("B",)]


def test_late_row_in_old_closed_batch_is_quarantined(spark, warehouse):
    stage = warehouse.stage
    initial_rows = [(1, 1), (2, 2), (3, 3)]
    for rows in (
        initial_rows,
        initial_rows,
        [*initial_rows, (4, 1)],
        [*initial_rows, (4, 1)],
    ):
        extract_changed(customers(spark, *rows), stage, [CUSTOMER], {CUSTOMER: 3})
    assert stage.read(CUSTOMER).count() == 3
    assert collect_sorted_rows(
        stage.late_rows("ecommerce").read(CUSTOMER), "customer_id"
    ) == [(4,)]


def test_extract_preserves_feed_rows_and_takes_precedence_on_conflict(spark, warehouse):
    feed_source = create_source(
        spark, {CUSTOMER: [account(1, name="fed"), account(2, name="fed")]}
    )
    warehouse.stage.of_system("ecommerce").replace(
        {CUSTOMER: feed_source.read(CUSTOMER)}, [1], "feed"
    )
    extract_changed(customers(spark, (2, 1), (3, 1)), warehouse.stage, [CUSTOMER])
    staged_rows = collect_sorted_rows(
        warehouse.stage.read(CUSTOMER), "customer_id", "customer_name"
    )
    assert staged_rows == [(1, "fed"), (2, None), (3, None)]


def test_commit_log_reads_are_bounded_by_snapshot_interval(spark, warehouse):
    extract(customers(spark, (1, 1)), warehouse.stage, [CUSTOMER], [1])
    for i in range(100):
        warehouse.stage.of_system("ecommerce").mark({Slot(CUSTOMER.name, 1): str(i)})
    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as mock_read_text:
        assert Warehouse(spark, warehouse.folder).stage.read(CUSTOMER).count() == 1
    assert mock_read_text.call_count <= COMMITS_PER_SNAPSHOT
