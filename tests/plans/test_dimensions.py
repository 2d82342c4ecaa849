"""Tests for the product, store and date dimensions, replicas and customer masking."""

import pytest

from starloom.model.operational import (
    ORDER_LINE,
    PRODUCT,
    STORE,
    STORE_LOCATION,
    SUPPLIER,
)
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.plans.date_dimension import DateDimension
from starloom.plans.masking import customer_dim_masked, mask_customers
from starloom.plans.product_dimension import ProductDimension
from starloom.plans.replica import Replica
from starloom.plans.store_dimension import StoreDimension
from starloom.runtime.secret import SECRET_SETTING, SECRET_ENV_VAR
from tests.support.compare import (
    assert_meets_specification,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.faults import dies_before_commit
from tests.support.odd_tables import BATCH_IDS
from tests.support.tables import make_change_row, on_day, create_source

DIMENSION_LOADERS = {
    "product_dim_load": ProductDimension,
    "store_dim_load": StoreDimension,
    "date_dim_build": DateDimension,
    "ecommerce_replica_upsert": lambda warehouse: Replica(warehouse, ORDER_LINE),
}


@pytest.mark.parametrize("name", DIMENSION_LOADERS)
def test_incremental_load_is_idempotent_and_recovers_from_crash(
    warehouse, odd_source, odd_dir, name
):
    loader = DIMENSION_LOADERS[name](warehouse)
    loader.load(odd_source, BATCH_IDS[:1])
    with dies_before_commit(loader.table.declaration.name):
        loader.load(odd_source, BATCH_IDS[:3])
    restarted = DIMENSION_LOADERS[name](warehouse)
    assert restarted.load(odd_source, BATCH_IDS[:3]) == list(BATCH_IDS[1:3])
    assert restarted.load(odd_source, BATCH_IDS[:3]) == []
    restarted.load(odd_source)
    assert_meets_specification(restarted.read(), name, odd_dir)


def test_supplier_only_change_propagates_to_products(spark, warehouse):
    products = [
        make_change_row(PRODUCT, key, product_preferred_supplier_id=key)
        for key in (1, 2)
    ]
    suppliers = [make_change_row(SUPPLIER, 1, batch=2, supplier_name="Late & Co")]
    source = create_source(spark, {PRODUCT: products, SUPPLIER: suppliers})
    dimension = ProductDimension(warehouse)
    dimension.load(source, [1])
    dimension.load(source, [2])
    supplier_names = collect_sorted_rows(
        dimension.read(), "product_id", "supplier_name"
    )
    assert supplier_names == [(1, "Late & Co"), (2, "N/A")]


def test_reassigned_location_updates_both_stores(spark, warehouse):
    locations = [
        make_change_row(
            STORE_LOCATION, 9, batch, store_id=batch, store_location_city="norby"
        )
        for batch in (1, 2)
    ]
    stores = [make_change_row(STORE, 1), make_change_row(STORE, 2)]
    source = create_source(spark, {STORE: stores, STORE_LOCATION: locations})
    dimension = StoreDimension(warehouse)
    dimension.load(source, [1])
    assert collect_sorted_rows(dimension.read(), "store_id", "city") == [
        (1, "NORBY"),
        (2, "N/A"),
    ]
    dimension.load(source, [2])
    assert collect_sorted_rows(dimension.read(), "store_id", "city") == [
        (1, "N/A"),
        (2, "NORBY"),
    ]


def test_replica_upserts_full_rows_and_reports_each_batch(spark, warehouse):
    rows = [
        make_change_row(STORE, 1, at=on_day(9), store_name="first"),
        make_change_row(STORE, 2),
    ]
    rows += [
        make_change_row(STORE, 1, batch=2),
        make_change_row(STORE, 3, batch=2),
        make_change_row(STORE, 3, batch=3),
    ] * 2
    source = create_source(spark, {STORE: rows})
    replica = Replica(warehouse, STORE)
    replica.load(source, [1])
    replica.load(source)
    assert collect_sorted_rows(replica.read(), "store_id", "store_name") == [
        (1, None),
        (2, None),
        (3, None),
    ]
    assert [tuple(report.values()) for report in replica.reports()] == [
        (1, 2, 0),
        (2, 1, 1),
        (3, 0, 1),
    ]


def test_masked_tokens_map_one_to_one_to_normalized_emails(spark, data_dir):
    masked = sorted(customer_dim_masked(spark, data_dir, secret="made-up").collect())
    expected = sorted(fetch_sql_rows(data_dir, "FROM {{masked_customer_columns}}"))
    assert_same_rows([r[:1] + r[2:] for r in masked], [r[:1] + r[2:] for r in expected])
    pairs = {
        (row.email_token, unmasked[1])
        for row, unmasked in zip(masked, expected, strict=True)
    }
    assert (
        len(pairs)
        == len({token for token, _ in pairs})
        == len({email for _, email in pairs})
    )
    assert all((token is None) == (email is None) for token, email in pairs)


def test_masked_tokens_are_deterministic_per_secret(spark, odd_dir, configure):
    def collect_tokens(**options):
        return set(
            collect_sorted_rows(
                customer_dim_masked(spark, odd_dir, **options), "email_token"
            )
        )

    # Both secrets are dummy test values.
    configure({SECRET_SETTING: "one"})
    assert collect_tokens() == collect_tokens(secret="one")
    assert collect_tokens() & collect_tokens(secret="two") == {(None,)}


def test_masking_without_secret_raises(spark, odd_dir, monkeypatch):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="need a secret"):
        customer_dim_masked(spark, odd_dir)


def test_secret_does_not_leak_into_query_plans(odd_source, capsys):
    secret = "made-up secret"
    masked_df = mask_customers(odd_source.read(PRIOR_CUSTOMER_DIM), secret)
    masked_df.collect()
    for mode in ("extended", "codegen"):
        masked_df.explain(mode=mode)
    plans = capsys.readouterr().out.lower()
    hmac_keys = (
        bytes(byte ^ pad for byte in secret.encode()) for pad in (0, 0x36, 0x5C)
    )
    secret_variants = [secret, *(key.hex() for key in hmac_keys)]
    assert "sha2" in plans and not any(variant in plans for variant in secret_variants)


def test_append_only_replica_is_read_without_join(spark, warehouse):
    source = create_source(
        spark, {STORE: [make_change_row(STORE, 1), make_change_row(STORE, 2, batch=2)]}
    )
    replica = Replica(warehouse, STORE)
    for batch_id in (1, 2):
        replica.load(source, [batch_id])
    assert "Join" not in get_final_plan(replica.read())


def test_late_rows_for_applied_batch_are_logged(spark, warehouse, caplog):
    replica = Replica(warehouse, STORE)
    for keys in ([1], [1], [1, 2, 3]):
        assert "came late" not in caplog.text
        replica.load(
            create_source(spark, {STORE: [make_change_row(STORE, key) for key in keys]})
        )
    assert "lacks 2 rows that came late for batch 1" in caplog.text
