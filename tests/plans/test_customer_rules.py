"""Tests for the customer dimension's business rules. All personal and card data is synthetic."""

from datetime import date

import pytest

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import CUSTOMER_DIM
from starloom.plans.customer_dimension import CustomerDimension
from starloom.storage.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    account,
    make_address_row,
    create_df,
    on_day,
    create_source,
)

LONG_AGO = date(2021, 5, 5)
NEVER = date(2099, 12, 31)
FARWICK_ADDRESS = "Ada Quill\n1 Elm Row\nFarwick, ZD 04302"
NORBY = "Bo Quill\n2 Low St\nOld Norby,QD 75101"


def make_dimension_row(key, **overrides):
    return {
        **dict.fromkeys(CUSTOMER_DIM.schema.names),
        "surrogate_key": 10 * key,
        "customer_key": key,
        "effective_date": LONG_AGO,
        "expiration_date": NEVER,
        "is_current_row": True,
        "email": "old@mail.example",
        "credit_card_number": "00001111",
        "is_active": True,
        "activation_date": LONG_AGO,
        "deactivation_date": NEVER,
        "start_date": LONG_AGO,
        "last_update_date": LONG_AGO,
        "billing_zip": "11111",
        **overrides,
    }


def make_address_fields(address_type, *values):
    names = ("name", "street_number", "city", "state", "zip")
    return {
        f"{address_type}_{name}": value
        for name, value in zip(names, values, strict=True)
    }


EXISTING_ROWS = {key: make_dimension_row(key) for key in range(1, 11)}
EXISTING_ROWS[4] = make_dimension_row(4, is_active=False, deactivation_date=LONG_AGO)
EXISTING_ROWS[5] = make_dimension_row(5, is_active=None)

ACCOUNTS = [
    account(1, at=on_day(5), email="new@mail.example"),
    account(3, at=on_day(5), is_active=False),
    account(4, at=on_day(5), is_active=True),
    account(5, at=on_day(5), is_active=False),
    account(6, at=on_day(4), email="lost@mail.example", is_active=False),
    account(6, at=on_day(5), name="Di"),
    account(9, at=on_day(3), credit_card_number="00002222"),
    account(30, at=on_day(5), name="Ada", referral_type=" am", is_active=False),
    account(20, at=on_day(5)),
]
ADDRESSES = [
    make_address_row(1, customer=2, kind="S", text=NORBY, at=on_day(6)),
    make_address_row(2, customer=7, kind="B", text=FARWICK_ADDRESS, at=on_day(5)),
    make_address_row(3, customer=7, kind="B", text="cut off", at=on_day(6)),
    make_address_row(4, customer=8, kind="b", text=FARWICK_ADDRESS),
    make_address_row(6, customer=9, kind="B", text=FARWICK_ADDRESS, at=on_day(7)),
    make_address_row(5, customer=9, kind="B", text=NORBY, at=on_day(7)),
    make_address_row(7, customer=30, kind="B", text=FARWICK_ADDRESS, at=on_day(8)),
    make_address_row(8, customer=15, kind="S", text=NORBY),
    make_address_row(8, customer=15, kind="S", text=NORBY),
    make_address_row(9, customer=None, kind="S", text=NORBY),
]


@pytest.fixture(scope="module")
def dimension(spark, tmp_path_factory):
    customer_dim = CustomerDimension(
        Warehouse(spark, str(tmp_path_factory.mktemp("rules")))
    )
    customer_dim.adopt(create_df(spark, CUSTOMER_DIM, EXISTING_ROWS.values()))
    customer_dim.load(create_source(spark, {CUSTOMER: ACCOUNTS, ADDRESS: ADDRESSES}))
    return customer_dim


@pytest.fixture(scope="module")
def after(dimension):
    return {row.customer_key: row.asDict() for row in dimension.read().collect()}


@pytest.fixture(scope="module")
def changes(after):
    """Return the columns changed by the batch, with their new values, per existing customer."""
    return {
        key: dict(after[key].items() - row.items())
        for key, row in EXISTING_ROWS.items()
    }


def test_only_non_null_values_overwrite(changes):
    assert changes[1] == {
        "email": "new@mail.example",
        "last_update_date": date(2024, 3, 5),
    }


def test_address_only_change_updates_customer(changes):
    shipping = make_address_fields(
        "shipping", "Bo Quill", "2 Low St", "Old Norby", "QD", "75101"
    )
    assert changes[2] == {**shipping, "last_update_date": date(2024, 3, 6)}


def test_deactivation_preserves_activation_date(changes):
    day = date(2024, 3, 5)
    assert changes[3] == {
        "is_active": False,
        "deactivation_date": day,
        "last_update_date": day,
    }


def test_reactivation_resets_deactivation_date(changes):
    assert changes[4] == {
        "is_active": True,
        "activation_date": date(2024, 3, 5),
        "deactivation_date": NEVER,
        "last_update_date": date(2024, 3, 5),
    }


def test_populating_null_active_flag_preserves_status_dates(changes):
    assert changes[5] == {"is_active": False, "last_update_date": date(2024, 3, 5)}


def test_superseded_row_values_are_discarded(changes):
    assert changes[6] == {"name": "Di", "last_update_date": date(2024, 3, 5)}


def test_malformed_address_does_not_fall_back_to_older_address(changes):
    assert changes[7] == {}


def test_customers_with_unknown_address_type_or_no_updates_are_unchanged(changes):
    assert changes[8] == changes[10] == {}


def test_merges_account_and_address_and_breaks_ties_by_highest_id(changes):
    assert changes[9] == {
        **make_address_fields(
            "billing", "Ada Quill", "1 Elm Row", "Farwick", "ZD", "04302"
        ),
        "credit_card_number": "00002222",
        "last_update_date": date(2024, 3, 7),
    }


def test_new_customer_gets_defaults_for_missing_values(after):
    assert {name: value for name, value in after[30].items() if value is not None} == {
        "surrogate_key": 102,
        "effective_date": date(2020, 10, 10),
        "expiration_date": NEVER,
        "is_current_row": True,
        "customer_key": 30,
        "name": "Ada",
        "referral_type": "Affiliate Marketing",
        "age_cohort": "N/A",
        "is_active": False,
        "activation_date": date(2024, 3, 1),
        "deactivation_date": NEVER,
        "start_date": date(2024, 3, 1),
        "last_update_date": date(2024, 3, 8),
        **make_address_fields(
            "billing", "Ada Quill", "1 Elm Row", "Farwick", "ZD", "04302"
        ),
        **make_address_fields("shipping", *["N/A"] * 5),
    }


def test_orphan_address_does_not_consume_surrogate_key(after):
    assert {key: row["surrogate_key"] for key, row in after.items() if key > 10} == {
        20: 101,
        30: 102,
    }


def test_rejected_addresses_are_quarantined_once(dimension):
    assert collect_sorted_rows(
        dimension.quarantined(), "customer_address_id", "reason"
    ) == [
        (3, "line_count"),
        (8, "no_customer"),
        (9, "no_customer"),
    ]
