"""Small test cases with manually calculated expected results."""

from datetime import date, datetime

from starloom.analytics.customers import loyalty_cards
from starloom.analytics.inventory import stock_month_end
from starloom.model.operational import CUSTOMER, INVENTORY, PRODUCT, STORE, POS_LINE
from starloom.model.star import OPEN_END_DATE, PRIOR_CUSTOMER_DIM
from starloom.plans.customer_rules import INSERT_DEFAULTS
from starloom.quality.customers import dq_dimension_rules
from starloom.quality.keys import dq_late_rows
from tests.support.compare import collect_sorted_rows
from tests.support.tables import account, make_change_row, on_day, write_tables


def prefix_keys(prefix, **values):
    return {f"{prefix}_{name}": value for name, value in values.items()}


def test_loyalty_cards_include_shared_unused_and_orphaned_cards(spark, tmp_path):
    def make_pos_line(
        key, card, store_id, price, day, transaction_type="Sale", batch_id=1
    ):
        sale = dict(
            store_id=store_id, total_price=price, transaction_date=date(2024, 3, day)
        )
        values = prefix_keys(
            "store_sales",
            loyalty_number=card,
            transaction_type=transaction_type,
            **sale,
        )
        return make_change_row(POS_LINE, key, batch_id, **values)

    tables = {
        CUSTOMER: [
            account(key, loyalty_number=card) for key, card in ((5, 1), (3, 1), (4, 2))
        ],
        POS_LINE: [
            make_pos_line(1, card=1, store_id=7, price=99.0, day=9),
            make_pos_line(1, card=1, store_id=7, price=10.0, day=1, batch_id=2),
            make_pos_line(
                2, card=1, store_id=8, price=2.5, day=4, transaction_type="Return"
            ),
            make_pos_line(3, card=9, store_id=7, price=1.0, day=2),
            make_pos_line(4, card=None, store_id=7, price=5.0, day=2),
        ],
    }
    assert collect_sorted_rows(
        loyalty_cards(spark, write_tables(tmp_path, tables))
    ) == [
        (1, 3, 2, 2, 2, 750, date(2024, 3, 4)),
        (2, 4, 1, 0, 0, 0, None),
        (9, None, 0, 1, 1, 100, date(2024, 3, 2)),
    ]


def test_month_end_stock_is_carried_forward_and_valued_at_month_end_cost(
    spark, tmp_path
):
    def make_movement(key, event_type, quantity, month):
        event = dict(
            event_type=event_type,
            quantity=quantity,
            inserted_at=datetime(2024, month, 15),
        )
        values = prefix_keys("inventory", product_id=1, warehouse_id=2, **event)
        return make_change_row(INVENTORY, key, **values)

    tables = {
        INVENTORY: [
            make_movement(1, "supply", 10, month=3),
            make_movement(2, "shipment", 4, month=3),
            make_movement(3, "shipment", 8, month=6),
        ],
        PRODUCT: [
            make_change_row(PRODUCT, 1, product_unit_cost=2.0),
            make_change_row(
                PRODUCT, 1, batch=2, at=datetime(2024, 5, 31, 23), product_unit_cost=3.0
            ),
        ],
    }
    assert [
        row[2:]
        for row in collect_sorted_rows(
            stock_month_end(spark, write_tables(tmp_path, tables))
        )
    ] == [
        (date(2024, 3, 31), 6, 200, 1200),
        (date(2024, 4, 30), 6, 200, 1200),
        (date(2024, 5, 31), 6, 300, 1800),
        (date(2024, 6, 30), -2, 300, 0),
    ]


def test_rows_at_or_before_prior_high_watermark_are_late(spark, tmp_path):
    batch_days = {1: (2, 5), 2: (3, 4), 4: (5, 6, 7)}
    stores = [
        make_change_row(STORE, day, batch, on_day(day))
        for batch in batch_days
        for day in batch_days[batch]
    ]
    assert collect_sorted_rows(
        dq_late_rows(spark, write_tables(tmp_path, {STORE: stores}))
    ) == [
        ("retail_store", 1, None, 2, 0, on_day(2)),
        ("retail_store", 2, on_day(5), 2, 2, on_day(3)),
        ("retail_store", 4, on_day(5), 3, 1, on_day(5)),
    ]


def test_reports_each_rule_violation_in_prior_dimension(spark, tmp_path):
    dates = dict.fromkeys(("start_date", "activation_date"), date(2024, 3, 2))
    valid_row = {
        **INSERT_DEFAULTS,
        **dates,
        "is_active": True,
        "deactivation_date": OPEN_END_DATE,
    }
    overrides = [
        {},
        {"customer_key": 50},
        {"customer_key": 50, "is_current_row": False},
        {"deactivation_date": date(2024, 4, 1)},
        {"activation_date": date(2024, 3, 1)},
        {"shipping_zip": None},
    ]
    rows = [
        {**valid_row, "surrogate_key": i, "customer_key": i, **override}
        for i, override in enumerate(overrides)
    ]
    data_dir = write_tables(tmp_path, {PRIOR_CUSTOMER_DIM: rows})
    assert collect_sorted_rows(dq_dimension_rules(spark, data_dir)) == [
        (1, 50, "repeated_customer_key"),
        (2, 50, "not_current"),
        (2, 50, "repeated_customer_key"),
        (3, 3, "active_but_deactivated"),
        (4, 4, "dates_out_of_order"),
        (5, 5, "null_address"),
    ]
