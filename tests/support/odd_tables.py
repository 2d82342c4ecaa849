"""Generate random source tables covering the edge cases their definitions allow.

All names, passwords, card numbers and malformed records are synthetic. Values come from small
pools, so ties, shared identifiers, orphaned foreign keys and late-arriving rows are common.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from starloom.model import operational as tables
from starloom.model.personal import ERASURE_REQUESTS
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.model.tables import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIMESTAMP

BATCH_IDS = (-2, 0, 3, 4, 2**33)

# (key count, row count) for each table.
_TABLE_SIZES = {
    tables.CUSTOMER: (40, 170),
    tables.ADDRESS: (90, 260),
    tables.ORDER: (110, 220),
    tables.ORDER_LINE: (900, 1400),
    tables.PRODUCT: (14, 80),
    tables.SUPPLIER: (16, 30),
    tables.INVENTORY: (500, 800),
    tables.STORE: (10, 26),
    tables.STORE_LOCATION: (18, 40),
    tables.POS_LINE: (350, 600),
}

_DAYS = [date(2023, 12, 31), date(2024, 2, 29), date(2024, 4, 30), date(2024, 5, 1)]
_DAYS += [date(2024, 5, 20), date(2024, 5, 27), date(2024, 6, 2), date(2024, 6, 3)]
_DAYS += [date(2024, 6, 17), date(2024, 6, 30), date(2024, 7, 1)]
_TIMES_OF_DAY = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1, microseconds=1),
]
_TIMES_OF_DAY += [timedelta(hours=1, minutes=14), timedelta(days=1, microseconds=-1)]

_VALUES_BY_TYPE = {
    BOOLEAN: [True, False],
    LONG: [-1, 0, 1, 7],
    DOUBLE: [
        0.0,
        -0.0,
        0.125,
        -0.125,
        1.005,
        2.675,
        2.5,
        2.504,
        2.505,
        9.99,
        9.99,
        19.98,
        40.0,
    ]
    + [999_999_999.99, 1e9, -1e300, math.inf, math.nan],
    DATE: _DAYS,
    TIMESTAMP: [
        datetime(*day.timetuple()[:3]) + time for day in _DAYS for time in _TIMES_OF_DAY
    ],
    TEXT: [
        "",
        " \t\v",
        "N/A",
        "Ada",
        "ada ",
        "Zoë",
        " ",
        "é" * 80,
        "🌱" * 81,
        "x" * 256,
    ],
}

_ADDRESSES = [
    "Ada Quill\n1 Elm Row\nFarwick, ZD 04302",
    "Ada Quill\n1 Elm Roww\nFarwick, ZD 04302",
    "ada quil\n1  Elm Row\nFarwick,ZD 04303",
    " Bo Ørn \r\n2 Åker Way\r\n  san   josé ,\tq.b.\v731-1234 \r",
    "\n\n,xyz 123456",
    "Cy\n3 Low St\nNorby, QD 75101\n",
    "Cy\n3 Low St, rear\nNorby, QD 7510",
    "Cy\n3 Low St\nNorby QD 75101",
    "Cy\n3 Low St\nNorby, QD, 75101",
    "Cy\n3 Low St\nNorby, New Q 75101",
    "Cy\n3 Low St\nNorby, QD 75101",
    "Di\n" + "long " * 60 + "\nNorby, QD 75101",
    "",
]

_VALUES_BY_COLUMN_SUFFIX = {
    "customer_id": list(range(-3, 41)),
    "address_id": list(range(-3, 92)),
    "order_id": list(range(-3, 110)) + [5] * 25,
    "product_id": list(range(-3, 13)) + [1, 2, 3, 4] * 3,
    "supplier_id": list(range(-3, 15)),
    "store_id": list(range(-3, 9)),
    "warehouse_id": [1, 1, 2],
    "quantity": [-2, 0, 1, 1, 2, 3, 4, 40_000],
    "loyalty_number": list(range(100, 220)) + [7] * 30,
    "card_number": [f"0000{n:04d}" for n in range(300)]
    + ["", "123", " 00000001\n"] * 9,
    "email": [f"u{n}@mail.example" for n in range(300)]
    + [" U1@Mail.Example\t", "none", "none", "", "a+b@c@d.e_UPD", "a\n@b.c", "a\\b@"]
    * 12,
    "referral_type": ["OA", " am\v", "\f", "", "oa ", "zz", "O A"],
    "date_of_birth": [
        date(1900, 1, 1),
        date(1913, 7, 2),
        date(1960, 2, 29),
        date(1999, 7, 1),
    ]
    + [date(1999, 7, 2), date(2024, 7, 1), date(2024, 7, 2)],
    "customer_address": _ADDRESSES,
    "address_type": ["B", "B", "B", "S", "S", "S", "b", "S ", "G"],
    "cancelled": [True, False, False, False],
    "category": ["Toys", " toys\v", "Gärten", "", " ", "n/a"],
    "transaction_type": [
        "Sale",
        "Sale",
        "Sale",
        "Return",
        "\vreTURN\r",
        "Exchange",
        "Returned",
    ],
    "event_type": [
        "supply",
        " SUPPLY\f",
        "shipment",
        "Shipment ",
        "shipment",
        "return",
        "audit",
    ],
    "supplier_address": [
        "1 A St, rear,  two  words ,q.d.\n501",
        "Norby, QD 75101",
        ",,a b c",
        ",,",
    ]
    + ["1 A St, Norby, QD 75101-0001"],
    "city": [" new\tnorby ", "Ñu", " "],
    "state": ["qd", "Z. D.", "QDX", "É1"],
    "zip": ["75101", "7510", "75101-0001", "N/A", "７５１０１"],
    "zip_code": ["501", " 75101-0001\v", "75", "75101-1", "７５１０１"],
}


def generate_edge_case_tables(seed):
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    rows = {
        table: _generate_change_log(rng, table, *sizes)
        for table, sizes in _TABLE_SIZES.items()
    }
    rows[PRIOR_CUSTOMER_DIM] = _generate_prior_dimension(rng)
    rows[tables.LANDING_FEED] = _generate_landing_feed(rng)
    rows[ERASURE_REQUESTS] = [
        {
            "request_id": index,
            "customer_id": customer_id,
            "requested_at": datetime(2024, 6, 1),
        }
        for index, customer_id in enumerate([None, 1, 1, 2, 6, 9, -3, 21, 9999])
    ]
    return rows


def _generate_row(rng, table):
    row = {}
    for column in table.schema:
        suffix_pools = (
            pool
            for suffix, pool in _VALUES_BY_COLUMN_SUFFIX.items()
            if column.name.endswith(suffix)
        )
        pool = next(suffix_pools, _VALUES_BY_TYPE[column.dataType])
        row[column.name] = None if rng.random() < 0.1 else rng.choice(pool)
    return row


def _generate_change_log(rng, table, key_count, row_count):
    # The in-store system has not delivered the fourth batch, which also blocks the fifth.
    batch_ids = [b for b in BATCH_IDS if table.system != "instore" or b != BATCH_IDS[3]]
    versions = {}
    for _ in range(row_count):
        row = _generate_row(rng, table)
        row[table.key], row["batch_id"] = rng.randrange(-3, key_count - 3), rng.choice(
            batch_ids
        )
        row[table.inserted_at], row[table.updated_at] = rng.choices(
            _VALUES_BY_TYPE[TIMESTAMP], k=2
        )
        if rng.random() < 0.4:
            row[table.updated_at] = _VALUES_BY_TYPE[TIMESTAMP][30]
        versions[row[table.key], row["batch_id"], row[table.updated_at]] = row
    rows = list(versions.values())
    rows += rng.choices(rows, k=row_count // 8)
    rng.shuffle(rows)
    return rows


def _generate_prior_dimension(rng):
    return [
        {
            **_generate_row(rng, PRIOR_CUSTOMER_DIM),
            "surrogate_key": 1000 - 7 * key,
            "customer_key": key,
            "effective_date": date(2019, 1, 1),
            "expiration_date": date(2030, 1, 1),
            "is_current_row": key % 4 > 0,
        }
        for key in range(0, 60, 3)
    ]


def _generate_landing_feed(rng):
    records = [
        ("inventory", "inventory", "day.csv", _generate_csv_record(rng, row))
        for row in _generate_change_log(rng, tables.INVENTORY, 50, 120)
    ]
    records.append(
        ("inventory", "inventory", "day.csv", "inventory_event_id,and the rest")
    )
    for table in tables.ECOMMERCE_TABLES:
        for row in _generate_change_log(rng, table, 25, 90):
            entity = rng.choices(
                [table.name, table.name.upper(), "wish_list"], [30, 1, 1]
            )[0]
            records.append(("ecommerce", entity, None, _generate_message(rng, row)))
    records.append(("tills", "store_sales", None, "{}"))
    rng.shuffle(records)
    column_names = ("source_system", "entity", "file_name", "payload")
    return [
        {
            **dict(zip(column_names, record, strict=True)),
            "record_id": 3 * index,
            "received_at": datetime(2024, 7, 3) + timedelta(minutes=index),
            "batch_id": rng.choice([7, 8, 10]),
        }
        for index, record in enumerate(records)
    ]


def _generate_csv_record(rng, row):
    fields = []
    for value in list(row.values())[:-1]:
        if isinstance(value, datetime):
            value = value.strftime(
                rng.choice(["%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S"])
            )
        elif isinstance(value, str) and rng.random() < 0.5:
            value = rng.choice(
                ['"a, b"', '"say ""hi"""', '"two\r\nlines"', '""', '"back\\"']
            )
        fields.append("" if value is None else str(value))
    if rng.random() < 0.4:
        bad_values = [
            "",
            " 1",
            "+1",
            "1.0",
            str(2**63),
            "1,1",
            "2024-02-30 00:00:00",
            "2024-03-01",
        ]
        bad_values += [
            "2024-03-01 24:00:00",
            "2024-03-01T10:00:00",
            "3/1/2024 10:00:00",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(bad_values)
    return rng.choices(
        [",".join(fields), ",".join(fields[:6]), "", None], [30, 1, 1, 1]
    )[0]


def _generate_message(rng, row):
    fields = {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in row.items()
        if rng.random() < 0.95
        and not (isinstance(value, float) and not math.isfinite(value))
    }
    non_string_fields = [
        name
        for name in fields
        if row[name] is not None and not isinstance(row[name], str)
    ]
    if rng.random() < 0.25:
        bad_values = [
            "7",
            "",
            "NaN",
            "true",
            "2024-02-30",
            "2024-03-01T10:00:00Z",
            "last week",
        ]
        fields[rng.choice(non_string_fields)] = rng.choice(
            [*bad_values, 1, 1.5, True, 2**63, [1], {"a": 1}]
        )
    items = [*fields.items(), ("trace", {"hops": [1, 2]})]
    payload = json.dumps(dict(rng.sample(items, len(items))))
    malformed = [
        payload[:-1],
        payload + " x",
        payload + payload,
        f"[{payload}]",
        "null",
        "",
        None,
    ]
    return payload if rng.random() < 0.88 else rng.choice(malformed)
