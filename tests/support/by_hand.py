"""Naive reference implementations of selected jobs, processing one row or pair at a time."""

import json
import re
from datetime import date, datetime
from itertools import combinations
from os.path import commonprefix

from starloom.functions.text import REFERRAL_LABELS, UNKNOWN_REFERRAL
from starloom.model.operational import ECOMMERCE_TABLES
from starloom.model.star import CUSTOMER_DIM
from starloom.model.tables import BOOLEAN, DATE, DOUBLE, LONG, TIMESTAMP

_WHITESPACE = " \t\n\r\f\v"
_MAX_EXPIRATION_DATE = date(2099, 12, 31)


def build_customer_dimension(prior_rows, customers, addresses):
    """Apply each batch in order and return the resulting dimension rows as tuples."""
    dimension = {row["customer_key"]: dict(row) for row in prior_rows}
    group_keys = {
        (row["batch_id"], row["customer_id"]) for row in customers + addresses
    }
    for group_key in sorted(
        group_key for group_key in group_keys if group_key[1] is not None
    ):
        customer_rows, address_rows = (
            [row for row in rows if (row["batch_id"], row["customer_id"]) == group_key]
            for rows in (customers, addresses)
        )
        customer = max(
            customer_rows, key=lambda row: row["customer_updated_at"], default=None
        )
        if customer and group_key[1] not in dimension:
            dimension[group_key[1]] = _build_new_dimension_row(customer, dimension)
        if group_key[1] in dimension:
            _update_dimension_row(dimension[group_key[1]], customer, address_rows)
    column_names = CUSTOMER_DIM.schema.names
    return [tuple(row.get(name) for name in column_names) for row in dimension.values()]


def validate_messages(records):
    """Return each e-commerce record's validation outcome and the typed rows to stage per table."""
    tables = {table.name: table for table in ECOMMERCE_TABLES}
    outcomes = []
    staged = {table: [] for table in ECOMMERCE_TABLES}
    seen = set()
    for record in sorted(records, key=lambda record: record["record_id"]):
        if record["source_system"] != "ecommerce":
            continue
        table = tables.get(record["entity"])
        row = table and _parse_message(record["payload"], table)
        outcome = ("rejected", None, None, None)
        if row:
            dedup_key = (row[table.key], row[table.updated_at])
            non_null_count = sum(value is not None for value in row.values())
            outcome = (
                "duplicate" if (table, dedup_key) in seen else "staged",
                *dedup_key,
                non_null_count,
            )
            seen.add((table, dedup_key))
        if outcome[0] == "staged":
            staged[table].append({**row, "batch_id": record["batch_id"]})
        outcomes.append((record["record_id"], record["entity"], *outcome))
    return outcomes, staged


def find_pairs_within_edit_distance(entries, max_edits):
    """Return (lower id, higher id, distance) for pairs of (id, text) entries within ``max_edits``."""
    char_sets = {text: set(text) for _, text in entries}
    return [
        (
            id_a,
            id_b,
            next(n for n in range(max_edits + 1) if _is_within_edit_distance(a, b, n)),
        )
        for (id_a, a), (id_b, b) in combinations(sorted(entries), 2)
        if abs(len(a) - len(b)) <= max_edits
        and len(char_sets[a] - char_sets[b]) <= max_edits
        and _is_within_edit_distance(a, b, max_edits)
    ]


def _is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        _is_within_edit_distance(
            a[prefix_len + i :], b[prefix_len + j :], max_edits - 1
        )
        for i, j in offsets
    )


def _build_new_dimension_row(customer, dimension):
    start_date = customer["customer_inserted_at"].date()
    return {
        **{
            name: "N/A"
            for name in CUSTOMER_DIM.schema.names
            if re.match("billing|shipping", name)
        },
        "surrogate_key": max(
            (row["surrogate_key"] for row in dimension.values()), default=0
        )
        + 1,
        "customer_key": customer["customer_id"],
        "effective_date": date(2020, 10, 10),
        "expiration_date": _MAX_EXPIRATION_DATE,
        "is_current_row": True,
        "age_cohort": "N/A",
        "activation_date": start_date,
        "deactivation_date": _MAX_EXPIRATION_DATE,
        "start_date": start_date,
    }


def _update_dimension_row(row, customer, addresses):
    update_times = []
    if customer:
        update_times.append(customer["customer_updated_at"])
        active_transition = (row.get("is_active"), customer["customer_is_active"])
        if active_transition == (False, True):
            row.update(
                activation_date=update_times[0].date(),
                deactivation_date=_MAX_EXPIRATION_DATE,
            )
        if active_transition == (True, False):
            row.update(deactivation_date=update_times[0].date())
        for name, value in customer.items():
            if value is not None:
                is_referral = name == "customer_referral_type"
                row[name.removeprefix("customer_")] = (
                    _decode_referral(value) if is_referral else value
                )
    for address_type in ("billing", "shipping"):
        versions = [
            (
                addr["customer_address_updated_at"],
                addr["customer_address_id"],
                addr["customer_address"],
            )
            for addr in addresses
            if addr["customer_address_type"] == address_type[0].upper()
        ]
        updated_at, _, text = max(versions, default=(None, None, None))
        if fields := _parse_address(text or ""):
            row.update(
                {f"{address_type}_{name}": value for name, value in fields.items()}
            )
            update_times.append(updated_at)
    if update_times:
        row["last_update_date"] = max(update_times).date()


def _decode_referral(code):
    for known_code, label in REFERRAL_LABELS.items():
        if re.fullmatch(
            f"[{_WHITESPACE}]*{known_code}[{_WHITESPACE}]*", code, re.IGNORECASE
        ):
            return label
    return UNKNOWN_REFERRAL


def _parse_address(text):
    *leading_lines, last_line = text.split("\n")
    city, _, state_and_zip = last_line.partition(",")
    values = [*leading_lines, city, *re.findall(f"[^{_WHITESPACE}]+", state_and_zip)]
    if (len(leading_lines), last_line.count(","), len(values)) != (2, 1, 5):
        return None
    return dict(
        zip(["name", "street_number", "city", "state", "zip"], values, strict=True)
    )


def _parse_message(payload, table):
    try:
        message = json.loads(payload)
        row = {
            c.name: _cast_value(message.get(c.name), c.dataType)
            for c in table.payload_fields
        }
    except (AttributeError, TypeError, ValueError):
        return None
    return None if None in (row[table.key], row[table.updated_at]) else row


def _cast_value(value, data_type):
    if value is None:
        return None
    if data_type == DATE:
        return datetime.strptime(value, "%Y-%m-%d").date()
    if data_type == TIMESTAMP:
        return datetime.strptime(
            value, "%Y-%m-%dT%H:%M:%S" + (".%f" if "." in value else "")
        )
    allowed_types = {LONG: [int], DOUBLE: [int, float], BOOLEAN: [bool]}.get(
        data_type, [str]
    )
    if type(value) not in allowed_types or (
        data_type == LONG and not -(2**63) <= value < 2**63
    ):
        raise ValueError(value)
    return float(value) if data_type == DOUBLE else value
