"""Tests for fuzzy matching of addresses that differ by typos."""

import re

from starloom.quality.duplicates import similar_addresses
from tests.support.by_hand import find_pairs_within_edit_distance
from tests.support.compare import assert_same_rows, fetch_sql_rows


def test_finds_exactly_the_pairs_within_edit_distance(spark, data_dir):
    query = "SELECT customer_address_id, customer_address FROM {{current_addresses}} ORDER BY 1"
    min_id_by_address = {}
    for address_id, address in fetch_sql_rows(data_dir, query):
        normalized = re.sub("[ \t\n\r\f\v,]+", " ", (address or "").lower()).strip(" ")
        if len(normalized) >= 20:
            min_id_by_address.setdefault(normalized, address_id)
    entries = [
        (address_id, address) for address, address_id in min_id_by_address.items()
    ]
    assert_same_rows(
        similar_addresses(spark, data_dir).collect(),
        find_pairs_within_edit_distance(entries, 2),
    )
