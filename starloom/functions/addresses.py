"""Postal address parsing and standardization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    trim,
    upper,
    when,
)

from starloom.functions.text import null_if_empty

ADDRESS_FIELDS = ("name", "street_number", "city", "state", "zip")
PLACE_FIELDS = ("city", "state", "zip")

_LINE = r"[^\n]*+\n"
_TOKEN = r"[^\s,]++"
_INLINE_WHITESPACE = r"[ \t\r\f\x0B]"

# Three lines: "name", "street", "city, state zip".
_POSTAL_ADDRESS = rf"\A{_LINE}{_LINE}[^,\n]*+,{_INLINE_WHITESPACE}*+{_TOKEN}{_INLINE_WHITESPACE}++{_TOKEN}{_INLINE_WHITESPACE}*+\z"
# Any text that ends in ", city, state zip".
_ONE_LINE_ADDRESS = rf",[^,]*+,\s*+{_TOKEN}\s++{_TOKEN}\s*+\z"
_ZIP = r"\A\s*([0-9]{3,5})(?:-[0-9]{4})?\s*\z"


def parse_postal_address(text: Column) -> Column:
    """Parse a three-line address into a struct of :data:`ADDRESS_FIELDS`; null if malformed."""
    fields = struct(
        substring_index(text, "\n", 1).alias("name"),
        substring_index(substring_index(text, "\n", 2), "\n", -1).alias(
            "street_number"
        ),
        *_extract_place_fields(substring_index(text, "\n", -1)),
    )
    return when(text.rlike(_POSTAL_ADDRESS), fields)


def parse_one_line_address(text: Column) -> Column:
    """Parse "street, city, state zip" into a struct of :data:`PLACE_FIELDS`; null if malformed."""
    fields = struct(*_extract_place_fields(substring_index(text, ",", -2)))
    return when(text.rlike(_ONE_LINE_ADDRESS), fields)


def get_postal_address_error(text: Column) -> Column:
    """Return the first validation error for a three-line address, or null if it is valid."""
    last_line = substring_index(text, "\n", -1)
    return (
        when(text.isNull(), "null_text")
        .when(text.rlike(_POSTAL_ADDRESS), None)
        .when(regexp_count(text, lit("\n")) != 2, "line_count")
        .when(regexp_count(last_line, lit(",")) != 1, "comma_count")
        .otherwise("token_count")
    )


def standardize_place(
    city: Column | str, state: Column | str, zip_code: Column | str
) -> list[Column]:
    """Return standardized city, state and zip columns, with null for invalid values.

    Cities are uppercased with whitespace collapsed, and states are two uppercase letters. ZIP
    codes are zero-padded to five digits and any +4 suffix is dropped.
    """
    city_name = upper(trim(regexp_replace(city, r"\s+", " ")))
    state_code = upper(regexp_replace(state, r"[.\s]", ""))
    return [
        null_if_empty(city_name).alias("city"),
        when(state_code.rlike(r"\A[A-Z]{2}\z"), state_code).alias("state"),
        lpad(null_if_empty(regexp_extract(zip_code, _ZIP, 1)), 5, "0").alias("zip"),
    ]


def normalize_address(text: Column | str) -> Column:
    """Lowercase and trim an address, collapsing runs of whitespace and commas to one space."""
    return trim(regexp_replace(lower(text), r"[\s,]+", " "))


def _extract_place_fields(place: Column) -> list[Column]:
    """Split a well-formed "city, state zip" string into its three columns."""
    tokens = regexp_extract_all(substring_index(place, ",", -1), lit(_TOKEN), 0)
    city = substring_index(place, ",", 1)
    return [
        city.alias("city"),
        get(tokens, 0).alias("state"),
        get(tokens, 1).alias("zip"),
    ]
