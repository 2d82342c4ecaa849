"""Tests for column expressions. All names, emails and secrets are synthetic."""

import hmac
import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starloom.functions.addresses import (
    normalize_address,
    parse_one_line_address,
    parse_postal_address,
    get_postal_address_error,
    standardize_place,
)
from starloom.functions.dates import completed_years, date_key, week_start
from starloom.functions.numbers import to_cents, safe_divide
from starloom.functions.text import clean_email, pseudonymize, referral_label


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on "value" gives each case's expected output."""

    def assert_outputs(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"place int, value {data_type}"
        )
        outputs = [
            output
            for _, output in sorted(input_df.select("place", expression).collect())
        ]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_outputs


def test_postal_address_splits_into_five_fields(check):
    cases = {
        "Ada\n1 Elm Row\nFarwick, ZD 04302": (
            "Ada",
            "1 Elm Row",
            "Farwick",
            "ZD",
            "04302",
        ),
        "Bo\n2 Low St, rear\nOld Norby,QD 751": (
            "Bo",
            "2 Low St, rear",
            "Old Norby",
            "QD",
            "751",
        ),
        " Cy \r\n3 Way\r\n Ash ,\tq.b.\v1 \r": (
            " Cy \r",
            "3 Way\r",
            " Ash ",
            "q.b.",
            "1",
        ),
        "\n\n,a b": ("", "", "", "a", "b"),
        "Ada\n1 Elm Row\nFarwick ZD 04302": None,
        None: None,
    }
    check(parse_postal_address(col("value")), cases)


def test_postal_address_error_reports_first_failed_check(check):
    cases = {
        "a\nb\nc, d e": None,
        None: "null_text",
        "": "line_count",
        "a\nc, d e": "line_count",
        "a\nb\nc, d e\n": "line_count",
        "a\rb\rc, d e": "line_count",
        "a,\nb,\nc d e": "comma_count",
        "a\nb\nc, d, e": "comma_count",
        "a\nb\nc,": "token_count",
        "a\nb\nc, d e f": "token_count",
        "a\nb\nc, d e": "token_count",
    }
    check(get_postal_address_error(col("value")), cases)


def test_one_line_address_is_parsed_from_the_right(check):
    cases = {
        "1 A St, rear, Norby, QD 75101": (" Norby", "QD", "75101"),
        "Norby, QD 75101": None,
        "1 A St, Norby, QD": None,
    }
    check(parse_one_line_address(col("value")), cases)


def test_standardizes_city_state_and_zip_code(check):
    city, state, zip_code = standardize_place("value", "value", "value")
    check(city, {"\tsan \r\n josé ": "SAN JOSÉ", " \v": None, None: None})
    check(state, {"q. d.": "QD", "QDX": None, "É1": None, "": None})
    check(
        zip_code,
        {"501": "00501", " 75101-0001\n": "75101", "75": None, "75101-1": None},
    )


def test_normalize_address_ignores_case_commas_and_line_breaks(check):
    check(normalize_address("value"), {" Ada\r\n1 Elm,\tROW, ": "ada 1 elm row"})


def test_referral_label_ignores_case_and_padding(check):
    cases = {
        "OA": "Online Advertising",
        "\vam\f": "Affiliate Marketing",
        " ": "None",
        "zz": "Unknown",
        "foa": "Unknown",
        None: None,
    }
    check(referral_label("value"), cases)


def test_clean_email(check):
    check(clean_email("value"), {" Ada@Mail.Example\t": "ada@mail.example", "\n": None})


@pytest.mark.parametrize("secret", ["made-up", "longer than one block " * 4])
def test_pseudonymize_matches_hmac_sha256(check, secret):
    expected = hmac.new(
        secret.encode(), "zoë@mail.example".encode(), "sha256"
    ).hexdigest()
    check(
        pseudonymize(col("value"), secret), {"zoë@mail.example": expected, None: None}
    )


def test_to_cents_rounds_half_away_from_zero(check):
    cases = {
        19.99: 1999,
        0.125: 13,
        -0.125: -13,
        0.124: 12,
        0.004999999999999999: 0,
        None: None,
    }
    check(to_cents("value"), cases, "double")


def test_to_cents_returns_null_for_out_of_range_or_nan_prices(check):
    cases = {
        999_999_999.99: 99_999_999_999,
        **dict.fromkeys([1e9, -1e300, math.inf, math.nan]),
    }
    check(to_cents("value"), cases, "double")


def test_safe_divide_requires_positive_finite_divisor(check):
    cases = {
        4.0: 0.5,
        0.0: None,
        -1.0: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    check(safe_divide(lit(2), "value"), cases, "double")


def test_calendar_arithmetic(check):
    check(date_key("value"), {date(2024, 3, 9): 20240309}, "date")
    check(week_start("value"), {date(2023, 1, 1): date(2022, 12, 26)}, "date")
    ages = {date(2000, 2, 28): 23, date(2000, 2, 29): 22, date(2023, 3, 1): -1}
    check(completed_years("value", lit(date(2023, 2, 28))), ages, "date")
