"""Text cleaning, decoding and pseudonymization. Whitespace always means ASCII whitespace."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    isnotnull,
    lit,
    lower,
    nullif,
    sha2,
    try_element_at,
    unhex,
    upper,
    when,
)

WHITE_SPACE = " \t\n\r\f\v"

# The web shop's referral codes and their labels in the customer dimension.
REFERRAL_LABELS = {"OA": "Online Advertising", "AM": "Affiliate Marketing", "": "None"}
UNKNOWN_REFERRAL = "Unknown"

_SHA256_BLOCK_BYTES = 64


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code."""
    return upper(trim_whitespace(text))


def clean_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return null_if_empty(lower(trim_whitespace(email)))


def referral_label(referral_code: Column | str) -> Column:
    """Map a referral code to its label. Null is preserved because it means "not supplied"."""
    labels = create_map(
        *[lit(item) for pair in REFERRAL_LABELS.items() for item in pair]
    )
    label = coalesce(
        try_element_at(labels, normalize_code(referral_code)), lit(UNKNOWN_REFERRAL)
    )
    return when(isnotnull(referral_code), label)


def pseudonymize(text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of a string, preserving nulls.

    The key is passed as data through a scalar subquery, because a literal would expose it in query
    plans and event logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    spark = SparkSession.active()
    padded_keys = [bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    pads_rdd = spark.sparkContext.parallelize([(padded_keys,)], 1)
    pads = spark.createDataFrame(pads_rdd, "pads array<binary>").scalar()
    inner_pad, outer_pad = pads[0], pads[1]
    inner_hash = unhex(sha2(concat(inner_pad, text.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)
