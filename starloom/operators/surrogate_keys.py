"""Generate sequential surrogate keys in order of arrival."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, when, xxhash64

from starloom.operators.changelog import get_first_batch_per_key
from starloom.operators.joins import shuffle_if_large_files
from starloom.operators.ordered import with_row_number


class KeyStats(NamedTuple):
    """A dimension's row count and highest surrogate key (0 if the dimension is empty)."""

    row_count: int
    highest_key: int


def get_key_stats(dimension: DataFrame) -> KeyStats:
    """Return a dimension's row count and highest surrogate key, reading only its key columns."""
    row_count, highest_key = dimension.agg(count("*"), F.max("surrogate_key")).first()
    return KeyStats(row_count, highest_key or 0)


class KeyChecksums(NamedTuple):
    """A dimension's highest surrogate key and checksums of its natural-to-surrogate key mapping."""

    highest_key: int
    checksum: int
    earlier_checksum: int


def compute_key_checksums(
    dimension: DataFrame, natural_key: str, previous_highest_key: int
) -> KeyChecksums:
    """Checksum the full key mapping and the subset up to ``previous_highest_key``.

    If the subset's checksum differs from the previously recorded one, keys have been reassigned.
    """
    key_hash = xxhash64(natural_key, "surrogate_key")
    existing_key_hash = when(col("surrogate_key") <= previous_highest_key, key_hash)
    stats = dimension.agg(
        F.max("surrogate_key"), bit_xor(key_hash), bit_xor(existing_key_hash)
    )
    return KeyChecksums(*[value or 0 for value in stats.first()])


def generate_surrogate_keys(
    changelog: DataFrame, dimension: DataFrame, natural_key: str, after: int
) -> DataFrame:
    """Generate surrogate keys for members not in the dimension, by first batch, then natural key.

    Returns the ``natural_key`` column and ``new_surrogate_key``, which starts at ``after + 1``.
    """
    existing_keys = shuffle_if_large_files(dimension.select(natural_key))
    new_members = get_first_batch_per_key(changelog, natural_key).join(
        existing_keys, natural_key, "left_anti"
    )
    new_keys = with_row_number(
        new_members, ["batch_id", natural_key], "new_surrogate_key", start=after + 1
    )
    return new_keys.drop("batch_id")


def with_surrogate_keys(
    df: DataFrame, new_keys: DataFrame, join_key: str | list[str]
) -> DataFrame:
    """Fill null surrogate keys with the matching ``new_surrogate_key``."""
    return (
        df.join(shuffle_if_large_files(new_keys), join_key, "left")
        .withColumn("surrogate_key", coalesce("surrogate_key", "new_surrogate_key"))
        .drop("new_surrogate_key")
    )
