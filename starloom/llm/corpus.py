"""Helpers for reading document tables and joining results to them without shuffling the text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, to_json, xxhash64

from starloom.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
DIGEST_COLUMNS = ("digest_a", "digest_b")

_BYTES_PER_ROW = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose content sorts last.

    The check for duplicates shuffles only the ids.
    """
    df = df.where(col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    sort_key = struct(col("row")[content_col], to_json("row"))
    deduplicated = (
        _filter_by_ids(df, duplicate_ids, key, "left_semi")
        .select(key, struct("*").alias("row"))
        .groupBy(key)
        .agg(max_by("row", sort_key).alias("row"))
    )
    return _filter_by_ids(df, duplicate_ids, key, "left_anti").union(
        deduplicated.select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _filter_by_ids(
        docs, broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi"
    )


def exclude_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _filter_by_ids(
        docs, broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti"
    )


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size limit.

    ``payload_bytes`` is the row size excluding the key. Larger inputs fall back to a shuffle join.
    """
    df = materialize(df)
    estimated_bytes = (
        df.select(F.sum(lit(payload_bytes) + _BYTES_PER_ROW)).first()[0] or 0
    )
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def digest(*columns: Column | str) -> list[Column]:
    """Return two 64-bit hashes of the columns, since a single hash would collide at web scale."""
    return [xxhash64(lit(name), *columns).alias(name) for name in DIGEST_COLUMNS]


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    return df.join(ids, df[key] == ids[key], how)
