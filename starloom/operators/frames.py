"""Helpers for creating DataFrames, unioning them and conforming them to a schema."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    Missing columns become null, which loads treat as "not supplied". Extra columns are dropped.
    """
    target_dtypes = [(column.name, column.dataType.simpleString()) for column in schema]
    if df.dtypes == target_dtypes:
        return df
    source_cols = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({source_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in target_dtypes
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame whose joins and unions the optimizer can eliminate."""
    empty_df = spark.range(0).where("false")
    return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")


def literal_frame(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few JSON-serializable records without using Python workers."""
    parsed = from_json(lit(json.dumps(list(records))), ArrayType(schema))
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))
