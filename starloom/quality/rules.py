"""Evaluate multiple named validation rules in a single pass over a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, when


def find_violations(
    df: DataFrame, key_columns: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return the key columns and ``rule_name`` for each row and rule it violates.

    A rule is violated when its condition is true. A null condition is not a violation.
    """
    violations = array(*[when(condition, name) for name, condition in rules.items()])
    return df.select(*key_columns, explode(violations).alias("rule_name")).where(
        "rule_name IS NOT NULL"
    )
