"""High-cardinality aggregation with a bounded number of groups per task.

A plain ``groupBy`` distributes groups over the session's fixed number of shuffle partitions, so
each task's hash table grows with the input. This module scales the partition count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

ROWS_PER_TASK = 250_000


def aggregate_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*agg_exprs)`` for data where most groups have few rows.

    Counts the rows first, then scans the keys again to detect skewed partitions. Those are
    partially aggregated before the shuffle, so a hot key's rows never all land in one task.
    """
    num_partitions = math.ceil(df.count() / rows_per_task)
    if num_partitions <= 1:
        return df.groupBy(*keys).agg(*agg_exprs)
    # Repartitioning directly on the grouping keys would cause a second shuffle if one is constant.
    df = df.withColumn("_hash", F.hash(*keys))
    partition_id = pmod("_hash", lit(num_partitions))
    skewed_partitions = (
        df.groupBy(partition_id).count().where(col("count") > 2 * rows_per_task)
    )
    is_skewed = partition_id.isin(
        [skewed_id for skewed_id, _ in skewed_partitions.collect()]
    )
    balanced_agg, skewed_agg = (
        subset.groupBy("_hash", *keys).agg(*agg_exprs).drop("_hash")
        for subset in (
            df.where(~is_skewed).repartition(num_partitions, "_hash"),
            df.where(is_skewed),
        )
    )
    return balanced_agg.unionByName(skewed_agg)
