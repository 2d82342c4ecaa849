"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    xxhash64,
)

from starloom.analytics import REPORT_DATE
from starloom.analytics.customers import compute_rfm_metrics
from starloom.analytics.inputs import load_report_inputs
from starloom.plans.sale_lines import filter_purchases
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize

RFM_FEATURES = ("recency_days", "purchase_days", "spend_cents")

CELLS_PER_STANDARD_DEVIATION = 10
RESTARTS = 3

# Centroid initialization depends on partitioning, so use the same count on every Spark cluster.
_CELL_PARTITIONS = 2


def cluster_buyers(buyers: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column (1 = lowest spend) using k-means on standardized log features.

    Buyers are binned into a fine grid in one pass, and k-means runs on the cells weighted by buyer
    count. Coordinates and weights are integers, so sums are exact and the segments are
    deterministic regardless of input partitioning.
    """
    if segments < 2:
        raise ValueError("there must be at least two segments")
    buyers = materialize(buyers)
    binned = buyers.withColumn("cell", _compute_grid_cell(buyers))
    distances = [
        _squared_distance(centroid) for centroid in _fit_centroids(binned, segments)
    ]
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    return binned.withColumn(
        "distances", array(*distances).cast("array<double>")
    ).select(*buyers.columns, nearest_segment.alias("segment"))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster buyers into marketing segments by recency, frequency and spend."""
    purchases = filter_purchases(load_report_inputs(spark, data_dir).sales())
    return cluster_buyers(compute_rfm_metrics(purchases, report_date), segments)


def _compute_grid_cell(buyers: DataFrame) -> Column:
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_FEATURES]
    # Round the standard deviations, because their last digits depend on summation order.
    stddevs = buyers.agg(*[F.round(stddev_pop(col), 6) for col in log_features]).first()
    scales = [
        CELLS_PER_STANDARD_DEVIATION / stddev if stddev else 0.0 for stddev in stddevs
    ]
    return array(
        *[rint(col * scale) for col, scale in zip(log_features, scales, strict=True)]
    )


def _fit_centroids(binned: DataFrame, segments: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending spend."""
    cells = (
        binned.groupBy("cell")
        .count()
        .repartition(_CELL_PARTITIONS, xxhash64("cell"))
        .sortWithinPartitions("cell")
        .select(array_to_vector("cell").alias("features"), "count")
        .persist()
    )
    try:
        if cells.count() <= segments:
            centroids = [cell.features.toArray() for cell in cells.collect()]
        else:
            runs = [
                partial(
                    KMeans(k=segments, weightCol="count", tol=0.1, seed=seed).fit, cells
                )
                for seed in range(RESTARTS)
            ]
            models = run_in_parallel(binned.sparkSession, *runs)
            centroids = min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
    finally:
        cells.unpersist()
    return sorted(
        (centroid.tolist() for centroid in centroids), key=lambda coords: coords[::-1]
    )


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.col("cell")[axis] - coordinate) ** 2
        for axis, coordinate in enumerate(centroid)
    )
