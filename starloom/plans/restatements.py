"""Per-batch deltas of sales totals by channel and day."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lead, least

from starloom.functions.numbers import total
from starloom.model.operational import ORDER, ORDER_LINE, POS_LINE
from starloom.operators.changelog import get_latest_per_batch
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.plans.sale_lines import (
    standard_order_lines,
    standard_orders,
    standard_till_lines,
)
from starloom.sources.base import Source


class SaleVersions(NamedTuple):
    """The latest standardized row per batch for each sale line and order."""

    till_lines: DataFrame
    order_lines: DataFrame
    orders: DataFrame

    @classmethod
    def of(
        cls, source: Source, batch_ids: Sequence[int] | None = None
    ) -> "SaleVersions":
        """Read the versions from a source, optionally limited to the given batches."""
        standardizers = (
            (POS_LINE, standard_till_lines),
            (ORDER_LINE, standard_order_lines),
            (ORDER, standard_orders),
        )
        return cls(
            *[
                fn(get_latest_per_batch(source.read(t, batch_ids), t))
                for t, fn in standardizers
            ]
        )

    def restatements(self) -> DataFrame:
        """Return line, unit and amount deltas per batch, channel and day, omitting all-zero rows.

        Totals are not recomputed per batch. A line version is valid from the batch that introduces
        it until the batch that supersedes it; web lines also need a valid, uncancelled order
        version. Each version is added to its day at the start of that range and reversed at the end.
        """
        orders = (
            _with_validity_range(self.orders, "order_id")
            .where("NOT is_cancelled")
            .selectExpr(
                "order_id", "sale_date", "since AS order_since", "until AS order_until"
            )
        )
        web_lines = (
            lookup(
                _with_validity_range(self.order_lines, "sale_id"),
                orders,
                "order_id",
                "inner",
            )
            .withColumn("since", greatest("since", "order_since"))
            .withColumn("until", least("until", "order_until"))
            .where("until IS NULL OR since < until")
        )
        deltas = union_all(
            [web_lines, _with_validity_range(self.till_lines, "sale_id")]
        ).selectExpr(
            "stack(2, since, 1, until, -1) AS (batch_id, sign)",
            *("channel", "sale_date", "quantity", "amount_cents"),
        )
        return (
            deltas.where("batch_id IS NOT NULL")
            .groupBy("batch_id", "channel", "sale_date")
            .agg(
                total("sign").alias("line_change"),
                total(expr("sign * quantity")).alias("unit_change"),
                total(expr("sign * amount_cents")).alias("cents_change"),
            )
            .where("line_change <> 0 OR unit_change <> 0 OR cents_change <> 0")
        )


def restatements(source: Source) -> DataFrame:
    """Return the line, unit and amount deltas by channel and day for every batch in the source."""
    return SaleVersions.of(source).restatements()


def _with_validity_range(versions: DataFrame, key: str) -> DataFrame:
    """Replace ``batch_id`` with the range [since, until); ``until`` is null if not superseded."""
    next_batch = lead("batch_id").over(Window.partitionBy(key).orderBy("batch_id"))
    return versions.withColumns({"since": col("batch_id"), "until": next_batch}).drop(
        "batch_id"
    )
