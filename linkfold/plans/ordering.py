"""Distributed running totals and ranks that avoid moving a table or group to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from linkfold.plans.scratch import materialize


def with_offsets(
    df: DataFrame,
    weights: Mapping[str, str],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive running total per ``by`` group for each SQL expression in ``weights``.

    A weight of ``1L`` gives zero-based row numbers. ``order_by`` must be unique within each group,
    and the ``by`` columns must not be null.

    Rows are range-partitioned evenly. Running totals are computed within each partition and then
    offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    ).withColumns({name: expr(weight) for name, weight in weights.items()})

    # Only groups that span a partition boundary need an offset: at most one row per partition.
    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(expr("count(*) AS _rows"), *(F.sum(name).alias(name) for name in weights))
        .withColumns(_exclusive_running_totals(["_rows", *weights], by, ["_range"]))
        .filter("_rows > 0")
        .select("_range", *by, struct(*weights).alias("_shift"))
    )
    return (
        partitioned_df.withColumns(
            _exclusive_running_totals(list(weights), ["_range", *by], order_by)
        )
        .join(broadcast(offsets_df), ["_range", *by], "left")
        .selectExpr(
            *df.columns, *(f"{n} + coalesce(_shift.{n}, 0) AS {n}" for n in weights)
        )
    )


def _exclusive_running_totals(
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: F.sum(name).over(running_window) - col(name) for name in columns}
