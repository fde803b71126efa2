"""Distributed prefix sums over groups of any size, without sending a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import stored

Totals = Mapping[str, Column | str]


def with_prefix_sums(
    df: DataFrame,
    totals: Totals,
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `totals`, summing its value over the group's preceding rows.

    Rows are range-partitioned to spread large groups over many buckets, then materialized so that
    a task retry cannot move a row to a different bucket. Nulls sort first.
    """
    partitioned = df.repartitionByRange(*group, *order_by).withColumn(
        "stripe", F.spark_partition_id()
    )
    return with_bucketed_prefix_sums(stored(partitioned), totals, order_by, group)


def with_bucketed_prefix_sums(
    df: DataFrame,
    totals: Totals,
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add exclusive prefix sums, like `with_prefix_sums`, to rows that are already bucketed.

    The `stripe` column must split each group's sort order into small contiguous buckets. Each
    bucket is summed independently, preceded by a carry row with the totals of all earlier buckets.
    """
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

    def build_sum_exprs(
        *partition_cols: str, by: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = preceding_rows.partitionBy(*partition_cols).orderBy(*by)
        return {name: F.zeroifnull(F.sum(name).over(window)) for name in totals}

    values = {name: F.col(v) if isinstance(v, str) else v for name, v in totals.items()}
    df = df.withColumns(values | {"_is_row": F.lit(True)})
    carry_rows = (
        df.groupBy(*group, "stripe")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .withColumns(build_sum_exprs(*group, by=["stripe"]))
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(build_sum_exprs(*group, "stripe", by=["_is_row", *order_by]))
        .where("_is_row")
        .drop("stripe", "_is_row")
    )
