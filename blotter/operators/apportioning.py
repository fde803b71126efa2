"""Proportional allocation of integer units, and rebalancing of surpluses and deficits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_largest_remainder(
    df: DataFrame,
    id_col: str,
    weight_col: str,
    total_units: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Allocate `total_units` per group by weight, adding the exact `quota` and integer `units`.

    Quotas are rounded down and the remaining units go to the largest remainders, with ties broken
    by the lowest `id_col`. Remainders are compared as integers to avoid floating-point error.
    """
    window = Window.partitionBy(*within)
    scaled_df = df.withColumns(
        {
            "_claim": F.col(weight_col) * total_units,
            "_demand": F.sum(weight_col).over(window),
        }
    )
    base_units = F.expr("_claim div _demand")
    remaining_units = total_units - F.sum(base_units).over(window)
    remainder_rank = F.row_number().over(
        window.orderBy(F.expr("_claim % _demand").desc(), id_col)
    )
    return scaled_df.select(
        *df.columns,
        F.expr("_claim / _demand").alias("quota"),
        (base_units + (remainder_rank <= remaining_units).cast("int"))
        .cast("int")
        .alias("units"),
    )


def compute_rebalancing_transfers(
    balances: DataFrame, id_col: str, surplus_col: str, within: str
) -> DataFrame:
    """Compute the transfers of `units` from `giver` to `taker` that rebalance each group.

    A group's surpluses must sum to zero. Surpluses and deficits each get a running total, largest
    first, and every interval between consecutive totals from either side is one transfer. This
    produces fewer transfers than there are parties and needs no pairwise comparison.
    """
    has_surplus = F.col(surplus_col) > 0
    amount = F.abs(surplus_col)
    cumulative_window = Window.partitionBy(within, has_surplus).orderBy(
        amount.desc(), id_col
    )
    boundaries = (
        balances.where(amount > 0)
        .withColumn("_end", F.sum(amount).over(cumulative_window))
        .groupBy(within, "_end")
        .agg(
            F.max(F.when(has_surplus, F.col(id_col))).alias("giver"),
            F.max(F.when(~has_surplus, F.col(id_col))).alias("taker"),
        )
    )
    descending_window = Window.partitionBy(within).orderBy(F.desc("_end"))
    return boundaries.select(
        within,
        F.last("giver", ignorenulls=True).over(descending_window).alias("giver"),
        F.last("taker", ignorenulls=True).over(descending_window).alias("taker"),
        (F.col("_end") - F.lead("_end", default=0).over(descending_window)).alias(
            "units"
        ),
    )
