"""Build SCD Type 2 validity periods from versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import HOT_KEY_ROWS, find_hot_keys
from blotter.operators.numbering import assign_surrogate_keys


def build_validity_periods(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive versions with the same value into one validity period.

    Returns `key_col`, `version` (from 1), `value_col`, `valid_from` and `valid_to`. The bounds come
    from the first of `order_cols`, and the last period is open-ended. The input columns must not
    contain nulls. Hot keys use a self-join to avoid processing all of a key's rows in one task.
    """
    df = df.select(key_col, *order_cols, value_col)
    hot_keys = find_hot_keys(df.groupBy(key_col).count(), hot_key_rows)
    is_hot_key = F.col(key_col).isin(hot_keys)
    runs_df = _runs_by_window(df.where(~is_hot_key), key_col, order_cols, value_col)
    if hot_keys:
        runs_df = runs_df.unionByName(
            _runs_by_self_join(df.where(is_hot_key), key_col, order_cols, value_col)
        )
    return runs_df.select(
        key_col,
        F.col("version").cast("int"),
        value_col,
        F.col(order_cols[0]).alias("valid_from"),
        "valid_to",
    )


def _runs_by_window(
    df: DataFrame, key_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(key_col).orderBy(*order_cols)
    flagged_df = df.withColumn(
        "_repeats", F.equal_null(F.lag(value_col).over(window), value_col)
    )
    starts_df = flagged_df.where("NOT _repeats").drop("_repeats")
    return starts_df.withColumns(
        {
            "version": F.row_number().over(window),
            "valid_to": F.lead(order_cols[0]).over(window),
        }
    )


def _runs_by_self_join(
    df: DataFrame, key_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build runs for skewed keys, replacing `lag` and `lead` with self-joins on a row number."""
    position = F.col("_position")
    numbered_df = assign_surrogate_keys(
        df.distinct(), [key_col, *order_cols], "_position"
    )
    previous_df = numbered_df.select(
        key_col, value_col, (position + 1).alias("_position")
    )
    changes_df = numbered_df.join(
        previous_df, [key_col, value_col, "_position"], "left_anti"
    ).drop("_position")

    starts_df = assign_surrogate_keys(changes_df, [key_col, *order_cols], "_position")
    ends_df = starts_df.select(
        key_col,
        (position - 1).alias("_position"),
        F.col(order_cols[0]).alias("valid_to"),
    )
    # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
    offsets_df = F.broadcast(
        starts_df.groupBy(key_col).agg(F.min(position).alias("_origin"))
    )
    return (
        starts_df.join(ends_df, [key_col, "_position"], "left")
        .join(offsets_df, key_col)
        .withColumn("version", position - F.col("_origin") + 1)
        .drop("_position", "_origin")
    )
