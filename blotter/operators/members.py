"""Helpers for deriving dimension members from source rows."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import all_of, any_null
from blotter.operators.dedupe import first_per_key
from blotter.operators.frames import literal_dataframe
from blotter.operators.joins import broadcast_if_small


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to Parquet."""
    return df.where(~any_null(*columns))


def select_distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct combinations of `columns` where the first column is not null.

    Nulls in the remaining columns compare as equal.
    """
    return filter_not_null(df, columns[0]).select(*columns).distinct()


def count_value_frequencies(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count each value per key as `votes`, including null values but skipping keys with nulls."""
    return (
        filter_not_null(df, *key_cols)
        .groupBy(*key_cols, value_col)
        .agg(F.count("*").alias("votes"))
    )


def frequency_order(value_col: str) -> list[Column]:
    """Return sort expressions for frequency descending, then value ascending with nulls last."""
    return [F.desc("votes"), F.asc_nulls_last(value_col)]


def select_top_values(
    counts_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the top-ranked row per key from the output of `count_value_frequencies`."""
    return first_per_key(counts_df, key_cols, frequency_order(value_col))


def get_most_frequent_value(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's most frequent value and its `votes`. Unlike `mode`, this counts nulls."""
    return select_top_values(
        count_value_frequencies(df, key_cols, value_col), key_cols, value_col
    )


def with_unknown_member(
    counts_df: DataFrame, unknown_member: Mapping[str, Any]
) -> DataFrame:
    """Append `unknown_member` with a zero count, so it is selected only if no row has its key."""
    candidate = {**unknown_member, "votes": 0}
    row = [candidate[name] for name in counts_df.columns]
    return counts_df.union(
        literal_dataframe(counts_df.sparkSession, [row], counts_df.schema)
    )


def find_missing_members(
    stored_df: DataFrame, members_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the members whose key is not in `stored_df`, using a null-safe anti join."""
    stored_keys_df = stored_df.selectExpr(
        *(f"{name} AS _held_{name}" for name in key_cols)
    )
    join_condition = all_of(F.equal_null(name, f"_held_{name}") for name in key_cols)
    return members_df.join(
        broadcast_if_small(stored_keys_df), join_condition, "left_anti"
    )
