"""Helpers for literal DataFrames, unions, totals and shares."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python workers."""
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(records), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select().to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of `column` over all rows as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def with_share(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Add `share`: `column` divided by its grand total, or by its total per `within` group."""
    if within:
        total = F.sum(column).over(Window.partitionBy(*within))
    else:
        total = grand_total(df, column)
    return df.withColumn("share", F.col(column) / total)
