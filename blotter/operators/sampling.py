"""Stratified sampling with a fixed sample size per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.statistics import deterministic_uniform
from blotter.operators.dedupe import top_n_per_key
from blotter.operators.joins import broadcast_if_small
from blotter.sources.scratch import materialize


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows per group, null included, and add a sampling `weight`.

    Each row gets a pseudorandom score from its unique `id_col` and the lowest scores are selected,
    so the sample is uniform and reproducible. `df` is scanned twice and should be materialized.
    The first pass counts scores below 1, 1/2, 1/4 and so on to find the lowest cutoff that covers
    the sample. Only rows below that cutoff, at most about twice the sample size, are then sorted.
    """
    scored_df = df.withColumn("_lot", deterministic_uniform(id_col, seed))
    binned_df = scored_df.withColumn(
        "_tier", F.floor(F.log2(F.greatest("_lot", F.lit(2.0**-64))))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_tier")
    ) - F.col("count")
    cutoffs_df = (
        binned_df.groupBy(F.col(group_col).alias("_group"), "_tier")
        .count()
        .withColumn("has_winners", preceding_count < sample_size)
        .groupBy("_group")
        .agg(
            F.sum("count").alias("_rows"),
            F.max(F.when(F.col("has_winners"), F.col("_tier"))).alias("_last_tier"),
        )
    )
    joined_df = binned_df.join(
        broadcast_if_small(materialize(cutoffs_df)), F.equal_null(group_col, "_group")
    )
    candidates_df = joined_df.where("_tier <= _last_tier")
    sample_df = top_n_per_key(
        candidates_df, [group_col], ["_lot", id_col], sample_size, "_place"
    )
    weight = F.col("_rows") / F.least("_rows", F.lit(sample_size))
    return sample_df.select(*df.columns, weight.alias("weight"))
