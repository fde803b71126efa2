"""Held-out folds and size-limited sampling for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.errors import RefusedInputError
from blotter.llm.corpus import sanitized_text

MAX_LABELS = 512


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number of documents and bytes of text in a training sample."""

    docs: int = 3000
    text_bytes: int = 8 << 20


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a deterministic stratified sample with `doc_id`, full `text`, `label` and `weight`.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. `weight` is the
    number of labelled rows that each sampled row represents. Ids are downsampled by hash before
    ranking to avoid shuffling all of a large label's rows to one partition, and at most
    `limits.docs` ids per label are broadcast. Rows with the same id are deduplicated by keeping
    the last text in code point order.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise RefusedInputError(
            f"a classifier takes at most {MAX_LABELS} different labels"
        )
    count_by_label = F.create_map(*[F.lit(value) for row in counts for value in row])
    population_size = count_by_label[F.col("label")] if counts else F.lit(1)

    id_hash = F.xxhash64("doc_id")
    label_window = Window.partitionBy("label")
    hash_order_window = label_window.orderBy(id_hash).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sampled_labels = (
        labels.where(F.pmod(id_hash, population_size) < limits.docs)
        .distinct()
        .withColumn("place", F.row_number().over(hash_order_window))
        .where(F.col("place") <= limits.docs)
    )
    cumulative_window = hash_order_window.orderBy("place")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= limits.text_bytes)
        .groupBy("doc_id", "label", "place")
        .agg(F.max(sanitized_text()).alias("text"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .where(F.col("bytes") <= limits.text_bytes)
        .select(
            "doc_id",
            "text",
            "label",
            (population_size / F.count("*").over(label_window)).alias("weight"),
        )
    )
