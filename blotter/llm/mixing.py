"""Mix sources according to target weights, truncating each to its exact word budget.

Uses only built-in DataFrame functions. Only ids and sizes are sorted, never texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import stored, unique_column_name
from blotter.llm.prefix_sums import with_prefix_sums
from blotter.llm.words import first_words, word_count
from blotter.operators.frames import grand_total

SOURCE_DOCUMENT_KEY = ["source", "doc_id", "variant"]
COPIES_PER_CHUNK = 4096


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned cyclically to the sources in code point order, nulls last. The target size is `scale`
    times the corpus word count. Each source is capped at `max_epochs` passes, and any excess budget
    is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights, nothing negative and at least one epoch"
            )


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Compute how many words to sample from each row of `docs`, which must have a `source` column.

    Returns `doc_id`, `source`, `size` (in words), `source_size`, `target` (per source) and `taken`
    (across all epochs). Each source gets as many full epochs as fit its target, rounded to whole
    words. The remainder is filled from its documents in hash order, truncating the last one to fit.

    Null sources and ids are treated as ordinary values. A null or empty text has size 0. Duplicate
    rows each count and get the same allocation. Ties go to the smaller id for determinism.
    """
    allocations = _explode_copies(_allocate_words(docs, config))
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mix_sources(docs: DataFrame, config: Recipe) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per sampled document and `epoch`.

    At most one document per source is truncated. Documents without words are dropped.
    """
    temp_col = unique_column_name(docs)
    allocations = _allocate_words(docs, config).where(F.col("taken") > 0)
    allocations = allocations.select(
        F.struct(F.struct(*SOURCE_DOCUMENT_KEY).alias("of"), "size", "taken").alias(
            temp_col
        )
    )
    allocation, text = F.col(temp_col), F.col("text")
    join_key = F.struct("source", "doc_id", F.hash("text").alias("variant"))
    epochs = F.sequence(
        F.lit(0), _integer_divide(allocation["taken"] - 1, allocation["size"])
    )
    remaining_words = allocation["taken"] - F.col("epoch") * allocation["size"]
    truncated_text = F.when(
        remaining_words < allocation["size"], first_words(text, remaining_words)
    ).otherwise(text)
    return (
        docs.join(allocations.hint("shuffle_hash"), join_key == allocation["of"])
        .withColumn("epoch", F.explode(epochs))
        .withColumn("text", truncated_text)
        .drop(temp_col)
    )


def with_source_targets(sizes: DataFrame, config: Recipe) -> DataFrame:
    """Add `target`, each source's word budget, to rows of `source` and `source_size`.

    This is a water-filling allocation: all uncapped sources end up at the same level of words per
    unit weight. With sources sorted by the level at which they hit their cap, the final level is
    the maximum over sources of remaining words per remaining weight, assuming all preceding sources
    are capped. No iteration is needed.
    """
    cap = F.col("source_size") * config.max_epochs
    sources = _with_weights(sizes, config.weights)
    cap_level = F.coalesce(F.try_divide(cap, "weight"), F.lit(float("inf")))
    sum_exprs = {"caps_before": cap, "weight_before": "weight"}
    cumulative = stored(with_prefix_sums(sources, sum_exprs, [cap_level, "source"]))
    remaining_words = config.scale * grand_total(cumulative, "source_size") - F.col(
        "caps_before"
    )
    remaining_weight = grand_total(cumulative, "weight") - F.col("weight_before")
    levels = cumulative.where(F.col("weight") > 0).select(
        (remaining_words / remaining_weight).alias("level")
    )
    level = F.zeroifnull(levels.agg(F.max("level")).scalar())
    target = F.least(cap.cast("double"), level * F.col("weight"))
    return cumulative.select("source", "source_size", target.alias("target"))


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sizes.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    indexed = with_prefix_sums(sizes, {"place": F.lit(1)}, [F.asc_nulls_last("source")])
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    weight = F.get(weight_array, (F.col("place") % len(weights)).cast("int"))
    return indexed.select(*sizes.columns, weight.alias("weight"))


def _allocate_words(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return one row per distinct document, with its number of `copies` and words `taken` per copy."""
    doc_sizes = docs.select(
        "source",
        "doc_id",
        F.hash("text").alias("variant"),
        word_count(F.col("text")).alias("size"),
    )
    distinct_docs = stored(
        doc_sizes.groupBy(*SOURCE_DOCUMENT_KEY, "size").agg(
            F.count("*").alias("copies")
        )
    )
    n_words = F.col("size") * F.col("copies")
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum(n_words).alias("source_size")
    )
    targets = stored(with_source_targets(source_sizes, config)).withColumnRenamed(
        "source", "of"
    )

    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "variant")
    cumulative = with_prefix_sums(
        distinct_docs, {"before": n_words}, [sort_key, "doc_id", "variant"], ["source"]
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    remainder = F.greatest(
        F.lit(0), F.least(budget % epoch_size - F.col("before"), n_words)
    )
    allocated_words = _integer_divide(budget, epoch_size) * F.col(
        "size"
    ) + _integer_divide(remainder, F.col("copies"))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    return cumulative.join(targets, same_source).withColumn("taken", allocated_words)


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, repartitioning large groups in chunks first to avoid skew."""
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_CHUNK))
    chunks = df.withColumn("first", F.explode(chunk_starts)).repartition(
        *SOURCE_DOCUMENT_KEY, "first"
    )
    chunk_size = F.least(F.col("copies") - F.col("first"), F.lit(COPIES_PER_CHUNK))
    return chunks.withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
