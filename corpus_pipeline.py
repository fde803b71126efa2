"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return only the columns of `documents`, with `n_chars` recomputed where the text
changes. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import round_trip
from blotter.llm.corpus import stored
from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.language import fit_language_filters, identify_language, is_recognized
from blotter.llm.line_dedup import dedup_lines
from blotter.llm.mixing import mix_sources
from blotter.llm.queries import MIX_CONFIG
from blotter.llm.shingles import Similarity
from blotter.llm.vocabulary import load_vocabulary
from blotter.llm.words import NON_SPACE_PATTERN

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in `lang`.

    Documents with a null `lang` are classified like any other. If `lang` is null in every row,
    there are no training labels and the result is empty.
    """
    return (
        identify_language(docs, fit_language_filters(docs))
        .where(is_recognized())
        .select(*COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents that lose all their words.

    Null and empty texts, null ids and duplicate rows are handled as in `dedup_lines`.
    """
    has_removed_lines = F.size("removed_lines") > 0
    deduped_df = dedup_lines(docs.select(*COLUMNS)).where(
        ~has_removed_lines | F.col("text").rlike(NON_SPACE_PATTERN)
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 80% on 5-word shingles), keeping the smallest id.

    Rows with no words or a null id never match and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), Similarity(shingle_words=5, percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget, emitting each document zero, one or two times.

    Null is treated as its own source, duplicate rows count separately, and texts with no words
    are dropped.
    """
    mixed_df = mix_sources(docs.select(*COLUMNS), MIX_CONFIG)
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus digests of the ids and the decoded text.

    Null or empty text produces no tokens.
    """
    return round_trip(docs.select(*COLUMNS), load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
