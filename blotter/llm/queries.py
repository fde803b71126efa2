"""Predefined jobs that run each corpus operator on the full tables in a data directory."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import round_trip
from blotter.llm.jaccard import near_duplicate_groups
from blotter.llm.language import fit_language_filters, identify_language
from blotter.llm.line_dedup import dedup_lines
from blotter.llm.mixing import Recipe, plan_mix
from blotter.llm.neighbours import build_index, search_index
from blotter.llm.quality import fit_quality, score_quality
from blotter.llm.repetition import apply_repetition_rules
from blotter.llm.shingles import Similarity
from blotter.llm.substring_dedup import dedup_substrings
from blotter.llm.toxicity import fit_toxicity, score_toxicity
from blotter.llm.training import in_fold
from blotter.llm.vocabulary import load_vocabulary
from blotter.llm.words import normalize_whitespace

MIX_CONFIG = Recipe(weights=(5, 2, 1), scale=1.5, max_epochs=2)
LABEL_TEST_FOLD = {"folds": 5, "fold": 0}
LANGUAGE_TEST_FOLD = {"folds": 3, "fold": 1}
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition metrics and flag documents that pass the quality rules."""
    return apply_repetition_rules(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding one of five folds out of training."""
    docs = _read_table(spark, data_dir, "documents")
    model = fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = _read_table(spark, data_dir, "documents")
    digests = round_trip(docs, load_vocabulary(tokenizer), keep_ids=False)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduped = dedup_lines(_read_table(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("bigint").alias("n_lines_removed")
    return deduped.select("doc_id", "text", n_removed)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    similarity = Similarity(shingle_words=3, percent=90)
    return near_duplicate_groups(_read_table(spark, data_dir, "documents"), similarity)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(_read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, from filters that never saw the held-out third."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = in_fold(**LANGUAGE_TEST_FOLD)
    predictions = identify_language(docs, fit_language_filters(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in earlier documents; return word counts and a text digest."""
    deduped = dedup_substrings(_read_table(spark, data_dir, "documents"), min_words=13)
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one of five folds out of training."""
    docs = _read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return _select_predictions(
        scored, TOXICITY_THRESHOLD, F.size("toxic_spans").alias("n_spans")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 vectors by inner product for every twentieth embedding."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


JOBS = (
    quality_rules,
    quality_classifier,
    bpe_round_trip,
    line_dedup,
    jaccard_join,
    source_mix,
    language_id,
    substring_dedup,
    toxicity,
    nearest_neighbours,
)


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    sql_path = files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = _read_table(spark, data_dir, "labels").where(~in_fold(**LABEL_TEST_FOLD))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    held_out = in_fold(**LABEL_TEST_FOLD).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)
