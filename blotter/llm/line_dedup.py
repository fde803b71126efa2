"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    join_results,
    stored,
)
from blotter.llm.prefix_sums import with_bucketed_prefix_sums
from blotter.llm.suffix_array import SuffixArray, build_suffix_array

WHITESPACE_CHARS = " \t\v\f\r"


def dedup_lines(docs: DataFrame, min_chars: int = 1, min_lines: int = 1) -> DataFrame:
    """Remove from `text` every run of lines that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the text. A run qualifies if it has at
    least `min_lines` lines and `min_chars` characters. By default every line qualifies, since
    boilerplate is often one short line; raise either threshold to keep short repeats like headings.
    Lines are trimmed and compared by 64-bit hash, always against the original input. Blank lines
    do not break a run and are never removed. Adds `removed_lines`, the zero-based line numbers.

    Rows with a null id or a null or empty text are unchanged. Duplicate rows count as one document
    and get the same result. Different texts with the same id are ordered by their hash.
    """
    if min(min_chars, min_lines) < 1:
        raise ValueError("a run needs at least one line and one character")
    lines = _with_depth_bounds(_find_repeated_lines(docs), min_chars, min_lines)
    flagged_runs = _flag_duplicate_runs(build_suffix_array(lines))

    doc_window = Window.partitionBy("doc").orderBy("at")
    max_run_end = F.max(F.when(F.col("is_later"), F.col("at") + F.col("depth"))).over(
        doc_window
    )
    removals = (
        flagged_runs.withColumn("reach", max_run_end)
        .where(F.col("at") < F.col("reach"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
        .select("doc.*", "lines")
    )

    def apply_removal(removal: Column) -> dict[str, Column]:
        text = F.col("text")
        removed_lines = removal["lines"]
        return {
            "text": F.when(removed_lines.isNull(), text).otherwise(
                _remove_lines(text, removed_lines)
            ),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }

    return join_results(docs, stored(removals), apply_removal)


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once.

    Unique lines can't be part of a duplicate run, so they only leave gaps in the line positions.
    """

    def build_line_struct(line: Column, line_no: Column) -> Column:
        content = F.btrim(line, F.lit(WHITESPACE_CHARS))
        n_chars = F.length(content).alias("chars")
        line_hash = F.xxhash64(content).alias("symbol")
        return F.struct(line_no.alias("line_no"), n_chars, line_hash)

    non_blank = F.filter(
        F.transform(F.split("text", "\n"), build_line_struct),
        lambda line: line["chars"] > 0,
    )
    exploded = select_keyed_documents(docs).select(
        F.struct(*DOCUMENT_KEY).alias("doc"),
        F.posexplode(non_blank).alias("at", "line"),
    )
    lines = stored(exploded.select("doc", "at", "line.*"))
    repeated_hashes = (
        lines.groupBy("symbol").count().where(F.col("count") > 1).select("symbol")
    )
    return lines.join(stored(repeated_hashes), "symbol", "left_semi").distinct()


def _with_depth_bounds(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add `min_depth` and `max_depth`, the range of run lengths to check starting at each line.

    `min_depth` is the length of the shortest qualifying run, or null if there is none. The range
    stops once the run starting at the next line qualifies on its own, so the checked runs together
    cover the maximal runs.
    """
    doc_window = Window.partitionBy("doc").orderBy("at")
    min_chars_window = (
        Window.partitionBy("doc").orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    n_lines = F.count("*").over(min_chars_window)
    is_contiguous = F.max("at").over(min_chars_window) - F.col("at") + 1 == n_lines
    has_min_chars = F.sum("chars").over(min_chars_window) >= min_chars
    min_depth = F.when(
        is_contiguous & has_min_chars, F.greatest(n_lines, F.lit(min_lines))
    )
    return (
        lines.withColumn("offset", F.sum("chars").over(doc_window) - F.col("chars"))
        .withColumn("min_depth", min_depth)
        .withColumn("max_depth", F.lead("min_depth").over(doc_window))
        .drop("offset", "chars")
    )


def _flag_duplicate_runs(suffix_array: SuffixArray) -> DataFrame:
    """Return a row per suffix and candidate `depth`, with `is_later` set if the run occurs earlier.

    Suffixes that start with the same run are adjacent in the suffix array. Their interval ends
    where the longest common prefix (LCP) with the previous entry is shorter than the run.
    """
    max_depth = F.least("max_depth", "length")
    candidate_depths = (
        suffix_array.suffixes.where(F.col("min_depth") <= F.col("length"))
        .select(
            "rank",
            F.sequence("min_depth", F.greatest("min_depth", max_depth)).alias("depths"),
        )
        .distinct()
    )
    entries = stored(
        suffix_array.entries.join(candidate_depths, "rank")
        .select("rank", "first", "lcp", F.explode("depths").alias("depth"))
        .withColumn("opens", (F.col("lcp") < F.col("depth")).cast("int"))
        .withColumn("stripe", F.shiftright("rank", suffix_array.stripe_bits))
    )
    running_counts = with_bucketed_prefix_sums(
        entries, {"opened": "opens"}, ["rank"], group=["depth"]
    )
    intervals = stored(
        running_counts.withColumn("interval", F.col("opened") + F.col("opens"))
    )
    interval_key = ["depth", "interval"]
    first_occurrences = stored(
        intervals.groupBy(*interval_key).agg(F.min("first").alias("earliest"))
    )
    earliest_by_rank = intervals.join(first_occurrences, interval_key).select(
        "rank", "depth", "earliest"
    )
    is_later = F.struct("doc", "at") > F.col("earliest")
    return suffix_array.suffixes.join(earliest_by_rank, "rank", "left").withColumn(
        "is_later", is_later
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda i: F.get(lines, i)), "\n")

    # Bind the split result to a lambda argument so the text is split once, not once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
