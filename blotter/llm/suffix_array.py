"""A distributed suffix array with longest common prefixes (LCP), built by prefix doubling.

See Manber and Myers, "Suffix Arrays", 1993, and for the LCP array Kärkkäinen, Manzini and
Puglisi, "Permuted Longest-Common-Prefix Array", 2009.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.llm.corpus import stored
from blotter.llm.prefix_sums import with_bucketed_prefix_sums
from blotter.operators.frames import union_all

END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    """Ranked suffixes. `rank` is the number of smaller suffixes, so equal suffixes share a rank.

    `suffixes` has the input rows with their `rank` and `length`. `entries` has one row per `rank`
    with `copies` (the occurrence count), `first` (the `doc` and `at` of the first occurrence) and
    `lcp` (the length of the prefix shared with the previous entry). Shifting ranks right by
    `stripe_bits` groups n suffixes into buckets of about sqrt(n), which keeps both levels of a
    prefix sum small.
    """

    suffixes: DataFrame
    entries: DataFrame
    stripe_bits: int


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from rows of `doc`, `at` (position) and `symbol` (a 64-bit hash).

    A suffix ends where the next position is missing. Each iteration doubles the prefix length used
    for ranking, until the ranks converge. Equal suffixes are aggregated before ranking, and fully
    ranked sequences are excluded from later iterations.
    """
    sequence_window = Window.partitionBy("doc", "sequence")
    active = stored(
        symbols.withColumn(
            "sequence", F.col("at") - F.row_number().over(_position_window())
        ).withColumns(
            {
                "sequence_length": F.count("*").over(sequence_window),
                "length": F.max("at").over(sequence_window) - F.col("at") + 1,
                "rank": F.lit(0).cast("bigint"),
                "parted_at": F.lit(0),
                "next": F.col("symbol"),
            }
        )
    )
    bucket_bits = active.count().bit_length() // 2 + 1
    bucket = F.shiftright("next", 64 - max(1, bucket_bits - 2))
    finished, width = [], 0
    while (
        not (rank_offsets := _compute_rank_offsets(active, bucket)).isEmpty()
        or width == 0
    ):
        ranked = active.join(rank_offsets, ["rank", "next"], "left").withColumns(
            {
                "rank": F.col("rank") + F.zeroifnull("smaller"),
                "parted_at": F.nvl2("smaller", F.lit(width), "parted_at"),
            }
        )
        width = max(1, 2 * width)
        bucket = F.shiftright("next", bucket_bits)
        next_rank = F.when(
            F.col("length") > width, F.lead("rank", width).over(_position_window())
        )
        ranked = stored(
            ranked.withColumn("next", next_rank.otherwise(END_SENTINEL)).drop("smaller")
        )
        finished.append(ranked.where(F.col("sequence_length") < width))
        active = ranked.where(F.col("sequence_length") >= width)

    suffixes = union_all([*finished, active])
    entries = _build_entries(suffixes)
    return SuffixArray(
        suffixes.select(*symbols.columns, "rank", "length"), entries, bucket_bits
    )


def _compute_rank_offsets(active: DataFrame, bucket: Column) -> DataFrame:
    """Count the `smaller` suffixes of equal rank for each (`rank`, `next`) pair, omitting zeros."""
    pair_counts = active.groupBy("rank", "next").count().withColumn("stripe", bucket)
    rank_offsets = with_bucketed_prefix_sums(
        pair_counts, {"smaller": "count"}, ["next"], group=["rank"]
    )
    return stored(
        rank_offsets.where(F.col("smaller") > 0).select("rank", "next", "smaller")
    )


def _build_entries(suffixes: DataFrame) -> DataFrame:
    entries = stored(
        suffixes.groupBy("rank", "parted_at").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "at")).alias("first")
        )
    )
    predecessors = entries.select(
        (F.col("rank") + F.col("copies")).alias("rank"), "first"
    )
    adjacent_pairs = (
        entries.where(F.col("parted_at") > 0)
        .select("rank", "parted_at", "first.*")
        .join(predecessors.withColumnRenamed("first", "other"), "rank")
    )
    with_lcp = entries.join(_compute_lcp(adjacent_pairs, suffixes), "rank", "left")
    return with_lcp.select("rank", "copies", "first", F.zeroifnull("lcp").alias("lcp"))


def _compute_lcp(adjacent_pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the `lcp` of each suffix and its predecessor, `other`.

    Two suffixes whose ranks diverged at width w first differ at an offset in [w, 2w). A pair that
    equals the previous position's pair shifted by one has the same mismatch position, so only the
    first pair of such a chain is compared.
    """
    shifted_other = F.col("other").withField("at", F.col("other.at") - 1)
    continues_chain = (F.lag("at").over(_position_window()) == F.col("at") - 1) & (
        F.lag("other").over(_position_window()) == shifted_other
    )
    chains = stored(
        adjacent_pairs.withColumn(
            "head", F.when(continues_chain, None).otherwise(F.col("at"))
        ).withColumn("head", F.max("head").over(_position_window()))
    )
    probe_offset = F.explode(F.sequence("parted_at", 2 * F.col("parted_at") - 1))
    probes = chains.where(F.col("head") == F.col("at")).withColumn("step", probe_offset)
    probes = probes.select(
        "doc",
        "head",
        (F.col("at") + F.col("step")).alias("at"),
        F.col("other.doc").alias("other_doc"),
        (F.col("other.at") + F.col("step")).alias("other_at"),
    )
    left_symbols = symbols.select("doc", "at", "symbol")
    right_symbols = left_symbols.toDF("other_doc", "other_at", "other_symbol")
    first_mismatches = (
        probes.join(left_symbols, ["doc", "at"], "left")
        .join(right_symbols, ["other_doc", "other_at"], "left")
        .where(F.coalesce(F.col("symbol") != F.col("other_symbol"), F.lit(True)))
        .groupBy("doc", "head")
        .agg(F.min("at").alias("end"))
    )
    lcp = F.col("end") - F.col("at")
    return chains.join(first_mismatches, ["doc", "head"]).select(
        "rank", lcp.alias("lcp")
    )


def _position_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("at")
