"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Only sets of similar size can match, so documents are bucketed into size bands (length filtering).
Within a band, a matching pair must share one of its rarest shingles (prefix filtering), which
narrows the band to small candidate cells. Cells are split into tiles of bounded size, where bitmap
signatures bound each overlap before sorted arrays are intersected. No filter drops a true match.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from blotter.llm.components import find_connected_components
from blotter.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    with_computed_columns,
    select_keyed_documents,
    map_groups,
    stored,
)
from blotter.llm.shingles import Similarity, link_tile, shingle_sets

CELL_KEY = ["band", "pivot"]
BLOCK_SHINGLES = 1 << 17
# Per-document overhead added to the shingle count when sizing blocks; also caps documents per block.
# The ring pass shuffles each document twice regardless of block size, so it uses small, even blocks.
DOCUMENT_WEIGHT = 256
RING_DOCUMENT_WEIGHT = 2048
# Extra fraction of shingles included in frequency counts, beyond what the prefix requires.
SPARE_SHINGLE_FRACTION = 0.1
MIN_BAND_RATIO = 1.1


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than one
    shingle yields a single shingle; a null or blank text yields none and matches nothing. Rows with
    a null id are not compared and get a null component. Rows that share an id form one node with
    the edges of all their texts. A tile holds two blocks of up to `block_shingles` shingles each.
    """
    keyed = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("variant"), "text"
    )
    schema = "size bigint, spare bigint, counted array<bigint>"
    sketches = stored(
        with_computed_columns(
            keyed, partial(_compute_sketches, similarity=similarity), schema
        ).drop("text")
    )
    members = _assign_candidate_cells(
        _shared_prefix_shingles(sketches.dropna(subset="doc_id")), similarity
    )

    candidate_keys = members.select(*DOCUMENT_KEY).distinct().hint("shuffle_hash")
    texts = select_keyed_documents(docs).join(candidate_keys, DOCUMENT_KEY, "left_semi")
    doc_shingles = with_computed_columns(
        texts,
        partial(_compute_full_shingle_sets, similarity=similarity),
        "shingles array<bigint>",
    )
    components = _link_cells(
        members,
        stored(doc_shingles.drop("text").distinct()),
        similarity,
        block_shingles,
    )

    component_id = F.coalesce("low", "doc_id").alias("component_id")
    return sketches.join(components, F.col("doc_id") == F.col("high"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus unmatched rows.

    Rows with the same id and text are deduplicated, keeping the first when ordered by the other
    columns cast to string. All rows with a null id are kept.
    """
    doc_id = F.col("doc_id")
    is_first = F.col("doc_id") == F.col("component_id")
    groups = near_duplicate_groups(docs, similarity).where(doc_id.isNotNull())
    id_counts = groups.groupBy(doc_id, is_first.alias("is_first")).count()
    duplicate_ids = stored(id_counts.where(~F.col("is_first") | (F.col("count") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids.hint("shuffle_hash"), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_first_ids = duplicate_ids.where("is_first")
    if repeated_first_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _drop_exact_duplicates(filter_by_ids(repeated_first_ids, "left_semi"))
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, using partial aggregation to drop duplicates before the shuffle."""
    row = F.struct("*")
    first_row = F.min_by(row, row.cast("string")).alias("first")
    return docs.groupBy("doc_id", "text").agg(first_row).select("first.*")


def _compute_sketches(texts: pa.Array, similarity: Similarity) -> Columns:
    """Compute the prefix-filter sketch of each text.

    Returns the shingle set's `size`, the shingles selected for frequency counting (`counted`), and
    how many of those exceed the prefix length (`spare`).

    Under any global shingle ordering, two matching sets share a shingle among the first
    `size - ceil(threshold * size) + 1` of each. Here the shingles with the lowest hashes come
    first, in ascending frequency, and the rest follow in hash order, so only a fixed fraction of
    the shingles has to be counted.
    """
    shingles, offsets = shingle_sets(pc.ascii_lower(texts), similarity.shingle_words)
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes, sizes * (100 - similarity.percent) // 100 + 1)
    sample_fraction = 1 - similarity.percent / 100 + SPARE_SHINGLE_FRACTION
    sample_sizes = np.maximum(
        prefix_lengths, row_sums(shingles < (sample_fraction - 0.5) * 2.0**64, offsets)
    )
    sampled = to_list_array(
        shingles[concat_ranges(offsets[:-1], sample_sizes)],
        lengths_to_offsets(sample_sizes),
    )
    return {"size": sizes, "spare": sample_sizes - prefix_lengths, "counted": sampled}


def _compute_full_shingle_sets(texts: pa.Array, similarity: Similarity) -> Columns:
    return {
        "shingles": to_list_array(
            *shingle_sets(pc.ascii_lower(texts), similarity.shingle_words)
        )
    }


def _shared_prefix_shingles(sketches: DataFrame) -> DataFrame:
    """Return each document's prefix shingles that also occur in another document."""
    doc_shingles = sketches.select(*DOCUMENT_KEY, F.explode("counted").alias("shingle"))
    shared_shingles = stored(
        doc_shingles.groupBy("shingle").count().where(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.desc("count"), F.desc("shingle")
    )
    return (
        doc_shingles.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .distinct()
        .withColumn("place", F.row_number().over(frequency_window))
        .join(sketches.select(*DOCUMENT_KEY, "size", "spare").distinct(), DOCUMENT_KEY)
        .where(F.col("place") > F.col("spare"))
        .select(*DOCUMENT_KEY, "size", "shingle")
    )


def _assign_candidate_cells(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign documents to cells so every matching pair shares one in the smaller document's band.

    Documents that share a prefix shingle go to the cell keyed by their smallest id, the pivot.
    Near duplicates share most of their prefix, so they land in a few cells, not one per shingle.
    """
    band_ratio = max(MIN_BAND_RATIO, (100 / similarity.percent) ** 2)

    def get_band(size: Column) -> Column:
        return F.floor(F.ln(size) / math.log(band_ratio))

    min_match_size = F.ceil(F.col("size") * similarity.percent / 100)
    bands = F.sequence(get_band(min_match_size), get_band(F.col("size")))
    entries = stored(prefixes).withColumn("band", F.explode(bands))
    pivots = (
        entries.groupBy("band", "shingle")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .where(F.col("pivot") < F.col("last"))
    )
    members = entries.join(stored(pivots.drop("last")), ["band", "shingle"])
    return stored(members.select(*CELL_KEY, *DOCUMENT_KEY, "size").distinct())


def _link_cells(
    members: DataFrame,
    doc_shingles: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Return an edge from each document to the smallest id in its connected component.

    The first pass compares each block of a cell with its neighbour in a ring. This fully covers
    cells of up to three blocks and connects a duplicate group of any size in linear work. In larger
    cells, a second pass compares documents outside the largest component against every block.
    """

    def count_blocks(
        condition: Column, document_weight: int = DOCUMENT_WEIGHT
    ) -> Column:
        weight = F.sum(F.when(condition, F.col("size") + document_weight).otherwise(0))
        return F.least(F.ceil(weight / block_shingles), F.count_if(condition))

    def assign_block(block_count_col: str) -> Column:
        return F.pmod(F.xxhash64(*DOCUMENT_KEY), F.col(block_count_col))

    def find_edges(candidates: DataFrame, tile_ids: Column) -> DataFrame:
        tiled = candidates.join(doc_shingles, DOCUMENT_KEY).withColumn(
            "tile", F.explode(tile_ids)
        )
        tiled = tiled.select(*CELL_KEY, "tile", "label", "size", "shingles")
        compare = partial(_compute_tile_links, similarity=similarity)
        return map_groups(
            tiled, [*CELL_KEY, "tile"], compare, "high bigint, low bigint"
        )

    n_ring_blocks = count_blocks(F.lit(True), RING_DOCUMENT_WEIGHT).alias("blocks")
    cells = stored(members.groupBy(*CELL_KEY).agg(n_ring_blocks))
    block_id = assign_block("blocks")
    ring_tiles = F.when(
        F.col("blocks") > 2, F.array(block_id, (block_id + 1) % F.col("blocks"))
    )
    ring_members = members.join(cells, CELL_KEY).withColumn("label", F.col("doc_id"))
    components = find_connected_components(
        find_edges(ring_members, ring_tiles.otherwise(F.array(F.lit(0))))
    )

    large_cells = cells.where(F.col("blocks") > 3)
    if large_cells.isEmpty():
        return components
    labelled = stored(
        members.join(large_cells, CELL_KEY, "left_semi")
        .join(components, F.col("doc_id") == F.col("high"), "left")
        .select(*members.columns, F.coalesce("low", "doc_id").alias("label"))
    )
    component_sizes = labelled.groupBy(*CELL_KEY, "label").count()
    largest_components = stored(
        component_sizes.groupBy(*CELL_KEY).agg(F.max_by("label", "count").alias("main"))
    )
    is_unresolved = F.col("label") != F.col("main")
    unresolved_cells = stored(
        labelled.join(largest_components, CELL_KEY)
        .groupBy(*CELL_KEY, "main")
        .agg(
            count_blocks(is_unresolved).alias("strays"),
            count_blocks(~is_unresolved).alias("settled"),
        )
        .where(F.col("strays") > 0)
    )
    # Blocks of unresolved documents are numbered first. A tile id encodes its pair of block ids.
    n_blocks = F.col("strays") + F.col("settled")
    block_id = F.when(is_unresolved, assign_block("strays")).otherwise(
        F.col("strays") + assign_block("settled")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_unresolved, n_blocks).otherwise(F.col("strays")) - 1
    )
    paired_blocks = F.array_remove(paired_blocks, block_id)
    tile_ids = F.transform(
        paired_blocks,
        lambda x: F.least(block_id, x) * n_blocks + F.greatest(block_id, x),
    )
    new_edges = stored(find_edges(labelled.join(unresolved_cells, CELL_KEY), tile_ids))
    return (
        components
        if new_edges.isEmpty()
        else find_connected_components(components.unionByName(new_edges))
    )


def _compute_tile_links(tile: pa.RecordBatch, similarity: Similarity) -> Columns:
    tile = tile.sort_by("size")
    labels = tile["label"].to_numpy()
    shingles, offsets = from_list_array(tile["shingles"])
    new_labels = link_tile(shingles.to_numpy(), offsets, labels, similarity)
    changed = new_labels != labels
    return {"high": labels[changed], "low": new_labels[changed]}
