"""Connected-component labelling of grid cells."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.places import explode_neighbour_offsets
from blotter.sources.scratch import checkpoint

# Use four of the eight neighbours so that each adjacent pair is generated once.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Cell coordinates are packed into a single integer that sorts by y, then x.
ROW_STRIDE = 2**32
X_OFFSET = 2**31


def label_connected_regions(cells_df: DataFrame, tile_bits: int = 6) -> DataFrame:
    """Add `region_y` and `region_x`, the smallest (y, x) in each cell's 8-connected component.

    Components are first found within square tiles 2^`tile_bits` cells wide, then merged across
    boundaries in blocks that are four times as wide at each level. The number of levels depends
    on the grid width rather than the component length. A task processes one tile or the boundary
    edges within one block, so it never needs to load a whole component.
    """
    labelled_df = cells_df.withColumn(
        "region", _pack_coordinates(F.col("cell_y"), F.col("cell_x"))
    )
    edges_df = checkpoint(_build_adjacency_edges(labelled_df, tile_bits))
    for bits in sorted(
        row.bits for row in edges_df.select("bits").distinct().collect()
    ):
        mapping_df = checkpoint(
            _merge_within_blocks(edges_df.where(F.col("bits") == bits))
        )
        labelled_df = _relabel(labelled_df, "region", mapping_df)
        edges_df = _relabel(
            _relabel(edges_df.where(F.col("bits") > bits), "a", mapping_df),
            "b",
            mapping_df,
        )
    return labelled_df.select(
        *cells_df.columns,
        F.shiftright("region", 32).cast("int").alias("region_y"),
        (F.pmod("region", F.lit(ROW_STRIDE)) - X_OFFSET).cast("int").alias("region_x"),
    )


def _pack_coordinates(y: Column, x: Column) -> Column:
    return y * ROW_STRIDE + (x + X_OFFSET)


def _build_adjacency_edges(labelled_df: DataFrame, tile_bits: int) -> DataFrame:
    """Return adjacent cell pairs (`a`, `b`) with their smallest enclosing block, 2^`bits` wide."""
    neighbours_df = labelled_df.select(
        (F.col("cell_y") + X_OFFSET).alias("y"),
        (F.col("cell_x") + X_OFFSET).alias("x"),
        F.col("region").alias("a"),
        explode_neighbour_offsets(FORWARD_NEIGHBOUR_OFFSETS),
    )
    edges_df = neighbours_df.withColumn(
        "b", F.expr(f"a + dy * {ROW_STRIDE} + dx")
    ).join(labelled_df.selectExpr("region AS b"), "b", "left_semi")
    differing_bits = "length(bin((y ^ (y + dy)) | (x ^ (x + dx))))"
    bits = F.expr(f"greatest(int(ceil({differing_bits} / 2)) * 2, {tile_bits})")
    return edges_df.withColumn("bits", bits).selectExpr(
        "a",
        "b",
        "bits",
        "shiftright(y, bits) AS block_y",
        "shiftright(x, bits) AS block_x",
    )


def _merge_within_blocks(edges_df: DataFrame) -> DataFrame:
    """Run union-find per block, mapping each non-root `label` to its component's `least` label."""

    # Nested so that it is serialized by value and executors don't need this package installed.
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find(label: int) -> int:
            while label in parent:
                parent[label] = parent.get(parent[label], parent[label])
                label = parent[label]
            return label

        for a, b in zip(edges_pdf["a"].tolist(), edges_pdf["b"].tolist()):
            low, high = sorted((find(a), find(b)))
            if low != high:
                parent[high] = low
        labels = list(parent)
        return pd.DataFrame(
            {"label": labels, "least": map(find, labels)}, dtype="int64"
        )

    blocks = edges_df.groupBy("block_y", "block_x")
    return blocks.applyInPandas(union_find, "label bigint, least bigint")


def _relabel(df: DataFrame, label_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(label_col, "least"), label_col, "left")
    return joined_df.withColumn(label_col, F.coalesce("least", label_col)).drop("least")
