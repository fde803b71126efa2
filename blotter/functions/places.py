"""Column expressions for divisions, coordinates and grid cells."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import any_null

CELLS_PER_DEGREE = 256
CELL_COLUMNS = ("cell_y", "cell_x")

# Offsets (dy, dx) of a cell's 3x3 neighbourhood, including the cell itself.
NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))


def division() -> Column:
    """Return a report's raw `area_name`, or null if its area number or district is missing.

    An incomplete area matches no dimension member, so it has no division in the warehouse either.
    """
    return F.when(~any_null("area", "rpt_dist_no"), F.col("area_name"))


def has_valid_coordinates() -> Column:
    """Return true where `lat` and `lon` are in range and are not the (0, 0) placeholder."""
    return F.expr(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)"
    )


def grid_cell_columns(
    cells_per_degree: int | Column = CELLS_PER_DEGREE,
) -> list[Column]:
    """Return the `cell_y` and `cell_x` grid indices for a row's coordinates."""
    return [
        F.floor(F.col(coordinate_col) * cells_per_degree).cast("int").alias(cell_col)
        for coordinate_col, cell_col in zip(("lat", "lon"), CELL_COLUMNS)
    ]


def explode_neighbour_offsets(
    offsets: tuple[tuple[int, int], ...] = NEIGHBOUR_OFFSETS,
) -> Column:
    """Return a generator expression that emits one row per offset, with columns `dy` and `dx`."""
    structs_sql = ", ".join(f"struct({dy} AS dy, {dx} AS dx)" for dy, dx in offsets)
    return F.inline(F.expr(f"array({structs_sql})"))
