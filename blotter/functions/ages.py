"""Victim age bands."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.codes import UNKNOWN_LABEL
from blotter.functions.columns import ColumnLike, as_column


class AgeBand(NamedTuple):
    """A member of the age dimension. Both bounds are inclusive."""

    key: int
    label: str
    youngest: int
    oldest: int


# Age bands used to group reports.
AGE_BANDS = (
    AgeBand(1, "0-17", 0, 17),
    AgeBand(2, "18-24", 18, 24),
    AgeBand(3, "25-34", 25, 34),
    AgeBand(4, "35-44", 35, 44),
    AgeBand(5, "45-54", 45, 54),
    AgeBand(6, "55-64", 55, 64),
    AgeBand(7, "65+", 65, 200),
)
UNKNOWN_AGE = AgeBand(8, UNKNOWN_LABEL, -1, -1)


def is_known_age(age: ColumnLike) -> Column:
    """Return true if the age falls within a band, and false (never null) otherwise."""
    in_range = as_column(age).between(AGE_BANDS[0].youngest, AGE_BANDS[-1].oldest)
    return F.coalesce(in_range, F.lit(False))


def age_band_key(age: ColumnLike, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Look up the band key for an age, defaulting to the unknown band.

    Indexing a constant array by age avoids a range join and cannot cause row fan-out.
    """
    for lower, upper in pairwise(sorted(bands, key=lambda band: band.youngest)):
        if upper.youngest <= lower.oldest:
            raise ValueError(f"age bands {lower.label} and {upper.label} overlap")
    key_by_age = {
        years: band.key
        for band in bands
        for years in range(band.youngest, band.oldest + 1)
    }
    keys_sql = ", ".join(
        str(key_by_age.get(years, "NULL")) for years in range(max(key_by_age) + 1)
    )
    band_key = F.get(F.expr(f"array({keys_sql})"), age)
    return F.coalesce(band_key, F.lit(UNKNOWN_AGE.key)).cast("bigint")
