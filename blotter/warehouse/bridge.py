"""Bridge table for the many-to-many relationship between facts and offences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import distinct_offence_codes
from blotter.operators.joins import with_dimension_key
from blotter.warehouse.dimensions import CRIME
from blotter.warehouse.star import Star

BRIDGE_TABLE = "bridge_offence"


def build_offence_bridge(star: Star) -> DataFrame:
    """Return one row per fact with a `dr_no` and distinct offence in its four code columns.

    The fact's `crime_key` references only the primary offence; the bridge lets a filter on the
    offence dimension match secondary offences too. A fact's rows are numbered by `position`, and
    their `weight` sums to 1, so aggregating over offences counts each incident once. A code with no
    matching dimension member gets a null key.
    """
    fact_codes = star.fact.where("dr_no IS NOT NULL").select(
        "dr_no", distinct_offence_codes().alias("codes")
    )
    offences = fact_codes.select("*", F.posexplode("codes").alias("index", CRIME.code))
    keyed_offences = with_dimension_key(
        offences, star.dimensions[CRIME], CRIME.natural_key, CRIME.key
    )
    return keyed_offences.selectExpr(
        "dr_no",
        "index + 1 AS position",
        CRIME.code,
        CRIME.key,
        "1 / size(codes) AS weight",
    )
