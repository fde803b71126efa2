"""Jobs that look up fact rows in the stored star schema without a full table scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.frames import union_all
from blotter.session import map_concurrently
from blotter.sources.inputs import read_feed
from blotter.sources.namespace import Namespace
from blotter.warehouse import lookup
from blotter.warehouse.star import Star

SELECTIONS = {
    "offence": {"crm_cd": [-1]},
    "premise": {"premis_desc": ["TRAM CAR"]},
    "weapon": {"weapon_desc": ["SPOKEN MENACE"]},
    "status": {"status": ["YR"]},
    "age": {"age_group_key": [7]},
    "combined": {"premis_desc": ["FOOTPATH", "INFIRMARY"], "age_group_key": [2]},
}


def report_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table organized by report number, then look up the reports in the feed."""
    namespace = Namespace.at(spark, target)
    lookup.store_by_report_number(Star.from_inputs(spark, data_dir).fact, namespace)
    return lookup.look_up_reports(namespace, read_feed(spark, data_dir))


def dashboard_drill_through(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selections: dict[str, lookup.Selection] = SELECTIONS,
) -> DataFrame:
    """Write the fact table optimized for coded key filters, then return each selection's rows."""
    star = Star.from_inputs(spark, data_dir)
    namespace = Namespace.at(spark, target)
    lookup.store_for_drill_through(star.fact, namespace)

    def query_selection(name: str) -> DataFrame:
        fact_df = lookup.drill_through(namespace, star.dimensions, selections[name])
        return fact_df.select(F.lit(name).alias("selection"), "*")

    return union_all(map_concurrently(spark, selections, query_selection).values())
