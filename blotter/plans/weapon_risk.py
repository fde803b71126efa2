"""Jobs that analyze weapon involvement in the raw table."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.analytics import weapons
from blotter.models import weapon_probability
from blotter.plans.inputs import raw_incidents
from blotter.sources.namespace import Namespace
from blotter.sources.scratch import materialize


def weapon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the description-based and code-based weapon flags to each incident."""
    return weapons.with_weapon_flags(raw_incidents(spark, data_dir))


def volume_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep incidents whose premise and division both have enough volume for reliable rates."""
    return weapons.filter_high_volume_incidents(raw_incidents(spark, data_dir))


def weapon_intensity_exploration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare premises by volume and weapon risk, and write the reliable subset for charting."""
    namespace = Namespace.at(spark, target)
    premises = weapons.premise_intensity(raw_incidents(spark, data_dir))
    premises = namespace.write("premise_intensity", premises)
    namespace.write("premise_intensity_chart", premises.where("reliable"))
    return premises


def weapon_risk_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write weapon risk by premise and division, plus a high-volume subset for the dashboard."""
    namespace = Namespace.at(spark, target)
    report = namespace.write(
        "weapon_risk", weapons.risk_report(raw_incidents(spark, data_dir))
    )
    namespace.write(
        "weapon_risk_dashboard", report.where("premise_kept AND division_kept")
    )
    return report


def weapon_rate_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weapon rates across divisions using both weapon flags."""
    return weapons.division_rates(raw_incidents(spark, data_dir))


def weapon_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of each premise type's weapon rate across high-volume divisions."""
    return weapons.rate_spread(raw_incidents(spark, data_dir))


def top_risk_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three high-volume premise types with the highest weapon rate."""
    return weapons.top_risk_premises(raw_incidents(spark, data_dir))


def weapon_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which local weapon rates differ significantly from the premise's citywide rate."""
    return weapons.rate_intervals(raw_incidents(spark, data_dir))


def premise_adjusted_weapon_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each division's weapon rate adjusted for its premise mix."""
    return weapons.premise_adjusted_rates(raw_incidents(spark, data_dir))


def weapon_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each division's yearly weapon rate change into premise mix and rate effects."""
    return weapons.rate_shift(raw_incidents(spark, data_dir))


def weapon_probability_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_scored_year: int = 2025,
) -> DataFrame:
    """Train and save a weapon model on years before `first_scored_year`, then score the rest."""
    examples = materialize(
        weapon_probability.build_examples(raw_incidents(spark, data_dir))
    )
    is_scoring_year = F.col("year") >= first_scored_year
    model = weapon_probability.train_model(examples.where(~is_scoring_year))
    path = weapon_probability.save_model_version(model, Namespace.at(spark, target))
    return weapon_probability.score(
        LogisticRegressionModel.load(path), examples.where(is_scoring_year)
    )
