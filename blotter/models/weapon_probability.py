"""Predict the probability of weapon use from an incident's offence, premise, area and time."""

import warnings

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.analytics.incidents import Incidents
from blotter.errors import NotConvergedWarning
from blotter.functions.codes import weapon_flag_by_code
from blotter.functions.dates import hour_of_day
from blotter.operators.frames import literal_dataframe, union_all
from blotter.sources import filesystem
from blotter.sources.namespace import Namespace
from blotter.sources.scratch import checkpoint

# Only features known at call time: nothing about the weapon, the victim or the outcome.
FEATURES = ["crm_cd", "premis_cd", "area", "watch"]
HOURS_PER_WATCH = 6
HASHED_FEATURES = 2**15
PROBABILITY_MARGIN = 1e-9
MODEL_FOLDER = "weapon_probability_model"


def build_examples(incidents: Incidents) -> DataFrame:
    """Build one labelled example per incident: `dr_no`, `year`, features and `weapon_flag`."""
    watch = (hour_of_day("time_occ") / HOURS_PER_WATCH).cast("int")
    label = weapon_flag_by_code("weapon_used_cd").alias("weapon_flag")
    return incidents.rows.withColumn("watch", watch).select(
        "dr_no", "year", *FEATURES, label
    )


def train_model(
    examples: DataFrame, penalty: float = 1.0, max_steps: int = 1_000
) -> LogisticRegressionModel:
    """Fit a logistic regression with an L2 `penalty` to the output of `build_examples`.

    Identical examples are aggregated and weighted by their count. This yields the same fit and
    bounds the cost of an iteration by the number of distinct feature combinations. Training runs
    until convergence; reaching the safety limit `max_steps` emits a `NotConvergedWarning`.
    """
    # One pseudo-observation per class keeps the fit defined if the data has only one class.
    prior = literal_dataframe(
        examples.sparkSession,
        [(0, 1), (1, 1)],
        schemas.columns(weapon_flag=schemas.INT, count=schemas.BIGINT),
    )
    weighted_df = checkpoint(
        union_all([examples.groupBy(*FEATURES, "weapon_flag").count(), prior])
    )
    estimator = LogisticRegression(
        labelCol="weapon_flag",
        weightCol="count",
        regParam=penalty / weighted_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=max_steps,
    )
    model = estimator.fit(_with_feature_vector(weighted_df))
    if model.summary.totalIterations >= max_steps:
        warnings.warn(
            f"the fit stopped after {max_steps} steps",
            NotConvergedWarning,
            stacklevel=2,
        )
    return model


def save_model_version(model: LogisticRegressionModel, namespace: Namespace) -> str:
    """Save a new model version and return its path. Old versions stay, as scores may cite them."""
    folder = namespace.path(MODEL_FOLDER)
    version_names = filesystem.list_entry_names(namespace.spark, folder, "version-*")
    latest_version = max(
        (int(name.removeprefix("version-")) for name in version_names), default=0
    )
    path = f"{folder}/version-{latest_version + 1}"
    model.save(path)
    return path


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict `probability` for rows from `build_examples`. Features may be null or unseen."""
    probability = vector_to_array(F.col("probability"))[1]
    bounded_probability = (
        probability * (1 - 2 * PROBABILITY_MARGIN) + PROBABILITY_MARGIN
    )
    predictions = model.transform(_with_feature_vector(examples))
    return predictions.select(
        "dr_no", "weapon_flag", bounded_probability.alias("probability")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=FEATURES, outputCol="features"
    )
    return hasher.setCategoricalCols(FEATURES).transform(df)
