"""K-means over numeric columns, guaranteed to produce no empty clusters."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.errors import NotConvergedWarning
from blotter.session import map_concurrently

Centre = tuple[float, ...]

TOLERANCE = 1e-4


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    weight: str | None = None,
    attempts: int = 1,
    max_steps: int = 1_000,
) -> list[Centre]:
    """Return `k` sorted cluster centres, or fewer only if there are fewer distinct points.

    The best of `attempts` MLlib runs may still have too few centres or an empty cluster. Missing
    centres are replaced with the points farthest from their nearest centre. `points` is scanned
    several times and should be materialized.

    A run converges when no centre moves by more than `TOLERANCE`. `max_steps` is only a safety
    limit, and reaching it emits a `NotConvergedWarning`.
    """
    centres = _fitted_centres(points, features, k, weight, attempts, max_steps)
    while centres:
        centres.sort()
        assignments = assign_to_centres(points, features, centres)
        max_errors = dict(assignments.groupBy("cluster").max("squared_error").collect())
        centres = [centres[cluster] for cluster in sorted(max_errors)]
        if len(centres) == k or not any(max_errors.values()):
            break
        centres += _farthest_points(assignments, features, k - len(centres))
    return centres


def assign_to_centres(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> DataFrame:
    """Add the nearest centre's index as `cluster` and its squared distance as `squared_error`.

    Ties go to the lowest index. The centres are inlined as literals in the generated code.
    """

    def build_distance_sql(centre: Centre) -> str:
        deltas = [f"({name} - ({value!r}D))" for name, value in zip(features, centre)]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
        "array<double>"
    )
    return points.withColumn("_distances", distances).selectExpr(
        *points.columns,
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
        "array_min(_distances) AS squared_error",
    )


def _fitted_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    weight: str | None,
    attempts: int,
    max_steps: int,
) -> list[Centre]:
    if points.isEmpty():
        return []
    weighted_df = points.withColumn("_weight", F.col(weight) if weight else F.lit(1))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_df
    )
    # The default solver works on blocks of rows and fails if it starts with fewer than k centres.
    estimators = [
        KMeans(
            k=k,
            weightCol="_weight",
            maxIter=max_steps,
            tol=TOLERANCE,
            solver="row",
            seed=seed,
        )
        for seed in range(attempts)
    ]
    models = map_concurrently(
        points.sparkSession, estimators, lambda estimator: estimator.fit(vectors)
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_steps:
        warnings.warn(
            f"k-means stopped after {max_steps} steps",
            NotConvergedWarning,
            stacklevel=3,
        )
    return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]


def _farthest_points(
    assignments: DataFrame, features: Sequence[str], count: int
) -> list[Centre]:
    candidates = (
        assignments.where("squared_error > 0")
        .select(*features, "squared_error")
        .distinct()
    )
    return [
        row[:-1]
        for row in candidates.orderBy(F.desc("squared_error"), *features).take(count)
    ]
