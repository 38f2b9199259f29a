"""Data-driven alternatives to the scoring rules: k-means clusters and fitted sub-score weights."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    struct,
    var_pop,
)

from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import small_table
from holdfast.warehouse.rules import FACTORS, SEGMENTS
from holdfast.warehouse.scoring import SUB_SCORES

NUM_CLUSTERS = len(SEGMENTS)

# L2 penalty: the objective is the mean log loss plus this times the sum of squared weights.
WEIGHT_PENALTY = 0.0005

_NUM_INITIALIZATIONS = 5
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 0.02

_log = logging.getLogger(__name__)


def cluster_customers(scores: DataFrame) -> DataFrame:
    """Cluster customers into four groups using k-means on their unscaled sub-scores.

    k-means can converge to a local minimum, so it is retried with new seeds if it finds too few
    clusters or the fixed segments have a lower within-cluster sum of squares.
    Clusters are numbered by the churn score of their centroid, lowest risk first.
    """
    points = materialize(
        scores.select("user_id", "segment", *SUB_SCORES).dropna(subset=list(SUB_SCORES))
    ).withColumn("features", array_to_vector(array(*SUB_SCORES)))
    if points.isEmpty():
        schema = (
            "user_id string, segment string, cluster_id int, squared_distance double"
        )
        return small_table(scores.sparkSession, [], schema)

    segment_stats, best_run = run_concurrently(
        scores.sparkSession,
        lambda: _compute_cluster_stats(points, "segment"),
        lambda: _k_means(points, 0),
    )
    for seed in range(1, _NUM_INITIALIZATIONS):
        if len(best_run[1]) == NUM_CLUSTERS and _total_scatter(
            best_run[1]
        ) <= _total_scatter(segment_stats):
            break
        best_run = min(
            best_run,
            _k_means(points, seed),
            key=lambda run: (-len(run[1]), _total_scatter(run[1])),
        )
    assignments, cluster_stats = best_run
    if len(cluster_stats) < NUM_CLUSTERS or _total_scatter(
        cluster_stats
    ) > _total_scatter(segment_stats):
        _log.warning(
            "%d starts gave no %d clusters tighter than the segments",
            _NUM_INITIALIZATIONS,
            NUM_CLUSTERS,
        )

    cluster_stats.sort(
        key=lambda row: sum(f.weight_percent * row.centre[f.score] for f in FACTORS)
    )
    centroids = small_table(
        scores.sparkSession,
        [
            (row.prediction, cluster_id, list(row.centre))
            for cluster_id, row in enumerate(cluster_stats)
        ],
        "prediction int, cluster_id int, centre array<double>",
    )
    squared_distance = sum(
        (col(score) - col("centre")[i]) ** 2 for i, score in enumerate(SUB_SCORES)
    )
    return assignments.join(broadcast(centroids), "prediction").select(
        "user_id", "segment", "cluster_id", squared_distance.alias("squared_distance")
    )


def _k_means(points: DataFrame, seed: int) -> tuple[DataFrame, list[Row]]:
    k_means = KMeans(
        k=NUM_CLUSTERS,
        seed=seed,
        initSteps=2 + seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    model = k_means.fit(points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        _log.warning("k-means had not settled after %d iterations", _MAX_ITERATIONS)
    assignments = model.transform(points)
    return assignments, _compute_cluster_stats(assignments, "prediction")


def _compute_cluster_stats(points: DataFrame, group_col: str) -> list[Row]:
    """Return each group's centroid (``centre``) and within-cluster sum of squares (``scatter``).

    The result is collected to the driver, so ``group_col`` must have low cardinality.
    """
    centroid = struct(*[avg(score).alias(score) for score in SUB_SCORES])
    sum_of_squares = sum(var_pop(score) for score in SUB_SCORES) * count("*")
    return (
        points.groupBy(group_col)
        .agg(centroid.alias("centre"), sum_of_squares.alias("scatter"))
        .collect()
    )


def _total_scatter(groups: list[Row]) -> float:
    return sum(group.scatter for group in groups)


def fit_weights(outcomes: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``lapsed`` on the four sub-scores, each scaled to 0..1.

    Return an empty DataFrame unless both lapsed and retained customers are present.
    """
    training = outcomes.select("lapsed", *SUB_SCORES).dropna()
    user_count, lapsed_count = training.agg(count("*"), count_if("lapsed")).first()
    terms = []
    if 0 < lapsed_count < user_count:
        regression = LogisticRegression(
            regParam=2 * WEIGHT_PENALTY,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-9,
        )
        model = regression.fit(
            training.select(
                col("lapsed").cast("double").alias("label"),
                array_to_vector(array(*[col(s) / 100 for s in SUB_SCORES])).alias(
                    "features"
                ),
            )
        )
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            _log.warning(
                "the weights had not settled after %d iterations", _MAX_ITERATIONS
            )
        names = ["intercept", *(factor.name for factor in FACTORS)]
        values = [model.intercept, *model.coefficients]
        terms = [
            (name, float(value), user_count)
            for name, value in zip(names, values, strict=True)
        ]
    schema = "term string, coefficient double, training_users bigint"
    return small_table(outcomes.sparkSession, terms, schema)
