"""Segment loans by arrears behaviour so each segment can have its own collection strategy."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import side_by_side
from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.plans.episodes.spells import delinquency_episodes
from rollbook.sources.book import Source
from rollbook.sources.tables import materialize

# Each feature is scaled to [0, 1], capped at the value above which collection treatment is the same.
SEGMENT_FEATURES = {
    "frequency": "least(count(*), 4) / 4",
    "duration": "least(sum(observed_days), 90) / 90",
    "depth": "least(max(max_dpd), 180) / 180",
}


def arrears_behaviour_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, attempts: int = 4
) -> DataFrame:
    """Return the arrears frequency, duration, depth and k-means segment of each ever-overdue loan.

    There are at most 4 x 90 x 180 distinct feature vectors. Clustering runs on those, weighted by
    loan count, so its cost is bounded regardless of book size. The lowest-cost model from
    ``attempts`` random initializations is used.
    """
    features = (
        delinquency_episodes(spark, source)
        .groupBy(*LOAN_KEY)
        .agg(*alias_columns(**SEGMENT_FEATURES))
    )
    loans = materialize(features, "traits")
    # Sort in a single partition so seeded initialization does not depend on input partitioning.
    point_counts = (
        loans.groupBy(*SEGMENT_FEATURES)
        .agg(*alias_columns(weight="count(*)"))
        .repartition(1)
    )
    points = materialize(point_counts.sortWithinPartitions(*SEGMENT_FEATURES), "points")
    segments = min(segments, points.count())
    if segments <= 1:
        return loans.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(F.array(*SEGMENT_FEATURES))

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=segments, initMode="random", seed=seed, maxIter=100, weightCol="weight"
        )
        return estimator.setPredictionCol("segment").fit(
            points.withColumn("features", feature_vector)
        )

    best_model = min(
        side_by_side(spark, fit_kmeans, range(attempts)),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(loans.withColumn("features", feature_vector)).drop(
        "features"
    )
