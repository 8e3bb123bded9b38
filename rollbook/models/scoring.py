"""Train, save and apply a logistic regression model with numeric features and a boolean label."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.labels import PRODUCT_GROUPS
from rollbook.sources.versioned import VersionedFolder

# One-hot encode the named product groups; all other products form the reference category.
PRODUCT_FEATURES = {
    group: f"product_group = '{group}'" for group in PRODUCT_GROUPS.values()
}

_RIDGE_PENALTY = 0.005


def _assemble_features(features: Mapping[str, str]) -> Column:
    features_sql = ", ".join(
        f"coalesce(double({expr}), 0D)" for expr in features.values()
    )
    return array_to_vector(F.expr(f"array({features_sql})")).alias("features")


def train_model(
    cases: DataFrame, features: Mapping[str, str], label_col: str, path: str
) -> None:
    """Fit a model on the named feature expressions and save it as a new version under ``path``.

    Null features are imputed as 0. If either class is missing, feature effects cannot be learned,
    so the model predicts a constant probability: the base rate with Laplace (add-one) smoothing.
    """
    spark = cases.sparkSession
    positives, negatives = cases.selectExpr(
        f"count_if({label_col})", f"count_if(NOT {label_col})"
    ).first()
    if positives and negatives:
        training_data = cases.select(
            _assemble_features(features), F.expr(f"double({label_col}) AS label")
        )
        training_data = training_data.withColumn("weight", F.lit(1.0))
    else:
        training_data = spark.range(2).select(
            _assemble_features(dict.fromkeys(features, "0")),
            F.expr("double(id) AS label"),
            F.expr(f"1D + if(id = 1, {positives}, {negatives}) AS weight"),
        )
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, weightCol="weight", family="binomial"
    )
    model_store = VersionedFolder(spark, path)
    version = model_store.next_version()
    estimator.fit(training_data).save(model_store.folder(version))
    model_store.finish(
        version, features=dict(features), hits=positives, misses=negatives
    )


def score_cases(cases: DataFrame, features: Mapping[str, str], path: str) -> DataFrame:
    """Add ``score``: the positive-class probability from the latest model saved under ``path``."""
    model_store = VersionedFolder(cases.sparkSession, path)
    metadata = model_store.note()
    if not metadata or list(metadata["features"].items()) != list(features.items()):
        raise ValueError(f"{path} holds no finished model for these features")
    model = LogisticRegressionModel.load(model_store.folder(metadata["version"]))
    predictions = model.transform(cases.select("*", _assemble_features(features)))
    return predictions.select(
        *cases.columns, vector_to_array("probability")[1].alias("score")
    )
