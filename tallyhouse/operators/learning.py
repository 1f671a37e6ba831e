"""MLlib clustering and scoring that handles empty inputs, constant features and single-class labels."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.sources.scratch import ScratchScope

# This many buckets per category keeps hash collisions rare.
_HASH_BUCKETS_PER_CATEGORY = 32
# L2 penalty, divided by the row count: it stabilises small training sets and fades on large ones.
_REGULARIZATION_ROWS = 3.0


class IterationLimitReached(RuntimeWarning):
    """Training hit the iteration limit, so the model may not have converged."""


class StoppingCriteria(NamedTuple):
    """Training stops once an update is smaller than ``tolerance``, or after ``max_iterations``."""

    tolerance: float
    max_iterations: int = 300

    def report(self, model_name: str, iterations: int) -> None:
        if iterations >= self.max_iterations:
            message = (
                f"{model_name} stopped at its limit of {self.max_iterations} iterations"
            )
            warnings.warn(message, IterationLimitReached, stacklevel=3)


def standardize_features(df: DataFrame, features: Sequence[Column]) -> Column:
    """Return a vector of feature z-scores over ``df``, using 0 for nulls and constant features."""
    stats = [struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features]
    z_scores = [
        coalesce((x - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, df.agg(*stats).first(), strict=True)
    ]
    return array_to_vector(array(*z_scores))


def with_kmeans_cluster(
    df: DataFrame,
    features: Sequence[Column],
    num_clusters: int,
    output_col: str,
    seed: int = 0,
    stopping: StoppingCriteria = StoppingCriteria(tolerance=1e-4),
) -> DataFrame:
    """Add each row's k-means cluster over the standardised features as ``output_col``."""
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    features_df = df.withColumn("_point", standardize_features(df, features))
    kmeans = KMeans(
        featuresCol="_point", predictionCol=output_col, k=num_clusters, seed=seed
    )
    model = (
        kmeans.setMaxIter(stopping.max_iterations)
        .setTol(stopping.tolerance)
        .fit(features_df)
    )
    stopping.report("k-means", model.summary.numIter)
    return model.transform(features_df).drop("_point")


def with_logistic_score(
    df: DataFrame,
    is_train: Column,
    numeric_features: Sequence[Column],
    categorical_cols: Sequence[str] = (),
    stopping: StoppingCriteria = StoppingCriteria(tolerance=1e-6),
) -> DataFrame:
    """Add ``score``, the logistic regression probability that ``label`` is 1.

    The model and feature scaling are fitted only on rows matching ``is_train``. Categorical
    features are hashed, so they need no vocabulary, and null or unseen values contribute nothing.
    """
    train_df = df.where(is_train)
    train_count, positive_count, *cardinalities = train_df.agg(
        count("*"),
        count_if(col("label") == 1),
        *map(approx_count_distinct, categorical_cols),
    ).first()
    if positive_count in (0, train_count):
        return df.withColumn("score", lit((positive_count + 1) / (train_count + 2)))
    features_df = df.withColumn(
        "_features", standardize_features(train_df, numeric_features)
    )
    if categorical_cols:
        hasher = FeatureHasher(
            numFeatures=1
            << (_HASH_BUCKETS_PER_CATEGORY * sum(cardinalities)).bit_length(),
            inputCols=list(categorical_cols),
            categoricalCols=list(categorical_cols),
            outputCol="_categories",
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_categories"], outputCol="_features"
        )
        hashed_df = hasher.transform(
            features_df.withColumnRenamed("_features", "_numbers")
        )
        features_df = assembler.transform(hashed_df)
    estimator = LogisticRegression(
        featuresCol="_features",
        regParam=_REGULARIZATION_ROWS / train_count,
        standardization=False,
        maxIter=stopping.max_iterations,
        tol=stopping.tolerance,
    )
    # A fitted model references its session, which is not serializable once it has observed
    # metrics. Saving and reloading the model keeps only its coefficients.
    with ScratchScope(df.sparkSession) as scratch:
        model_path = scratch.new_folder()
        model = estimator.fit(features_df.where(is_train))
        stopping.report("logistic regression", model.summary.totalIterations)
        model.save(model_path)
        scored_df = LogisticRegressionModel.load(model_path).transform(features_df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
