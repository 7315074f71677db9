"""Logistic regression on hashed features, shared by the refund and underpayment models."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    split,
    transform,
    xxhash64,
)

from settlebook.workspace import materialize

# Regularization strength: how strongly each weight is shrunk towards 0.
_PRIOR_PRECISION = 20.0
# Hash each feature into this many buckets so that a single collision cannot mask it.
_HASHES_PER_FEATURE = 3
# Digits beyond this precision are nondeterministic because they depend on task completion order.
_PROBABILITY_DIGITS = 4


def log2_bucket(value: Column | str) -> Column:
    """Return ``floor(log2(value))``, or 0 if the value is null or less than 1."""
    return floor(log2(greatest(value, lit(1))))


def category(name: str) -> Column:
    """Encode a column as a single categorical feature, treating null as its own category."""
    return array(concat_ws("=", lit(name), name))


def words(name: str) -> Column:
    """Tokenize a text column into one feature per word."""
    return split(coalesce(name, lit("")), r"[\s\p{Punct}]+")


def steps(name: str) -> Column:
    """Encode a ``log2_bucket`` column as cumulative thresholds, so nearby buckets share most features."""
    return transform(
        sequence(lit(0), name), lambda threshold: concat_ws(">=", lit(name), threshold)
    )


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    encoders: Mapping[str, Callable[[str], Column]],
    width: int = 2**18,
    max_iterations: int = 300,
) -> DataFrame:
    """Fit on ``train_df`` and return ``scoring_df`` with the ``probability`` of the boolean ``label_col``.

    ``encoders`` maps each input column to its feature encoder. All features, including rare ones,
    are hashed into ``width`` buckets; choose about ten times the number of features. If either
    class is missing from the training data, every row gets the smoothed base rate. If the model
    has not converged after ``max_iterations``, it is still used and a warning is issued.
    """
    features = array_distinct(
        concat(*(encode(name) for name, encode in encoders.items()))
    )
    # Collapse duplicate examples into weighted rows to reduce the data scanned per iteration.
    examples_df = materialize(
        train_df.groupBy(*encoders, col(label_col).cast("int").alias("label"))
        .agg(count("*").alias("weight"))
        .sortWithinPartitions(*encoders, "label")
        .select("label", "weight", features.alias("features"))
    )
    counts_df = examples_df.selectExpr(
        "zeroifnull(sum(weight))", "zeroifnull(sum(weight * label))"
    )
    total_count, positive_count = counts_df.first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )

    estimator = LogisticRegression(
        featuresCol="vector", weightCol="weight", maxIter=max_iterations
    )
    model = estimator.fit(
        _hash_features(
            examples_df.unionByName(
                _build_prior_examples(examples_df, positive_count / total_count)
            ),
            width,
        )
    )
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The model of {label_col} has not converged in {max_iterations} iterations",
            stacklevel=2,
        )
    predictions_df = model.transform(
        _hash_features(scoring_df.withColumn("features", features), width)
    )
    probability = F.round(vector_to_array(col("probability"))[1], _PROBABILITY_DIGITS)
    return predictions_df.select(*scoring_df.columns, probability.alias("probability"))


def _build_prior_examples(examples_df: DataFrame, base_rate: float) -> DataFrame:
    """Encode the prior as pseudo-observations in which each feature appears alone at the base rate.

    This shrinks the weights of rare features like a regularization penalty, but converges much
    faster because the optimizer scales features by their frequency.
    """
    label_weights = create_map(
        lit(1),
        lit(_PRIOR_PRECISION / (1 - base_rate)),
        lit(0),
        lit(_PRIOR_PRECISION / base_rate),
    )
    features_df = (
        examples_df.select(explode("features").alias("feature"))
        .distinct()
        .sortWithinPartitions("feature")
    )
    return materialize(
        features_df.select(
            array("feature").alias("features"),
            explode(label_weights).alias("label", "weight"),
        )
    )


def _hash_features(df: DataFrame, width: int) -> DataFrame:
    seeds = lit(list(range(_HASHES_PER_FEATURE)))
    hashes = transform(
        "features",
        lambda feature: transform(seeds, lambda seed: xxhash64(feature, seed)),
    )
    hashing_tf = HashingTF(numFeatures=width, inputCol="features", outputCol="vector")
    return hashing_tf.transform(df.withColumn("features", flatten(hashes)))
