"""Logistic regression on categorical features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.storage.scratch import checkpoint


def with_class_probabilities(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: list[str],
    classes: int,
    num_features: int = 1024,
    max_iterations: int = 25,
) -> DataFrame:
    """Fit on ``train_df`` and add class probabilities to ``df`` as ``chances``.

    ``feature_cols`` names string columns of both inputs. ``train_df`` also has a ``label`` from 0
    to ``classes`` - 1. Duplicate examples are aggregated into one weighted row, so training
    iterates over distinct feature combinations regardless of the row count. ``chances`` is null
    if ``train_df`` is empty.
    """
    counts_df = train_df.groupBy(*feature_cols, "label").agg(
        F.count("*").alias("weight")
    )
    weighted_df = checkpoint(counts_df)
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return df.withColumn("chances", F.lit(None).cast("array<double>"))

    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=feature_cols, outputCol="vector"
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        maxIter=max_iterations,
        tol=1e-4,
        # A standard normal prior on each coefficient, so regularisation weakens with more data.
        regParam=1 / total_weight,
        standardization=False,
        fitIntercept=False,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    model = estimator.fit(
        hasher.transform(weighted_df).withMetadata("label", label_metadata)
    )
    scored_df = model.transform(hasher.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array(F.col("probability")).alias("chances")
    )
