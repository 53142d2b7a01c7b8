"""Shared model helpers: logistic regression on categorical features and per-group corrections."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions import named
from aeromart.sources import ScratchTable

# By default, models train on flights scheduled before this date and score the rest.
TRAINING_CUTOFF = date(2024, 2, 15)

_HASHED_FEATURES = 2**14


def with_probability(
    df: DataFrame, history: DataFrame, label: str, features: Mapping[str, Column]
) -> DataFrame:
    """Fit a logistic regression on `history` and add the predicted `probability` of `label` to `df`.

    String features are categorical; numeric features should be low-cardinality and close to 0.
    `history` is pre-aggregated by features and label, so the optimizer iterates over weighted
    groups instead of individual rows. Unseen categories have no effect.
    """
    group_counts = history.groupBy(
        *named(features), F.col(label).cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    with ScratchTable(group_counts, "training-cells") as group_counts:
        weighted_label_sum = F.sum(F.col("label") * F.col("count"))
        n_total, n_positive = (
            group_counts.agg(F.sum("count"), weighted_label_sum).fillna(0).first()
        )
        if n_positive in (0, n_total):
            return df.withColumn("probability", F.lit((n_positive + 1) / (n_total + 2)))
        # This L2 penalty equals a standard normal prior on each weight for any training set size.
        model = LogisticRegression(
            weightCol="count",
            regParam=1 / n_total,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ).fit(hasher.transform(group_counts))
    scored = model.transform(hasher.transform(df.withColumns(dict(features))))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def apply_correction_factors(
    df: DataFrame, factors: DataFrame, estimate_col: str
) -> DataFrame:
    """Multiply `estimate_col` by its group's factor, leaving groups without a factor unchanged."""
    join_keys = [name for name in factors.columns if name != "factor"]
    adjusted = F.col(estimate_col) * F.coalesce("factor", F.lit(1.0))
    return (
        df.join(factors, join_keys, "left")
        .withColumn(estimate_col, adjusted)
        .drop("factor")
    )
