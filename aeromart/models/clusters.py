"""K-means clustering of passengers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import mean_of
from aeromart.plans.facts import distinct_segments_with_ticket, ticket_holders
from aeromart.session import run_concurrently
from aeromart.sources import ScratchTable, Source, materialize, open_tables

# Width, in standard deviations, of the grid cells used to bin passengers for training.
_CELL_WIDTH = 0.1

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3, 4)


def passenger_clusters(
    spark: SparkSession, source: Source, n_clusters: int = 5
) -> DataFrame:
    """Assign each passenger with flights a `cluster` by segment count, mean fare and Business share.

    The first two features are log-transformed, and all three are standardized. K-means is fitted
    on grid cells weighted by passenger count, since the number of cells barely grows with the data.
    Each passenger is then assigned a cluster using their own features.
    """
    tables = open_tables(spark, source)
    paid_amount = F.when(F.col("amount") > 0, F.col("amount"))
    passengers = materialize(
        distinct_segments_with_ticket(
            tables, ticket_holders(tables), "fare_conditions", "amount"
        )
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("segments"),
            F.coalesce(
                mean_of(F.sum(paid_amount), F.count(paid_amount)), F.lit(0.0)
            ).alias("avg_amount"),
            F.avg((F.col("fare_conditions") == "Business").cast("int")).alias(
                "business_share"
            ),
        ),
        "passenger-traits",
    )
    if passengers.isEmpty():
        return passengers.withColumn("cluster", F.lit(0))

    feature_cols = [F.log("segments"), F.log1p("avg_amount"), F.col("business_share")]
    scaled_cols = _standardize_features(passengers, feature_cols)
    cell_keys = [
        F.floor(col / _CELL_WIDTH).alias(f"axis_{index}")
        for index, col in enumerate(scaled_cols)
    ]
    cells = passengers.groupBy(cell_keys).agg(
        array_to_vector(F.array(*map(F.avg, scaled_cols))).alias("features"),
        F.count("*").alias("weight"),
    )
    with ScratchTable(cells, "training-cells") as cells:
        model = _fit_best_kmeans(cells, n_clusters)
    feature_vector = array_to_vector(F.array(*scaled_cols))
    return model.transform(passengers.withColumn("features", feature_vector)).drop(
        "features"
    )


def _fit_best_kmeans(cells: DataFrame, n_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, weightCol="weight", predictionCol="cluster"
        ).fit(cells)

    models = run_concurrently(cells.sparkSession, fit, _SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost)


def _standardize_features(df: DataFrame, feature_cols: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`; constant features become 0."""
    stats_exprs = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in feature_cols
    ]
    return [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            feature_cols, df.agg(*stats_exprs).first()
        )
    ]
