"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.demographics import is_identified_customer
from tillbook.functions.measures import money_sum, coalesce_zero, row_count
from tillbook.operators.grouping import aggregate
from tillbook.session import run_jobs_concurrently
from tillbook.workspace import materialize

# Grid cell width in standard deviations. Customers in a cell are aggregated into one weighted training point.
_CELL_WIDTH = 0.05


def segment_customers(
    sales: DataFrame, num_segments: int = 5, num_restarts: int = 4, seed: int = 42
) -> DataFrame:
    """Assign each identified customer to one of ``num_segments`` k-means clusters.

    The features are days since the last purchase, log transaction count and log spend, each
    standardized. Training runs on a weighted grid whose size doesn't grow with the number of customers,
    so multiple restarts are cheap. The model with the lowest training cost is then applied to all customers.
    """
    customer_stats = materialize(
        aggregate(
            sales,
            ["customer_id"],
            last_date=F.max("date"),
            transactions=row_count(),
            spending=coalesce_zero(
                money_sum(F.when(F.col("total_amount") > 0, F.col("total_amount")))
            ),
        )
    )
    latest_date = customer_stats.agg(F.max("last_date")).first()[0]
    recency = F.datediff(F.lit(latest_date).cast("date"), "last_date")
    customers = customer_stats.filter(
        is_identified_customer(F.col("customer_id"))
    ).select("customer_id", recency.alias("recency_days"), "transactions", "spending")

    features = _standardize_features(
        customers, [F.col("recency_days"), F.log("transactions"), F.log1p("spending")]
    )
    model = _fit_best_model(
        customers, features, num_segments, range(seed, seed + num_restarts)
    )
    if model is None:
        return customers.withColumn("segment", F.lit(0))
    return model.transform(
        customers.withColumn("features", array_to_vector(F.array(*features)))
    ).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_best_model(
    customers: DataFrame, features: list[Column], k: int, seeds: range
) -> KMeansModel | None:
    cell = F.struct(*[F.floor(feature / _CELL_WIDTH) for feature in features]).alias(
        "cell"
    )
    cells = aggregate(
        customers,
        [cell],
        features=array_to_vector(F.array(*map(F.avg, features))),
        weight=row_count(),
    )
    points = materialize(cells.sortWithinPartitions("cell").drop("cell"))
    if points.count() < 2:
        return None

    estimators = [
        KMeans(
            k=k,
            seed=seed,
            weightCol="weight",
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
        )
        for seed in seeds
    ]
    models = run_jobs_concurrently(
        customers.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
