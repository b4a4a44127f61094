"""Cluster routes by price level, volatility and booking lead time."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, log

from farelake.functions.money import cents, exact_sum, sample_stddev
from farelake.operators.scaling import coalesce_small_partitions
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import checkpoint

ROUTE_FEATURES = ("log_price", "variation", "mean_lead_days")


def compute_route_features(fares: DataFrame) -> DataFrame:
    """Compute ``ROUTE_FEATURES`` for each route with at least two valid fares."""
    n, price = count("*"), col("cents")
    mean = exact_sum(price).cast("double") / n
    routes = (
        fares.withColumn("cents", cents(col("price_usd")))
        .groupBy(*ROUTE_KEY)
        .agg(
            log(mean / 100).alias("log_price"),
            (sample_stddev(n, exact_sum(price), exact_sum(price, price)) / mean).alias(
                "variation"
            ),
            avg("lead_time_days").alias("mean_lead_days"),
        )
    )
    return routes.filter(col("variation").isNotNull())


def route_segments(
    fares: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each route's features and ``segment``, assigned by k-means on the standardized features."""
    routes = checkpoint(compute_route_features(fares))
    route_count = routes.count()
    if not route_count:
        return routes.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(ROUTE_FEATURES), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=300,
            tol=1e-3,
            solver="row",
            predictionCol="segment",
        ),
    ]
    model = Pipeline(stages=stages).fit(coalesce_small_partitions(routes, route_count))
    return model.transform(routes).select(*ROUTE_KEY, *ROUTE_FEATURES, "segment")
