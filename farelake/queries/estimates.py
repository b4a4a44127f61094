"""Low-cost approximate aggregations over the full fare history."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import sketches
from farelake.plans.marts import store_coverage
from farelake.queries.inputs import facts, read_valid_fares
from farelake.sources.scratch import new_scratch_path
from farelake.sources.tables import read_table


def approx_route_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, typical and high price quantiles for each route."""
    return sketches.route_price_quantiles(facts(spark, data_dir))


def approx_itinerary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and itinerary counts per day, per month and overall from stored daily sketches."""
    return sketches.coverage_by_period(
        store_coverage(
            read_valid_fares(spark, data_dir), new_scratch_path(spark, "coverage")
        )
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter routes that account for at least 0.2% of the collected fares."""
    return sketches.find_heavy_hitter_routes(read_table(spark, data_dir, "raw_fares"))
