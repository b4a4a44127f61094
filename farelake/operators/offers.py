"""Like-for-like comparisons of offers with the same itinerary, trip class and snapshot date.

All functions take the output of ``models.filter_usable_fares``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from farelake.functions.money import mean_price
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY

COMPARISON_KEY = ("snapshot_date", *ITINERARY_KEY, "trip_class")


def compute_provider_win_rates(fares: DataFrame) -> DataFrame:
    """Compute how often each provider is the cheapest of several (ties included) and its mean markup over the cheapest.

    Offers are first aggregated to each provider's lowest price, so the provider count bounds the window size.
    """
    bids = (
        fares.filter(col("provider") != "")
        .groupBy(*COMPARISON_KEY, "provider")
        .agg(F.min("price_usd").alias("bid"))
    )
    comparison_window = Window.partitionBy(*COMPARISON_KEY)
    competing_bids = bids.select(
        "provider",
        count("*").over(comparison_window).alias("bidders"),
        (col("bid") - F.min("bid").over(comparison_window)).alias("markup"),
    ).filter(col("bidders") > 1)
    wins = count_if(col("markup") == 0)
    return competing_bids.groupBy("provider").agg(
        count("*").alias("contests"),
        wins.alias("wins"),
        (wins / count("*")).alias("win_rate"),
        mean_price("markup").alias("avg_markup_usd"),
    )


def compute_nonstop_premium(fares: DataFrame) -> DataFrame:
    """Compute each route's premium of the cheapest nonstop over the cheapest connection, where both are offered."""
    stops = col("number_of_changes")
    price = col("price_usd")
    premium = F.min(when(stops == 0, price)) - F.min(when(stops > 0, price))
    return (
        fares.filter(stops >= 0)
        .groupBy(*COMPARISON_KEY)
        .agg(premium.alias("premium"))
        .filter(col("premium").isNotNull())
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("comparisons"),
            count_if(col("premium") <= 0).alias("nonstop_cheapest"),
            mean_price("premium").alias("avg_premium_usd"),
        )
    )
