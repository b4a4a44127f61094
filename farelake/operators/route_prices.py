"""Route-level price statistics: booking windows, seasonality, volatility and outliers.

All ``fares`` arguments are the output of ``models.filter_usable_fares``.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trunc, try_divide, unix_date, when

from farelake.functions.dates import lead_time_bucket
from farelake.functions.money import (
    MONEY_TYPE,
    cents,
    co_moment,
    exact_sum,
    rounded_mean,
    sample_stddev,
)
from farelake.operators.scaling import materialize_lookup, null_safe_join
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY

MARKET_KEY = (*ROUTE_KEY, "trip_class")


def find_best_booking_window(fares: DataFrame) -> DataFrame:
    """Find each route's lead-time bucket with the lowest mean price (shortest on a tie) and its saving vs. the route mean."""
    lead_time = col("lead_time_days")
    bucket_stats = (
        fares.filter(lead_time >= 0)
        .groupBy(*ROUTE_KEY, lead_time_bucket(lead_time).alias("bucket"))
        .agg(
            F.sum("price_usd").alias("total"),
            count("*").alias("n"),
            F.min(lead_time).alias("lead"),
        )
    )
    sort_key = struct(
        rounded_mean(col("total"), col("n")).alias("mean"), "lead", "bucket", "n"
    )
    route_stats = bucket_stats.groupBy(*ROUTE_KEY).agg(
        F.min(sort_key).alias("best"),
        count("*").cast("int").alias("buckets"),
        rounded_mean(F.sum("total"), F.sum("n")).alias("route_avg_usd"),
    )
    return route_stats.select(
        *ROUTE_KEY,
        col("best.bucket").alias("best_bucket"),
        col("best.mean").alias("best_avg_usd"),
        col("best.n").alias("samples"),
        "buckets",
        "route_avg_usd",
        (col("route_avg_usd") - col("best.mean")).cast(MONEY_TYPE).alias("saving_usd"),
    )


def lead_time_slopes(fares: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on lead time for each route with at least two distinct lead times."""
    n = count("*")
    lead_time = col("lead_time_days")
    price = col("cents")
    sum_lead_time = exact_sum(lead_time)
    sum_price = exact_sum(price)
    route_stats = (
        fares.withColumn("cents", cents(col("price_usd")))
        .groupBy(*ROUTE_KEY)
        .agg(
            n.alias("n"),
            (sum_lead_time.cast("double") / n).alias("mean_lead"),
            (sum_price.cast("double") / n).alias("mean_price"),
            co_moment(
                n, sum_lead_time, sum_lead_time, exact_sum(lead_time, lead_time)
            ).alias("lead_spread"),
            co_moment(n, sum_price, sum_price, exact_sum(price, price)).alias(
                "price_spread"
            ),
            co_moment(n, sum_lead_time, sum_price, exact_sum(lead_time, price)).alias(
                "joint_spread"
            ),
        )
        .filter(col("lead_spread") > 0)
    )
    slope = col("joint_spread") / col("lead_spread")
    return route_stats.select(
        *ROUTE_KEY,
        "n",
        _zero_if_negligible(slope / 100).alias("slope_usd_per_day"),
        _zero_if_negligible((col("mean_price") - slope * col("mean_lead")) / 100).alias(
            "intercept_usd"
        ),
        _zero_if_negligible(slope * try_divide("joint_spread", "price_spread")).alias(
            "r_squared"
        ),
    )


def rolling_volatility(fares: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the rolling mean and sample standard deviation of each route's prices over ``window_days`` calendar days.

    Fares are pre-aggregated to exact daily sums, so the window holds one row per day rather than one per fare.
    """
    price = col("cents")
    daily_sums = (
        fares.withColumn("cents", cents(col("price_usd")))
        .groupBy(*ROUTE_KEY, "snapshot_date")
        .agg(
            count("*").alias("n"),
            exact_sum(price).alias("total"),
            exact_sum(price, price).alias("squares"),
        )
    )
    rolling_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = daily_sums.select(
        *ROUTE_KEY,
        "snapshot_date",
        count("*").over(rolling_window).cast("int").alias("observed_days"),
        *(
            F.sum(name).over(rolling_window).alias(name)
            for name in ("n", "total", "squares")
        ),
    )
    n, total = col("n"), col("total")
    return rolling_sums.select(
        *ROUTE_KEY,
        "snapshot_date",
        "n",
        "observed_days",
        (total.cast("double") / (100 * n)).alias("moving_avg_usd"),
        (sample_stddev(n, total, col("squares")) / 100).alias("moving_stddev_usd"),
    )


def price_counts(fares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``fares`` per group and price."""
    return fares.groupBy(*keys, "price_usd").agg(count("*").alias("fares"))


def exact_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size ``n`` and exact ``median`` from the output of ``price_counts``.

    The window holds a group's distinct prices rather than its fares, so the price range bounds its size.
    Spark's ``median`` would buffer all the values in a single in-memory map.
    """
    price_window = Window.partitionBy(*keys).orderBy("price_usd")
    cumulative_counts = counts.select(
        "*",
        F.sum("fares")
        .over(price_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("up_to"),
        F.sum("fares")
        .over(
            price_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("n"),
    )
    count_below = col("up_to") - col("fares")
    middle_prices = cumulative_counts.filter(
        (2 * count_below <= col("n")) & (2 * col("up_to") >= col("n"))
    )
    median = ((F.min("price_usd") + F.max("price_usd")) / 2).cast("decimal(11,3)")
    return middle_prices.groupBy(*keys).agg(
        F.max("n").alias("n"), median.alias("median")
    )


def departure_seasonality(fares: DataFrame) -> DataFrame:
    """Compute the median price per route and departure month, and its ratio to the route's overall median."""
    route_month_key = (*ROUTE_KEY, "depart_month")
    monthly_counts = price_counts(
        fares.withColumn("depart_month", trunc("depart_date", "month")), route_month_key
    )
    route_counts = monthly_counts.groupBy(*ROUTE_KEY, "price_usd").agg(
        F.sum("fares").alias("fares")
    )
    route_medians = exact_medians(route_counts, ROUTE_KEY).select(
        *ROUTE_KEY, col("median").cast("double").alias("usual")
    )
    median = col("median").cast("double")
    return (
        exact_medians(monthly_counts, route_month_key)
        .join(route_medians, list(ROUTE_KEY))
        .select(
            *route_month_key,
            "n",
            median.alias("median_price_usd"),
            (median / col("usual")).alias("season_index"),
        )
    )


def price_outliers(fares: DataFrame, factor: Decimal = Decimal(4)) -> DataFrame:
    """Return the fares that are more than ``factor`` times above or below the median for their route and class."""
    medians = materialize_lookup(
        exact_medians(price_counts(fares, MARKET_KEY), MARKET_KEY)
    )
    price = col("price_usd")
    median = col("median")
    outlier_side = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        null_safe_join(fares, medians, MARKET_KEY)
        .filter(outlier_side.isNotNull())
        .select(
            "snapshot_date",
            *ITINERARY_KEY,
            "trip_class",
            col("provider").alias("gate"),
            "price_usd",
            median.alias("median_price_usd"),
            outlier_side.alias("side"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)
