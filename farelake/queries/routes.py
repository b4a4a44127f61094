"""Analytics and ML queries for routes and providers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.ml import segments, seller_effects
from farelake.ml.expected_price import PriceModel
from farelake.operators import connections, offers, route_prices
from farelake.queries.inputs import TRAINING_CUTOFF, read_valid_fares
from farelake.queries.sql_terms import (
    LEAD_TIME_BUCKET_EXPR,
    VALID_FARES_CTE,
    rounded_mean_expr,
)
from farelake.schemas import ITINERARY_KEY


def best_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's cheapest lead-time bucket and its saving relative to the route average."""
    return route_prices.find_best_booking_window(read_valid_fares(spark, data_dir))


BEST_BOOKING_WINDOW_SQL = f"""
WITH {VALID_FARES_CTE},
ahead AS (SELECT * FROM usable WHERE lead_time_days >= 0),
by_bucket AS (
    SELECT origin, dest, {LEAD_TIME_BUCKET_EXPR} AS best_bucket, {rounded_mean_expr()} AS best_avg_usd, count(*) AS samples
    FROM ahead GROUP BY ALL
),
by_route AS (
    SELECT origin, dest, count(DISTINCT {LEAD_TIME_BUCKET_EXPR})::INTEGER AS buckets, {rounded_mean_expr()} AS route_avg_usd
    FROM ahead GROUP BY ALL
)
SELECT *, (route_avg_usd - best_avg_usd)::DECIMAL(10, 2) AS saving_usd
FROM by_bucket JOIN by_route USING (origin, dest)
QUALIFY row_number() OVER (
    PARTITION BY origin, dest ORDER BY best_avg_usd, list_position(['0-6', '7-13', '14-29', '30+'], best_bucket)
) = 1
"""


def route_lead_time_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on lead time in days for each route."""
    return route_prices.lead_time_slopes(read_valid_fares(spark, data_dir))


ROUTE_LEAD_TIME_SLOPES_SQL = f"""
WITH {VALID_FARES_CTE},
lines AS (
    SELECT origin, dest, count(*) AS n, regr_slope(price_usd, lead_time_days) AS slope,
           regr_intercept(price_usd, lead_time_days) AS intercept,
           CASE WHEN min(price_usd) < max(price_usd) THEN corr(price_usd, lead_time_days) ** 2 END AS fit
    FROM usable GROUP BY ALL HAVING min(lead_time_days) < max(lead_time_days)
)
SELECT origin, dest, n, if(abs(slope) < 1e-9, 0, slope) AS slope_usd_per_day,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept_usd, if(fit < 1e-9, 0, fit) AS r_squared
FROM lines
"""


def rolling_route_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day rolling average and standard deviation of price per route."""
    return route_prices.rolling_volatility(read_valid_fares(spark, data_dir))


ROLLING_ROUTE_VOLATILITY_SQL = f"""
WITH {VALID_FARES_CTE},
days AS (SELECT DISTINCT origin, dest, snapshot_date FROM usable)
SELECT origin, dest, d.snapshot_date, count(*) AS n, count(DISTINCT u.snapshot_date)::INTEGER AS observed_days,
       avg(price_usd) AS moving_avg_usd, stddev_samp(price_usd * 100) / 100 AS moving_stddev_usd
FROM days d JOIN usable u USING (origin, dest) WHERE d.snapshot_date - u.snapshot_date BETWEEN 0 AND 6
GROUP BY ALL
"""


def departure_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price and seasonal index per route and departure month."""
    return route_prices.departure_seasonality(read_valid_fares(spark, data_dir))


DEPARTURE_SEASONALITY_SQL = f"""
WITH {VALID_FARES_CTE},
routes AS (SELECT origin, dest, median(price_usd::DOUBLE) AS usual FROM usable GROUP BY ALL)
SELECT origin, dest, date_trunc('month', depart_date)::DATE AS depart_month, count(*) AS n,
       median(price_usd::DOUBLE) AS median_price_usd, median_price_usd / any_value(usual) AS season_index
FROM usable JOIN routes USING (origin, dest) GROUP BY 1, 2, 3
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares above four times, or below a quarter of, the median for their route and trip class."""
    return route_prices.price_outliers(read_valid_fares(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {VALID_FARES_CTE}
SELECT snapshot_date, origin, dest, depart_date, trip_class, provider AS gate, price_usd,
       median(price_usd::DECIMAL(11, 3)) OVER (PARTITION BY origin, dest, trip_class) AS median_price_usd,
       CASE WHEN price_usd > 4 * median_price_usd THEN 'high'
            WHEN 4 * price_usd < median_price_usd THEN 'low' END AS side
FROM usable QUALIFY side IS NOT NULL
"""


def provider_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each provider has the lowest price, and its average markup over the lowest price."""
    return offers.compute_provider_win_rates(read_valid_fares(spark, data_dir))


PROVIDER_WIN_RATES_SQL = f"""
WITH {VALID_FARES_CTE},
bids AS (
    SELECT provider, min(price_usd) - min(min(price_usd)) OVER contest AS markup
    FROM usable WHERE provider <> '' GROUP BY snapshot_date, origin, dest, depart_date, trip_class, provider
    WINDOW contest AS (PARTITION BY snapshot_date, origin, dest, depart_date, trip_class)
    QUALIFY count(*) OVER contest > 1
)
SELECT provider, count(*) AS contests, count(*) FILTER (markup = 0) AS wins, wins / contests AS win_rate,
       {rounded_mean_expr("markup")} AS avg_markup_usd
FROM bids GROUP BY provider
"""


def nonstop_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's average nonstop premium over the cheapest comparable connecting fare."""
    return offers.compute_nonstop_premium(read_valid_fares(spark, data_dir))


NONSTOP_PREMIUM_SQL = f"""
WITH {VALID_FARES_CTE},
premiums AS (
    SELECT origin, dest,
           min(price_usd) FILTER (number_of_changes = 0) - min(price_usd) FILTER (number_of_changes > 0) AS premium
    FROM usable GROUP BY snapshot_date, origin, dest, depart_date, trip_class HAVING premium IS NOT NULL
)
SELECT origin, dest, count(*) AS comparisons, count(*) FILTER (premium <= 0) AS nonstop_cheapest,
       {rounded_mean_expr("premium")} AS avg_premium_usd
FROM premiums GROUP BY origin, dest
"""


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost path from the busiest airport to every reachable airport."""
    return connections.cheapest_connections(read_valid_fares(spark, data_dir))


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five segments by price level, volatility and booking lead time."""
    return segments.route_segments(read_valid_fares(spark, data_dir))


def provider_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's effect on price, controlling for route and trip class."""
    return seller_effects.provider_price_effects(read_valid_fares(spark, data_dir))


def fare_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a price model on snapshots before the cutoff and predict prices for those on or after it."""
    fares_df = read_valid_fares(spark, data_dir)
    is_training = col("snapshot_date") < cutoff
    predictions_df = PriceModel.fit(fares_df.filter(is_training)).predict(
        fares_df.filter(~is_training)
    )
    attributes = (col("provider").alias("gate"), "trip_class", "number_of_changes")
    return predictions_df.select(
        "snapshot_date", *ITINERARY_KEY, *attributes, "price_usd", "expected_price_usd"
    )
