"""Apply, evaluate and backtest the rule "buy when the daily low is at its rolling minimum"."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    desc,
    last,
    lead,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from farelake.functions.money import MONEY_TOTAL_TYPE
from farelake.operators.price_history import observed_days
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY

# Window size of the rolling minimum in observed days, including the current one.
ROLLING_WINDOW_DAYS = 3


def is_buy_signal() -> Column:
    """Return whether a daily low is the minimum of its itinerary's last ``ROLLING_WINDOW_DAYS`` observed days."""
    return col("low_usd") == F.min("low_usd").over(
        observed_days().rowsBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )


def evaluate_buy_rule(daily_lows: DataFrame) -> DataFrame:
    """Return ``prediction`` (1 = buy) and ``label`` (1 = no price drop) for each low with a next observation."""
    no_price_drop = lead("low_usd").over(observed_days()) >= col("low_usd")
    predictions = daily_lows.select(
        is_buy_signal().cast("int").alias("prediction"),
        no_price_drop.cast("int").alias("label"),
    )
    return predictions.filter(col("label").isNotNull())


def backtest(daily_lows: DataFrame) -> DataFrame:
    """Compute the rule's savings and the maximum possible savings per route, relative to buying immediately.

    Simulates one traveller starting on each observed day and buying on the first signal, or else on the last day.
    """
    # Sorting by descending date turns the search for the next buy signal into a running aggregate.
    newest_first = Window.partitionBy(*ITINERARY_KEY).orderBy(desc("snapshot_date"))
    lookahead_window = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    low, should_buy = col("low_usd"), col("buys")
    is_last_day = lead(low).over(observed_days()).isNull()
    simulations = daily_lows.withColumn("buys", is_buy_signal() | is_last_day).select(
        *ROUTE_KEY,
        "buys",
        (
            low - last(when(should_buy, low), ignorenulls=True).over(lookahead_window)
        ).alias("saving"),
        (low - F.min(low).over(lookahead_window)).alias("best_saving"),
    )
    return simulations.groupBy(*ROUTE_KEY).agg(
        count("*").alias("travellers"),
        count_if(~should_buy).alias("waited"),
        F.sum("saving").cast(MONEY_TOTAL_TYPE).alias("saving_usd"),
        F.sum("best_saving").cast(MONEY_TOTAL_TYPE).alias("best_saving_usd"),
    )


def recent_lows(daily_lows: DataFrame) -> DataFrame:
    """Collect the dates and lows of each itinerary's last ``ROLLING_WINDOW_DAYS`` observed days, newest first."""
    newest_first = Window.partitionBy(*ITINERARY_KEY).orderBy(desc("snapshot_date"))
    return (
        daily_lows.withColumn("age", row_number().over(newest_first))
        .filter(col("age") <= ROLLING_WINDOW_DAYS)
        .groupBy(*ITINERARY_KEY)
        .agg(
            sort_array(
                collect_list(struct("snapshot_date", "low_usd")), asc=False
            ).alias("recent_lows")
        )
    )


def add_advice(recent: DataFrame) -> DataFrame:
    """Add the latest date and low, the rolling minimum and buy/wait ``advice`` to the output of ``recent_lows``."""
    latest = col("recent_lows")[0]
    rolling_min = array_min("recent_lows.low_usd")
    return recent.select(
        "*",
        latest.snapshot_date.alias("snapshot_date"),
        latest.low_usd.alias("low_usd"),
        rolling_min.alias("rolling_min_usd"),
        size("recent_lows").alias("days_used"),
        when(latest.low_usd == rolling_min, "buy").otherwise("wait").alias("advice"),
    )
