"""Daily price history per itinerary.

The analyses take the output of ``compute_daily_lows``. It has one row per itinerary and day, so window sizes
are bounded by the number of days, regardless of how many fares an itinerary has.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    last,
    lead,
    lit,
    log,
    row_number,
    struct,
    when,
)

from farelake.functions.dates import lead_time_days
from farelake.functions.money import MONEY_TYPE
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY

ITINERARY_DAY_KEY = (*ITINERARY_KEY, "snapshot_date")


def compute_daily_lows(fares: DataFrame, price_column: str = "price_usd") -> DataFrame:
    """Compute the minimum price per itinerary and snapshot date, as ``low_usd``."""
    return fares.groupBy(*ITINERARY_DAY_KEY).agg(F.min(price_column).alias("low_usd"))


def observed_days() -> WindowSpec:
    """Return a window partitioned by itinerary and ordered by snapshot date."""
    return Window.partitionBy(*ITINERARY_KEY).orderBy("snapshot_date")


def detect_price_drops(
    lows: DataFrame, threshold: Decimal = Decimal("0.10")
) -> DataFrame:
    """Return the daily lows that fell by at least the fraction ``threshold`` since the previous observed day."""
    low = col("low_usd")
    previous_low = col("previous_low_usd")
    return (
        lows.withColumn("previous_date", lag("snapshot_date").over(observed_days()))
        .withColumn("previous_low_usd", lag(low).over(observed_days()))
        .filter(low <= previous_low * (1 - threshold))
        .withColumn("drop_usd", (previous_low - low).cast(MONEY_TYPE))
    )


def find_record_lows(lows: DataFrame) -> DataFrame:
    """Return the daily lows that set a new minimum for their itinerary; the first has a null ``previous_best_usd``."""
    previous_best = F.min("low_usd").over(
        observed_days().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_record_low = coalesce(col("low_usd") < col("previous_best_usd"), lit(True))
    return lows.withColumn("previous_best_usd", previous_best).filter(is_record_low)


def with_last_known_low(lows: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``known_low_usd``, the itinerary's latest low in ``history`` from an earlier day.

    This as-of join is implemented as a union and forward fill, to avoid matching each low with every earlier one.
    """
    current_lows = lows.withColumn("is_history", lit(False))
    historical_lows = history.select(
        *ITINERARY_DAY_KEY,
        col("low_usd").alias("known_low_usd"),
        lit(True).alias("is_history"),
    )
    as_of_window = Window.partitionBy(*ITINERARY_KEY).orderBy(
        "snapshot_date", "is_history"
    )
    return (
        current_lows.unionByName(historical_lows, allowMissingColumns=True)
        .withColumn(
            "known_low_usd", last("known_low_usd", ignorenulls=True).over(as_of_window)
        )
        .filter(~col("is_history"))
        .drop("is_history")
    )


def build_price_intervals(lows: DataFrame) -> DataFrame:
    """Collapse consecutive observations of the same low into SCD Type 2 intervals, with an exclusive ``valid_to``."""
    numbered_lows = lows.select(
        "*",
        row_number().over(observed_days()).alias("day_no"),
        count("*").over(Window.partitionBy(*ITINERARY_KEY)).alias("all_days"),
        lag("low_usd").over(observed_days()).alias("previous_low_usd"),
    )
    interval_starts = numbered_lows.filter(
        ~col("low_usd").eqNullSafe(col("previous_low_usd"))
    )
    next_start = coalesce(lead("day_no").over(observed_days()), col("all_days") + 1)
    return interval_starts.select(
        *ITINERARY_KEY,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(observed_days()).alias("valid_to"),
        "low_usd",
        (next_start - col("day_no")).alias("observed_days"),
    )


def compute_booking_curve(lows: DataFrame) -> DataFrame:
    """Compute, per lead time, the mean ratio of lows to their itinerary's mean and the share equal to its minimum."""
    itinerary_window = Window.partitionBy(*ITINERARY_KEY)
    low = col("low_usd")
    day_count = count("*").over(itinerary_window)
    relative_lows = lows.filter(lead_time_days() >= 0).select(
        lead_time_days().alias("lead_time_days"),
        day_count.alias("days"),
        (
            low.cast("double")
            * day_count
            / F.sum(low).over(itinerary_window).cast("double")
        ).alias("ratio"),
        (low == F.min(low).over(itinerary_window)).alias("is_cheapest"),
    )
    return (
        relative_lows.filter(col("days") > 1)
        .groupBy("lead_time_days")
        .agg(
            count("*").alias("itineraries"),
            avg("ratio").alias("mean_ratio"),
            (count_if("is_cheapest") / count("*")).alias("cheapest_share"),
        )
    )


def compute_price_index(lows: DataFrame) -> DataFrame:
    """Compute a chained geometric price index (base 100) over itineraries present in two consecutive snapshots."""
    previous_low = lag("low_usd").over(observed_days())
    price_changes = lows.select(
        "snapshot_date",
        lag("snapshot_date").over(observed_days()).alias("seen_before"),
        log(col("low_usd").cast("double") / previous_low.cast("double")).alias(
            "log_ratio"
        ),
    )
    # Only a day's latest seen_before can match the previous snapshot date, which leaves one row per day to chain.
    daily_changes = (
        price_changes.groupBy("snapshot_date", "seen_before")
        .agg(count("*").alias("itineraries"), avg("log_ratio").alias("log_ratio"))
        .groupBy("snapshot_date")
        .agg(F.max(struct("seen_before", "itineraries", "log_ratio")).alias("step"))
    )
    date_window = Window.orderBy("snapshot_date")
    step = col("step")
    is_consecutive = step.seen_before == lag("snapshot_date").over(date_window)
    chain_links = daily_changes.select(
        "snapshot_date",
        when(is_consecutive, step.itineraries).otherwise(0).alias("matched"),
        when(is_consecutive, step.log_ratio).otherwise(0).alias("log_ratio"),
    )
    return chain_links.select(
        "snapshot_date",
        "matched",
        exp("log_ratio").alias("daily_ratio"),
        (100 * exp(F.sum("log_ratio").over(date_window))).alias("index_value"),
    )


def flexible_date_fares(lows: DataFrame, flex_days: int = 3) -> DataFrame:
    """For each upcoming departure, find the cheapest one within +/- ``flex_days`` on the same route and snapshot date.

    Ties are broken by the nearest departure date, then the earliest.
    """
    departure_window = Window.partitionBy(*ROUTE_KEY, "snapshot_date").orderBy(
        "depart_date"
    )

    def build_candidate(offset: int) -> Column:
        depart_date, low = (
            lead(name, offset).over(departure_window)
            for name in ("depart_date", "low_usd")
        )
        days_apart = F.abs(datediff(depart_date, "depart_date"))
        candidate = struct(
            low.alias("low"), days_apart.alias("distance"), depart_date.alias("day")
        )
        return when(days_apart <= flex_days, candidate)

    best_candidate = array_min(
        array(*map(build_candidate, range(-flex_days, flex_days + 1)))
    )
    return (
        lows.filter(lead_time_days() >= 0)
        .withColumn("best", best_candidate)
        .select(
            *lows.columns,
            col("best.day").alias("best_depart_date"),
            col("best.low").alias("best_low_usd"),
            (col("low_usd") - col("best.low")).cast(MONEY_TYPE).alias("saving_usd"),
        )
    )
