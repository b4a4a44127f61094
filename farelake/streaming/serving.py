"""Serving tables updated from a stream of raw fares: current quotes, alerts and buy-or-wait signals.

Each table has one row per key, and a micro-batch recomputes only the keys it contains fares for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, max_by, struct

from farelake.operators import bookings, buy_rule, models, price_history
from farelake.schemas import ITINERARY_KEY
from farelake.streaming.sinks import upsert_into_table


def serve_current_fares(raw: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest quote for each itinerary and provider into the ``current_fares`` table.

    The latest quote is chosen by snapshot date, then scrape time, with ties broken by lowest price.
    """
    key = (*ITINERARY_KEY, "provider")
    quote_cols = ("snapshot_date", "scrape_ts", "price_usd")

    def merge_quotes(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*key).agg(
            max_by(
                struct(*quote_cols),
                struct("snapshot_date", "scrape_ts", -col("price_usd")),
            ).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("quotes").alias("quotes"),
        )
        return merged_df.select(*key, "latest.*", "first_seen", "quotes")

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return merge_quotes(
            _get_valid_fares(df).withColumns(
                {"first_seen": col("snapshot_date"), "quotes": lit(1)}
            )
        )

    return upsert_into_table(
        raw, folder, "current_fares", key, aggregate_batch, merge_quotes
    )


def serve_new_low_alerts(raw: DataFrame, folder: str) -> DataFrame:
    """Maintain the ``alerts`` table of days on which an itinerary's price hit a new all-time low.

    Each itinerary's row stores its first observed day and its alerts. A late-arriving fare can add, update or retract
    an alert. A price that was not a record low can never become one, so no other days are kept in state.
    """

    def collect_records(lows_df: DataFrame) -> DataFrame:
        low = struct("snapshot_date", "low_usd", "previous_best_usd")
        return (
            price_history.find_record_lows(lows_df)
            .groupBy(*ITINERARY_KEY)
            .agg(collect_list(low).alias("records"))
        )

    def merge_state(df: DataFrame) -> DataFrame:
        return collect_records(_explode_daily_lows(df, col("records")))

    alerts_df = upsert_into_table(
        raw,
        folder,
        "alerts",
        ITINERARY_KEY,
        lambda df: collect_records(_get_daily_lows(df)),
        merge_state,
    )
    return alerts_df.select(*ITINERARY_KEY, inline("records")).filter(
        col("previous_best_usd").isNotNull()
    )


def serve_buy_wait_signals(raw: DataFrame, folder: str) -> DataFrame:
    """Upsert each itinerary's buy-or-wait signal into the ``signals`` table.

    Each row stores only the days needed to compute its signal; an evicted day can never re-enter the lookback window.
    """

    def compute_signals(lows_df: DataFrame) -> DataFrame:
        return buy_rule.add_advice(buy_rule.recent_lows(lows_df))

    def merge_state(df: DataFrame) -> DataFrame:
        return compute_signals(_explode_daily_lows(df, col("recent_lows")))

    signals_df = upsert_into_table(
        raw,
        folder,
        "signals",
        ITINERARY_KEY,
        lambda df: compute_signals(_get_daily_lows(df)),
        merge_state,
    )
    return signals_df.drop("recent_lows")


def serve_booking_alerts(
    raw: DataFrame, bookings_df: DataFrame, folder: str
) -> DataFrame:
    """Upsert the first day on which each booking's target price was reached into the ``booking_alerts`` table.

    A late-arriving fare can add an alert, move it to an earlier day or lower its price. Bookings added to
    ``bookings_df`` later are not backfilled; they are matched only against fares that arrive afterwards.
    """

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return bookings.first_hits(
            bookings.find_target_price_hits(
                bookings.get_price_watches(bookings_df), _get_daily_lows(df)
            )
        )

    return upsert_into_table(
        raw,
        folder,
        "booking_alerts",
        bookings.WATCH_COLUMNS,
        aggregate_batch,
        bookings.first_hits,
    )


def _get_valid_fares(raw: DataFrame) -> DataFrame:
    return models.filter_usable_fares(models.build_facts_from_raw(raw))


def _get_daily_lows(raw: DataFrame) -> DataFrame:
    return price_history.compute_daily_lows(_get_valid_fares(raw))


def _explode_daily_lows(df: DataFrame, lows_array: Column) -> DataFrame:
    return price_history.compute_daily_lows(
        df.select(*ITINERARY_KEY, inline(lows_array)), "low_usd"
    )
