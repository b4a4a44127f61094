"""Analyses of each itinerary's daily lowest price."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import bookings, price_history
from farelake.queries.inputs import read_daily_lows
from farelake.queries.sql_terms import BOOKINGS_CTE, ITINERARY_WINDOW, DAILY_LOWS_CTE
from farelake.sources.tables import read_table


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which an itinerary's lowest fare dropped by at least 10%."""
    return price_history.detect_price_drops(read_daily_lows(spark, data_dir))


PRICE_DROP_ALERTS_SQL = f"""
WITH {DAILY_LOWS_CTE}
SELECT a.*, b.snapshot_date AS previous_date, b.low_usd AS previous_low_usd,
       (b.low_usd - a.low_usd)::DECIMAL(10, 2) AS drop_usd
FROM lows a ASOF JOIN lows b
  ON a.origin = b.origin AND a.dest = b.dest AND a.depart_date = b.depart_date AND a.snapshot_date > b.snapshot_date
WHERE 10 * a.low_usd <= 9 * b.low_usd
"""


def price_history_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each itinerary's price history as validity intervals (SCD Type 2)."""
    return price_history.build_price_intervals(read_daily_lows(spark, data_dir))


PRICE_HISTORY_SPELLS_SQL = f"""
WITH {DAILY_LOWS_CTE},
numbered AS (
    SELECT *, row_number() OVER ({ITINERARY_WINDOW})
              - row_number() OVER (PARTITION BY origin, dest, depart_date, low_usd ORDER BY snapshot_date) AS run
    FROM lows
)
SELECT origin, dest, depart_date, min(snapshot_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY origin, dest, depart_date ORDER BY valid_from) AS valid_to,
       low_usd, count(*) AS observed_days
FROM numbered GROUP BY origin, dest, depart_date, low_usd, run
"""


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price paid for each booking with its itinerary's lowest price as of the booking date."""
    return bookings.join_price_as_of(
        read_table(spark, data_dir, "bookings"), price_history_spells(spark, data_dir)
    )


PRICE_AS_OF_SQL = f"""
WITH {BOOKINGS_CTE}, spells AS ({PRICE_HISTORY_SPELLS_SQL})
SELECT booking_id, booked_on, paid_usd, low_usd, valid_from, valid_to, paid_usd - low_usd AS overpaid_usd
FROM booked b LEFT JOIN spells s
  ON b.origin = s.origin AND b.dest = s.dest AND b.depart_date = s.depart_date
 AND booked_on >= valid_from AND booked_on < coalesce(valid_to, 'infinity')
"""


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how prices vary with lead time, normalizing each itinerary by its own mean price."""
    return price_history.compute_booking_curve(read_daily_lows(spark, data_dir))


BOOKING_CURVE_SQL = f"""
WITH {DAILY_LOWS_CTE},
ahead AS (SELECT * FROM lows WHERE snapshot_date <= depart_date),
levels AS (
    SELECT origin, dest, depart_date, avg(low_usd) AS mean_low, min(low_usd) AS least_low
    FROM ahead GROUP BY ALL HAVING count(*) > 1
)
SELECT (depart_date - snapshot_date)::INTEGER AS lead_time_days, count(*) AS itineraries,
       avg(low_usd / mean_low) AS mean_ratio, avg((low_usd = least_low)::INTEGER) AS cheapest_share
FROM ahead JOIN levels USING (origin, dest, depart_date) GROUP BY ALL
"""


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index over itineraries matched across consecutive snapshots."""
    return price_history.compute_price_index(read_daily_lows(spark, data_dir))


FARE_PRICE_INDEX_SQL = f"""
WITH {DAILY_LOWS_CTE},
ranked AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no FROM lows),
links AS (
    SELECT a.snapshot_date, count(b.low_usd) AS matched, coalesce(geomean(a.low_usd / b.low_usd), 1) AS daily_ratio
    FROM ranked a LEFT JOIN ranked b
      ON a.origin = b.origin AND a.dest = b.dest AND a.depart_date = b.depart_date AND a.day_no = b.day_no + 1
    GROUP BY ALL
)
SELECT *, 100 * product(daily_ratio) OVER (ORDER BY snapshot_date) AS index_value FROM links
"""


def flexible_date_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each itinerary and snapshot date, find the cheapest departure up to three days earlier or later."""
    return price_history.flexible_date_fares(read_daily_lows(spark, data_dir))


FLEXIBLE_DATE_FARES_SQL = f"""
WITH {DAILY_LOWS_CTE},
ahead AS (SELECT * FROM lows WHERE snapshot_date <= depart_date)
SELECT origin, dest, a.depart_date, snapshot_date, a.low_usd, b.depart_date AS best_depart_date,
       b.low_usd AS best_low_usd, (a.low_usd - b.low_usd)::DECIMAL(10, 2) AS saving_usd
FROM ahead a JOIN ahead b USING (origin, dest, snapshot_date) WHERE abs(a.depart_date - b.depart_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY origin, dest, a.depart_date, snapshot_date
    ORDER BY b.low_usd, abs(a.depart_date - b.depart_date), b.depart_date
) = 1
"""
