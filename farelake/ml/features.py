"""Features and labels for the buy-or-wait classifier, with one example per fare."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from farelake.functions.dates import lead_time_days
from farelake.operators.buy_rule import ROLLING_WINDOW_DAYS
from farelake.operators.scaling import WINDOW_LIMIT_ROWS, with_rolling_aggregates
from farelake.schemas import ITINERARY_KEY

FEATURES = ("lead_time_days", "delta_from_3d_min", "price_usd")
LABEL = "label_buy"
EXAMPLE_KEY = (*ITINERARY_KEY, "position")


def buy_wait_features(
    facts: DataFrame, limit_rows: int = WINDOW_LIMIT_ROWS
) -> DataFrame:
    """Compute each fare's label and its difference from the itinerary's rolling minimum price.

    The window covers the current and two preceding rows, not days. ``label_buy`` is 1 when the difference is 0.
    ``position`` is the row number within the itinerary, which distinguishes otherwise identical fares.
    """
    sort_columns = ("snapshot_date", "scrape_ts", "price_usd")
    with_rolling_min = with_rolling_aggregates(
        facts.select(*ITINERARY_KEY, *sort_columns),
        keys=ITINERARY_KEY,
        order=[asc_nulls_last(name) for name in sort_columns],
        aggregates={"rolling_min": F.min("price_usd")},
        preceding=ROLLING_WINDOW_DAYS - 1,
        limit_rows=limit_rows,
    )
    price = col("price_usd")
    rolling_min = col("rolling_min")
    return with_rolling_min.select(
        "snapshot_date",
        *ITINERARY_KEY,
        lead_time_days().alias("lead_time_days"),
        "price_usd",
        (price - rolling_min).alias("delta_from_3d_min"),
        (price == rolling_min).cast("int").alias(LABEL),
        "position",
    )


def build_feature_matrix(facts: DataFrame) -> DataFrame:
    """Build the classifier input, filling null lead times with 0."""
    return buy_wait_features(facts).fillna({"lead_time_days": 0})
