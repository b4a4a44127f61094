"""Single-pass, bounded-memory approximations using sketches that can be merged across tasks and days."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    split,
    substr,
    trunc,
    xxhash64,
)

from farelake.functions.nulls import all_not_null
from farelake.operators.models import normalized_route_columns
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY

# 2**14 registers keep a sketch near 16 kB, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def route_price_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate price percentiles per route. Each is an observed price within ``rank_error`` of the target rank."""
    quantiles = [percentile / 100 for percentile in percentiles]
    route_stats = facts.groupBy(*ROUTE_KEY).agg(
        count("*").alias("n"),
        percentile_approx("price_usd", quantiles, ceil(1 / rank_error)).alias("prices"),
    )
    return route_stats.select(
        *ROUTE_KEY,
        "n",
        *(col("prices")[i].alias(f"p{p}_usd") for i, p in enumerate(percentiles)),
    )


def daily_coverage_sketches(fares: DataFrame) -> DataFrame:
    """Compute each day's fare count and HyperLogLog sketches of its routes and itineraries."""
    return fares.groupBy("snapshot_date").agg(
        count("*").alias("fares"),
        hll_sketch_agg(xxhash64(*ROUTE_KEY), _HLL_LG_CONFIG_K).alias("routes"),
        hll_sketch_agg(xxhash64(*ITINERARY_KEY), _HLL_LG_CONFIG_K).alias("itineraries"),
    )


def coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into fare counts and estimated distinct routes and itineraries per day, month and overall."""
    day = col("snapshot_date")
    periods = create_map(
        lit("day"), day, lit("month"), trunc(day, "month"), lit("all"), lit(None)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("routes", "itineraries")
    ]
    return (
        sketches.select("*", explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(F.sum("fares").alias("fares"), *estimates)
    )


def find_heavy_hitter_routes(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least ``min_share`` of the rows, and none with less than half that share.

    A frequent-items sketch that tracks ``m`` items has an error below ``3.5 / m`` of the total. This one is
    sized for an error below ``min_share / 5``, and the cutoff is midway between the two bounds.
    """
    routes = raw.filter(all_not_null(*ROUTE_KEY)).select(*normalized_route_columns())
    # Prefix the origin's length so the concatenated codes are unambiguous, whatever characters they contain.
    encoded_routes = routes.select(
        concat_ws(":", length("origin"), concat(*ROUTE_KEY)).alias("item")
    )
    sketch = call_function(
        "approx_top_k", col("item"), lit(ceil(2 / min_share)), lit(ceil(20 / min_share))
    )
    candidates = encoded_routes.agg(
        sketch.alias("top"), count("*").alias("total_rows")
    ).select(inline("top"), "total_rows")
    parts = split("item", ":", 2)
    origin_length = parts[0].cast("int")
    codes = parts[1]
    return candidates.filter(
        col("count") >= 0.75 * min_share * col("total_rows")
    ).select(
        left(codes, origin_length).alias("origin"),
        substr(codes, origin_length + 1).alias("dest"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )
