"""Compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, when

from farelake.operators import sketches
from farelake.queries import estimates, sql_terms
from tests.helpers import facts, rows, run_sql


def test_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, model_data_dir
):
    exact_sql = f"WITH {sql_terms.FACTS_CTE} SELECT origin, dest, list(price_usd ORDER BY price_usd) FROM facts GROUP BY ALL"
    prices_by_route = {
        (origin, dest): prices
        for origin, dest, prices in rows(run_sql(model_data_dir, exact_sql))
    }
    for origin, dest, n, *quantiles in rows(
        estimates.approx_route_price_quantiles(spark, model_data_dir)
    ):
        prices = prices_by_route.pop((origin, dest))
        assert n == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            low_rank = bisect_left(prices, price)
            high_rank = bisect_right(prices, price)
            assert (
                low_rank < high_rank
                and low_rank <= (probability + 0.01) * n
                and high_rank >= (probability - 0.01) * n
            )
    assert not prices_by_route


def test_coverage_is_within_five_percent_for_every_period(spark, model_data_dir):
    exact_sql = f"""
        WITH {sql_terms.VALID_FARES_CTE},
        periods AS (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                   unnest([snapshot_date, date_trunc('month', snapshot_date)::DATE, NULL]) AS period_start
            FROM usable
        )
        SELECT level, period_start, count(*),
               count(DISTINCT (origin, dest)), count(DISTINCT (origin, dest, depart_date))
        FROM periods GROUP BY ALL"""
    counts_by_period = {
        row[:2]: row[2:] for row in rows(run_sql(model_data_dir, exact_sql))
    }
    for level, start, fare_count, *approx_counts in rows(
        estimates.approx_itinerary_coverage(spark, model_data_dir)
    ):
        expected_fare_count, *exact_counts = counts_by_period.pop((level, start))
        assert fare_count == expected_fare_count
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_counts, exact_counts, strict=True)
        )
    assert not counts_by_period


def test_heavy_hitters_include_frequent_routes_and_exclude_rare_ones(spark, data_dir):
    exact_sql = "SELECT upper(origin) o, upper(dest) d, count(*) FROM raw_fares WHERE o || d IS NOT NULL GROUP BY ALL"
    counts = {
        (origin, dest): count
        for origin, dest, count in rows(run_sql(data_dir, exact_sql))
    }
    assert_heavy_hitters(rows(estimates.approx_heavy_routes(spark, data_dir)), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    dest = (
        when(row_id % 3 == 0, "a:1")
        .when(row_id % 300 == 1, "just")
        .when(row_id % 1200 == 2, "light")
    )
    raw_df = spark.range(300_000).select(
        lit("é:").alias("origin"), dest.otherwise(row_id.cast("string")).alias("dest")
    )
    counts = {
        (origin.upper(), dest.upper()): n
        for origin, dest, n in rows(raw_df.groupBy("origin", "dest").count())
    }
    assert_heavy_hitters(rows(sketches.find_heavy_hitter_routes(raw_df)), counts)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[:2] for row in actual}
    for origin, dest, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[origin, dest] >= 0.001 * total
        assert abs(estimate - exact_counts[origin, dest]) <= 0.001 * total
