"""Shared DuckDB SQL fragments used to verify query results."""

FACTS_CTE = """
facts AS (
    SELECT snapshot_date, upper(origin) AS origin, upper(dest) AS dest, depart_date,
           (depart_date - snapshot_date)::INTEGER AS lead_time_days,
           price_usd, scrape_ts, gate AS provider, trip_class, number_of_changes
    FROM raw_fares WHERE price_usd IS NOT NULL
)"""

VALID_FARES_CTE = f"""{FACTS_CTE},
usable AS (
    SELECT * FROM facts
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND lead_time_days IS NOT NULL AND price_usd > 0
)"""

DAILY_LOWS_CTE = f"""{VALID_FARES_CTE},
lows AS (SELECT origin, dest, depart_date, snapshot_date, min(price_usd) AS low_usd FROM usable GROUP BY ALL)"""

BOOKINGS_CTE = "booked AS (SELECT * REPLACE (upper(origin) AS origin, upper(dest) AS dest) FROM bookings)"

ITINERARY_WINDOW = "PARTITION BY origin, dest, depart_date ORDER BY snapshot_date"

LEAD_TIME_BUCKET_EXPR = """CASE WHEN lead_time_days < 7 THEN '0-6' WHEN lead_time_days < 14 THEN '7-13'
                      WHEN lead_time_days < 30 THEN '14-29' ELSE '30+' END"""

LATEST_DELIVERIES_CTE = """
delivered AS (
    SELECT * EXCLUDE (landed_at) FROM fare_drops
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY snapshot_date)
)"""


def rounded_mean_expr(price_col: str = "price_usd") -> str:
    """Build SQL for the exact mean, rounded half away from zero.

    Uses integer arithmetic because DuckDB computes averages as doubles.
    """
    total_cents = f"(sum({price_col}) * 100)::HUGEINT"
    count = f"count({price_col})"
    return f"((sign({total_cents}) * ((2 * abs({total_cents}) + {count}) // (2 * {count})))::BIGINT * 0.01)::DECIMAL(10, 2)"


def strip_expr(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_date_expr(expr: str) -> str:
    """Build SQL that parses a date in one of the four accepted formats, returning null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8}|\d\d/\d\d/\d{4}"
    year_first = rf"regexp_replace({strip_expr(expr)}, '^(..)/(..)/(....)$', '\3\1\2')"
    digits = f"translate({year_first}, '-/', '')"
    is_date = f"regexp_full_match({strip_expr(expr)}, '{pattern}') AND {digits} NOT LIKE '0000%'"
    return f"CASE WHEN {is_date} THEN try_strptime({digits}, '%Y%m%d')::DATE END"


def parse_number_expr(expr: str) -> str:
    """Build SQL that parses a finite number, returning null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = f"TRY_CAST({strip_expr(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip_expr(expr)}, '{pattern}') AND isfinite({number}) THEN {number} END"


CLEANED_FARES_CTE = f"""
parsed AS (
    SELECT file_path, line_no, b AS written, gate,
           {parse_date_expr("b.snapshot_date")} AS snapshot_date,
           upper({strip_expr("b.origin")}) AS origin,
           upper({strip_expr("b.dest")}) AS dest,
           {parse_date_expr("b.depart_date")} AS depart_date,
           {parse_number_expr("b.price_usd")} AS price_usd
    FROM bronze_rows b
),
cleaned AS (
    SELECT * FROM parsed
    WHERE snapshot_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND depart_date IS NOT NULL AND price_usd > 0
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, origin, dest, depart_date, price_usd ORDER BY file_path DESC, line_no DESC
    ) = 1
)"""
