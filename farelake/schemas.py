"""Key columns and schema definitions shared by all layers."""

ROUTE_KEY = ("origin", "dest")
ITINERARY_KEY = (*ROUTE_KEY, "depart_date")
FARE_KEY = ("snapshot_date", *ITINERARY_KEY, "price_usd")
FEED_DAY_KEY = ("feed_id", "dt")
SOURCE_LINE_KEY = ("file_path", "line_no")

RAW_FARE_SCHEMA = {
    "snapshot_date": "date",
    "origin": "string",
    "dest": "string",
    "depart_date": "date",
    "price_usd": "decimal(10,2)",
    "scrape_ts": "timestamp",
    "gate": "string",
    "trip_class": "int",
    "number_of_changes": "int",
}

# Lineage columns for raw rows, populated where known to the load job.
RAW_LINEAGE_SCHEMA = {"feed_id": "bigint", "dt": "date", "source_format": "string"}

# Bronze keeps prices as they were quoted; only the warehouse rounds them to cents.
BRONZE_FARE_SCHEMA = RAW_FARE_SCHEMA | {"price_usd": "double"}

_SOURCE_LINE_SCHEMA = {"file_path": "string", "line_no": "bigint"}

TABLES = {
    "collector_runs": {
        "run_id": "bigint",
        "feed_id": "bigint",
        "snapshot_date": "date",
        "scrape_ts": "timestamp",
        "origins": "string",
        "dests": "string",
        "days_ahead": "int",
    },
    "quote_responses": {
        "response_id": "bigint",
        "run_id": "bigint",
        "origin": "string",
        "dest": "string",
        "received_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "ingest_requests": {
        "request_id": "bigint",
        "feed_id": "bigint",
        "requested_at": "timestamp",
        "single_date": "date",
        "start_date": "date",
        "day_count": "int",
    },
    "snapshot_responses": {
        "request_id": "bigint",
        "run_date": "date",
        "feed_id": "bigint",
        "received_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "bronze_csv_lines": _SOURCE_LINE_SCHEMA | {"line_text": "string"},
    "bronze_jsonl_lines": _SOURCE_LINE_SCHEMA | {"line_text": "string"},
    "bronze_rows": _SOURCE_LINE_SCHEMA | dict.fromkeys(RAW_FARE_SCHEMA, "string"),
    "silver_fares": {name: BRONZE_FARE_SCHEMA[name] for name in FARE_KEY}
    | dict.fromkeys(("gate", "cabin", "carrier", "currency"), "string")
    | {"load_ts": "timestamp"},
    "raw_fares": RAW_FARE_SCHEMA,
    "fare_drops": {"landed_at": "timestamp"} | RAW_FARE_SCHEMA,
    "bookings": dict.fromkeys(("booking_id", "traveller_id"), "bigint")
    | {name: RAW_FARE_SCHEMA[name] for name in ITINERARY_KEY}
    | {"booked_on": "date", "paid_usd": "decimal(10,2)", "target_usd": "decimal(10,2)"},
}


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
