"""Transform quote service responses into fares: retry outcomes, flattening and per-run metrics."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    format_string,
    get,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from farelake.functions import variants
from farelake.functions.json_text import split_bodies
from farelake.functions.text import empty_as_null, parse_departure, parse_number
from farelake.operators.scaling import with_join_hint
from farelake.schemas import BRONZE_FARE_SCHEMA, ROUTE_KEY
from farelake.session import configure
from farelake.sources.services import RetryPolicy

DEFAULT_HORIZON_DAYS = 150
FETCH_KEY = ("run_id", *ROUTE_KEY)
RUN_COUNTS = ("routes", "rows_written", "invalid_pairs", "failed_routes")

_ITEM_FIELDS = {
    "depart_date": variants.ONLY_STRING,
    "value": variants.ANY_TEXT,
    "gate": variants.ONLY_STRING,
    "trip_class": "variant",
    "number_of_changes": "variant",
}
_ITEM_TYPE = variants.object_type(_ITEM_FIELDS)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run (highest ``run_id``) for each feed and snapshot date."""
    latest = max_by(struct(*runs.columns), "run_id").alias("run")
    return runs.groupBy("feed_id", "snapshot_date").agg(latest).select("run.*")


def resolve_fetch_outcomes(
    responses: DataFrame, policy: RetryPolicy | None = None
) -> DataFrame:
    """Resolve the outcome per run and route under the retry policy, with the raw ``body`` and parsed ``document``.

    Status 400 ends a fetch as ``invalid`` and status 200 with valid JSON as ``ok``. Anything else, including a
    missing response, is retried with backoff; the outcome is ``failed`` once all attempts are exhausted.
    """
    policy = policy or RetryPolicy()
    status = col("http_status")
    # Spark also applies the row number limit before the shuffle, so excess responses are not shuffled.
    attempts = (
        responses.withColumn("body", when(status == 200, col("body")))
        .withColumn(
            "attempt",
            row_number().over(Window.partitionBy(*FETCH_KEY).orderBy("response_id")),
        )
        .filter(col("attempt") <= policy.attempts)
        .transform(_with_parsed_body)
    )
    is_terminal = (status == 400) | col("document.kind").isNotNull()
    response = struct("attempt", "response_id", "http_status", "body", "document")
    fetches = attempts.groupBy(*FETCH_KEY).agg(
        min_by(response, when(is_terminal, col("attempt"))).alias("ending"),
        collect_list(when(status == 429, col("attempt"))).alias("throttled"),
    )
    terminal_response = col("ending")
    return fetches.select(
        *FETCH_KEY,
        when(terminal_response.isNull(), "failed")
        .when(terminal_response.http_status == 400, "invalid")
        .otherwise("ok")
        .alias("outcome"),
        coalesce(terminal_response.attempt, lit(policy.attempts)).alias("attempts"),
        terminal_response.response_id.alias("response_id"),
        _backoff_seconds(policy, terminal_response.attempt, col("throttled")).alias(
            "backoff_seconds"
        ),
        terminal_response.body.alias("body"),
        terminal_response.document.alias("document"),
    )


def flatten_quotes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Flatten successful responses into one typed quote per item, with its validation result in ``verdict``."""
    quotes = _explode_typed_items(
        _with_parsed_body(
            _with_run_parameters(responses.filter(col("http_status") == 200), runs)
        )
    )
    return quotes.filter(col("item_no").isNotNull()).select(
        "response_id",
        "item_no",
        "depart_date",
        "price_usd",
        "gate",
        "trip_class",
        "number_of_changes",
        "verdict",
    )


def extract_route_quotes(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Extract the quotes from each fetch's terminal response. A fetch with none keeps one row so it can be counted.

    ``outcome`` is refined from the response body: JSON that is not an object is a failure, and an unsuccessful
    response without data indicates an invalid airport pair.
    """
    document = col("document")
    outcome = col("outcome")
    success = document.members["success"]
    data = coalesce(document.members["data"], lit("null"))
    has_no_data = (data == "null") & get(document.elements, 0).isNull()
    refined_outcome = (
        when(outcome != "ok", outcome)
        .when(document.kind != "object", "failed")
        .when((success == "false") & has_no_data, "invalid")
        .otherwise("ok")
    )
    quotes = _explode_typed_items(
        _with_run_parameters(outcomes, runs).withColumn("outcome", refined_outcome)
    )
    return quotes.select(
        "run_id", "feed_id", "outcome", "item_no", "verdict", *BRONZE_FARE_SCHEMA
    )


def filter_accepted_fares(quotes: DataFrame) -> DataFrame:
    """Return the quotes to load into bronze: priced, and departing within the run's horizon or in the past."""
    return quotes.filter(col("verdict") == "kept").select(
        "feed_id", *BRONZE_FARE_SCHEMA
    )


def summarize_runs(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the ``RUN_COUNTS`` metrics for every run from the output of ``extract_route_quotes``."""
    is_first_route_row = coalesce("item_no", lit(1)) == 1
    counts = quotes.groupBy("run_id").agg(
        count_if(is_first_route_row).alias("routes"),
        count_if(col("verdict") == "kept").alias("rows_written"),
        count_if(is_first_route_row & (col("outcome") == "invalid")).alias(
            "invalid_pairs"
        ),
        count_if(is_first_route_row & (col("outcome") == "failed")).alias(
            "failed_routes"
        ),
    )
    return (
        runs.select("run_id").join(counts, "run_id", "left").fillna(0, list(RUN_COUNTS))
    )


def _with_run_parameters(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    horizon = coalesce("days_ahead", lit(DEFAULT_HORIZON_DAYS)).alias("horizon_days")
    run_parameters = runs.select(
        "run_id", "feed_id", "snapshot_date", "scrape_ts", horizon
    )
    return payloads.join(with_join_hint(run_parameters), "run_id")


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    document = split_bodies(
        col("body"), "data", members=("success", "data"), fields=list(_ITEM_FIELDS)
    )
    return responses.withColumn("document", document)


def _response_label() -> Column:
    return format_string("response %d", "response_id")


def _explode_typed_items(payloads: DataFrame) -> DataFrame:
    """Explode each document's data array into typed rows, or one row with a null ``item_no`` if it has no items."""
    configure(payloads.sparkSession)
    item = col("item")
    items = when(col("document.kind") == "object", col("document.elements"))
    exploded = payloads.select(
        *payloads.drop("document").columns,
        posexplode_outer(items).alias("index", "item"),
    )
    typed = exploded.withColumn(
        "item", variants.parse_element(item, _ITEM_TYPE, _response_label())
    ).withColumns(
        {
            "item_no": col("index") + 1,
            "depart_date": parse_departure(item.depart_date.cast("string")),
            "price_usd": parse_number(item.value),
            "gate": empty_as_null(item.gate.cast("string")),
            "trip_class": variants.as_integer(item.trip_class),
            "number_of_changes": variants.as_integer(item.number_of_changes),
        }
    )
    validation_result = (
        when(col("depart_date").isNull(), "no_date")
        .when(
            datediff("depart_date", "snapshot_date") > col("horizon_days"),
            "beyond_horizon",
        )
        .when(col("price_usd").isNull(), "no_price")
        .otherwise("kept")
    )
    return typed.withColumn("verdict", validation_result)


def _backoff_seconds(
    policy: RetryPolicy, terminal_attempt: Column, throttled_attempts: Column
) -> Column:
    """Sum the backoff delays for the attempts before ``terminal_attempt``, or for all attempts if it is null."""
    total = lit(0)
    for attempt in range(1, policy.attempts + 1):
        throttled_wait, error_wait = (
            attempt * Decimal(str(w))
            for w in (policy.throttled_wait, policy.error_wait)
        )
        wait = when(terminal_attempt <= attempt, 0).when(
            array_contains(throttled_attempts, attempt), throttled_wait
        )
        total += wait.otherwise(error_wait)
    return total
