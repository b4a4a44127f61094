"""Jobs that call the live services and persist their responses to the landing zone."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    max_by,
    shiftleft,
    spark_partition_id,
    struct,
    xxhash64,
)

from farelake.operators.planning import explode_request_dates, build_route_grid
from farelake.operators.quotes import FETCH_KEY, resolve_fetch_outcomes
from farelake.schemas import TABLES, to_ddl
from farelake.sources import storage
from farelake.sources.answer_files import ResponseFiles, ResponseRecords, begin_fetch
from farelake.sources.scratch import stage
from farelake.sources.services import (
    OK,
    ResponseClassifier,
    RetryPolicy,
    Service,
    call_service,
    quote_outcome,
    snapshot_outcome,
)
from farelake.sources.tables import literal_table, get_table_path, write_table

DAY_KEY = ("request_id", "run_date")

_QUOTES = "quote_responses"
_SNAPSHOTS = "snapshot_responses"
_OUTCOME_SCHEMA = {"attempt": "int", "outcome": "string"}
_ATTEMPT_BITS = 6
# Each range of pending calls triggers a Spark job, so cap the range count regardless of how many calls are planned.
_MAX_RANGES = 4


@dataclass(frozen=True)
class LandingZone:
    """A directory holding the append-only tables ``quote_responses`` and ``snapshot_responses``.

    ``callers`` tasks call a service concurrently, and responses are written in batches of about ``wave_calls`` calls.
    Each task writes its share of a batch without waiting for the others. Calls with a stored response are never
    repeated, so resuming an interrupted fetch repeats at most one batch.
    """

    folder: str
    callers: int = 8
    wave_calls: int = 2000

    def fetch_quotes(self, runs: DataFrame, service: Service) -> DataFrame:
        """Fetch the runs' routes that have no stored response yet, and return all stored quote responses."""
        return self.land_quotes(
            build_route_grid(runs).select(*FETCH_KEY).distinct(), service
        )

    def fetch_snapshots(self, requests: DataFrame, service: Service) -> DataFrame:
        """Fetch each request's dates in order until one fails, and return all stored snapshot responses."""
        return self.land_snapshots(explode_request_dates(requests), service)

    def land_quotes(self, calls: DataFrame, service: Service) -> DataFrame:
        """Like ``fetch_quotes``, but for any distinct rows of ``run_id``, ``origin`` and ``dest``."""

        def add_response_ids(attempts: ResponseRecords) -> ResponseRecords:
            return [
                record | {"response_id": record["route_id"] + record["attempt"]}
                for record in attempts
            ]

        # Reserve the low bits for the attempt, so IDs increase within a route without coordination between tasks.
        route_id = shiftleft(xxhash64(*FETCH_KEY), _ATTEMPT_BITS)
        files = self._begin(calls.sparkSession, _QUOTES)
        for pending in self._pending_ranges(_QUOTES, calls, FETCH_KEY):
            self._append(
                files,
                pending.withColumn("route_id", route_id),
                FETCH_KEY,
                service,
                quote_outcome,
                add_response_ids,
            )
        return self._landed(calls.sparkSession, _QUOTES)

    def land_snapshots(self, calls: DataFrame, service: Service) -> DataFrame:
        """Like ``fetch_snapshots``, but for any distinct rows of ``request_id``, ``run_date`` and ``feed_id``."""
        files = self._begin(calls.sparkSession, _SNAPSHOTS)
        for pending in self._pending_ranges(_SNAPSHOTS, calls, DAY_KEY):
            failures = self._landed(calls.sparkSession, _SNAPSHOTS).filter(
                col("outcome") != OK
            )
            active_calls = pending.join(failures, "request_id", "left_anti")
            self._append(
                files,
                active_calls,
                DAY_KEY,
                service,
                snapshot_outcome,
                lambda attempts: attempts[-1:],
                "request_id",
            )
        return self._landed(calls.sparkSession, _SNAPSHOTS)

    def outcomes(self, routes: DataFrame, days: DataFrame) -> DataFrame:
        """Return each planned call to either service with its latest stored response, or ``skipped`` if it has none."""

        def join_last_attempts(
            service: str, table: str, calls: DataFrame, key: Sequence[str]
        ) -> DataFrame:
            last_attempts = _get_last_attempts(
                self._landed(calls.sparkSession, table), key
            )
            return calls.select(lit(service).alias("service"), *key).join(
                last_attempts, list(key), "left"
            )

        quotes = join_last_attempts("quotes", _QUOTES, routes, FETCH_KEY)
        snapshots = join_last_attempts("snapshots", _SNAPSHOTS, days, DAY_KEY)
        all_calls = quotes.unionByName(snapshots, allowMissingColumns=True).fillna(
            {"outcome": "skipped", "attempt": 0}
        )
        response_columns = (
            "outcome",
            col("attempt").alias("attempts"),
            "http_status",
            "body",
        )
        return all_calls.select("service", *FETCH_KEY, *DAY_KEY, *response_columns)

    def _pending_ranges(
        self, table: str, calls: DataFrame, key: Sequence[str]
    ) -> list[DataFrame]:
        """Split the calls that have no stored response into ascending key ranges."""
        pending = stage(
            calls.join(self._landed(calls.sparkSession, table), list(key), "left_anti")
        )
        num_batches = ceil(pending.count() / self.wave_calls)
        if num_batches <= 1:
            return [pending] * num_batches
        num_partitions = min(
            num_batches,
            int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        num_ranges = min(num_partitions, _MAX_RANGES)
        range_id = floor(spark_partition_id() * num_ranges / num_partitions)
        partitioned = stage(
            pending.repartitionByRange(num_partitions, *key).withColumn(
                "range", range_id
            )
        )
        return [
            partitioned.filter(col("range") == index).drop("range")
            for index in range(num_ranges)
        ]

    def _begin(self, spark: SparkSession, table: str) -> ResponseFiles:
        task_batch_size = max(1, self.wave_calls // self.callers)
        return begin_fetch(
            spark,
            get_table_path(self.folder, table),
            to_ddl(TABLES[table] | _OUTCOME_SCHEMA),
            task_batch_size,
        )

    def _landed(self, spark: SparkSession, table: str) -> DataFrame:
        path = get_table_path(self.folder, table)
        schema = to_ddl(TABLES[table] | _OUTCOME_SCHEMA)
        if not storage.exists(spark, path):
            return literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(path)

    def _append(
        self,
        files: ResponseFiles,
        calls: DataFrame,
        key: Sequence[str],
        service: Service,
        classifier: ResponseClassifier,
        prepare_records: Callable[[ResponseRecords], ResponseRecords],
        group_column: str | None = None,
    ) -> None:
        partitioned = calls.repartition(
            self.callers, *([group_column] if group_column else key)
        ).dropDuplicates(list(key))
        call_service(
            partitioned.sortWithinPartitions(*key),
            service,
            classifier,
            files,
            prepare_records,
            group_column,
        )


def write_fetch_outcomes(
    responses: DataFrame, path: str, policy: RetryPolicy | None = None
) -> DataFrame:
    """Write each fetch's outcome and final response body, and return the written table."""
    return write_table(resolve_fetch_outcomes(responses, policy).drop("document"), path)


def _get_last_attempts(attempts: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        attempts.groupBy(*key)
        .agg(max_by(struct(*attempts.columns), "attempt").alias("last"))
        .select("last.*")
    )
