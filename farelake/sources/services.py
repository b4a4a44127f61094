"""HTTP clients for the fare services, called from the executors."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice
from typing import Any, Protocol
from uuid import uuid4

import pyarrow as pa
import requests
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from farelake import errors
from farelake.functions.json_text import Body, split_body
from farelake.sources.answer_files import ResponseFiles, ResponseRecords

Call = Mapping[str, Any]
Reply = tuple[int | None, str | None]
ResponseClassifier = Callable[[int | None, str | None], str]

OK, INVALID, FAILED = "ok", "invalid", "failed"


@dataclass(frozen=True)
class RetryPolicy:
    """Linear backoff: after failed attempt ``k``, wait ``k`` times ``throttled_wait`` or ``error_wait`` seconds."""

    attempts: int = 3
    throttled_wait: float = 1.5
    error_wait: float = 0.8


class Service(Protocol):
    """Interface for a client that executes one planned API call at a time."""

    retries: RetryPolicy
    pause_seconds: float

    def send(self, session: requests.Session, call: Call, attempt: int) -> Reply:
        """Send a single request and return the status code and body."""


@dataclass(frozen=True)
class QuoteService:
    """Client that fetches the latest quotes for a route. ``url`` is the full endpoint URL."""

    url: str
    token: str = field(repr=False)
    currency: str = "usd"
    market: str = "us"
    timeout_seconds: float = 15
    pause_seconds: float = 0.2
    retries: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        _require_url_and_token("quote", self.url, self.token)

    def send(self, session: requests.Session, call: Call, attempt: int) -> Reply:
        """Request a year of quotes for the call's route."""
        route = {"origin": call["origin"], "destination": call["dest"]}
        base_params = {
            "currency": self.currency,
            "market": self.market,
            "period_type": "year",
            "token": self.token,
        }
        return _decode_response(
            session.get(
                self.url, params=route | base_params, timeout=self.timeout_seconds
            )
        )


@dataclass(frozen=True)
class SnapshotService:
    """Client that fetches all fares for a date. A failed date is not retried; its request resumes from that date."""

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30
    pause_seconds: float = 0
    retries: RetryPolicy = RetryPolicy(attempts=1, throttled_wait=0, error_wait=0)

    def __post_init__(self) -> None:
        _require_url_and_token("snapshot", self.base_url, self.token)

    def send(self, session: requests.Session, call: Call, attempt: int) -> Reply:
        """Request the fares for the call's ``run_date``."""
        response = session.get(
            f"{self.base_url.rstrip('/')}/fares",
            params={"date": call["run_date"].isoformat()},
            headers={"Authorization": f"Bearer {self.token}"},
            timeout=self.timeout_seconds,
        )
        return _decode_response(response)


def quote_outcome(status: int | None, body: str | None) -> str:
    """Return ``INVALID`` for HTTP 400 (invalid route), ``OK`` for HTTP 200 with any valid JSON, else ``FAILED``."""
    return (
        INVALID
        if status == 400
        else OK if status == 200 and _parse_body(body).kind else FAILED
    )


def snapshot_outcome(status: int | None, body: str | None) -> str:
    """Return ``OK`` for HTTP 200 with an array of records, top-level or under ``results``, else ``FAILED``."""
    return OK if status == 200 and _parse_body(body).elements is not None else FAILED


def call_service(
    calls_df: DataFrame,
    service: Service,
    judge: ResponseClassifier,
    response_files: ResponseFiles,
    kept: Callable[[ResponseRecords], ResponseRecords],
    group_column: str | None = None,
) -> None:
    """Execute the API calls and write the attempts selected by ``kept`` to ``response_files``.

    The records that ``kept`` returns must end with the call's final attempt. Each record has the call's columns
    plus ``attempt``, ``received_at``, ``http_status``, ``body`` and ``outcome``. Status and body are null if no
    response was received.

    Each partition makes its calls sequentially and pauses between them to limit the request rate. After a call
    fails, consecutive calls with the same ``group_column`` value are skipped. A retried task resumes after its
    last written file, so the contents and order of each partition must be deterministic.
    """
    job_id = uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last = None
        with requests.Session() as session:
            for batch_index, call_batch in enumerate(
                _batch_calls(batches, response_files.calls_each)
            ):
                file_name = f"{job_id}-{TaskContext.get().partitionId()}-{batch_index}"
                if responses := response_files.landed(file_name):
                    last = responses[-1]
                    continue
                for call in call_batch:
                    if (
                        group_column
                        and last
                        and last["outcome"] == FAILED
                        and last[group_column] == call[group_column]
                    ):
                        continue
                    responses += kept(
                        list(attempt_call(service, session, call, _wait, judge))
                    )
                    last = responses[-1]
                if responses:
                    response_files.land(file_name, responses)
        return iter(())

    calls_df.mapInArrow(process_partition, "landed string").write.format("noop").mode(
        "append"
    ).save()


def attempt_call(
    service: Service,
    session: requests.Session,
    call: Call,
    wait: Callable[[float], None] = time.sleep,
    judge: ResponseClassifier = quote_outcome,
) -> Iterator[dict[str, Any]]:
    """Yield one record per attempt, retrying until the outcome is not ``FAILED`` or retries are exhausted."""
    policy = service.retries
    for attempt in range(1, policy.attempts + 1):
        try:
            status, body = service.send(session, call, attempt)
        except requests.RequestException:
            # Suppress the exception deliberately: its message includes the URL, which would leak the token.
            status, body = None, None
        response = {"http_status": status, "body": body, "outcome": judge(status, body)}
        yield {**call, "attempt": attempt, "received_at": datetime.now(UTC), **response}
        if response["outcome"] != FAILED:
            break
        wait(attempt * (policy.throttled_wait if status == 429 else policy.error_wait))
    wait(service.pause_seconds)


def _batch_calls(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[Call]]:
    slices = (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )
    calls = (call for batch_slice in slices for call in batch_slice.to_pylist())
    while call_batch := list(islice(calls, size)):
        yield call_batch


def _wait(seconds: float) -> None:
    # Skip sleep(0), which would still yield the CPU.
    if seconds:
        time.sleep(seconds)


def _decode_response(response: requests.Response) -> Reply:
    return response.status_code, response.content.decode(errors="replace")


def _parse_body(body: str | None) -> Body:
    try:
        return split_body(body, "results")
    except RecursionError:
        # Retrying would not help. Accept the response so it is stored and the downstream job can report it.
        return Body("array", [])


def _require_url_and_token(service: str, url: str, token: str) -> None:
    if not url.strip() or not token.strip():
        raise errors.InputError(f"the {service} service needs an address and a token")


# Pickle both modules by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
