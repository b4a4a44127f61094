"""Test API fetching with a fake HTTP session. All URLs and tokens are dummy values."""

import subprocess
import sys
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
import requests
from pyspark import cloudpickle
from pyspark.errors import PythonException

from farelake.errors import InputError
from farelake.plans import ingestion
from farelake.plans.fetching import LandingZone
from farelake.sources import services
from farelake.sources.answer_files import begin_fetch
from farelake.sources.services import (
    QuoteService,
    RetryPolicy,
    SnapshotService,
    attempt_call,
)
from tests.helpers import inject_failure, jan, rows, table, utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE_SERVICE = QuoteService("https://quotes.example/latest", "made-up-token")
ROUTE = {"origin": "ATL", "dest": "JFK"}


class FakeSession:
    def __init__(self, *replies):
        self.replies, self.requests = list(replies), []

    def get(self, url, **kwargs):
        self.requests.append((url, kwargs))
        reply = self.replies.pop(0)
        if reply is None:
            raise requests.Timeout(f"{url}?token=made-up-token")
        return SimpleNamespace(status_code=reply[0], content=reply[1].encode())


@dataclass(frozen=True)
class CountingService:
    """Fake service that writes a marker file per attempt and returns HTTP 429 on each call's first attempt."""

    folder: str
    body: str
    retries: RetryPolicy = RetryPolicy(throttled_wait=0, error_wait=0)
    pause_seconds: float = 0

    def send(self, session, call, attempt):
        Path(self.folder, f"attempt-{uuid4().hex}").touch()
        return (429, "") if attempt == 1 else (200, self.body)


@dataclass(frozen=True)
class CrashingService:
    """Fake service that writes a marker file per call and raises on call number ``stop_at``.

    Calls with ``request_id`` 1 return HTTP 503.
    """

    folder: str
    stop_at: int = 0
    retries: RetryPolicy = RetryPolicy(attempts=1, throttled_wait=0, error_wait=0)
    pause_seconds: float = 0

    def send(self, session, call, attempt):
        Path(self.folder, f"attempt-{uuid4().hex}").touch()
        if len(list(Path(self.folder).glob("attempt-*"))) == self.stop_at:
            raise RuntimeError("stopped for the test")
        return (503, "") if call.get("request_id") == 1 else (200, "[]")


def routes(spark, count):
    return spark.range(count).selectExpr(
        "id AS run_id", "'ATL' AS origin", "'JFK' AS dest"
    )


@pytest.mark.parametrize(
    ("replies", "waits"),
    [
        ([(200, "{}")], []),
        ([(400, "bad request")], []),
        ([(429, ""), (429, ""), (200, "null")], [1.5, 3.0]),
        ([(200, "<html>"), (200, "NaN"), (200, "[]")], [0.8, 1.6]),
        ([(500, "{}"), None, (429, "")], [0.8, 1.6, 4.5]),
    ],
)
def test_call_retries_transient_failures_with_backoff(replies, waits):
    actual_waits = []
    attempts = list(
        attempt_call(
            QUOTE_SERVICE,
            FakeSession(*replies, (200, "{}")),
            ROUTE,
            actual_waits.append,
        )
    )
    assert [attempt["http_status"] for attempt in attempts] == [
        reply and reply[0] for reply in replies
    ]
    assert actual_waits == pytest.approx([*waits, 0.2])
    assert "made-up-token" not in repr(attempts) + repr(QUOTE_SERVICE)


def test_requests_include_query_params_and_credentials():
    session = FakeSession((200, "{}"), (503, ""))
    QUOTE_SERVICE.send(session, ROUTE, 1)
    snapshot_service = SnapshotService("https://snapshots.example/", "made-up-token")
    assert len(list(attempt_call(snapshot_service, session, {"run_date": jan(5)}))) == 1
    query_params = {
        "currency": "usd",
        "market": "us",
        "period_type": "year",
        "token": "made-up-token",
    }
    auth_headers = {"Authorization": "Bearer made-up-token"}
    assert session.requests == [
        (
            QUOTE_SERVICE.url,
            {
                "params": {"origin": "ATL", "destination": "JFK"} | query_params,
                "timeout": 15,
            },
        ),
        (
            "https://snapshots.example/fares",
            {"params": {"date": "2026-01-05"}, "headers": auth_headers, "timeout": 30},
        ),
    ]


@pytest.mark.parametrize("service", [QuoteService, SnapshotService])
def test_service_rejects_blank_token(service):
    with pytest.raises(InputError):
        service("https://fares.example", " ")


def test_service_unpickles_without_farelake_installed():
    unpickle_script = "import pickle, sys; sys.modules['farelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps((QUOTE_SERVICE, attempt_call)),
        check=True,
    )


def test_reusing_quotes_does_not_refetch_routes(spark, tmp_path):
    service = CountingService(
        str(tmp_path), '{"data": [{"depart_date": "2026-02-01", "value": 9}]}'
    )
    run = {"run_id": 1, "feed_id": 1, "snapshot_date": jan(5), "scrape_ts": utc(5)}
    run |= {"origins": "ATL,atl", "dests": "JFK,LAX"}
    runs_df = table(spark, "collector_runs", [run])
    landing = LandingZone(str(tmp_path / "landing"), callers=2)
    landing.fetch_quotes(runs_df, service)
    responses_df = landing.fetch_quotes(runs_df, service)
    assert (
        ingestion.collect_quotes(
            runs_df, responses_df, str(tmp_path / "bronze")
        ).rows_written
        == 2
    )
    assert (
        responses_df.select("response_id").distinct().count()
        == len(list(tmp_path.glob("attempt-*")))
        == 4
    )


def test_fetch_snapshots_keeps_final_response_per_day(spark, tmp_path):
    request = {
        "request_id": 1,
        "feed_id": 7,
        "requested_at": utc(9),
        "start_date": jan(5),
        "day_count": 2,
    }
    landing = LandingZone(str(tmp_path / "landing"))
    service = CountingService(str(tmp_path), "[]")
    responses_df = landing.fetch_snapshots(
        table(spark, "ingest_requests", [request]), service
    )
    assert sorted(rows(responses_df, "feed_id", "run_date", "body")) == [
        (7, jan(5), "[]"),
        (7, jan(6), "[]"),
    ]


def test_restart_fetches_only_interrupted_batch(spark, tmp_path, monkeypatch):
    service = CountingService(str(tmp_path), "{}")
    landing = LandingZone(str(tmp_path / "landing"), 2, wave_calls=3)
    runs_df = table(
        spark, "collector_runs", [{"run_id": 1, "origins": "A,B,C", "dests": "D,E,F"}]
    )
    inject_failure(monkeypatch, LandingZone, "_append", on_call=3)
    with pytest.raises(RuntimeError):
        landing.fetch_quotes(runs_df, service)
    assert (
        spark.read.parquet(f"{landing.folder}/quote_responses.parquet").count() == 2 * 6
    )
    assert (
        landing.fetch_quotes(runs_df, service).count()
        == len(list(tmp_path.glob("attempt-*")))
        == 2 * 9
    )


def test_request_skips_remaining_days_after_failure(spark, tmp_path):
    request = {
        "feed_id": 7,
        "requested_at": utc(9),
        "start_date": jan(5),
        "day_count": 4,
    }
    requests_df = table(
        spark,
        "ingest_requests",
        [request | {"request_id": request_id} for request_id in (1, 2)],
    )
    landing = LandingZone(str(tmp_path / "landing"), 1, wave_calls=3)
    service = CountingService(str(tmp_path), "{}")
    responses_df = landing.fetch_snapshots(requests_df, service)
    assert sorted(rows(responses_df, "request_id", "run_date")) == [
        (1, jan(5)),
        (2, jan(5)),
    ]


def test_spark_job_count_does_not_grow_with_batch_count(spark, tmp_path):
    def count_jobs(num_calls):
        job_group, sc = uuid4().hex, spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        landing = LandingZone(str(tmp_path / job_group), 2, wave_calls=2)
        responses_df = landing.land_quotes(
            routes(spark, num_calls), CrashingService(str(tmp_path))
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert responses_df.count() == num_calls
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(60) <= count_jobs(12)


def test_mid_job_crash_preserves_committed_batches(spark, tmp_path):
    landing = LandingZone(str(tmp_path / "landing"), 1, wave_calls=2)
    service = CrashingService(str(tmp_path), stop_at=6)
    with pytest.raises(PythonException, match="stopped for the test"):
        landing.land_quotes(routes(spark, 40), service)
    assert spark.read.parquet(f"{landing.folder}/quote_responses.parquet").count() == 4
    assert sorted(rows(landing.land_quotes(routes(spark, 40), service), "run_id")) == [
        (run_id,) for run_id in range(40)
    ]
    assert len(list(tmp_path.glob("attempt-*"))) == 40 + 2


def test_task_retry_skips_committed_calls_and_failed_requests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(services, "uuid4", lambda: SimpleNamespace(hex="same-job"))
    days_df = spark.range(0, 9, 1, 1).selectExpr(
        "id DIV 3 AS request_id", "id % 3 AS day"
    )
    writer = begin_fetch(
        spark,
        str(tmp_path / "days"),
        "request_id bigint, day bigint, outcome string",
        2,
    )
    call_args = (
        days_df,
        CrashingService(str(tmp_path), stop_at=5),
        services.snapshot_outcome,
        writer,
        list,
        "request_id",
    )
    with pytest.raises(PythonException, match="stopped for the test"):
        services.call_service(*call_args)
    services.call_service(*call_args)
    written_rows = rows(spark.read.parquet(writer.folder), "request_id", "day")
    assert sorted(written_rows) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert len(list(tmp_path.glob("attempt-*"))) == len(written_rows) + 1


def test_stale_writer_is_fenced_after_restart(spark, tmp_path):
    stale_writer, active_writer = (
        begin_fetch(spark, str(tmp_path), "body string", 1) for _ in range(2)
    )
    with pytest.raises(RuntimeError, match="taken over"):
        stale_writer.land("late", [{"body": "old"}])
    active_writer.land("first", [{"body": "new"}])
    assert rows(spark.read.parquet(str(tmp_path))) == [("new",)]
