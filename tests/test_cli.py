import pytest

from farelake.cli import main
from tests.helpers import (
    RAW_HEADER,
    read_data_files,
    fare,
    jan,
    rows,
    table,
    utc,
    write_files,
)


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


def test_pipeline_runs_end_to_end(run, tmp_path, capsys):
    lines = [
        f"2026-01-0{day},ATL,JFK,2026-02-14,{100 + day},2026-01-0{day}T00:00:00Z,Aero,0,0"
        for day in (1, 2)
    ]
    bronze_dir = write_files(
        tmp_path / "bronze",
        {"dt=2026-01-02/fares.csv": "\n".join((RAW_HEADER, *lines))},
    )
    warehouse_args = f"--warehouse {tmp_path}/warehouse --raw-schema landed"
    assert run(f"clean --bronze {bronze_dir} --silver {tmp_path}/silver") == 0
    assert (
        run(f"validate --silver {tmp_path}/silver --report {tmp_path}/report.json") == 0
    )
    assert run(f"load-latest --bronze {bronze_dir} {warehouse_args}") == 0
    assert run(f"build {warehouse_args}") == 0
    assert run(f"export --reports {tmp_path}/reports {warehouse_args}") == 0
    assert run(f"freshness {warehouse_args}") == 1
    assert (
        b"ATL,JFK,101.00,101.50,102.00,2"
        in read_data_files(tmp_path / "reports")["min_avg_by_route.csv"]
    )
    assert "dim_route" in capsys.readouterr().out


def test_all_load_commands_work_on_the_same_warehouse(spark, run, tmp_path):
    csv_files = {
        f"{day}/fares.csv": f"{RAW_HEADER}\n2026-01-0{day},ATL,JFK,2026-02-14,{day},,,,\n"
        for day in (1, 2)
    }
    write_files(tmp_path, csv_files)
    table(spark, "fare_drops", [fare(2, 5, landed_at=utc(9))]).write.parquet(
        f"{tmp_path}/drops"
    )

    def run_and_get_prices(command):
        assert run(f"{command} --warehouse {tmp_path}/warehouse") == 0
        return sorted(price for (price,) in rows(spark.table("raw.fares"), "price_usd"))

    def prepare_daily_run(price):
        body = f'[{{"snapshot_date": "2026-01-01", "origin": "A", "dest": "B", "price_usd": {price}}}]'
        response = {
            "request_id": price,
            "feed_id": 1,
            "run_date": jan(3),
            "http_status": 200,
            "body": body,
        }
        table(spark, "snapshot_responses", [response]).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        return f"run-daily --inbox {tmp_path}/inbox --state {tmp_path}/state --bronze {tmp_path}/bronze"

    assert run_and_get_prices(f"run-bulk --bronze {tmp_path}/1") == [1]
    assert run_and_get_prices(prepare_daily_run(3)) == [1, 3]
    assert run_and_get_prices(f"load-strict --bronze {tmp_path}/2") == [1, 2, 3]
    assert run_and_get_prices(f"redeliver --deliveries {tmp_path}/drops") == [1, 3, 5]
    assert (
        run_and_get_prices(prepare_daily_run(4))
        == run_and_get_prices("build")
        == [1, 4, 5]
    )
    assert spark.table("marts.fact_fares").count() == 3


def test_missing_token_or_input_exits_with_code_one(run, tmp_path, monkeypatch):
    monkeypatch.delenv("FARELAKE_QUOTE_TOKEN", raising=False)
    assert (
        run(
            f"collect --url https://quotes.example --landing {tmp_path} --bronze {tmp_path}"
        )
        == 1
    )
    assert run(f"clean --bronze {tmp_path} --silver {tmp_path}/silver") == 1


def test_failed_backfill_logs_resume_date(run, tmp_path, monkeypatch, caplog):
    # The token is a dummy value, and the URL has no scheme, so no request can be sent.
    monkeypatch.setenv("FARELAKE_SNAPSHOT_TOKEN", "made-up-token")
    assert (
        run(
            f"ingest --url nowhere --landing {tmp_path}/landing --bronze {tmp_path}/bronze --start 2026-01-05"
        )
        == 1
    )
    assert "stopped by http_error; resume with --start 2026-01-05" in caplog.text


def test_query_writes_full_result(spark, run, data_dir, tmp_path):
    assert (
        run(
            f"query --name layer_row_counts --data-dir {data_dir} --output {tmp_path}/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_stream_processes_available_data_and_stops(spark, run, tmp_path, capsys):
    table(spark, "raw_fares", [fare(1, 90), fare(2, 95)]).write.parquet(
        f"{tmp_path}/inbox"
    )
    assert (
        run(f"stream --job signals --inbox {tmp_path}/inbox --state {tmp_path}/state")
        == 0
    )
    assert "wait" in capsys.readouterr().out


def test_watch_writes_landing_metrics(spark, run, tmp_path):
    # The truncated line is synthetic test data.
    bronze_dir = write_files(
        tmp_path / "bronze",
        {"feed_id=1/dt=2026-01-05/fares.jsonl": '{"price_usd": 9}\n{"pri\n'},
    )
    assert run(f"watch --bronze-jsonl {bronze_dir} --state {tmp_path}/state") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/state/landings")) == [
        (1, 1, 1, 0, 0, jan(5))
    ]
