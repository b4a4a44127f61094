"""Row-by-row reference implementations of the text-parsing queries in pure Python.

Each public function is named after its query and takes ``read``, which returns a table's rows as dicts.
"""

from collections import defaultdict
from datetime import UTC, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import takewhile
from operator import itemgetter

from farelake.schemas import FARE_KEY, RAW_FARE_SCHEMA
from tests import plain_text as text


def fetch_route_quotes(read):
    for key, responses in _group_by(
        read("quote_responses"), "run_id", "origin", "dest"
    ).items():
        attempts = [*sorted(responses, key=itemgetter("response_id")), {}, {}][:3]
        errors = list(
            takewhile(lambda response: not _is_terminal_response(response), attempts)
        )
        backoffs = (
            Decimal("1.5" if error.get("http_status") == 429 else "0.8") * k
            for k, error in enumerate(errors, 1)
        )
        if len(errors) == 3:
            yield *key, "failed", 3, None, sum(backoffs)
        else:
            final_response = attempts[len(errors)]
            outcome = "ok" if final_response["http_status"] == 200 else "invalid"
            yield *key, outcome, len(errors) + 1, final_response["response_id"], sum(
                backoffs
            )


def flatten_quotes(read):
    runs = {run["run_id"]: run for run in read("collector_runs")}
    for response in read("quote_responses"):
        if response["http_status"] == 200 and response["run_id"] in runs:
            for item_no, quote in enumerate(
                _parse_quotes(runs[response["run_id"]], text.as_json(response["body"])),
                1,
            ):
                yield response["response_id"], item_no, *quote


def ingest_summary(read):
    fetches = _replay_fetches(read)
    for run in read("collector_runs"):
        payloads = [payload for *_, payload in fetches[run["run_id"]]]
        objects = [payload for payload in payloads if isinstance(payload, dict)]
        n_written = sum(
            quote[-1] == "kept"
            for payload in objects
            for quote in _parse_quotes(run, payload)
        )
        n_invalid = sum(
            payload.get("success") is False and payload.get("data") in (None, [])
            for payload in objects
        )
        yield run["run_id"], len(payloads), n_written, n_invalid, len(payloads) - len(
            objects
        )


def collect_quotes_to_bronze(read):
    fetches = _replay_fetches(read)
    for feed_day, runs in _group_by(
        read("collector_runs"), "feed_id", "snapshot_date"
    ).items():
        latest_run = max(runs, key=itemgetter("run_id"))
        for origin, dest, payload in fetches[latest_run["run_id"]]:
            for depart_date, price, *details, status in _parse_quotes(
                latest_run, payload
            ):
                if status == "kept":
                    yield *feed_day, origin, dest, depart_date, price, latest_run[
                        "scrape_ts"
                    ], *details


def unwrap_snapshots(read):
    columns = (
        "snapshot_date",
        "origin",
        "dest",
        "depart_date",
        "airline",
        "cabin",
        "price_usd",
        "scrape_ts",
    )
    for response in read("snapshot_responses"):
        for record_no, record in enumerate(_parse_records(response) or [], 1):
            values = [
                (text.as_number if c == "price_usd" else text.string)(
                    _dict_or_empty(record).get(c)
                )
                for c in columns
            ]
            yield response["request_id"], response["run_date"], record_no, *values


def backfill_summary(read):
    for request, days, batches, responses in _replay_requests(read):
        resume_date = reason = None
        if len(batches) < len(days):
            resume_date = days[len(batches)]
            response = responses[len(batches)]
            reason = (
                "no_answer"
                if not response
                else "bad_body" if response["http_status"] == 200 else "http_error"
            )
        yield request["request_id"], len(days), len(batches), sum(
            map(len, batches)
        ), resume_date, reason


def ingest_snapshots_to_bronze(read):
    partitions = {}
    for request, days, batches, _ in _replay_requests(read):
        for day, records in zip(days, batches, strict=False):
            partitions[request["feed_id"], day] = (request["request_id"], len(records))
    return [key + value for key, value in partitions.items()]


def daily_refresh(read):
    valid_responses = [
        response
        for response in read("snapshot_responses")
        if _parse_records(response) is not None
    ]
    for feed_day, responses in _group_by(
        valid_responses, "feed_id", "run_date"
    ).items():
        for record in map(
            _dict_or_empty, _parse_records(max(responses, key=itemgetter("request_id")))
        ):
            snapshot_date, origin, dest, depart_date, airline, _, _, scrape_ts = (
                _cast_record(record)
            )
            price = text.as_money(record.get("price_usd"))
            if price is not None:
                lead_days = (
                    (depart_date - snapshot_date).days
                    if snapshot_date and depart_date
                    else None
                )
                codes = (origin and origin.upper(), dest and dest.upper())
                yield *feed_day, snapshot_date, *codes, depart_date, lead_days, price, scrape_ts, airline


def read_bronze_jsonl(read):
    for path, record in _read_jsonl(read):
        yield path, text.parse_partition_date(path), *_cast_record(
            _dict_or_empty(record)
        ), not isinstance(record, dict)


def convert_jsonl_to_csv(read):
    for (
        _,
        day,
        snapshot_date,
        origin,
        dest,
        depart_date,
        airline,
        _,
        price,
        scrape_ts,
        is_corrupt,
    ) in read_bronze_jsonl(read):
        if day and not is_corrupt:
            yield day, snapshot_date, origin or None, dest or None, depart_date, price, scrape_ts, airline or None, None, None


def stream_landing_monitor(read):
    for (day,), lines in _group_by(read_bronze_jsonl(read), 1).items():
        records = [line for line in lines if not line[-1]]
        n_wrong_partition = sum(
            day is not None and record[2] not in (None, day) for record in records
        )
        n_null_price = sum(record[8] is None for record in records)
        yield day, len({line[0] for line in lines}), len(records), len(lines) - len(
            records
        ), n_wrong_partition, n_null_price


def read_bronze_csv(read):
    columns = (*RAW_FARE_SCHEMA, "airline", "cabin", "carrier", "currency")
    for path, header, lines in _read_csv_files(read):
        for row_no, fields in enumerate(lines, 1):
            row = _fields_to_dict(map(text.standard_name, header), fields)
            yield path, row_no, text.parse_partition_date(path), *map(row.get, columns)


def standardize_columns(read):
    occurrences = [
        (name, text.parse_partition_date(path))
        for path, header, _ in _read_csv_files(read)
        for name in set(header)
    ]
    for (name,), group in _group_by(occurrences, 0).items():
        days = [day for _, day in group if day]
        yield name, text.standard_name(name), len(group), min(days, default=None), max(
            days, default=None
        )


def check_shape(read):
    for path, header, lines in _read_csv_files(read):
        missing_columns = [
            name for name in FARE_KEY if name not in map(text.standard_name, header)
        ]
        n_ragged = sum(len(fields) != len(header) for fields in lines)
        yield path, len(lines), len(header), n_ragged, missing_columns, bool(
            lines
        ) and not missing_columns


def bronze_to_silver(read):
    deduplicated = {}
    for (
        _,
        _,
        _,
        snapshot_date,
        origin,
        dest,
        depart_date,
        price,
        *attributes,
    ) in read_bronze_csv(read):
        key = (
            text.as_date(snapshot_date),
            text.normalize_code(origin),
            text.normalize_code(dest),
            text.as_date(depart_date),
            text.as_number(price),
        )
        if None not in key and key[-1] > 0:
            deduplicated[key] = attributes[:6]
    return [(*key, *attributes) for key, attributes in deduplicated.items()]


def conform_raw(read):
    return [
        _parse_fields([row[name] for name in RAW_FARE_SCHEMA], text.as_whole_number)
        for row in read("bronze_rows")
    ]


def load_latest_snapshot(read):
    files = [
        file
        for file in _read_csv_files(read)
        if file[0].endswith("/fares.csv") and text.parse_partition_date(file[0])
    ]
    latest_date = max(text.parse_partition_date(path) for path, _, _ in files)
    for path, header, lines in files:
        rows = [_align_to_raw_schema(header, fields) for fields in lines]
        code_too_long = any(len(code or "") > 8 for row in rows for code in row[1:3])
        price_overflows = any(
            text.as_number(row[4]) is not None and text.as_money(row[4]) is None
            for row in rows
        )
        if (
            text.parse_partition_date(path) == latest_date
            and not code_too_long
            and not price_overflows
        ):
            yield from (_parse_fields(row, text.as_whole_number) for row in rows)


def load_csv_strict(read):
    for _, _, lines in _read_csv_files(read):
        has_encoding_errors = any(
            "\ufffd" in (field or "") for fields in lines for field in fields
        )
        if not has_encoding_errors and all(
            _matches_raw_schema(fields) and all(len(c or "") <= 8 for c in fields[1:3])
            for fields in lines
        ):
            yield from map(_parse_fields, lines)


def load_csv_lenient(read):
    def fits_byte_limits(fields):
        return all(
            len((fields[i] or "").encode()) <= max_bytes
            for i, max_bytes in ((1, 8), (2, 8), (6, 256))
        )

    for _, _, lines in _read_csv_files(read):
        cleaned = [
            [f.replace("\ufffd", "?") if f and text.strip(f) else None for f in fields]
            for fields in lines
        ]
        if all(
            _matches_raw_schema(fields) and fits_byte_limits(fields)
            for fields in cleaned
        ):
            yield from map(_parse_fields, cleaned)


def refresh_raw_history(read):
    fares = [
        (
            "csv",
            *itemgetter(0, 3, 4, 6)(
                _parse_fields(_align_to_raw_schema(header, fields))
            ),
        )
        for path, header, lines in _read_csv_files(read)
        for fields in lines
        if path.endswith("/fares.csv")
    ]
    for path, record in _read_jsonl(read):
        if path.endswith("/fares.jsonl") and isinstance(record, dict):
            snapshot_date, _, _, depart_date, airline, *_ = _cast_record(record)
            fares.append(
                (
                    "jsonl",
                    snapshot_date,
                    depart_date,
                    text.as_money(record.get("price_usd")),
                    airline,
                )
            )
    for key, group in _group_by(fares, 0, 1).items():
        depart_dates, prices, gates = (
            [fare[i] for fare in group if fare[i] is not None] for i in (2, 3, 4)
        )
        yield *key, len(group), len(depart_dates), len(prices), len(gates), (
            sum(prices) if prices else None
        )


def latest_snapshot_to_reports(read):
    report = []
    for route, group in _group_by(
        _build_facts(load_latest_snapshot(read)), 1, 2
    ).items():
        prices = [fact[3] for fact in group]
        mean = (sum(prices) / len(prices)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        report.append((*route, min(prices), mean, max(prices), len(prices)))
    return sorted(
        report,
        key=lambda row: (-row[3], row[0] is None, row[0], row[1] is None, row[1]),
    )[:50]


def load_build_verify(read):
    raw = list(load_csv_lenient(read))
    facts = _build_facts(raw)
    return [
        ("raw.fares", len(raw)),
        ("staging.stg_fares", len(facts)),
        ("marts.fact_fares", len(facts)),
        ("marts.dim_date", len({fact[0] for fact in facts})),
        ("marts.dim_route", len({fact[1:3] for fact in facts})),
    ]


def validate_silver(read):
    silver = read("silver_fares")
    null_counts = {
        name: sum(row[name] is None or row[name] != row[name] for row in silver)
        for name in FARE_KEY
    }
    issues = [
        f"null_rate_too_high: {name}={n / len(silver):.3f} > 0.000"
        for name, n in null_counts.items()
        if n
    ]
    if n_non_positive := sum(
        row["price_usd"] is not None and row["price_usd"] <= 0 for row in silver
    ):
        issues.append(f"price_usd_non_positive_rows: {n_non_positive}")
    if invalid_cabins := {row["cabin"] for row in silver} - {
        None,
        "economy",
        "premium_economy",
        "business",
        "first",
    }:
        issues.append(
            "invalid_cabin_values: ['" + "', '".join(sorted(invalid_cabins)[:10]) + "']"
        )
    return [(len(silver), len(silver[0]), issues, not issues)]


def _group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _dict_or_empty(value):
    return value if isinstance(value, dict) else {}


def _is_terminal_response(response):
    status = response.get("http_status")
    return status == 400 or (
        status == 200 and text.as_json(response["body"]) is not text.INVALID_JSON
    )


def _replay_fetches(read):
    """Return each route's final JSON payload by run ID, treating a rejected route as an unsuccessful response."""
    bodies = {
        response["response_id"]: response["body"]
        for response in read("quote_responses")
    }
    fetches = defaultdict(list)
    for run_id, origin, dest, outcome, _, response_id, _ in fetch_route_quotes(read):
        payload = (
            {"success": False}
            if outcome == "invalid"
            else text.as_json(bodies.get(response_id))
        )
        fetches[run_id].append((origin, dest, payload))
    return fetches


def _parse_quotes(run, payload):
    items = _dict_or_empty(payload).get("data")
    horizon_days = 150 if run["days_ahead"] is None else run["days_ahead"]
    for item in map(_dict_or_empty, items if isinstance(items, list) else []):
        depart_date = text.as_departure(item.get("depart_date"))
        price = text.as_number(item.get("value"))
        status = "no_price" if price is None else "kept"
        if (
            depart_date is None
            or (depart_date - run["snapshot_date"]).days > horizon_days
        ):
            status = "beyond_horizon" if depart_date else "no_date"
        int_values = (
            text.as_integer(item.get(name))
            for name in ("trip_class", "number_of_changes")
        )
        yield depart_date, price, text.string(
            item.get("gate")
        ) or None, *int_values, status


def _parse_records(response):
    payload = (
        text.as_json(response["body"])
        if response and response["http_status"] == 200
        else None
    )
    records = payload.get("results") if isinstance(payload, dict) else payload
    return records if isinstance(records, list) else None


def _replay_requests(read):
    """Yield (request, requested days, record batches written, daily responses) in request ID order."""
    responses = {
        (response["request_id"], response["run_date"]): response
        for response in read("snapshot_responses")
    }
    for request in sorted(read("ingest_requests"), key=itemgetter("request_id")):
        days = [
            request["single_date"] or request["requested_at"].astimezone(UTC).date()
        ]
        if request["start_date"]:
            day_count = 1 if request["day_count"] is None else request["day_count"]
            days = [
                request["start_date"] + timedelta(offset) for offset in range(day_count)
            ]
        daily_responses = [responses.get((request["request_id"], day)) for day in days]
        yield request, days, list(
            takewhile(
                lambda records: records is not None,
                map(_parse_records, daily_responses),
            )
        ), daily_responses


def _read_jsonl(read):
    lines = [
        line for line in read("bronze_jsonl_lines") if text.strip(line["line_text"])
    ]
    return [(line["file_path"], text.as_json(line["line_text"])) for line in lines]


def _cast_record(record):
    snapshot_date, depart_date = (
        text.as_date(record.get(name)) for name in ("snapshot_date", "depart_date")
    )
    origin, dest, airline, cabin = (
        text.string(record.get(name)) for name in ("origin", "dest", "airline", "cabin")
    )
    price = text.as_number(record.get("price_usd"))
    scrape_ts = text.as_time(record.get("scrape_ts"))
    return snapshot_date, origin, dest, depart_date, airline, cabin, price, scrape_ts


def _read_csv_files(read):
    for (path,), group in sorted(
        _group_by(read("bronze_csv_lines"), "file_path").items()
    ):
        header, *lines = (
            line["line_text"] for line in sorted(group, key=itemgetter("line_no"))
        )
        if path.endswith(".csv"):
            names = [
                name or ""
                for name in text.parse_csv_line(header.removeprefix("\ufeff"))
            ]
            yield path, names, [text.parse_csv_line(line) for line in lines if line]


def _fields_to_dict(names, fields):
    row = {}
    for i, name in enumerate(names):
        row.setdefault(name, (fields[i] or None) if i < len(fields) else None)
    return row


def _align_to_raw_schema(header, fields):
    row = _fields_to_dict((text.strip(name).lower() for name in header), fields)
    row.setdefault("gate", row.get("airline"))
    return [row.get(name) for name in RAW_FARE_SCHEMA]


def _parse_fields(fields, as_count=text.as_integer):
    parsers = [
        text.as_date,
        text.string,
        text.string,
        text.as_date,
        text.as_money,
        text.as_time,
        text.string,
    ]
    return tuple(
        parse(field)
        for parse, field in zip([*parsers, as_count, as_count], fields, strict=True)
    )


def _matches_raw_schema(fields):
    return len(fields) == 9 and _parse_fields(fields).count(None) == fields.count(None)


def _build_facts(raw):
    return [
        (row[0], *(code and code.upper() for code in row[1:3]), row[4])
        for row in raw
        if row[4] is not None
    ]
