"""Edge-case rows for every table. All of them, including the corrupted text, are synthetic test data."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.schemas import RAW_FARE_SCHEMA
from tests.helpers import RAW_HEADER, jan, utc

AIRPORT_CODES = [
    "ATL",
    "atl",
    " ATL",
    "\tjfk\u00a0",
    "JFK",
    "NAN",
    "",
    "  ",
    "A-B",
    "A",
    "B-C",
    "C",
    "mün",
    "12345678",
]
DATES = [
    *(
        "2026-01-05",
        "2026/01/05",
        "20260105",
        "01/05/2026",
        "\u2003 2026-01-06\t",
        "2024-02-29",
        "0001-01-01",
    ),
    *(
        "2026",
        "2026-02-30",
        "2026-1-5",
        "2026/01-05",
        "13/01/2026",
        "0000-01-01",
        "２０２６-01-05",
        "",
        " ",
    ),
    *(
        "2026-01-05T23:30:00-05:00",
        "2026-01-05junk",
        "20260105T1",
        "2026-06-04",
        "2026-06-05",
        "9999-12-31",
    ),
]
TIMESTAMPS = [
    *(
        "2026-01-05T01:02:03Z",
        "2026-01-05 01:02:03",
        " 2026-01-05T23:30:00.123456-05:00 ",
        "2026-01-05T01:02:03.5",
    ),
    *(
        "2026-01-05T01:02:03.1234567Z",
        "2026-01-05T24:00:00Z",
        "2026-01-05T01:02:60Z",
        "2026-01-05T01:02Z",
    ),
    *(
        "2026-01-05",
        "2026-01-05T01:02:03+0530",
        "2026-02-30T01:02:03Z",
        "2026-01-05t01:02:03z",
        "now",
        "",
    ),
]
NUMBERS = [
    *(
        "100",
        "100.0",
        "1e2",
        "+100.",
        " 100\u00a0",
        ".5",
        "1.005",
        "2.675",
        "-1.005",
        "0.004",
        "0",
        "-0",
        "0e99",
    ),
    *(
        "1.00499999999999999999",
        "99999999.994",
        "1e-400",
        "1e999",
        "NaN",
        "Infinity",
        "12d",
        "$12",
        "12,5",
        ".",
    ),
    *("0x10", "1_0", "١٢", "1e", ""),
]
OVERSIZED_NUMBERS = ["99999999.995", "1e30", "-100000000"]
INTEGERS = [
    "0",
    "+1",
    " 2 ",
    "-1",
    "007",
    "1.0",
    "1.9",
    "2e0",
    "2147483647",
    "2147483648",
    "-2147483648",
    "Y",
    "",
]
GATES = [
    "Aero",
    "aero",
    " Aero",
    "Aero, Ltd.",
    'Say "hi"',
    '"',
    "back\\slash",
    "雲帆",
    "",
    "  ",
    "#1",
    "null",
    "é" * 128,
]
JSON_VALUES = [
    None,
    True,
    False,
    0,
    1.9,
    -1.9,
    20260105,
    1.005,
    2147483647.5,
    3e10,
    1e-7,
    10**40,
    [],
    [1],
    {"a": 1},
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[1]",
    "<html>",
    "{",
    '{"a": 1} x',
    '{"a": 1}{}',
    "{'a': 1}",
]
INVALID_JSON_OBJECTS += [
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\t"}',
    "[],0",
    "[]]",
    '{"a": 1} // note',
    "\u00a0{}",
]
HEADERS = [
    RAW_HEADER,
    "\ufeff" + RAW_HEADER,
    'Snapshot Date," Origin ",DEST,Depart-Date,Price USD,Fare.Basis,load_ts,,file_path',
    "dest,origin,snapshot_date,depart_date,price_usd,origin,airline,cabin,scrape_ts",
    " SNAPSHOT_DATE,origin,dest,depart_date,price_usd,scrape_ts,gate,airline,number_of_changes",
    "origin,dest",
    "",
]
LATEST_DATE = "2026-03-01"

_SAMPLES_BY_COLUMN = dict(
    zip(
        RAW_FARE_SCHEMA,
        [
            DATES,
            AIRPORT_CODES,
            AIRPORT_CODES,
            DATES,
            NUMBERS,
            TIMESTAMPS,
            GATES,
            INTEGERS,
            INTEGERS,
        ],
        strict=True,
    )
)
_FIRST_ID = 10**9


def write_tables(source_dir, target_dir, seed=7):
    """Copy the tables from ``source_dir`` to ``target_dir`` with edge-case rows mixed in."""
    draw = random.Random(seed)
    for name, generate_rows in _ROW_GENERATORS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        records = source_table.to_pylist() + list(generate_rows(draw))
        draw.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            target_dir / f"{name}.parquet",
        )


def _random_fare_strings(draw, edge_case_rate):
    return {
        name: draw.choice(samples if draw.random() < edge_case_rate else samples[:4])
        for name, samples in _SAMPLES_BY_COLUMN.items()
    }


def _random_json_object(draw, samples_by_key):
    if draw.random() < 0.08:
        return json.dumps(draw.choice(JSON_VALUES))
    keys = [key for key in samples_by_key if draw.random() < 0.95] + draw.sample(
        list(samples_by_key), draw.randrange(2)
    )
    fields = []
    for key in keys:
        values = draw.choices(
            [samples_by_key[key][:4], samples_by_key[key], JSON_VALUES], [5, 3, 2]
        )[0]
        fields.append(
            f'"{key.upper() if draw.random() < 0.02 else key}": {json.dumps(draw.choice(values))}'
        )
    return "{" + ", ".join(fields) + "}"


def _random_record(draw):
    columns = ("snapshot_date", "origin", "dest", "depart_date", "scrape_ts")
    extra_samples = {
        "airline": [*GATES, "two\nlines", "a\r\nb\r"],
        "cabin": GATES,
        "price_usd": NUMBERS + OVERSIZED_NUMBERS,
    }
    return _random_json_object(
        draw,
        {name: _SAMPLES_BY_COLUMN[name] for name in columns}
        | extra_samples
        | {"extra": GATES},
    )


def _random_quote(draw):
    samples = {
        "depart_date": DATES,
        "value": NUMBERS + OVERSIZED_NUMBERS,
        "gate": [*GATES, "two\nlines", "a\r\nb\r"],
    }
    return _random_json_object(
        draw, samples | {"trip_class": INTEGERS, "number_of_changes": INTEGERS}
    )


def _random_json_array(draw, make_element):
    return "[" + ",\n".join(make_element(draw) for _ in range(draw.randrange(9))) + "]"


def _random_http_status(draw):
    return draw.choices([200, 400, 429, 500, 201, None], [14, 1, 2, 1, 1, 1])[0]


def _random_file_path(draw, file_index, file_names):
    partition_dir = draw.choice(
        [
            "dt=2026-01-05",
            f"dt={LATEST_DATE}",
            f"dt={LATEST_DATE}",
            "dt=2026-13-01",
            "dt=2026-04-01/late",
        ]
    )
    feed = ("odd feed+é%20", "_feed", ".feed", "feed:[*]", "%%5Ffeed")[file_index % 5]
    return f"{feed}{file_index}/{partition_dir}/{draw.choice(file_names)}"


def _generate_collector_runs(draw):
    airport_lists = [None, "", " , ", "jfk, ,lax,JFK", "\tLAX,lhr\u00a0", "LHR"]
    for run in range(30):
        yield {
            "run_id": _FIRST_ID + run,
            "feed_id": -draw.randrange(12),
            "snapshot_date": jan(draw.choice([5, 6])),
            "scrape_ts": utc(5, 1, 2, 3, run),
            "origins": draw.choice(airport_lists),
            "dests": draw.choice(airport_lists),
            "days_ahead": draw.choice([None, None, 0, -1, 2**31 - 1]),
        }


def _generate_quote_responses(draw):
    no_quote_bodies = [
        '{"success": false}',
        '{"success": false, "data": null}',
        '{"success": "false", "data": []}',
    ]
    no_quote_bodies += [
        '{"success": false, "data": "[]"}',
        '{"success": 0}',
        '{"data": {"value": 1}}',
    ]
    for response in range(500):
        valid_body = f'{{"success": {draw.choice(["true", "false"])}, "data": {_random_json_array(draw, _random_quote)}}}'
        yield {
            "response_id": _FIRST_ID + response,
            "run_id": _FIRST_ID + draw.randrange(2, 32),
            "origin": draw.choice(AIRPORT_CODES[:8]),
            "dest": "LHR",
            "received_at": utc(
                5, draw.randrange(3), draw.choice([0, 59]), draw.choice([0, 59])
            ),
            "http_status": _random_http_status(draw),
            "body": draw.choices(
                [
                    valid_body,
                    draw.choice(no_quote_bodies),
                    draw.choice([None, *INVALID_JSON_OBJECTS]),
                ],
                [6, 2, 2],
            )[0],
        }


def _generate_ingest_requests(draw):
    for request in range(60):
        yield {
            "request_id": _FIRST_ID + request,
            "feed_id": -draw.randrange(8),
            "requested_at": utc(5, draw.choice([0, 23])),
            "single_date": draw.choice([None, jan(6)]),
            "start_date": draw.choice([None, jan(4), jan(5)]),
            "day_count": draw.choice([None, -1, 0, 1, 3, 4, 4, 400]),
        }


def _generate_snapshot_responses(draw):
    for request in range(62):
        for day in draw.sample(range(3, 10), 6):
            records = _random_json_array(draw, _random_record)
            invalid_body = draw.choice(
                [
                    None,
                    '{"results": null}',
                    '{"Results": []}',
                    '{"results": {}}',
                    *INVALID_JSON_OBJECTS,
                ]
            )
            yield {
                "request_id": _FIRST_ID + request,
                "run_date": jan(day),
                "feed_id": -draw.randrange(8),
                "received_at": utc(9),
                "http_status": (
                    _random_http_status(draw) if draw.random() < 0.4 else 200
                ),
                "body": draw.choices(
                    [
                        records,
                        f' {{"results": 1, "results": {records}}}\n',
                        invalid_body,
                    ],
                    [4, 4, 1],
                )[0],
            }


def _random_csv_line(draw, edge_case_rate):
    fields = list(_random_fare_strings(draw, edge_case_rate).values())
    if draw.random() < edge_case_rate:
        field_index, samples = draw.choice(
            [
                (1, ["123456789", "ééééé"]),
                (4, OVERSIZED_NUMBERS),
                (6, ["a\ufffd", "é" * 129]),
            ]
        )
        fields[field_index] = draw.choice(samples)
    quoted = [
        (
            '"' + f.replace('"', '""') + '"'
            if set(f) & set(',"') or draw.random() < 0.2
            else f
        )
        for f in fields
    ]
    line = ",".join(quoted)
    malformed_lines = [
        "",
        " ",
        line[: len(line) // 2],
        line + ",surplus",
        line + '"',
        '"' + line,
        '"a"b,' + line,
        RAW_HEADER,
    ]
    return (
        draw.choice([*malformed_lines, line + "\r", "\r" + line])
        if draw.random() < edge_case_rate
        else line
    )


def _generate_bronze_csv_lines(draw):
    for file_index in range(150):
        path = _random_file_path(
            draw,
            file_index,
            ["fares.csv"] * 6 + ["more.csv", "fares.CSV", "fares.csv.bak"],
        )
        edge_case_rate = draw.choice([0.02, 0.05, 0.3])
        lines = [
            draw.choice(HEADERS[:2] + HEADERS),
            *(_random_csv_line(draw, edge_case_rate) for _ in range(draw.randrange(9))),
        ]
        step = draw.choice([1, 1, 3, 200_000])
        for index, line in enumerate(lines, 1):
            yield {"file_path": path, "line_no": index * step, "line_text": line}


def _generate_bronze_jsonl_lines(draw):
    for file_index in range(20):
        path = _random_file_path(
            draw, file_index, ["fares.jsonl"] * 3 + ["more.jsonl", "fares.txt"]
        )
        for line_no in range(1, 30):
            line = (
                _random_record(draw)
                if draw.random() < 0.85
                else draw.choice([*INVALID_JSON_OBJECTS, "\u00a0\t"])
            )
            yield {"file_path": path, "line_no": line_no, "line_text": line}


def _generate_bronze_rows(draw):
    for path in [
        "odd/a.csv",
        "odd/B.csv",
        "odd/é.csv",
        "odd/\uff5e.csv",
        "odd/\U0001f6eb.csv",
    ]:
        for line_no in range(2, 200):
            row = {
                name: None if draw.random() < 0.02 else text
                for name, text in _random_fare_strings(draw, 0.25).items()
            }
            price = (
                draw.choice(OVERSIZED_NUMBERS)
                if line_no % 50 == 0
                else row["price_usd"]
            )
            yield row | {"file_path": path, "line_no": line_no, "price_usd": price}


def _generate_silver_fares(draw):
    cabins = ["economy", "Economy", " first", "", "it's", "é", *"abcdefgh"]
    for _ in range(200):
        defaults = {
            "snapshot_date": jan(5),
            "origin": "ATL",
            "dest": "JFK",
            "depart_date": jan(5),
            "price_usd": 100.0,
        }
        overrides = [{name: None} for name in defaults] + [
            {"price_usd": price} for price in (float("nan"), 0.0, -1.0)
        ]
        overrides += [{"cabin": cabin} for cabin in cabins] + [{"origin": "atl"}] * 9
        yield defaults | {"load_ts": utc(6, 0, draw.randrange(60))} | draw.choice(
            overrides
        )


def _generate_raw_fares(draw, count=1500):
    prices = [
        None,
        "0",
        "-1.01",
        "0.01",
        "1.00",
        "1.01",
        "25",
        "90",
        "100",
        "100",
        "400",
        "400.01",
    ]
    for _ in range(count):
        price = draw.choice(prices)
        row = {
            "snapshot_date": draw.choice(
                [None, date(2025, 1, 5), *map(jan, (1, 2, 3, 5, 8, 9, 20))]
            ),
            "origin": draw.choice(
                [None, "ATL", "ATL", "atl", " ATL", "", "A-B", "A", "mün"]
            ),
            "dest": draw.choice([None, "JFK", "JFK", "jfk", "B-C", "C"]),
            "depart_date": draw.choice(
                [None, date(2027, 1, 4), *map(jan, (4, 10, 11, 13, 14))]
            ),
            "price_usd": price and Decimal(price),
            "scrape_ts": draw.choice(
                [None, utc(1), utc(5, 23, 59, 59, 999_999), utc(6), utc(31)]
            ),
            "gate": draw.choice([None, *GATES[:4], "", "Aero "]),
            "trip_class": draw.choice([None, 0]),
            "number_of_changes": draw.choice([None, -1, 0, 0, 1, 2]),
        }
        yield from [row] * draw.choice([1, 1, 1, 3])


def _generate_fare_drops(draw):
    for row in _generate_raw_fares(draw, 300):
        if row["snapshot_date"] in (jan(1), jan(2), jan(3)):
            yield row | {
                "landed_at": utc(31) + timedelta(microseconds=draw.randrange(3))
            }
    yield {"landed_at": utc(31, 12), "snapshot_date": jan(3)}


def _generate_bookings(draw):
    for index, row in enumerate(_generate_raw_fares(draw, 300)):
        ids = {"booking_id": 10**15 + index, "traveller_id": index % 3}
        booking_fields = {
            "booked_on": draw.choice([None, *map(jan, range(1, 22))]),
            "target_usd": row["price_usd"],
        }
        yield row | ids | booking_fields | {
            "paid_usd": draw.choice([None, Decimal("-99999999.99"), Decimal(90)])
        }


_ROW_GENERATORS = {
    "collector_runs": _generate_collector_runs,
    "quote_responses": _generate_quote_responses,
    "ingest_requests": _generate_ingest_requests,
    "snapshot_responses": _generate_snapshot_responses,
    "bronze_csv_lines": _generate_bronze_csv_lines,
    "bronze_jsonl_lines": _generate_bronze_jsonl_lines,
    "bronze_rows": _generate_bronze_rows,
    "silver_fares": _generate_silver_fares,
    "raw_fares": _generate_raw_fares,
    "fare_drops": _generate_fare_drops,
    "bookings": _generate_bookings,
}
