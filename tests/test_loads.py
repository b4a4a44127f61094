import pytest

from farelake.errors import InputError
from farelake.operators.deliveries import compute_price_drift
from farelake.sources.warehouse import RAW_FARES, STG_FARES
from tests.helpers import (
    RAW_HEADER,
    assert_same_rows,
    fare,
    jan,
    rows,
    table,
    utc,
    write_files,
)


def make_csv(*gates, price="9"):
    lines = (
        f"2026-01-01,ATL,JFK,2026-01-20,{price},2026-01-01T00:00:00Z,{gate},0,1"
        for gate in gates
    )
    return "\n".join((RAW_HEADER, *lines))


# The malformed files are synthetic test data.
FILES = {
    "good.csv": make_csv("", '""', "  "),
    "ragged.csv": make_csv("a", "b,c"),
    "garbled.csv": make_csv("a!").encode().replace(b"!", b"\xff"),
    "dear.csv": make_csv("a", price="1e8"),
}


def test_price_drift_flags_delivery_in_cents_against_latest_prior_price(spark):
    raw_df = table(spark, "raw_fares", [fare(2, 50), fare(3, 100), fare(9, 7)])
    delivered_fares = [fare(1, 9), fare(3, 55), fare(9, 10_000)]
    deliveries_df = table(
        spark, "fare_drops", [row | {"landed_at": utc(20)} for row in delivered_fares]
    )
    expected = [
        (jan(1), 1, 0, None, False),
        (jan(3), 1, 1, 1.1, False),
        (jan(9), 1, 1, 100.0, True),
    ]
    assert_same_rows(compute_price_drift(raw_df, deliveries_df), expected)
