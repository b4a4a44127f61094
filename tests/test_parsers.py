"""Compare the column parsers with standard library equivalents. All malformed input is synthetic."""

from decimal import Decimal

import pytest
from hypothesis import settings
from pyspark.sql.functions import col

from farelake.functions import text
from farelake.sources.tables import literal_table
from tests import awkward_rows, helpers, plain_text
from tests.helpers import rows

PARSERS = {
    text.strip: plain_text.strip,
    text.parse_date: plain_text.as_date,
    text.parse_departure: plain_text.as_departure,
    text.parse_time: plain_text.as_time,
    text.parse_number: plain_text.as_number,
    text.parse_money: plain_text.as_money,
    text.parse_integer: plain_text.as_integer,
    text.parse_whole_number: plain_text.as_whole_number,
}
SAMPLES = [
    *awkward_rows.DATES,
    *awkward_rows.TIMESTAMPS,
    *awkward_rows.NUMBERS,
    *awkward_rows.OVERSIZED_NUMBERS,
    *awkward_rows.INTEGERS,
    *(
        "1e-99999999",
        "1.0000000000000000001",
        "2026-01-05T01:02:03+23:59",
        "1582-10-10",
    ),
]
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_functions(spark, values, *functions):
    df = literal_table(spark, [(value,) for value in values], "text string")
    return rows(
        df.repartition(1).select(
            "text", *(function(col("text")) for function in functions)
        )
    )


def single_edit_variants(samples, alphabet):
    """Return all strings within one character insertion, substitution or deletion of a sample."""
    return {
        sample[:index] + replacement + sample[index + num_removed :]
        for sample in samples
        for index in range(len(sample) + 1)
        for replacement in ("", *alphabet)
        for num_removed in (0, 1)
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_python_on_samples_and_single_edit_variants(spark, ansi):
    with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply_column_functions(
            spark, single_edit_variants(SAMPLES, "09-/:.eZ \n"), *PARSERS
        )
    for value, *results in parsed:
        assert results == [
            reference_parser(value) for reference_parser in PARSERS.values()
        ], repr(value)


def test_parse_money_rounds_to_cents_without_floating_point_error(spark):
    parsed = dict(
        apply_column_functions(
            spark,
            ["1.005", "-2.675", "1.00499999999999999999", "0.004"],
            text.parse_money,
        )
    )
    assert list(parsed.values()) == [
        Decimal("1.01"),
        Decimal("-2.68"),
        Decimal("1.00"),
        Decimal("0.00"),
    ]


def test_partition_date_is_parsed_from_immediate_parent_directory(spark):
    paths = [
        "dt=2026-01-05/a",
        "x/dt=2026-01-05/a",
        "dt=2026-01-05/x/a",
        "xdt=2026-01-05/a",
        "dt=2026-02-30/a",
        "a",
    ]
    for path, partition_date in apply_column_functions(spark, paths, text.file_day):
        assert partition_date == (helpers.jan(5) if path in paths[:2] else None)
