"""Reference text parsers built on the standard library, used to verify the Spark implementations."""

import csv
import json
import math
import re
import unicodedata
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

_WHITESPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)
_DATE_FORMATS = {
    "0000-00-00": "%Y-%m-%d",
    "0000/00/00": "%Y/%m/%d",
    "00000000": "%Y%m%d",
    "00/00/0000": "%m/%d/%Y",
}

INVALID_JSON = object()


def strip(text):
    return text.strip(_WHITESPACE)


def normalize_code(text):
    return None if text is None else strip(text).upper()


def standard_name(name):
    return re.sub("[ -]", "_", strip(name).lower())


def string(value):
    return value if isinstance(value, str) else None


def as_date(value):
    text = strip(string(value) or "")
    with suppress(KeyError, ValueError):
        return datetime.strptime(text, _DATE_FORMATS[re.sub("[0-9]", "0", text)]).date()
    return None


def as_departure(value):
    match = re.match(r"\d{4}-\d\d-\d\d|\d{8}\Z", strip(string(value) or ""))
    return match and as_date(match[0])


def as_time(value):
    text = strip(string(value) or "")
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return None


def as_decimal(value):
    """Parse a JSON number or numeric string as a Decimal; return None if it is invalid or overflows a double."""
    if isinstance(value, str) and re.fullmatch(r"[0-9.eE+-]+", strip(value)):
        with suppress(ArithmeticError):
            value = Decimal(strip(value))
    return value if isinstance(value, Decimal) and math.isfinite(value) else None


def as_number(value):
    parsed = as_decimal(value)
    return None if parsed is None else float(parsed)


def as_money(value):
    parsed = as_decimal(value)
    in_range = parsed is not None and parsed.copy_abs() < Decimal("99999999.995")
    return parsed.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


def as_integer(value):
    """Parse an integer string or truncate a JSON number; return None if it is invalid or overflows 32 bits."""
    if isinstance(value, str):
        value = (
            Decimal(strip(value)) if re.fullmatch("[+-]?[0-9]+", strip(value)) else None
        )
    return (
        int(value)
        if isinstance(value, Decimal) and -(2**31) - 1 < value < 2**31
        else None
    )


def as_whole_number(text):
    parsed = as_decimal(text)
    return (
        as_integer(parsed)
        if parsed is not None and parsed == parsed.to_integral_value()
        else None
    )


def as_json(text):
    with suppress(TypeError, ValueError):
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    return INVALID_JSON


def parse_csv_line(line):
    """Split a CSV line into fields, returning None for unquoted empty fields."""
    (fields,) = csv.reader([line.replace("\r", "\ue000")], quoting=csv.QUOTE_NOTNULL)
    return [field and field.replace("\ue000", "\r") for field in fields]


def parse_partition_date(path):
    match = re.search(r"(?:^|/)dt=(....-..-..)/[^/]*\Z", path)
    return match and as_date(match[1])
