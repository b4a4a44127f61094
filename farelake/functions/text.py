"""Strict parsers for string columns.

Each parser returns null for malformed input, regardless of the session's ANSI mode and time zone.
Spark's casts are too lenient to use alone: they accept ``2026`` as a date and ``12d`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    upper,
    when,
    zeroifnull,
)

from farelake.functions.money import MONEY_TYPE

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Invalid UTF-8 bytes are decoded as this character.
REPLACEMENT_CHARACTER = "\ufffd"

_PADDING = r"\p{IsWhite_Space}*+"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_LOCAL_TIME = rf"{_ISO_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return text.rlike(rf"^{_PADDING}\z")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def airport_code(text: Column) -> Column:
    """Normalize an airport code for comparison by stripping whitespace and uppercasing."""
    return upper(strip(text))


def normalize_column_name(name: Column) -> Column:
    """Strip and lowercase a column name."""
    return lower(strip(name))


def standardize_column_name(name: Column) -> Column:
    """Normalize a column name and replace each space and hyphen with an underscore."""
    return translate(normalize_column_name(name), " -", "__")


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``yyyyMMdd`` or ``MM/dd/yyyy`` format."""
    pattern = rf"^{_PADDING}(?:({_YEAR})([-/]?)(\d\d)\2(\d\d)|(\d\d)/(\d\d)/({_YEAR})){_PADDING}\z"
    # Capture groups in the unmatched alternative are empty, so one replacement handles both field orders.
    iso_date = regexp_replace(text, pattern, "$1$7-$3$5-$4$6")
    return (
        when(text.rlike(rf"^{_ISO_DATE}\z"), text)
        .when(text.rlike(pattern), iso_date)
        .try_cast("date")
    )


def parse_departure(text: Column) -> Column:
    """Parse a departure date from a ``yyyy-MM-dd`` prefix or a complete ``yyyyMMdd`` string.

    The departure date is taken as written, so any trailing time and UTC offset are ignored.
    """
    from_compact = regexp_replace(
        _extract_full_match(text, rf"{_YEAR}\d{{4}}"), "(....)(..)(..)", "$1-$2-$3"
    )
    return coalesce(
        _extract_or_null(text, rf"^{_PADDING}({_ISO_DATE})"), from_compact
    ).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm]`` timestamp, assuming UTC if it has no offset."""
    pattern = (
        rf"^{_PADDING}({_LOCAL_TIME})(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?{_PADDING}\z"
    )
    local_as_utc = concat(_extract_or_null(text, pattern), lit("Z")).try_cast(
        "timestamp"
    )
    offset = when(~text.endswith("Z"), _extract_or_null(text, pattern, 2)).cast(
        "interval hour to minute"
    )
    return timestamp_micros(
        unix_micros(local_as_utc) - zeroifnull(offset.cast("bigint")) * 60_000_000
    )


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    number = _extract_full_match(text, rf"{_MANTISSA}(?:[eE][+-]?\d++)?").cast("double")
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return nanvl(number % float("inf"), lit(None))


def parse_money(text: Column) -> Column:
    """Parse an exact decimal and round it to cents, half away from zero. Returns null on overflow."""
    # A decimal cast would expand an extreme exponent to all its digits, so handle those values as doubles.
    amount = _extract_full_match(
        text, rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?"
    ).try_cast(MONEY_TYPE)
    return coalesce(
        amount, when(F.abs(parse_number(text)) < 0.001, lit(0).cast(MONEY_TYPE))
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer consisting only of digits and an optional sign."""
    return _extract_full_match(text, r"[+-]?\d++").try_cast("int")


def parse_whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, also accepting decimal and scientific notation such as ``1.0`` or ``2e1``."""
    int_value = parse_number(text).try_cast("int")
    # Comparing significant digits also detects fractional parts beyond double precision.
    significant_digits = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    return coalesce(
        parse_integer(text),
        when(
            significant_digits == btrim(int_value.cast("string"), lit("-0")), int_value
        ),
    )


def file_day(path: Column) -> Column:
    """Return the partition date from a file's immediate ``dt=yyyy-MM-dd`` parent directory, or null."""
    return _extract_or_null(
        substring_index(path, "/", -2), f"^dt=({_ISO_DATE})/"
    ).try_cast("date")


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return empty_as_null(regexp_extract(text, pattern, group))


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the stripped string if it fully matches the pattern, otherwise null."""
    return _extract_or_null(text, rf"^{_PADDING}({pattern}){_PADDING}\z")
