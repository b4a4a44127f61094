"""Clean raw bronze records into silver fares. ``file_path`` and ``line_no`` define the row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from farelake.errors import InputError
from farelake.functions.nulls import all_not_null
from farelake.functions.text import (
    WHITE_SPACE,
    airport_code,
    file_day,
    parse_date,
    parse_number,
)
from farelake.operators.scaling import (
    materialize_lookup,
    null_safe_join,
    with_pushdown_barrier,
)
from farelake.schemas import FARE_KEY, ROUTE_KEY, SOURCE_LINE_KEY, quoted
from farelake.sources.scratch import stage


def standardize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names using the same rules as file headers, e.g. ``Price USD`` to ``price_usd``."""
    names = [
        name.strip(WHITE_SPACE).lower().translate(str.maketrans(" -", "__"))
        for name in df.columns
    ]
    if len(set(names)) < len(names):
        raise InputError(f"columns collide once standardized: {df.columns}")
    return df.toDF(*names)


def require_fare_key(columns: Sequence[str]) -> None:
    """Raise ``InputError`` if any of the five fare key columns is missing."""
    missing = [name for name in FARE_KEY if name not in columns]
    if missing:
        raise InputError(f"required columns are missing: {missing}")


def normalize_codes(df: DataFrame) -> DataFrame:
    """Trim and uppercase both airport codes. Nulls are preserved, and ``NAN`` is a valid airport code."""
    return df.withColumns({name: airport_code(col(name)) for name in ROUTE_KEY})


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse the date and price columns; unparsable values become null."""
    parsers = {
        "snapshot_date": parse_date,
        "depart_date": parse_date,
        "price_usd": parse_number,
    }
    return df.withColumns(
        {name: parse(col(name).cast("string")) for name, parse in parsers.items()}
    )


def parse_fare_key(df: DataFrame) -> DataFrame:
    """Normalize and cast the five fare key columns."""
    require_fare_key(df.columns)
    return with_pushdown_barrier(coerce_types(normalize_codes(df)), *FARE_KEY)


def filter_valid_fares(parsed: DataFrame) -> DataFrame:
    """Keep rows with a positive price and no nulls in the fare key."""
    return parsed.filter(all_not_null(*FARE_KEY) & (col("price_usd") > 0))


def dedupe_keep_last(
    fares: DataFrame, order: Sequence[str] = SOURCE_LINE_KEY
) -> DataFrame:
    """Keep the last row per fare key. Partial aggregation reduces duplicates before the shuffle."""
    non_key_columns = [quoted(name) for name in fares.columns if name not in FARE_KEY]
    last_row = max_by(struct(*non_key_columns), struct(*order)).alias("last")
    return fares.groupBy(*FARE_KEY).agg(last_row).select(*FARE_KEY, "last.*")


def clean_fares(bronze: DataFrame) -> DataFrame:
    """Parse, filter and deduplicate bronze rows. Columns outside the fare key pass through unchanged."""
    return dedupe_keep_last(
        filter_valid_fares(parse_fare_key(standardize_columns(bronze)))
    )


def compute_cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """Count the rows read and the rows remaining after each cleaning step, per bronze partition date ``dt``.

    A fare delivered on several dates counts towards ``kept_rows`` on the date of the row retained by deduplication.
    """
    parsed = stage(
        parse_fare_key(bronze).select(
            file_day(col("file_path")).alias("dt"), *FARE_KEY, *SOURCE_LINE_KEY
        )
    )
    is_complete = all_not_null(*FARE_KEY)
    input_counts = parsed.groupBy("dt").agg(
        count("*").alias("rows_read"),
        count_if(is_complete).alias("complete_rows"),
        count_if(is_complete & (col("price_usd") > 0)).alias("positive_rows"),
    )
    output_counts = (
        dedupe_keep_last(filter_valid_fares(parsed))
        .groupBy("dt")
        .agg(count("*").alias("kept_rows"))
    )
    return null_safe_join(input_counts, output_counts, ["dt"], "left").fillna(
        {"kept_rows": 0}
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that ``clean_fares`` drops, with their raw values, ``reason`` and ``bad_column``.

    For duplicates, ``kept_file_path`` and ``kept_line_no`` identify the retained row.
    """
    parsed = parse_fare_key(bronze.withColumn("written", struct(*FARE_KEY)))
    validated = stage(
        parsed.withColumn("fault", _first_validation_error(col("written")))
    )
    raw_columns = [
        f"written.{name}" if name in FARE_KEY else quoted(name)
        for name in bronze.columns
    ]

    valid = validated.filter(col("fault.reason").isNull())
    source_line = struct(*SOURCE_LINE_KEY)
    duplicate_keys = (
        valid.groupBy(*FARE_KEY)
        .agg(F.max(source_line).alias("kept"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = (
        valid.join(materialize_lookup(duplicate_keys.drop("copies")), list(FARE_KEY))
        .filter(source_line != col("kept"))
        .select(
            *raw_columns,
            lit("duplicate").alias("reason"),
            col("kept.file_path").alias("kept_file_path"),
            col("kept.line_no").alias("kept_line_no"),
        )
    )
    invalid = validated.filter(col("fault.reason").isNotNull()).select(
        *raw_columns, "fault.*"
    )
    return invalid.unionByName(duplicates, allowMissingColumns=True)


def upsert_fares(existing: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Upsert cleaned fares by fare key, setting ``action`` to ``updated`` or ``inserted``.

    Only keys present on both sides are joined back, which avoids skew from heavily duplicated fares.
    """
    join_key = list(FARE_KEY)
    matched_keys = materialize_lookup(
        existing.select(*join_key).distinct().join(cleaned, join_key, "left_semi")
    )
    upserts = cleaned.join(
        matched_keys.withColumn("action", lit("updated")), join_key, "left"
    ).fillna({"action": "inserted"})
    return existing.join(matched_keys, join_key, "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def merge_schemas(existing: StructType, cleaned: StructType) -> StructType:
    """Return the output schema of ``upsert_fares``: existing columns followed by any new ones."""
    fields = (*existing, *cleaned, StructField("action", StringType()))
    return StructType(
        list({field.name: field for field in fields}.values())
    ).toNullable()


def _first_validation_error(raw_key: Column) -> Column:
    def build_error(reason: Column, column: str) -> Column:
        return struct(reason.alias("reason"), lit(column).alias("bad_column"))

    null_errors = [
        when(
            isnull(name),
            build_error(
                when(raw_key[name].isNull(), "missing").otherwise("unparsable"), name
            ),
        )
        for name in FARE_KEY
    ]
    return coalesce(
        *null_errors,
        when(
            col("price_usd") <= 0, build_error(lit("non_positive_price"), "price_usd")
        ),
    )
