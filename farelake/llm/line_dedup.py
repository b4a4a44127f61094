"""Deduplicate repeated runs of lines using a suffix array over line ids. Uses only Spark SQL.

A unique line cannot be part of a repeat, so unique lines split each document into *segments* of repeated lines.
Identical segments are indexed as a single sequence, so the suffix array does not grow with the number of copies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm.columns import (
    SPANS_TYPE,
    WORD_PATTERN,
    evaluate_once,
    null_as_empty,
    exclude_spans,
    pack_rows,
    unpack,
)
from farelake.llm.shuffles import (
    add_global_row_number,
    aggregate_for_skew_join,
    with_running_max,
)
from farelake.llm.suffix_array import SuffixArray, build_suffix_array
from farelake.operators.scaling import with_join_hint, with_pushdown_barrier
from farelake.sources.scratch import stage


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 200
) -> DataFrame:
    """Remove every run of lines that also starts earlier, either in a lower ``doc_id`` or in the same text.

    A run qualifies once it has ``min_lines`` lines or ``min_chars`` characters, so by default every duplicate line
    is removed regardless of length. Lines are split on line feeds and compared by a 128-bit hash. Blank lines are
    not compared and are removed only inside a removed run. Duplicates are detected on the original input only.

    Returns every row with the deduplicated ``text``, the original ``n_lines``, ``n_removed_lines`` and
    ``removed_runs``, the maximal removed runs as zero-based line ranges from ``start`` to ``end`` (exclusive).

    Null and empty texts have no lines and pass through unchanged, as do rows with a null id. Rows with the same id
    and text are treated as one document and get the same result; different texts sharing an id are ordered by hash.
    """
    text, runs = col("row.text"), col("runs")
    return unpack(
        _with_duplicate_runs(documents, min_lines, min_chars),
        text=_remove_line_spans(text, runs),
        n_lines=when(null_as_empty(text) == "", 0)
        .otherwise(F.size(split(text, "\n")))
        .cast("bigint"),
        n_removed_lines=aggregate(
            runs, lit(0).cast("bigint"), lambda total, run: total + run.end - run.start
        ),
        removed_runs=runs,
    )


def drop_repeated_runs(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 200
) -> DataFrame:
    """Like ``remove_repeated_runs``, but keep the input schema and drop documents that lose all their words."""
    text, runs = col("row.text"), col("runs")
    deduplicated = _with_duplicate_runs(documents, min_lines, min_chars).withColumn(
        "text", _remove_line_spans(text, runs)
    )
    return unpack(
        with_pushdown_barrier(deduplicated, "text").filter(
            (F.size(runs) == 0) | col("text").rlike(WORD_PATTERN)
        ),
        text=col("text"),
    )


def _with_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Pack the documents and add a ``runs`` column with the line spans to remove."""
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    packed = pack_rows(
        documents,
        document=struct(col("doc_id").alias("id"), xxhash64("text").alias("digest")),
    )
    segments, alphabet_size = _build_segments(
        packed.filter(col("document.id").isNotNull())
    )
    distinct_segments = segments.groupBy("symbols", "chars").agg(
        F.min("place").alias("first_place")
    )
    sequences, _ = add_global_row_number(distinct_segments, ["first_place"], "sequence")
    sequences = sequences.withColumn(
        "needed", _min_run_lengths(col("chars"), min_lines, min_chars)
    )
    duplicate_spans = _merge_duplicate_spans(
        _find_duplicate_suffixes(
            build_suffix_array(sequences, alphabet_size), sequences, min_lines
        )
    )
    removed_runs = with_join_hint(
        _collect_runs_per_document(
            segments, sequences.join(duplicate_spans, "sequence", "left")
        )
    )
    return packed.join(removed_runs, "document", "left").withColumn(
        "runs", coalesce("runs", array().cast(SPANS_TYPE))
    )


def _remove_line_spans(text: Column, runs: Column) -> Column:
    return when(
        F.size(runs) > 0, array_join(exclude_spans(split(text, "\n"), runs), "\n")
    ).otherwise(text)


def _build_segments(packed: DataFrame) -> tuple[DataFrame, int]:
    """Return the segments (``place``, line ids, line lengths and line numbers) and the number of distinct line ids."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        digest = struct(
            xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        )
        fields = (
            digest.alias("digest"),
            length(line).alias("chars"),
            line_no.alias("line_no"),
        )
        return when(line.rlike(WORD_PATTERN), struct(*fields))

    non_blank_lines = array_compact(
        transform(split("row.text", "\n"), build_line_struct)
    )
    lines = stage(
        packed.select("document", posexplode(non_blank_lines).alias("position", "line"))
    )
    lines = lines.select("document", "position", "line.*")
    repeated_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    alphabet, alphabet_size = add_global_row_number(
        repeated_digests, ["digest"], "symbol"
    )
    segment_id = col("position") - dense_rank().over(
        Window.partitionBy("document").orderBy("position")
    )
    segments = (
        lines.join(alphabet, "digest")
        .withColumn("segment", segment_id)
        .groupBy("document", "segment")
        .agg(
            sort_array(collect_set(struct("line_no", "symbol", "chars"))).alias("lines")
        )
    )
    columns = (
        "lines.symbol AS symbols",
        "lines.chars AS chars",
        "lines.line_no AS line_nos",
    )
    return (
        stage(segments.selectExpr("struct(document, segment) AS place", *columns)),
        alphabet_size,
    )


def _min_run_lengths(line_lengths: Column, min_lines: int, min_chars: int) -> Column:
    """Return, for each position, the minimum number of lines a run starting there needs to qualify."""

    def count_required_lines(lookahead: Column) -> Column:
        prefix_sums = transform(
            lookahead,
            lambda _, index: aggregate(F.slice(lookahead, 1, index + 1), lit(0), _add),
        )
        return F.size(F.filter(prefix_sums, lambda total: total < min_chars)) + 1

    return transform(
        line_lengths,
        lambda _, position: evaluate_once(
            F.slice(line_lengths, position + 1, min_lines - 1), count_required_lines
        ),
    )


def _add(total: Column, more: Column) -> Column:
    return total + more


def _find_duplicate_suffixes(
    suffix_array: SuffixArray, sequences: DataFrame, min_lines: int
) -> DataFrame:
    """Return all but the earliest suffix of each LCP interval, with the interval's common prefix ``length``.

    An interval is a range of ranks that share a prefix to a ``depth`` at which a run qualifies. Depths beyond
    ``min_lines`` would cover no extra lines. Sequences are numbered in order of appearance, so the lowest is earliest.
    """
    required_lengths = sequences.selectExpr(
        "sequence", "size(needed) AS size", "posexplode(needed) AS (position, needed)"
    )
    suffix_start = struct("sequence", "position")
    ranks = (
        suffix_array.suffixes.join(required_lengths, ["sequence", "position"])
        .withColumn("length", col("size") - col("position"))
        .filter(col("length") >= col("needed"))
        .groupBy("rank")
        .agg(
            F.min(suffix_start).alias("earliest"),
            F.min("length").alias("length"),
            F.min("needed").alias("needed"),
        )
        .join(suffix_array.common_prefixes, "rank")
        .withColumn(
            "depth", explode(sequence("needed", least("length", lit(min_lines))))
        )
        .withColumn(
            "slot", (col("depth") - 1).cast("bigint") * suffix_array.size + col("rank")
        )
    )
    is_interval_start = col("lcp") < col("depth")
    prefix_length = (
        when(is_interval_start, col("length")).otherwise(col("lcp")).alias("length")
    )
    marked_ranks = ranks.select(
        "slot",
        "rank",
        "earliest",
        prefix_length,
        when(is_interval_start, col("slot")).alias("interval"),
    )
    members = with_running_max(
        stage(marked_ranks), "slot", suffix_array.size * min_lines, "interval"
    )
    intervals = aggregate_for_skew_join(
        members,
        ["interval"],
        *(F.min(name).alias(name) for name in ("earliest", "length"))
    )
    suffix_intervals = suffix_array.suffixes.join(
        members.select("rank", "interval").join(intervals, "interval"), "rank"
    )
    return suffix_intervals.filter(suffix_start > col("earliest")).select(
        "sequence", "position", "length"
    )


def _merge_duplicate_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each sequence's overlapping duplicate spans and collect them in ``copied``."""
    window = Window.partitionBy("sequence").orderBy("position")
    end = col("position") + col("length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        duplicates.withColumn(
            "opening",
            when(col("position") >= zeroifnull(prev_max_end), col("position")),
        )
        .withColumn("start", F.max("opening").over(window))
        .groupBy("sequence", "start")
        .agg(F.max(end).alias("end"))
        .groupBy("sequence")
        .agg(collect_list(struct("start", "end")).alias("copied"))
    )


def _collect_runs_per_document(segments: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the line ranges to remove from each document.

    The first occurrence of a sequence loses only its duplicate spans; later ones are removed in full if long enough.
    """
    size = F.size("symbols")
    line_nos = col("line_nos")
    full_span = when(
        col("needed")[0] <= size,
        array(struct(lit(0).alias("start"), size.alias("end"))),
    )
    spans = when(col("place") == col("first_place"), col("copied")).otherwise(
        col("whole")
    )
    runs = transform(
        spans,
        lambda span: struct(
            line_nos[span.start].alias("start"),
            (line_nos[span.end - 1] + 1).alias("end"),
        ),
    )
    return stage(
        segments.join(
            sequences.select(
                "symbols", "first_place", "copied", full_span.alias("whole")
            ),
            "symbols",
        )
        .select("place.document", explode(runs).alias("run"))
        .groupBy("document")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )
