"""Quality filtering: two fixed rules, then robust outlier detection per language and source. Uses only Spark SQL."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from farelake.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    null_as_empty,
    pack_rows,
    unpack,
    words,
)
from farelake.llm.mcd import RobustScatter
from farelake.operators.scaling import with_join_hint
from farelake.sources.scratch import stage

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_distinct_words",
    "n_dup_lines",
    "n_repeat_words",
)

# Feature expressions and their minimum standard deviations, below which differences are noise. The arcsine square
# root transform stabilizes the variance of a proportion; the ratio of logs is nearly independent of text length.
_COORDINATES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_digits / word_chars))": 0.06,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.02,
}
# Quantize features to binary fractions so floating-point sums do not depend on aggregation order.
_GRID = 1024
_START_MASK = 2**30 - 1
_PLAIN_CHARACTERS = r"[\x20a-z\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them
    are in repeated 5-grams. Otherwise it is an outlier if it is more than ``max_distance`` from the robust mean of
    its language and source. Proportions are noisier in short texts, so the squared distance is scaled by
    ``n_words / (n_words + noise_words)``. A source with fewer than ``min_group`` documents in a language falls back
    to the estimate for that language, and a language with fewer to the global estimate, regardless of corpus size.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_distance: float = 6.0
    noise_words: int = 30
    min_group: int = 50
    support: float = 0.6


def add_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the count columns in ``STATISTICS``, all of which are zero for a null or blank text.

    Characters are counted as code points. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in 5-grams that repeat within the text, including their first occurrence.
    """
    text = null_as_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = pack_rows(
        documents,
        words=words(text),
        lines=lines,
        marks=regexp_replace(text, _PLAIN_CHARACTERS, ""),
    )
    tokenized = tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    tokenized = tokenized.withColumn(
        "windows", sort_array(_compute_window_keys(col("hashes")))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("marks", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("marks", lit(r"\p{L}")),
        "n_digits": regexp_count("marks", lit(r"\p{N}")),
        "n_punctuation": length(
            regexp_replace("marks", rf"{SYMBOL_PATTERN}|\p{{L}}|\p{{N}}", "")
        ),
        "n_distinct_words": size(array_distinct("hashes")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), col("windows")),
    }
    return unpack(
        tokenized, **{name: counts[name].cast("bigint") for name in STATISTICS}
    )


def evaluate_quality(
    document_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of ``add_text_statistics``.

    Requires ``lang`` and ``source`` columns. Models are fitted on all rows that pass the base rules, including
    duplicates. A null language or source is treated as its own value, and ids are ignored. ``distance`` is null for
    rows that fail the base rules. The input is materialized once, so drop the text first if it is not needed later.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    features = {
        f"x{axis}": when(~base_failed, expr(f"rint(({formula}) * {_GRID}) / {_GRID}"))
        for axis, formula in enumerate(_COORDINATES)
    }
    group_key = struct(col("lang").alias("lang"), col("source").alias("source"))
    packed = stage(
        pack_rows(document_stats, group=group_key, base_failed=base_failed, **features)
    )
    points = packed.filter(~col("base_failed")).select("group", *features)

    scopes = _assign_estimation_scopes(points, rules.min_group)
    estimator = RobustScatter(list(_COORDINATES.values()), rules.support)
    models = estimator.fit(
        points.join(with_join_hint(scopes), "group").select("scope", *features),
        rules.max_distance,
    )
    group_models = stage(scopes.filter("judges").join(models, "scope"))
    scored = estimator.with_distance(
        packed.join(with_join_hint(group_models), "group", "left")
    )
    distance = col("distance") * sqrt(
        try_divide("row.n_words", col("row.n_words") + rules.noise_words)
    )
    is_inlier = coalesce(distance <= rules.max_distance, lit(False))
    return unpack(
        scored, base_failed=col("base_failed"), distance=distance, kept=is_inlier
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, keeping the input schema."""
    packed = pack_rows(
        documents, text=col("text"), lang=col("lang"), source=col("source")
    )
    return unpack(
        evaluate_quality(add_text_statistics(packed).drop("text"), rules).filter("kept")
    )


def _assign_estimation_scopes(points: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``group`` to every ``scope`` it contributes to; ``judges`` flags the scope used to score it."""
    groups = stage(points.groupBy("group").count()).withColumn(
        "language", struct("group.lang")
    )
    languages = groups.groupBy("language").agg(
        F.sum("count").alias("total"), F.min("count").alias("smallest")
    )
    is_large_group = col("count") >= min_group_size
    is_common_language = col("total") >= min_group_size
    has_rare_language = not languages.filter(~is_common_language).isEmpty()

    def build_scope(is_scoring_scope: Column, *key_cols: str) -> Column:
        scope_key = struct(
            *(
                when(lit(column in key_cols), col(column)).alias(column)
                for column in ("language", "group")
            )
        )
        return struct(scope_key.alias("scope"), is_scoring_scope.alias("judges"))

    scopes = array(
        when(is_large_group, build_scope(is_large_group, "language", "group")),
        when(
            is_common_language & (col("smallest") < min_group_size),
            build_scope(~is_large_group, "language"),
        ),
        when(lit(has_rare_language), build_scope(~is_common_language)),
    )
    return stage(
        groups.join(languages, "language").select(
            "group", inline(array_compact(scopes))
        )
    )


def _compute_window_keys(hashes: Column) -> Column:
    """Encode each word window as one integer, with its hash in the high bits and its start index in the low bits."""

    def build_key(first_hash: Column, start: Column) -> Column:
        shifted_hashes = (
            shiftleft(get(hashes, start + shift), shift)
            for shift in range(1, REPEAT_WINDOW)
        )
        window_hash = reduce(
            lambda acc, x: acc.bitwiseXOR(x), shifted_hashes, first_hash
        )
        # Spark only uses a primitive sort for arrays with non-nullable elements.
        return coalesce(window_hash.bitwiseAND(~_START_MASK).bitwiseOR(start), lit(0))

    return transform(
        F.slice(hashes, 1, greatest(size(hashes) - (REPEAT_WINDOW - 1), lit(0))),
        build_key,
    )


def _count_repeated_words(tokens: Column, sorted_keys: Column) -> Column:
    """Count the words covered by repeated windows. Hashes only prefilter candidates, which are compared as text."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_key = get(sorted_keys, index - 1)
        next_key = get(sorted_keys, index + 1)
        return (prev_key >= key.bitwiseAND(~_START_MASK)) | (
            next_key <= key.bitwiseOR(_START_MASK)
        )

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(_START_MASK).cast("int")
        window = array(*(tokens[start + offset] for offset in range(REPEAT_WINDOW)))
        return struct(window.alias("key"), start.alias("start"))

    return evaluate_once(
        sort_array(
            _find_duplicate_key_starts(
                transform(F.filter(sorted_keys, has_duplicate_hash), extract_window)
            )
        ),
        _count_covered_words,
    )


def _find_duplicate_key_starts(entries: Column) -> Column:
    """Return the ``start`` of each entry whose ``key`` occurs more than once."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return (get(sorted_entries, index - 1).key == entry.key) | (
                get(sorted_entries, index + 1).key == entry.key
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return evaluate_once(sort_array(entries), find_duplicates)["start"]


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
