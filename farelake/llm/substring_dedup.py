"""Removing repeated passages, located by sharded Aho-Corasick automata over words.

Streaming every document through every shard would cost the corpus once per shard. Instead each window of words
has an *anchor*, a hash that equal windows share (see ``anchors``):

1. Anchors are counted over all documents. A window whose anchor occurs once cannot recur.
2. All documents are streamed and cut into *stretches*, runs of windows with one recurring anchor, and each
   stretch goes to the shard of its anchor.
3. A shard confirms word for word which passages recur, compiles them into an automaton, and passes its stretches
   through it to locate every occurrence.

Anchors only route the text, so a collision costs work but never changes a result. Documents with one SHA-256 are
streamed as one, the earliest, so a group of copies weighs on the shards no more than a single document does.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.anchors import Stretches
from farelake.llm.batches import slice_batches, find_run_starts, rebatch_by_group
from farelake.llm.columns import (
    WHITESPACE_PATTERN,
    SPANS_TYPE,
    WORD_PATTERN,
    evaluate_once,
    exclude_spans,
    pack_rows,
    unpack,
    word_count,
    words,
)
from farelake.llm.shuffles import aggregate_for_skew_join
from farelake.operators.scaling import spread_by
from farelake.sources.scratch import stage

_SLICE_BYTES = 2**18
_SEGMENTS_PER_SHARD = 256
# Each shard encodes its words as single characters starting at this code point, above the surrogate range.
_FIRST_CODE_POINT = 0xE000
_SEGMENT_SCHEMA = (
    "doc_id bigint, digest bigint, anchor bigint, salts int, start int, text string"
)
_SPAN_SCHEMA = "doc_id bigint, digest bigint, start int, end int"
_POSITION_KEY = ["doc_id", "digest", "start"]
_GROUP_KEY = ["anchor", "salt"]


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, group_rows: int = 1000
) -> DataFrame:
    """Remove every run of ``window`` words that also starts earlier in the same text or in a document with a lower ID.

    Words are compared without normalization, and windows are matched against the original input, not the text left
    after removal. An anchor with more than ``group_rows`` occurrences is salted across several shards.

    Returns every row with the deduplicated ``text``, ``n_words`` (the original word count), ``n_removed`` and
    ``removed_spans`` (zero-based word offsets, ``start`` inclusive and ``end`` exclusive). Words are removed along
    with their trailing whitespace.

    Null, empty and short texts are unchanged. Rows with a null ID are excluded from matching and passed through.
    Rows with the same ID and text count as one document and get the same result; different texts with the same ID
    are ordered by their hash.
    """
    if window < 1 or group_rows < 1:
        raise ValueError("window and group_rows must be at least 1")
    packed = pack_rows(documents, doc_id=col("doc_id").cast("bigint"))
    flagged_docs = _flag_exact_duplicates(packed.filter(col("doc_id").isNotNull()))
    unique_docs = flagged_docs.filter(~col("is_copy")).drop("is_copy")
    with_anchors = unique_docs.join(
        _find_repeated_anchors(unique_docs, window, group_rows), "doc_id"
    )
    with_hot_anchors = with_anchors.withColumn(
        "anchors", F.filter("anchors", lambda anchor: anchor.salts > 1)
    ).filter(size("anchors") > 0)
    segments = _build_salted_segments(with_anchors, window).unionByName(
        _replicate_first_occurrences(
            _build_salted_segments(with_hot_anchors, window), window
        )
    )
    shards = spread_by(segments, *_GROUP_KEY).sortWithinPartitions(*_GROUP_KEY)
    duplicate_spans = shards.mapInArrow(
        partial(_find_duplicate_spans, window), _SPAN_SCHEMA
    )
    spans_by_id = duplicate_spans.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end", "digest"))).alias("found")
    )

    text = col("row.text")
    null_id_docs = packed.filter(col("doc_id").isNull())
    with_spans = flagged_docs.join(spans_by_id, "doc_id", "left").unionByName(
        null_id_docs, allowMissingColumns=True
    )
    matching_spans = evaluate_once(
        xxhash64(text),
        lambda digest: F.filter("found", lambda span: span.digest == digest),
    )
    n_words, spans = col("n_words"), col("spans")
    full_text_span = when(
        col("is_copy") & (n_words >= window),
        array(struct(lit(0), n_words)).cast(SPANS_TYPE),
    )
    with_spans = with_spans.select(
        "row",
        "is_copy",
        matching_spans.alias("found"),
        word_count(text).alias("n_words"),
    )
    with_spans = with_spans.withColumn(
        "spans", coalesce(full_text_span, _merge_spans(col("found")))
    )
    remaining_text = array_join(
        exclude_spans(
            regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
            spans,
        ),
        "",
    )
    return unpack(
        with_spans,
        text=when(
            size(spans) > 0,
            concat(regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0), remaining_text),
        ).otherwise(text),
        n_words=n_words,
        n_removed=aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        ),
        removed_spans=spans,
    )


def _flag_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is true if a document with a lower ID has the same text.

    The full rows are shuffled here, keyed only by ID, so that every later step can reuse that shuffle.
    """
    hash_cols = xxhash64("row.text").alias("digest"), unhex(
        sha2("row.text", 256)
    ).alias("content")
    doc_hashes = stage(documents.select("doc_id", *hash_cols))
    content_stats = aggregate_for_skew_join(
        doc_hashes,
        ["content"],
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("count"),
    )
    duplicates = doc_hashes.join(
        content_stats.filter(col("count") > 1), "content"
    ).filter(col("doc_id") > col("first_id"))
    duplicate_digests = duplicates.groupBy("doc_id").agg(
        collect_set("digest").alias("copied")
    )
    is_copy = coalesce(array_contains("copied", xxhash64("row.text")), lit(False))
    return documents.join(
        duplicate_digests.hint("shuffle_hash"), "doc_id", "left"
    ).select(*documents.columns, is_copy.alias("is_copy"))


def _slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with_texts = (
        batch.append_column("text", batch.column("row").field("text"))
        for batch in batches
    )
    return slice_batches(with_texts, "text", _SLICE_BYTES)


def _find_repeated_anchors(
    unique_docs: DataFrame, window: int, group_rows: int
) -> DataFrame:
    """Return each ID's ``anchors`` that occur more than once in the corpus, with the number of ``salts`` each needs."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_text_batches(batches):
            segments = Stretches.of(batch.column("text"), window)
            row_indices, anchors = (
                np.repeat(values, 1 + segments.periodic)
                for values in (segments.rows, segments.anchors)
            )
            yield pa.record_batch(
                [batch.column("doc_id").take(row_indices), anchors],
                ["doc_id", "anchor"],
            )

    anchors = unique_docs.mapInArrow(extract_anchors, "doc_id bigint, anchor bigint")
    repeated_anchors = aggregate_for_skew_join(
        anchors, ["anchor"], F.count("*").alias("count")
    ).filter(col("count") > 1)
    num_salts = ceil(col("count") / group_rows).cast("int").alias("salts")
    return (
        anchors.join(repeated_anchors.select("anchor", num_salts), "anchor")
        .groupBy("doc_id")
        .agg(collect_set(struct("anchor", "salts")).alias("anchors"))
    )


def _build_salted_segments(with_anchors: DataFrame, window: int) -> DataFrame:
    """Extract the segments for each row's ``anchors``, with a ``salt`` that selects one of the anchor's shards."""
    segments = with_anchors.withColumn("digest", xxhash64("row.text")).mapInArrow(
        partial(_extract_segments, window), _SEGMENT_SCHEMA
    )
    return segments.withColumn("salt", pmod(F.hash(*_POSITION_KEY), col("salts"))).drop(
        "salts"
    )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_text_batches(batches):
        segments = Stretches.of(batch.column("text"), window)
        repeated_anchors = batch.column("anchors").flatten()
        anchor_indices = pc.index_in(segments.anchors, repeated_anchors.field("anchor"))
        is_matched = anchor_indices.is_valid().to_numpy(zero_copy_only=False)
        doc_keys = batch.select(["doc_id", "digest"]).take(segments.rows[is_matched])
        segment_cols = [
            segments.starts[is_matched].astype(np.int32),
            segments.texts(is_matched),
        ]
        columns = [
            *doc_keys.columns,
            *repeated_anchors.take(anchor_indices.drop_null()).flatten(),
            *segment_cols,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "digest", "anchor", "salts", "start", "text"]
        )


def _replicate_first_occurrences(hot_segments: DataFrame, window: int) -> DataFrame:
    """For each window found in multiple shards, replicate its first occurrence to each of them as an extra segment.

    Duplicate segments are aggregated first, so only distinct segments are exploded into distinct windows.
    """
    window_starts = sequence(lit(1), size("words") - window + 1)
    ngrams = transform(
        window_starts,
        lambda position: array_join(F.slice("words", position, window), " "),
    )
    start = col("first.start") + array_position("phrases", col("text")).cast("int") - 1
    return (
        hot_segments.groupBy("anchor", "text")
        .agg(
            F.min(struct(*_POSITION_KEY)).alias("first"),
            collect_set("salt").alias("salts"),
        )
        .withColumn("words", words("text"))
        .withColumn("phrases", ngrams)
        .withColumn("text", explode(array_distinct("phrases")))
        .groupBy("anchor", "text")
        .agg(
            F.min(col("first").withField("start", start)).alias("first"),
            array_distinct(flatten(collect_set(sort_array("salts")))).alias("salts"),
        )
        .filter(size("salts") > 1)
        .select("anchor", "text", "first.*", explode("salts").alias("salt"))
    )


def _find_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans covering all but the first occurrence of each repeated passage, one shard at a time."""
    for shard in rebatch_by_group(batches, _GROUP_KEY, _SEGMENTS_PER_SHARD):
        encoded = _encode_words_as_chars(shard.column("text"))
        if not (passages := _find_repeated_passages(encoded, window)):
            continue
        stream, segment_offsets = " ".join(encoded), np.cumsum(
            [0, *(len(segment) + 1 for segment in encoded)]
        )
        match_ends, passage_ids = (
            np.fromiter(
                chain.from_iterable(_build_automaton(passages).iter(stream)), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        match_starts = match_ends + 1 - np.array(list(map(len, passages)))[passage_ids]
        doc_positions = _resolve_document_positions(
            shard, segment_offsets, match_starts
        )
        order = np.lexsort([*doc_positions[::-1], passage_ids])
        is_duplicate = (
            doc_positions
            != doc_positions[:, order[find_run_starts(passage_ids[order])][passage_ids]]
        ).any(axis=0)

        # Passages can be nested, so merge them by taking the union of the windows they contain.
        start_counts, end_counts = (
            np.bincount(offsets[is_duplicate], minlength=len(stream) + 1)
            for offsets in (match_starts, match_ends + 2 - window)
        )
        run_starts, run_ends = (
            np.flatnonzero(
                np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
            )
            .reshape(-1, 2)
            .T
        )
        doc_ids, digests, starts = _resolve_document_positions(
            shard, segment_offsets, run_starts
        )
        ends = starts + run_ends - run_starts + window - 1
        yield pa.record_batch(
            [doc_ids, digests, starts.astype(np.int32), ends.astype(np.int32)],
            [*_POSITION_KEY, "end"],
        )


def _resolve_document_positions(
    shard: pa.RecordBatch, segment_offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Map stream positions to document ID, digest and word offset, given each segment's start offset in the stream."""
    row_indices = segment_offsets.searchsorted(positions, "right") - 1
    doc_ids, digests, starts = (
        shard.column(name).to_numpy()[row_indices] for name in _POSITION_KEY
    )
    return np.stack(
        [doc_ids, digests, starts + positions - segment_offsets[row_indices]]
    )


def _encode_words_as_chars(texts: pa.Array) -> list[str]:
    """Dictionary-encode the segments, mapping each distinct word to a unique character."""
    tokens = pc.ascii_split_whitespace(texts)
    code_points = (
        tokens.values.dictionary_encode().indices.to_numpy().astype("<u4")
        + _FIRST_CODE_POINT
    )
    encoded = code_points.tobytes().decode("utf-32-le")
    offsets = tokens.offsets.to_numpy().tolist()
    return [encoded[start:end] for start, end in pairwise(offsets)]


def _find_repeated_passages(segments: list[str], window: int) -> list[str]:
    """Return the duplicated segments, plus the windows that occur more than once across the distinct segments."""
    segment_counts = Counter(segments)
    window_counts = Counter(
        segment[start : start + window]
        for segment in segment_counts
        for start in range(len(segment) - window + 1)
    )
    return list(
        {
            passage
            for counts in (segment_counts, window_counts)
            for passage, count in counts.items()
            if count > 1
        }
    )


def _build_automaton(passages: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()
    return automaton


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in an ascending array. Return an empty array for null input."""
    opening_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i - 1).end < span.start, lit(True))
    )
    closing_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i + 1).start > span.end, lit(True))
    )
    merged = arrays_zip(opening_spans["start"], closing_spans["end"]).cast(SPANS_TYPE)
    return coalesce(merged, array().cast(SPANS_TYPE))
