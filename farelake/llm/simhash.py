"""Near-duplicate clustering with SimHash (Charikar, 2002) and the pigeonring filter (Qin and Xiao, 2018).

Each fingerprint is split into a ring of ``m`` segments. If two fingerprints are within Hamming distance ``d``, there
is a start segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. The
shortest chains have a threshold of zero and define the buckets; the longer ones prune a bucket's candidate pairs
before the full comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    struct,
    when,
)

from farelake.llm.batches import (
    replace_column,
    find_run_starts,
    to_utf8_values,
    rebatch_by_group,
)
from farelake.llm.components import connected_components
from farelake.operators.scaling import with_join_hint, spread_by
from farelake.sources.scratch import stage

BITS = 64
HASH_SEED = 42
_HASHES_PER_BATCH = 2**16
_ROWS_PER_BATCH = 2**13
_BUCKET_KEY = ["start", "mask", "key"]
_NODE_TYPE = "struct<first_id:bigint,fingerprint:bigint>"


@dataclass(frozen=True)
class PigeonringFilter:
    """Chain constraints for fingerprints within ``max_distance`` bits, over ``2 * max_distance + 1`` segments."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return the bit mask and distance threshold of each chain from ``start``, from one segment to the full ring."""
        segment_masks = _split_bits(2**BITS - 1, self.segments)
        chain_masks = accumulate(segment_masks[start:] + segment_masks[:start])
        return [
            (mask, length * self.max_distance // self.segments)
            for length, mask in enumerate(chain_masks, 1)
        ]

    def exact_mask(self, start: int) -> int:
        """Return the mask of the longest chain from ``start`` that must match exactly."""
        return max(mask for mask, threshold in self.chains(start) if threshold == 0)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: a strict bitwise majority vote of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Two texts share an edge if their fingerprints differ in at most ``max_distance`` bits. Shingling lowercases
    ASCII letters and keeps repeated shingles. A text shorter than ``shingle_words`` is a single shingle; a null or
    blank text has fingerprint zero and is matched like any other. Fingerprints are deduplicated before the search.
    Buckets with more than ``bucket_rows`` distinct fingerprints are split further, without losing any matches.

    Rows that share an ID are each clustered by their own text. Rows with a null ID add no edges and get a null
    ``component_id``.
    """
    ring = PigeonringFilter(max_distance)
    if shingle_words < 1 or bucket_rows < 2**max_distance:
        raise ValueError(
            "shingle_words must be at least 1, and bucket_rows at least 2 ** max_distance"
        )

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in to_utf8_values(texts)],
                pa.int64(),
            )
        ]

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    fingerprinted = stage(
        replace_column(texts, "text", "fingerprint bigint", compute_fingerprints)
    )
    with_id = fingerprinted.filter(col("doc_id").isNotNull())
    unique_fingerprints = stage(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    buckets = spread_by(
        _assign_bounded_buckets(unique_fingerprints, ring, bucket_rows), *_BUCKET_KEY
    ).sortWithinPartitions(*_BUCKET_KEY)
    roots = connected_components(
        buckets.mapInArrow(
            partial(_find_spanning_edges, ring),
            f"node {_NODE_TYPE}, other {_NODE_TYPE}",
        )
    )
    clusters = unique_fingerprints.withColumn(
        "node", struct("first_id", "fingerprint")
    ).join(roots, "node", "left")
    clusters = clusters.select(
        "fingerprint", coalesce("root.first_id", "first_id").alias("least_id")
    )
    component_id = when(col("doc_id").isNotNull(), col("least_id"))
    return fingerprinted.join(clusters, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep rows whose ID is null or the minimum of a ``cluster_near_duplicates`` cluster, preserving all columns."""
    clusters = cluster_near_duplicates(documents, shingle_words, max_distance)
    representative_flags = clusters.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads")
    )
    duplicate_ids = with_join_hint(
        stage(representative_flags.filter(~col("leads")).select("doc_id"))
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _split_bits(mask: int, num_parts: int) -> list[int]:
    """Split ``mask`` into ``num_parts`` masks, each holding a consecutive run of its set bits."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return [
        sum(bits[len(bits) * part // num_parts : len(bits) * (part + 1) // num_parts])
        for part in range(num_parts)
    ]


def _to_signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def _assign_bounded_buckets(
    unique_fingerprints: DataFrame, ring: PigeonringFilter, bucket_rows: int
) -> DataFrame:
    """Bucket each fingerprint for every chain start, using the bits selected by ``mask`` as its ``key``.

    Fingerprints in an oversized bucket already match on its mask. Near duplicates must also match on one of
    ``max_distance + 1`` parts of the remaining bits, so the bucket is replaced with that many sets of sub-buckets.
    This repeats until no bucket exceeds ``bucket_rows``.
    """
    key = col("fingerprint").bitwiseAND(col("mask"))
    masks = [ring.exact_mask(start) for start in range(ring.segments)]
    entries = unique_fingerprints.selectExpr(
        "*", f"posexplode({_mask_array_sql(masks)}) AS (start, mask)"
    ).withColumn("key", key)
    bounded_entries = []
    while True:
        oversized = stage(
            entries.groupBy(*_BUCKET_KEY)
            .count()
            .filter(col("count") > bucket_rows)
            .select(*_BUCKET_KEY)
        )
        masks = [
            mask % 2**BITS for mask in oversized.agg(collect_set("mask")).first()[0]
        ]
        if not masks:
            return reduce(DataFrame.unionByName, bounded_entries, entries)
        refined_masks = {
            mask: [mask | part for part in _split_bits(~mask, ring.max_distance + 1)]
            for mask in masks
        }
        mask_lookup = expr(
            f"map({', '.join(f'{_to_signed(mask)}L, {_mask_array_sql(refined_masks[mask])}' for mask in masks)})"
        )
        oversized = with_join_hint(oversized)
        bounded_entries.append(entries.join(oversized, _BUCKET_KEY, "left_anti"))
        split_entries = entries.join(oversized, _BUCKET_KEY, "left_semi").withColumn(
            "mask", explode(mask_lookup[col("mask")])
        )
        entries = stage(split_entries.withColumn("key", key))


def _mask_array_sql(masks: list[int]) -> str:
    return f"array({', '.join(f'{_to_signed(mask)}L' for mask in masks)})"


def _find_spanning_edges(
    ring: PigeonringFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per bucket entry, preserving the connected components of the near-duplicate pairs."""
    for batch in rebatch_by_group(batches, _BUCKET_KEY, _ROWS_PER_BATCH):
        roots = np.arange(len(batch))
        for left, right in _find_near_duplicate_pairs(ring, batch):
            roots = _union_components(roots, left, right)
        nodes = batch.select(["first_id", "fingerprint"]).to_struct_array()
        nodes = nodes.cast(
            pa.struct([("first_id", pa.int64()), ("fingerprint", pa.int64())])
        )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )


def _find_near_duplicate_pairs(
    ring: PigeonringFilter, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of same-bucket pairs that pass the chain filters and full distance check, one row offset at a time."""
    fingerprints = batch.column("fingerprint").to_numpy().view(np.uint64)
    starts = batch.column("start").to_numpy()
    masks = np.array(
        [[mask for mask, _ in ring.chains(start)] for start in range(ring.segments)],
        np.uint64,
    )
    thresholds = [
        (chain, threshold)
        for chain, (_, threshold) in enumerate(ring.chains(0)[:-1])
        if threshold
    ]
    boundaries = np.append(
        find_run_starts(*(batch.column(name).to_numpy() for name in _BUCKET_KEY)),
        len(batch),
    )
    bucket_end = np.repeat(boundaries[1:], np.diff(boundaries))
    row_indices = np.arange(len(batch))
    for offset in range(1, np.diff(boundaries).max()):
        left = row_indices = row_indices[row_indices + offset < bucket_end[row_indices]]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for chain, threshold in thresholds:
            within_threshold = (
                np.bitwise_count(diff_bits & masks[starts[left], chain]) <= threshold
            )
            left = left[within_threshold]
            diff_bits = diff_bits[within_threshold]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        yield left, left + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each row's root, the minimum row index in its component."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
