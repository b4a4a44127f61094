"""Exact, deterministic stratified train/test split without sorting the data.

``sampleBy`` only approximates the class sizes, and ranking rows within each label would put a whole class
in one task. Instead, each row is hashed, and a few histogram passes find the per-class hash threshold that
selects exactly the required number of test rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil, floor
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from farelake.errors import InputError
from farelake.sources.scratch import stage

_DRAW_BITS = 63
_BITS_PER_PASS = 9

Histogram = list[tuple[int, int]]


@dataclass
class _SplitThreshold:
    """Threshold search state: hashes less than ``below`` are test rows, and ``missing`` more are still needed."""

    missing: int
    below: int = 0

    def advance(self, histogram: Histogram, shift: int) -> None:
        """Advance the threshold by whole buckets of width ``2**shift`` while they fit the remaining quota."""
        for bucket, count in histogram:
            if count > self.missing:
                self.below = bucket << shift
                return
            self.missing -= count
            self.below = (bucket + 1) << shift


def stratified_split(
    examples: DataFrame,
    key: Sequence[str],
    label: str,
    test_fraction: Fraction = Fraction(3, 10),
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of the rows (rounded up, stratified by label), else ``train``.

    ``key`` must be unique. Only the key and seed are hashed, so row order and cluster size do not affect the split.
    """
    # xxhash64 skips nulls, so include null flags to distinguish (null, A) from (A, null).
    row_hash = shiftrightunsigned(
        xxhash64(lit(seed), *key, *map(isnull, key)), 64 - _DRAW_BITS
    )
    hashed = stage(examples.withColumn("_draw", row_hash))
    thresholds = _find_split_thresholds(hashed, label, test_fraction)
    is_test = _in_ranges(label, {name: (0, t.below) for name, t in thresholds.items()})
    return hashed.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_draw"
    )


def allocate_class_quotas(
    sizes: Mapping[object, int], test_fraction: Fraction
) -> dict[object, int]:
    """Allocate test rows across classes using the largest remainder method."""
    if not sizes:
        raise InputError("there are no examples to split")
    if len(sizes) < 2 or min(sizes.values()) < 2:
        raise InputError(
            f"a split needs two classes or more, each with two examples or more: {dict(sizes)}"
        )
    quotas = {name: floor(size * test_fraction) for name, size in sizes.items()}
    unallocated = ceil(sum(sizes.values()) * test_fraction) - sum(quotas.values())
    for name in sorted(
        sizes, key=lambda name: (-(sizes[name] * test_fraction % 1), str(name))
    )[:unallocated]:
        quotas[name] += 1
    return quotas


def _find_split_thresholds(
    hashed: DataFrame, label: str, test_fraction: Fraction
) -> dict[object, _SplitThreshold]:
    """Find each class's hash threshold by repeatedly subdividing the bucket that exceeds its remaining quota."""
    shift = _DRAW_BITS - _BITS_PER_PASS
    histograms = _compute_histograms(hashed, label, shift)
    sizes = {
        name: sum(count for _, count in histogram)
        for name, histogram in histograms.items()
    }
    thresholds = {
        name: _SplitThreshold(quota)
        for name, quota in allocate_class_quotas(sizes, test_fraction).items()
    }
    while True:
        for name, histogram in histograms.items():
            thresholds[name].advance(histogram, shift)
        pending_ranges = {
            name: (t.below, t.below + (1 << shift))
            for name, t in thresholds.items()
            if t.missing
        }
        if not pending_ranges:
            return thresholds
        if shift == 0:
            raise InputError("the key does not tell the examples apart")
        shift -= _BITS_PER_PASS
        histograms = _compute_histograms(
            hashed.filter(_in_ranges(label, pending_ranges)), label, shift
        )


def _compute_histograms(
    hashed: DataFrame, label: str, shift: int
) -> dict[object, Histogram]:
    """Return per-class row counts for up to ``2**_BITS_PER_PASS`` hash buckets, in ascending bucket order."""
    counts = (
        hashed.groupBy(label, shiftright("_draw", shift).alias("bucket"))
        .count()
        .collect()
    )
    histograms: dict[object, Histogram] = {}
    for name, bucket, count in sorted(counts, key=lambda row: row.bucket):
        histograms.setdefault(name, []).append((bucket, count))
    return histograms


def _in_ranges(label: str, ranges: Mapping[object, tuple[int, int]]) -> Column:
    """Return whether a row's hash is in the half-open range ``[start, end)`` for its class."""
    label_col, row_hash = col(label), col("_draw")
    return reduce(
        or_,
        (
            label_col.eqNullSafe(name) & row_hash.between(start, end - 1)
            for name, (start, end) in ranges.items()
        ),
    )
