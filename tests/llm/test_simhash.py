from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm import queries, simhash
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    documents,
    find_connected_components,
    prose,
    with_extra_columns,
    split_words,
)


def reference_simhash(text):
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(texts, max_distance):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= max_distance
    ]
    return [
        (doc_id, fingerprints[doc_id], cluster_id)
        for doc_id, cluster_id in find_connected_components(fingerprints, edges).items()
    ]


@given(st.text("aBÉ\xa0\x1c \n\x0b"))
def test_fingerprints_match_reference(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@given(st.sets(st.integers(0, 63), max_size=9), st.integers(0, 7))
def test_pigeonring_filter_passes_iff_within_hamming_distance(bits, distance):
    ring_filter = simhash.PigeonringFilter(distance)
    xor_bits = sum(1 << bit for bit in bits)
    passes = (
        all(
            (xor_bits & mask).bit_count() <= threshold
            for mask, threshold in ring_filter.chains(start)
        )
        for start in range(ring_filter.segments)
    )
    assert any(passes) == (len(bits) <= distance)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 512), (2, 512), (2, 30), (4, 512)]
)
def test_clusters_match_brute_force_regardless_of_bucket_skew(
    spark, distance, bucket_rows
):
    texts = [
        f"{prose(seed % 2, 150)} {prose(seed, 1 + seed % 7)}" for seed in range(160)
    ]
    texts = list(
        enumerate([*texts, *[prose("copied", 30)] * 90, None, "", "One", "one"])
    )
    result = simhash.cluster_near_duplicates(
        documents(spark, texts), max_distance=distance, bucket_rows=bucket_rows
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, cluster_id)
            for doc_id, fingerprint, cluster_id in rows(result)
        ],
        reference_clusters(texts, distance),
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_text = prose("long", 80_000)
    expected = [
        (1, None),
        (3, long_text),
        (5, "Twice the same row"),
        (5, "Twice the same row"),
        (None, long_text),
    ]
    df = with_extra_columns(
        documents(spark, [*expected, (2, " "), (4, f"{long_text.upper()} More")]),
        "fingerprint",
        "leads",
    )
    result = simhash.drop_near_duplicates(df)
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result, "fingerprint", "leads")
    assert rows(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_query_assigns_every_document_to_a_cluster(spark, corpus_dir):
    texts = [
        (record["doc_id"], record["text"])
        for record in read_records(corpus_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_clusters(texts, 2)
    ]
    assert_same_rows(queries.simhash_classes(spark, corpus_dir), expected)
