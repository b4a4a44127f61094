import numpy as np
import pytest

from farelake.llm.top_k_search import (
    BlockIndex,
    assign_id_ranges,
    quantize,
    search_top_k,
)
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import with_extra_columns


def make_vectors(spark, records):
    return literal_table(spark, list(records), "vec_id bigint, vector array<bigint>")


def reference_top_k(candidates, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), key)
            for key, vector in candidates
            if key != query_id
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 300])
def test_matches_brute_force_across_shards_and_groups_with_many_or_few_ties(
    spark, spread
):
    records = list(
        enumerate(
            np.random.default_rng(0).integers(-spread, spread, (400, 5)).tolist(), -200
        )
    )
    result = search_top_k(
        make_vectors(spark, records),
        make_vectors(spark, records[::9]),
        5,
        block_rows=3,
        shard_rows=90,
        group_rows=20,
    )
    assert_same_rows(result, reference_top_k(records, records[::9], 5))


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(1)
    vectors = np.repeat(100 * np.eye(20), 50, axis=0) + rng.integers(0, 9, (1000, 20))
    index = BlockIndex.build(np.arange(1000), vectors, 10)
    query = vectors[333]
    ids, _, blocks_scored = index.search(query, index.bounds(query[None])[0], 333, 5)
    assert (
        ids.tolist()
        == [key for key in np.argsort(-(vectors @ query), kind="stable") if key != 333][
            :5
        ]
    )
    assert blocks_scored <= 5


def test_range_shards_are_filled_despite_skewed_ids(spark):
    ids = [-(2**62), *range(20), *range(10**6, 10**6 + 9000, 1000), 2**62]
    sharded_df, num_shards = assign_id_ranges(
        make_vectors(spark, [(key, [1]) for key in ids * 2]).repartition(3), "shard", 10
    )
    assert num_shards == 4
    assert_same_rows(
        sharded_df.select("vec_id", "shard"),
        [(key, i // 10) for i, key in enumerate(ids)],
    )


def test_shards_shrink_for_parallelism_and_respect_max_size(spark):
    df = make_vectors(spark, [(key, [1]) for key in range(40)])
    assert [
        assign_id_ranges(df, "shard", 10, parallelism)[1] for parallelism in (2, 8, 100)
    ] == [4, 8, 40]


def test_handles_edge_cases_and_empty_inputs(spark):
    valid = [
        (1, [2**30, 1]),
        (2, [2**30 + 1, 1]),
        (3, [5]),
        (4, []),
        (5, [-1] * 20_000),
    ]
    dropped = [(None, [9, 9]), (6, None), (7, [9, None]), (3, [4]), (3, [5])]
    df = with_extra_columns(
        make_vectors(spark, valid + dropped), "shard", "group", "score", "rank"
    )
    assert_same_rows(search_top_k(df, df, 9), reference_top_k(valid, valid, 9))
    assert (
        rows(search_top_k(make_vectors(spark, []), df, 5))
        == rows(search_top_k(df, make_vectors(spark, []), 5))
        == []
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    df = literal_table(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert rows(df.select(quantize("embedding", 256))) == [
        ([128, -1, 255],),
        ([],),
        *[(None,)] * 4,
    ]
