"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vector components are treated as term weights. Candidates are partitioned into shards and queries into groups,
both ID ranges of bounded size, and each task searches one shard for one group. The more similar the vectors of
adjacent IDs, the tighter the bounds and the more blocks are skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnan,
    least,
    lit,
    row_number,
    transform,
    when,
)

from farelake.llm.shuffles import add_global_row_number
from farelake.operators.scaling import spread_by

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_LIMITS = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2**53
_QUERIES_PER_BATCH = 128


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Return null for a null vector or any null or non-finite x."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x) != float("inf"))
    )
    max_value = lit(float(_INT64_LIMITS.max))
    scaled = transform(
        vector,
        lambda x: floor(
            greatest(least(scale * x.cast("double"), max_value), -max_value)
        ),
    )
    return when(all_finite, scaled)


@dataclass(frozen=True)
class BlockIndex:
    """Candidates sorted by ID and split into blocks, each with a forward index and per-term maxima and minima.

    A negative query weight scores highest at a term's minimum, so ``extremes`` stores the maxima and then the minima.
    """

    ids: np.ndarray
    filled: np.ndarray
    forward: np.ndarray
    extremes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int
    ) -> "BlockIndex":
        slots = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        forward = vectors[row_indices]
        return cls(
            ids[row_indices],
            slots < len(ids),
            forward,
            np.hstack([forward.max(axis=1), forward.min(axis=1)]),
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and block."""
        return (
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
            @ self.extremes.T
        )

    def search(
        self, query: np.ndarray, bounds: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k IDs, their scores and the number of blocks scored.

        Blocks are scored in descending order of upper bound, in batches that double in size, until a bound falls below
        the k-th score. A block whose bound equals it is still scored, since it may contain a tie with a lower ID.
        """
        block_order = np.argsort(-bounds)
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0, query.dtype)
        blocks_scored = 0
        while True:
            threshold = top_scores[-1] if len(top_scores) == k else -np.inf
            block_batch = block_order[blocks_scored : 2 * blocks_scored + 1]
            block_batch = block_batch[bounds[block_batch] >= threshold]
            if not len(block_batch):
                return top_ids, top_scores, blocks_scored
            blocks_scored += len(block_batch)
            ids = self.ids[block_batch].ravel()
            scores = self.forward[block_batch].reshape(len(ids), len(query)) @ query
            is_eligible = (
                (scores >= threshold)
                & self.filled[block_batch].ravel()
                & (ids != query_id)
            )
            ids = np.concatenate([top_ids, ids[is_eligible]])
            scores = np.concatenate([top_scores, scores[is_eligible]])
            top_indices = np.lexsort([ids, -scores])[:k]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]


def search_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int = 8,
    shard_rows: int = 2**13,
    group_rows: int = 2**13,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own ID, ties go to the lower
    ID, and all candidates are returned if there are fewer than ``k``. Rows with a null ID, vector or component are
    ignored. Rows that share an ID are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded.
    Scores are exact, but clamped to the int64 range.

    Shards are smaller than ``shard_rows`` if that size would leave shuffle partitions idle.
    """
    if min(k, block_rows, shard_rows, group_rows) < 1:
        raise ValueError(
            "k and the sizes of blocks, shards and groups must be at least 1"
        )
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    queries, num_groups = assign_id_ranges(queries, "group", group_rows)
    candidates, num_shards = assign_id_ranges(
        candidates, "shard", shard_rows, wanted=-(-num_partitions // num_groups)
    )
    tiles = [
        spread_by(
            df.withColumn(
                replication_col, explode(expr(f"sequence(0L, {num_replicas - 1}L)"))
            ),
            "shard",
            "group",
        )
        for df, replication_col, num_replicas in (
            (candidates, "group", num_groups),
            (queries, "shard", num_shards),
        )
    ]
    cogrouped = (
        tiles[0].groupBy("shard", "group").cogroup(tiles[1].groupBy("shard", "group"))
    )
    hits = cogrouped.applyInArrow(
        lambda shard, query_group: _search_tile(shard, query_group, k, block_rows),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def assign_id_ranges(
    df: DataFrame, output_col: str, range_size: int, wanted: int = 1
) -> tuple[DataFrame, int]:
    """Assign valid, deduplicated rows to ranges of consecutive IDs. Return the staged DataFrame and range count.

    Each range holds ``range_size`` IDs, or fewer if needed to produce roughly ``wanted`` ranges.
    """
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda weight: weight.isNotNull())
    )
    deduplicated = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("vector").alias("vector")
    )
    staged, row_count = add_global_row_number(deduplicated, ["vec_id"], output_col)
    range_size = max(min(range_size, -(-row_count // wanted)), 1)
    return staged.withColumn(
        output_col, expr(f"({output_col} - 1) div {range_size}")
    ), max(-(-row_count // range_size), 1)


def _search_tile(
    shard: pa.Table, query_group: pa.Table, k: int, block_rows: int
) -> pa.Table:
    if not len(shard) or not len(query_group):
        return _HITS_SCHEMA.empty_table()
    terms = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, query_group)
    )
    vectors, queries = map(partial(_to_matrix, terms=terms), (shard, query_group))
    max_abs_score = terms * _max_abs_value(vectors) * _max_abs_value(queries)
    # float64 is fastest but only exact up to 2**53; fall back to Python's arbitrary-precision integers beyond that.
    dtype = np.float64 if max_abs_score < _MAX_EXACT_DOUBLE_INT else object
    index = BlockIndex.build(
        shard["vec_id"].to_numpy(), vectors.astype(dtype), block_rows
    )
    query_ids = query_group["vec_id"].to_numpy()
    queries = queries.astype(dtype)
    hits = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        for query_id, query, bounds in zip(
            query_ids[batch], queries[batch], index.bounds(queries[batch])
        ):
            ids, scores, _ = index.search(query, bounds, query_id, k)
            hits.append(
                (
                    np.full(len(ids), query_id),
                    ids,
                    scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64),
                )
            )
    return pa.table([np.concatenate(column) for column in zip(*hits)], _HITS_SCHEMA)


def _to_matrix(table: pa.Table, terms: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), terms), np.int64)
    matrix[np.arange(terms) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
