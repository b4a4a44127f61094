"""Generalized suffix array over integer sequences, built by distributed prefix doubling (Manber and Myers, 1993)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, posexplode, when

from farelake.llm.shuffles import add_global_row_number
from farelake.sources.scratch import stage

_END_SENTINEL = 0
# With three numeric columns per row, this stays well below the broadcast size limit.
_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class SuffixArray:
    """The distinct suffixes of a set of sequences, ranked from 1 to ``size`` in lexicographic order.

    ``suffixes`` has ``sequence``, the zero-based ``position`` and ``rank``; equal suffixes share a rank.
    ``common_prefixes`` has ``rank`` and ``lcp``, the length of the longest common prefix with the previous rank.
    """

    suffixes: DataFrame
    common_prefixes: DataFrame
    size: int


def build_suffix_array(sequences: DataFrame, alphabet_size: int) -> SuffixArray:
    """Build a suffix array from (``sequence``, ``symbols``) rows. Every symbol from 1 to ``alphabet_size`` must occur.

    Each iteration doubles the prefix length and ranks prefixes by the ranks of their halves, until the number of
    distinct ranks stops growing. Only distinct rank pairs are sorted, so a frequent prefix does not skew the sort.
    """
    suffixes = sequences.select(
        "sequence", posexplode("symbols").alias("position", "rank")
    )
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    levels: list[DataFrame] = []
    size = alphabet_size
    while True:
        tail_rank = lead("rank", 2 ** len(levels), _END_SENTINEL).over(sequence_window)
        rank_pairs = stage(
            suffixes.select(
                "sequence",
                "position",
                col("rank").alias("head"),
                tail_rank.alias("tail"),
            )
        )
        ranks, num_ranks = add_global_row_number(
            rank_pairs.select("head", "tail").distinct(), ["head", "tail"], "rank"
        )
        if num_ranks == size:
            break
        suffixes, size = (
            rank_pairs.join(
                ranks.hint(_choose_join_strategy(num_ranks)), ["head", "tail"]
            ),
            num_ranks,
        )
        levels.append(ranks)
    ranked_suffixes = rank_pairs.select(
        "sequence", "position", col("head").alias("rank")
    )
    lookups = [
        level.hint(_choose_join_strategy(size * len(levels))) for level in levels
    ]
    return SuffixArray(
        ranked_suffixes, _compute_lcp(ranks.select("rank"), lookups), size
    )


def _choose_join_strategy(row_count: int) -> str:
    return "broadcast" if row_count <= _MAX_BROADCAST_ROWS else "merge"


def _compute_lcp(ranks: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute the longest common prefix (LCP) length of adjacent suffixes by descending the doubling levels.

    If the heads match, add their length and compare the tails next; otherwise descend into the heads.
    """
    pairs = ranks.selectExpr("rank", "rank - 1 AS lower", "rank AS upper", "0 AS lcp")
    heads_match = col("lower_head") == col("upper_head")
    for level in reversed(range(len(levels))):
        for side in ("lower", "upper"):
            rank_lookup = levels[level].selectExpr(
                f"rank AS {side}", f"head AS {side}_head", f"tail AS {side}_tail"
            )
            pairs = pairs.join(rank_lookup, side, "left")
        pairs = pairs.select(
            "rank",
            when(heads_match, col("lower_tail"))
            .otherwise(col("lower_head"))
            .alias("lower"),
            when(heads_match, col("upper_tail"))
            .otherwise(col("upper_head"))
            .alias("upper"),
            (col("lcp") + when(heads_match, 2**level).otherwise(0)).alias("lcp"),
        )
    return pairs.select("rank", "lcp")
