"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm.columns import pack_rows, unpack, word_count
from farelake.llm.shuffles import add_global_row_number
from farelake.operators.scaling import with_join_hint, null_safe_join
from farelake.sources.scratch import stage

_DRAW_BITS = 53


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    sources, _ = add_global_row_number(
        documents.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size``, ``target`` and sampling ``rate``.

    ``size`` is a document's token count and defaults to its word count. A budget of ``total_share`` of all tokens
    is split in proportion to each ``source``'s ``weight`` in ``weights``. Targets are capped at ``max_rate`` times
    the source size, and the excess is redistributed by weight. A document is sampled ``floor(rate)`` times, plus
    once if a hash of ``seed`` and its id is below the fractional part of the rate, so results are deterministic
    regardless of partitioning.

    A null source is treated as its own source, and a null size as zero. Sources with no tokens or no positive weight
    are not sampled, and multiple weights for a source are summed. Duplicate rows are counted separately; rows with
    the same id, including null, get the same random draw.
    """
    return _build_mix_plan(
        documents, weights, size, total_share, max_rate, seed
    ).transform(
        unpack,
        **{
            name: col(name)
            for name in ("size", "source_size", "target", "rate", "copies")
        }
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each row as ``plan_mix`` assigns, keeping the input schema."""
    mix_plan = _build_mix_plan(documents, weights, size, total_share, max_rate, seed)
    repeats = array_repeat(lit(True), col("copies").cast("int"))
    return unpack(mix_plan.select("row", explode(repeats)))


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None,
    total_share: float,
    max_rate: float,
    seed: int,
) -> DataFrame:
    if total_share < 0 or max_rate <= 0:
        raise ValueError(
            "total_share must not be negative, and max_rate must be positive"
        )
    token_count = (
        word_count("text") if size is None else zeroifnull(size).cast("bigint")
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    packed = pack_rows(
        documents, source=col("source"), size=token_count, draw=uniform_draw
    )
    source_sizes = packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = null_safe_join(
        source_sizes, source_weights, ["source"], "left"
    ).withColumn("weight", greatest("weight", lit(0.0)))
    rates = with_join_hint(
        _compute_sampling_rates(stage(sources), total_share, float(max_rate))
    )
    copies = floor("rate") + (col("draw") < col("rate") % 1).cast("bigint")
    return null_safe_join(packed, rates, ["source"]).withColumn("copies", copies)


def _compute_sampling_rates(
    sources: DataFrame, total_share: float, max_rate: float
) -> DataFrame:
    """Compute rates by water-filling: raise the tokens per unit of weight until no more sources reach their cap."""
    token_cap = col("source_size") * max_rate
    weight = col("weight")
    tokens_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = token_cap <= weight * tokens_per_weight
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * total_share
                - zeroifnull(F.sum(when(is_capped, token_cap)))
            ).alias("tokens"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            break
        tokens_per_weight = max(tokens_per_weight, totals.tokens / totals.weight)
        n_capped = totals.n_full
    rate = (
        when(col("source_size") == 0, 0.0)
        .when(is_capped, max_rate)
        .otherwise(weight * tokens_per_weight / col("source_size"))
    )
    return sources.select(
        "source",
        "source_size",
        least(token_cap, weight * tokens_per_weight).alias("target"),
        rate.alias("rate"),
    )
