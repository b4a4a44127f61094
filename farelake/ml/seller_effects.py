"""Estimate each seller's price effect, controlling for the markets it quotes.

The model is ``ln price = market effect + seller effect``, fitted by least squares with a ridge penalty of
one on the seller effects. Eliminating the market effects leaves a linear system with one unknown per
seller. Building its matrix would require all seller pairs in each market, so it is solved by matrix-free
conjugate gradient. Each matrix-vector product is one join and one aggregation, and vectors remain DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from farelake.errors import JobError
from farelake.operators.route_prices import MARKET_KEY
from farelake.operators.scaling import choose_join_strategy, spread_by
from farelake.sources.scratch import checkpoint

_STATE_COLUMNS = ("n", "markets", "diagonal", "effect", "residual", "direction")


def provider_price_effects(
    fares: DataFrame, tolerance: float = 1e-8, max_iterations: int = 500
) -> DataFrame:
    """Return each seller's fare and market counts and ``price_factor``, accurate to ``tolerance`` in log space."""
    market_stats = (
        fares.filter(col("provider") != "")
        .groupBy(*MARKET_KEY, "provider")
        .agg(count("*").alias("fares"), avg(log("price_usd")).alias("log_price"))
        .withColumn(
            "share", col("fares") / F.sum("fares").over(Window.partitionBy(*MARKET_KEY))
        )
    )
    # Partition by market and cache to avoid a shuffle when each iteration computes the market means.
    market_stats = (
        spread_by(checkpoint(market_stats), *MARKET_KEY)
        .sortWithinPartitions(*MARKET_KEY)
        .persist()
    )
    try:
        solution = _solve_conjugate_gradient(market_stats, tolerance, max_iterations)
    finally:
        market_stats.unpersist()
    return solution.select(
        "provider", "n", "markets", exp("effect").alias("price_factor")
    )


def _solve_conjugate_gradient(
    market_stats: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for the seller effects using conjugate gradient with a Jacobi (diagonal) preconditioner.

    All eigenvalues are at least one, so the residual norm bounds the error of every effect.
    """
    residual, direction, product, diagonal = map(
        col, ("residual", "direction", "product", "diagonal")
    )
    state = _init_solver_state(market_stats)
    join_strategy = choose_join_strategy(state.select("provider", "direction"))
    for _ in range(max_iterations):
        state = checkpoint(
            _with_matrix_vector_product(market_stats, state, join_strategy)
        )
        sums = state.agg(
            F.sum(residual * residual).alias("error"),
            F.sum(direction * product).alias("curvature"),
            F.sum(residual * residual / diagonal).alias("residuals"),
            F.sum(residual * product / diagonal).alias("mixed"),
            F.sum(product * product / diagonal).alias("products"),
        ).first()
        if (sums.error or 0) <= tolerance**2:
            return state
        alpha = sums.residuals / sums.curvature
        beta = max(
            0.0, 1 - alpha * (2 * sums.mixed - alpha * sums.products) / sums.residuals
        )
        state = state.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * product,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
    raise JobError(
        f"the seller effects did not converge in {max_iterations} iterations"
    )


def _init_solver_state(market_stats: DataFrame) -> DataFrame:
    state = (
        market_stats.withColumn("excess", _weighted_market_deviation("log_price"))
        .groupBy("provider")
        .agg(
            F.sum("fares").alias("n"),
            count("*").alias("markets"),
            (1 + F.sum(col("fares") * (1 - col("share")))).alias("diagonal"),
            F.sum("excess").alias("residual"),
        )
    )
    return checkpoint(
        state.withColumns(
            {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
        )
    )


def _with_matrix_vector_product(
    market_stats: DataFrame, state: DataFrame, join_strategy: str
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by ``direction``, to the solver state."""
    with_direction = market_stats.join(
        state.select("provider", "direction").hint(join_strategy), "provider"
    )
    market_terms = with_direction.select(
        "provider", _weighted_market_deviation("direction").alias("product")
    )
    penalty_terms = state.withColumn("product", col("direction"))
    return (
        penalty_terms.unionByName(market_terms, allowMissingColumns=True)
        .groupBy("provider")
        .agg(
            F.sum("product").alias("product"),
            *(F.max(name).alias(name) for name in _STATE_COLUMNS),
        )
    )


def _weighted_market_deviation(column: str) -> Column:
    """Return the deviation from the market mean times the fare count. Expects one row per market and seller."""
    market_mean = F.sum(col("share") * col(column)).over(
        Window.partitionBy(*MARKET_KEY)
    )
    return col("fares") * (col(column) - market_mean)
