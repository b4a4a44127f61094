"""Find the cheapest paths through the route graph, with each leg booked separately."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from farelake.functions.money import MONEY_TOTAL_TYPE, mean_price
from farelake.operators.scaling import with_join_hint
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import checkpoint


def cheapest_connections(fares: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the cheapest path and the direct price to every airport reachable from ``origin``.

    Each leg is weighted by its route's mean price, and ties are broken by fewest legs.
    ``origin`` defaults to the origin with the most fares.
    """
    routes = fares.filter(col("origin") != col("dest")).groupBy(*ROUTE_KEY)
    edges = checkpoint(
        routes.agg(mean_price().alias("cost"), F.count("*").alias("fares"))
    )
    if origin is None:
        origin = _find_busiest_origin(edges)
    direct = edges.filter(col("origin") == origin).select(
        "dest", col("cost").alias("direct_usd")
    )
    paths = _find_cheapest_paths(direct, edges.filter(col("dest") != origin))
    return paths.select(
        lit(origin).cast("string").alias("origin"),
        "dest",
        "total_usd",
        "legs",
        "direct_usd",
    )


def _find_busiest_origin(edges: DataFrame) -> str | None:
    busiest = (
        edges.groupBy("origin")
        .agg(F.sum("fares").alias("fares"))
        .orderBy(desc("fares"), "origin")
        .first()
    )
    return busiest.origin if busiest else None


def _find_cheapest_paths(direct: DataFrame, edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford: iteration ``k`` extends the best paths of exactly ``k`` legs, until the frontier is empty."""
    best_paths = direct.withColumns(
        {"total_usd": col("direct_usd").cast(MONEY_TOTAL_TYPE), "legs": lit(1)}
    )
    for num_legs in count(1):
        frontier = best_paths.filter(col("legs") == num_legs).select(
            col("dest").alias("origin"), "total_usd", "legs"
        )
        if frontier.isEmpty():
            break
        candidates = edges.join(with_join_hint(frontier), "origin").select(
            "dest",
            (col("total_usd") + col("cost")).cast(MONEY_TOTAL_TYPE).alias("total_usd"),
            (col("legs") + 1).alias("legs"),
        )
        best_paths = checkpoint(
            best_paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("dest")
            .agg(
                F.min(struct("total_usd", "legs")).alias("chain"),
                F.max("direct_usd").alias("direct_usd"),
            )
            .select("dest", "direct_usd", "chain.*")
        )
    return best_paths
