"""Expected fare price model, used to identify good and bad deals.

Log price is modelled as a route baseline plus effects for lead time, season, weekday, class, stops and
seller. The effects are fitted by linear regression on a fixed-size feature vector. The number of routes
grows with the data, so their baselines are stored in a lookup table and joined.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    month,
    pmod,
    sqrt,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from farelake.errors import InputError
from farelake.operators.scaling import with_join_hint
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import checkpoint

_SELLER_BUCKETS = 256
# Weight of the global mean, in fares, in each route's baseline. Smooths estimates for rare routes.
_PRIOR_FARES = 0.5


@dataclass(frozen=True)
class PriceModel:
    """Log-price model with per-route baselines in ``route_levels``; unseen routes use ``overall_level``."""

    effects: PipelineModel
    route_levels: DataFrame
    overall_level: float

    @classmethod
    def fit(cls, fares: DataFrame) -> "PriceModel":
        """Fit the model on valid fares, aggregated to one weighted row per attribute combination."""
        encoded = fares.withColumns(
            _encode_attributes() | {"log_price": log("price_usd")}
        )
        aggregates = (F.sum("log_price").alias("total"), count("*").alias("fares"))
        route_totals = checkpoint(encoded.groupBy(*ROUTE_KEY).agg(*aggregates))
        overall_level = route_totals.agg(
            try_divide(F.sum("total"), F.sum("fares"))
        ).first()[0]
        if overall_level is None:
            raise InputError("there are no fares to learn from")
        smoothed_mean = (col("total") + _PRIOR_FARES * overall_level) / (
            col("fares") + _PRIOR_FARES
        )
        route_levels = route_totals.select(
            *ROUTE_KEY, smoothed_mean.alias("route_level")
        )
        train_df = (
            encoded.join(with_join_hint(route_levels), list(ROUTE_KEY))
            .groupBy(*_encode_attributes())
            .agg(
                avg(col("log_price") - col("route_level")).alias("label"),
                count("*").alias("fares"),
            )
        )
        return cls(
            _build_regression_pipeline().fit(checkpoint(train_df)),
            route_levels,
            overall_level,
        )

    def predict(self, fares: DataFrame) -> DataFrame:
        """Add ``expected_price_usd``, which is positive even for unseen routes and unknown attributes."""
        with_levels = fares.join(
            with_join_hint(self.route_levels), list(ROUTE_KEY), "left"
        )
        scored = self.effects.transform(with_levels.withColumns(_encode_attributes()))
        log_price = coalesce("route_level", lit(self.overall_level)) + col("prediction")
        return scored.select(*fares.columns, exp(log_price).alias("expected_price_usd"))


def _encode_attributes() -> dict[str, Column]:
    """Encode each attribute as a category index, using 0 for unknown or implausible values."""

    def encode_ordinal(name: str) -> Column:
        return when(col(name).between(0, 3), col(name) + 1).otherwise(0)

    lead_days = greatest("lead_time_days", lit(0))
    return {
        "lead_slot": least(floor(sqrt(lead_days)), lit(12)),
        "month_slot": month("depart_date"),
        "weekday_slot": weekday("depart_date"),
        "class_slot": encode_ordinal("trip_class"),
        "stops_slot": encode_ordinal("number_of_changes"),
        "seller_slot": pmod(xxhash64("provider"), lit(_SELLER_BUCKETS)),
    }


def _build_regression_pipeline() -> Pipeline:
    index_columns = list(_encode_attributes())
    one_hot_columns = [f"{name}_indicators" for name in index_columns]
    encoder = OneHotEncoder(
        inputCols=index_columns, outputCols=one_hot_columns, handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=one_hot_columns, outputCol="features")
    return Pipeline(
        stages=[
            encoder,
            assembler,
            LinearRegression(weightCol="fares", regParam=1e-3, solver="normal"),
        ]
    )
