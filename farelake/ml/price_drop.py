"""Predict whether an itinerary's price will drop at its next observation, using point-in-time features."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    tanh,
)

from farelake.errors import InputError
from farelake.functions.dates import lead_time_days
from farelake.operators.price_history import observed_days
from farelake.operators.scaling import coalesce_small_partitions
from farelake.sources.scratch import stage


def forecast_price_drop(daily_lows: DataFrame, cutoff: date) -> DataFrame:
    """Return ``drop_probability`` and the ``dropped`` label for daily lows on or after ``cutoff``.

    Lows with no next observation are excluded. To avoid leakage, training uses only labels known before the cutoff.
    """
    features = _point_in_time_features()
    label_columns = {
        "next_date": lead("snapshot_date").over(observed_days()),
        "dropped": (lead("low_usd").over(observed_days()) < col("low_usd")).cast("int"),
    }
    examples = stage(
        daily_lows.withColumns(features | label_columns).filter(
            col("next_date").isNotNull()
        )
    )
    train_df = examples.filter(col("next_date") < cutoff)
    train_count = train_df.count()
    if not train_count:
        raise InputError(f"no itinerary was seen on two days before {cutoff}")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(labelCol="dropped", regParam=0.01, tol=1e-4)
    model = Pipeline(stages=[assembler, regression]).fit(
        coalesce_small_partitions(train_df, train_count)
    )
    scored = model.transform(examples.filter(col("snapshot_date") >= cutoff))
    return scored.select(
        *daily_lows.columns,
        "dropped",
        vector_to_array(col("probability"))[1].alias("drop_probability"),
    )


def _point_in_time_features() -> dict[str, Column]:
    """Build features for the daily low relative to earlier lows, the history length and the lead time."""
    log_price = log(col("low_usd").cast("double"))
    history_window = observed_days().rowsBetween(Window.unboundedPreceding, -1)
    days_seen = count(log_price).over(history_window)

    def bounded_delta(baseline: Column) -> Column:
        # Bound with tanh so that a mispriced outlier cannot outweigh thousands of normal price changes.
        return coalesce(tanh(5 * (log_price - baseline)), lit(0.0))

    return {
        "above_previous": bounded_delta(lag(log_price).over(observed_days())),
        "above_recent_mean": bounded_delta(
            avg(log_price).over(observed_days().rowsBetween(-5, -1))
        ),
        "above_best": bounded_delta(F.min(log_price).over(history_window)),
        "is_first_day": (days_seen == 0).cast("double"),
        "log_days_seen": log1p(days_seen),
        "log_lead": log1p(greatest(lead_time_days(), lit(0))),
    }
