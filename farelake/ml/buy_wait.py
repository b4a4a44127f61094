"""Baseline buy-or-wait classifier.

This model has target leakage: the label is 1 exactly when the feature ``delta_from_3d_min`` is 0. High scores show
that it has learned that rule, not that it can forecast. See ``price_drop`` for a model without leakage.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from farelake.errors import InputError
from farelake.ml.features import FEATURES, LABEL
from farelake.operators.scaling import coalesce_small_partitions
from farelake.sources.tables import literal_table


def fit(
    examples: DataFrame, features: Sequence[str] = FEATURES, max_iterations: int = 1000
) -> PipelineModel:
    """Fit an L2-regularized logistic regression on unscaled features, with an unpenalized intercept.

    The objective is the summed log loss plus half the sum of squared coefficients. MLlib minimizes the mean loss,
    so the penalty is divided by the number of examples.
    """
    total_count, buy_count = examples.agg(count("*"), count_if(col(LABEL) == 1)).first()
    if not 0 < buy_count < total_count:
        raise InputError(
            f"both classes must occur, but {buy_count} of {total_count} examples say buy"
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        labelCol=LABEL,
        regParam=1 / total_count,
        standardization=False,
        maxIter=max_iterations,
    )
    return PipelineModel(
        [
            assembler,
            regression.fit(
                assembler.transform(coalesce_small_partitions(examples, total_count))
            ),
        ]
    )


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the model's intercept and feature coefficients, one row per ``term``."""
    assembler, regression = model.stages
    weights = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    return literal_table(
        spark,
        [("intercept", regression.intercept), *weights],
        "term string, coefficient double",
    )


def predict_advice(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``buy_probability`` and ``advice``, which is ``buy`` if the probability exceeds 0.5 and ``wait`` otherwise."""
    scored = model.transform(examples)
    probability = vector_to_array(col("probability"))[1].alias("buy_probability")
    advice = when(col("buy_probability") > 0.5, "buy").otherwise("wait")
    return scored.select(*examples.columns, probability).withColumn("advice", advice)
