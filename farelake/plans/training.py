"""Jobs that train, save and apply the buy-or-wait classifier."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelake.ml import buy_wait
from farelake.ml.features import EXAMPLE_KEY, FEATURES, LABEL, build_feature_matrix
from farelake.ml.metrics import classification_report
from farelake.ml.split import stratified_split
from farelake.sources.scratch import stage


def train_buy_wait(
    facts: DataFrame, seed: int = 42, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Train on 70% of the fares and return the classification report for the held-out 30%."""
    examples = stratified_split(
        build_feature_matrix(facts), EXAMPLE_KEY, LABEL, seed=seed
    )
    model = buy_wait.fit(examples.filter(col("split") == "train"), features)
    return classification_report(
        model.transform(examples.filter(col("split") == "test")), LABEL
    )


def fit_buy_wait_model(facts: DataFrame, model_path: str) -> DataFrame:
    """Train on all fares, save the model, and return its coefficients. ``model_path`` must not exist."""
    model = buy_wait.fit(stage(build_feature_matrix(facts).select(*FEATURES, LABEL)))
    model.save(model_path)
    return buy_wait.coefficients(facts.sparkSession, model)


def train_and_score_latest_day(facts: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model on all but the latest date, then score that date's fares. ``model_path`` must not exist."""
    examples = stage(build_feature_matrix(facts))
    latest_date = examples.agg(F.max("snapshot_date")).first()[0]
    is_latest = coalesce(col("snapshot_date") == latest_date, lit(False))
    buy_wait.fit(examples.filter(~is_latest)).save(model_path)
    return buy_wait.predict_advice(
        PipelineModel.load(model_path), examples.filter(is_latest)
    )
