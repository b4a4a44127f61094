"""Classifier evaluation metrics."""

from collections import Counter
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit

from farelake.sources.tables import literal_table

_REPORT_SCHEMA = "label string, precision_score decimal(4,3), recall_score decimal(4,3), f1_score decimal(4,3), support bigint"


def classification_report(
    predictions: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages.

    Only the confusion matrix is collected to the driver. Scores are computed as exact fractions
    (0 if the denominator is 0) and rounded half up to three decimals only at the end.
    """
    correct = Counter()
    actual = Counter()
    predicted = Counter()
    for true_label, predicted_label, count in (
        predictions.groupBy(label, prediction).count().collect()
    ):
        actual[true_label] += count
        predicted[predicted_label] += count
        correct[true_label] += count if true_label == predicted_label else 0

    scores = {
        name: (
            _safe_ratio(correct[name], predicted[name]),
            _safe_ratio(correct[name], actual[name]),
            _safe_ratio(2 * correct[name], predicted[name] + actual[name]),
        )
        for name in classes
    }

    def average_scores(weights: Counter) -> list[Fraction]:
        return [
            _safe_ratio(
                sum(weights[name] * scores[name][i] for name in classes),
                weights.total(),
            )
            for i in range(3)
        ]

    total = actual.total()
    entries = [
        *((str(name), scores[name], actual[name]) for name in classes),
        ("accuracy", [_safe_ratio(correct.total(), total)] * 3, total),
        ("macro avg", average_scores(Counter(classes)), total),
        ("weighted avg", average_scores(actual), total),
    ]
    rows = [
        (name, *map(_round_score, values), support) for name, values, support in entries
    ]
    return literal_table(predictions.sparkSession, rows, _REPORT_SCHEMA)


def compute_calibration(
    predictions: DataFrame, label: str, probability: str, bands: int = 10
) -> DataFrame:
    """Return the mean predicted probability and observed positive rate for each probability bin.

    The two are close for a well-calibrated model. ``brier_score`` is the mean squared error
    within the bin.
    """
    predicted = col(probability)
    observed = col(label)
    bin_index = least(F.floor(predicted * bands), lit(bands - 1))
    return predictions.groupBy((bin_index / bands).alias("band_start")).agg(
        F.count("*").alias("cases"),
        avg(predicted).alias("mean_probability"),
        avg(observed).alias("observed_share"),
        avg((predicted - observed) ** 2).alias("brier_score"),
    )


def _safe_ratio(numerator: int | Fraction, denominator: int) -> Fraction:
    return Fraction(numerator, denominator) if denominator else Fraction(0)


def _round_score(score: Fraction) -> Decimal:
    return Decimal(floor(score * 1000 + Fraction(1, 2))).scaleb(-3)
