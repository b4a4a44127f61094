"""Queries that run and evaluate the buy-or-wait rule and its classifier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.ml import features, metrics, price_drop, split
from farelake.ml.features import EXAMPLE_KEY, FEATURES, LABEL
from farelake.operators import buy_rule
from farelake.plans import training
from farelake.queries.inputs import TRAINING_CUTOFF, read_daily_lows, facts
from farelake.queries.sql_terms import ITINERARY_WINDOW, FACTS_CTE, DAILY_LOWS_CTE
from farelake.schemas import FARE_KEY
from farelake.sources.scratch import new_scratch_path


def buy_wait_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fare's difference from its itinerary's rolling minimum, and the buy label."""
    return features.buy_wait_features(facts(spark, data_dir)).drop("position")


BUY_WAIT_FEATURES_SQL = f"""
WITH {FACTS_CTE}
SELECT snapshot_date, origin, dest, depart_date, lead_time_days, price_usd,
       price_usd - least(price_usd, lag(price_usd) OVER seen, lag(price_usd, 2) OVER seen) AS delta_from_3d_min,
       (delta_from_3d_min = 0)::INTEGER AS label_buy
FROM facts WINDOW seen AS ({ITINERARY_WINDOW}, scrape_ts, price_usd)
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the classifier's examples 70/30 into train and test sets, stratified by label."""
    examples = split.stratified_split(
        features.build_feature_matrix(facts(spark, data_dir)), EXAMPLE_KEY, LABEL
    )
    return examples.select("snapshot_date", *FEATURES, LABEL, "split")


def train_buy_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return its metrics on the held-out examples."""
    report = training.train_buy_wait(facts(spark, data_dir))
    return report.withColumns(
        {
            name: col(name).cast("double")
            for name in report.columns
            if name.endswith("_score")
        }
    )


def fit_buy_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all examples, save it, and return its coefficients."""
    return training.fit_buy_wait_model(
        facts(spark, data_dir), new_scratch_path(spark, "model")
    )


def predict_buy_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict buy or wait for the latest date's fares, using a saved model trained on all other dates."""
    predictions = training.train_and_score_latest_day(
        facts(spark, data_dir), new_scratch_path(spark, "model")
    )
    return predictions.select(
        *FARE_KEY, "delta_from_3d_min", LABEL, "buy_probability", "advice"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the rolling-minimum rule predicts that the next price will not be lower."""
    return metrics.classification_report(
        buy_rule.evaluate_buy_rule(read_daily_lows(spark, data_dir))
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {DAILY_LOWS_CTE},
cases AS (
    SELECT (low_usd = min(low_usd) OVER ({ITINERARY_WINDOW} ROWS 2 PRECEDING))::INTEGER AS guess,
           (lead(low_usd) OVER ({ITINERARY_WINDOW}) >= low_usd)::INTEGER AS truth
    FROM lows QUALIFY truth IS NOT NULL
),
classes AS (
    SELECT class, count(*) FILTER (truth = class) AS support, count(*) FILTER (guess = class) AS guessed,
           count(*) FILTER (truth = class AND guess = class) AS hits, hits / greatest(guessed, 1) AS p,
           hits / greatest(support, 1) AS r, 2 * hits / greatest(guessed + support, 1) AS f
    FROM (VALUES (0), (1)) known(class) LEFT JOIN cases ON class IN (truth, guess) GROUP BY class
),
scores(label, precision_score, recall_score, f1_score, support) AS (
    SELECT class::VARCHAR, p, r, f, support FROM classes
    UNION ALL SELECT 'accuracy', sum(hits) / greatest(sum(support), 1) AS a, a, a, sum(support) FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)
    FROM (SELECT *, support / greatest(sum(support) OVER (), 1) AS share FROM classes)
)
SELECT label, round(COLUMNS('_score'), 3)::DECIMAL(4, 3), support::BIGINT AS support FROM scores
"""


def buy_wait_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule and return its savings per route compared with buying immediately."""
    return buy_rule.backtest(read_daily_lows(spark, data_dir))


BUY_WAIT_BACKTEST_SQL = f"""
WITH {DAILY_LOWS_CTE},
signals AS (
    SELECT *, low_usd = min(low_usd) OVER ({ITINERARY_WINDOW} ROWS 2 PRECEDING) OR lead(low_usd) OVER ({ITINERARY_WINDOW}) IS NULL AS buys
    FROM lows
),
trips AS (
    SELECT origin, dest, a.snapshot_date, a.low_usd, min(b.low_usd) AS best,
           min(b.snapshot_date) FILTER (b.buys) AS paid_on, arg_min(b.low_usd, b.snapshot_date) FILTER (b.buys) AS paid
    FROM lows a JOIN signals b USING (origin, dest, depart_date) WHERE b.snapshot_date >= a.snapshot_date
    GROUP BY origin, dest, depart_date, a.snapshot_date, a.low_usd
)
SELECT origin, dest, count(*) AS travellers, count(*) FILTER (paid_on > snapshot_date) AS waited,
       sum(low_usd - paid)::DECIMAL(20, 2) AS saving_usd, sum(low_usd - best)::DECIMAL(20, 2) AS best_saving_usd
FROM trips GROUP BY origin, dest
"""


def forecast_price_drop(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a price drop at each itinerary's next observation, from ``cutoff`` onward."""
    return price_drop.forecast_price_drop(read_daily_lows(spark, data_dir), cutoff)


def forecast_calibration(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare predicted price drop probabilities with observed drop rates, from ``cutoff`` onward."""
    return metrics.compute_calibration(
        forecast_price_drop(spark, data_dir, cutoff), "dropped", "drop_probability"
    )
