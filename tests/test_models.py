"""Validate models against independent reference solvers and held-out data."""

import heapq
import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from farelake.errors import InputError
from farelake.ml import buy_wait, metrics, price_drop, segments, split
from farelake.ml.expected_price import PriceModel
from farelake.ml.features import EXAMPLE_KEY, FEATURES, LABEL, build_feature_matrix
from farelake.operators.connections import cheapest_connections
from farelake.plans import training
from farelake.queries import inputs, sql_terms
from farelake.queries.catalog import QUERIES, QUERY_SQL
from farelake.queries.inputs import TRAINING_CUTOFF
from farelake.schemas import FARE_KEY
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, facts, fare, jan, rows, run_sql


def query_valid_fares(data_dir, select_sql):
    return run_sql(data_dir, f"WITH {sql_terms.DAILY_LOWS_CTE} {select_sql}")


def examples(data_dir, columns):
    imputed_columns = "* REPLACE (coalesce(lead_time_days, 0) AS lead_time_days)"
    return run_sql(
        data_dir,
        f"SELECT {columns} FROM (SELECT {imputed_columns} FROM ({QUERY_SQL['buy_wait_features']}))",
    )


def test_split_has_exact_size_and_is_balanced_across_labels_and_days(
    spark, model_data_dir
):
    split_df = QUERIES["stratified_split"](spark, model_data_dir)
    assert_same_rows(
        split_df.drop("split"),
        examples(model_data_dir, ", ".join(split_df.columns[:-1])),
    )
    split_pdf = (
        split_df.toArrow().to_pandas().assign(test=lambda pdf: pdf.split == "test")
    )
    assert split_pdf.test.sum() == math.ceil(Fraction(3, 10) * len(split_pdf))
    for _, group in split_pdf.groupby(LABEL):
        assert abs(group.test.sum() - split_pdf.test.mean() * len(group)) < 1
    high_volume_days = (
        split_pdf.groupby("snapshot_date")
        .test.agg(["size", "mean"])
        .query("size >= 1000")
    )
    assert len(high_volume_days) and high_volume_days["mean"].between(0.22, 0.38).all()


def test_split_is_deterministic_per_seed_and_distributes_duplicates(spark):
    fares = [fare()] * 300 + [
        fare(day, 100 + day % 7 * step, dest=None)
        for day in range(1, 30)
        for step in range(7)
    ]

    def get_holdout_keys(records, num_partitions, seed):
        features_df = build_feature_matrix(
            facts(spark, records).repartition(num_partitions)
        )
        test_df = split.stratified_split(
            features_df, EXAMPLE_KEY, LABEL, seed=seed
        ).where("split = 'test'")
        return set(rows(test_df, "dest", "position"))

    holdout_keys = get_holdout_keys(fares, 1, seed=42)
    assert (
        holdout_keys
        == get_holdout_keys(fares[::-1], 5, seed=42)
        != get_holdout_keys(fares, 1, seed=7)
    )
    assert (
        len(holdout_keys) == 151
        and 70 < sum(dest == "JFK" for dest, _ in holdout_keys) < 110
    )


@pytest.mark.parametrize("sizes", [{}, {1: 9}, {0: 1, 1: 9}])
def test_split_requires_two_examples_per_class(sizes):
    with pytest.raises(InputError):
        split.allocate_class_quotas(sizes, Fraction(3, 10))


def test_class_quotas_sum_to_test_size_and_are_proportional():
    for n_wait in range(2, 40):
        for n_buy in range(2, 40):
            quotas = split.allocate_class_quotas({0: n_wait, 1: n_buy}, Fraction(3, 10))
            test_size = -(-3 * (n_wait + n_buy) // 10)
            assert quotas[0] + quotas[1] == test_size
            assert (
                abs(quotas[0] - test_size * n_wait / (n_wait + n_buy)) < 1
                and abs(quotas[0] - 0.3 * n_wait) < 1
            )


def test_saved_model_loss_matches_newtons_method(spark, model_data_dir, tmp_path):
    coefficients = dict(
        rows(
            training.fit_buy_wait_model(
                inputs.facts(spark, model_data_dir), str(tmp_path / "model")
            )
        )
    )
    assert list(coefficients) == ["intercept", *FEATURES]
    assert (
        dict(
            rows(
                buy_wait.coefficients(
                    spark, PipelineModel.load(str(tmp_path / "model"))
                )
            )
        )
        == coefficients
    )

    data = np.array(
        rows(examples(model_data_dir, f"1, {', '.join(FEATURES)}, 2 * {LABEL} - 1")),
        dtype=float,
    )
    signed_features = data[:, :-1] * data[:, -1:]
    penalty = np.diag([0.0, 1, 1, 1])
    newton_weights = np.zeros(4)
    for _ in range(60):
        error_prob = np.exp(-np.logaddexp(0, signed_features @ newton_weights))
        hessian = (
            signed_features.T * error_prob * (1 - error_prob)
        ) @ signed_features + penalty
        newton_weights += np.linalg.solve(
            hessian, signed_features.T @ error_prob - penalty @ newton_weights
        )

    def objective(weights):
        return (
            np.logaddexp(0, -signed_features @ weights).sum()
            + weights @ penalty @ weights / 2
        )

    assert objective(np.array(list(coefficients.values()))) == pytest.approx(
        objective(newton_weights), rel=1e-3
    )


def test_fit_requires_both_classes(spark):
    with pytest.raises(InputError):
        buy_wait.fit(build_feature_matrix(facts(spark, [fare(1, 9), fare(2, 8)])))


def test_training_evaluates_only_held_out_examples(spark, model_data_dir, monkeypatch):
    train_counts, original_fit = [], buy_wait.fit
    monkeypatch.setattr(
        buy_wait,
        "fit",
        lambda df, *args: train_counts.append(df.count()) or original_fit(df, *args),
    )
    report = {
        label: scores
        for label, *scores in rows(QUERIES["train_buy_wait"](spark, model_data_dir))
    }
    assert list(report) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert report["accuracy"][0] >= 0.97
    assert train_counts[0] + report["accuracy"][-1] == len(
        examples(model_data_dir, LABEL)
    )


def test_predictions_cover_latest_snapshot_and_match_labels(spark, model_data_dir):
    predictions_df = QUERIES["predict_buy_wait"](spark, model_data_dir)
    expected = rows(
        examples(model_data_dir, ", ".join((*FARE_KEY, "delta_from_3d_min", LABEL)))
    )
    latest_date = max(row[0] for row in expected if row[0])
    assert_same_rows(
        predictions_df.drop("buy_probability", "advice"),
        [row for row in expected if row[0] == latest_date],
    )
    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert (
        (predictions_pdf.advice == "buy") == (predictions_pdf.buy_probability > 0.5)
    ).all()
    assert (
        (predictions_pdf.advice == "buy") == predictions_pdf.label_buy
    ).mean() >= 0.95


def test_classification_report_handles_zero_division_and_rounds_half_up(spark):
    predictions_df = literal_table(
        spark, [(1, 1)] + [(0, 1)] * 15, "label int, prediction int"
    )
    assert [
        (label, *map(str, scores))
        for label, *scores in rows(metrics.classification_report(predictions_df))
    ] == [
        ("0", "0.000", "0.000", "0.000", "15"),
        ("1", "0.063", "1.000", "0.118", "1"),
        ("accuracy", "0.063", "0.063", "0.063", "16"),
        ("macro avg", "0.031", "0.500", "0.059", "16"),
        ("weighted avg", "0.004", "0.063", "0.007", "16"),
    ]


def test_forecast_auc_beats_chance_after_cutoff(spark, model_data_dir):
    forecast_df = QUERIES["forecast_price_drop"](spark, model_data_dir)
    expected_sql = f"""SELECT *, (lead(low_usd) OVER ({sql_terms.ITINERARY_WINDOW}) < low_usd)::INTEGER AS dropped FROM lows
                QUALIFY dropped IS NOT NULL AND snapshot_date >= '{TRAINING_CUTOFF}'"""
    assert_same_rows(
        forecast_df.drop("drop_probability"),
        query_valid_fares(model_data_dir, expected_sql),
    )
    forecast_pdf = forecast_df.toArrow().to_pandas()
    positive_ranks = forecast_pdf.drop_probability.rank()[forecast_pdf.dropped == 1]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        forecast_pdf.dropped == 0
    ).sum()
    assert forecast_pdf.drop_probability.between(0, 1).all() and roc_auc >= 0.6


def test_calibration_compares_predicted_and_observed_rates_per_bin(spark):
    predictions_df = literal_table(
        spark, [(0, 0.0), (1, 0.25), (1, 0.5), (0, 1.0)], "came_true int, chance double"
    )
    bins_df = metrics.compute_calibration(
        predictions_df, "came_true", "chance", bands=2
    )
    assert sorted(rows(bins_df)) == [
        (0, 2, 0.125, 0.5, 0.28125),
        (0.5, 2, 0.75, 0.5, 0.625),
    ]


def test_forecast_is_calibrated_after_cutoff(spark, model_data_dir):
    bins_pdf = (
        QUERIES["forecast_calibration"](spark, model_data_dir).toArrow().to_pandas()
    )
    assert (
        np.average(
            (bins_pdf.mean_probability - bins_pdf.observed_share).abs(),
            weights=bins_pdf.cases,
        )
        < 0.05
    )


def test_forecast_has_no_leakage_from_future_prices(spark, model_data_dir):
    lows_df = inputs.read_daily_lows(spark, model_data_dir)
    snapshot_date = col("snapshot_date")
    # Also change cutoff-date prices for even departure days: they must not be used for training labels.
    is_changed = (snapshot_date > TRAINING_CUTOFF) | (
        (snapshot_date == TRAINING_CUTOFF) & (F.day("depart_date") % 2 == 0)
    )
    changed_df = lows_df.withColumn(
        "low_usd", when(is_changed, 1).otherwise(col("low_usd"))
    )
    before_df, after_df = (
        price_drop.forecast_price_drop(df, TRAINING_CUTOFF)
        for df in (lows_df, changed_df)
    )
    assert_same_rows(
        before_df.where(~is_changed).drop("dropped"),
        after_df.where(~is_changed).drop("dropped"),
    )


def test_price_model_beats_route_mean_baseline(spark, model_data_dir):
    scored_pdf = (
        QUERIES["fare_price_model"](spark, model_data_dir)
        .toArrow()
        .to_pandas()
        .astype({"price_usd": float})
    )
    fares_pdf = query_valid_fares(
        model_data_dir, "SELECT * REPLACE (price_usd::DOUBLE AS price_usd) FROM usable"
    ).to_pandas()
    train_pdf = fares_pdf[fares_pdf.snapshot_date < TRAINING_CUTOFF]
    route_means = (
        train_pdf.groupby(["origin", "dest"]).price_usd.mean().rename("baseline")
    )
    baseline = scored_pdf.join(route_means, ["origin", "dest"]).baseline.fillna(
        train_pdf.price_usd.mean()
    )
    assert len(scored_pdf) == len(fares_pdf) - len(train_pdf)
    model_mae = (scored_pdf.price_usd - scored_pdf.expected_price_usd).abs().mean()
    assert model_mae <= 0.6 * (scored_pdf.price_usd - baseline).abs().mean()


def test_price_model_handles_unseen_features_and_ignores_actual_price(spark):
    model = PriceModel.fit(facts(spark, [fare(1, 90), fare(2, 110)]))
    unseen_features = {
        "dest": "NEW",
        "gate": "new",
        "trip_class": 2,
        "number_of_changes": -5,
        "depart_date": jan(1),
    }
    predictions_df = model.predict(
        facts(spark, [fare(9, price, **unseen_features) for price in (1, 999)])
    )
    (low_fare_prediction,), (high_fare_prediction,) = rows(
        predictions_df, "expected_price_usd"
    )
    assert 80 < low_fare_prediction == high_fare_prediction < 125


def test_route_segments_are_converged_clusters_of_route_features(spark, model_data_dir):
    segments_df = QUERIES["route_segments"](spark, model_data_dir)
    features_sql = """SELECT origin, dest, ln(avg(price_usd)), stddev_samp(price_usd * 100) / avg(price_usd * 100),
                       avg(lead_time_days) FROM usable GROUP BY ALL HAVING count(*) > 1"""
    assert_same_rows(
        segments_df.drop("segment"), query_valid_fares(model_data_dir, features_sql)
    )
    segments_pdf = segments_df.toArrow().to_pandas()
    scaled_features = segments_pdf[list(segments.ROUTE_FEATURES)].pipe(
        lambda pdf: (pdf - pdf.mean()) / pdf.std()
    )
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(5))
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_route_segments_handles_fewer_routes_than_clusters(spark):
    assert rows(
        segments.route_segments(facts(spark, [fare(1), fare(2)])),
        "variation",
        "segment",
    ) == [(0, 0)]


def test_provider_effects_match_dense_ridge_regression(spark, data_dir):
    select_sql = "SELECT provider, price_usd, origin, dest, trip_class FROM usable WHERE provider <> ''"
    fares = rows(query_valid_fares(data_dir, select_sql))
    providers = sorted({provider for provider, *_ in fares})
    rows_by_market = defaultdict(list)
    for provider, price, *market in fares:
        rows_by_market[tuple(market)].append(
            [*(provider == name for name in providers), math.log(price)]
        )
    demeaned = np.vstack(
        [np.array(group) - np.mean(group, axis=0) for group in rows_by_market.values()]
    )
    design, target = demeaned[:, :-1], demeaned[:, -1]
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(providers)), design.T @ target
    )
    fare_counts = Counter(row[0] for row in fares)
    market_counts = Counter(row[0] for row in {(r[0], *r[2:]) for r in fares})
    expected = [
        (name, fare_counts[name], market_counts[name], math.exp(effects[i]))
        for i, name in enumerate(providers)
    ]
    assert_same_rows(QUERIES["provider_price_effects"](spark, data_dir), expected)


def test_cheapest_connections_match_dijkstra(spark, data_dir):
    select_sql = f"SELECT origin, dest, {sql_terms.rounded_mean_expr()}, count(*) FROM usable WHERE origin <> dest GROUP BY ALL"
    leg_costs = defaultdict(dict)
    fare_counts = Counter()
    for origin, dest, cost, count in rows(query_valid_fares(data_dir, select_sql)):
        leg_costs[origin][dest] = cost
        fare_counts[origin] += count
    source = min(fare_counts, key=lambda origin: (-fare_counts[origin], origin))
    shortest_paths = {}
    queue = [(Decimal(0), 0, source)]
    while queue:
        total_cost, num_legs, airport = heapq.heappop(queue)
        if airport not in shortest_paths:
            shortest_paths[airport] = (total_cost, num_legs)
            for dest, cost in leg_costs[airport].items():
                heapq.heappush(queue, (total_cost + cost, num_legs + 1, dest))
    expected = [
        (source, dest, *path, leg_costs[source].get(dest))
        for dest, path in shortest_paths.items()
        if dest != source
    ]
    assert_same_rows(QUERIES["cheapest_connections"](spark, data_dir), expected)


def test_connections_minimize_cost_and_break_ties_by_fewest_legs(spark):
    leg_costs = {
        "AB": 1,
        "BC": 1,
        "CD": 1,
        "DE": 1,
        "EA": 1,
        "AC": 2,
        "AE": 9,
        "EF": 1,
        "XA": 1,
    }
    fares_df = facts(
        spark,
        [
            fare(price=price, origin=leg[0], dest=leg[1])
            for leg, price in leg_costs.items()
        ],
    )
    paths = sorted(
        rows(
            cheapest_connections(fares_df, "A"),
            "dest",
            "total_usd",
            "legs",
            "direct_usd",
        )
    )
    assert paths == [
        ("B", 1, 1, 1),
        ("C", 2, 1, 2),
        ("D", 3, 2, None),
        ("E", 4, 3, 9),
        ("F", 5, 4, None),
    ]
