"""Test the linear forecasters and symbol similarity against NumPy and pandas references."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql
from tickertone.models import ridge, similarity
from tickertone.models.autoregression import fit_least_squares
from tickertone.operators.panel import price_panel
from tickertone.plans import (
    companies_sql,
    forecasts,
    panels_sql,
    prices_sql,
    streams,
    streams_sql,
)

FEATURE_COLUMNS = [f"x{step}" for step in range(1, 12)]


@pytest.fixture(scope="module")
def samples(folder) -> pd.DataFrame:
    return run_sql(panels_sql.ALL_SYMBOL_SAMPLES, folder).to_pandas()


def predict(train_x, train_y, x) -> np.ndarray:
    train_x = np.asarray(train_x)
    train_y = np.asarray(train_y)
    x_mean = train_x.mean(axis=0)
    weights = np.linalg.pinv(train_x - x_mean) @ (train_y - train_y.mean())
    return (np.asarray(x) - x_mean) @ weights + train_y.mean()


def expected_error_metrics(train_x, train_y, test_x, test_y) -> tuple:
    residuals = np.asarray(test_y) - predict(train_x, train_y, test_x)
    metrics = (
        np.abs(test_y).mean(),
        np.abs(residuals).mean(),
        np.sqrt((residuals**2).mean()),
    )
    return len(train_y), len(test_y), *map(float, metrics)


def numpy_ridge_predictions(
    x: np.ndarray, y: np.ndarray, is_train: np.ndarray
) -> list[float]:
    x = x[:, np.ptp(x[is_train], axis=0) > 0]
    scaled_x = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
    train_x = scaled_x[is_train]
    y_mean = y[is_train].mean()
    normal_matrix = train_x.T @ train_x / len(train_x) + np.eye(x.shape[1])
    weights = np.linalg.solve(
        normal_matrix, train_x.T @ (y[is_train] - y_mean) / len(train_x)
    )
    return (scaled_x @ weights + y_mean).tolist()


def create_price_panel(spark, wide: pd.DataFrame):
    long = wide.rename_axis("row").reset_index().melt("row", var_name="symbol").dropna()
    series = spark.createDataFrame(long).selectExpr(
        "symbol", "timestamp_seconds(row * 1800) AS bucket", "value AS price_change"
    )
    return price_panel(series)


def test_least_squares_returns_minimum_norm_solution():
    x = np.arange(100.0)
    intercept, weights = fit_least_squares(
        np.column_stack([x, x, x * 0 + 0.1]), 2 * x + 5
    )
    assert (intercept, *weights) == pytest.approx((5, 1, 1, 0))
    intercept, weights = fit_least_squares(np.full((100, 3), 0.1), x)
    assert (intercept, *weights) == pytest.approx((49.5, 0, 0, 0))


def test_per_symbol_forecast_matches_numpy(spark, folder, samples):
    expected = []
    for symbol, group in samples.groupby("symbol"):
        train = group[group.split == "train"]
        test = group[group.split == "test"]
        if len(train) >= 100:
            expected.append(
                (
                    symbol,
                    *expected_error_metrics(
                        train[FEATURE_COLUMNS],
                        train.label,
                        test[FEATURE_COLUMNS],
                        test.label,
                    ),
                )
            )
    assert expected
    assert_rows_equal(forecasts.per_symbol_forecast(spark, folder), expected)


def test_backtest_trains_on_earlier_weeks_only(spark, folder, samples):
    weekly = samples.assign(week=samples.bucket.dt.to_period("W").dt.start_time.dt.date)
    expected = []
    for (symbol, week), test in weekly.groupby(["symbol", "week"]):
        train = weekly[(weekly.symbol == symbol) & (weekly.week < week)]
        if len(train) >= 100:
            metrics = expected_error_metrics(
                train[FEATURE_COLUMNS], train.label, test[FEATURE_COLUMNS], test.label
            )
            expected.append((symbol, week, *metrics))
    assert expected
    assert_rows_equal(forecasts.walk_forward_backtest(spark, folder), expected)


def test_bucket_width_sweep_uses_six_hour_lookback(spark, folder):
    bars = run_sql(prices_sql.BAR_TABLE_SCAN, folder).to_pandas().dropna()
    expected = []
    for width in (15, 30, 60):
        sums = bars.groupby(
            ["symbol", bars.bar_time.dt.floor(f"{width}min")]
        ).price_change.sum()
        for symbol, group in sums.groupby("symbol"):
            values, lookback = group.to_numpy(), 360 // width
            x = [values[i - lookback : i - 1] for i in range(lookback, len(values))]
            y = values[lookback:]
            if (n_train := round(len(y) * 9 / 10)) >= 100:
                metrics = expected_error_metrics(
                    x[:n_train], y[:n_train], x[n_train:], y[n_train:]
                )
                expected.append(
                    (
                        symbol,
                        width,
                        *metrics,
                        metrics[3] / metrics[2] if metrics[2] else None,
                    )
                )
    assert {width for _, width, *_ in expected} == {15, 30, 60}
    assert_rows_equal(forecasts.bucket_width_sweep(spark, folder), expected)


def test_sentiment_lift_compares_models_with_and_without_post_features(spark, folder):
    series = run_sql(companies_sql.CASHTAG_SENTIMENT_PRICES, folder).to_pandas()
    expected = []
    for symbol, group in (
        series.dropna(subset="price_change").sort_values("bucket").groupby("symbol")
    ):
        y = group.price_change.to_numpy()[12:]
        if (n_train := round(len(y) * 9 / 10)) >= 100:
            x = np.lib.stride_tricks.sliding_window_view(group.price_change, 11)[:-2]
            post_features = np.column_stack(
                [np.log1p(group.n_posts), group.mean_sentiment.fillna(2) - 2]
            )
            baseline_rmse, sentiment_rmse = (
                expected_error_metrics(
                    features[:n_train], y[:n_train], features[n_train:], y[n_train:]
                )[-1]
                for features in (x, np.hstack([x, post_features[10:-2]]))
            )
            expected.append(
                (
                    symbol,
                    n_train,
                    len(y) - n_train,
                    baseline_rmse,
                    sentiment_rmse,
                    1 - sentiment_rmse / baseline_rmse,
                )
            )
    assert any(abs(row[-1]) > 1e-6 for row in expected)
    assert_rows_equal(forecasts.symbol_sentiment_lift(spark, folder), expected)


def test_stream_scoring_uses_models_trained_on_stored_bars(spark, folder, samples):
    stream_buckets = (
        run_sql(streams_sql.STREAM_PRICE_BUCKETS, folder).to_pandas().dropna()
    )
    expected = []
    for symbol, group in stream_buckets.sort_values("bucket").groupby("symbol"):
        train = samples[(samples.symbol == symbol) & (samples.split == "train")]
        if len(train) >= 100 and len(group) > 10:
            windows = np.lib.stride_tricks.sliding_window_view(group.price_change, 11)
            predictions = predict(train[FEATURE_COLUMNS], train.label, windows).tolist()
            expected += [
                (symbol, b.to_pydatetime(), p)
                for b, p in zip(group.bucket[10:], predictions)
            ]
    assert expected
    assert_rows_equal(streams.stream_forecast_scoring(spark, folder), expected)


def test_ridge_forecast_on_sentiment_samples_matches_numpy(spark, folder):
    long = run_sql(panels_sql.SENTIMENT_SAMPLES, folder).to_pandas()
    key_columns = ["bucket", "split", "label"]
    wide = long.pivot(index=key_columns, columns=["step", "feature"], values="value")
    keys = wide.index.to_frame()
    predictions = numpy_ridge_predictions(
        wide.to_numpy(), keys.label.to_numpy(), keys.split.to_numpy() == "train"
    )
    expected = [
        (key[0].to_pydatetime(), *key[1:], p) for key, p in zip(wide.index, predictions)
    ]
    assert_rows_equal(forecasts.linear_forecast(spark, folder), expected)


@pytest.mark.parametrize(
    "max_unknowns", [3000, 10, 2], ids=["per sample", "direct", "iterative"]
)
def test_all_ridge_solvers_match_numpy(spark, monkeypatch, max_unknowns):
    monkeypatch.setattr(ridge, "MAX_UNKNOWNS", max_unknowns)
    monkeypatch.setattr(ridge, "INPUTS_PER_BLOCK", 4)
    x = np.random.default_rng(3).normal(5, 0.01, (40, 6))
    is_train = np.arange(40) < 36
    x[is_train, 2] = 0.1
    y = x[:, 0] - 2 * x[:, 5]
    rows = pd.DataFrame(
        {"row": range(40), "x": x.tolist(), "label": y, "is_train": is_train}
    )
    samples = spark.createDataFrame(rows).selectExpr(
        "timestamp_seconds(row) AS bucket",
        "x",
        "label",
        "if(is_train, 'train', 'test') AS split",
    )
    predictions = ridge.ridge_predictions(samples).select("label", "prediction")
    assert_rows_equal(
        predictions, zip(y.tolist(), numpy_ridge_predictions(x, y, is_train))
    )


def test_peers_across_blocks_match_all_pairwise_correlations(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SYMBOLS", 4)
    rng = np.random.default_rng(4)
    wide = pd.DataFrame(rng.normal(size=(80, 9)), columns=[f"S{i}" for i in range(9)])
    wide = wide.mask(rng.random(wide.shape) < 0.1)
    is_first_half = wide.index < 40
    wide = wide.assign(
        A_TWIN=wide.S0,
        Z_TWIN=wide.S0,
        FLAT=0.1,
        FEW=wide.S1.where(wide.index < 29),
        EARLY=(wide.S2 + wide.S3).where(is_first_half),
        STEP=np.where(is_first_half, 0.1, 1e3 + rng.normal(size=80)),
    )
    expected = []
    for symbol in wide:
        overlap_by_peer = {
            peer: wide[[symbol, peer]].dropna() for peer in wide if peer != symbol
        }
        ranked = sorted(
            (-round(float(overlap.corr().iloc[0, 1]), 12), peer, len(overlap))
            for peer, overlap in overlap_by_peer.items()
            if len(overlap) >= 30 and overlap.nunique().min() > 1
        )
        expected += [
            (symbol, p, i + 1, -c, n) for i, (c, p, n) in enumerate(ranked[:5])
        ]
    assert_rows_equal(
        similarity.symbol_peers(create_price_panel(spark, wide)), expected
    )


def test_constant_and_sparse_symbols_have_no_peers(spark, market_folder):
    top_peers = forecasts.symbol_peers(spark, market_folder).where("rank = 1")
    expected = [("WXB", "WILD"), ("WILD", "WXB"), ("QV", "WILD")]
    assert_rows_equal(top_peers.select("symbol", "peer"), expected)


def test_symbols_are_assigned_to_nearest_centroid(spark, medium_folder):
    series = run_sql(prices_sql.PRICE_BUCKETS, medium_folder).to_pandas()
    changes = series.pivot(index="symbol", columns="bucket", values="price_change")
    vectors = changes.fillna(0).div(np.sqrt((changes**2).sum(axis=1)), axis=0).dropna()
    clusters = forecasts.symbol_clusters(spark, medium_folder)
    assignments = clusters.toPandas().set_index("symbol").sort_index()
    assert (
        assignments.n_buckets.to_dict()
        == changes.count(axis=1)[vectors.index].to_dict()
    )
    assert set(assignments.cluster) == set(range(8))
    centroids = vectors.groupby(assignments.cluster).mean().to_numpy()
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == assignments.cluster.tolist()
    assert distances.min(axis=1) == pytest.approx(
        assignments.distance.to_numpy(), abs=1e-9
    )


def test_cluster_count_is_capped_by_distinct_unit_vectors(spark):
    wide = pd.DataFrame(
        {"A": [0.1, 0.7], "THRICE_A": [0.3, 2.1], "B": [1.0, 0], "STILL": [0.0, 0]}
    )
    clusters = similarity.symbol_clusters(create_price_panel(spark, wide))
    assignments = {row.symbol: row.cluster for row in clusters.collect()}
    assert assignments.keys() == {"A", "THRICE_A", "B"}
    assert assignments["A"] == assignments["THRICE_A"] != assignments["B"]


def test_direction_forecast_accuracy_beats_chance(spark, medium_folder):
    predictions = forecasts.direction_forecast(spark, medium_folder)
    test_labels_sql = f"""
        SELECT symbol, bucket, label > 0 FROM ({panels_sql.ALL_SYMBOL_SAMPLES})
        WHERE split = 'test'"""
    assert_rows_equal(
        predictions.select("symbol", "bucket", "went_up"),
        to_sorted_rows(run_sql(test_labels_sql, medium_folder)),
    )
    scores = predictions.drop("bucket").toPandas()
    assert scores.up_probability.between(0, 1).all()
    assert (scores.predicted_up == (scores.up_probability > 0.5)).all()
    assert (scores.predicted_up == scores.went_up).mean() >= 0.65
