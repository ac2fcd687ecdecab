"""Test the recurrent forecasters' gradients, reproducibility, and forecast accuracy."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
)
from tests.market import write_market_data
from tickertone.jobs import forecasting, publishing
from tickertone.models import mixing
from tickertone.models.lstm import Network
from tickertone.models.pooled import PooledForecaster
from tickertone.models.recurrent import TrainingConfig, fit_forecaster
from tickertone.operators.samples import next_inputs, symbol_samples
from tickertone.plans import forecasts, forecasts_sql, panels_sql
from tickertone.plans.defaults import STUDY
from tickertone.sources.dataset import Dataset


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic samples (3 steps x 2 features) whose label equals a first-step input."""
    x = np.random.default_rng(5).normal(0, 0.01, (600, 6))
    samples = pd.DataFrame({"id": range(600), "x": x.tolist(), "label": x[:, 1]})
    return spark.createDataFrame(samples)


@pytest.fixture(scope="module")
def wide_samples(spark):
    """Return samples from a synthetic panel of 40 half-hour buckets by 500 symbols."""
    series = spark.range(40 * 500).selectExpr(
        "if(id < 40, 'QV', string(id div 40)) AS symbol",
        "timestamp_seconds(id % 40 * 1800) AS bucket",
        "sin(id) AS price_change",
    )
    return forecasting.build_price_samples(series, STUDY)


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size in bytes of each table collected to the driver with ``toArrow``."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def test_gradient_matches_finite_differences():
    network = Network(steps=4, features=3, units=5)
    rng = np.random.default_rng(6)
    weights = network.initial_weights(0) + rng.normal(
        0, 0.3, len(network.initial_weights(0))
    )
    x = rng.normal(size=(7, 4, 3))
    y = rng.normal(0, 0.5, 7)

    def loss(perturbed_weights: np.ndarray) -> float:
        return ((network.predict(perturbed_weights, x) - y) ** 2).mean()

    numerical_gradient = [
        (loss(weights + d) - loss(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, x, y) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_training_learns_signal_and_is_independent_of_partitioning(
    planted, monkeypatch
):
    train = planted.where("id < 500")
    config = TrainingConfig(epochs=20, learning_rate=0.01)
    model = fit_forecaster(train, ["id"], 3, 2, config)
    held_out = model.predict(planted.where("id >= 500")).toPandas()
    assert ((held_out.prediction - held_out.label) ** 2).mean() < 0.1 * (
        held_out.label**2
    ).mean()

    monkeypatch.setattr(mixing, "FAN_IN", 2)
    retrained_model = fit_forecaster(train.repartition(7), ["id"], 3, 2, config)
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("n_samples", [30, 600])
def test_training_schedule_is_independent_of_sample_count(
    planted, monkeypatch, caplog, n_samples
):
    original_mix, shard_counts = mixing.Shards.mix, []

    def mix_spy(shards, train):
        shard_counts.append(shards.n_shards)
        return original_mix(shards, train)

    monkeypatch.setattr(mixing.Shards, "mix", mix_spy)
    with caplog.at_level(logging.INFO, "tickertone"):
        fit_forecaster(
            planted.where(f"id < {n_samples}"), ["id"], 3, 2, TrainingConfig(epochs=25)
        )
    epochs, losses = zip(*(record.args for record in caplog.records))
    assert (epochs, shard_counts) == ((10, 20, 25), [4, 4, 4]) and losses[-1] < losses[
        0
    ]


def test_only_final_weights_are_collected_to_driver(wide_samples, fetched_bytes):
    study = replace(STUDY, training=TrainingConfig(epochs=3, epochs_per_mix=1))
    assert forecasting.forecast(wide_samples, study).count() == 28
    assert sum(fetched_bytes) < 1.5 * Network(11, 500, 32).initial_weights(0).nbytes


def test_parameter_slices_are_averaged_by_shard_size_and_reassembled(
    planted, monkeypatch
):
    monkeypatch.setattr(mixing, "SLICE_VALUES", 3)
    monkeypatch.setattr(mixing, "FAN_IN", 2)

    def add_mean_id(shard, samples, parameters):
        update = np.float32(np.arange(10) * samples["id"].to_numpy().mean())
        return {"sum": parameters.get("sum", 0) + update}

    with mixing.Shards.deal(
        planted.where("id < 5"), ["id"], 5, 30, at_least=7
    ) as shards:
        final_parameters = shards.with_parameters(shards.mix(add_mean_id)).mix(
            add_mean_id
        )
    assert final_parameters.fetch("sum") == pytest.approx(4 * np.arange(10))


def test_outliers_are_scaled_without_clipping(planted):
    model = fit_forecaster(planted, ["id"], 3, 2, TrainingConfig(epochs=0))
    scaled_zero, scaled_one, scaled_outlier = model.scale(
        np.array([[0.0] * 6, [1.0] * 6, [1000.0] * 6])
    )
    assert scaled_outlier - scaled_zero == pytest.approx(
        1000 * (scaled_one - scaled_zero)
    )


def test_wide_sparse_panel_is_not_densified(spark):
    n_symbols, n_rows = 120_000, 40
    sparse_symbols = spark.range(n_symbols).selectExpr(
        "string(id) AS symbol", f"id % {n_rows} AS row"
    )
    series = sparse_symbols.union(
        spark.range(n_rows).selectExpr("'QV'", "id")
    ).selectExpr(
        "symbol", "timestamp_seconds(row * 1800) AS bucket", "sin(row) AS price_change"
    )
    study = replace(STUDY, training=TrainingConfig(units=2, epochs=1))
    samples = forecasting.build_price_samples(series, study)
    sizes = samples.sequences().selectExpr("size(x)", "n_inputs").distinct()
    assert_rows_equal(sizes, [(11 * (n_symbols // n_rows + 1), 11 * (n_symbols + 1))])
    assert (
        forecasting.forecast(samples, study).where("abs(prediction) < 9").count()
        == n_rows - 12
    )


def test_empty_input_yields_no_predictions(planted):
    empty_samples = planted.limit(0)
    assert (
        fit_forecaster(empty_samples, ["id"], 3, 2).predict(empty_samples).count() == 0
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (forecasts.price_forecast, panels_sql.PRICE_SAMPLES),
        (forecasts.sentiment_forecast, panels_sql.SENTIMENT_SAMPLES),
    ],
    ids=["prices", "sentiment"],
)
def test_forecasts_cover_all_samples_and_beat_zero_baseline_on_train_split(
    spark, folder, query, sql
):
    predictions = query(spark, folder).toArrow()
    labels_sql = f"SELECT DISTINCT bucket, split, label AS actual FROM ({sql})"
    assert_results_equal(
        predictions.drop_columns("prediction"), run_sql(labels_sql, folder)
    )
    train = predictions.to_pandas().query("split == 'train'")
    assert train.prediction.nunique() > 1
    assert ((train.prediction - train.actual) ** 2).mean() < (train.actual**2).mean()


def test_holdout_data_does_not_leak_into_training(spark, market_folder, tmp_path):
    baseline, shocked = (
        forecasts.price_forecast(spark, folder).toArrow().sort_by("bucket").to_pandas()
        for folder in (market_folder, write_market_data(tmp_path, last_day_shock=5))
    )
    assert not baseline.actual.equals(shocked.actual)
    assert baseline.query("split == 'train'").equals(shocked.query("split == 'train'"))


def test_final_epoch_metrics_match_forecast_errors(spark, market_folder):
    history = (
        forecasts.forecast_training_history(spark, market_folder).toArrow().to_pandas()
    )
    assert sorted(history.epoch) == sorted([*range(1, 51)] * 2)
    first_epoch, *_, last_epoch = (
        history.query("feature_set == 'price'").sort_values("epoch").itertuples()
    )
    assert last_epoch.train_mse < min(first_epoch.train_mse, last_epoch.zero_train_mse)
    predictions = forecasts.price_forecast(spark, market_folder).toArrow().to_pandas()
    for split, group in predictions.groupby("split"):
        expected = (
            len(group),
            ((group.prediction - group.actual) ** 2).mean(),
            (group.actual**2).mean(),
        )
        metric_names = f"n_{split}", f"{split}_mse", f"zero_{split}_mse"
        assert [getattr(last_epoch, name) for name in metric_names] == pytest.approx(
            expected
        )


def test_each_epoch_is_evaluated_without_collecting_its_weights(
    wide_samples, fetched_bytes
):
    study = replace(STUDY, training=TrainingConfig(epochs=4, epochs_per_mix=2))
    history = forecasting.training_history(wide_samples, study).sort("epoch").collect()
    assert [row.epoch for row in history] == [1, 2, 3, 4]
    assert sum(fetched_bytes) < 1.5 * Network(11, 500, 32).initial_weights(0).nbytes

    three_epoch_study = replace(study, training=replace(study.training, epochs=3))
    predictions = (
        forecasting.forecast(wide_samples, three_epoch_study).toArrow().to_pandas()
    )
    mse_by_split = (
        ((predictions.prediction - predictions.actual) ** 2)
        .groupby(predictions.split)
        .mean()
    )
    assert (history[2].train_mse, history[2].test_mse) == pytest.approx(
        (mse_by_split.train, mse_by_split.test)
    )


def test_forecast_combines_archive_and_feeds_and_is_idempotent(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        forecasts, "STUDY", replace(STUDY, training=TrainingConfig(epochs=1))
    )
    monkeypatch.setattr(forecasts, "new_folder", lambda *_: str(tmp_path))
    first_run, second_run = (
        forecasts.feeds_to_forecast(spark, folder).toArrow() for _ in range(2)
    )
    assert_results_equal(
        first_run.drop_columns("prediction"),
        run_sql(forecasts_sql.GROWN_FEATURES, folder),
    )
    assert first_run["prediction"].is_null() == first_run["split"].is_null()
    assert_results_equal(second_run, first_run)


def test_forecast_comparison_detects_predictive_sentiment(spark, market_folder):
    price_only, with_sentiment = sorted(
        forecasts.forecast_comparison(spark, market_folder).collect()
    )
    assert (price_only.feature_set, with_sentiment.feature_set) == (
        "price",
        "price_sentiment",
    )
    assert price_only[1:4] == pytest.approx(with_sentiment[1:4])
    assert with_sentiment.mse < 0.5 * price_only.mse
    for row in (price_only, with_sentiment):
        assert row.mae <= row.rmse == pytest.approx(row.mse**0.5)


def test_analysis_run_is_idempotent(spark, market_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        forecasts, "STUDY", replace(STUDY, training=TrainingConfig(epochs=1))
    )
    monkeypatch.setattr(forecasts, "new_folder", lambda *_: str(tmp_path))
    first_run = forecasts.analysis_run(spark, market_folder).toArrow()
    assert sorted(first_run["output"].to_pylist()) == sorted(
        path.name for path in tmp_path.iterdir()
    )
    assert first_run.num_rows == 7 and min(first_run["n_rows"].to_pylist()) > 0
    assert_results_equal(forecasts.analysis_run(spark, market_folder), first_run)
    saved_panel = spark.read.parquet(f"{tmp_path}/feature_panel")
    assert_results_equal(saved_panel, run_sql(panels_sql.FEATURE_PANEL, market_folder))


def test_pooled_forecasts_are_rescaled_per_symbol(spark, market_folder):
    predictions = forecasts.pooled_forecast(spark, market_folder).toArrow().to_pandas()
    assert (predictions.query("symbol == 'STILL'").prediction == 0).all()
    for symbol in ("WXB", "WILD"):
        symbol_rows = predictions[predictions.symbol == symbol]
        assert ((symbol_rows.prediction - symbol_rows.actual) ** 2).mean() < 0.3 * (
            symbol_rows.actual**2
        ).mean()


def test_next_moves_are_published_for_symbols_with_enough_history(spark, market_folder):
    moves = forecasts.next_move_forecast(spark, market_folder).toArrow().to_pandas()
    assert sorted(moves.symbol) == ["QV", "STILL", "WILD", "WXB"]
    assert (
        np.isfinite(moves.prediction).all()
        and (moves.input_to < moves.last_bucket).all()
    )


def test_pooled_model_beats_zero_baseline_and_reloads_unchanged(
    spark, medium_folder, tmp_path
):
    series = Dataset(spark, medium_folder).price_series()
    model_path = f"{tmp_path}/model"
    test_predictions = publishing.train_pooled_forecaster(series, model_path)
    gains = test_predictions.selectExpr(
        "symbol", "actual * actual - pow(actual - prediction, 2) AS gain"
    )
    gains_by_symbol = (
        gains.toPandas().groupby("symbol").gain.agg(["size", "sum"]).query("size >= 20")
    )
    assert (gains_by_symbol["sum"] > 0).mean() > 0.5

    loaded_model = PooledForecaster.load(spark, model_path)
    rescored = loaded_model.predict(symbol_samples(series).where("split = 'test'"))
    assert_rows_equal(
        rescored.select("symbol", "bucket", "label", "prediction"),
        to_sorted_rows(test_predictions),
    )

    for _ in range(2):
        published = publishing.publish_next_moves(
            series, model_path, f"{tmp_path}/moves"
        )
    assert_results_equal(published, loaded_model.predict(next_inputs(series)).drop("x"))
    assert not (tmp_path / "model/_replaced").exists()
