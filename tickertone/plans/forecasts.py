"""Queries that train and evaluate forecasting models."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import forecasting, publishing
from tickertone.jobs.analysis import run_analysis
from tickertone.jobs.collection import Collections
from tickertone.models import autoregression, direction, similarity
from tickertone.models.ridge import ridge_predictions
from tickertone.operators import errors
from tickertone.operators.panel import price_panel
from tickertone.operators.samples import symbol_samples, with_dense_inputs
from tickertone.plans.companies import cashtag_sentiment_prices
from tickertone.plans.defaults import STUDY
from tickertone.plans.panels import labelled_sentiment_panel
from tickertone.sources.dataset import Dataset
from tickertone.sources.tables import save_table
from tickertone.workspace import materialize, new_folder, run_concurrently

SWEPT_WIDTHS = (15, 30, 60)
FORECAST_WIDTHS = (30, 60)


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the target's price change with a recurrent network using only price features.

    Returns one row per train or test sample from ``build_price_samples``. Logs the test errors.
    """
    return forecasting.forecast(_load_price_samples(spark, folder), STUDY)


def sentiment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the target's price change with a recurrent network using sentiment and prices.

    Returns one row per train or test sample from ``build_sentiment_samples``. Logs the test errors.
    """
    return forecasting.forecast(_load_sentiment_samples(spark, folder), STUDY)


def forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the same network's test errors with and without sentiment features.

    Returns two rows. A model is only useful if its ``mae`` is below ``mean_abs_target``, the error
    of a baseline that always predicts 0.
    """
    predictions_path = new_folder(spark, "compared_predictions")
    return forecasting.compare_forecasters(
        _load_sentiment_samples(spark, folder), STUDY, predictions_path
    )


def forecast_training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return both networks' train and test errors per epoch, along with the zero baseline's.

    Overfitting starts where the test error rises while the train error keeps falling.
    """
    sample_loaders = {
        "price": _load_price_samples,
        "price_sentiment": _load_sentiment_samples,
    }

    def build_history(feature_set: str) -> DataFrame:
        history_df = forecasting.training_history(
            sample_loaders[feature_set](spark, folder), STUDY
        )
        return history_df.selectExpr(f"'{feature_set}' AS feature_set", "*")

    history_dfs = run_concurrently(
        spark, *(partial(build_history, name) for name in sample_loaders)
    )
    return reduce(DataFrame.unionByName, history_dfs)


def feeds_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Build features and forecasts from the archive and both feeds, for two bucket widths.

    Returns one row per width and feature row. Rows that are not samples have no prediction.
    """
    dataset = Dataset(spark, folder)
    run_dir = new_folder(spark, "collections")
    collections = Collections(spark, run_dir)
    companies = dataset.companies()
    collections.add_archive(dataset.posts(), dataset.bars())
    payloads_df = dataset.table("chart_payloads", spread=True)
    collections.catch_up(
        dataset.stream("statuses", spread=True), dataset.enrichment(), payloads_df
    )

    def forecast_at_width(minutes: int) -> DataFrame:
        config = replace(STUDY, bucket_minutes=minutes)
        forecast_df = collections.forecast(
            companies, config, f"{run_dir}/{minutes}_minutes"
        )
        return forecast_df.selectExpr(
            f"{minutes} AS width_minutes", "* EXCEPT (anchor_change)"
        )

    forecast_dfs = run_concurrently(
        spark, *(partial(forecast_at_width, minutes) for minutes in FORECAST_WIDTHS)
    )
    return reduce(DataFrame.unionByName, forecast_dfs)


def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the target's price change with ridge regression using sentiment and prices.

    Uses the same samples as ``sentiment_forecast``, so it serves as a baseline for the network.
    """
    predictions_df = ridge_predictions(
        with_dense_inputs(_load_sentiment_samples(spark, folder).sequences())
    )
    return errors.pair_predictions(predictions_df, "bucket", "split")


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis and return the size and time range of its seven output tables."""
    dataset = Dataset(spark, folder)
    output_dir = new_folder(spark, "analysis")
    return run_analysis(
        dataset.posts(), dataset.price_series(), dataset.companies(), STUDY, output_dir
    )


def forecast_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's errors for the naive baselines that a trained model has to beat.

    The baselines predict 'zero', the 'latest' input, or the 'train_mean' of the labels.
    """
    return errors.forecast_baselines(
        symbol_samples(Dataset(spark, folder).price_series())
    )


def per_symbol_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model per symbol, save the models as a table and return their test errors.

    Symbols with fewer than 100 training samples are excluded.
    """
    samples_df = materialize(symbol_samples(Dataset(spark, folder).price_series()))
    models_df = save_table(
        autoregression.fit_symbol_models(samples_df), new_folder(spark, "models")
    )
    return autoregression.evaluate_symbol_models(samples_df, models_df)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's weekly errors using a model trained only on earlier weeks.

    Unlike a single split, this shows whether accuracy holds over time. Weeks start on Monday (UTC).
    """
    samples_df = symbol_samples(Dataset(spark, folder).price_series())
    return autoregression.walk_forward_backtest(samples_df)


def bucket_width_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's forecast errors for bucket widths of 15, 30 and 60 minutes.

    Wider buckets have larger sums, so compare them by ``relative_mae``.
    """
    base_series_df = Dataset(spark, folder).price_series(min(SWEPT_WIDTHS))
    return autoregression.bucket_width_sweep(base_series_df, SWEPT_WIDTHS)


def symbol_sentiment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much cashtag sentiment improves each symbol's linear forecast."""
    return autoregression.sentiment_lift(cashtag_sentiment_prices(spark, folder))


def pooled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each symbol's held-out price changes with one network trained on all symbols.

    Each symbol has few samples, so pooling gives more training data without increasing model size.
    """
    series_df = Dataset(spark, folder).price_series()
    return publishing.train_pooled_forecaster(
        series_df, new_folder(spark, "pooled_model")
    )


def next_move_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each symbol's next half-hour price change with the saved pooled network.

    The inputs run from ``input_from`` to ``input_to`` and skip ``last_bucket``, as in training.
    """
    series_df = Dataset(spark, folder).price_series()
    output_dir = new_folder(spark, "next_moves")
    return publishing.publish_next_moves(
        series_df, f"{output_dir}/model", f"{output_dir}/forecasts"
    )


def direction_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict if each symbol's held-out changes are positive, from prices and cashtag sentiment."""
    return direction.direction_forecast(cashtag_sentiment_prices(spark, folder))


def symbol_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's five most correlated peers, for use as candidate features.

    A pair needs 30 shared half-hour buckets in which both move. Correlations are exact and signed.
    """
    return similarity.symbol_peers(price_panel(_load_price_series(spark, folder)))


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into eight clusters by price movement to identify sectors.

    Uses the direction of a symbol's changes, not their magnitude. Flat symbols are excluded.
    """
    return similarity.symbol_clusters(price_panel(_load_price_series(spark, folder)))


def _load_price_series(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(Dataset(spark, folder).price_series())


def _load_price_samples(spark: SparkSession, folder: str) -> forecasting.PanelSamples:
    return forecasting.build_price_samples(_load_price_series(spark, folder), STUDY)


def _load_sentiment_samples(
    spark: SparkSession, folder: str
) -> forecasting.PanelSamples:
    return labelled_sentiment_panel(Dataset(spark, folder))
