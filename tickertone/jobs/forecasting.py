"""Forecast one target symbol from all symbols' prices, with or without company sentiment.

The price and company series are read several times, so materialize them before passing them in.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, literal, to_aliased_columns
from tickertone.functions.times import BUCKET_MINUTES
from tickertone.models.mixing import Shards
from tickertone.models.recurrent import (
    Forecaster,
    Monitor,
    Snapshots,
    TrainingConfig,
    fit_forecaster,
)
from tickertone.operators.errors import forecast_error, pair_predictions
from tickertone.operators.panel import (
    Panel,
    anchored_prices,
    feature_rows,
    price_panel,
    sentiment_panel,
    time_axis,
)
from tickertone.operators.samples import (
    Lookback,
    lookback_cells,
    lookback_sequences,
    target_labels,
    drop_leading_features,
)
from tickertone.operators.series import keep_valid_rows
from tickertone.sources.tables import save_table
from tickertone.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

# Training history metrics by column name template, each computed for the train and test splits.
_HISTORY_METRICS = {
    "n_{}": "count(*)",
    "{}_mse": "avg(pow(label - prediction, 2))",
    "zero_{}_mse": "avg(label * label)",
}


@dataclass(frozen=True)
class ForecastConfig:
    """Target, feature and training settings for a forecast.

    ``anchor`` is the symbol whose price change marks a bucket as valid, and ``companies`` lists the
    sentiment features in order. Price-only forecasts ignore both. The input series must be built
    with the same ``bucket_minutes``, which determines the number of rows in the six-hour lookback.
    """

    target: str
    anchor: str
    companies: Sequence[str] = ()
    bucket_minutes: int = BUCKET_MINUTES
    training: TrainingConfig = TrainingConfig()

    @property
    def lookback(self) -> Lookback:
        return Lookback.for_bucket_width(self.bucket_minutes)


@dataclass(frozen=True)
class PanelSamples:
    """A feature panel with its sample labels and lookback window."""

    panel: Panel
    labels: DataFrame
    lookback: Lookback

    def cells(self) -> DataFrame:
        return lookback_cells(self.panel, self.labels, self.lookback)

    def sequences(self) -> DataFrame:
        return materialize(lookback_sequences(self.panel, self.labels, self.lookback))


def build_price_samples(series: DataFrame, config: ForecastConfig) -> PanelSamples:
    """Build samples from a price series only."""
    return _label_panel(price_panel(series), series, config)


def build_sentiment_samples(
    features: DataFrame, series: DataFrame, config: ForecastConfig
) -> PanelSamples:
    """Build samples from the output of ``build_feature_rows`` and its source price series."""
    return _label_panel(
        sentiment_panel(features, series, config.companies), series, config
    )


def build_feature_rows(
    company_series: DataFrame,
    series: DataFrame,
    config: ForecastConfig,
    train_means: bool = False,
) -> DataFrame:
    """Join sentiment to prices, imputing missing sentiment values.

    With ``train_means``, the imputed values are computed from the training period only.
    """
    prices = anchored_prices(series, config.target, config.anchor)
    fit_until = None
    if train_means:
        axis = time_axis(keep_valid_rows(prices, "anchor_change"))
        labels = target_labels(axis, series, config.target, config.lookback)
        fit_until = labels.filter("split = 'train'")
    return materialize(
        feature_rows(company_series, prices, config.companies, fit_until)
    )


def forecast(samples: PanelSamples, config: ForecastConfig) -> DataFrame:
    """Fit the network on the train split, predict all samples, and log the test metrics."""
    predictions = _fit_and_predict(samples.sequences(), config)
    metrics = forecast_error(predictions.filter("split = 'test'")).first()
    log.info(
        "Forecast of %s on %d test samples: mean absolute change %s, MAE %s, RMSE %s",
        *(
            config.target,
            metrics.n_test,
            metrics.mean_abs_target,
            metrics.mae,
            metrics.rmse,
        ),
    )
    return predictions


def compare_forecasters(
    samples: PanelSamples, config: ForecastConfig, predictions_table: str
) -> DataFrame:
    """Return test metrics for the same network trained with and without sentiment features.

    Both models' test predictions are saved along with the actual values.
    """
    sequences = samples.sequences()
    n_train = sequences.filter("split = 'train'").count()
    feature_sets = {
        "price": drop_leading_features(
            sequences, len(config.companies), samples.lookback.steps
        ),
        "price_sentiment": sequences,
    }

    def fit_and_predict_test(name: str) -> DataFrame:
        test_predictions = _fit_and_predict(feature_sets[name], config).filter(
            "split = 'test'"
        )
        return with_columns(test_predictions, feature_set=literal(name))

    training_tasks = (partial(fit_and_predict_test, name) for name in feature_sets)
    prediction_dfs = run_concurrently(sequences.sparkSession, *training_tasks)
    saved_predictions = save_table(
        reduce(DataFrame.unionByName, prediction_dfs), predictions_table
    )
    metric_dfs = (
        forecast_error(
            saved_predictions.filter(f"feature_set = {literal(name)}")
        ).selectExpr(f"{literal(name)} AS feature_set", f"{n_train}L AS n_train", "*")
        for name in feature_sets
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def training_history(samples: PanelSamples, config: ForecastConfig) -> DataFrame:
    """Train as ``forecast`` does, and log and return the train and test metrics for each epoch."""
    sequences, epoch_metrics = samples.sequences(), []
    sizes = sequences.selectExpr("count(*)", "nvl(sum(size(x)), 0)").first()

    def compute_metrics(scored: DataFrame) -> DataFrame:
        metric_exprs = {
            name_template.format(split): f"{expr} FILTER (WHERE split = '{split}')"
            for name_template, expr in _HISTORY_METRICS.items()
            for split in ("train", "test")
        }
        return scored.groupBy("epoch").agg(*to_aliased_columns(**metric_exprs))

    def record_metrics(shards: Shards, snapshots: Snapshots) -> None:
        scored = snapshots.predict(shards, "split", "label")
        epoch_metrics.append(compute_metrics(scored).toArrow().sort_by("epoch"))
        for row in epoch_metrics[-1].to_pylist():
            log.info(
                "Epoch %(epoch)d: train MSE %(train_mse)s, test MSE %(test_mse)s", row
            )

    with Shards.deal(
        sequences, ["split", "bucket"], *sizes, config.training.min_shards
    ) as shards:
        _fit(sequences, config, partial(record_metrics, shards))
    if not epoch_metrics:
        return compute_metrics(
            with_columns(sequences.limit(0), epoch="0", prediction="0D")
        )
    return sequences.sparkSession.createDataFrame(pa.concat_tables(epoch_metrics))


def _label_panel(
    panel: Panel, series: DataFrame, config: ForecastConfig
) -> PanelSamples:
    labels = target_labels(panel.rows, series, config.target, config.lookback)
    return PanelSamples(panel, labels, config.lookback)


def _fit(
    sequences: DataFrame, config: ForecastConfig, monitor: Monitor | None = None
) -> Forecaster:
    steps = config.lookback.steps
    train_df = sequences.filter("split = 'train'")
    (n_inputs,) = sequences.select("n_inputs").first() or (0,)
    return fit_forecaster(
        train_df, ["bucket"], steps, n_inputs // steps, config.training, monitor
    )


def _fit_and_predict(sequences: DataFrame, config: ForecastConfig) -> DataFrame:
    scored = _fit(sequences, config).predict(sequences)
    return materialize(pair_predictions(scored, "bucket", "split"))
