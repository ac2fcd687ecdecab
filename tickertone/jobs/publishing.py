"""Train and persist models, and publish their forecasts."""

import logging

from pyspark.sql import DataFrame

from tickertone.models.pooled import PooledForecaster
from tickertone.models.sentences import SentenceModel
from tickertone.operators.errors import pair_predictions
from tickertone.operators.samples import Lookback, next_inputs, symbol_samples
from tickertone.operators.sentiment import IS_RATED, classify_sentences
from tickertone.sources.tables import Table, TableSpec, partition_by_utc_date
from tickertone.workspace import materialize

log = logging.getLogger(__name__)

NEXT_MOVE_TABLE = TableSpec(
    {
        "symbol": "string",
        "last_bucket": "timestamp",
        "input_from": "timestamp",
        "input_to": "timestamp",
        "prediction": "double",
    },
    key=("symbol", "last_bucket"),
    partitioning=partition_by_utc_date("last_bucket"),
)


def train_sentence_model(ratings: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a sentence model, log its holdout accuracy and return holdout predictions."""
    model = SentenceModel.fit(ratings.filter("NOT held_out"))
    model.save(ratings.sparkSession, model_path)
    predictions_df = classify_sentences(ratings.filter("held_out"), model)
    holdout_df = materialize(
        predictions_df.select("sentence_id", "rating", "predicted")
    )
    n_rated, accuracy = (
        holdout_df.filter(IS_RATED)
        .selectExpr("count(*)", "avg(int(predicted = rating))")
        .first()
    )
    log.info("Sentence model accuracy on %d held-out ratings: %s", n_rated, accuracy)
    return holdout_df


def load_or_train_sentence_model(ratings: DataFrame, model_path: str) -> SentenceModel:
    """Load the model at ``model_path``, first training it on the ratings if it doesn't exist."""
    try:
        return SentenceModel.load(ratings.sparkSession, model_path)
    except FileNotFoundError:
        train_sentence_model(ratings, model_path)
        return SentenceModel.load(ratings.sparkSession, model_path)


def train_pooled_forecaster(
    series: DataFrame, model_path: str, lookback: Lookback = Lookback()
) -> DataFrame:
    """Fit and save a single network for all symbols and return its test set forecasts."""
    samples_df = materialize(symbol_samples(series, lookback))
    model = PooledForecaster.fit(samples_df.filter("split = 'train'"), lookback.steps)
    model.save(model_path)
    return pair_predictions(
        model.predict(samples_df.filter("split = 'test'")), "symbol", "bucket"
    )


def publish_next_moves(
    series: DataFrame, model_path: str, table: str, lookback: Lookback = Lookback()
) -> DataFrame:
    """Upsert every symbol's forecast for its next bucket, training first if no model is saved."""
    spark = series.sparkSession
    if not PooledForecaster.is_saved(spark, model_path):
        series = materialize(series)
        train_pooled_forecaster(series, model_path, lookback)
    forecast_table = Table(spark, table, NEXT_MOVE_TABLE)
    model = PooledForecaster.load(spark, model_path)
    forecast_table.upsert(materialize(model.predict(next_inputs(series, lookback))))
    return forecast_table.read()
