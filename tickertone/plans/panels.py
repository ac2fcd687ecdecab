"""Queries that build panels and training samples."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import forecasting
from tickertone.operators import panel
from tickertone.operators.samples import symbol_samples
from tickertone.operators.series import pivot_panel
from tickertone.plans.companies import company_sentiment
from tickertone.plans.defaults import STUDY
from tickertone.sources.dataset import Dataset
from tickertone.sources.tables import save_table
from tickertone.workspace import materialize, new_folder, run_concurrently


def price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time-by-symbol panel in long format and save the listed symbols in wide format.

    Missing price changes are null. Rows are numbered in time order and columns in symbol order.
    """
    data = Dataset(spark, folder)
    prices_df = materialize(data.price_series())
    wide_df = pivot_panel(prices_df, "symbol", "price_change", data.symbols())
    wide_df.write.parquet(new_folder(spark, "wide_price_panel"))
    matrix = panel.price_panel(prices_df)
    cells = (
        matrix.cells().join(matrix.features, "feature_no").join(matrix.rows, "row_no")
    )
    return cells.selectExpr(
        "bucket",
        "feature AS symbol",
        "row_no",
        "feature_no AS column_no",
        "value AS price_change",
    )


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each symbol's coverage of the time axis, to help choose a target and an anchor.

    Listed symbols without any bars are included, with every bucket counted as missing.
    """
    data = Dataset(spark, folder)
    return panel.panel_coverage(materialize(data.price_series()), data.table("tickers"))


def feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join imputed company sentiment with prices for the buckets where the anchor symbol traded.

    Also saves the feature table, which joins these rows with every symbol's price change.
    """
    sentiment_df, prices_df = _load_sentiment_and_price_series(spark, folder)
    features_df = forecasting.build_feature_rows(sentiment_df, prices_df, STUDY)
    save_table(
        features_df.join(prices_df.drop("n_bars"), "bucket"),
        new_folder(spark, "feature_table"),
    )
    return features_df


def feature_panel_train_means(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``feature_panel``, imputing from the training period only to avoid data leakage.

    The training period ends with the last training sample of ``sentiment_samples``.
    """
    return forecasting.build_feature_rows(
        *_load_sentiment_and_price_series(spark, folder), STUDY, train_means=True
    )


def price_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build six-hour lookback samples over all prices, labelled with the target's price change.

    One row per sample, step and symbol, with missing values filled with 0. The 11 steps end two
    rows before the label row. The split is chronological, with the first 90% used for training.
    """
    prices_df = materialize(Dataset(spark, folder).price_series())
    return forecasting.build_price_samples(prices_df, STUDY).cells().drop("feature_no")


def sentiment_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``price_samples`` with company sentiment features ordered before the price features.

    The time axis is restricted to the buckets in ``feature_panel``.
    """
    return labelled_sentiment_panel(Dataset(spark, folder)).cells()


def all_symbol_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build univariate lookback samples for each symbol, split chronologically.

    One row per sample, with lag features ``x1`` to ``x11`` ordered oldest first. A symbol needs at
    least 13 buckets with a non-null price change to produce a sample.
    """
    lag_exprs = (f"x[{step}] AS x{step + 1}" for step in range(STUDY.lookback.steps))
    samples = symbol_samples(Dataset(spark, folder).price_series(), STUDY.lookback)
    return samples.selectExpr("symbol", "bucket", *lag_exprs, "label", "split")


def labelled_sentiment_panel(data: Dataset) -> forecasting.PanelSamples:
    """Build the panel and labels underlying ``sentiment_samples`` for the forecasting models."""
    sentiment_df, prices_df = _load_sentiment_and_price_series(data.spark, data.folder)
    features_df = forecasting.build_feature_rows(sentiment_df, prices_df, STUDY)
    return forecasting.build_sentiment_samples(features_df, prices_df, STUDY)


def _load_sentiment_and_price_series(
    spark: SparkSession, folder: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: materialize(company_sentiment(spark, folder)),
        lambda: materialize(Dataset(spark, folder).price_series()),
    )
