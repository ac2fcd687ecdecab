"""Predict whether a symbol's next price change is positive from price and sentiment features."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tickertone.functions.numbers import dot
from tickertone.functions.sentences import NEUTRAL
from tickertone.functions.sql import with_columns, numbers
from tickertone.operators.samples import symbol_samples
from tickertone.workspace import materialize

REG_PARAM = 0.001

# A change of exactly 0 falls in the negative class, so a flat price gets its own indicator feature.
_FEATURES_EXPR = f"""
    transform(x, change -> tanh(nvl(try_divide(change, scale), 0)))
    || array(
        double(element_at(x, -1) = 0),
        log1p(n_posts),
        tanh(nvl(mean_sentiment - {NEUTRAL}, 0)),
        double(mean_sentiment IS NULL))"""


def direction_forecast(series: DataFrame) -> DataFrame:
    """Fit one logistic regression to all symbols' training samples and classify the test samples.

    The price series must include ``n_posts`` and ``mean_sentiment``. Each symbol's price changes
    are scaled by the root mean square of its training labels, so that symbols with different
    volatility can share weights.
    """
    samples = symbol_samples(series, context=["n_posts", "mean_sentiment"])
    scale_expr = (
        "sqrt(avg(if(split = 'train', label * label, NULL)) OVER (PARTITION BY symbol))"
    )
    features_df = materialize(
        with_columns(samples, scale=scale_expr).selectExpr(
            "symbol",
            "bucket",
            "split",
            "label > 0 AS went_up",
            f"{_FEATURES_EXPR} AS inputs",
        )
    )
    log_odds_expr = _fit_logistic_regression(features_df.filter("split = 'train'"))
    scored_df = features_df.filter("split = 'test'").selectExpr(
        "symbol",
        "bucket",
        "went_up",
        f"1 / (1 + exp(-({log_odds_expr}))) AS up_probability",
    )
    return with_columns(scored_df, predicted_up="up_probability > 0.5")


def _fit_logistic_regression(train_df: DataFrame) -> str:
    """Fit the model and return its log-odds as a SQL expression over ``inputs``.

    The solver uses Newton's method, which needs only a few passes over the data.
    """
    if train_df.isEmpty():
        return "0D"
    labelled_df = train_df.selectExpr("inputs", "double(went_up) AS label")
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REG_PARAM, tol=1e-3
    ).fit(labelled_df.withColumn("features", array_to_vector("inputs")))
    return (
        f"{model.intercept!r}D + {dot('inputs', numbers(model.coefficients.toArray()))}"
    )
