"""Per-symbol least-squares autoregression on recent price changes.

Symbols are fitted in parallel. A task loads one symbol's samples at a time. Group size is bounded
by the time range: there is one sample per bucket, regardless of the number of bars.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.functions.numbers import dot
from tickertone.functions.sentences import NEUTRAL
from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import time_bucket, utc_week
from tickertone.models.arrays import to_matrix
from tickertone.operators.errors import forecast_error, pair_predictions
from tickertone.operators.samples import Lookback, symbol_samples
from tickertone.workspace import materialize

MIN_TRAIN_SAMPLES = 100

PREDICTION_EXPR = f"intercept + {dot('weights', 'x')}"


def fit_symbol_models(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_train``, ``intercept`` and ``weights`` per symbol with enough training samples."""
    folds_df = with_columns(samples, fold="int(split = 'test')")
    return _fit_expanding_window(folds_df, ["symbol", *group_cols]).drop("fold")


def evaluate_symbol_models(
    samples: DataFrame, models: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute each model's error metrics on its symbol's test samples."""
    return _evaluate_models(
        samples.filter("split = 'test'"), models, ["symbol", *group_cols]
    )


def walk_forward_backtest(samples: DataFrame) -> DataFrame:
    """Compute error metrics per symbol and week, training on all the symbol's earlier samples."""
    weekly_df = materialize(
        with_columns(samples, fold=f"unix_date({utc_week('bucket')})")
    )
    metrics_df = _evaluate_models(
        weekly_df, _fit_expanding_window(weekly_df, ["symbol"]), ["symbol", "fold"]
    )
    return with_columns(metrics_df, fold="date_from_unix_date(fold)").withColumnRenamed(
        "fold", "week_start"
    )


def bucket_width_sweep(base_series: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """Compute test error metrics per symbol and bucket width, using a fixed lookback duration.

    Every width must be a multiple of the input bucket width: wider buckets are aggregated from the
    input series so that the bars are read only once.
    """

    def build_samples(width: int) -> DataFrame:
        series = base_series.groupBy(
            "symbol", *to_aliased_columns(bucket=time_bucket("bucket", width))
        ).agg(*to_aliased_columns(price_change="sum(price_change)"))
        samples = symbol_samples(series, Lookback.for_bucket_width(width))
        return with_columns(samples, width_minutes=str(width))

    samples = materialize(reduce(DataFrame.unionByName, map(build_samples, widths)))
    models = fit_symbol_models(samples, "width_minutes")
    metrics_df = evaluate_symbol_models(samples, models, "width_minutes")
    return with_columns(metrics_df, relative_mae="try_divide(mae, mean_abs_target)")


def sentiment_lift(series: DataFrame) -> DataFrame:
    """Compute per-symbol test RMSE without and with sentiment features, and the relative reduction.

    The price series must include ``n_posts`` and ``mean_sentiment``. Both are taken from a sample's
    latest input bucket; a bucket without scores is treated as neutral.
    """
    samples = symbol_samples(series, context=["n_posts", "mean_sentiment"])
    sentiment_expr = f"array(log1p(n_posts), nvl(mean_sentiment - {NEUTRAL}, 0))"
    variants_expr = f"stack(2, false, x, true, x || {sentiment_expr}) AS (has_posts, x)"
    samples = materialize(
        samples.selectExpr("symbol", "bucket", "label", "split", variants_expr)
    )
    metrics_df = evaluate_symbol_models(
        samples, fit_symbol_models(samples, "has_posts"), "has_posts"
    )
    comparison_df = metrics_df.groupBy("symbol", "n_train", "n_test").agg(
        *to_aliased_columns(
            price_rmse="max(if(has_posts, NULL, rmse))",
            sentiment_rmse="max(if(has_posts, rmse, NULL))",
        )
    )
    return with_columns(
        comparison_df, lift="1 - try_divide(sentiment_rmse, price_rmse)"
    )


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the least-squares intercept and minimum-norm weights.

    The singular value cutoff is relative to the norm of the inputs before centring, which avoids
    fitting the rounding error left by a constant feature.
    """
    x_mean = x.mean(axis=0)
    u, singular_values, vt = np.linalg.svd(x - x_mean, full_matrices=False)
    above_cutoff = singular_values > np.finfo(float).eps * max(
        x.shape
    ) * np.linalg.norm(x)
    weights = vt[above_cutoff].T @ (
        u[:, above_cutoff].T @ (y - y.mean()) / singular_values[above_cutoff]
    )
    return float(y.mean() - x_mean @ weights), weights


def _fit_expanding_window(samples: DataFrame, key_cols: list[str]) -> DataFrame:
    """Fit one model per key and ``fold`` on that key's samples from all earlier folds."""

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("fold", "ascending"), ("bucket", "ascending")])
        x = to_matrix(group["x"])
        y = group["label"].to_numpy()
        fold_starts = np.unique(group["fold"].to_numpy(), return_index=True)[1]
        fold_starts = fold_starts[fold_starts >= MIN_TRAIN_SAMPLES]
        models = [fit_least_squares(x[:start], y[:start]) for start in fold_starts]
        return (
            group.select([*key_cols, "fold"])
            .take(fold_starts)
            .append_column("n_train", pa.array(fold_starts, pa.int64()))
            .append_column(
                "intercept", pa.array([model[0] for model in models], pa.float64())
            )
            .append_column(
                "weights",
                pa.array([model[1] for model in models], pa.list_(pa.float64())),
            )
        )

    key_ddl = samples.select(*key_cols, "fold").schema.toNullable().toDDL()
    return (
        samples.select(*key_cols, "fold", "bucket", "x", "label")
        .groupBy(*key_cols)
        .applyInArrow(
            fit_group,
            f"{key_ddl}, n_train bigint, intercept double, weights array<double>",
        )
    )


def _evaluate_models(
    samples: DataFrame, models: DataFrame, join_keys: list[str]
) -> DataFrame:
    scored_df = with_columns(
        samples.join(models, join_keys), prediction=PREDICTION_EXPR
    )
    group_cols = [*join_keys, "n_train"]
    return forecast_error(pair_predictions(scored_df, *group_cols), group_cols).drop(
        "mse"
    )
