"""Forecast error metrics and naive baselines for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, to_aliased_columns


def pair_predictions(scored: DataFrame, *key_cols: str) -> DataFrame:
    """Select each sample's key columns, ``actual`` label and ``prediction``."""
    return scored.selectExpr(*key_cols, "label AS actual", "prediction")


def forecast_error(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_test``, ``mae``, ``mse`` and ``rmse``, plus ``mean_abs_target`` for scale."""
    mse_expr = "avg(pow(actual - prediction, 2))"
    return predictions.groupBy(*group_cols).agg(
        *to_aliased_columns(
            n_test="count(*)",
            mean_abs_target="avg(abs(actual))",
            mae="avg(abs(actual - prediction))",
            mse=mse_expr,
            rmse=f"sqrt({mse_expr})",
        )
    )


def forecast_baselines(samples: DataFrame) -> DataFrame:
    """Compute per-symbol test errors for the zero, latest-input and training-mean baselines."""
    train_mean_expr = "avg(if(split = 'train', label, NULL)) OVER (PARTITION BY symbol)"
    test_samples = with_columns(samples, train_mean=train_mean_expr).filter(
        "split = 'test'"
    )
    baselines_expr = (
        "stack(3, 'zero', 0D, 'latest', element_at(x, -1), 'train_mean', train_mean)"
    )
    predictions = test_samples.selectExpr(
        "symbol", "label AS actual", f"{baselines_expr} AS (baseline, prediction)"
    )
    return forecast_error(predictions, ["symbol", "baseline"])
