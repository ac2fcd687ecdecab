"""Pivoting, aligning and gap-filling bucketed time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sql import with_columns, identifier, is_in


def pivot_panel(
    series_df: DataFrame, key_column: str, value_column: str, keys: Sequence[str]
) -> DataFrame:
    """Pivot to one row per bucket and one column per entry in ``keys``; missing values are null."""
    if not keys:
        return series_df.select("bucket").distinct()
    # Unlisted keys only contribute their bucket, so null them out to aggregate before the shuffle.
    masked_df = with_columns(
        series_df, **{key_column: f"if({is_in(key_column, keys)}, {key_column}, NULL)"}
    )
    return (
        masked_df.groupBy("bucket")
        .pivot(key_column, list(keys))
        .agg(F.max(value_column))
    )


def align_series(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Align two panels with a full outer join on ``bucket``."""
    return left_df.join(right_df, "bucket", "full_outer")


def keep_valid_rows(panel_df: DataFrame, anchor_column: str) -> DataFrame:
    """Return the rows where the anchor column is not null."""
    return panel_df.filter(f"{identifier(anchor_column)} IS NOT NULL")


def impute_mean(
    panel_df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Fill each column's nulls with its mean over ``fit_on``, which defaults to ``panel_df``."""
    quoted_columns = [identifier(column) for column in columns]
    avg_exprs = ", ".join(f"avg({column})" for column in quoted_columns)
    means = (
        (panel_df if fit_on is None else fit_on)
        .selectExpr(f"array({avg_exprs})")
        .scalar()
    )
    fill_exprs = {
        name: f"nvl({quoted_columns[i]}, _means[{i}])" for i, name in enumerate(columns)
    }
    return with_columns(panel_df.withColumn("_means", means), **fill_exprs).drop(
        "_means"
    )


def missing_buckets(series_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the buckets in ``reference_df`` that are missing from ``series_df``."""
    return reference_df.select("bucket").join(series_df, "bucket", "left_anti")


def fill_gaps(
    series_df: DataFrame, reference_df: DataFrame, value_column: str
) -> DataFrame:
    """Add missing reference buckets, imputed with the series mean and flagged ``is_filled``."""
    gaps_df = missing_buckets(series_df, reference_df).selectExpr(
        "bucket", f"NULL AS {value_column}", "true is_filled"
    )
    observed_df = series_df.selectExpr("bucket", value_column, "false AS is_filled")
    return impute_mean(
        observed_df.unionByName(gaps_df), [value_column], fit_on=series_df
    )
