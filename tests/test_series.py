"""Test time series operators, training samples and approximate aggregates against known results."""

from datetime import UTC, datetime, timedelta

import numpy as np

from tests.comparing import assert_rows_equal, create_df, to_sorted_rows, run_sql
from tickertone.operators.errors import forecast_error
from tickertone.operators.panel import price_panel
from tickertone.operators.prices import QUANTILES, resample_prices
from tickertone.operators.rows import running_total
from tickertone.operators.samples import (
    Lookback,
    chronological_split,
    lookback_sequences,
    next_inputs,
    symbol_samples,
    target_labels,
    with_dense_inputs,
    drop_leading_features,
)
from tickertone.operators.series import fill_gaps, impute_mean, pivot_panel
from tickertone.plans import hashtags, hashtags_sql, prices, prices_sql

SERIES_SCHEMA = {"symbol": "string", "bucket": "timestamp", "price_change": "double"}


def timestamp_at_row(row_index: int) -> datetime:
    return datetime(2023, 10, 2) + timedelta(hours=7 * row_index)


def create_series_df(spark, **changes_by_symbol: list):
    rows = [
        (
            symbol,
            timestamp_at_row(row_index).replace(tzinfo=UTC),
            None if change is None else float(change),
        )
        for symbol, values in changes_by_symbol.items()
        for row_index, change in enumerate(values)
    ]
    return create_df(spark, SERIES_SCHEMA, rows).repartition(3)


def test_lookback_excludes_latest_row(spark):
    series_df = create_series_df(spark, A=range(14), SHORT=range(12))
    assert_rows_equal(
        symbol_samples(series_df).select("symbol", "x", "label"),
        [("A", list(range(11)), 12.0), ("A", list(range(1, 12)), 13.0)],
    )
    assert_rows_equal(
        next_inputs(series_df),
        [
            (
                "A",
                timestamp_at_row(13),
                timestamp_at_row(2),
                timestamp_at_row(12),
                list(range(2, 13)),
            )
        ],
    )


def test_panel_sequences_order_values_by_bucket_and_symbol(spark):
    series_df = create_series_df(spark, B=[10, None, 30], A=[1, 2, 3, None, 5])
    lookback = Lookback(2, gap=0)
    panel = price_panel(series_df)
    labels_df = target_labels(panel.rows, series_df, "A", lookback)
    sequences_df = lookback_sequences(panel, labels_df, lookback)
    assert_rows_equal(
        with_dense_inputs(sequences_df).select("bucket", "x", "label"),
        [
            (timestamp_at_row(2), [1, 10, 2, 0], 3.0),
            (timestamp_at_row(4), [3, 30, 0, 0], 5.0),
        ],
    )
    symbol_b_df = drop_leading_features(sequences_df, 1, lookback.steps)
    assert_rows_equal(
        with_dense_inputs(symbol_b_df).select("x"), [([10, 0],), ([30, 0],)]
    )


def test_panel_sequences_span_block_boundaries(spark):
    series_df = create_series_df(spark, A=range(60), B=range(0, -60, -1))
    lookback = Lookback(3)
    panel = price_panel(series_df)
    labels_df = target_labels(panel.rows, series_df, "A", lookback)
    sequences_df = lookback_sequences(panel, labels_df, lookback)
    assert_rows_equal(
        drop_leading_features(sequences_df, 1, lookback.steps).select(
            "bucket", "x", "x_at"
        ),
        [
            (timestamp_at_row(row_index), [3 - row_index, 2 - row_index], [0, 1])
            for row_index in range(3, 60)
        ],
    )


def test_train_split_takes_earliest_rows_and_rounds_size_half_to_even(spark):
    series_df = create_series_df(spark, A=range(5), B=range(15), C=range(25))
    train_by_symbol = (
        chronological_split(series_df).filter("split = 'train'").groupBy("symbol")
    )
    assert_rows_equal(train_by_symbol.count(), [("A", 4), ("B", 14), ("C", 22)])
    assert_rows_equal(
        train_by_symbol.max("price_change"), [("A", 3.0), ("B", 13.0), ("C", 21.0)]
    )


def test_pivot_preserves_column_names_and_leaves_gaps_null(spark):
    series_df = create_series_df(
        spark, **{"KRZ.B": [1, 2], "QV": [3], "UNLISTED": [0, 0, 0]}
    )
    wide_df = pivot_panel(
        series_df, "symbol", "price_change", ["KRZ.B", "QV", "NO BARS"]
    )
    assert wide_df.columns == ["bucket", "KRZ.B", "QV", "NO BARS"]
    assert_rows_equal(
        wide_df,
        [
            (timestamp_at_row(0), 1.0, 3.0, None),
            (timestamp_at_row(1), 2.0, None, None),
            (timestamp_at_row(2), None, None, None),
        ],
    )
    imputed_df = impute_mean(wide_df, ["KRZ.B", "NO BARS"]).drop("bucket", "QV")
    assert_rows_equal(imputed_df, [(1.0, None), (2.0, None), (1.5, None)])


def test_fill_gaps_imputes_series_mean(spark):
    series_df = create_series_df(spark, A=[1, None, 3]).dropna()
    assert_rows_equal(
        fill_gaps(series_df, create_series_df(spark, B=[9, 9]), "price_change"),
        [
            (timestamp_at_row(0), 1.0, False),
            (timestamp_at_row(1), 2.0, True),
            (timestamp_at_row(2), 3.0, False),
        ],
    )


def test_forecast_error_compares_labels_and_predictions_row_wise(spark):
    predictions_df = create_df(
        spark, {"actual": "double", "prediction": "double"}, [(1.0, 1.0), (-3.0, 1.0)]
    )
    assert_rows_equal(forecast_error(predictions_df), [(2, 2.0, 2.0, 8.0, 8**0.5)])


def test_running_totals_span_block_boundaries(spark):
    totals_df = running_total(spark.range(-20, 30, 1, 4), "2", "id", "floor(id / 7)")
    assert_rows_equal(
        totals_df, [(value, 100, 2 * (value + 21)) for value in range(-20, 30)]
    )


def test_typed_and_stored_bars_resample_identically(data):
    assert_rows_equal(
        resample_prices(data.bars(), 45), to_sorted_rows(data.price_series(45))
    )


def test_approx_hashtag_reach_is_close_to_exact_count(spark, medium_folder):
    exact_result = run_sql(hashtags_sql.EXACT_HASHTAG_REACH, medium_folder)
    approx_df = hashtags.approx_hashtag_reach(spark, medium_folder)
    exact, approx = (
        {row[:3]: row[3] for row in to_sorted_rows(result)}
        for result in (exact_result, approx_df)
    )
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - n) <= max(2, 0.1 * n) and approx[key]
        for key, n in exact.items()
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, medium_folder):
    sql = f"""
        SELECT symbol, list(price_change ORDER BY price_change) FROM ({prices_sql.BAR_TABLE_SCAN})
        WHERE price_change IS NOT NULL GROUP BY symbol"""
    sorted_changes = dict(to_sorted_rows(run_sql(sql, medium_folder)))
    result_rows = to_sorted_rows(prices.approx_change_quantiles(spark, medium_folder))
    assert {symbol: n for symbol, n, *_ in result_rows} == {
        s: len(v) for s, v in sorted_changes.items()
    }
    for symbol, n, *estimates in result_rows:
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = np.flatnonzero(np.array(sorted_changes[symbol]) == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.002 * n + 1
