"""Lookback window samples for forecasting.

Each sample has a ``bucket``, the ``label`` to predict for it, a ``split`` and an input array ``x``
of the preceding rows, flattened in row-major order with the oldest row first.
Panel samples are sparse: ``x`` holds only the non-null values and ``x_at`` holds their indices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, literal, to_aliased_columns
from tickertone.operators.panel import Panel
from tickertone.operators.rows import top_per_key

TRAIN_FRACTION = 0.9
LOOKBACK_MINUTES = 360

# Rows are windowed in blocks of this many lookbacks. Each overlaps the previous by one lookback.
_LOOKBACKS_PER_BLOCK = 8

_SYMBOL_WINDOW = "OVER (PARTITION BY symbol ORDER BY bucket)"


@dataclass(frozen=True)
class Lookback:
    """An input window that starts ``rows`` rows before a sample and omits the latest ``gap`` rows.

    The window is row-based rather than time-based, so it can span nights and weekends.
    """

    rows: int = 12
    gap: int = 1

    @classmethod
    def for_bucket_width(cls, minutes: int) -> "Lookback":
        return cls(rows=LOOKBACK_MINUTES // minutes)

    @property
    def steps(self) -> int:
        return self.rows - self.gap


def chronological_split(
    samples: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``: 'train' for each symbol's earliest samples and 'test' for the rest.

    The number of training samples is rounded half to even.
    """
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    n_samples = f"count(*) OVER (PARTITION BY symbol ORDER BY bucket {unbounded_frame})"
    is_train = (
        f"row_number() {_SYMBOL_WINDOW} <= bround({train_fraction} * {n_samples})"
    )
    return with_columns(samples, split=f"if({is_train}, 'train', 'test')")


def with_lag_features(series: DataFrame, max_lag: int, min_lag: int) -> DataFrame:
    """Drop null price changes and add ``x``: the symbol's lags from ``max_lag`` to ``min_lag``.

    ``x`` is null until the symbol has enough history.
    """
    lags = [
        f"lag(price_change, {offset}) {_SYMBOL_WINDOW}"
        for offset in range(max_lag, min_lag - 1, -1)
    ]
    lagged = with_columns(
        series.filter("price_change IS NOT NULL"), x=f"array({', '.join(lags)})"
    )
    return with_columns(lagged, x="if(x[0] IS NULL, NULL, x)")


def symbol_samples(
    series: DataFrame, lookback: Lookback = Lookback(), context: Sequence[str] = ()
) -> DataFrame:
    """Build samples for each symbol from its own price series.

    The ``context`` columns are included with their values as of the sample's most recent input.
    """
    min_lag = lookback.gap + 1
    samples = with_lag_features(series, lookback.rows, min_lag).selectExpr(
        "symbol",
        "bucket",
        "x",
        *(
            f"lag({column}, {min_lag}) {_SYMBOL_WINDOW} AS {column}"
            for column in context
        ),
        "price_change AS label",
    )
    return chronological_split(samples.filter("x IS NOT NULL"))


def next_inputs(series: DataFrame, lookback: Lookback = Lookback()) -> DataFrame:
    """Build the inputs ``x`` for forecasting the next row of each symbol that has samples."""
    recent = top_per_key(
        series.filter("price_change IS NOT NULL"),
        ["symbol"],
        "bucket DESC",
        lookback.rows + 1,
    )
    tails = recent.groupBy("symbol").agg(
        *to_aliased_columns(
            tail="sort_array(collect_list(struct(bucket, price_change)))"
        )
    )
    return tails.filter(f"size(tail) > {lookback.rows}").selectExpr(
        "symbol",
        f"tail[{lookback.rows}].bucket AS last_bucket",
        "tail[1].bucket AS input_from",
        f"tail[{lookback.steps}].bucket AS input_to",
        f"slice(tail.price_change, 2, {lookback.steps}) AS x",
    )


def target_labels(
    axis: DataFrame, series: DataFrame, target: str, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return labels and splits for time axis rows with a full lookback and a target price change."""
    changes = series.filter(f"symbol = {literal(target)} AND price_change IS NOT NULL")
    labelled = changes.join(axis, "bucket").filter(f"row_no > {lookback.rows}")
    return chronological_split(labelled).selectExpr(
        "bucket", "row_no", "price_change AS label", "split"
    )


def lookback_cells(
    panel: Panel, labels: DataFrame, lookback: Lookback = Lookback()
) -> DataFrame:
    """Build long-format panel samples: one row per sample, step and feature, with 0 if missing."""
    cells = panel.cells().join(panel.features, "feature_no")
    return cells.join(_explode_steps(labels, lookback), "row_no").selectExpr(
        "bucket",
        "step",
        "feature_no",
        "feature",
        "nvl(value, 0) AS value",
        "label",
        "split",
    )


def lookback_sequences(
    panel: Panel, labels: DataFrame, lookback: Lookback = Lookback()
) -> DataFrame:
    """Build sparse panel samples for model input: one row each, with dense size ``n_inputs``.

    Missing cells are never filled, so cost scales with the value count, not rows times features.
    """
    n_features = panel.features.count()
    block_size = lookback.rows * _LOOKBACKS_PER_BLOCK
    vectors = (
        panel.values.filter("value IS NOT NULL")
        .groupBy("bucket")
        .agg(
            *to_aliased_columns(
                cells="sort_array(collect_list(struct(feature_no, value)))"
            )
        )
    )
    rows = panel.rows.join(vectors, "bucket").join(
        labels.drop("row_no"), "bucket", "left"
    )
    current_block, next_block = (
        f"(row_no + {offset}) div {block_size}" for offset in (0, lookback.rows)
    )
    steps_expr = f"""
        collect_list(struct(row_no, cells)) OVER (PARTITION BY block ORDER BY row_no
        RANGE BETWEEN {lookback.rows} PRECEDING AND {lookback.gap + 1} PRECEDING)"""
    with_blocks = with_columns(
        rows, block=f"explode(sequence({current_block}, {next_block}))"
    )
    samples = with_columns(with_blocks, steps=steps_expr).filter(
        f"label IS NOT NULL AND block = {current_block}"
    )
    index_expr = (
        f"(step.row_no - row_no + {lookback.rows}) * {n_features} + cell.feature_no - 1"
    )
    inputs = to_aliased_columns(
        x="flatten(transform(steps, step -> step.cells.value))",
        x_at=f"flatten(transform(steps, step -> transform(step.cells, cell -> {index_expr})))",
        n_inputs=str(lookback.steps * n_features),
    )
    return samples.select("bucket", "label", "split", *inputs)


def drop_leading_features(samples: DataFrame, n_dropped: int, steps: int) -> DataFrame:
    """Drop the first ``n_dropped`` features from each step of sparse samples and reindex."""
    n_features = f"int(n_inputs div {steps})"
    retained_indices = f"filter(x_at, place -> place % {n_features} >= {n_dropped})"
    return with_columns(
        samples,
        x=f"filter(x, (value, i) -> x_at[i] % {n_features} >= {n_dropped})",
        x_at=f"transform({retained_indices}, place -> place - int(place div {n_features} + 1) * {n_dropped})",
        n_inputs=f"n_inputs - {steps * n_dropped}",
    )


def with_dense_inputs(samples: DataFrame) -> DataFrame:
    """Convert sparse ``x`` to a dense array, filling missing values with 0."""
    gap_size = "x_at[i] - nvl(get(x_at, i - 1), -1) - 1"
    zero_filled = f"flatten(transform(x, (value, i) -> array_append(array_repeat(0D, {gap_size}), value)))"
    trailing_zeros = (
        "array_repeat(0D, n_inputs - nvl(try_element_at(x_at, -1), -1) - 1)"
    )
    return with_columns(samples, x=f"concat({zero_filled}, {trailing_zeros})").drop(
        "x_at", "n_inputs"
    )


def _explode_steps(labels: DataFrame, lookback: Lookback) -> DataFrame:
    """Return one row per sample and step, with ``row_no`` set to the step's input row."""
    steps = labels.selectExpr("*", f"explode(sequence(1, {lookback.steps})) AS step")
    return with_columns(steps, row_no=f"row_no - {lookback.rows} + step - 1")
