"""Time-by-feature panels.

Panels use long format (one row per cell) to support any number of symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_columns,
    identifier,
    literal,
    to_aliased_columns,
)
from tickertone.functions.times import utc_date
from tickertone.operators.rows import running_total
from tickertone.operators.series import (
    align_series,
    impute_mean,
    keep_valid_rows,
    pivot_panel,
)
from tickertone.workspace import run_concurrently, write_intermediate


@dataclass(frozen=True)
class Panel:
    """A sparse panel made up of a row index, a feature index and the populated cells."""

    rows: DataFrame
    """Row index: ``bucket`` and a 1-based ``row_no`` in time order."""
    features: DataFrame
    """Feature index: ``feature`` and a 1-based ``feature_no``."""
    values: DataFrame
    """Cell values: ``bucket``, ``feature_no`` and ``value``."""

    def cells(self) -> DataFrame:
        """Return ``row_no``, ``feature_no`` and ``value`` for every cell, with null if missing.

        Each value generates the empty cells up to its feature's next value, starting from a
        sentinel in row 0, so the dense grid is built in parallel across features.
        """
        populated = self.values.join(self.rows, "bucket").selectExpr(
            "feature_no", "row_no", "value"
        )
        sentinels = self.features.selectExpr(
            "feature_no", "0 AS row_no", "NULL AS value"
        )
        runs = _with_run_ends(populated.unionByName(sentinels), self.rows, "feature_no")
        exploded = runs.selectExpr("*", "explode(sequence(row_no, run_end)) AS cell")
        return exploded.filter("cell > 0").selectExpr(
            "cell AS row_no", "feature_no", "if(cell = row_no, value, NULL) AS value"
        )

    def histories(self) -> DataFrame:
        """Return each feature's ``history``: one value or null per row, bounded by the time axis."""
        history_expr = "sort_array(collect_list(struct(row_no, value))).value"
        histories = (
            self.cells()
            .groupBy("feature_no")
            .agg(*to_aliased_columns(history=history_expr))
        )
        return histories.join(self.features, "feature_no")


def time_axis(series: DataFrame) -> DataFrame:
    """Return the distinct buckets with a 1-based ``row_no`` in time order."""
    return _index_distinct_values(series, "bucket", utc_date("bucket"), "row_no")


def symbol_axis(series: DataFrame) -> DataFrame:
    """Return the distinct symbols with a 1-based ``feature_no`` in code point order."""
    return _index_distinct_values(series, "symbol", "left(symbol, 3)", "feature_no")


def panel_axes(rows: DataFrame, series: DataFrame) -> list[DataFrame]:
    """Build the time axis of ``rows`` and the symbol axis of ``series`` concurrently."""
    return run_concurrently(
        rows.sparkSession, lambda: time_axis(rows), lambda: symbol_axis(series)
    )


def price_panel(series: DataFrame) -> Panel:
    """Build a panel covering every bucket and symbol in a price series."""
    axis, symbols = panel_axes(series, series)
    values = series.join(symbols, "symbol").selectExpr(
        "bucket", "feature_no", "price_change value"
    )
    return Panel(axis, symbols.toDF("feature", "feature_no"), values)


def panel_coverage(series: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Report present and missing bucket counts and the longest gap per listed or observed symbol."""
    axis = time_axis(series)
    present = series.filter("price_change IS NOT NULL").join(axis, "bucket")
    sentinels = (
        series.selectExpr("symbol", "false AS is_listed")
        .unionByName(listed_symbols.selectExpr("symbol", "true AS is_listed"))
        .groupBy("symbol")
        .agg(*to_aliased_columns(row_no="0", is_listed="any(is_listed)"))
    )
    cells = present.selectExpr("symbol", "row_no", "false AS is_listed").unionByName(
        sentinels
    )
    return (
        _with_run_ends(cells, axis, "symbol")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                is_listed="any(is_listed)",
                n_present="count(*) - 1",
                n_missing="sum(run_end - row_no)",
                longest_gap="bigint(max(run_end - row_no))",
            )
        )
    )


def sentiment_column(company: str) -> str:
    """Return the column name of a company's sentiment feature."""
    return f"{company.lower()}_sentiment"


def anchored_prices(series: DataFrame, target: str, anchor: str) -> DataFrame:
    """Return the target and anchor price changes and the count of non-null changes per bucket."""
    return series.groupBy("bucket").agg(
        *to_aliased_columns(
            target_change=f"max(if(symbol = {literal(target)}, price_change, NULL))",
            anchor_change=f"max(if(symbol = {literal(anchor)}, price_change, NULL))",
            n_prices="count(price_change)",
        )
    )


def feature_rows(
    company_series: DataFrame,
    prices: DataFrame,
    companies: Sequence[str],
    fit_until: DataFrame | None = None,
) -> DataFrame:
    """Join company sentiment to ``anchored_prices``, keeping buckets with an anchor price change.

    Missing sentiment is imputed with the company's mean over all its buckets. To avoid look-ahead
    bias, pass ``fit_until`` to fit the mean only up to its latest bucket. Prices are not imputed.
    """
    columns = [sentiment_column(company) for company in companies]
    sentiment = pivot_panel(company_series, "company", "mean_sentiment", companies)
    fit_rows = sentiment = sentiment.toDF("bucket", *columns)
    if fit_until is not None:
        fit_rows = sentiment.filter(
            sentiment.bucket <= fit_until.selectExpr("max(bucket)").scalar()
        )
    null_count_expr = " + ".join(
        f"int({identifier(column)} IS NULL)" for column in columns
    )
    aligned = with_columns(
        align_series(sentiment, prices), n_imputed=null_count_expr or "0"
    )
    imputed = keep_valid_rows(
        impute_mean(aligned, columns, fit_on=fit_rows), "anchor_change"
    )
    return imputed.selectExpr(
        "bucket", *map(identifier, columns), "n_imputed", *prices.columns[1:]
    )


def sentiment_panel(
    rows: DataFrame, series: DataFrame, companies: Sequence[str]
) -> Panel:
    """Build a panel from ``feature_rows``: company sentiment features first, then every symbol."""
    columns = [sentiment_column(company) for company in companies]
    axis, symbols = panel_axes(rows, series)
    symbols = with_columns(symbols, feature_no=f"feature_no + {len(columns)}")
    names_expr = f"CAST(array({', '.join(map(literal, columns))}) AS array<string>)"
    sentiment_features = rows.sparkSession.sql(
        f"SELECT col AS feature, pos + 1 AS feature_no FROM posexplode({names_expr})"
    )
    sentiment = rows.selectExpr(
        "bucket", f"posexplode(array({', '.join(map(identifier, columns))}))"
    )
    prices = series.join(symbols, "symbol").selectExpr(
        "bucket", "feature_no", "price_change value"
    )
    return Panel(
        rows=axis,
        features=sentiment_features.unionByName(symbols.toDF("feature", "feature_no")),
        values=prices.unionByName(
            sentiment.selectExpr("bucket", "pos + 1 feature_no", "col value")
        ),
    )


def _index_distinct_values(
    df: DataFrame, column: str, block_expr: str, index_column: str
) -> DataFrame:
    indexed = running_total(df.select(column).distinct(), "1", column, block_expr)
    return write_intermediate(
        indexed.selectExpr(column, f"int(running_total) AS {index_column}")
    )


def _with_run_ends(cells: DataFrame, axis: DataFrame, key: str) -> DataFrame:
    """Add ``run_end``: the last row before the key's next cell, or the last row of the axis."""
    with_row_count = cells.withColumn(
        "n_rows", axis.selectExpr("int(count(*))").scalar()
    )
    next_row = f"lead(row_no) OVER (PARTITION BY {key} ORDER BY row_no)"
    return with_columns(with_row_count, run_end=f"nvl({next_row} - 1, n_rows)")
