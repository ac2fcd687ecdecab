"""Generic DataFrame operations on keyed and ordered rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, identifier, to_aliased_columns


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is not null."""
    return df.filter(f"{column} IS NOT NULL")


def top_per_key(df: DataFrame, key: Sequence[str], order: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key with a 1-based ``rank``.

    Spark applies the per-key limit within each task before the shuffle, so even a heavily skewed
    key costs no more than any other.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank_expr} AS rank").filter(f"rank <= {limit}")


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key, with the same skew handling as ``top_per_key``."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
    return (
        df.selectExpr("*", f"{rank_expr} AS _place").filter("_place = 1").drop("_place")
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, key: Sequence[str], delete: str = "false"
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key, treating those matching ``delete`` as deletions."""
    unchanged = target.join(updates.select(*key), list(key), "left_anti")
    upserts = updates.filter(f"({delete}) IS NOT TRUE").selectExpr(
        *map(identifier, target.columns)
    )
    return unchanged.unionByName(upserts)


def running_total(
    df: DataFrame, weight: str, order: str, block_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` and ``grand_total`` of ``weight`` without a single-partition sort.

    ``order`` must be unique within each ``by`` group. ``block_expr`` must be a coarser value that
    is non-decreasing in ``order``, such as a timestamp's date. Blocks are summed in parallel, and
    only their subtotals are combined across blocks.
    """
    with_blocks = with_columns(df, _block=block_expr)
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    subtotals = with_blocks.groupBy(*by, "_block").agg(
        *to_aliased_columns(_subtotal=f"sum({weight})")
    )
    offsets = subtotals.selectExpr(
        *by,
        "_block",
        f"sum(_subtotal) OVER ({partition_clause} ORDER BY _block) - _subtotal AS _offset",
        f"sum(_subtotal) OVER ({partition_clause}) AS grand_total",
    )
    block_cumsum = f"sum({weight}) OVER (PARTITION BY {', '.join([*by, '_block'])} ORDER BY {order})"
    totals = with_columns(
        with_blocks.join(offsets, [*by, "_block"]),
        running_total=f"_offset + {block_cumsum}",
    )
    return totals.drop("_block", "_offset")
