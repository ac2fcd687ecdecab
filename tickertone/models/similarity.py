"""Symbol similarity by price movement: most correlated peers and k-means clusters."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickertone.functions.numbers import dot
from tickertone.functions.sql import (
    with_columns,
    with_column_evaluated_once,
    to_aliased_columns,
)
from tickertone.models.arrays import to_matrix
from tickertone.operators.panel import Panel
from tickertone.operators.rows import top_per_key
from tickertone.workspace import materialize

# Maximum number of symbols and of values per block. Each task compares two blocks.
BLOCK_SYMBOLS = 512
BLOCK_VALUES = 4_000_000

# Round correlations to this many decimals so that floating-point error doesn't break ties.
_DECIMALS = 12
_CANDIDATE_SCHEMA = "symbol string, peer string, correlation double, n_buckets bigint"
_MAX_SEED_ATTEMPTS = 10


def symbol_peers(panel: Panel, limit: int = 5, min_overlap: int = 30) -> DataFrame:
    """Return each symbol's most correlated peers, over the buckets where both have a price change.

    The result is exact but needs no row per pair: symbols are split into blocks, and each task
    correlates two blocks by matrix multiplication and emits only the top ``limit`` per symbol.
    """
    block_size = max(1, min(BLOCK_SYMBOLS, BLOCK_VALUES // max(panel.rows.count(), 1)))
    last_block = max(panel.features.count() - 1, 0) // block_size

    def find_top_peers(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("feature_no")
        low, high = (
            tile.filter(tile["block"].to_numpy() == block.as_py()) for block in key
        )
        left = to_matrix(low["history"])
        right = to_matrix(high["history"])
        correlation, overlap = correlate(left, right, min_overlap)
        if key[0] == key[1]:
            correlation = np.triu(correlation) + np.triu(correlation).T
            np.fill_diagonal(correlation, np.nan)
            return _top_k_per_row(low, high, correlation, overlap, limit)
        return pa.concat_tables(
            [
                _top_k_per_row(low, high, correlation, overlap, limit),
                _top_k_per_row(high, low, correlation.T, overlap.T, limit),
            ]
        )

    blocks = panel.histories().selectExpr(
        "*",
        f"int((feature_no - 1) div {block_size}) AS block",
        f"explode(sequence(0, {last_block})) AS other",
    )
    candidates = (
        with_columns(blocks, low="least(block, other)", high="greatest(block, other)")
        .groupBy("low", "high")
        .applyInArrow(find_top_peers, _CANDIDATE_SCHEMA)
    )
    return top_per_key(
        candidates, ["symbol"], "correlation DESC, peer", limit
    ).selectExpr("symbol", "peer", "rank", "correlation", "n_buckets")


def correlate(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise Pearson correlations between rows and their observation counts.

    Each pair uses only the columns where neither row is NaN. Its correlation is NaN if either row
    is constant over those columns, or if there are fewer than ``min_overlap`` of them.
    """
    (a, mask_a), (b, mask_b) = _shift_rows(left), _shift_rows(right)
    overlap = mask_a @ mask_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ mask_b.T, mask_a @ b.T
        sum_sq_a = a**2 @ mask_b.T
        sum_sq_b = mask_a @ b.T**2
        sq_dev_a = sum_sq_a - sum_a**2 / overlap
        sq_dev_b = sum_sq_b - sum_b**2 / overlap
        correlation = (a @ b.T - sum_a * sum_b / overlap) / np.sqrt(sq_dev_a * sq_dev_b)
    # Recompute pairs where catastrophic cancellation makes zero and near-zero variance look alike.
    is_unstable = (sq_dev_a < 1e-4 * sum_sq_a) | (sq_dev_b < 1e-4 * sum_sq_b)
    is_unstable &= overlap >= min_overlap
    correlation[overlap < min_overlap] = np.nan
    for i in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[i, is_unstable[i]] = _correlate_pairwise_centred(
            left[i], right[is_unstable[i]]
        )
    return np.round(np.clip(correlation, -1, 1), _DECIMALS), overlap.astype(np.int64)


def symbol_clusters(panel: Panel, k: int = 8, seed: int = 0) -> DataFrame:
    """Cluster symbols with k-means on their zero-filled, L2-normalised price changes.

    Returns each symbol's ``n_buckets``, ``cluster`` and ``distance`` to the cluster centroid.
    Symbols without a non-zero change are excluded.
    """
    filled = panel.histories().selectExpr(
        "feature AS symbol",
        "bigint(size(array_compact(history))) AS n_buckets",
        "transform(history, change -> nvl(change, 0)) AS changes",
    )
    nonzero = with_column_evaluated_once(
        filled, "length", f"sqrt({dot('changes', 'changes')})"
    ).filter("length > 0")
    symbols = materialize(
        nonzero.selectExpr(
            "symbol", "n_buckets", "transform(changes, c -> c / length) AS direction"
        )
    )
    model = _fit_clusters(symbols, k, seed)
    if model is None:
        return symbols.selectExpr(
            "symbol", "n_buckets", "0 AS cluster", "0D AS distance"
        )
    clustered = model.transform(
        symbols.withColumn("features", array_to_vector("direction"))
    )
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    offset_expr = "zip_with(direction, mean, (a, b) -> a - b)"
    offsets = with_columns(clustered.join(centroids, "cluster"), offset=offset_expr)
    return offsets.selectExpr(
        "symbol", "n_buckets", "cluster", f"sqrt({dot('offset', 'offset')}) AS distance"
    )


def _fit_clusters(symbols: DataFrame, k: int, seed: int) -> KMeansModel | None:
    """Fit a k-means model with no empty clusters, or return None if there are no symbols.

    Duplicate vectors are collapsed into one weighted point. The points are repartitioned and sorted
    by symbol for determinism, because k-means initialisation samples each partition in order.
    """
    points = materialize(
        symbols.groupBy(
            *to_aliased_columns(
                rounded="transform(direction, d -> bigint(rint(d * 1e9)))"
            )
        )
        .agg(
            *to_aliased_columns(
                symbol="min(symbol)",
                direction="min_by(direction, symbol)",
                weight="count(*)",
            )
        )
        .drop("rounded")
    )
    n_points = points.count()
    if not n_points:
        return None
    partitioned = points.repartition(math.ceil(n_points / BLOCK_SYMBOLS), "symbol")
    sorted_points = partitioned.sortWithinPartitions("symbol")
    vectors = sorted_points.withColumn("features", array_to_vector("direction"))
    for attempt in range(_MAX_SEED_ATTEMPTS):
        model = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=k if attempt else 2,
            maxIter=200,
            weightCol="weight",
            predictionCol="cluster",
        ).fit(vectors)
        if np.count_nonzero(model.summary.clusterSizes) == min(k, n_points):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty with each of {_MAX_SEED_ATTEMPTS} seeds"
    )


def _shift_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each row's upper median and return the zero-filled result and the non-NaN mask.

    The upper median is one of the row's own values, so a constant row becomes exactly 0.
    """
    mask = ~np.isnan(rows)
    medians = np.sort(rows, axis=1)[np.arange(len(rows)), mask.sum(axis=1) // 2]
    return np.where(mask, rows - medians[:, None], 0.0), mask.astype(float)


def _correlate_pairwise_centred(row: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Correlate ``row`` with each of ``other_rows``, re-centring both sides for every pair."""
    is_missing = np.isnan(row) | np.isnan(other_rows)
    deviations = []
    with np.errstate(divide="ignore", invalid="ignore"):
        for side in (row, other_rows):
            values, mask = _shift_rows(np.where(is_missing, np.nan, side))
            means = values.sum(axis=1) / mask.sum(axis=1)
            deviations.append(values - mask * means[:, None])
        a, b = deviations
        return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _top_k_per_row(
    rows: pa.Table,
    columns: pa.Table,
    correlation: np.ndarray,
    overlap: np.ndarray,
    limit: int,
) -> pa.Table:
    """Return the ``limit`` most correlated columns for each row.

    The columns are in symbol order, so a stable sort breaks ties by symbol.
    """
    top_indices = np.argsort(-correlation, axis=1, kind="stable")[:, :limit]
    row_idx, rank_idx = np.nonzero(
        ~np.isnan(np.take_along_axis(correlation, top_indices, axis=1))
    )
    col_idx = top_indices[row_idx, rank_idx]
    return pa.table(
        {
            "symbol": rows["feature"].take(row_idx),
            "peer": columns["feature"].take(col_idx),
            "correlation": correlation[row_idx, col_idx],
            "n_buckets": overlap[row_idx, col_idx],
        }
    )
