"""Link 64-bit fingerprints within a Hamming distance using the generalized pigeonhole principle.

Split the bits into ``m`` parts and give each part a threshold of at least -1. If the thresholds sum
to ``distance - m + 1``, any fingerprint within the distance is within the threshold in at least one
part (Qin et al. 2018). Thresholds are chosen per fingerprint to minimize the estimated cost, which
avoids probing hot buckets. The estimates affect only performance: inaccurate ones never cause a
missed link.

A *bucket* is one value of one part. A fingerprint is a member of its own buckets, probes the
buckets within its thresholds, and is compared with their members.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.functions.sql import to_aliased_columns
from tickertone.llm.ragged import Ragged, iter_batch_slices
from tickertone.operators.graphs import build_star_edges
from tickertone.workspace import broadcast_if_small, write_intermediate

N_BITS = 64

# Approximate cost of a probe (one shuffled row), measured in comparisons.
PROBE_COST = 200

# Hot buckets are split into tiles of roughly this many members and this many probes.
TILE_SIZE = 512

# Maximum width of the bit slices whose exact histograms are used to estimate candidate counts.
_SLICE_BITS = 11

# Number of probes or comparisons that a task generates per batch.
_CANDIDATES_PER_BATCH = 1 << 20

_ENTRY_SCHEMA = (
    "part tinyint, value long, fingerprint long, is_member boolean, is_probe boolean"
)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return ``source``/``target`` edges that transitively connect pairs within ``max_distance``.

    The input must be deduplicated on ``fingerprint`` and is scanned several times. The full set of
    matching pairs is never materialized: each task reduces its matches to a spanning forest.
    """
    plan = ProbePlan.fit(fingerprints, max_distance, n_parts)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.entries(batch["fingerprint"].to_numpy())

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_links_within_distance(batch, max_distance)

    entries = fingerprints.select("fingerprint").mapInArrow(
        generate_entries, _ENTRY_SCHEMA
    )
    return (
        _build_tiles(entries, tile)
        .mapInArrow(verify_candidates, "node long, root long")
        .toDF("source", "target")
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit positions grouped into ``parts`` and slices, with a distance distribution per slice.

    ``nearby[part][slice][value, d]`` is the fraction of fingerprints whose slice is at Hamming
    distance ``d`` from ``value``.
    """

    max_distance: int
    n_fingerprints: int
    parts: list[list[np.ndarray]]
    nearby: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, max_distance: int, n_parts: int | None
    ) -> "ProbePlan":
        """Build a plan from the bit correlations and slice histograms of all fingerprints."""
        agreement = _sum_statistic(fingerprints, _bit_agreement, N_BITS**2).reshape(
            N_BITS, N_BITS
        )
        n_fingerprints = int(agreement[0, 0])
        n_parts = n_parts or _choose_n_parts(n_fingerprints, max_distance)
        parts = [
            np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
            for bits in group_correlated_bits(np.abs(agreement), n_parts)
        ]
        slices = [bits for part in parts for bits in part]

        def count_values(prints: np.ndarray) -> np.ndarray:
            counts = [
                np.bincount(_extract_bits(prints, bits), None, 1 << _SLICE_BITS)
                for bits in slices
            ]
            return np.concatenate(counts)

        counts = _sum_statistic(fingerprints, count_values, len(slices) << _SLICE_BITS)
        frequencies = iter(counts.reshape(len(slices), -1) / max(n_fingerprints, 1))
        distance_tables = [
            [_by_distance(next(frequencies), max_distance) for _ in part]
            for part in parts
        ]
        return cls(max_distance, n_fingerprints, parts, distance_tables)

    def costs(self, prints: np.ndarray) -> np.ndarray:
        """Estimate the cost for each fingerprint, part and threshold from -1 to ``max_distance``.

        Assumes that the slices of a part are independent.
        """
        n_distances = self.max_distance + 1
        costs = np.zeros((len(prints), len(self.parts), n_distances + 1))
        for part, (slices, tables) in enumerate(zip(self.parts, self.nearby)):
            part_pmf = np.tile(np.eye(1, n_distances), (len(prints), 1))
            for bits, table in zip(slices, tables):
                slice_pmf = table[_extract_bits(prints, bits)]
                convolved = [
                    (part_pmf[:, : d + 1] * slice_pmf[:, d::-1]).sum(axis=1)
                    for d in range(n_distances)
                ]
                part_pmf = np.stack(convolved, axis=1)
            n_probes = np.array(
                [math.comb(sum(map(len, slices)), d) for d in range(n_distances)]
            )
            costs[:, part, 1:] = np.cumsum(
                self.n_fingerprints * part_pmf + PROBE_COST * n_probes, 1
            )
        return costs

    def entries(self, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row for each bucket that a fingerprint belongs to or probes."""
        thresholds = allocate_thresholds(self.costs(prints))
        for part, slices in enumerate(self.parts):
            bit_masks = np.int64(1) << np.concatenate(slices)
            values = prints & np.bitwise_or.reduce(bit_masks)
            radii = thresholds[:, part]
            yield _build_entry_batch(part, values, prints, True, radii >= 0)
            for distance in range(1, radii.max(initial=0) + 1):
                masks = np.array(
                    [sum(subset) for subset in combinations(bit_masks, distance)],
                    np.int64,
                )
                probe_rows = np.flatnonzero(radii >= distance)
                for batch_slice in iter_batch_slices(
                    np.full(len(probe_rows), len(masks)), _CANDIDATES_PER_BATCH
                ):
                    rows = probe_rows[batch_slice]
                    buckets = (values[rows, None] ^ masks).ravel()
                    yield _build_entry_batch(
                        part, buckets, prints[rows].repeat(len(masks)), False, True
                    )


def group_correlated_bits(correlation: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Group bits into equal-sized parts by greedily adding the most correlated unassigned bit.

    This concentrates skew in a few parts, which the affected fingerprints can skip when probing.
    """
    affinity = correlation * (1 - np.eye(len(correlation)))
    unassigned, parts = list(range(len(affinity))), []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Choose the thresholds that minimize the sum of ``ProbePlan.costs`` for each fingerprint.

    A threshold ``t`` uses ``t + 1`` units from a budget of ``max_distance + 1``. This is solved by
    dynamic programming over parts: ``min_cost[:, n]`` is the lowest cost of allocating ``n`` units.
    """
    n_rows, n_parts, n_choices = costs.shape
    min_cost, choices = costs[:, 0], []
    for part in range(1, n_parts):
        options = np.full((n_rows, n_choices, n_choices), np.inf)
        for units in range(n_choices):
            options[:, units:, units] = (
                min_cost[:, : n_choices - units] + costs[:, part, units, None]
            )
        min_cost = options.min(axis=2)
        choices.append(options.argmin(axis=2))
    allocations = []
    remaining = np.full(n_rows, n_choices - 1)
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1


def _choose_n_parts(n_fingerprints: int, max_distance: int) -> int:
    """Choose the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes but keep buckets smaller as the corpus grows. Using one part
    per budget unit is avoided because it would leave nothing to allocate.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        units = map(len, np.array_split(range(max_distance + 1), n_parts))
        n_probes = sum(
            math.comb(width, distance) for n in units for distance in range(n)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max(max_distance, 1) + 1), key=estimate_cost)


def _sum_statistic(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the integer vector returned by ``statistic`` over all batches of fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += statistic(batch["fingerprint"].to_numpy())
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "total": total[total != 0]}
        )

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "place long, total long"
    )
    aggregated = (
        partial_sums.groupBy("place")
        .agg(*to_aliased_columns(total="sum(total)"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[aggregated["place"].to_numpy()] = aggregated["total"].to_numpy()
    return totals


def _bit_agreement(prints: np.ndarray) -> np.ndarray:
    """Count agreements minus disagreements across fingerprints for each pair of bit positions."""
    signs = (prints[:, None] >> np.arange(N_BITS) & 1) * 2.0 - 1
    return (signs.T @ signs).astype(np.int64).ravel()


def _extract_bits(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum((prints >> bit & 1) << position for position, bit in enumerate(bits))


def _by_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    table = np.zeros((len(frequencies), max_distance + 1))
    table[:, 0] = frequencies
    for bit in range(_SLICE_BITS):
        table[:, 1:] += table[np.arange(len(frequencies)) ^ 1 << bit, :-1]
    return table


def _build_entry_batch(
    part: int,
    values: np.ndarray,
    prints: np.ndarray,
    is_member: bool,
    is_probe: np.ndarray | bool,
) -> pa.RecordBatch:
    columns = np.broadcast_arrays(np.int8(part), values, prints, is_member, is_probe)
    names = ["part", "value", "fingerprint", "is_member", "is_probe"]
    return pa.record_batch([column.copy() for column in columns], names)


def _build_tiles(entries: DataFrame, tile: int) -> DataFrame:
    """Group entries into tiles of ``members`` and ``probes`` covering every pair in each bucket."""
    grid_sizes = entries.groupBy("part", "value").agg(
        *to_aliased_columns(
            n_columns=f"ceil(count_if(is_member) / {tile})",
            n_rows=f"ceil(count_if(is_probe) / {tile})",
        )
    )
    hot_buckets = broadcast_if_small(
        write_intermediate(grid_sizes.filter("n_columns > 1 OR n_rows > 1"))
    )
    entries_with_grid = entries.join(hot_buckets, ["part", "value"], "left").fillna(
        1, ["n_columns", "n_rows"]
    )
    # Replicate each member down one column of its bucket's tile grid, and each probe across one row.
    column, row = (f"pmod(xxhash64(fingerprint), {n})" for n in ("n_columns", "n_rows"))
    member_tiles = f"sequence({column}, n_columns * n_rows - 1, n_columns)"
    probe_tiles = f"sequence({row} * n_columns, ({row} + 1) * n_columns - 1)"
    roles = f"stack(2, true, is_member, {member_tiles}, false, is_probe, {probe_tiles})"
    return (
        entries_with_grid.filter("n_columns > 0 AND n_rows > 0")
        .selectExpr(
            "part", "value", "fingerprint", f"{roles} AS (as_member, applies, tiles)"
        )
        .filter("applies")
        .selectExpr(
            "part", "value", "fingerprint", "as_member", "explode(tiles) AS tile"
        )
        .repartition("part", "value", "tile")
        .groupBy("part", "value", "tile")
        .agg(
            *to_aliased_columns(
                members="collect_list(fingerprint) FILTER (WHERE as_member)",
                probes="collect_list(fingerprint) FILTER (WHERE NOT as_member)",
            )
        )
        .filter("size(members) > 0 AND size(probes) > 0")
        .select("members", "probes")
    )


def _find_links_within_distance(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    members = Ragged.of_lists(tiles["members"])
    probes = Ragged.of_lists(tiles["probes"])
    probe_to_tile = probes.row_numbers()
    for batch_slice in iter_batch_slices(
        members.lengths[probe_to_tile], _CANDIDATES_PER_BATCH
    ):
        candidates = members.take(probe_to_tile[batch_slice])
        queries = np.repeat(probes.values[batch_slice], candidates.lengths)
        distances = np.bitwise_count((queries ^ candidates.values).view(np.uint64))
        matches = np.flatnonzero((distances > 0) & (distances <= max_distance))
        yield build_star_edges(
            pa.array(queries[matches]), pa.array(candidates.values[matches])
        )
