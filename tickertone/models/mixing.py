"""Data-parallel training by parameter mixing (McDonald, Hall and Mann 2010).

Samples are partitioned into shards once. In each pass, every shard trains its own replica of the
parameters, and the replicas are averaged. The result depends only on the samples and the seed, not
on input partitioning, cluster size or task retries.

The parameter count grows with the number of features, so parameters are averaged in slices and
shuffled to the next pass instead of being collected on the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, identifier, is_in
from tickertone.models.arrays import from_matrix, to_matrix
from tickertone.models.inputs import input_columns
from tickertone.workspace import cached, materialize

# Limits on the data a task holds in memory. The shard count is increased as needed to meet them.
MAX_SHARD_VALUES = 8_000_000
MAX_SHARD_SAMPLES = 100_000

# Parameters are shuffled in slices of this size. Each group sums at most FAN_IN slice replicas.
SLICE_VALUES = 32_768
FAN_IN = 16

# Replicas are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 2.0**48
_SLICE_KEY = ["name", "start", "shard"]
_REPLICA_SCHEMA = (
    "name string, start bigint, shard bigint, n_samples bigint, numbers array<float>"
)
_PARTIAL_SUM_SCHEMA = "name string, start bigint, shard bigint, total array<bigint>"

Arrays = dict[str, np.ndarray]

# Takes a shard ID, the shard's samples and the current parameters; returns the updated replica.
LocalTraining = Callable[[int, pa.RecordBatch, Arrays], Arrays]


@dataclass(frozen=True)
class Parameters:
    """Float32 vectors stored as slices: vector ``name``, ``start`` offset and ``numbers``."""

    slices: DataFrame

    def only(self, *names: str) -> "Parameters":
        return Parameters(self.slices.filter(is_in("name", names)))

    def fetch(self, name: str) -> np.ndarray:
        return _concat_slices(self.only(name).slices.toArrow())[name]


@dataclass(frozen=True)
class Shards:
    """Samples (key, ``label`` and inputs) partitioned by ``shard``.

    ``given`` holds the parameters sent to every shard.
    """

    samples: DataFrame
    key: Sequence[str]
    n_samples: int
    n_shards: int
    given: Parameters | None = None

    @classmethod
    @contextmanager
    def deal(
        cls,
        samples: DataFrame,
        key: Sequence[str],
        n_samples: int,
        n_values: int,
        at_least: int,
    ) -> Iterator["Shards"]:
        """Hash-partition samples by their unique key. ``n_values`` is the total input value count.

        Within the context, samples are cached with one partition per shard to avoid reshuffling.
        """
        required_shards = max(
            n_values / MAX_SHARD_VALUES, n_samples / MAX_SHARD_SAMPLES
        )
        n_shards = max(at_least, math.ceil(required_shards))
        shard_expr = f"pmod(hash({', '.join(map(identifier, key))}), {n_shards})"
        sharded_df = with_columns(
            samples.select(*key, "label", *input_columns(samples)), shard=shard_expr
        )
        with cached(sharded_df.repartitionById(n_shards, "shard")) as cached_df:
            # Spark only knows a cache's partitioning once it has been materialized.
            cached_df.count()
            yield cls(cached_df, key, n_samples, n_shards)

    def with_parameters(self, given: Parameters) -> "Shards":
        return replace(self, given=given)

    def apply(
        self, shard_fn: Callable[[int, pa.RecordBatch, Arrays], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard's ID, key-sorted samples and parameters."""
        sort_keys = [(column, "ascending") for column in self.key]

        def process_shard(
            shard_key: tuple, samples: pa.Table, slices: pa.Table | None
        ) -> pa.Table:
            if not samples.num_rows:
                return pa.table({})
            sorted_samples = pa.concat_batches(samples.sort_by(sort_keys).to_batches())
            return shard_fn(
                shard_key[0].as_py(),
                sorted_samples,
                _concat_slices(slices) if slices else {},
            )

        grouped_samples = self.samples.groupBy("shard")
        if self.given is None:
            return grouped_samples.applyInArrow(
                lambda shard_key, rows: process_shard(shard_key, rows, None), schema
            )
        replicas_df = with_columns(
            self.given.slices, shard=f"explode(sequence(0, {self.n_shards - 1}))"
        )
        grouped_replicas = replicas_df.repartitionById(self.n_shards, "shard").groupBy(
            "shard"
        )
        return grouped_samples.cogroup(grouped_replicas).applyInArrow(
            process_shard, schema
        )

    def mix(self, train_fn: LocalTraining) -> Parameters:
        """Train on every shard and materialize the parameter average, weighted by shard size."""
        scale_per_sample = _FIXED_POINT_SCALE / self.n_samples
        slice_size = SLICE_VALUES

        def train_shard(shard: int, samples: pa.RecordBatch, given: Arrays) -> pa.Table:
            return pa.Table.from_batches(
                pa.record_batch(
                    {
                        "name": [name],
                        "start": [start],
                        "shard": [shard],
                        "n_samples": [samples.num_rows],
                        "numbers": from_matrix(
                            vector[None, start : start + slice_size]
                        ),
                    }
                )
                for name, vector in train_fn(shard, samples, given).items()
                for start in range(0, len(vector), slice_size)
            )

        def to_weighted_fixed_point(replicas: pa.Table) -> np.ndarray:
            shard_scales = scale_per_sample * replicas["n_samples"].to_numpy()
            return np.rint(
                to_matrix(replicas["numbers"]) * shard_scales[:, None]
            ).astype(np.int64)

        totals_df = _sum_shard_groups(
            self.apply(train_shard, _REPLICA_SCHEMA), to_weighted_fixed_point
        )
        n_merged = FAN_IN
        while n_merged < self.n_shards:
            totals_df = _sum_shard_groups(
                totals_df, lambda partial_sums: to_matrix(partial_sums["total"])
            )
            n_merged *= FAN_IN
        mean_expr = f"transform(total, parts -> float(parts / {_FIXED_POINT_SCALE!r}D)) AS numbers"
        return Parameters(materialize(totals_df.selectExpr("name", "start", mean_expr)))


def _sum_shard_groups(
    slices_df: DataFrame, to_fixed_point: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Run one level of tree aggregation, summing each slice over groups of ``FAN_IN`` shards.

    Each group becomes a single shard in the output.
    """

    def sum_group(group: pa.Table) -> pa.Table:
        total = from_matrix(to_fixed_point(group).sum(axis=0, keepdims=True))
        return group.select(_SLICE_KEY).slice(0, 1).append_column("total", total)

    regrouped_df = with_columns(slices_df, shard=f"shard div {FAN_IN}")
    return regrouped_df.groupBy(*_SLICE_KEY).applyInArrow(
        sum_group, _PARTIAL_SUM_SCHEMA
    )


def _concat_slices(slices: pa.Table) -> Arrays:
    slices_by_name: dict[str, list[np.ndarray]] = {}
    for row in np.argsort(slices["start"].to_numpy()).tolist():
        values = slices["numbers"][row].values.to_numpy()
        slices_by_name.setdefault(slices["name"][row].as_py(), []).append(values)
    return {name: np.concatenate(values) for name, values in slices_by_name.items()}
