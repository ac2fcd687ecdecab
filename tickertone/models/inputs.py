"""Model inputs within a task. Sparse inputs are densified one mini-batch at a time.

Samples store their inputs in the array ``x``. Sparse samples store only the values that are
present, with their zero-based indices in ascending order in ``x_at``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertone.models.arrays import to_matrix


def input_columns(samples: DataFrame) -> list[str]:
    return ["x", "x_at"] if "x_at" in samples.columns else ["x"]


def input_arrays(samples: pa.RecordBatch) -> list[pa.Array]:
    return [samples[name] for name in ("x", "x_at") if name in samples.column_names]


@dataclass(frozen=True)
class Inputs:
    width: int
    values: pa.Array
    places: pa.Array | None = None

    def __len__(self) -> int:
        return len(self.values)

    def dense(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as a dense matrix, filling missing entries with 0."""
        values = self.values.take(row_indices)
        if self.places is None:
            return to_matrix(values)
        matrix = np.zeros((len(row_indices), self.width))
        col_indices = self.places.take(row_indices).flatten().to_numpy()
        matrix[pc.list_parent_indices(values).to_numpy(), col_indices] = (
            values.flatten().to_numpy()
        )
        return matrix
