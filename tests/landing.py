"""Helpers for writing batches of feed rows to a landing zone in streaming tests."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tickertone.sources.dataset import TABLES, Dataset
from tickertone.sources.readers import stream_parquet

START = datetime(2023, 11, 28, 15, 0)


@dataclass(frozen=True)
class LandingZone(Dataset):
    """A dataset whose streams read from separate landing directories that tests write to."""

    root: Path

    @property
    def output(self) -> str:
        return str(self.root / "output")

    def land(self, name: str, rows: pa.Table | list[dict]) -> None:
        if isinstance(rows, list):
            rows = pa.Table.from_pylist(rows, pq.read_table(self.path(name)).schema)
        (self.root / name).mkdir(exist_ok=True)
        pq.write_table(rows, self.root / name / f"{uuid.uuid4().hex}.parquet")

    def land_random_half(self, name: str, split_index: int) -> None:
        rows = pq.read_table(self.path(name))
        shuffled_indices = np.random.default_rng(0).permutation(rows.num_rows)
        self.land(name, rows.take(np.array_split(shuffled_indices, 2)[split_index]))

    def stream(self, name: str, spread: bool = False):
        return stream_parquet(
            self.spark, str(self.root / name), TABLES[name], files_per_batch=1
        )

    def run(self, job: Callable, *inputs, **options) -> None:
        job(
            *inputs, self.output, f"{self.root}/checkpoint", None, **options
        ).awaitTermination()


def make_status(
    post_id: int, minute: float, text: str = "good fund #a", late_by: int = 0
) -> dict:
    created_at = (START + timedelta(minutes=minute)).replace(tzinfo=UTC)
    return {
        "post_id": post_id,
        "user_id": 1,
        "created_at": created_at,
        "received_at": created_at + timedelta(minutes=late_by),
        "text": text,
        "lang": "en",
    }
