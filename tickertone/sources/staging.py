"""Crash-safe writes to an output directory: stage the data, then commit it by renaming.

Overwriting in place would delete the old rows before the new ones exist, so Spark writes to a new
directory under ``_staged``. Once that write completes, replaced entries move to ``_replaced`` and
the staged files or partition directories move into place. The next writer completes any interrupted
commit. Readers need no special handling, since Spark ignores names that start with an underscore.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tickertone.sources.files import HadoopFileSystem

Result = TypeVar("Result")


class BatchId(NamedTuple):
    """A writer name and monotonically increasing batch number, used to skip replayed batches."""

    writer: str
    number: int


class OutputFolder:
    """An output directory updated through staged commits. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)
        self.finish_interrupted()

    def entries(self) -> list[str]:
        """Return the names of the data files, or of the partition directories if partitioned."""
        return self._files.names(self.path)

    def is_empty(self) -> bool:
        return self._files.is_empty(self.path)

    def stored(self, entries: Sequence[str]) -> list[str]:
        """Return the subset of ``entries`` that exist, without listing the directory."""
        return sorted(
            name for name in set(entries) if self._files.exists(f"{self.path}/{name}")
        )

    def last_batches(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        writers = map(unquote, self._files.names(f"{self.path}/_last_batch"))
        return {writer: self._last_number(writer) for writer in writers}

    def has_batch(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return batch is not None and self._last_number(batch.writer) >= batch.number

    def change(
        self,
        write_fn: Callable[[str], Result],
        replacing: Sequence[str] = (),
        batch: BatchId | None = None,
    ) -> Result:
        """Call ``write_fn`` with a new staging directory and commit its output.

        Entries in ``replacing`` are replaced, and all other existing data is kept.
        """
        commit_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/_staged/{commit_id}"
        result = write_fn(staging_dir)
        replaced = self.stored(replacing)
        if replaced or not self._files.is_empty(staging_dir):
            self._files.write_text(
                f"{staging_dir}/_DRAFT", json.dumps([replaced, batch])
            )
            self._files.move(f"{staging_dir}/_DRAFT", f"{staging_dir}/_READY")
            self._move_in(commit_id, replaced, batch)
        self._files.remove(staging_dir)
        return result

    def finish_interrupted(self) -> None:
        for commit_id in self._files.names(f"{self.path}/_staged"):
            if self._files.exists(
                manifest_path := f"{self.path}/_staged/{commit_id}/_READY"
            ):
                self._move_in(
                    commit_id, *json.loads(self._files.read_text(manifest_path))
                )

    def _move_in(
        self, commit_id: str, replaced: list[str], batch: BatchId | None
    ) -> None:
        """Commit a staged write. Each step is idempotent, so an interrupted commit can resume."""
        fs = self._files
        staging_dir = f"{self.path}/_staged/{commit_id}"
        staged_entries = set(fs.names(staging_dir))
        replaced_entries = set(replaced)
        for entry in sorted(staged_entries | replaced_entries):
            target_path = f"{self.path}/{entry}"
            backup_path = f"{self.path}/_replaced/{commit_id}/{entry}"
            if entry in replaced_entries and not fs.exists(backup_path):
                fs.move(target_path, backup_path)
            if entry in staged_entries and not fs.exists(target_path):
                fs.move(f"{staging_dir}/{entry}", target_path)
            elif entry in staged_entries:
                for file_name in fs.names(f"{staging_dir}/{entry}"):
                    fs.move(
                        f"{staging_dir}/{entry}/{file_name}",
                        f"{target_path}/{file_name}",
                    )
        if batch:
            writer, batch_number = batch
            fs.set_marker(self._marker_folder(writer), str(batch_number))
        fs.move(f"{staging_dir}/_READY", f"{staging_dir}/_DONE")

    def _last_number(self, writer: str) -> int:
        return int(self._files.marker(self._marker_folder(writer)) or -1)

    def _marker_folder(self, writer: str) -> str:
        return f"{self.path}/_last_batch/{quote(writer, safe=' ')}"
