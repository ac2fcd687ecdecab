"""Sort-based exact deduplication.

Normalised texts are range partitioned on sampled boundaries, and Spark's external sort orders each
partition by the full text. Consecutive byte-identical texts form a run, with the row to keep sorted
first.

The partition key consists of a text prefix, a digest, the document id and the input partition id.
This keeps the sample small regardless of text length, and prevents skew from common prefixes or
large duplicate groups, even when ids are repeated or null. A group that spans several partitions
lies at their boundaries, and these boundary runs are merged afterwards, again by full text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    struct,
)

from tickertone.llm.texts import limit_batch_size, whole_text
from tickertone.workspace import write_intermediate

BLANKS = " \t\n\x0b\x0c\r"

_RANGE_BOUNDARY_BYTES = 24


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: str = BLANKS, prefer_longest: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after removing ``ignored_chars``, so null, empty and blank
    texts form one group. Exactly one row per group is marked ``kept``, even among identical rows:
    the one with the most characters (if ``prefer_longest`` is set), then the smallest id, nulls
    last. ``keep_id`` is that row's id, and ``text_sha256`` is the digest of the normalised text.
    Empty input returns no rows.
    """
    limit_batch_size(docs.sparkSession)
    sorted_df = sort_by_content(docs, ignored_chars, prefer_longest)
    schema = sorted_df.schema.toNullable()
    schema.add("run", "long").add("keep_id", schema["doc_id"].dataType).add(
        "group_size", "long"
    )
    labelled_df = write_intermediate(sorted_df.mapInArrow(_label_runs, schema))
    # Small enough to broadcast: each partition has at most two boundary runs.
    boundary_runs_df = broadcast(
        _merge_boundary_runs(labelled_df.filter("content IS NOT NULL"))
    )
    return (
        labelled_df.filter("content IS NULL")
        .join(boundary_runs_df, "run", "left")
        .selectExpr(
            "doc_id",
            "if(total IS NULL, keep_id, best.doc_id) AS keep_id",
            "nvl(total, group_size) AS group_size",
            "position = nvl(best.run, run) AS kept",
            "lower(hex(substring(place, -32))) AS text_sha256",
        )
    )


def sort_by_content(
    docs: DataFrame, ignored_chars: str = BLANKS, prefer_longest: bool = True
) -> DataFrame:
    """Split rows into balanced range partitions, each sorted by normalised ``content``."""
    content = whole_text()
    for character in ignored_chars:
        content = replace(content, lit(character))
    priority = -length(whole_text()) if prefer_longest else lit(0)
    key_expr = f"concat(substring(content, 1, {_RANGE_BOUNDARY_BYTES}), unhex(sha2(content, 256)))"
    return (
        docs.select(
            content.cast("binary").alias("content"),
            priority.alias("priority"),
            "doc_id",
        )
        .withColumns({"place": expr(key_expr), "origin": spark_partition_id()})
        .repartitionByRange("place", "doc_id", "origin")
        .drop("origin")
        .sortWithinPartitions("content", "priority", asc_nulls_last("doc_id"))
        .withColumn("position", monotonically_increasing_id())
    )


def _label_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each row of a sorted partition with its ``run``, ``keep_id`` and ``group_size``.

    Yields every row with null content, then the first row of each boundary run with its content.
    """
    boundary_runs: list[pa.RecordBatch] = []
    for rows, first_rows in _iter_complete_runs(batches):
        run_ids = first_rows["position"].to_numpy()
        sizes = np.diff(run_ids, append=run_ids[0] + len(rows))
        labels = pa.record_batch(
            {"run": run_ids, "keep_id": first_rows["doc_id"], "group_size": sizes}
        )
        yield _concat_columns(
            rows, labels.take(np.repeat(np.arange(len(run_ids)), sizes))
        )
        candidates = pa.concat_batches(
            [*boundary_runs, _concat_columns(first_rows, labels)]
        )
        boundary_keys = pa.array(pc.min_max(candidates["place"]).values())
        boundary_runs = [
            candidates.filter(pc.is_in(candidates["place"], boundary_keys))
        ]
    yield from boundary_runs


def _iter_complete_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield complete runs as (all rows with null content, each run's first row with content).

    Only the open run is buffered between batches: one copy of its text, plus its rows in this
    partition without their content.
    """
    buffered: list[pa.RecordBatch] = []
    open_run: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        content = batch["content"]
        continues_run = bool(open_run) and content[0].equals(open_run[0]["content"][0])
        starts_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        first_rows = pa.concat_batches(
            [*open_run, batch.filter(np.append(not continues_run, starts_run))]
        )
        buffered.append(
            batch.set_column(0, "content", pa.nulls(len(batch), content.type))
        )
        open_run = [first_rows.take([len(first_rows) - 1])]
        if (
            n_complete_rows := first_rows["position"][-1].as_py()
            - first_rows["position"][0].as_py()
        ):
            pending_rows = pa.concat_batches(buffered)
            buffered = [pending_rows[n_complete_rows:]]
            yield pending_rows[:n_complete_rows], first_rows[:-1]
    if buffered:
        yield pa.concat_batches(buffered), open_run[0]


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, left.column_names + right.column_names
    )


def _merge_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Return each boundary ``run`` with its group's size (``total``) and row to keep (``best``)."""
    content_window = Window.partitionBy("content")
    best_row = F.min(struct("priority", isnull("doc_id"), "doc_id", "run"))
    return boundary_runs.select(
        "run",
        F.sum("group_size").over(content_window).alias("total"),
        best_row.over(content_window).alias("best"),
    )
