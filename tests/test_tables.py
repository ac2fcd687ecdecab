"""Test table upserts, idempotent and atomic writes, lookups and compaction."""

import itertools
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, create_df
from tickertone.jobs import compaction
from tickertone.jobs.compaction import compact_table
from tickertone.sources.files import HadoopFileSystem, resolve_filesystem, qualify_path
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_date,
    partition_by_id_range,
    save_table,
)

SCHEMA = {"id": "bigint", "value": "string", "day": "date"}
KEYED_SPEC = TableSpec(SCHEMA, key=("id",), partitioning=partition_by_date("day"))
UNKEYED_SPEC = TableSpec(SCHEMA, partitioning=partition_by_date("day"))
MONDAY = date(2023, 10, 2)
TUESDAY = date(2023, 10, 3)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def run_interrupted_write(write_fn, n_moves: int) -> bool:
    """Run a write, failing the next file move after ``n_moves`` moves. Return True if interrupted."""
    original_move = HadoopFileSystem.move
    counter = itertools.count()

    def move_or_raise(fs, source, target):
        if next(counter) == n_moves:
            raise InterruptedError
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "move", move_or_raise)
        try:
            write_fn()
        except InterruptedError:
            return True
    return False


def test_batch_write_does_not_list_unaffected_partitions(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path), KEYED_SPEC)
    table.upsert(rows((1, "a", MONDAY), (2, "b", TUESDAY)))
    monkeypatch.setattr(
        table, "entries", lambda: pytest.fail("the whole table was listed")
    )
    table.upsert(rows((2, "c", TUESDAY)))
    table.insert_missing(rows((2, "d", TUESDAY), (3, "e", None)), ["id"])
    table.merge(rows((3, "e", None)), lambda combined_df: combined_df.distinct())
    assert_rows_equal(
        table.read(), [(1, "a", MONDAY), (2, "c", TUESDAY), (3, "e", None)]
    )


def test_upserted_table_is_readable_as_plain_parquet(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), KEYED_SPEC)
    assert_rows_equal(table.read(), [])
    table.upsert(rows((1, "a", MONDAY), (2, "b", MONDAY), (3, "c", None)))
    changes_df = rows((2, None, MONDAY), (3, "gone", None), (4, "d", TUESDAY))
    table.upsert(changes_df, delete="value = 'gone'")
    table.upsert(rows((4, "e", TUESDAY)))
    expected = [(1, "a", MONDAY), (2, None, MONDAY), (4, "e", TUESDAY)]
    assert_rows_equal(spark.read.parquet(str(tmp_path)), expected)
    assert pq.read_table(tmp_path).num_rows == 3


def test_duplicate_batch_is_skipped(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), UNKEYED_SPEC)
    row = (1, "a", MONDAY)
    for batch in [
        ("feed", 0),
        ("feed", 0),
        ("feed", 1),
        ("feed", 0),
        ("other/feed", 0),
    ]:
        assert table.append_and_count(rows(row), BatchId(*batch)) == 1
    assert_rows_equal(table.read(), [row] * 3)
    assert table.last_batches() == {"feed": 1, "other/feed": 0}
    assert not list(tmp_path.glob("_staged/*"))


def test_write_is_atomic_when_interrupted_at_any_file_move(spark, tmp_path, rows):
    def make_records(version: int) -> list[tuple]:
        return [(1, str(version), MONDAY), (2, str(version), TUESDAY)]

    table = Table(spark, str(tmp_path), KEYED_SPEC)
    table.upsert(rows(*make_records(-1)))
    assert run_interrupted_write(
        lambda: table.upsert(rows(*make_records(0)), BatchId("feed", 0)), 0
    )
    assert_rows_equal(Table(spark, str(tmp_path), KEYED_SPEC).read(), make_records(-1))
    for n_moves in itertools.count(1):
        batch_id, updates_df = BatchId("feed", n_moves), rows(*make_records(n_moves))
        interrupted = run_interrupted_write(
            lambda: table.upsert(updates_df, batch_id), n_moves
        )
        reopened_table = Table(spark, str(tmp_path), KEYED_SPEC)
        assert reopened_table.has_batch(batch_id)
        assert_rows_equal(reopened_table.read(), make_records(n_moves))
        if not interrupted:
            break
    assert n_moves > 5


def test_lookup_prunes_date_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), KEYED_SPEC)
    table.upsert(rows((1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", TUESDAY)))
    table.upsert(rows((2, "newer", TUESDAY)))
    result_df = table.lookup(rows((2, "", TUESDAY), (9, "", TUESDAY)))
    assert_rows_equal(result_df, [(2, "newer", TUESDAY)])
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "day=2023-10-03"
    }


def test_id_range_partitions_widen_for_larger_ids(spark):
    range_start_by_id = {
        0: 0,
        2**20 - 1: 0,
        2**20: 2**20,
        -1: -(2**20),
        2**62 + 2**53 + 7: 2**62 + 2**53,
    }
    ids_df = create_df(spark, {"id": "bigint"}, zip(range_start_by_id))
    assert_rows_equal(
        ids_df.selectExpr("id", partition_by_id_range("id").value),
        range_start_by_id.items(),
    )


def test_compaction_preserves_rows_after_interruption_and_skips_compact_partitions(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), UNKEYED_SPEC)
    duplicate_row = (1, "a", None)
    other_row = (2, "b", TUESDAY)
    compact_table(spark, table.path)
    table.append(rows(duplicate_row, other_row, (3, "c", MONDAY)))
    table.append(rows(duplicate_row, (4, "d", MONDAY)))
    expected = table.read().collect()
    already_compact_files = {
        file for file in table.read().inputFiles() if "2023-10-03" in file
    }
    assert run_interrupted_write(lambda: compact_table(spark, table.path), 2)
    compact_table(spark, table.path)
    files = set(table.read().inputFiles())
    assert len(files) == 3 and already_compact_files < files
    assert_rows_equal(spark.read.parquet(table.path), expected)


def test_compaction_skips_large_files(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", 5000)
    table = Table(spark, str(tmp_path), UNKEYED_SPEC)
    large_df = spark.range(1000).selectExpr(
        "id", "sha(string(id)) value", f"DATE '{MONDAY}' day"
    )
    for _ in range(2):
        table.append(large_df.union(rows((1, "a", None))))
    compact_table(spark, table.path)
    file_counts_df = compaction.partition_sizes(spark, table.path).drop("n_bytes")
    assert_rows_equal(
        file_counts_df, [(f"day={MONDAY}", 2), ("day=__HIVE_DEFAULT_PARTITION__", 1)]
    )


def test_save_table_overwrites_rows_and_archives_old_files(tmp_path, rows):
    save_table(rows((1, "a", MONDAY)), str(tmp_path))
    assert_rows_equal(
        save_table(rows((2, "b", MONDAY)), str(tmp_path)), [(2, "b", MONDAY)]
    )
    assert list(tmp_path.glob("_replaced/*/*.parquet"))


def test_rejects_upsert_without_key_and_overwrite_of_non_table_files(
    spark, tmp_path, rows
):
    with pytest.raises(ValueError, match="no key"):
        Table(spark, str(tmp_path), UNKEYED_SPEC).upsert(rows())
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        save_table(rows(), str(tmp_path))


def test_path_without_scheme_is_qualified_with_default_filesystem(spark, tmp_path):
    assert (
        resolve_filesystem(qualify_path(spark, f"{tmp_path}/a b/{{date}}"))[1]
        == f"{tmp_path}/a b/{{date}}"
    )
    with pytest.raises(ValueError, match="no scheme"):
        resolve_filesystem(str(tmp_path))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./scratch", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://shared")
    try:
        assert qualify_path(spark, "/scratch/run") == "viewfs://shared/scratch/run"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
