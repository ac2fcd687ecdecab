"""Append and upsert support for plain Parquet tables, readable with ``spark.read.parquet``.

Parquet has no ``MERGE``, so tables are partitioned and an upsert rewrites only the affected
partitions. Other partitions aren't even listed, so cost scales with the batch, not the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sql import identifier
from tickertone.functions.times import utc_date
from tickertone.operators.rows import upsert_rows
from tickertone.schemas import Schema, ddl, sql_type
from tickertone.sources.files import HadoopFileSystem
from tickertone.sources.staging import BatchId, OutputFolder
from tickertone.workspace import cached

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A partition column's name, data type, and the SQL expression that computes it."""

    column: str
    kind: str
    value: str

    @property
    def folder_name(self) -> str:
        return (
            f"concat('{self.column}=', nvl(string({self.value}), '{_NULL_PARTITION}'))"
        )


def partition_by_date(column: str) -> Partitioning:
    """Partition by an existing date column."""
    return Partitioning(column, "date", column)


def partition_by_utc_date(timestamp_column: str, column: str = "day") -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(column, "date", utc_date(timestamp_column))


def partition_by_id_range(
    id_column: str, min_bits: int = 20, leading_bits: int = 10
) -> Partitioning:
    """Partition by ranges of at least ``2 ** min_bits`` IDs, so new IDs land in few partitions.

    Only an ID's leading bits determine its range, so ranges widen as IDs grow. This avoids one
    partition per ID when IDs are sparse, as timestamp-based IDs are.
    """
    bit_length = f"length(bin(if({id_column} < 0, ~{id_column}, {id_column})))"
    shift = f"greatest({min_bits}, {bit_length} - {leading_bits})"
    return Partitioning(
        "id_range", "bigint", f"(bigint({id_column}) >> {shift}) << {shift}"
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique key (required for upserts), and partitioning.

    Key columns must be non-null, and rows with the same key must map to the same partition.
    """

    schema: Schema
    key: Sequence[str] = ()
    partitioning: Partitioning | None = None


class Table(OutputFolder):
    """A single-writer Parquet table. Writes for an already committed ``batch`` are skipped."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path)
        self.spark, self.spec = spark, spec
        prefix = f"{spec.partitioning.column}=" if spec.partitioning else "part-"
        if unexpected := [
            name for name in self.entries() if not name.startswith(prefix)
        ]:
            raise ValueError(
                f"{path} holds something other than this table: {unexpected[0]}"
            )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions ``df`` maps to, existing or not, or all files if unpartitioned."""
        if not self.spec.partitioning:
            return self.entries()
        names = df.selectExpr(self.spec.partitioning.folder_name).distinct()
        return sorted(name for (name,) in names.collect())

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            return read_table(self.spark, self.path, self.spec)
        paths = [f"{self.path}/{name}" for name in self.stored(partitions)]
        return _scan(self.spark, self.path, paths, self.spec)

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return self.read([] if self.is_empty() else self.partitions_of(df))

    def lookup(self, keys_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Semi-join the relevant partitions with ``keys_df``, by default on the table key."""
        on = list(on or self.spec.key)
        return self.beside(keys_df).join(keys_df.select(*on), on, "left_semi")

    def missing(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return rows of ``df`` whose ``on`` values have no match in the partitions it maps to."""
        if self.is_empty():
            return df
        return df.join(self.beside(df).select(*on).distinct(), list(on), "left_anti")

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        self.replace([], df, batch)

    def append_and_count(self, df: DataFrame, batch: BatchId) -> int:
        """Append ``df`` and return its row count, read from the new files' Parquet footers."""

        def write_and_count(staging_dir: str) -> int:
            self._write(df, staging_dir)
            return _scan(self.spark, staging_dir, [staging_dir], self.spec).count()

        return (
            df.count()
            if self.has_batch(batch)
            else self.change(write_and_count, batch=batch)
        )

    def insert_missing(self, df: DataFrame, on: Sequence[str]) -> None:
        self.append(self.missing(df, on))

    def replace(
        self, partitions: Sequence[str], df: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Replace the contents of the given partitions with ``df``."""
        if not self.has_batch(batch):
            self.change(
                lambda staging_dir: self._write(df, staging_dir), partitions, batch
            )

    def overwrite(self, df: DataFrame, batch: BatchId | None = None) -> None:
        self.replace(self.entries(), df, batch)

    def upsert(
        self, df: DataFrame, batch: BatchId | None = None, delete: str = "false"
    ) -> None:
        """Insert or replace rows by key, or delete the key where ``delete`` is true.

        ``df`` must have unique keys. It is evaluated three times, so cache it if it is expensive.
        """
        if not self.spec.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by")
        if self.has_batch(batch):
            return
        if self.is_empty():
            self.append(df.filter(f"({delete}) IS NOT TRUE"), batch)
            return
        affected = self.partitions_of(df)
        self.replace(
            affected, upsert_rows(self.read(affected), df, self.spec.key, delete), batch
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Merge in uniquely keyed rows; ``combine`` reduces new and stored rows to one per key."""
        if self.is_empty():
            self.append(df, batch)
        elif not self.has_batch(batch):
            with cached(df.selectExpr(*map(identifier, self.spec.schema))) as new_df:
                affected = self.partitions_of(new_df)
                self.replace(
                    affected, combine(self.read(affected).unionByName(new_df)), batch
                )

    def _write(self, df: DataFrame, staging_dir: str) -> None:
        """Cast to the schema and write, rebalancing partitions to avoid small files and skew."""
        typed_df = df.selectExpr(
            *(
                f"CAST({identifier(name)} AS {sql_type(dtype)}) AS {identifier(name)}"
                for name, dtype in self.spec.schema.items()
            )
        )
        if not self.spec.partitioning:
            typed_df.write.parquet(staging_dir)
            return
        column, _, partition_expr = self.spec.partitioning
        if column not in self.spec.schema:
            typed_df = typed_df.selectExpr("*", f"{partition_expr} AS {column}")
        typed_df.hint("rebalance", column).write.parquet(
            staging_dir, partitionBy=column
        )


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table's declared columns. The result is empty if it hasn't been written yet."""
    return _scan(
        spark, path, [path] if HadoopFileSystem(spark, path).exists(path) else [], spec
    )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``df``, then read it back."""
    table = Table(df.sparkSession, path, TableSpec(dict(df.dtypes)))
    table.overwrite(df)
    return table.read()


def _scan(
    spark: SparkSession, root: str, paths: list[str], spec: TableSpec
) -> DataFrame:
    reader = spark.read.schema(ddl(spec.schema))
    df = (
        reader.option("basePath", root).parquet(*paths)
        if paths
        else reader.parquet().limit(0)
    )
    return df.selectExpr(*map(identifier, spec.schema))
