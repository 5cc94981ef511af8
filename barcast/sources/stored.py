"""Merge-on-read Parquet tables that support overwrite, append and upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.bounds import to_year_month, collect_distinct_months, spans
from barcast.operators.latest import get_latest_rows
from barcast.sources import files
from barcast.sources.parquet import create_parquet_writer
from barcast.sources.schemas import TableSpec
from barcast.sources.scratch import create_local_df
from barcast.sources.versions import VersionedFolder

# Compact only when the deltas reach this fraction of the snapshot size, or are numerous enough to
# slow down file listing. This way small merges into a large table rarely trigger a rewrite.
COMPACTION_RATIO = 0.25
MAX_CHANGES = 1_000

MONTH_COLUMN = "year_month"


class StoredTable:
    """A table stored as its latest snapshot plus subsequent deltas.

    A merge writes only a delta, so its cost is independent of table size; reads apply the deltas
    by key. A table without keys is append-only. Writes are versioned and atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: TableSpec,
        sort_by: Sequence[str] = (),
        check_every: int = 16,
    ):
        """
        Args:
            sort_by: Columns to sort each file by, so that filters on them can skip Parquet pages.
            check_every: Number of merges between compaction checks.
        """
        self._spark = spark
        self._table = table
        self._sort_by = sort_by
        self._check_every = check_every
        self._folder = f"{folder}/{table.name}"
        self._snapshots = VersionedFolder(spark, f"{self._folder}/snapshots")

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.parts(), default=-1)

    def exists(self) -> bool:
        """Return whether a snapshot has been committed, even an empty one."""
        return bool(self._snapshots.published())

    def parts(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and then its deltas, keyed by version."""
        snapshots = self._snapshots.published()
        if not snapshots:
            return {}
        base_version = max(snapshots)
        return {base_version: snapshots[base_version]} | self._changes(
            base_version
        ).published()

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``months`` for a date-partitioned table.

        The result is isolated from later writes.
        """
        version_paths = self.parts()
        if not version_paths:
            return create_local_df(self._spark, [], self._table.ddl)
        snapshot_path, *delta_paths = version_paths.values()
        snapshot_df = self._snapshot(snapshot_path, months)
        if not delta_paths:
            return snapshot_df.drop(MONTH_COLUMN)
        keys = list(self._table.keys)
        delta_df = self._changed_rows(delta_paths, months)
        unchanged_df = self._untouched(snapshot_df, delta_df) if keys else snapshot_df
        if keys and len(delta_paths) > 1:
            delta_df = get_latest_rows(delta_df, keys, ["_version"])
        upserts_df = delta_df.filter("NOT _deleted").select(*self._table.columns)
        return upserts_df.unionByName(unchanged_df.drop(MONTH_COLUMN))

    def read_with_superseded(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, including superseded versions not yet removed by compaction.

        This is a plain scan, which makes it a cheap way to read columns that merges never change.
        """
        paths = list(self.parts().values())
        if len(paths) < 2:
            return self.read(months)
        delta_df = self._changed_rows(paths[1:], months).select(*self._table.columns)
        return delta_df.unionByName(self._snapshot(paths[0], months).drop(MONTH_COLUMN))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self._write(
            self._snapshots, self.version() + 1, rows.select(*self._table.columns)
        )
        return self.read()

    def merge(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key), deleting instead those that match ``delete_where``.

        This is a no-op if the table is already at or past ``version``.
        """
        version_paths = self.parts()
        current_version = max(version_paths, default=-1)
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return
        is_deleted = F.lit(False) if delete_where is None else delete_where
        rows = rows.select(*self._table.columns, is_deleted.alias("_deleted"))
        if not version_paths:
            self._write(
                self._snapshots, version, rows.filter("NOT _deleted").drop("_deleted")
            )
            return
        delta_df = rows.withColumn("_version", F.lit(version).cast("bigint"))
        self._write(self._changes(min(version_paths)), version, delta_df)
        if len(version_paths) % self._check_every == 0:
            snapshot_size, *delta_sizes = (
                files.size(self._spark, path) for path in self.parts().values()
            )
            if (
                sum(delta_sizes) >= COMPACTION_RATIO * snapshot_size
                or len(delta_sizes) >= MAX_CHANGES
            ):
                self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot, so that reads have no deltas to apply."""
        version_paths = self.parts()
        if len(version_paths) > 1:
            self._write(self._snapshots, max(version_paths), self.read())

    def _changes(self, base_version: int) -> VersionedFolder:
        return VersionedFolder(
            self._spark, f"{self._folder}/changes/since-{base_version}"
        )

    def _snapshot(self, path: str, months: Sequence[int] | None) -> DataFrame:
        ddl = (
            f"{self._table.ddl}, {MONTH_COLUMN} int"
            if self._table.dated_by
            else self._table.ddl
        )
        df = self._spark.read.schema(ddl).parquet(path)
        return df if months is None else df.filter(F.col(MONTH_COLUMN).isin(*months))

    def _changed_rows(
        self, paths: Sequence[str], months: Sequence[int] | None
    ) -> DataFrame:
        ddl = f"{self._table.ddl}, _deleted boolean, _version bigint"
        df = self._spark.read.schema(ddl).parquet(*paths)
        if months is None:
            return df
        return df.filter(to_year_month(self._table.dated_by).isin(*months))

    def _untouched(self, snapshot_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return snapshot rows with no matching delta key; unaffected months skip the anti join."""
        keys = list(self._table.keys)
        if not self._table.dated_by:
            return snapshot_df.join(delta_df, keys, "left_anti")
        [in_date_range] = spans(delta_df, self._table.dated_by)
        is_candidate = (
            F.col(MONTH_COLUMN).isin(
                *collect_distinct_months(delta_df, self._table.dated_by)
            )
            & in_date_range
        )
        unmatched_df = snapshot_df.filter(is_candidate).join(
            delta_df, keys, "left_anti"
        )
        return snapshot_df.filter(~F.coalesce(is_candidate, F.lit(False))).unionByName(
            unmatched_df
        )

    def _write(self, target: VersionedFolder, number: int, rows: DataFrame) -> None:
        partition_columns = []
        if self._table.dated_by and target is self._snapshots:
            # Rebalance to write one file per small month and split large months across tasks.
            with_month_df = rows.withColumn(
                MONTH_COLUMN, to_year_month(self._table.dated_by)
            )
            rows = with_month_df.hint("rebalance", MONTH_COLUMN)
            partition_columns = [MONTH_COLUMN]
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self._sort_by)
        with target.publish(number) as path:
            create_parquet_writer(rows).save(path, partitionBy=partition_columns)
