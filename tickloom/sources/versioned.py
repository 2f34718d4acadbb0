"""A Parquet table with atomic commits, for jobs that upsert or track progress.

Rewriting a Parquet directory in place loses rows if the job fails midway. Instead, each change is
written to a new directory and made visible by a single small commit file::

    data/write=<id>/trade_date=2024-07-01/part-*.parquet
    commits/0000000002.json      the current directory of each partition, and the job's progress

Concurrent writers are not supported. See :class:`~tickloom.sources.commits.CommitLog` for the
retention of old versions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.session import materialize
from tickloom.sources import filesystem
from tickloom.sources.commits import CommitLog
from tickloom.sources.files import filter_affected_partitions, write_table


class VersionedTable:
    """A snapshot of the table at ``path``, as of when this instance opened or last modified it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._log = CommitLog(spark, path)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._log.number > 0

    @property
    def progress(self) -> dict:
        """The job progress metadata committed with the current snapshot."""
        return self._log.progress

    @property
    def folders(self) -> list[str]:
        """The current snapshot's directories. Others under ``data`` are eligible for cleanup."""
        writes = self._log.writes.items()
        return [
            f"{self._log.data}/{write_dir}/{partition}"
            for partition, write_dir in writes
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        reader = self._spark.read.schema(self._schema)
        if self.folders:
            reader = reader.option("basePath", self._log.data)
        return reader.parquet(*self.folders).select(self._schema.names)

    def replace(self, df: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._log.publish(self._write(df), progress)

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> None:
        """Merge ``changes``, which must have one row per key, into the affected partitions.

        ``merge`` receives the union of those partitions' existing rows and the changes, and must
        return one row per key.
        """
        if self.folders:
            changes = materialize(changes)
            if not progress and changes.isEmpty():
                return
            existing = self.read()
            if self._partition_by:
                existing = filter_affected_partitions(
                    existing, changes, self._partition_by
                )
            changes = merge(existing.unionByName(changes))
        self._log.publish(self._log.writes | self._write(changes), progress)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write to a new directory and map each written partition to that directory's name."""
        write_dir = self._log.new_write()
        path = f"{self._log.data}/{write_dir}"
        df = df.select(self._schema.names)
        if not self._partition_by:
            write_table(df, path)
            return {"": write_dir}
        write_table(df, path, partition_by=[self._partition_by])
        return dict.fromkeys(filesystem.list_names(self._spark, path), write_dir)
