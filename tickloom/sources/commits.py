"""A versioned commit log that tracks a table's current data directories."""

import logging
import uuid

from pyspark.sql import SparkSession

from tickloom.session import IntSetting
from tickloom.sources import filesystem

logger = logging.getLogger(__name__)

# Readers must finish within this many commits, or the directories they read may be deleted.
RETAINED_VERSIONS = IntSetting("spark.tickloom.keptVersions", 10)


class CommitLog:
    """Track the latest commit under ``path``: its ``number``, ``writes`` and job ``progress``.

    Commits are listed once, at initialization. A long-running writer expires its own commits and
    data directories once they are ``RETAINED_VERSIONS`` versions old. Pre-existing commits and
    directories are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = f"{path.rstrip('/')}/commits"
        self.data = f"{path.rstrip('/')}/data"
        latest = {"number": 0, "writes": {}, "progress": {}}
        if commit_files := filesystem.list_names(spark, self._commits):
            latest = filesystem.read_json(spark, f"{self._commits}/{commit_files[-1]}")
        self.number = latest["number"]
        self.writes = latest["writes"]
        self.progress = latest["progress"]
        self._own_writes: set[str] = set()
        self._own_commits: dict[int, set[str]] = {}

    def new_write(self) -> str:
        """Register and return a unique directory name for a new write under :attr:`data`."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        self._own_writes.add(write_dir)
        return write_dir

    def publish(self, writes: dict[str, str], progress: dict | None = None) -> None:
        """Commit a new mapping of table partitions to data directories and update job progress."""
        if self.number and not filesystem.exists(self._spark, self._file(self.number)):
            raise FileExistsError(f"another writer has moved {self._commits} on")
        version = self.number + 1
        progress = self.progress | (progress or {})
        commit = {"number": version, "writes": writes, "progress": progress}
        filesystem.publish_json(self._spark, self._file(version), commit)
        self.number, self.writes, self.progress = version, writes, progress
        logger.info("published %s", self._file(version))
        self._own_commits[version] = set(writes.values())
        self._expire()

    def _file(self, version: int) -> str:
        return f"{self._commits}/{version:010d}.json"

    def _expire(self) -> None:
        for version in list(self._own_commits)[
            : -max(RETAINED_VERSIONS.get(self._spark), 1)
        ]:
            filesystem.remove(self._spark, self._file(version))
            del self._own_commits[version]
        for write_dir in self._own_writes.difference(*self._own_commits.values()):
            filesystem.remove(self._spark, f"{self.data}/{write_dir}")
            self._own_writes.remove(write_dir)
