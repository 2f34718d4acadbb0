"""Directory listing and metadata file helpers using Spark's Hadoop FileSystem."""

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, fs_path = _locate(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, fs_path = _locate(spark, path)
    return fs.isFile(fs_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, fs_path = _locate(spark, folder)
    if not fs.exists(fs_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(fs_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a JSON metadata file."""
    fs, fs_path = _locate(spark, path)
    stream = fs.open(fs_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def publish_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a JSON metadata file at ``path``, which must not already exist."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, fs_path = _locate(spark, temp_path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only for paths the caller created in the current run."""
    fs, fs_path = _locate(spark, path)
    fs.delete(fs_path, True)
