"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists; is another writer running?")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Create a single-line JSON file atomically."""
    write_bytes(spark, path, json.dumps(record).encode() + b"\n")


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a file written by :func:`write_json_record`."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
