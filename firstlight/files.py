"""File utilities for any Hadoop-compatible file system that Spark can resolve."""

import json
import re
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the folder {folder}")
    return folder


def find(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List paths matching ``pattern``, relative to ``folder``. Empty if ``folder`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write a small JSON object, such as a report, without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(content)}\n".encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by ``write_json``. Return None if it is missing or incomplete."""
    text = read_text(spark, path) if exists(spark, path) else ""
    return json.loads(text) if text.endswith("\n") else None


class ManagedDirectories:
    """Generates and tracks unique directory names. The library deletes only these directories."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._names: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}{uuid4().hex[:12]}"
        self._names.add(name)
        return name

    def discard(self, folder: str) -> None:
        """Delete ``folder`` only if this instance generated its name."""
        if folder.rpartition("/")[2] in self._names:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
