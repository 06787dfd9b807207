"""Small files in the shared storage, through Hadoop's file systems, so that any store that Spark reads will do."""

from __future__ import annotations

import re
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def arrow_uri(path: str) -> str:
    """The path as pyarrow's file systems name it, for tasks that write files themselves."""
    if "://" not in path:
        return "file://" + quote(path.removeprefix("file:"))
    return re.sub("^s3[an]://", "s3://", path)


def exists(spark: SparkSession, path: str) -> bool:
    at, store = _located(spark, path)
    return store.exists(at)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in a folder; none if it doesn't exist."""
    at, store = _located(spark, folder)
    return [entry.getPath().getName() for entry in store.listStatus(at)] if store.exists(at) else []


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Name and modification time in milliseconds of the files without a byte; of all others only the size is asked for."""
    at, store = _located(spark, folder)
    empty = [entry for entry in store.listStatus(at) if entry.getLen() == 0]
    return [(entry.getPath().getName(), entry.getModificationTime()) for entry in empty
            if entry.isFile() and not entry.getPath().getName().startswith(("_", "."))]


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; False if there is one already, which is left as it is."""
    at, store = _located(spark, path)
    try:
        out = store.create(at, False)
    except Py4JJavaError as failed:
        if "FileAlreadyExists" in failed.java_exception.getClass().getName() or store.exists(at):
            return False
        raise
    out.write(text.encode())
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    at, store = _located(spark, path)
    source = store.open(at)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()
