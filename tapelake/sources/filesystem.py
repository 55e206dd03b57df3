"""Minimal file system utilities for the lake, supporting any Hadoop-compatible URI."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

T = TypeVar("T")

_CONCURRENT_REQUESTS = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def map_concurrently(func: Callable[..., T], items: Iterable) -> list[T]:
    """Apply `func` to each item in a thread pool, since small storage requests are I/O-bound."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under `parent` and delete only that directory on exit."""
    folder = f"{parent}/tapelake-working-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and host that Spark reports."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the relative path of each file Spark would read under `folder` to its size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.isFile(hadoop_path):
        return {"": fs.getFileStatus(hadoop_path).getLen()}
    pending_dirs = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    sizes = {}
    while pending_dirs:
        prefix, parent = pending_dirs.pop()
        for status in fs.listStatus(parent):
            path = status.getPath()
            if (name := path.getName()).startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending_dirs.append((f"{prefix}{name}/", path))
            else:
                sizes[prefix + name] = status.getLen()
    return dict(sorted(sizes.items()))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file, or the first `limit` bytes of any file, decompressing by extension."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker directory. This is idempotent and thread-safe."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}.")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file idempotently. `target` must be unique to this source file.

    Object stores rename by copying and then deleting, so a crash can leave both files. In that
    case the leftover source is moved to a hidden name.
    """
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        if not fs.exists(source_path):
            return
        _, target_path = _resolve_hadoop_path(
            spark, f"{target.rpartition('/')[0]}/_spare-{uuid.uuid4().hex}"
        )
    fs.mkdirs(target_path.getParent())
    try:
        if not fs.rename(source_path, target_path):
            raise OSError(f"Cannot move {source} to {target}.")
    except (OSError, Py4JJavaError):
        if exists(spark, source) or not exists(spark, target):
            raise
