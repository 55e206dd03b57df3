"""Crash-safe commit protocol for partial table updates, preventing lost or duplicate rows.

Spark first writes the new files to a staging directory. A manifest of file moves is then saved and
applied. The table is unchanged until the manifest exists; after that, the next reader or writer can
complete the commit. Replaced files are moved to the staging directory.
"""

import json
import uuid
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tapelake.sources import filesystem

_PENDING_MOVES_NAME = "_PENDING_MOVES"


def publish(
    spark: SparkSession,
    table_dir: str,
    staging_dir: str,
    target_dir: str,
    overwrite_dirs: Sequence[str] | None,
) -> None:
    """Move data files from `staging_dir` to `target_dir`, both relative to `table_dir`.

    If `overwrite_dirs` is None, the files are appended. Otherwise, the partition directories it
    lists and any that receive new files are overwritten.
    """
    staged_files = filesystem.data_files(spark, f"{table_dir}/{staging_dir}")
    moves = [(f"{staging_dir}/{file}", f"{target_dir}/{file}") for file in staged_files]
    if overwrite_dirs is not None:
        partitions = sorted(
            {*overwrite_dirs, *(file.rpartition("/")[0] for file in staged_files)}
        )
        paths = [f"{table_dir}/{target_dir}/{partition}" for partition in partitions]
        file_listings = filesystem.map_concurrently(
            partial(filesystem.data_files, spark), paths
        )
        for partition, old_files in zip(partitions, file_listings):
            moves += [
                (
                    f"{target_dir}/{partition}/{file}",
                    f"{staging_dir}/{partition}/{file}",
                )
                for file in old_files
            ]
    manifest_path = f"{staging_dir}/_MOVES"
    pending_path = f"{_PENDING_MOVES_NAME}/{uuid.uuid4().hex}"
    filesystem.write_bytes(
        spark,
        f"{table_dir}/{manifest_path}",
        json.dumps([moves, manifest_path]).encode(),
    )
    filesystem.move(
        spark, f"{table_dir}/{manifest_path}", f"{table_dir}/{pending_path}"
    )
    _apply_moves(spark, table_dir, pending_path, moves, manifest_path)


def finish(spark: SparkSession, table_dir: str) -> None:
    """Complete any pending commits. The original writer may be applying them concurrently."""
    for name in filesystem.list_names(spark, f"{table_dir}/{_PENDING_MOVES_NAME}"):
        pending_path = f"{_PENDING_MOVES_NAME}/{name}"
        try:
            manifest_bytes = filesystem.read_bytes(spark, f"{table_dir}/{pending_path}")
        except Py4JJavaError:
            if filesystem.exists(spark, f"{table_dir}/{pending_path}"):
                raise
        else:
            _apply_moves(spark, table_dir, pending_path, *json.loads(manifest_bytes))


def _apply_moves(
    spark: SparkSession,
    table_dir: str,
    pending_path: str,
    moves: list,
    manifest_path: str,
) -> None:
    def move_file(paths: Sequence[str]) -> None:
        filesystem.move(spark, *(f"{table_dir}/{path}" for path in paths))

    filesystem.map_concurrently(move_file, moves)
    move_file([pending_path, manifest_path])
