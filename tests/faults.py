"""Test helpers for injecting faults and tracking rewritten partitions."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from tapelake.sources import filesystem
from tapelake.sources.lake import Lake
from tapelake.sources.tables import Table


def crash_while_publishing(moves_before_crash: int):
    """Simulate a crash after the given number of staged file moves. The first move saves the manifest."""
    original_move = filesystem.move
    call_counter = count()

    def failing_move(spark, source: str, target: str) -> None:
        if "/changes/" in source + target and next(call_counter) >= moves_before_crash:
            raise OSError("the application died while it was publishing")
        original_move(spark, source, target)

    return patch.object(filesystem, "move", failing_move)


@contextmanager
def rewritten_partitions(lake: Lake, table: Table):
    """Yield a set that is populated on exit with the partitions whose files changed."""

    def list_parquet_files() -> set[Path]:
        return set(Path(lake.folder(table)).rglob("*.parquet"))

    files_before = list_parquet_files()
    partitions = set()
    yield partitions
    partitions.update(
        file.parent.name.partition("=")[2]
        for file in files_before ^ list_parquet_files()
    )
