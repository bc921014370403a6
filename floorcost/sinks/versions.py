"""Versioned output directories that become visible only once committed."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from floorcost import files

COMMIT_MARKER = "_COMMITTED"

log = logging.getLogger(__name__)


def version_number(version_dir: str) -> int:
    return int(re.search(r"\d+", posixpath.basename(version_dir))[0])


class Versions:
    """Manages version directories such as ``PATH/version=00000001[-TAG]``. Assumes a single writer.

    Each write goes to a new directory and commits by adding an empty marker file. An interrupted
    write leaves a directory with no marker, which readers and later writes ignore. Nothing is
    renamed, overwritten or deleted, so this is as safe on an object store as on HDFS.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(map(self._is_committed, self._newest_first()))

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        latest_dir = next(filter(self._is_committed, self._newest_first()), None)
        if latest_dir is None:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return latest_dir

    def superseded(self) -> list[str]:
        """Return the version directories older than the current one, committed or not."""
        current_dir = self.current()
        return sorted(path for path in self._newest_first() if path < current_dir)

    @contextmanager
    def write(self, tag: str = "", resume: bool = False) -> Iterator[str]:
        """Yield a version directory to write to, and commit it if the block exits without error.

        With ``resume``, reuse the latest directory if it is uncommitted and has this tag.
        """
        suffix = f"-{tag}" if tag else ""
        latest_dir = next(self._newest_first(), None)
        if (
            resume
            and latest_dir
            and latest_dir.endswith(suffix)
            and not self._is_committed(latest_dir)
        ):
            version_dir = latest_dir
            log.info("resuming %s", version_dir)
        else:
            latest_version = version_number(latest_dir) if latest_dir else 0
            version_dir = f"{self.path}/version={latest_version + 1:08d}{suffix}"
        yield version_dir
        files.touch(self.spark, f"{version_dir}/{COMMIT_MARKER}")
        log.info("committed %s", version_dir)

    def _newest_first(self) -> Iterator[str]:
        return files.glob_descending(self.spark, self.path, "version=*")

    def _is_committed(self, version_dir: str) -> bool:
        return files.exists(self.spark, f"{version_dir}/{COMMIT_MARKER}")
