"""Versioned output directories that can be overwritten safely.

``mode("overwrite")`` deletes the old files before it writes the new ones, so a job that fails
midway leaves no complete output. Instead, each version is written to a new subdirectory and becomes
current once its commit marker exists. Nothing is deleted; :meth:`OutputFolder.superseded`
lists the versions that can be cleaned up.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from shelfmill.runtime import get_hadoop_path, run_concurrently

_COMMIT_MARKER = "_PUBLISHED"
_NEWEST = "_NEWEST"


def write_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file without running a Spark job."""
    hadoop_path, fs = get_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json_file`."""
    hadoop_path, fs = get_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_path, fs = get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


@dataclass(frozen=True)
class OutputFolder:
    """A directory of numbered versions, where the highest committed version is current."""

    spark: SparkSession
    path: str

    def versions(self, version: int | None = None) -> dict[int, str]:
        """Map committed versions to paths in ascending order, optionally only for ``version``."""
        prefix = "v*" if version is None else _version_prefix(version)
        pattern, fs = get_hadoop_path(
            self.spark, f"{self.path}/{prefix}-*/{_COMMIT_MARKER}"
        )
        markers = fs.globStatus(pattern) or ()
        names = sorted(marker.getPath().getParent().getName() for marker in markers)
        return {_parse_version(name): f"{self.path}/{name}" for name in names}

    def current(self) -> str | None:
        """Return the path of the current version, or None if nothing has been committed."""
        name = self._current_name()
        return name and f"{self.path}/{name}"

    def superseded(self) -> list[str]:
        """Return the paths of committed versions older than the current one."""
        return list(self.versions().values())[:-1]

    def next_number(self) -> int:
        """Return the next version number. Versions start at 0."""
        name = self._current_name()
        return _parse_version(name) + 1 if name else 0

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield an unused output path and commit it if the ``with`` block succeeds.

        Streams pass their batch ID as ``version``, so a replayed batch keeps its version number.
        """
        if version is None:
            version = self.next_number()
        elif version + 1 < self.next_number():
            raise FileExistsError(f"{self.path} holds the batches of another stream")
        name = f"{_version_prefix(version)}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        write_json_file(self.spark, f"{self.path}/{_NEWEST}", name)
        marker, fs = get_hadoop_path(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")
        fs.createNewFile(marker)

    def publish(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> str:
        """Write the named tables as Parquet and commit them atomically as the current version."""
        with self.new_version(version) as path:
            writes = (
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *writes)
        return path

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table from ``version``, or from the current version by default."""
        is_current = version in (None, self.next_number() - 1)
        path = self.current() if is_current else self.versions(version).get(version)
        if path is None:
            raise FileNotFoundError(
                f"No such version has been published in {self.path}"
            )
        return self.spark.read.parquet(f"{path}/{table}")

    def _current_name(self) -> str | None:
        """Return the current version's directory name from the ``_NEWEST`` pointer file.

        The pointer is written just before the commit marker, so once a version exists, the
        fallback directory listing is normally needed only after a crash.
        """
        with suppress(Py4JJavaError, ValueError):
            if exists(self.spark, f"{self.path}/{_NEWEST}"):
                name = read_json_file(self.spark, f"{self.path}/{_NEWEST}")
                if exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                    return name
        return next(
            (path.rpartition("/")[2] for path in reversed(self.versions().values())),
            None,
        )


def _version_prefix(version: int) -> str:
    return f"v{version:010d}"


def _parse_version(name: str) -> int:
    return int(name[1:].split("-")[0])
