"""A table written in atomic loads, each stored as one ``load=N`` partition of its directory.

A load is written to a hidden staging directory and committed by a rename, so readers never see a
partial load. It takes the number after the latest load it read. Only one of two concurrent writers
can commit that number, and the other fails. Like a streaming checkpoint, this requires a file
system with atomic renames.

Committed files are never modified or deleted. A load appends, upserts or overwrites rows.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions.sql import quoted
from shelfmill.operators.joins import lookup, split_by_bloom_filter
from shelfmill.operators.relational import (
    aggregate,
    align_to_schema,
    project,
    union_by_name,
)
from shelfmill.runtime import fits_broadcast, get_hadoop_path
from shelfmill.schema import Columns, to_ddl
from shelfmill.sources.folders import exists, read_json_file, write_json_file

_NOTE = "_load.json"


class OverlappingLoad(RuntimeError):
    """A concurrent writer changed the table after it was read. Nothing was committed; retry."""


@dataclass(frozen=True)
class Written:
    """The ``rows`` of one load and the row count observed during the write."""

    rows: DataFrame
    n_rows: int


class LoadManifest(NamedTuple):
    """Table metadata: loads ``first`` to ``number`` are active, and ``revisions`` are upserts."""

    number: int = -1
    first: int = 0
    revisions: Sequence[int] = ()
    next_seq: int = 0
    n_written: int = 0
    first_indexed: int = 0
    n_buckets: int = 0
    writer: str = ""


@dataclass
class LoadedTable:
    """A fixed-schema table with ``key`` and ``order`` columns. Empty until the first write."""

    spark: SparkSession
    path: str
    columns: Columns
    key: str = "book_key"
    order: str = "seq"
    rows_per_file: int = 0
    _pin: LoadManifest | None = None

    def pinned(self) -> Self:
        """Return a snapshot that sees only its own new loads and fails on write conflicts."""
        return self if self._pin else replace(self, _pin=self._head())

    def exists(self) -> bool:
        """Return whether any load has been committed, even an empty one."""
        return self._head().number >= 0

    def next_seq(self) -> int:
        """Return a number greater than every row's ``order`` value, without scanning the table."""
        return self._head().next_seq

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads are not visible in the result.

        Rows superseded by an upsert are removed by a join, which :meth:`rewrite` makes unnecessary.
        """
        manifest = self._head()
        rows = self._loads(range(manifest.first, manifest.number + 1))
        if manifest.revisions:
            rows = self._unreplaced(rows, self._loads(manifest.revisions))
        return rows.drop("load")

    def append(self, rows: DataFrame) -> Written:
        """Append ``rows`` as a new load."""
        return self._publish(rows, self._head())

    def revise(self, rows: DataFrame) -> Written:
        """Upsert ``rows``, replacing all earlier rows with the same keys."""
        manifest = self._head()
        return self._publish(
            rows,
            manifest._replace(revisions=[*manifest.revisions, manifest.number + 1]),
        )

    def replace(self, rows: DataFrame) -> Written:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        number = self._head().number
        return self._publish(rows, LoadManifest(number, first=number + 1))

    def rewrite(self, retained_seqs: DataFrame | None = None) -> None:
        """Compact the table, optionally to the rows whose ``order`` is in ``retained_seqs``."""
        rows = self.read()
        self.replace(
            rows.hint("rebalance")
            if retained_seqs is None
            else rows.join(retained_seqs, self.order)
        )

    def superseded(self) -> list[str]:
        """List overwritten and uncommitted load directories, safe to delete while no load runs."""
        first_active_dir = self._folder(self._head().first)
        names = (
            status.getPath().getName() for status in self._listing("{load=,_load-}*")
        )
        return [
            path for name in names if (path := f"{self.path}/{name}") < first_active_dir
        ]

    def _unreplaced(self, rows: DataFrame, revisions: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key does not appear in a later upsert.

        A small set of upserted keys is broadcast. Otherwise, only rows that match a Bloom filter at
        scan time are shuffled, and the join is salted because one key may dominate the table.
        """
        upserted_keys = project(revisions, self.key, _load="load")
        if fits_broadcast(upserted_keys):
            is_replaced = F.expr(f"{quoted(self.key)} = _key AND load < _load")
            return rows.join(
                upserted_keys.withColumnRenamed(self.key, "_key"), is_replaced, "anti"
            )
        candidates, unmatched_df = split_by_bloom_filter(rows, upserted_keys, self.key)
        latest_upserts = aggregate(upserted_keys, [self.key], _load="max(_load)")
        joined_df = lookup(
            candidates, latest_upserts, [self.key], "left", spread_by=[self.order]
        )
        return union_by_name(
            unmatched_df,
            joined_df.where("_load IS NULL OR load >= _load").drop("_load"),
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/load={number:010d}"

    def _listing(self, pattern: str) -> Sequence:
        glob_path, fs = get_hadoop_path(self.spark, f"{self.path}/{pattern}")
        return fs.globStatus(glob_path) or ()

    def _head(self) -> LoadManifest:
        if self._pin:
            return self._pin
        if loads := self._listing("load=*"):
            latest_dir = loads[len(loads) - 1].getPath().getName()
            return LoadManifest(
                **read_json_file(self.spark, f"{self.path}/{latest_dir}/{_NOTE}")
            )
        if self._listing("[^_.]*"):
            raise FileExistsError(
                f"{self.path} holds something other than the loads of a table"
            )
        return LoadManifest()

    def _loads(self, load_numbers: Sequence[int]) -> DataFrame:
        if not load_numbers:
            return align_to_schema(
                self.spark.range(0), {**self.columns, "load": "int"}
            ).limit(0)
        return self._scan(*map(self._folder, load_numbers), basePath=self.path)

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.columns, "load": "int"}))
        return reader.options(**options).parquet(*paths)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.option("maxRecordsPerFile", self.rows_per_file).parquet(folder)

    def _finished(self, folder: str, manifest: LoadManifest) -> LoadManifest:
        """Return the manifest for the load staged in ``folder``. Subclasses may add files there."""
        return manifest

    def _publish(self, rows: DataFrame, before: LoadManifest) -> Written:
        number = before.number + 1
        writer_id = uuid.uuid4().hex
        observation = Observation()
        staging_dir = f"{self.path}/_load-{writer_id}"
        target_dir = self._folder(number)
        staging_path, fs = get_hadoop_path(self.spark, staging_dir)
        metrics = F.count("*").alias("n_rows"), F.max(quoted(self.order)).alias("last")
        self._save(
            align_to_schema(rows, self.columns).observe(observation, *metrics),
            staging_dir,
        )
        n_rows = observation.get["n_rows"]
        max_seq = observation.get["last"]
        if n_rows == 0 and before.first < number:
            fs.delete(staging_path, True)
            return Written(self._loads([]).drop("load"), 0)

        manifest = before._replace(
            number=number,
            next_seq=(
                before.next_seq
                if max_seq is None
                else max(before.next_seq, max_seq + 1)
            ),
            n_written=before.n_written + n_rows,
            writer=writer_id,
        )
        manifest = self._finished(staging_dir, manifest)
        write_json_file(self.spark, f"{staging_dir}/{_NOTE}", manifest._asdict())
        if not exists(self.spark, target_dir):
            fs.rename(staging_path, get_hadoop_path(self.spark, target_dir)[0])
        if read_json_file(self.spark, f"{target_dir}/{_NOTE}")["writer"] != writer_id:
            # A rename that loses the race moves the hidden staging directory inside the target.
            for orphan_path in (
                staging_path,
                get_hadoop_path(self.spark, f"{target_dir}/{staging_path.getName()}")[
                    0
                ],
            ):
                fs.delete(orphan_path, True)
            raise OverlappingLoad(
                f"Another writer has published {target_dir}; this one stored nothing"
            )
        self._pin = self._pin and manifest
        return Written(self._loads([number]).drop("load"), n_rows)
