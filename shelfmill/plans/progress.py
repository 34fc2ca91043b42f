"""Checkpoint state that link list ingestion persists between runs."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.joins import lookup
from shelfmill.operators.relational import (
    aggregate,
    align_to_schema,
    project,
    union_by_name,
)
from shelfmill.runtime import run_concurrently
from shelfmill.schema import Columns, to_ddl
from shelfmill.sources.folders import OutputFolder, read_json_file, write_json_file
from shelfmill.sources.link_lists import (
    CHECKPOINT_SCHEMA,
    SPLIT_INDEX_SCHEMA,
    reset_checkpoints,
)

_LOG_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "book_key": "string",
    "outcome": "string",
    "pass_no": "int",
    "run_no": "int",
}


@dataclass(frozen=True)
class Progress:
    """The checkpoints and log of one ingestion job, published together as versions of ``folder``."""

    folder: OutputFolder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Progress":
        """Open the state directory at ``path``, which is created by the first run."""
        return cls(OutputFolder(spark, path))

    def bookmarks(self) -> DataFrame:
        """Return the checkpoint of each ``file_id`` passed to any run."""
        return self._read("offsets", CHECKPOINT_SCHEMA, self.folder.current())

    def offsets(self) -> DataFrame:
        """Return ``next_line`` for each ``file_id`` with at least one processed line."""
        return project(self.bookmarks().where("next_line > 0"), "file_id", "next_line")

    def splits(self) -> DataFrame:
        """Return the most recently saved split index of the link lists."""
        return self._read("splits", SPLIT_INDEX_SCHEMA, self._index_folder().current())

    def history(self) -> DataFrame:
        """Return the lines processed by all runs and their ``outcome``: empty, known, no_page or added."""
        return self._read("log", _LOG_SCHEMA, *self.folder.versions().values())

    def log(self) -> DataFrame:
        """Return the :meth:`history` of each file's latest pass, which has no duplicate lines."""
        latest_passes = project(self.bookmarks(), "file_id", "pass_no")
        return project(
            lookup(
                self.history(),
                latest_passes,
                latest_passes.columns,
                spread_by=["line_no"],
            ),
            *_LOG_SCHEMA,
        )

    def n_runs(self) -> int:
        """Return the number of runs that have saved their progress."""
        return self._note()["n_runs"]

    def collect_id(self) -> str:
        """Return the ID that identifies this job's books. It is only stable once the job has begun."""
        return self._note()["collect_id"]

    def begin(self, checkpoints: DataFrame, *, reopen_others: bool = False) -> None:
        """Save a run's initial ``checkpoints``. Other files are reset only if ``reopen_others`` is set."""
        other_checkpoints = self.bookmarks().join(checkpoints, "file_id", "anti")
        if reopen_others:
            other_checkpoints = project(
                other_checkpoints,
                "file_id",
                pass_no="pass_no + 1",
                next_line="0L",
                digest="0L",
            )
        self._publish(
            union_by_name(checkpoints, other_checkpoints),
            checkpoints.limit(0),
            self.n_runs(),
        )

    def restart(self, lines: DataFrame, start_index: int) -> None:
        """Reset the offset of every file in ``lines`` to ``start_index``."""
        self.begin(reset_checkpoints(self.bookmarks(), lines, start_index))

    def save(self, log: DataFrame, run_no: int) -> None:
        """Append a batch's ``log`` and advance each file's checkpoint past the logged lines."""
        updates = project(log, "file_id", "pass_no", "digest", next_line="line_no + 1")
        agg_exprs = {"next_line": "max(next_line)", "digest": "bit_xor(digest)"}
        offsets = aggregate(
            union_by_name(self.bookmarks(), updates),
            ["file_id", "pass_no"],
            **agg_exprs,
        )
        self._publish(offsets, log, run_no)

    def save_splits(self, splits: DataFrame) -> None:
        """Save the split index. It depends only on file content, so it stays valid if the run fails."""
        self._index_folder().publish({"splits": splits})

    def _index_folder(self) -> OutputFolder:
        return OutputFolder(self.folder.spark, f"{self.folder.path}/index")

    def _note(self) -> dict:
        if current := self.folder.current():
            return read_json_file(self.folder.spark, f"{current}/collect.json")
        return {"collect_id": uuid.uuid4().hex, "n_runs": 0}

    def _publish(self, offsets: DataFrame, log: DataFrame, run_no: int) -> None:
        spark = self.folder.spark
        metadata = self._note() | {"n_runs": run_no}
        with self.folder.new_version() as version:
            run_concurrently(
                spark,
                partial(
                    align_to_schema(offsets, CHECKPOINT_SCHEMA).write.parquet,
                    f"{version}/offsets",
                ),
                partial(
                    align_to_schema(log, _LOG_SCHEMA).write.parquet, f"{version}/log"
                ),
            )
            write_json_file(spark, f"{version}/collect.json", metadata)

    def _read(self, table: str, schema: Columns, *versions: str | None) -> DataFrame:
        spark = self.folder.spark
        paths = [f"{path}/{table}" for path in versions if path]
        if not paths:
            return align_to_schema(spark.range(0), schema).limit(0)
        return spark.read.schema(to_ddl(schema)).parquet(*paths)
