"""Configuration and commit logic shared by all catalog loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfmill.runtime import materialize, run_concurrently
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.loaded_table import Written


@dataclass(frozen=True)
class Load:
    """The target and write options of a catalog load.

    By default existing books are kept and new ones are appended, so catalog writes are idempotent.
    With ``clear`` the load overwrites the catalog instead. Rejected input is published as one
    version of ``audit``; with ``strict``, malformed input fails the load before anything is stored.
    """

    catalog: Catalog
    audit: OutputFolder
    clear: bool = False
    strict: bool = False
    shop: Shop = DEFAULT_SHOP
    batch: int | None = None

    def for_batch(self, batch_id: int) -> "Load":
        """Return a copy for a micro-batch, audited as version ``batch_id`` of ``<audit>/batches``."""
        audit = OutputFolder(self.audit.spark, f"{self.audit.path}/batches")
        return replace(self, audit=audit, batch=batch_id)

    def begin(self) -> "Load":
        """Return a copy pinned to the current snapshot. It fails if another load commits first."""
        return replace(self, catalog=self.catalog.pinned())

    def wanted(self, candidates: DataFrame) -> DataFrame:
        """Filter ``candidates`` (narrow rows, one per key) to those this load would store."""
        return candidates if self.clear else self.catalog.unknown(candidates)

    def admitted(self, candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign each :meth:`wanted` candidate its catalog ``seq`` and materialize the result."""
        return materialize(self.catalog.numbered(self.wanted(candidates), order_by))

    def commit(
        self, records: DataFrame, audit_tables: Mapping[str, DataFrame]
    ) -> Written:
        """Store ``records``, which must have a ``seq``, and publish ``audit_tables``."""
        write_result, _ = run_concurrently(
            records.sparkSession,
            lambda: self.catalog.store(records, clear=self.clear),
            lambda: self.audit.publish(audit_tables, self.batch),
        )
        return write_result
