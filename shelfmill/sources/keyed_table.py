"""A table that supports key lookups without shuffling the stored keys.

Each load writes its distinct keys, bucketed, next to its data files. Together these directories
form a bucketed table that is registered in the session catalog on demand, so no persistent
metastore is required. The wide rows are not bucketed, so they are written without a shuffle, and a
skewed key that accounts for a third of them is still only one row in one bucket.
"""

from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.sql import literal, quoted
from shelfmill.operators.joins import apply_bloom_filter
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import (
    fits_broadcast,
    qualify_path,
    materialize,
    get_shuffle_partitions,
)
from shelfmill.schema import to_ddl
from shelfmill.sources.loaded_table import LoadManifest, LoadedTable

KEYS_PER_BUCKET = 4_000_000

# Up to this many keys are pushed down as an IN filter, so Spark can prune buckets and row groups.
_FEW_KEYS = 1000


class KeyedTable(LoadedTable):
    """A :class:`LoadedTable` with a bucketed index of its string keys."""

    def unknown(self, candidates: DataFrame) -> DataFrame:
        """Return the ``candidates`` whose key is not stored. Expects one narrow row per key."""
        candidates, index_df = self._in_buckets(candidates)
        return candidates.join(project(index_df, self.key), self.key, "anti")

    def holders(self, keys: DataFrame, kept: str) -> DataFrame:
        """Return the key, order and sparse ``kept`` columns of each requested key's first row."""
        keys, index_df = self._in_buckets(project(keys, self.key))
        first_rows = materialize(self._firsts(index_df.join(keys, self.key, "semi")))
        non_null_df = project(
            self.read().where(f"{quoted(kept)} IS NOT NULL"), self.order, kept
        )
        return first_rows.join(
            apply_bloom_filter(non_null_df, first_rows, self.order), self.order, "left"
        )

    def _in_buckets(self, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``lookup_df`` and the index, co-partitioned so a join never shuffles the index."""
        manifest = self._head()
        index_df = self._index(manifest)
        if fits_broadcast(index_df) or not manifest.n_buckets:
            return lookup_df, index_df
        lookup_df = materialize(lookup_df)
        keys = [row[0] for row in project(lookup_df, self.key).take(_FEW_KEYS + 1)]
        if len(keys) <= _FEW_KEYS:
            in_list = ", ".join(map(literal, keys)) or "NULL"
            index_df = index_df.where(f"{quoted(self.key)} IN ({in_list})")
        return lookup_df.repartition(manifest.n_buckets, quoted(self.key)), index_df

    def _index(self, manifest: LoadManifest) -> DataFrame:
        columns = {name: self.columns[name] for name in (self.key, self.order)}
        if not manifest.n_buckets:
            return project(self._loads([]), *columns)
        root = qualify_path(self.spark, self.path)
        table_ddl = f"""({to_ddl(columns)}, load int) USING parquet PARTITIONED BY (load)
            CLUSTERED BY ({quoted(self.key)}) INTO {manifest.n_buckets} BUCKETS
            LOCATION {literal(root)}"""
        table_name = f"shelfmill_keys_{sha256(table_ddl.encode()).hexdigest()[:24]}"
        partition_specs = " ".join(
            f"PARTITION (load = {n}) LOCATION {literal(f'{root}/load={n:010d}/_keys')}"
            for n in range(manifest.first_indexed, manifest.number + 1)
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        is_active_load = F.col("load").between(manifest.first_indexed, manifest.number)
        return self.spark.table(table_name).where(is_active_load).drop("load")

    def _firsts(self, rows: DataFrame) -> DataFrame:
        return aggregate(rows, [self.key], **{self.order: f"min({quoted(self.order)})"})

    def _finished(self, folder: str, manifest: LoadManifest) -> LoadManifest:
        """Index the load, rebuilding the full index once it needs more than twice its buckets."""
        keys = project(self._scan(folder), self.key, self.order)
        required_buckets = max(ceil(manifest.n_written / KEYS_PER_BUCKET), 1)
        if required_buckets > 2 * manifest.n_buckets:
            keys = union_by_name(
                keys, self._index(manifest._replace(number=manifest.number - 1))
            )
            min_buckets = min(
                self.spark.sparkContext.defaultParallelism,
                get_shuffle_partitions(self.spark),
            )
            manifest = manifest._replace(
                first_indexed=manifest.number,
                n_buckets=max(required_buckets, min_buckets),
            )
        # Each task writes one file per bucket in its partition.
        bucket_expr = f"pmod(hash({quoted(self.key)}), {manifest.n_buckets})"
        rebalanced_df = extend(self._firsts(keys), _bucket=bucket_expr).hint(
            "rebalance", "_bucket"
        )
        table_name = f"shelfmill_load_{manifest.writer}"
        writer = (
            rebalanced_df.drop("_bucket")
            .write.bucketBy(manifest.n_buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(self.spark, f"{folder}/_keys")
        )
        # The table is external, so dropping it does not delete its files.
        self.spark.sql(f"DROP TABLE {table_name}")
        return manifest
