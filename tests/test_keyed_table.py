"""Tests for read and write amplification on large keyed tables, and for concurrent writes."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest

from shelfmill.plans import collect
from shelfmill.runtime import materialize, setting
from shelfmill.sources import keyed_table, loaded_table
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.loaded_table import OverlappingLoad
from tests.support import make_book_page, make_df, plan_of, shelf, values

N_BOOKS = 20_000


@pytest.fixture
def catalog(spark, tmp_path):
    books_df = spark.range(N_BOOKS).selectExpr("id AS seq", "string(id) AS book_key")
    return Catalog.at(spark, f"{tmp_path}/a catalog").adopt(books_df)


def records(spark, *rows):
    return materialize(
        make_df(spark, {"book_key": "string", "book_name": "string"}, rows)
    )


def test_small_key_lookup_uses_bucket_pruning(spark, catalog, no_broadcasts):
    unmatched_df = catalog.unknown(records(spark, ("17",), ("new",)))
    assert re.search(
        r"In\(book_key, \[17,new\]\).*BucketsCount: [12] out", plan_of(unmatched_df)
    )
    assert values(unmatched_df, "book_key") == ["new"]


@pytest.mark.parametrize("n_asked", [50, 10_000, 200_000])
def test_stored_keys_are_never_shuffled(spark, catalog, no_broadcasts, n_asked):
    lookup_keys_df = (
        spark.range(n_asked).selectExpr("string(7 * id) AS book_key").distinct()
    )
    with setting(spark, "spark.sql.shuffle.partitions", "9"):
        unmatched_df = catalog.unknown(lookup_keys_df)
        assert unmatched_df.count() == sum(7 * n >= N_BOOKS for n in range(n_asked))
        stored_side_plan = plan_of(unmatched_df).split("Scan ExistingRDD")[1]
    assert "Bucketed: true" in stored_side_plan and "Exchange" not in stored_side_plan


def test_index_deduplicates_hot_key_and_scales_bucket_count(spark, catalog):
    hot_key_df = spark.range(N_BOOKS, 3 * N_BOOKS).selectExpr(
        "id AS seq", "'hot' AS book_key"
    )
    with patch.object(keyed_table, "KEYS_PER_BUCKET", 5000):
        catalog.store(hot_key_df)
    index_df = spark.read.parquet(f"{catalog.table.path}/load=0000000001/_keys/part-*")
    assert (len(index_df.inputFiles()), index_df.count()) == (12, N_BOOKS + 1)
    assert values(
        catalog.unknown(records(spark, ("hot",), ("3",), ("x",))), "book_key"
    ) == ["x"]


def test_assigning_sequence_numbers_does_not_scan_stored_rows(spark, catalog):
    numbered_df = catalog.numbered(records(spark, ("new",)), ["book_key"])
    assert numbered_df.inputFiles() == [] and "FileScan" not in plan_of(numbered_df)
    assert values(catalog.store(numbered_df).rows, "seq")[0] >= N_BOOKS


def test_upserts_write_only_changed_rows_and_reads_return_latest(spark, catalog):
    before_df = catalog.read()
    for title in ("first", "second"):
        catalog.upsert(records(spark, ("17", title), (title, title)), ["book_key"])
    files_before = set(before_df.inputFiles())
    files_after = set(catalog.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(catalog.table.path).where("load > 0").count() == 4
    )
    assert (before_df.count(), catalog.read().count()) == (N_BOOKS, N_BOOKS + 2)
    upserted_rows = values(
        catalog.read().dropna(subset="book_name"), "seq", "book_key", "book_name"
    )
    assert [row[1:] for row in upserted_rows] == [
        ("17", "second"),
        ("first",) * 2,
        ("second",) * 2,
    ]
    assert "Exchange hashpartitioning" not in plan_of(catalog.read())


@pytest.mark.parametrize("n_changed", [1500, 9000])
def test_large_upserts_preserve_unmatched_rows(
    spark, catalog, no_broadcasts, n_changed
):
    updates_df = records(spark, *((str(2 * n), "new") for n in range(n_changed)))
    assert catalog.upsert(updates_df, ["book_key"]).n_rows == n_changed
    assert spark.read.parquet(catalog.table.path).count() == N_BOOKS + n_changed
    expected = [
        (n, "new" if n % 2 == 0 and n < 2 * n_changed else None) for n in range(N_BOOKS)
    ]
    assert values(catalog.read(), "seq", "book_name") == expected


def test_merge_on_read_without_broadcast_avoids_hot_key_skew(
    spark, catalog, no_broadcasts
):
    catalog.store(
        spark.range(N_BOOKS, 2 * N_BOOKS).selectExpr("id AS seq", "'hot' AS book_key")
    )
    catalog.upsert(records(spark, ("17", "new")), ["book_key"])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        key_partitions_df = catalog.read().selectExpr(
            "book_key", "spark_partition_id() AS task"
        )
        partition_counts = values(
            key_partitions_df.where("book_key = 'hot'").groupBy("task").count(), "count"
        )
    assert sum(partition_counts) == N_BOOKS and max(partition_counts) < 0.6 * N_BOOKS


def test_merge_on_read_without_broadcast_shuffles_few_unchanged_rows(spark, catalog):
    for title, step in [("first", 20), ("second", 40)]:
        updates_df = records(spark, *((str(n), title) for n in range(0, N_BOOKS, step)))
        catalog.upsert(updates_df, ["book_key"])
    broadcast_df = catalog.read()
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "32k"),
        patch.object(loaded_table, "fits_broadcast", return_value=False),
        patch.object(loaded_table, "lookup", wraps=loaded_table.lookup) as lookup_spy,
    ):
        prefiltered_df = catalog.read()
    assert prefiltered_df.dtypes == broadcast_df.dtypes
    assert values(prefiltered_df, "seq", "book_name") == values(
        broadcast_df, "seq", "book_name"
    )
    assert 2500 <= lookup_spy.call_args.args[0].count() < 2600


def test_merge_files_preserves_appended_and_upserted_rows(spark, load):
    catalog = load.catalog
    expected = [(100, "/old/", "new")]
    for seq in (101, 102):
        expected.append((seq, "/repeated/", None))
        catalog.store(make_df(spark, "books", expected[-1:]))
    catalog.upsert(records(spark, ("/old/", "new")), ["book_key"])
    files = catalog.read().inputFiles()
    assert catalog.store(make_df(spark, "books", [])).n_rows == 0
    assert catalog.table.superseded() == [] and set(catalog.read().inputFiles()) == set(
        files
    )

    catalog.merge_files()
    assert len(catalog.read().inputFiles()) == 1 and "Join" not in plan_of(
        catalog.read()
    )
    assert values(catalog.read(), "seq", "book_key", "book_name") == expected
    assert all(
        any(folder in file for folder in catalog.table.superseded()) for file in files
    )


@pytest.mark.parametrize("sees_the_winner", [True, False])
def test_conflicting_concurrent_load_fails_and_can_be_retried(
    spark, load, sees_the_winner
):
    first_df, second_df = (
        make_df(spark, "book_pages", [make_book_page(1, f"/{t}/", t)]) for t in "ab"
    )
    stale_load = load.begin()
    assert collect.ingest_pages(first_df, load).n_rows == 1
    with patch.object(loaded_table, "exists", return_value=sees_the_winner):
        with pytest.raises(OverlappingLoad):
            collect.ingest_pages(second_df, stale_load)
    assert shelf(load.catalog)[1:] == [("/a/", "a")]
    assert list(Path(load.catalog.table.path).rglob("_load-*")) == []
    assert collect.ingest_pages(second_df, load).n_rows == 1
    assert shelf(load.catalog)[1:] == [("/a/", "a"), ("/b/", "b")]


def test_compacting_stale_snapshot_fails_without_losing_concurrent_load(spark, load):
    stale_catalog = load.catalog.pinned()
    load.catalog.store(make_df(spark, "books", [(101, "/a/")]))
    with pytest.raises(OverlappingLoad):
        stale_catalog.compact()
    assert values(load.catalog.read(), "seq") == [100, 101]


def test_unrelated_directory_is_not_treated_as_empty_catalog(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    with pytest.raises(FileExistsError):
        Catalog.at(spark, str(tmp_path)).read()


def test_current_version_resolves_without_listing_unless_pointer_is_corrupt(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    for _ in range(3):
        with output.new_version() as latest:
            pass
    with patch.object(OutputFolder, "versions", side_effect=AssertionError):
        assert (output.current(), output.next_number()) == (latest, 3)
    (tmp_path / "_NEWEST").write_text('"v0000000003-unfin')
    assert output.current() == latest
