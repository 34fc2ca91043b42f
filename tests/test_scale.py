"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from unittest.mock import patch

import pytest

from shelfmill.operators import dumps, pages
from shelfmill.operators.counting import top_k_per_group
from shelfmill.operators.dedup import first_per_key, apply_bloom_filter
from shelfmill.operators.joins import lookup
from shelfmill.plans import collect, restore
from shelfmill.queries.index import discover_queries
from shelfmill.runtime import setting
from shelfmill.sources.tables import read_table
from tests.support import plan_of, values

QUERIES = discover_queries()


def test_ranks_scan_three_columns_and_use_one_balanced_shuffle_each(spark, sample_dir):
    plan = plan_of(QUERIES["ordinal_ranks"](spark, sample_dir))
    assert "ReadSchema: struct<seq:bigint,date_release:int,date_writing:int>" in plan
    assert "PushedFilters: [IsNotNull(date_release), IsNotNull(date_writing)]" in plan
    assert re.findall(r"Exchange (\w+)", plan) == ["shufflepartitionidpassthrough"] * 2


@pytest.mark.parametrize("name", ["clean_prices", "clean_fuzzy_years", "url_to_key"])
def test_cleaning_uses_no_python_udfs_or_shuffles(spark, sample_dir, name):
    assert not re.search("Python|Exchange", plan_of(QUERIES[name](spark, sample_dir)))


def test_filters_do_not_duplicate_parsing(spark, sample_dir):
    links_df = pages.extract_listing_links(
        read_table(spark, sample_dir, "listing_pages")
    ).where("link > 'a'")
    assert plan_of(links_df).count("ArrowEvalPython") == 1
    records_df = dumps.filter_valid_records(read_table(spark, sample_dir, "dump_lines"))
    assert plan_of(records_df).count('{"items":[') == 1


@pytest.mark.parametrize(
    ("module", "job", "reader", "table", "wide"),
    [
        (collect, "ingest_pages", "parse_pages", "book_pages", "html"),
        (restore, "restore_records", "decode_whole", "dump_lines", "line_text"),
    ],
)
def test_raw_text_of_existing_books_is_filtered_in_scan_stage(
    spark, sample_dir, load, module, job, reader, table, wide
):
    load.catalog.adopt(read_table(spark, sample_dir, "books"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4000"),
        patch.object(module, reader, wraps=getattr(module, reader)) as reader_spy,
    ):
        getattr(module, job)(read_table(spark, sample_dir, table), load)
        plan = plan_of(reader_spy.call_args.args[0])
    plan_above_scan, _ = re.split(rf"FileScan parquet \[[^]]*{wide}#", plan)
    scan_stage = re.split("Exchange|Sort", plan_above_scan)[-1]
    assert re.search("BroadcastHashJoin .*LeftSemi", scan_stage)
    assert "from_json" not in plan


def test_top_k_salts_skewed_groups_for_large_k(spark):
    counts_df = spark.range(9000).selectExpr(
        "id % 2 AS shelf", "id AS name", "id % 97 + 1 AS n_books"
    )
    top_k_df = top_k_per_group(counts_df, "shelf", "name", 1500)
    expected_names = sorted(range(0, 9000, 2), key=lambda name: -(name % 97))[:1500]
    assert values(top_k_df.where("shelf = 0"), "rank", "name") == list(
        enumerate(expected_names, 1)
    )
    assert "_salt" in plan_of(top_k_df)


def test_skewed_groups_are_reduced_before_shuffle(spark, sample_dir):
    deduplicated_df = first_per_key(
        read_table(spark, sample_dir, "books"), ["book_key"], ["seq"]
    )
    assert "partial_min_by" in plan_of(deduplicated_df).split("Exchange")[-1]
    top_authors_plan = plan_of(QUERIES["top_authors_per_category"](spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", top_authors_plan)


def test_large_table_lookup_spreads_hot_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(40_000).selectExpr(
        "id", "if(id < 30000, 0, id % 1000) AS k"
    )
    lookup_df = spark.range(500).selectExpr("id AS k", "id + 1 AS v")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup(skewed_df, lookup_df, ["k"], "left", spread_by=["id"])
        rows_with_partition = values(
            joined_df.selectExpr("id", "v", "spark_partition_id() AS task"),
            "id",
            "v",
            "task",
        )
    assert "Broadcast" not in plan_of(joined_df)
    assert [row[:2] for row in rows_with_partition] == values(
        skewed_df.join(lookup_df, "k", "left"), "id", "v"
    )
    assert (
        max(
            sum(row[2] == partition_id for row in rows_with_partition)
            for partition_id in range(4)
        )
        < 30_000
    )


@pytest.mark.parametrize(
    ("n_asked", "n_left"), [(0, 0), (10, 10), (200, 300), (4000, 5000)]
)
def test_fixed_size_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_asked, n_left
):
    df, keys_df = (
        spark.range(n).selectExpr("string(id) AS book_key") for n in (5000, n_asked)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4000"):
        candidate_keys = values(apply_bloom_filter(df, keys_df), "book_key")
    assert set(candidate_keys) >= set(values(keys_df, "book_key"))
    assert len(candidate_keys) <= n_left
