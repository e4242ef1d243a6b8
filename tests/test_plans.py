"""Tests for the query plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from shelfmart.operators.catalog import build_catalog_requests
from shelfmart.operators.joins import Lookup, exclude_existing_keys
from shelfmart.queries import catalog, evaluation, features, quality, reports, volumes
from shelfmart.schemas import STAGING
from shelfmart.sources.tables import read_table
from tests.rows import values

PER_SALE_QUERIES = [
    catalog.catalog_enrichment,
    features.feature_matrix,
    features.impute_sentinels,
    features.stratified_split,
    volumes.sales_with_metadata,
]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query", [*PER_SALE_QUERIES, evaluation.roc_auc, quality.orphan_keys]
)
def test_plan_avoids_single_partition_cartesian_broadcast_and_udfs(
    shuffling_spark, small_tables, capsys, query
):
    plan = get_query_plan(query(shuffling_spark, small_tables), capsys)
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|EvalPython|MapInArrow", plan
    )


def test_exclude_existing_keys_joins_after_aggregation(spark, capsys):
    counts_df = spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count()
    new_keys_df = exclude_existing_keys(
        counts_df, Lookup(spark.range(5).toDF("key"), ["key"])
    )
    assert values(new_keys_df, "key") == [5, 6]
    plan = get_query_plan(new_keys_df, capsys)
    assert plan.index("Join") < plan.index("HashAggregate")


def test_titles_are_cleaned_after_deduplication(spark, small_tables, capsys):
    plan = get_query_plan(
        build_catalog_requests(read_table(spark, small_tables, STAGING)), capsys
    )
    assert plan.index("hashpartitioning") < plan.index("RLIKE")


def test_reports_prune_unused_columns(spark, small_tables, capsys):
    plan = get_query_plan(reports.top_books(spark, small_tables), capsys)
    assert (
        "struct<book_id:bigint,total_amount:decimal(12,2),profit:decimal(10,2)>" in plan
    )
    assert "struct<book_id:bigint,title:string,api_author:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_filters_are_pushed_down_to_scan(spark, small_tables, capsys):
    star_join_plan = get_query_plan(features.star_join(spark, small_tables), capsys)
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(purchase_date,2018-01-01\)",
        star_join_plan,
    )
    metrics_plan = get_query_plan(
        evaluation.binary_metrics(spark, small_tables), capsys
    )
    assert re.search(r"PushedFilters:.*EqualTo\(task,classification\)", metrics_plan)


@pytest.mark.parametrize(
    "query", [catalog.parse_catalog_search, volumes.parse_volume_info]
)
def test_response_validation_and_match_parsing_run_once(
    spark, small_tables, capsys, query
):
    plan = get_query_plan(query(spark, small_tables), capsys)
    json_calls = re.findall(r"from_json\((?:Array|Struct)|get_json_object", plan)
    assert sorted(json_calls) == [
        "from_json(Array",
        "from_json(Struct",
        "get_json_object",
    ]
