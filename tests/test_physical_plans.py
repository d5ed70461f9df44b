"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from atalaya.jobs import (
    community_graph,
    community_reports,
    news_loads,
    news_search,
    transit_trips,
)
from atalaya.operators.joins import join_aggregate
from atalaya.plans.news.index import StoredIndex
from atalaya.session import session_settings
from tests.rows import answer, make_question, write_rows


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_final_plan


@pytest.fixture
def kilobytes_are_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with session_settings(spark, settings):
        yield


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_filters_and_projections_are_pushed_down(spark, sample_data, plan_of):
    plan = plan_of(community_reports.questions_per_user_histogram(spark, sample_data))
    assert "EqualTo(post_type_id,1)" in plan
    assert get_scanned_columns(plan) == {"owner_user_id", "post_type_id"}


def test_trip_report_deduplication_prunes_unused_columns(spark, sample_data, plan_of):
    plan = plan_of(transit_trips.weekly_punctuality_goal(spark, sample_data))
    assert not get_scanned_columns(plan) & {
        "stop_codes",
        "driver_id",
        "capacity",
        "actual_departure",
    }


@pytest.mark.parametrize(
    "job",
    [
        community_graph.top_experts_per_tag,
        transit_trips.worst_lines_by_slot,
        news_search.news_nearest_exact,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_data, plan_of, job):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(job(spark, sample_data)))


def test_stored_index_lookup_pushes_down_term_filter(
    spark, sample_data, tmp_path, plan_of
):
    news_loads.news_term_index(spark, sample_data, str(tmp_path))
    assert "In(term, [banc,luz])" in plan_of(
        StoredIndex(spark, str(tmp_path)).postings_of(["luz", "banc"])
    )


def test_question_with_many_answers_triggers_skew_join(
    spark, tmp_path, plan_of, kilobytes_are_large
):
    for part in range(6):
        posts = [
            make_question(part, part),
            *(answer(10 + 6 * i + part, 0, i) for i in range(2000)),
        ]
        write_rows(tmp_path / "qa_posts.parquet" / f"{part}.parquet", "qa_posts", posts)
    assert "skew=true" in plan_of(
        community_graph.reciprocal_user_pairs(spark, str(tmp_path))
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, plan_of, kilobytes_are_large):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, id % 500, 0) AS key", "id"
    )
    assert "skew=true" in plan_of(join_aggregate(df, df.groupBy("key").count(), "key"))
