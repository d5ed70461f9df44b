"""Tests for the outputs and options of the community jobs."""

import csv
import math
import random

import pyarrow.parquet as pq
import pytest

from atalaya.jobs import community_graph as graph
from atalaya.jobs import community_loads as loads
from atalaya.jobs import community_reports as reports
from atalaya.jobs.sql import equivalent_sql
from atalaya.operators.keys import KeyConstraintError
from atalaya.plans.community.connections import find_closest_pairs
from atalaya.sources.tables import read_table
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    answer,
    make_question,
    read_rows,
    report,
    read_text_lines,
    collect_sorted_tuples,
    write_tables,
)

SQL = equivalent_sql()


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), **awkward.ALL_TABLES)


def read_parquet_tuples(path, *columns) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def test_invalid_lines_are_quarantined_with_a_reason(spark, site, tmp_path):
    loads.dump_posts_ingest(spark, site, str(tmp_path))
    assert dict(read_parquet_tuples(tmp_path / "quarantine", "line_id", "reason")) == {
        3: "bad score",
        4: "bad score",
        5: "bad creation_date",
        6: "missing creation_date",
        7: "quotes do not close",
        8: "wrong number of fields",
        9: "bad id",
        10: "bad id",
        12: "bad id",
        13: "bad parent_id",
    }
    assert pq.read_table(tmp_path / "posts").num_columns == 23


def test_strict_ingest_fails_before_writing_posts(spark, site, tmp_path):
    with pytest.raises(ValueError, match="line 3 is invalid: bad score"):
        loads.dump_posts_ingest(spark, site, str(tmp_path), strict=True)
    assert not (tmp_path / "posts").exists()


def test_user_upsert_is_idempotent(spark, site, tmp_path):
    for _ in range(2):
        users = loads.user_profile_upsert(spark, site, str(tmp_path))
    assert_same_rows(users, run_sql(SQL["user_profile_upsert"], site))
    assert read_parquet_tuples(tmp_path / "quarantine", "reason") == [
        ("bad reputation",)
    ]


def test_user_upsert_ignores_stale_records(spark, source_of, tmp_path):
    for line_id in (9, 1):
        lines = [{"line_id": line_id, "line": awkward.user_line(7, reputation=line_id)}]
        source = source_of(qa_posts=[], qa_users=[], qa_dump_lines=lines)
        users = loads.user_profile_upsert(spark, source, str(tmp_path))
    assert collect_sorted_tuples(users, "user_id", "reputation", "origin") == [
        (7, 9, "inserted")
    ]


def test_snapshot_load_rejects_duplicate_ids_before_writing(spark, source_of, tmp_path):
    source = source_of(**awkward.ALL_TABLES | {"qa_votes": awkward.VOTES * 2})
    with pytest.raises(KeyConstraintError, match="qa_votes"):
        loads.qa_snapshot_load(spark, source, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_sample_is_subset_with_expected_size_and_all_columns(
    spark, sample_data, tmp_path
):
    loads.posts_random_sample(spark, sample_data, str(tmp_path))
    posts = {post["id"]: post for post in read_rows(sample_data, "qa_posts")}
    sample = read_rows(str(tmp_path), "qa_posts")
    assert abs(len(sample) - len(posts) / 10) <= 1.5 * math.sqrt(len(posts))
    assert all(posts.pop(post["id"]) == post for post in sample)


def test_response_times_can_be_averaged_from_fact_table(spark, site, tmp_path):
    n_facts = loads.activity_fact_table(spark, site, str(tmp_path)).count()
    assert len(set(read_parquet_tuples(tmp_path / "facts", "fact_id"))) == n_facts
    assert report(tmp_path / "dangling.json") == {
        "n_unknown_user": 9,
        "n_unknown_post": 2,
    }
    averages = reports.community_response_averages(
        spark, {}, fact_table=str(tmp_path / "facts")
    )
    assert_same_rows(averages, run_sql(SQL["community_response_averages"], site))


def test_answers_are_stored_by_question_newest_first(spark, site, tmp_path):
    loads.answers_by_question_table(spark, site, str(tmp_path))
    assert read_parquet_tuples(tmp_path / "answers", "question_id", "answer_id")[
        :3
    ] == [(1, 11), (1, 12), (2, 13)]
    assert read_parquet_tuples(tmp_path / "answers_without_question", "id") == [(16,)]
    assert "tags" not in pq.read_table(tmp_path / "answers").column_names
    assert not {"post_type_id", "parent_id"} & set(
        pq.read_table(tmp_path / "questions").column_names
    )


@pytest.mark.parametrize(
    ("job", "line"),
    [
        (loads.dump_answer_counts, "-5\t2"),
        (loads.dump_question_authors, "1\t(,Doe, J )"),
        (reports.top_answered_questions, "1\t3"),
        (reports.questions_by_tag_year, "(2024,python)\t5"),
        (reports.tag_cooccurrence, "java,python\t3"),
        (reports.tag_trend_classes, "JAVA\tDECLIVE\t-0.5\t1"),
    ],
)
def test_text_outputs(spark, site, tmp_path, job, line):
    n_rows = job(spark, site, str(tmp_path)).count()
    assert (
        line in read_text_lines(tmp_path) and len(read_text_lines(tmp_path)) == n_rows
    )


def test_answer_counts_are_globally_sorted_across_files(
    spark, sample_data, tmp_path, like_a_cluster
):
    counts = reports.answer_counts_ordered(spark, sample_data, str(tmp_path))
    sorted_rows = collect_sorted_tuples(counts, "place", "question_id", "n_answers")
    assert len(list(tmp_path.rglob("part-*"))) > 1
    assert read_text_lines(tmp_path) == [
        f"{question_id}\t{count}" for _, question_id, count in sorted_rows
    ]


def test_audit_summary(spark, site, tmp_path):
    reports.answer_count_audit(spark, site, str(tmp_path))
    assert report(tmp_path / "audit.json") == {"n_checked": 6, "n_mismatched": 5}


def test_yearly_reports_reuse_summary_files(spark, site, tmp_path):
    output_dir = str(tmp_path)
    reports.question_summary_tables(spark, site, output_dir)
    reports.tag_year_question_ranking(
        spark, site, output_dir, tags=[" PHP", "c# "], summaries=output_dir
    )
    with (tmp_path / "tag_year_ranking.csv").open() as file:
        assert [row[:3] for row in csv.reader(file)][1:] == [
            ["c#", "2024", "2"],
            ["php", "2022", "8"],
        ]
    yearly_changes = reports.user_tag_yearly_change(
        spark, site, output_dir, min_questions=2, summaries=output_dir
    )
    assert collect_sorted_tuples(
        yearly_changes.where("tag = 'python'"), "user_name", "ask_year", "n_questions"
    ) == [
        ("Ana", "2022", 1),
        ("Ana", "2024", 1),
        ("ana ", "2024", 1),
    ]
    with pytest.raises(ValueError):
        reports.question_summary_tables(
            spark, site, answers_path="same", questions_path="same"
        )


def test_graph_load_is_idempotent(spark, site, tmp_path):
    for _ in range(2):
        edges = graph.qa_graph_edges(spark, site, str(tmp_path))
    assert_same_rows(edges, run_sql(SQL["qa_graph_edges"], site))
    assert sorted(read_parquet_tuples(tmp_path / "vertices" / "users", "id")) == list(
        zip([1, 2, 3, 4, 5, 6, 7, 8, 99])
    )
    dated_edge_types = {
        edge_type
        for edge_type, timestamp in read_parquet_tuples(
            tmp_path / "edges", "edge_type", "creation_date"
        )
        if timestamp
    }
    assert dated_edge_types == {"WROTE", "COMMENTED"}


@pytest.mark.parametrize("n_tags", [3, 12])
def test_expanding_pair_search_matches_brute_force(spark, source_of, n_tags):
    rng = random.Random(n_tags)
    posts = [
        make_question(
            user_id,
            user_id,
            "".join(f"<t{rng.randrange(n_tags)}>" for _ in range(rng.randrange(9))),
        )
        for user_id in range(150)
    ]
    for a, b in [(0, user_id) for user_id in range(1, 50)] + [
        rng.sample(range(150), 2) for _ in range(60)
    ]:
        posts += [answer(len(posts), a, b), answer(len(posts) + 1, b, a)]
    source = source_of(qa_posts=posts)
    pairs = find_closest_pairs(read_table(spark, source, "qa_posts"), first_circle=5)
    assert_same_rows(pairs, run_sql(SQL["connected_users_common_tags"], source))


def test_star_graph_with_identical_tags_avoids_enumerating_all_pairs(spark, source_of):
    n_users = 30_000
    posts = [make_question(user_id, user_id, "<a><b>") for user_id in range(n_users)]
    for user_id in range(1, n_users):
        posts += [
            answer(n_users + user_id, 0, user_id),
            answer(2 * n_users + user_id, user_id, 0),
        ]
    pairs = graph.connected_users_common_tags(spark, source_of(qa_posts=posts))
    assert collect_sorted_tuples(pairs) == [
        (0, user_id, 1, ["a", "b"], 2, user_id) for user_id in range(1, 21)
    ]


@pytest.mark.parametrize("ring", [False, True])
def test_star_graph_with_many_unique_tags_avoids_enumerating_all_pairs(
    spark, source_of, ring
):
    def make_tags(user_id):
        neighbour_tags = [f"ring{user_id}", f"ring{user_id + 1}"] if ring else []
        return "".join(
            f"<{tag}>"
            for tag in [
                "a",
                "b",
                *neighbour_tags,
                *(f"own{user_id}-{n}" for n in range(5)),
            ]
        )

    n_users = 20_000
    posts = [
        make_question(0, 0),
        *(
            make_question(user_id, user_id, make_tags(user_id))
            for user_id in range(1, n_users)
        ),
    ]
    for user_id in range(1, n_users):
        posts += [
            answer(n_users + user_id, 0, user_id),
            answer(2 * n_users + user_id, user_id, 0),
        ]
    pairs = graph.connected_users_common_tags(spark, source_of(qa_posts=posts))
    expected = [(rank if ring else 1, rank + 1, 2, 2 + ring) for rank in range(1, 21)]
    assert (
        collect_sorted_tuples(pairs, "user_a", "user_b", "distance", "n_common")
        == expected
    )


def test_recommendations_for_one_user(spark, site):
    expected = run_sql(f"FROM ({SQL['tag_recommendations']}) WHERE user_id = 1", site)
    assert_same_rows(graph.tag_recommendations(spark, site, user_id=1), expected)


def test_expertise_tags_and_weights_are_configurable(spark, site):
    experts = graph.top_experts_per_tag(
        spark, site, k=1, tags=["a"], weights=(1, 0, 0, 0)
    )
    assert collect_sorted_tuples(experts) == [("a", 7, 2.0, 1)]


def test_missing_counts_can_be_reported_as_zero(spark, site):
    shares = reports.user_answer_share(spark, site, missing_as_zero=True)
    assert collect_sorted_tuples(shares.where("user_id IN (5, 6)")) == [
        (5, 1, 0, 0),
        (6, 0, 0, 0),
    ]


def test_search_filters_and_limit_are_configurable(spark, site):
    searches = {
        "listed": {"among": {"id": [1, 2, 3, 10]}},
        "design": {"equals": {"tags": "<diséño>"}},
    }
    results = reports.question_filter_searches(spark, site, searches=searches, limit=2)
    assert collect_sorted_tuples(results, "search_name", "question_id") == [
        ("design", 7),
        ("listed", 1),
        ("listed", 3),
    ]


def test_comment_report_is_sorted_by_max_answers_desc_then_name_and_year(
    spark, site, tmp_path, like_a_cluster
):
    reports.user_year_comment_report(spark, site, str(tmp_path))
    with (tmp_path / "user_year_report.csv").open() as file:
        sort_keys = [
            (-int(row["max_answers"]), row["user_name"], row["ask_year"])
            for row in csv.DictReader(file)
        ]
    assert sort_keys == sorted(sort_keys) and sort_keys[0] == (-3, "Ana", "2024")
