"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from atalaya.cli import build_parser, main
from tests import awkward
from tests.rows import read_text_lines


def test_runs_job_with_paths_and_options(spark, source_of, tmp_path):
    posts_arg = f"qa_posts={source_of(qa_posts=awkward.POSTS)}/qa_posts.parquet"
    path_args = [
        "--table",
        posts_arg,
        "--output",
        str(tmp_path / "out"),
        "--result",
        str(tmp_path / "result"),
    ]
    main(["top_answered_questions", *path_args, "--k", "2"])
    assert read_text_lines(tmp_path / "out") == ["1\t3", "404\t1"]
    assert pq.read_table(tmp_path / "result").num_rows == 2


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (["tag_year_question_ranking", "--tags", "a, b"], "tags", ["a", "b"]),
        (
            ["news_search_page", "--first-day", "2025-01-02"],
            "first_day",
            date(2025, 1, 2),
        ),
        (["news_search_page", "--last-day", ""], "last_day", None),
        (
            ["news_ranked_search", "--field-weights", '{"title": 3}'],
            "field_weights",
            {"title": 3},
        ),
        (["dump_posts_ingest", "--strict"], "strict", True),
        (["user_year_question_stats", "--no-one-file"], "one_file", False),
    ],
)
def test_options_are_parsed_by_parameter_type(arguments, name, value):
    assert getattr(build_parser().parse_args(arguments), name) == value


@pytest.mark.parametrize(
    "arguments",
    [[], ["no_such_job"], ["tag_catalogue"], ["tag_catalogue", "--table", "unknown=x"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_help_lists_jobs():
    assert "expertise_scores" in build_parser().format_help()
