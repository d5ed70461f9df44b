"""Query-specific lookup tables and searches on non-key columns."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, lit, when

from atalaya.functions.text import fold
from atalaya.operators.joins import join_aggregate
from atalaya.operators.keys import get_latest_per_key
from atalaya.operators.ranking import with_row_number, top_k_per_group
from atalaya.plans.community.posts import (
    QUESTION_ONLY_COLUMNS,
    filter_owned_posts,
    questions,
    get_answers_with_parent_id,
)
from atalaya.plans.community.reports import select_user_names


def answers_by_question(posts: DataFrame) -> DataFrame:
    """Deduplicate answers by question and creation time, keeping the highest answer id."""
    keys = ["question_id", "creation_date"]
    answers = (
        get_answers_with_parent_id(posts)
        .drop("post_type_id", *QUESTION_ONLY_COLUMNS)
        .withColumnRenamed("id", "answer_id")
    )
    return get_latest_per_key(
        answers, keys, ["answer_id"], expr("count(*) - 1 AS n_replaced")
    )


def rank_answers_by_recency(deduplicated_answers: DataFrame) -> DataFrame:
    """Rank the rows of `answers_by_question` within each question, newest first, omitting text columns."""
    answer_metadata = deduplicated_answers.select(
        "question_id",
        "creation_date",
        "answer_id",
        "owner_user_id",
        "score",
        "n_replaced",
    )
    ranked = with_row_number(answer_metadata, ["question_id"], [desc("creation_date")])
    return ranked.withColumn("place", expr("int(place)"))


def get_questions_with_author_names(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return owned questions with their author's name, which is null for an unknown author."""
    return (
        filter_owned_posts(questions(posts))
        .join(select_user_names(users), "user_id", "left")
        .selectExpr(
            "id AS question_id",
            "user_name",
            "owner_user_id",
            "title AS question_title",
            "tags AS question_tags",
        )
    )


def with_calendar_columns(posts: DataFrame) -> DataFrame:
    """Add the year and month in which each post was created."""
    return posts.selectExpr(
        "*",
        "year(creation_date) AS ask_year",
        "month(creation_date) AS ask_month",
        "date_format(creation_date, 'yyyy-MM') AS year_month",
    )


def build_author_histories(dated_questions: DataFrame) -> DataFrame:
    """Number each author's questions chronologically and add the mean score per author and timestamp."""
    owned_questions = filter_owned_posts(dated_questions).selectExpr(
        "id AS question_id",
        "owner_user_id",
        "creation_date",
        "title",
        "score",
        "ask_year",
        "ask_month",
        "year_month",
    )
    group_keys = ["owner_user_id", "creation_date"]
    mean_scores = owned_questions.groupBy(*group_keys).agg(
        expr("avg(score) AS mean_score_at_time")
    )
    numbered = with_row_number(
        join_aggregate(owned_questions, mean_scores, group_keys),
        ["owner_user_id"],
        ["creation_date", "question_id"],
    )
    return numbered.select(*owned_questions.columns, "place", "mean_score_at_time")


def monthly_scores(dated_questions: DataFrame) -> DataFrame:
    """Compute score statistics per month. Supports both batch and streaming DataFrames."""
    return dated_questions.groupBy("year_month").agg(
        expr("count(*) AS n_questions"),
        expr("min(score) AS min_score"),
        expr("max(score) AS max_score"),
        expr("avg(score) AS mean_score"),
    )


@dataclass(frozen=True)
class SearchCriteria:
    """Per-column filters combined with AND. `equals` and `starts_with` ignore case and diacritics."""

    above: Mapping[str, float] = field(default_factory=dict)
    between: Mapping[str, Sequence[float]] = field(default_factory=dict)
    among: Mapping[str, Sequence] = field(default_factory=dict)
    equals: Mapping[str, str] = field(default_factory=dict)
    starts_with: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> Column:
        conditions = [
            *(col(column) > bound for column, bound in self.above.items()),
            *(col(column).between(*bounds) for column, bounds in self.between.items()),
            *(col(column).isin(list(values)) for column, values in self.among.items()),
            *(
                fold(column) == fold(lit(value))
                for column, value in self.equals.items()
            ),
            *(
                fold(column).startswith(fold(lit(prefix)))
                for column, prefix in self.starts_with.items()
            ),
        ]
        return reduce(operator.and_, conditions, lit(True))


# Default searches, used when the caller specifies none.
STANDARD_SEARCHES = {
    "high_score": SearchCriteria(above={"score": 20}),
    "score_band": SearchCriteria(between={"score": (15, 50)}),
    "popular": SearchCriteria(above={"view_count": 1000, "score": 10}),
    "busy": SearchCriteria(
        above={"view_count": 500, "answer_count": 2}, between={"score": (5, 50)}
    ),
    "tags_equal": SearchCriteria(equals={"tags": "<diseno>"}),
    "tags_prefix": SearchCriteria(starts_with={"tags": "<expresion"}),
}


def search_questions(
    posts: DataFrame, searches: Mapping[str, SearchCriteria], limit: int | None = None
) -> DataFrame:
    """Run all searches in one scan. If `limit` is set, keep that many top-scoring matches per search."""
    if not searches:
        raise ValueError("give at least one search")
    conditions = {name: criteria.condition() for name, criteria in searches.items()}
    matched_searches = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    matches = (
        questions(posts)
        .where(reduce(operator.or_, conditions.values()))
        .select(
            explode(matched_searches).alias("search_name"),
            expr("id AS question_id"),
            "score",
            "title",
        )
        .where("search_name IS NOT NULL")
    )
    if limit is None:
        return matches
    return top_k_per_group(
        matches, ["search_name"], [desc("score"), "question_id"], limit
    ).drop("place")
