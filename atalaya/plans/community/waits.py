"""Wait time metrics: time to first question, first answer and accepted answer.

Negative durations, caused by merged accounts and migrated posts, are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from atalaya.operators.keys import union_all
from atalaya.operators.ranking import percent_rank
from atalaya.plans.community.posts import (
    filter_owned_posts,
    questions,
    get_answers_with_parent_id,
)
from atalaya.session import materialise

MS_PER_HOUR = 3_600_000


def _ms_between(start: str, end: str) -> str:
    return f"unix_millis({end}) - unix_millis({start})"


def first_question_waits(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the time from sign-up to first question for every user who asked one."""
    first_question_times = (
        filter_owned_posts(questions(posts))
        .groupBy("user_id")
        .agg(expr("min(creation_date) AS first_question_at"))
    )
    return (
        users.selectExpr("id AS user_id", "creation_date AS signed_up_at")
        .join(first_question_times, "user_id")
        .selectExpr(
            "*", f"{_ms_between('signed_up_at', 'first_question_at')} AS wait_ms"
        )
    )


def first_answer_times(posts: DataFrame) -> DataFrame:
    """Return the earliest answer timestamp for each answered `question_id`."""
    return (
        get_answers_with_parent_id(posts)
        .groupBy("question_id")
        .agg(expr("min(creation_date) AS first_answer_at"))
    )


def response_times(posts: DataFrame) -> DataFrame:
    """Return the timestamps and wait times of each question's first and accepted answers.

    The accepted answer's join key includes its parent id, so an answer to a different question is ignored.
    """
    answer_times = get_answers_with_parent_id(posts).selectExpr(
        "question_id", "id AS accepted_answer_id", "creation_date AS accepted_answer_at"
    )
    return (
        questions(posts)
        .selectExpr(
            "id AS question_id", "creation_date AS asked_at", "accepted_answer_id"
        )
        .join(first_answer_times(posts), "question_id", "left")
        .join(answer_times, ["question_id", "accepted_answer_id"], "left")
        .selectExpr(
            "question_id",
            "asked_at",
            "first_answer_at",
            "accepted_answer_at",
            f"{_ms_between('asked_at', 'first_answer_at')} AS first_answer_ms",
            f"{_ms_between('asked_at', 'accepted_answer_at')} AS accepted_answer_ms",
        )
    )


def average_waits(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the site-wide mean of each wait time metric. Always returns three rows."""

    def summarise_waits(waits: DataFrame, **measure_columns: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{measure}' measure, count({ms_column}) n_cases, avg({ms_column}) / {MS_PER_HOUR} mean_hours)"
            for measure, ms_column in measure_columns.items()
        )
        return waits.agg(expr(f"array({structs_sql}) AS measures")).selectExpr(
            "inline(measures)"
        )

    question_summary = summarise_waits(
        first_question_waits(posts, users), first_question="wait_ms"
    )
    answer_summary = summarise_waits(
        response_times(posts),
        first_answer="first_answer_ms",
        accepted_answer="accepted_answer_ms",
    )
    return union_all([question_summary, answer_summary]).selectExpr(
        "*", "mean_hours / 24 AS mean_days"
    )


def responder_percentiles(posts: DataFrame) -> DataFrame:
    """Compute each user's percentile rank by mean response time on the questions they answered first."""
    first_answers = (
        get_answers_with_parent_id(posts)
        .groupBy("question_id")
        .agg(expr("min(struct(creation_date, id, owner_user_id)) AS answer"))
        .selectExpr(
            "question_id", "answer.creation_date AS answered_at", "answer.owner_user_id"
        )
    )
    waits = (
        filter_owned_posts(first_answers)
        .join(
            questions(posts).selectExpr("id AS question_id", "creation_date"),
            "question_id",
        )
        .selectExpr(
            "user_id", "unix_micros(answered_at) - unix_micros(creation_date) AS micros"
        )
    )
    # Use an exact decimal sum so that equal means compare equal regardless of row order.
    user_stats = waits.groupBy("user_id").agg(
        expr("count(*) AS n_first_answers"),
        expr(
            "double(sum(CAST(micros AS decimal(19)))) / count(*) / 1e6 AS mean_seconds"
        ),
        expr("min(micros) / 1e6 AS min_seconds"),
    )
    ranked = percent_rank(materialise(user_stats), "mean_seconds", "percentile_rank")
    return ranked.select(*user_stats.columns, "percentile_rank")
