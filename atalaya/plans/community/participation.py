"""Distributions of question and answer activity across users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from atalaya.plans.community.posts import (
    ANSWER,
    QUESTION,
    answers,
    filter_owned_posts,
    questions,
)

SHARE_BIN_WIDTH = 9
LAST_SHARE_BIN = 12


def _filter_owned_questions_and_answers(posts: DataFrame) -> DataFrame:
    return filter_owned_posts(posts).where(f"post_type_id IN ({QUESTION}, {ANSWER})")


def _build_histogram(
    counts_per_user: DataFrame, count_column: str, max_count: int
) -> DataFrame:
    return (
        counts_per_user.where(f"{count_column} <= {max_count}")
        .groupBy(count_column)
        .agg(expr("count(*) AS n_users"))
    )


def question_histogram(posts: DataFrame, max_questions: int) -> DataFrame:
    """Count question owners by number of questions asked, up to `max_questions`."""
    counts_per_user = (
        filter_owned_posts(questions(posts))
        .groupBy("user_id")
        .agg(expr("count(*) AS n_questions"))
    )
    return _build_histogram(counts_per_user, "n_questions", max_questions)


def answer_histogram(posts: DataFrame, users: DataFrame, max_answers: int) -> DataFrame:
    """Count known users by number of answers posted, from 0 to `max_answers`."""
    answer_counts = (
        filter_owned_posts(answers(posts))
        .groupBy("user_id")
        .agg(expr("count(*) AS n_answers"))
    )
    counts_per_user = (
        users.selectExpr("id AS user_id")
        .join(answer_counts, "user_id", "left")
        .fillna(0, ["n_answers"])
    )
    return _build_histogram(counts_per_user, "n_answers", max_answers)


def compute_answer_shares(
    posts: DataFrame, users: DataFrame, missing_as_zero: bool = False
) -> DataFrame:
    """Compute each user's answers as a fraction of their total questions and answers."""
    post_counts = (
        _filter_owned_questions_and_answers(posts)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_posts"),
            expr(f"nullif(count_if(post_type_id = {ANSWER}), 0) n_answers"),
        )
    )
    shares = (
        users.selectExpr("id AS user_id")
        .join(post_counts, "user_id", "left")
        .selectExpr("*", "coalesce(n_answers / n_posts, 0D) AS answer_share")
    )
    return shares.fillna(0, ["n_posts", "n_answers"]) if missing_as_zero else shares


def share_histogram(shares: DataFrame) -> DataFrame:
    """Count users from `compute_answer_shares` per bin: 0%, eleven bins of nine percentage points, and 100%.

    The eleven inner bins end just below 99%, so shares in [99%, 100%) are excluded.
    """
    inner_bin_sql = f"100 * n_answers DIV ({SHARE_BIN_WIDTH} * n_posts) + 1"
    binned = shares.selectExpr(
        f"""CASE WHEN coalesce(n_answers, 0) = 0 THEN 0
                 WHEN n_answers = n_posts THEN {LAST_SHARE_BIN}
                 ELSE nullif({inner_bin_sql}, {LAST_SHARE_BIN}) END AS bin_no""",
        "1 AS weight",
    )
    all_bins = shares.sparkSession.range(0, LAST_SHARE_BIN + 1, 1, 1).selectExpr(
        "id AS bin_no", "0 AS weight"
    )
    bin_counts = (
        binned.dropna()
        .unionByName(all_bins)
        .groupBy("bin_no")
        .agg(expr("sum(weight) AS n_users"))
    )
    return bin_counts.selectExpr(
        "int(bin_no) AS bin_no",
        f"""CASE bin_no WHEN 0 THEN '0%' WHEN {LAST_SHARE_BIN} THEN '100%'
                 ELSE concat({SHARE_BIN_WIDTH} * (bin_no - 1) + 1, '-', {SHARE_BIN_WIDTH} * bin_no, '%')
            END AS bin_label""",
        "n_users",
    )


def daily_activity(posts: DataFrame) -> DataFrame:
    """Count questions and answers per user and active day."""
    return (
        _filter_owned_questions_and_answers(posts)
        .groupBy("user_id", expr("date(creation_date) AS activity_date"))
        .agg(
            expr(f"count_if(post_type_id = {QUESTION}) AS questions_asked"),
            expr(f"count_if(post_type_id = {ANSWER}) AS answers_given"),
        )
    )
