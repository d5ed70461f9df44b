"""Filters and per-question aggregates for the posts table, which stores both questions and answers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from atalaya.operators.ranking import with_row_number, top_k_per_group

QUESTION, ANSWER = 1, 2

# Columns that are populated only for questions.
QUESTION_ONLY_COLUMNS = (
    "accepted_answer_id",
    "answer_count",
    "closed_date",
    "favorite_count",
    "tags",
    "title",
    "view_count",
)


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(f"post_type_id = {QUESTION}")


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(f"post_type_id = {ANSWER}")


def filter_owned_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null `owner_user_id` and copy it to `user_id`."""
    return posts.where("owner_user_id IS NOT NULL").selectExpr(
        "*", "owner_user_id AS user_id"
    )


def get_answers_with_parent_id(posts: DataFrame) -> DataFrame:
    """Return answers with a non-null `parent_id`, renamed to `question_id`. The question need not exist."""
    return (
        answers(posts)
        .where("parent_id IS NOT NULL")
        .withColumnRenamed("parent_id", "question_id")
    )


def answer_counts(posts: DataFrame) -> DataFrame:
    """Return `n_answers` for each `question_id` with at least one answer."""
    return (
        get_answers_with_parent_id(posts)
        .groupBy("question_id")
        .agg(expr("count(*) AS n_answers"))
    )


def rank_by_answer_count(posts: DataFrame) -> DataFrame:
    """Rank answered questions by descending answer count as `place`, breaking ties by lowest id."""
    return with_row_number(answer_counts(posts), [], [desc("n_answers"), "question_id"])


def get_most_answered(posts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` questions by answer count. Unlike `rank_by_answer_count`, break ties by highest id."""
    return top_k_per_group(
        answer_counts(posts), [], [desc("n_answers"), desc("question_id")], k
    )


def audit_answer_counts(posts: DataFrame) -> DataFrame:
    """Compare each answered question's stored `answer_count` with its actual number of answers."""
    declared_counts = questions(posts).selectExpr(
        "id AS question_id", "bigint(coalesce(answer_count, 0)) AS declared_count"
    )
    return declared_counts.join(answer_counts(posts), "question_id").selectExpr(
        *declared_counts.columns,
        "n_answers AS actual_count",
        "declared_count = n_answers AS is_consistent",
    )


def get_question_owners(posts: DataFrame) -> DataFrame:
    """Return each question's owner and creation year, with the year as a string."""
    return questions(posts).selectExpr(
        "id AS question_id",
        "owner_user_id",
        "date_format(creation_date, 'yyyy') AS ask_year",
    )


def summarise_questions(posts: DataFrame) -> DataFrame:
    """Add the answer count and total answer score to `get_question_owners`; both are 0 if unanswered."""
    answer_totals = (
        get_answers_with_parent_id(posts)
        .groupBy("question_id")
        .agg(expr("count(*) AS n_answers"), expr("sum(score) AS score_total"))
    )
    return (
        get_question_owners(posts)
        .join(answer_totals, "question_id", "left")
        .fillna(0, ["n_answers", "score_total"])
    )
