"""Yearly reports per user and per tag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    desc,
    explode,
    expr,
    lit,
    lower,
)

from atalaya.functions.columns import rounded_ratio
from atalaya.functions.tags import split_tags, extract_tags
from atalaya.operators.ranking import dense_rank_descending, with_row_number
from atalaya.plans.community.posts import (
    filter_owned_posts,
    summarise_questions,
    questions,
)


def select_user_names(users: DataFrame) -> DataFrame:
    return users.selectExpr("id AS user_id", "display_name AS user_name")


def stored_counters_by_name(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate question counts and the site's stored counters per user name and year.

    Users with the same display name are grouped together.
    """
    user_totals = (
        filter_owned_posts(questions(posts))
        .groupBy("user_id", expr("date_format(creation_date, 'yyyy') AS ask_year"))
        .agg(
            expr("count(*) AS n"),
            expr("count(answer_count) AS n_counted"),
            expr("sum(answer_count) AS answers"),
            expr("sum(comment_count) AS comments"),
            expr("max(answer_count) AS most"),
        )
    )
    return (
        user_totals.join(select_user_names(users), "user_id")
        .groupBy("user_name", "ask_year")
        .agg(
            expr("sum(n) AS n_questions"),
            expr("sum(answers) AS total_answers"),
            expr("sum(comments) AS total_comments"),
            rounded_ratio("sum(answers)", "sum(n_counted)", 2).alias("mean_answers"),
            expr("max(most) AS max_answers"),
        )
    )


def actual_counts_by_user(
    posts: DataFrame, users: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count questions and their answers and comments per user and year, ignoring the stored counters."""
    comment_counts = comments.groupBy(expr("post_id AS question_id")).agg(
        expr("count(*) AS n_comments")
    )
    user_totals = (
        filter_owned_posts(summarise_questions(posts))
        .join(comment_counts, "question_id", "left")
        .groupBy("user_id", "ask_year")
        .agg(
            expr("count(*) AS n_questions"),
            expr("sum(n_answers) AS total_answers"),
            expr("coalesce(sum(n_comments), 0) AS total_comments"),
            rounded_ratio("sum(n_answers)", "count(*)", 2).alias("mean_answers"),
            expr("max(n_answers) AS max_answers"),
        )
    )
    totals_with_names = user_totals.join(select_user_names(users), "user_id")
    return totals_with_names.select(
        "user_id", "ask_year", "user_name", *user_totals.columns[2:]
    )


def rank_questions_by_tag_year(
    posts: DataFrame,
    question_owners: DataFrame,
    answer_counts: DataFrame,
    tags: Sequence[str],
) -> DataFrame:
    """Rank questions by answer count within each requested tag and year.

    `tags` are trimmed and lowercased. A question needs at least one case-sensitive match to qualify,
    and is then listed under every requested tag that it matches case-insensitively.
    """
    normalised_tags = sorted({tag.strip().lower() for tag in tags} - {""})
    if not normalised_tags:
        raise ValueError("give at least one tag to study")
    requested_tags = lit(normalised_tags)
    matching_questions = (
        questions(posts)
        .where(arrays_overlap(extract_tags(), requested_tags))
        .select(
            expr("id AS question_id"),
            array_intersect(requested_tags, extract_tags(lower("tags"))).alias("names"),
        )
    )
    question_tags = (
        matching_questions.join(question_owners, "question_id")
        .join(answer_counts, "question_id")
        .selectExpr("explode(names) AS tag", "ask_year", "question_id", "n_answers")
    )
    numbered = with_row_number(
        question_tags, ["tag", "ask_year"], [desc("n_answers"), "question_id"]
    )
    ranked = dense_rank_descending(
        numbered, ["tag", "ask_year"], "n_answers", "dense_place"
    )
    return ranked.selectExpr(
        *question_tags.columns, "int(place) AS place", "dense_place"
    )


def yearly_change_by_name_and_tag(
    posts: DataFrame,
    question_owners: DataFrame,
    users: DataFrame,
    min_questions: int = 0,
) -> DataFrame:
    """Count questions per user name, tag and year, with the change from the previous active year.

    Users with fewer than `min_questions` questions in total are excluded.
    """
    owned_questions = filter_owned_posts(question_owners)
    user_names = select_user_names(users)
    if min_questions > 1:
        eligible_users = (
            owned_questions.groupBy("user_id")
            .count()
            .where(f"`count` >= {min_questions}")
        )
        user_names = user_names.join(eligible_users, "user_id", "left_semi")
    yearly_counts = (
        owned_questions.join(
            questions(posts).selectExpr("id AS question_id", "tags"), "question_id"
        )
        .select("user_id", "ask_year", explode(split_tags()).alias("tag"))
        .groupBy("user_id", "tag", "ask_year")
        .count()
        .join(user_names, "user_id")
        .groupBy("user_name", "tag", "ask_year")
        .agg(expr("sum(`count`) AS n_questions"))
    )
    previous_count_sql = (
        "lag(n_questions) OVER (PARTITION BY user_name, tag ORDER BY ask_year)"
    )
    return yearly_counts.selectExpr(
        "*", f"coalesce(n_questions - {previous_count_sql}, 0) AS yearly_change"
    )
