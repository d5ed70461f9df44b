"""User expertise scores per tag, based on activity, approval, reciprocal partners and discussion generated."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, array_size, desc, explode, expr, lit

from atalaya.functions.columns import rounded_ratio
from atalaya.functions.tags import distinct_tags
from atalaya.operators.ranking import top_k_per_group
from atalaya.plans.community.graph import add_stub_users, build_reciprocal_edges
from atalaya.plans.community.posts import (
    ANSWER,
    QUESTION,
    filter_owned_posts,
    questions,
)


class ExpertiseWeights(NamedTuple):
    """Integer weights of the four score components. Expertise is the weighted mean of the components."""

    activity: int = 3
    approval: int = 4
    n_partners: int = 2
    discussion: int = 1


def aggregate_participation(
    posts: DataFrame, tags: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate posts per user and tag, optionally limited to `tags`. Answers inherit their question's tags."""
    tag_names = (
        distinct_tags()
        if tags is None
        else array_intersect(distinct_tags(), lit(list(tags)))
    )
    threads = questions(posts).select(
        expr("id AS question_id"), "accepted_answer_id", tag_names.alias("names")
    )
    owned_posts = (
        filter_owned_posts(posts)
        .where(f"post_type_id IN ({QUESTION}, {ANSWER})")
        .selectExpr(
            "id",
            "user_id",
            "score",
            f"post_type_id = {ANSWER} AS is_answer",
            f"IF(post_type_id = {ANSWER}, parent_id, id) AS question_id",
        )
    )
    return (
        owned_posts.join(threads.where("size(names) > 0"), "question_id")
        .selectExpr("*", "explode(names) AS tag")
        .groupBy("user_id", "tag")
        .agg(
            expr("count_if(NOT is_answer) AS n_asked"),
            expr("count_if(is_answer) AS n_answered"),
            expr("count(*) AS n_total"),
            expr("coalesce(sum(score), 0) AS total_score"),
            expr("count_if(is_answer AND id = accepted_answer_id) AS n_accepted"),
        )
    )


def _compute_discussion_scores(posts: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Sum the mean comment and answer counts of each user's questions, weighted by number of matching tags."""
    weight = array_size(array_intersect(distinct_tags(), lit(list(tags)))).cast(
        "bigint"
    )
    mean_comments, mean_answers = (
        rounded_ratio(f"sum(weight * coalesce({count_column}, 0))", "sum(weight)")
        for count_column in ("comment_count", "answer_count")
    )
    weighted_questions = filter_owned_posts(questions(posts)).withColumn(
        "weight", weight
    )
    return weighted_questions.groupBy("user_id").agg(
        (mean_comments + mean_answers).cast("bigint").alias("discussion")
    )


def scores(
    posts: DataFrame, users: DataFrame, tags: Sequence[str], weights: ExpertiseWeights
) -> DataFrame:
    """Compute `expertise` and its four components for every user and every tag in `tags`."""
    tags = list(dict.fromkeys(tags))
    if not tags or sum(weights) <= 0:
        raise ValueError("give at least one tag, and weights with a positive sum")
    participation = aggregate_participation(posts, tags).selectExpr(
        "user_id", "tag", "n_total AS activity", "total_score + n_accepted AS approval"
    )
    partner_counts = (
        build_reciprocal_edges(posts)
        .groupBy("user_id")
        .agg(expr("count(*) AS n_partners"))
    )
    weighted_sum_sql = " + ".join(
        f"{weight} * {component}" for component, weight in weights._asdict().items()
    )
    return (
        add_stub_users(posts, users)
        .selectExpr("id AS user_id")
        .join(partner_counts, "user_id", "left")
        .join(_compute_discussion_scores(posts, tags), "user_id", "left")
        .withColumn("tag", explode(lit(tags)))
        .join(participation, ["user_id", "tag"], "left")
        .fillna(0, list(ExpertiseWeights._fields))
        .selectExpr(
            "user_id",
            "tag",
            *ExpertiseWeights._fields,
            f"double({weighted_sum_sql}) / {sum(weights)} AS expertise",
        )
    )


def get_top_experts(expertise_scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` users per tag among those with positive expertise."""
    positive_scores = expertise_scores.where("expertise > 0").select(
        "tag", "user_id", "expertise"
    )
    return top_k_per_group(positive_scores, ["tag"], [desc("expertise"), "user_id"], k)
