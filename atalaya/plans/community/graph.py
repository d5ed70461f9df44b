"""The site's property graph, reciprocal user relationships and tag recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from atalaya.functions.tags import distinct_tags
from atalaya.operators.joins import salted_join
from atalaya.operators.keys import union_all
from atalaya.plans.community.posts import (
    ANSWER,
    QUESTION,
    filter_owned_posts,
    questions,
    get_answers_with_parent_id,
)
from atalaya.plans.community.tags import get_user_interests, count_questions_by_tag
from atalaya.session import materialise


def find_reciprocal_pairs(posts: DataFrame) -> DataFrame:
    """Find pairs of users who answered each other's questions, with `user_a` < `user_b`.

    Grouping by the unordered pair checks both directions in one aggregation, avoiding a self-join.
    """
    askers = questions(posts).selectExpr("id AS question_id", "owner_user_id AS asker")
    answerers = get_answers_with_parent_id(posts).selectExpr(
        "question_id", "owner_user_id AS helper"
    )
    return (
        answerers.join(askers, "question_id")
        .where("helper != asker")
        .groupBy(
            expr("least(helper, asker) AS user_a"),
            expr("greatest(helper, asker) AS user_b"),
        )
        .agg(expr("any(helper < asker) AND any(helper > asker) AS mutual"))
        .where("mutual")
        .drop("mutual")
    )


def build_reciprocal_edges(posts: DataFrame) -> DataFrame:
    """Expand each pair from `find_reciprocal_pairs` into two directed (`user_id`, `partner_id`) edges."""
    bidirectional_sql = (
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, partner_id)"
    )
    return find_reciprocal_pairs(posts).selectExpr(bidirectional_sql)


def add_stub_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Add an id-only row for each post owner missing from `users`.

    `origin` is 'stub' for these rows and 'snapshot' for existing users.
    """
    owner_ids = filter_owned_posts(posts).selectExpr("user_id AS id").distinct()
    snapshot_users = users.withColumn("origin", lit("snapshot"))
    return snapshot_users.join(owner_ids, "id", "full").fillna({"origin": "stub"})


def label_user_updates(updates: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Set each update's `origin`: 'inserted' for users seen only in exports, otherwise 'updated'."""
    return updates.join(existing_users.select("id", "origin"), "id", "left").withColumn(
        "origin", expr("IF(origin != 'inserted', 'updated', 'inserted')")
    )


def vertices(
    posts: DataFrame, users: DataFrame, comments: DataFrame
) -> dict[str, DataFrame]:
    """Return the vertex tables by name, each keyed by `id`."""
    label_sql = f"CASE post_type_id WHEN {QUESTION} THEN 'Question' WHEN {ANSWER} THEN 'Answer' ELSE 'Post' END"
    return {
        "users": add_stub_users(posts, users),
        "posts": posts.withColumn("label", expr(label_sql)),
        "comments": comments,
        "tags": count_questions_by_tag(posts).withColumnRenamed("tag", "id"),
    }


def edges(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """Return all distinct edges as `edge_type`, `src` and `dst`; WROTE and COMMENTED have a `creation_date`."""

    def select_edges(df: DataFrame, *edge_specs: tuple[str, str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{edge_type}', string({src}), string({dst}), "
            + (
                "creation_date"
                if edge_type in ("WROTE", "COMMENTED")
                else "timestamp(NULL)"
            )
            for edge_type, src, dst in edge_specs
        )
        return df.selectExpr(
            f"stack({len(edge_specs)}, {stack_args}) AS (edge_type, src, dst, creation_date)"
        )

    question_posts = questions(posts)
    valid_answers = get_answers_with_parent_id(posts).join(
        question_posts.selectExpr("id AS question_id"), "question_id", "left_semi"
    )
    question_tags = question_posts.select("id", explode(distinct_tags()).alias("tag"))
    valid_comments = comments.join(
        add_stub_users(posts, users).selectExpr("id AS user_id"), "user_id", "left_semi"
    ).join(posts.selectExpr("id AS post_id"), "post_id", "left_semi")
    return union_all(
        [
            select_edges(filter_owned_posts(posts), ("WROTE", "user_id", "id")),
            select_edges(valid_answers, ("ANSWERS", "id", "question_id")),
            select_edges(
                question_tags, ("TAGGED_WITH", "id", "tag"), ("TAGS", "tag", "id")
            ),
            select_edges(
                get_user_interests(posts), ("INTERESTED_IN", "user_id", "tag")
            ),
            select_edges(
                build_reciprocal_edges(posts), ("RECIPROCATE", "user_id", "partner_id")
            ),
            select_edges(
                valid_comments, ("COMMENTED", "user_id", "id"), ("ON", "id", "post_id")
            ),
        ]
    )


def recommend_tags(posts: DataFrame, user_id: int | None = None) -> DataFrame:
    """Recommend tags that a user's reciprocal partners ask about but the user does not, ranked by partner count."""
    reciprocal_edges = build_reciprocal_edges(posts)
    if user_id is not None:
        reciprocal_edges = reciprocal_edges.where(col("user_id") == user_id)
    interests = get_user_interests(posts).select("user_id", "tag")
    recommendations = (
        salted_join(
            materialise(reciprocal_edges),
            interests.withColumnRenamed("user_id", "partner_id"),
            "partner_id",
        )
        .groupBy("user_id", "tag")
        .agg(expr("count(*) AS n_friends"))
        .join(interests, ["user_id", "tag"], "left_anti")
    )
    # Each window partition has at most one row per tag, regardless of the user's partner and post counts.
    return recommendations.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, tag) AS place",
    )
