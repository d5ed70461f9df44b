"""The site-wide event fact table and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.operators.keys import find_missing_keys, union_all
from atalaya.plans.community.posts import ANSWER, QUESTION

# Additional event types. Questions and answers use their post type as the event type.
COMMENT, VOTE, SIGN_UP = 3, 4, 5

# Foreign keys as (table, column, target table).
FOREIGN_KEYS = (
    ("qa_posts", "owner_user_id", "qa_users"),
    ("qa_comments", "user_id", "qa_users"),
    ("qa_votes", "user_id", "qa_users"),
    ("qa_posts", "parent_id", "qa_posts"),
    ("qa_posts", "accepted_answer_id", "qa_posts"),
    ("qa_comments", "post_id", "qa_posts"),
    ("qa_votes", "post_id", "qa_posts"),
)


def build_event_facts(
    posts: DataFrame, comments: DataFrame, votes: DataFrame, users: DataFrame
) -> DataFrame:
    """Build a fact table with one row per question, answer, comment, vote and sign-up.

    `fact_id` combines the event type and the source row's id, so it is unique and stable across loads.
    """

    def select_events(df: DataFrame, event_type: int | str, *columns: str) -> DataFrame:
        return df.selectExpr(
            f"{event_type} AS event_type", "id AS source_id", "creation_date", *columns
        )

    questions_and_answers = posts.where(f"post_type_id IN ({QUESTION}, {ANSWER})")
    post_columns = (
        "id AS post_id",
        "parent_id",
        "accepted_answer_id",
        "owner_user_id AS user_id",
    )
    facts = union_all(
        [
            select_events(questions_and_answers, "post_type_id", *post_columns),
            select_events(comments, COMMENT, "post_id", "user_id", "id AS comment_id"),
            select_events(votes, VOTE, "post_id", "user_id", "id AS vote_id"),
            select_events(users, SIGN_UP, "id AS user_id"),
        ]
    )
    return facts.selectExpr("concat(event_type, ':', source_id) AS fact_id", "*")


def extract_posts_and_users(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract partial posts and users tables from the facts, restoring the source column names."""
    posts = facts.where(f"event_type IN ({QUESTION}, {ANSWER})").selectExpr(
        "post_id AS id",
        "event_type AS post_type_id",
        "user_id AS owner_user_id",
        "parent_id",
        "accepted_answer_id",
        "creation_date",
    )
    return posts, facts.where(f"event_type = {SIGN_UP}").selectExpr(
        "user_id AS id", "creation_date"
    )


def count_orphaned_facts(
    facts: DataFrame, foreign_key: str, target_df: DataFrame
) -> int:
    """Count the facts whose `foreign_key` references an id missing from `target_df`."""
    return (
        find_missing_keys(facts, foreign_key, target_df, "id")
        .agg(F.sum("n_rows"))
        .first()[0]
        or 0
    )


def find_orphaned_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the values of each key in FOREIGN_KEYS that are missing from its target table, with row counts."""
    return union_all(
        find_missing_keys(
            tables[source_table], column, tables[target_table], "id"
        ).selectExpr(f"'{source_table}.{column}' AS source_column", "*")
        for source_table, column, target_table in FOREIGN_KEYS
    )
