"""Tag usage: counts, co-occurrence, trends and user interests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
)

from atalaya.functions.tags import distinct_tags, extract_tags
from atalaya.plans.community.posts import (
    ANSWER,
    QUESTION,
    filter_owned_posts,
    questions,
)

# Default technology tags for rankings and expertise scores.
STUDIED_TAGS = ("python", "java", "javascript", "c#", "php")
IDS_PER_SEGMENT = 1 << 16

# Output labels for growing, declining and stable trends.
GROWING = "CRECIMIENTO"
DECLINING = "DECLIVE"
STABLE = "ESTABLE"


def count_tags_by_year(posts: DataFrame) -> DataFrame:
    """Count occurrences of each tag per year, including duplicates within a question."""
    question_tags = questions(posts).select(
        expr("year(creation_date) AS ask_year"), explode(extract_tags()).alias("tag")
    )
    return question_tags.groupBy("ask_year", "tag").agg(expr("count(*) AS n_questions"))


def count_questions_by_tag(posts: DataFrame) -> DataFrame:
    """Count the questions with each tag."""
    question_tags = questions(posts).select(explode(distinct_tags()).alias("tag"))
    return question_tags.groupBy("tag").agg(expr("count(*) AS n_questions"))


def count_matching_tags(posts: DataFrame, pattern: str) -> DataFrame:
    """Return one row counting tags that fully match `pattern` (`n_uses`) and their questions (`n_questions`)."""
    matching_tags = F.filter(
        distinct_tags(), lambda tag: tag.rlike(rf"\A(?:{pattern})\z")
    )
    match_counts = questions(posts).select(array_size(matching_tags).alias("n"))
    return match_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_uses", "count_if(n > 0) AS n_questions"
    )


def count_tag_pairs(posts: DataFrame) -> DataFrame:
    """Count questions per unordered tag pair. Pairs come from each question's small tag array, avoiding a join."""
    return (
        questions(posts)
        .select(sort_array(distinct_tags()).alias("names"))
        .selectExpr("names", "posexplode(names) AS (position, tag_a)")
        .selectExpr(
            "tag_a", "explode(slice(names, position + 2, size(names))) AS tag_b"
        )
        .groupBy("tag_a", "tag_b")
        .agg(expr("count(*) AS n_questions"))
    )


def monthly_activity(posts: DataFrame, answer_weight: float = 0.5) -> DataFrame:
    """Compute weighted post counts per tag and month, with the `delta` from the tag's previous active month.

    Posts are pre-aggregated by thread and month before the tag join, so large threads contribute few rows.
    """
    thread_activity = (
        posts.where(f"post_type_id IN ({QUESTION}, {ANSWER})")
        .groupBy(
            expr(f"IF(post_type_id = {QUESTION}, id, parent_id) AS id"),
            expr("trunc(creation_date, 'month') AS month"),
        )
        .agg(
            expr(
                f"sum(IF(post_type_id = {QUESTION}, 1D, double({answer_weight}))) AS weight"
            )
        )
    )
    tag_activity = (
        thread_activity.join(
            questions(posts).select("id", distinct_tags().alias("names")), "id"
        )
        .selectExpr("explode(names) AS tag", "month", "weight")
        .groupBy("tag", "month")
        .agg(expr("sum(weight) AS activity"))
    )
    return tag_activity.selectExpr(
        "tag",
        "date_format(month, 'yyyy-MM') AS year_month",
        "activity",
        "activity - lag(activity) OVER (PARTITION BY tag ORDER BY month) AS delta",
    )


def classify_trends(tag_activity: DataFrame, n_months: int = 6) -> DataFrame:
    """Classify each tag's trend by the mean of its latest `n_months` deltas from `monthly_activity`."""
    recency_rank = row_number().over(
        Window.partitionBy("tag").orderBy(desc("year_month"))
    )
    recent_activity = (
        tag_activity.where("delta IS NOT NULL")
        .withColumn("recency", recency_rank)
        .where(f"recency <= {n_months}")
    )
    mean_deltas = recent_activity.groupBy("tag").agg(
        expr("avg(delta) AS mean_delta"), expr("int(count(*)) AS n_months")
    )
    return mean_deltas.selectExpr(
        "tag",
        f"CASE sign(mean_delta) WHEN 1 THEN '{GROWING}' WHEN -1 THEN '{DECLINING}' ELSE '{STABLE}' END trend",
        "mean_delta",
        "string(CAST(bround(mean_delta, 1) AS decimal(20, 1))) AS mean_text",
        "n_months",
    )


def get_user_interests(posts: DataFrame) -> DataFrame:
    """Count questions per user and tag."""
    user_tags = filter_owned_posts(questions(posts)).select(
        "user_id", explode(distinct_tags()).alias("tag")
    )
    return user_tags.groupBy("user_id", "tag").agg(expr("count(*) AS n_questions"))


def build_user_profiles(posts: DataFrame) -> DataFrame:
    """Build a map of tag counts and a sorted tag list per asker, both bounded by the number of distinct tags."""
    user_tags = filter_owned_posts(questions(posts)).select(
        "user_id", explode(extract_tags()).alias("tag")
    )
    return (
        user_tags.groupBy("user_id", "tag")
        .count()
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(tag, `count`))) AS entries"))
        .selectExpr(
            "user_id",
            "map_from_entries(entries) AS tag_counts",
            "entries.tag AS tag_list",
        )
    )


def build_user_list_segments(
    posts: DataFrame, ids_per_segment: int = IDS_PER_SEGMENT
) -> DataFrame:
    """Collect each tag's askers into sorted lists of bounded length, one per range of user ids."""
    return (
        get_user_interests(posts)
        .groupBy("tag", expr(f"user_id DIV {ids_per_segment} AS segment"))
        .agg(
            expr("sum(n_questions) AS n_questions"),
            expr("sort_array(collect_list(user_id)) AS user_ids"),
        )
    )


def merge_user_list_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into one row per tag listing all its askers.

    Counting, deduplication and sorting happen per segment, so the final task for a tag only combines the results.
    """
    return segments.groupBy("tag").agg(
        expr("sum(n_questions) AS n_questions"),
        expr("sum(size(user_ids)) AS n_users"),
        expr(
            "flatten(sort_array(collect_list(struct(segment, user_ids))).user_ids) AS user_ids"
        ),
    )
