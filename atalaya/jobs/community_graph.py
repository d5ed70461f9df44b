"""Graph jobs for the Q&A site: user connections, recommendations and expert rankings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators.keys import require_unique
from atalaya.plans.community import connections, expertise, graph
from atalaya.plans.community.tags import STUDIED_TAGS
from atalaya.session import resolve_output_folder, run_concurrently
from atalaya.sources.sinks import write_table
from atalaya.sources.tables import Source, read_table

DEFAULT_WEIGHTS = expertise.ExpertiseWeights()


def qa_graph_edges(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build property graph tables from posts, users, comments and tags.

    Writes `vertices/<kind>`, validating key uniqueness, and `edges`, partitioned by edge type.
    """
    folder = resolve_output_folder(spark, output)
    tables = [
        read_table(spark, source, name)
        for name in ("qa_posts", "qa_users", "qa_comments")
    ]
    vertex_dfs = graph.vertices(*tables)
    edges_df = graph.edges(*tables)

    def write_vertices(kind: str) -> None:
        require_unique(
            write_table(vertex_dfs[kind], f"{folder}/vertices/{kind}"), "id", kind
        )

    stored_edges_df, *_ = run_concurrently(
        spark,
        lambda: write_table(edges_df, f"{folder}/edges", folder_per="edge_type"),
        *(partial(write_vertices, kind) for kind in vertex_dfs),
    )
    return stored_edges_df.select("edge_type", "src", "dst")


def reciprocal_user_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of users who have answered each other's questions."""
    return graph.find_reciprocal_pairs(read_table(spark, source, "qa_posts"))


def connected_users_common_tags(
    spark: SparkSession, source: Source, *, k: int = 20, min_common: int = 2
) -> DataFrame:
    """Find the user pairs within three reciprocal hops that share the most tags."""
    return connections.find_closest_pairs(
        read_table(spark, source, "qa_posts"), k, min_common
    )


def tag_recommendations(
    spark: SparkSession, source: Source, *, user_id: int | None = None
) -> DataFrame:
    """Recommend tags that a user's partners have asked about but the user has not, for one or all users."""
    return graph.recommend_tags(read_table(spark, source, "qa_posts"), user_id)


def user_tag_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate question, answer and accepted answer counts and total score by user and tag."""
    return expertise.aggregate_participation(read_table(spark, source, "qa_posts"))


def _compute_expertise_scores(
    spark: SparkSession, source: Source, tags: Sequence[str], weights: Sequence[int]
) -> DataFrame:
    posts_df = read_table(spark, source, "qa_posts")
    users_df = read_table(spark, source, "qa_users")
    return expertise.scores(
        posts_df, users_df, tags, expertise.ExpertiseWeights(*weights)
    )


def expertise_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tags: Sequence[str] = STUDIED_TAGS,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each user's expertise in the given tags and write the `expertise` table.

    `weights` apply to activity, approval, reciprocal partners and discussion generated, in that order.
    """
    return write_table(
        _compute_expertise_scores(spark, source, tags, weights),
        f"{resolve_output_folder(spark, output)}/expertise",
    )


def top_experts_per_tag(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    tags: Sequence[str] = STUDIED_TAGS,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the top `k` experts for each of the given tags."""
    return expertise.get_top_experts(
        _compute_expertise_scores(spark, source, tags, weights), k
    )
