"""Find the user pairs within three reciprocal hops that share the most interests.

A single high-degree user puts nearly all users within three hops of each other, so enumerating the
pairs would be quadratic. The search is exact, but avoids that cost in three steps.

1. A pair's overlap is bounded by each user's interest count. Searching a small seed set of the users with
   the most interests gives an overlap threshold. Usually no other user has that many interests.
2. Otherwise, users whose overlap with anyone exceeds the threshold are found by joining on their rarest tags.
3. The graph is traversed from growing batches of users, highest overlap bound first, until no pair of
   the remaining users can enter the top k.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_intersect, desc, expr, lit

from atalaya.functions.columns import evaluate_once
from atalaya.operators.joins import join_aggregate, salted_join
from atalaya.operators.keys import union_all
from atalaya.operators.ranking import with_row_number, top_k_per_group
from atalaya.plans.community.graph import build_reciprocal_edges
from atalaya.plans.community.tags import get_user_interests
from atalaya.session import materialise, run_concurrently

MAX_HOPS = 3
WORD_BITS = 64
CANDIDATE_GROWTH_FACTOR = 4


def find_closest_pairs(
    posts: DataFrame, k: int = 20, min_common: int = 2, first_circle: int = WORD_BITS
) -> DataFrame:
    """Return the exact top `k` (pair, distance) rows, ordered by shared interest count, distance and user ids."""
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    edges, interests = run_concurrently(
        posts.sparkSession,
        lambda: materialise(build_reciprocal_edges(posts)),
        lambda: materialise(get_user_interests(posts)),
    )
    sole_partners = edges.groupBy("user_id").agg(
        expr("IF(count(*) = 1, min(partner_id), NULL) AS sole")
    )
    tag_counts = (
        interests.groupBy("user_id")
        .agg(expr("count(*) AS n_tags"))
        .where(f"n_tags >= {min_common}")
    )
    ranked = with_row_number(
        tag_counts.join(sole_partners, "user_id"), [], [desc("n_tags"), "user_id"]
    )

    def select_top_pairs(*candidates: DataFrame) -> DataFrame:
        order = [desc("n_common"), "distance", "user_a", "user_b"]
        return materialise(
            top_k_per_group(
                union_all(candidates).where(f"n_common >= {min_common}"), [], order, k
            )
        )

    seed_users = _build_tag_profiles(
        ranked.where(f"place <= {first_circle}"), interests
    )
    top_pairs = select_top_pairs(
        _find_connected_candidates(seed_users, seed_users, edges)
    )
    kth_pair = top_pairs.where(f"place = {k}").first()
    min_overlap = kth_pair.n_common if kth_pair else min_common
    eligible_users = ranked.where(f"n_tags >= {min_overlap}").drop("place")
    if eligible_users.count() <= first_circle:
        return top_pairs

    bounded = _with_overlap_bounds(eligible_users, interests, min_overlap)
    queue = _build_tag_profiles(
        with_row_number(materialise(bounded), [], [desc("bound"), "user_id"]), interests
    )
    direct_pairs = edges.where("user_id < partner_id").selectExpr(
        "user_id user_a", "partner_id user_b", "array(1) distances"
    )
    top_pairs = select_top_pairs(_build_candidates(direct_pairs, queue))
    n_processed = 0
    batch_size = first_circle
    while next_user := queue.where(f"place = {n_processed + 1}").first():
        kth_pair = top_pairs.where(f"place = {k}").first()
        if kth_pair and _outranks_remaining_pairs(kth_pair, next_user):
            break
        remaining = queue.where(
            f"place > {n_processed} AND bound >= {max(min_overlap, kth_pair.n_common if kth_pair else 0)}"
        )
        connected_pairs = _find_connected_candidates(
            remaining.where(f"place <= {n_processed + batch_size}"), remaining, edges
        )
        top_pairs = select_top_pairs(
            top_pairs.drop("place"), connected_pairs.where("distance > 1")
        )
        n_processed = n_processed + batch_size
        batch_size = batch_size * CANDIDATE_GROWTH_FACTOR
    return top_pairs


def _outranks_remaining_pairs(pair: Row, next_user: Row) -> bool:
    """Return whether `pair` outranks the best indirect pair that users from `next_user` onward could form."""
    return (-pair.n_common, pair.distance, pair.user_a) < (
        -next_user.bound,
        2,
        next_user.user_id,
    )


def _with_overlap_bounds(
    users: DataFrame, interests: DataFrame, min_overlap: int
) -> DataFrame:
    """Add an upper `bound` on each user's overlap with any other, and drop users who cannot reach `min_overlap`.

    Uses prefix filtering: with tags sorted rarest first, two users who share more than `min_overlap` tags
    share one outside the last `min_overlap` of either. This avoids joining on the most popular tags, which
    would pair all users.
    """
    user_tags = interests.join(users, "user_id", "left_semi")
    tag_frequencies = (
        user_tags.groupBy("tag")
        .agg(expr("count(*) AS n_holders"))
        .where("n_holders > 1")
    )
    tags_by_rarity = expr(
        "sort_array(collect_list(struct(n_holders, tag))).tag AS tags"
    )
    tag_lists = materialise(
        join_aggregate(user_tags, tag_frequencies, "tag")
        .groupBy("user_id")
        .agg(tags_by_rarity)
    )
    tag_lists = tag_lists.where(f"size(tags) >= {min_overlap}")
    prefix_tags = tag_lists.selectExpr(
        "user_id", f"explode(slice(tags, 1, size(tags) - {min_overlap})) AS tag"
    )
    overlaps = (
        salted_join(prefix_tags, prefix_tags.toDF("other_id", "tag"), "tag")
        .where("user_id != other_id")
        .select("user_id", "other_id")
        .distinct()
        .join(tag_lists.toDF("other_id", "other_tags"), "other_id")
        .join(tag_lists, "user_id")
        .groupBy("user_id")
        .agg(expr("max(size(array_intersect(tags, other_tags))) AS overlap"))
    )
    bounds = tag_lists.join(overlaps, "user_id", "left").selectExpr(
        "user_id", f"greatest(overlap, {min_overlap}) AS bound"
    )
    return users.join(bounds, "user_id")


def _build_tag_profiles(ranked_users: DataFrame, interests: DataFrame) -> DataFrame:
    """Add sorted `tags` to `ranked_users`, which has `place` and `sole` (the partner of a user with exactly one)."""
    grouped = interests.join(ranked_users, "user_id").groupBy(*ranked_users.columns)
    return materialise(grouped.agg(expr("sort_array(collect_list(tag)) AS tags")))


def _build_candidates(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per pair and entry in its `distances`, with the pair's shared interests."""
    profiles_a, profiles_b = (
        profiles.selectExpr(
            f"user_id AS user_{x}", f"tags AS tags_{x}", f"sole AS sole_{x}"
        )
        for x in "ab"
    )
    return (
        pairs.join(profiles_a, "user_a")
        .join(profiles_b, "user_b")
        .select("*", evaluate_once(common_tags=array_intersect("tags_a", "tags_b")))
        .selectExpr("*", "explode(distances) AS distance")
        # An edge may not be traversed three times, which is the only three-hop walk within an isolated pair.
        .where("NOT (distance = 3 AND sole_a <=> user_b AND sole_b <=> user_a)")
        .selectExpr(
            "user_a",
            "user_b",
            "distance",
            "common_tags",
            "size(common_tags) AS n_common",
        )
    )


def _find_connected_candidates(
    sources: DataFrame, targets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Pair each of `sources`, a subset of `targets`, with the later-ranked targets reachable through any users."""
    set_bits = f"filter(sequence(0, {WORD_BITS - 1}), bit -> getbit(starts, bit) = 1)"
    pairs = (
        _compute_reachability(sources, edges)
        .join(targets.select("user_id", "place"), "user_id")
        .selectExpr(
            "user_id AS end_id",
            "place",
            "distance",
            "word",
            f"explode({set_bits}) AS bit",
        )
        .withColumn("start_place", expr(f"word * {WORD_BITS} + bit + 1"))
        .where("start_place < place")
        .groupBy("end_id", "start_place")
        .agg(expr("collect_list(distance) AS distances"))
        .join(sources.selectExpr("place AS start_place", "user_id"), "start_place")
        .selectExpr(
            "least(user_id, end_id) AS user_a",
            "greatest(user_id, end_id) AS user_b",
            "distances",
        )
    )
    return _build_candidates(pairs, targets)


def _compute_reachability(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """For each user and `distance`, return the sources that reach the user in exactly that many hops.

    Sources are stored as a bitset in `starts`, 64 per `word`, so each hop costs one row per edge and word.
    """
    frontier = sources.selectExpr(
        "user_id",
        f"(place - 1) DIV {WORD_BITS} AS word",
        f"shiftleft(1L, int((place - 1) % {WORD_BITS})) AS starts",
    )
    hops = []
    for distance in range(1, MAX_HOPS + 1):
        frontier = (
            edges.join(frontier, "user_id")
            .groupBy(expr("partner_id AS user_id"), "word")
            .agg(expr("bit_or(starts) AS starts"))
        )
        hops.append(frontier.withColumn("distance", lit(distance)))
    return union_all(hops)
