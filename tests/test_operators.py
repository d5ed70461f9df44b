"""Tests that the generic operators match native windows and joins and distribute hot keys across tasks."""

import math
import random

import pytest
from pyspark.sql.functions import count_distinct, desc, spark_partition_id

from atalaya.operators.joins import salted_join
from atalaya.operators.keys import (
    KeyConstraintError,
    get_latest_per_key,
    require_unique,
)
from atalaya.operators.ordered import (
    OrderedGroups,
    lead_non_null,
    lag_non_null,
    sum_after,
    sum_before,
)
from atalaya.operators.ranking import (
    with_row_number,
    paginate,
    percent_rank,
    top_k_per_group,
)
from atalaya.session import create_small_df
from tests.rows import collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, about half sharing one hot key, with null keys and long runs of null values."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [10, 2, *[1] * 8], k=3000)
    rows = [
        (key, i, rng.randrange(9) if i % 1500 < 200 else None)
        for i, key in enumerate(keys)
    ]
    return create_small_df(spark, rows, "key string, id bigint, value bigint")


def test_running_functions_match_native_windows(skewed, like_a_cluster):
    ordered_groups = OrderedGroups.of(skewed, ["key"], ["id"]).with_columns(
        a=lag_non_null("value"),
        b=lead_non_null("value"),
        c=sum_before("value"),
        d=sum_after("value"),
    )
    over_clause = "OVER (PARTITION BY key ORDER BY id {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        *(
            f"last(value, true) {over_clause.format(direction)}"
            for direction in ("ASC", "DESC")
        ),
        *(
            f"coalesce(sum(value) {over_clause.format(direction)}, 0)"
            for direction in ("ASC", "DESC")
        ),
    )
    assert collect_sorted_tuples(ordered_groups.rows) == collect_sorted_tuples(
        expected_df
    )


def test_skewed_group_is_split_into_balanced_partitions(skewed, like_a_cluster):
    partition_sizes_df = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .rows.groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 3000 / 8 * 1.5


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_row_number_matches_native_window(skewed, like_a_cluster, keys):
    window_expr = f"row_number() OVER ({'PARTITION BY key' if keys else ''} ORDER BY value DESC, id)"
    assert collect_sorted_tuples(
        with_row_number(skewed, keys, [desc("value"), "id"])
    ) == collect_sorted_tuples(skewed.selectExpr("*", window_expr))


def test_with_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.where("id < 0"), ["key"], ["id"]).count() == 0


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_matches_native_window(skewed, like_a_cluster, k):
    ranked_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) AS place"
    )
    assert collect_sorted_tuples(
        top_k_per_group(skewed, ["key"], ["id"], k)
    ) == collect_sorted_tuples(ranked_df.where(f"place <= {k}"))


def test_percent_rank_matches_native_window(skewed, like_a_cluster):
    non_null_df = skewed.dropna()
    expected_df = non_null_df.selectExpr("id", "percent_rank() OVER (ORDER BY value)")
    assert collect_sorted_tuples(
        percent_rank(non_null_df, "value", "rank"), "id", "rank"
    ) == collect_sorted_tuples(expected_df)
    assert percent_rank(non_null_df.limit(1), "value", "rank").first().rank == 0


def test_paginate_handles_last_page_and_out_of_range_arguments(spark):
    def get_page(page_no, page_size):
        return collect_sorted_tuples(
            paginate(spark.range(7), ["id"], page_no, page_size),
            "id",
            "page_no",
            "total_hits",
            "total_pages",
        )

    assert get_page(3, 3) == [(6, 3, 7, 3)]
    assert get_page(4, 3) == []
    assert get_page(0, -2) == [(0, 1, 7, 7)]


def test_get_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [(1, 1, "a", "b"), (1, 2, None, "c"), (None, 1, "d", None)]
    df = create_small_df(spark, rows, "k int, v int, x string, y string")
    assert collect_sorted_tuples(get_latest_per_key(df, ["k"], ["v"])) == [
        (None, 1, "d", None),
        (1, 2, None, "c"),
    ]


@pytest.mark.parametrize("ids", [[1, 2, 1], [1, None]])
def test_require_unique_rejects_duplicate_or_null_keys(spark, ids):
    with pytest.raises(KeyConstraintError):
        require_unique(create_small_df(spark, zip(ids), "id int"), "id", "things")


def test_salted_join_matches_native_join_and_distributes_hot_key(spark, skewed):
    right_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
        "key string, extra int",
    )
    joined_df = salted_join(skewed, right_df, "key", rows_per_salt=200)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(right_df, "key")
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 2
    )


def test_salted_join_distributes_least_frequent_of_many_hot_keys(spark):
    left_df = spark.range(10_100).selectExpr(
        "id AS key", "explode(sequence(1, if(id < 10000, 21, 20))) AS n"
    )
    joined_df = salted_join(
        left_df, spark.range(10_100).toDF("key"), "key", rows_per_salt=2
    )
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task").alias("n"))
    )
    assert task_counts_df.where("n > 1").count() > 10_090
