import math
import random

import pytest
from pyspark.sql.functions import lit

from atalaya.llm.top_k import quantise, top_inner_products
from atalaya.session import create_small_df


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(w * vector.get(dim, 0) for dim, w in query.items())
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def make_vectors_df(spark, rows, vector_type="array<bigint>"):
    df = create_small_df(spark, rows, f"vec_id bigint, vector {vector_type}")
    return df.withColumns(
        dict.fromkeys(["block", "shard", "score", "rank", "weights"], lit("extra"))
    )


@pytest.mark.parametrize("largest", [1, 10**8])
def test_tiled_top_k_matches_brute_force_with_ties_and_negative_scores(spark, largest):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 5))])
        for i in range(-20, 280)
    ]
    edge_case_rows = [(None, [1]), (900, None), (903, [1, None]), rows[2]]
    df = make_vectors_df(spark, rows + edge_case_rows)
    sparse_vectors = {i: dict(enumerate(vector)) for i, vector in rows}
    actual = top_inner_products(
        df.where("vec_id % 3 = 0"), df, 4, block_rows=45
    ).collect()
    assert sorted(actual) == brute_force_top_k(
        {i: sparse_vectors[i] for i in sparse_vectors if i % 3 == 0}, sparse_vectors, 4
    )


def test_sparse_vectors_with_fewer_than_k_candidates(spark):
    sparse_vectors = {1: {10**12: 2, 5: -1}, 2: {5: 3}, 3: {}, 4: {7: 1, 10**12: 4}}
    df = make_vectors_df(spark, sparse_vectors.items(), "map<bigint, bigint>")
    assert sorted(top_inner_products(df, df, 9).collect()) == brute_force_top_k(
        sparse_vectors, sparse_vectors, 9
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    vector = lit([0.999, -0.001, 0.0, math.nan, math.inf, -math.inf, None, 1e38]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantise(vector, 256)).first()[0] == [
        255,
        -1,
        0,
        None,
        None,
        None,
        None,
        None,
    ]
