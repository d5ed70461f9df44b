"""Test nearest-neighbour search against a brute-force reference."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from atalaya.functions.vectors import normalize_rows
from atalaya.jobs.news_search import news_nearest_approx, news_nearest_exact
from atalaya.operators.neighbours import (
    NO_MIN_COSINE,
    _VoronoiIndex,
    find_nearest_neighbours,
)
from atalaya.session import create_small_df
from tests import awkward
from tests.rows import report, make_article, collect_sorted_tuples


def make_clustered_vectors(n: int, dimensions: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(n_clusters, dimensions))
    return centres[rng.integers(n_clusters, size=n)] + 0.5 * rng.normal(
        size=(n, dimensions)
    )


def brute_force_knn(vectors: np.ndarray, k: int) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id, query_vector in enumerate(unit_vectors):
        distances = -(unit_vectors @ query_vector).round(10)
        candidate_ids = np.flatnonzero(distances <= np.sort(distances)[: k + 1][-1])
        ranked_ids = candidate_ids[np.argsort(distances[candidate_ids], kind="stable")]
        neighbours += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(
                ranked_ids[ranked_ids != query_id][:k], 1
            )
        ]
    return neighbours


def search(spark, vectors: np.ndarray, k: int, **options) -> list[tuple]:
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, v array<double>"
    )
    return collect_sorted_tuples(
        find_nearest_neighbours(df, "id", "v", k, **options).rows,
        "id",
        "place",
        "neighbour_id",
    )


@pytest.mark.parametrize("n_cells", [150, None, 1])
def test_exact_search_with_many_duplicate_vectors(spark, n_cells):
    vectors = make_clustered_vectors(450, 8, 6)
    vectors[::3] = vectors[0]
    assert search(spark, vectors, 5, n_cells=n_cells, block_rows=64) == brute_force_knn(
        vectors, 5
    )


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_rows_than_k(spark, n):
    vectors = make_clustered_vectors(n, 4, 2)
    assert search(spark, vectors, 5) == brute_force_knn(vectors, 5)


@pytest.mark.parametrize("n_clusters", [8, 12_000])
def test_approximate_search_recall_is_at_least_90_percent(spark, source_of, n_clusters):
    vectors = (
        make_clustered_vectors(12_000, 16, n_clusters).astype(np.float32).astype(float)
    )
    source = source_of(
        news_docs=[
            make_article(file_id, vector=vector)
            for file_id, vector in enumerate(vectors.tolist())
        ]
    )
    approx_pairs = set(
        collect_sorted_tuples(
            news_nearest_approx(spark, source), "file_id", "neighbour_id"
        )
    )
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id in brute_force_knn(vectors, 5)
    }
    assert len(approx_pairs) == len(exact_pairs) and len(
        approx_pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)


@pytest.mark.parametrize("job", [news_nearest_approx])
def test_cell_pruning_keeps_high_recall_on_sample_data(
    spark, sample_data, tmp_path, job
):
    approx_pairs = {row[:2] for row in job(spark, sample_data, str(tmp_path)).collect()}
    exact_pairs = {row[:2] for row in job(spark, sample_data, reach=1).collect()}
    assert len(approx_pairs) == len(exact_pairs) and len(
        approx_pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)
    assert report(tmp_path / "search.json")["share_of_pairs_compared"] < 0.9


def test_invalid_vectors_are_excluded(spark, source_of):
    neighbours = collect_sorted_tuples(
        news_nearest_approx(spark, source_of(news_docs=awkward.STORIES))
    )
    assert {file_id for file_id, *_ in neighbours} == {2, 3, 6}
    assert neighbours[0] == (2, 3, pytest.approx(1), 1)


def test_explicit_query_vectors(spark, source_of):
    source = source_of(
        news_docs=[
            make_article(1, vector=[1, 0]),
            make_article(2, vector=[0, 5]),
            make_article(3, vector=[-2, 0]),
        ]
    )
    neighbours = news_nearest_exact(spark, source, k=2, vectors={7: [-1] + [0] * 15})
    assert collect_sorted_tuples(neighbours) == [(7, 2, 1.0, 2), (7, 3, 2.0, 1)]
    with pytest.raises(ValueError):
        news_nearest_exact(spark, source, vectors={1: [0] * 16})


def test_queries_probing_all_cells_are_routed_once_per_region_with_bounded_memory():
    pivots = normalize_rows(make_clustered_vectors(1600, 16, 1600))
    index = _VoronoiIndex(
        SimpleNamespace(value=(pivots[::40], np.split(pivots, 40))), reach=1.0
    )
    vectors = pa.array(make_clustered_vectors(2000, 16, 2000).tolist())
    tracemalloc.start()
    probe_plans = index.itinerary(
        vectors, index.home(vectors), pa.array([NO_MIN_COSINE] * 2000), np.full(1600, 3)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        probe_plans.to_pylist()
        == [{"regions": list(range(40)), "n_pairs": 3 * 1599}] * 2000
    )
    assert peak_bytes < 10e6
