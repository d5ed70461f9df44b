import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from atalaya.llm.batches import splitmix64_mix
from atalaya.llm.components import connected_components
from atalaya.llm.jobs import near_duplicate_report
from atalaya.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from atalaya.llm.spanning import find_spanning_edges
from atalaya.llm.superminhash import shingle_sets, compute_signatures
from atalaya.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    near_duplicate_roots,
    prose,
    load_sample_texts,
    reference_shingles,
    reference_connected_components,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_word_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "ONE",
            "one two",
            "one  two\n",
            "two one",
            "É",
            "é",
            prose(5, 30_000),
        ]
    ),
    (20, apply_word_edits(prose(5, 30_000), 1, 300)),
    # One pair exactly at the Jaccard threshold (75 of 100 shingles shared) and one just below it.
    *[(30, numbered_words(0, 104)), (31, numbered_words(0, 79))],
    *[(32, numbered_words(200, 304)), (33, numbered_words(200, 278))],
    # A transitive chain of near duplicates whose endpoints share no shingles.
    *((70 - i, numbered_words(1000 + 10 * i, 1100 + 10 * i)) for i in range(25)),
    # A large group with similarities both above and below the threshold.
    *((100 + i, apply_word_edits(prose(7, 150), i, i % 7)) for i in range(150)),
    *[(None, "one"), (40, "a repeated row"), (40, "a repeated row"), (0, None)],
]


def test_set_sizes_count_distinct_shingles():
    texts = [text for _, text in ROWS] + ["a b " * 50]
    assert [len(shingles) for shingles in shingle_sets(pa.array(texts), 5)] == [
        len(reference_shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("size", [1, 3, 40, 900])
def test_early_stopping_matches_full_permutation_signature(size):
    elements = splitmix64_mix(np.arange(size, dtype=np.uint64) + 77)
    expected = [2**64] * 16
    for element in elements:
        slots = list(range(16))
        for rank, random_bits in enumerate(
            splitmix64_mix(
                element ^ splitmix64_mix(np.arange(16, dtype=np.uint64))
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 40) * (16 - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], rank << 40 | random_bits % 2**40
            )
    sets = pa.array([elements[:2], elements, []], pa.list_(pa.uint64()))
    assert compute_signatures(sets, 16)[1].tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**63, (1500, 40), np.uint64)
    left, right = (
        compute_signatures(pa.array(list(subsets)), 128)
        for subsets in (elements[:, :35], elements[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / 128


def test_pairs_at_threshold_share_lsh_bucket_and_pass_sketch_filter():
    texts = [
        numbered_words(i * 200, i * 200 + length)
        for i in range(1000)
        for length in (104, 79)
    ]
    (sketch_batch,) = SimilarityConfig().sketch(
        [pa.record_batch({"doc_id": range(2000), "text": texts})]
    )
    buckets = sketch_batch["buckets"].to_pylist()
    assert all(set(a) & set(b) for a, b in zip(buckets[::2], buckets[1::2]))
    assert all(
        tile.all()
        for tile in SimilarityConfig().screen(
            sketch_batch["sketch"], np.arange(0, 2001, 2)
        )
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark, like_a_cluster):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (9000, 9000),
    ]
    actual = connected_components(
        create_small_df(spark, edges, "id bigint, root bigint")
    ).collect()
    assert dict(actual) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiled_spanning_edges_give_same_components_as_brute_force(spark):
    def match_within_distance(payloads, offsets):
        for tile in np.split(np.array(payloads.to_pylist()).astype(int), offsets[1:-1]):
            yield abs(tile[:, None] - tile) <= 2

    rng = random.Random(1)
    groups = {
        0: [rng.randrange(400) for _ in range(150)],
        1: [7] * 400,
        2: range(0, 300, 10),
        3: [1, 2],
        4: [1],
    }
    rows = [
        (group, 1000 * group + i, 1, str(value))
        for group in groups
        for i, value in enumerate(groups[group])
    ]
    df = create_small_df(
        spark, rows, "group bigint, id bigint, n_bytes int, payload string"
    )
    edges = find_spanning_edges(
        df.drop("payload"),
        df.select("id", "payload"),
        match_within_distance,
        tile_rows=20,
    ).collect()
    pairs = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and abs(int(a[3]) - int(b[3])) <= 2
    ]
    nodes = [row[1] for row in rows]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)
    assert sum(1000 <= edge.id < 2000 for edge in edges) < 2 * 400


def test_finds_rare_pairs_in_large_group_with_unmatched_pivots(spark):
    def match_exact(payloads, offsets):
        return (
            tile[:, None] == tile
            for tile in np.split(np.array(payloads.to_pylist()), offsets[1:-1])
        )

    rows = [(0, i, 1, str(i % 397)) for i in range(400)]
    df = create_small_df(
        spark, rows, "group bigint, id bigint, n_bytes int, payload string"
    )
    edges = find_spanning_edges(
        df.drop("payload"), df.select("id", "payload"), match_exact, tile_rows=40
    ).collect()
    assert {tuple(edge) for edge in edges if edge.id != edge.root} == {
        (397, 0),
        (398, 1),
        (399, 2),
    }


def test_near_duplicate_groups_match_brute_force(spark, like_a_cluster):
    roots = near_duplicate_roots(ROWS)
    expected = [
        (
            doc_id,
            len(reference_shingles(text)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in ROWS
    ]
    assert (roots[31], roots[33], roots[70]) == (30, 33, 46)
    actual = find_near_duplicate_groups(documents(spark, ROWS), tile_rows=16).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    # The two rows with id 0 have no words, so they are not duplicates even of each other.
    expected = Counter([*set(near_duplicate_roots(ROWS).values()), None, 0])
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected


def test_duplicate_id_keeps_row_with_non_null_text(spark):
    text = prose(1, 40)
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, None), *[(1, text)] * 50, (2, text)])
    )
    assert deduped_df.select("doc_id", "text").collect() == [(1, text)]


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    actual = {
        row.doc_id: row.component_id
        for row in near_duplicate_report(spark, sample_data).collect()
    }
    assert actual == near_duplicate_roots(load_sample_texts(sample_data))
