from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from atalaya.llm.jobs import source_mix_plan
from atalaya.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of

COLUMNS = "doc_id bigint, text string, source string"
ROWS = [
    *(
        (i, prose(i, 1 + i % 23), "hot" if i % 3 else ["Z", "é", None, "b"][i % 4])
        for i in range(700)
    ),
    *((1000 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[
        (None, "no id", "hot"),
        (None, "nor here", "hot"),
        (5, "same id", "hot"),
        (5, "same id", "hot"),
    ],
    *[(2000, None, "wordless"), (2001, prose(1, 5000), "single")],
]


def redistribute_targets(
    sizes: dict, weights: dict, total: float, max_repeats: float
) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: (total - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped


def assert_meets_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = redistribute_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source, rows in by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.copies * row.size <= 2 * row.size
            assert (
                abs(row.copies - row.target / row.source_size) < 1
                if row.size
                else row.copies == 0
            )


def test_plan_meets_targets_and_mix_matches_plan_with_small_fan_in(
    spark, like_a_cluster
):
    config = MixConfig(round_robin_weights(5, 2, 1), 1.5, 2, fan_in=5)
    docs_df = documents(spark, ROWS[::-1], COLUMNS)
    plan = plan_mix(documents(spark, ROWS, COLUMNS), config).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in ROWS
    )
    assert_meets_targets(plan)
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_sampling_rate_is_independent_of_document_size(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('a ', int(pow(4, id % 3))) AS text", "'only' source"
    )
    rates = (
        plan_mix(docs_df, MixConfig(lit(1), volume=0.3))
        .groupBy("size")
        .avg("copies")
        .collect()
    )
    assert dict(rates) == pytest.approx({1: 0.3, 4: 0.3, 16: 0.3}, abs=0.02)


def test_unweighted_sources_are_excluded_even_when_others_are_capped(spark):
    docs_df = documents(
        spark, [(1, "a b", "wanted"), (2, "c d", "other"), (3, "e", None)], COLUMNS
    )
    plan_df = plan_mix(
        docs_df, MixConfig(named_weights({"wanted": 1}), volume=10, max_repeats=3)
    )
    assert sorted(plan_df.select("doc_id", "copies").collect()) == [
        (1, 3),
        (2, 0),
        (3, 0),
    ]


def test_plan_meets_targets_on_sample_data(spark, sample_data):
    assert_meets_targets(source_mix_plan(spark, sample_data).collect())


def test_copy_counts_are_rounded_per_row_for_duplicates(spark, like_a_cluster):
    rows = [
        *[(1, "over and over again", "hot")] * 301,
        *[(None, "no id", "hot")] * 40,
        (2, "once only", "hot"),
    ]
    config = MixConfig(round_robin_weights(5, 2, 1), 1.5, 2)
    docs_df = documents(spark, rows, COLUMNS).repartition(4)
    plan = plan_mix(docs_df, config).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    assert_meets_targets(plan)
    mixed_rows = mix_sources(docs_df, config).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_round_robin_weights_apply_to_many_sources_across_partitions(
    spark, like_a_cluster
):
    rows = [
        (i, "word " * (1 + i % 400) ** (i % 2), f"host{i % 400}" if i % 400 else None)
        for i in range(1200)
    ]
    assert_meets_targets(
        plan_mix(
            documents(spark, rows, COLUMNS),
            MixConfig(round_robin_weights(5, 2, 1), 1.5, 2),
        ).collect()
    )
