from collections import Counter

import pytest
from pyspark.sql.functions import col

from atalaya.llm.exact_duplicates import (
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

LONG_TEXT = prose(1, 50_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "a",
            "One",
            "one ",
            "é",
            "é",
        ]
    ),
    *((100 + i, "a hot text") for i in range(300)),
    *[
        (None, "one"),
        (None, "no id"),
        (None, "no id"),
        (50, "repeated row"),
        (50, "repeated row"),
        (50, "same id"),
    ],
]


def expected_retained_id(text):
    return max(
        (
            doc_id
            for doc_id, doc_text in ROWS
            if (doc_text or "") == (text or "") and doc_id is not None
        ),
        default=None,
    )


@pytest.mark.parametrize("filter_bits", [1, 1 << 20])
def test_assigns_duplicate_group_to_every_row(spark, like_a_cluster, filter_bits):
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected = Counter(
        (
            doc_id,
            expected_retained_id(text),
            group_sizes[text or ""],
            doc_id == expected_retained_id(text),
        )
        for doc_id, text in ROWS
    )
    assert (
        Counter(
            map(
                tuple,
                find_duplicate_groups(
                    documents(spark, ROWS), filter_bits=filter_bits
                ).collect(),
            )
        )
        == expected
    )


def test_deduplication_keeps_one_full_row_per_text(spark, like_a_cluster):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = Counter(
        {(expected_retained_id(text), text or "", "extra") for _, text in ROWS}
    )
    assert (
        Counter(
            (row.doc_id, row.text or "", row.digest) for row in deduped_df.collect()
        )
        == expected
    )


def test_only_texts_with_equal_length_and_prefix_are_hashed_in_full(spark):
    docs_df = documents(spark, enumerate(["unique length", "abcd1", "abcd2", "wxyz1"]))
    flagged_df = _flag_duplicate_candidates(
        docs_df, col("text").alias("row"), prefix_bytes=4, filter_bits=1 << 20
    )
    assert {row.row for row in flagged_df.collect() if row.digest} == {"abcd1", "abcd2"}


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
