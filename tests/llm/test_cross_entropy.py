import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from atalaya.llm.cross_entropy import cross_entropy_difference
from atalaya.llm.tables import read_corpus_table
from atalaya.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first. None marks the start and end of the text."""
    tokens = [None, *words_of(text), None]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
        for i in range(1, len(tokens))
    ]


def n_tokens(corpus):
    return sum(len(words_of(text)) + 1 for text in corpus)


def reference_cross_entropy(text, corpus, target_size, vocab_size, order, prior):
    counts = Counter(
        gram for doc in corpus for grams in ngrams(doc, order) for gram in grams
    )
    scale = target_size / max(n_tokens(corpus), 1)
    token_losses = []
    for unigram, *higher_order_grams in ngrams(text, order):
        prob = (scale * counts[unigram] + 1) / (target_size + vocab_size)
        for gram in higher_order_grams:
            prob = (scale * counts[gram] + prior * prob) / (
                scale * counts[gram[:-1]] + prior
            )
        token_losses.append(-math.log2(prob))
    return sum(token_losses) / len(token_losses)


@pytest.mark.parametrize(
    ("order", "target_ids"),
    [(1, []), (2, [0, 3, 11, 11, 12, 20, None, 999]), (3, [9, 10, 21])],
)
def test_losses_match_reference_ngram_models(spark, like_a_cluster, order, target_ids):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(seed, 60, 12) for seed in range(12)),
                prose(0, 4000, 3),
            ]
        )
    )
    rows += [(None, "no id"), rows[11]]
    target_df = create_small_df(
        spark, [[doc_id] for doc_id in target_ids], "doc_id bigint"
    )
    result = cross_entropy_difference(
        documents(spark, rows), target_df, order, prior=5, block_bytes=1500
    ).collect()

    vocab_size = len({word for _, text in rows for word in words_of(text)}) + 1
    target_id_set = set(target_ids) - {None}
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        other_rows, text = list(rows), dict(rows)[row.doc_id]
        other_rows.remove((row.doc_id, text))
        target_texts = [doc for doc_id, doc in other_rows if doc_id in target_id_set]
        target_loss = reference_cross_entropy(
            text, target_texts, n_tokens(target_texts), vocab_size, order, 5
        )
        background_loss = reference_cross_entropy(
            text,
            [doc for _, doc in other_rows],
            n_tokens(target_texts),
            vocab_size,
            order,
            5,
        )
        assert row[1:3] == (row.doc_id in target_id_set, len(words_of(text)) + 1)
        assert row[3:] == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss), abs=1e-9
        )


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_spread_across_partitions_without_changing_scores(
    spark, like_a_cluster, hot_id
):
    def collect_scores(copy_ids, target_ids):
        rows = [
            *((i, prose(i, 30, 12)) for i in range(5)),
            *((i, prose(9, 20, 12)) for i in copy_ids),
        ]
        target_df = create_small_df(
            spark, [[doc_id] for doc_id in (1, *target_ids)], "doc_id bigint"
        )
        scores_df = cross_entropy_difference(
            documents(spark, rows), target_df, block_bytes=1500
        )
        return scores_df.withColumn("task", spark_partition_id()).collect()

    repeated = collect_scores([hot_id] * 300, [hot_id])
    distinct = collect_scores(range(100, 400), range(100, 400) if hot_id else [])
    assert sorted(row.score for row in repeated) == pytest.approx(
        sorted(row.score for row in distinct)
    )
    assert max(Counter(row.task for row in repeated).values()) < 150


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(
            documents(spark, []), documents(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_held_out_good_documents_score_better_than_bad_ones(spark, sample_data):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data, table)
        for table in ("documents", "labels")
    )
    scores_df = cross_entropy_difference(
        docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    scores = {row.doc_id: row.score for row in scores_df.collect()}
    held_out = [
        row
        for row in pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
        if row["doc_id"] % 2
    ]
    good_scores, bad_scores = (
        [scores[row["doc_id"]] for row in held_out if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert (
        sum(a < b for a in good_scores for b in bad_scores)
        / (len(good_scores) * len(bad_scores))
        > 0.7
    )
