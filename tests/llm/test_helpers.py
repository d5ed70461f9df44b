from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col

from atalaya.llm.batches import (
    PieceCache,
    to_int_list_array,
    split_words,
    rebatch_by_group,
)
from atalaya.llm.columns import array_cumsum
from atalaya.llm.groups import flag_matching_keys
from atalaya.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, words_of


def test_split_words_splits_on_ascii_whitespace_only():
    texts = [text and text.lower() for text in EDGE_CASE_TEXTS]
    assert [words or [] for words in split_words(pa.array(texts)).to_pylist()] == list(
        map(words_of, texts)
    )


def test_piece_cache_returns_correct_results_when_full():
    cache = PieceCache(
        lambda words: to_int_list_array([word.encode() for word in words.to_pylist()]),
        max_bytes=500,
    )
    for seed in range(5):
        texts = [prose(seed, 200, 80), None, prose(seed + 9, 3)]
        expected = [list("".join(words_of(text)).encode()) for text in texts]
        assert cache(split_words(pa.array(texts))).to_pylist() == expected


def test_rebatch_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]


def test_array_cumsum_handles_empty_and_long_arrays(spark):
    arrays = [[], [4], list(range(256)), list(range(700))]
    result_df = create_small_df(
        spark, [[array] for array in arrays], "n array<int>"
    ).select(array_cumsum(col("n")))
    assert [row[0] for row in result_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_undersized_filter_has_false_positives_but_no_false_negatives(spark):
    flagged_df = flag_matching_keys(
        spark.range(2000), spark.range(0, 2000, 20), "listed", bits=256
    ).where("listed")
    assert (
        set(range(0, 2000, 20))
        < {row.id for row in flagged_df.collect()}
        < set(range(2000))
    )
