import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from atalaya.llm import rans
from atalaya.llm.jobs import token_file_export
from atalaya.llm.tables import tokenizer_path
from atalaya.llm.token_files import read_token_files, write_token_files
from atalaya.llm.word_tokenizer import WordTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, load_sample_texts

TOKENIZER_FILE = tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_words():
    return WordTokenizer(Path(TOKENIZER_FILE).read_text(encoding="utf-8"))


@pytest.mark.parametrize("n_ids", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("n_distinct", [1, 2, 200_000])
def test_blocks_round_trip(n_ids, n_distinct):
    ids = np.random.default_rng(n_ids).integers(0, n_distinct, n_ids)
    table = rans.FrequencyTable.of(ids)
    stored_table = rans.FrequencyTable.from_bytes(table.to_bytes())
    assert np.array_equal(
        rans.decode(*rans.encode(ids, table), n_ids, stored_table), ids
    )


def test_encoded_block_size_is_near_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 500_000) % 5000
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        sum(map(len, rans.encode(ids, rans.FrequencyTable.of(ids))))
        < 1.02 * entropy_bytes
    )


def test_truncated_stream_raises_corrupt_block_error():
    ids = np.arange(3000) % 97
    table = rans.FrequencyTable.of(ids)
    checkpoint, stream = rans.encode(ids, table)
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(checkpoint, stream[:-4], len(ids), table)


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aIJsÉßÿÞ×µ'.,!-<=|>1 \n ̸́̇̌"))
def test_word_tokenizer_matches_reference_tokenizer(library, by_words, text):
    assert by_words(pa.array([text])).to_pylist() == [library(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    assert WordTokenizer(tokenizer_json)(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(
    spark, like_a_cluster, library, tmp_path
):
    rows = [
        (50 - i, text)
        for i, text in enumerate(
            EDGE_CASE_TEXTS + [prose(seed, 90) for seed in range(40)]
        )
    ]
    rows += [(None, "no id"), (7, "same id"), (7, "same id"), (-3, prose(1, 60_000))]
    write_token_files(
        documents(spark, rows), str(tmp_path), TOKENIZER_FILE, end_id=2, block_ids=200
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    offset = 0
    for row, (doc_id, text) in zip(stored_rows, sorted_rows, strict=True):
        assert tuple(row) == (doc_id, offset, len(row.ids), [*library(text), 2])
        offset += row.n_tokens
    blocks = pq.read_table(tmp_path / "blocks")
    assert (
        1
        < len(blocks["shard"].unique())
        <= len(blocks["frequencies"].unique())
        < len(blocks)
    )


def test_corrupted_block_fails_checksum(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, prose(1, 500))]),
        str(tmp_path / "good"),
        TOKENIZER_FILE,
        end_id=2,
    )
    blocks_df = spark.read.parquet(str(tmp_path / "good/blocks"))
    # Simulate corruption by overwriting four bytes of the stream.
    corrupted_df = blocks_df.selectExpr(
        "* EXCEPT (stream)", "overlay(stream PLACING X'00000000' FROM 9) AS stream"
    )
    corrupted_df.write.parquet(str(tmp_path / "bad/blocks"))
    (tmp_path / "bad/shards").symlink_to(tmp_path / "good/shards")
    with pytest.raises(Exception, match="stored_crc32 differs"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_export_matches_reference_tokenizer_on_sample_data(spark, sample_data, library):
    expected, offset = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_data)):
        ids = np.array([*library(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(token_file_export(spark, sample_data).collect()) == expected
