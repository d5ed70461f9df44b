from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from atalaya.llm.byte_bpe import (
    SPLIT_PATTERN,
    BatchCodec,
    ByteBpe,
    MergeTree,
    read_ranks,
)
from atalaya.llm.jobs import BYTE_BPE_RANKS_FILE, byte_bpe_round_trip
from atalaya.llm.tables import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, load_sample_texts

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def codec(ranks):
    return BatchCodec(ranks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF))
        | st.text("ast'é1. \n\t\x1c\x85  　日😀")
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=80),
)
def test_merge_tree_matches_tiktoken_for_any_rank_order(tokens, text):
    ranks = SINGLE_BYTES | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    assert list(MergeTree(ranks).encode(text.encode())) == make_tiktoken_encoder(ranks)(
        text
    )


def test_boundary_merge_propagates_through_entire_sequence():
    tree = MergeTree(SINGLE_BYTES | {b"aa": 256})
    assert tree.join(tree.encode(b"a"), tree.encode(b"a" * 1000)) == (256,) * 500 + (
        97,
    )


def test_join_is_associative_with_empty_encoding_as_identity(ranks):
    tree = MergeTree(ranks)
    a, b, c = map(tree.encode, (b" inter", b"nationali", b"zation"))
    assert (
        tree.join(tree.join(a, b), c)
        == tree.join(a, tree.join(b, c))
        == tree.encode(b" internationalization")
    )
    assert tree.join((), a) == tree.join(a, ()) == a


def test_custom_split_pattern_is_applied_to_full_text(ranks):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = BatchCodec(ranks, r"\S+ ?|\s").encode(pa.array(texts))
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoder(ranks, r"\S+ ?|\s"), texts)
    )


def test_column_encoding_handles_edge_cases_and_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        " " + "a" * 300_001,
        prose(1, 20_000).replace(" ", ""),
        prose(2, 600_000),
    ]
    bpe = ByteBpe(spark, tokenizer_path(BYTE_BPE_RANKS_FILE))
    encoded_df = documents(spark, [(None, text) for text in texts]).select(
        bpe.encode("text").alias("ids")
    )
    result = encoded_df.withColumn("decoded", bpe.decode("ids")).toArrow()
    assert result["ids"].to_pylist() == [library(text or "") for text in texts]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert documents(spark, []).select(bpe.round_trip("text")).collect() == []


def test_matches_tiktoken_on_sample_data(spark, sample_data, library):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(load_sample_texts(sample_data))
        for ids in [library(text)]
    ]
    assert sorted(byte_bpe_round_trip(spark, sample_data).collect()) == expected
