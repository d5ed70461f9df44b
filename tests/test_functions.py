"""Test column expressions on edge cases and compare them with Python parsers on generated text."""

import csv
import io
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from atalaya.functions import parsing
from atalaya.functions.columns import rounded_ratio
from atalaya.functions.text import extract_query_terms, term_of
from atalaya.plans.news.index import OnDemandIndex
from atalaya.session import create_small_df

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)

# Use characters whose category matches Unicode 3.2 so Python and the JVM agree on their properties.
stable_unicode_chars = st.characters(max_codepoint=0xD7A3).filter(
    lambda char: unicodedata.ucd_3_2_0.category(char)
    == unicodedata.category(char)
    != "Cn"
)


def evaluate(spark, column_fn, texts) -> list:
    df = create_small_df(spark, zip(texts), "text string").select(
        column_fn(col("text"))
    )
    return [value for (value,) in df.collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.integer,
            {
                "-007": -7,
                "+1": None,
                " 1": None,
                "1\n": None,
                "1.0": None,
                "9" * 19: None,
                "٣": None,
            },
        ),
        (
            parsing.plain_decimal,
            {
                " -1,5 ": -1.5,
                "+2.25": 2.25,
                "99": 99,
                "Ip": None,
                "1e3": None,
                "NaN": None,
            },
        ),
        (
            parsing.plain_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-9": None,
                "2024": None,
            },
        ),
        (
            parsing.duration_seconds,
            {"PT1H2M3S": 3723, "PT": 0, "PT5S1M": 0, "P0D": 0, "PT1.5S": 0, None: 0},
        ),
        (
            parsing.feed_date,
            {
                "Thu, 13 Nov 2025 23:53:52 -0500": date(2025, 11, 13),
                "3 jan 99 10:00 GMT": date(1999, 1, 3),
                "2025-12-07T23:47:14-05:00": date(2025, 12, 7),
                "Mon, 31 Feb 2025 10:00:00 GMT": None,
                "2025-13-41": None,
                "": None,
            },
        ),
        (
            parsing.csv_fields,
            {"": [""], 'a,"",': ["a", "", ""], '"a': None, '"a"b': None, 'a"b': None},
        ),
    ],
)
def test_parsers(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


@few_large_examples
@given(st.lists(st.lists(st.text('ab ,"\\ñ😀'), min_size=2), min_size=50))
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, parsing.csv_fields, buffer.getvalue().splitlines()) == records
    )


def test_ratios_round_half_away_from_zero_exactly(spark):
    df = create_small_df(
        spark,
        [(201, 200), (-201, 200), (1, 3), (1, 0), (None, 1)],
        "a bigint, b bigint",
    )
    assert [value for (value,) in df.select(rounded_ratio("a", "b", 2)).collect()] == [
        1.01,
        -1.01,
        0.33,
        None,
        None,
    ]


def test_stemming_rules():
    cases = {
        "Intereses": "interes",
        "luces": "luz",
        "bancos": "banc",
        "CRÉDITO": "credit",
        "años": "anos",
        "Él": None,
    }
    assert {word: term_of(word) for word in cases} == cases


@few_large_examples
@given(
    st.lists(
        st.text(
            stable_unicode_chars | st.sampled_from(" aesoÑéİß\u0301한"), max_size=30
        ),
        min_size=80,
    )
)
def test_index_and_query_analysis_produce_same_terms(spark, texts):
    texts = [*texts, "Cre\u0301ditos y CRÉDITOS, 한국어 ΟΔΟΣ"]
    articles = create_small_df(
        spark, enumerate(texts), "file_id long, content string"
    ).withColumn("title", lit(""))
    indexed_terms = [{} for _ in texts]
    for posting in OnDemandIndex(articles).postings.collect():
        indexed_terms[posting.file_id] |= {
            position - 1: posting.term for position in posting.positions
        }
    assert indexed_terms == [extract_query_terms(text) for text in texts]
