"""Tests for article loading, embedding and search."""

import math
import os
import re
from datetime import date

import pytest
from pyspark import TaskContext

from atalaya.functions.text_models import ARTICLE_ENCODER
from atalaya.jobs import news_loads, news_search
from atalaya.jobs.sql import equivalent_sql
from atalaya.plans.news import search
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    read_json_lines,
    read_rows,
    report,
    make_article,
    collect_sorted_tuples,
)

SQL = equivalent_sql()


def strip_mark_tags(text: str) -> str:
    return re.sub("</?mark>", "", text)


@pytest.fixture(scope="module")
def stored_index(spark, sample_data, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    news_loads.news_term_index(spark, sample_data, index_dir)
    return index_dir


@pytest.mark.parametrize(
    "name",
    [
        "boolean_search",
        "ranked_search",
        "search_page",
        "fuzzy_search",
        "term_suggestions",
        "hybrid_search",
    ],
)
def test_search_jobs_require_only_stored_index(spark, sample_data, stored_index, name):
    result_df = getattr(news_search, f"news_{name}")(spark, {}, index=stored_index)
    assert_same_rows(result_df, run_sql(SQL[f"news_{name}"], sample_data))


def test_overlapping_incremental_loads_match_full_load(spark, source_of, tmp_path):
    for batch in (awkward.STORIES[1:5], awkward.STORIES):
        source = source_of(news_docs=batch)
        stored_df = news_loads.news_index_load(spark, source, str(tmp_path))
    assert_same_rows(stored_df, run_sql(SQL["news_index_load"], source))
    assert report(tmp_path / "load.json") == {
        "n_files_read": 8,
        "n_files_skipped": 0,
        "n_articles_stored": 7,
    }
    assert len(read_json_lines(tmp_path / "export")) == 7


def test_backfill_encodes_only_new_articles_in_batches(spark, source_of, tmp_path):
    def run_backfill(articles, run_marker, **options):
        def encoder(texts):
            assert len(texts) <= 2
            return [[run_marker, len(text)] for text in texts]

        options |= {"encoder": encoder, "batch_size": 2}
        stored_df = news_loads.news_embedding_backfill(
            spark, source_of(news_docs=articles), str(tmp_path), **options
        )
        return collect_sorted_tuples(stored_df, "file_id", "content_embedding")

    first_batch = [make_article(i, content="x" * i, vector=[1.0]) for i in (1, 2, 3)]
    assert run_backfill(first_batch, 0) == [(1, [0, 1]), (2, [0, 2]), (3, [0, 3])]
    assert run_backfill(
        [*first_batch, make_article(4, url=first_batch[0]["url"])], 9
    ) == [(2, [0, 2]), (3, [0, 3]), (4, [9, 0])]
    assert run_backfill(first_batch, 5, encode_all=True) == [
        (2, [5, 2]),
        (3, [5, 3]),
        (4, [5, 0]),
    ]
    exported = {
        article["file_id"]: article for article in read_json_lines(tmp_path / "export")
    }
    assert exported[2]["title_embedding"][0] == 1 and exported[2]["content"] == "xx"


def test_highlights_match_index_postings(spark, sample_data):
    postings = run_sql(
        f"FROM ({SQL['news_term_index']}) WHERE term IN ('hipotec', 'credit')",
        sample_data,
    ).to_pylist()
    articles = {row["file_id"]: row for row in read_rows(sample_data, "news_docs")}
    results = news_search.news_search_highlights(spark, sample_data).collect()
    assert sorted(row.file_id for row in results) == sorted(
        {posting["file_id"] for posting in postings}
    )
    for file_id, title_marked, n_content_hits, fragments in results:
        title_tf, content_tf = (
            sum(
                p["tf"]
                for p in postings
                if (p["file_id"], p["field"]) == (file_id, field)
            )
            for field in ("title", "content")
        )
        assert (strip_mark_tags(title_marked), title_marked.count("<mark>")) == (
            articles[file_id]["title"],
            title_tf,
        )
        assert (
            n_content_hits == content_tf
            and bool(fragments) == bool(content_tf)
            and len(fragments) <= 3
        )
        assert all(
            "<mark>" in fragment and len(strip_mark_tags(fragment)) <= 160
            for fragment in fragments
        )
        assert re.search(
            "(?s)" + ".*".join(re.escape(strip_mark_tags(f)) for f in fragments),
            articles[file_id]["content"],
        )


def test_fragments_preserve_word_boundaries_and_original_text(spark, source_of):
    content = "microcrédito hipoteca hipotecario " + "hipoteca " * 5
    source = source_of(
        news_docs=[make_article(1, "<CRE\u0301DITOS> & acreditado", content)]
    )
    highlights_df = news_search.news_search_highlights(spark, source, fragment_chars=21)
    fragments = ["<mark>hipoteca</mark> hipotecario"] + [
        "<mark>hipoteca</mark> <mark>hipoteca</mark>"
    ] * 2
    assert collect_sorted_tuples(highlights_df) == [
        (1, "<<mark>CRE\u0301DITOS</mark>> & acreditado", 6, fragments)
    ]


def test_boolean_search_accepts_custom_clauses(spark, source_of):
    def get_matching_ids(clauses, **options):
        hits_df = news_search.news_boolean_search(
            spark, source, clauses=clauses, **options
        )
        return [hit.file_id for hit in hits_df.collect()]

    source = source_of(news_docs=awkward.STORIES)
    assert get_matching_ids(
        {"optional": {"title": ["zorvia", "quelmar"]}}, min_optional=2
    ) == [2]
    assert get_matching_ids({"required": {"content": ["banco de Ulmeda"]}}) == [2]
    assert sorted(
        get_matching_ids({"excluded": {"content": ["banca", "vivienda"]}})
    ) == [5, 8]


def test_search_page_options(spark, source_of):
    def get_page(**options):
        return (
            news_search.news_search_page(spark, source, n_pages=1, **options)
            .orderBy("place")
            .collect()
        )

    source = source_of(news_docs=awkward.STORIES)
    assert [hit.file_id for hit in get_page(direction="sideways")] == [3, 6, 2]
    assert [
        hit.file_id
        for hit in get_page(sort_by="title", direction="ASC", page=-1, size=0)
    ] == [6]
    assert get_page(first_day=date(2026, 1, 3), last_day=None) == []
    [top_hit] = news_search.news_best_matches(spark, source).collect()
    assert (top_hit.file_id, top_hit.title_marked, top_hit.suggestions) == (
        4,
        "<mark>Hipotecas</mark>",
        ["viviend"],
    )
    assert (
        top_hit.score
        == news_search.news_ranked_search(spark, source, queries=["hipotecas"])
        .first()
        .score
    )


def test_only_weighted_fields_are_searched(spark, source_of):
    source = source_of(news_docs=awkward.STORIES)
    hits_df = news_search.news_ranked_search(
        spark, source, queries=["finanzas"], field_weights={"title": 1}
    )
    assert collect_sorted_tuples(hits_df, "file_id") == [(6,)]


@pytest.mark.parametrize("query", ["", " ¿? ", "de la"])
def test_empty_queries_are_rejected(spark, sample_data, query):
    for job, options in [
        (news_search.news_ranked_search, {"queries": [query]}),
        (news_search.news_search_page, {"query": query}),
        (news_search.news_hybrid_search, {"query": query}),
        (news_search.news_hybrid_results, {"query": query}),
    ]:
        with pytest.raises(ValueError, match="no searchable words"):
            job(spark, sample_data, **options)


def test_encoding_task_retries_do_not_drop_or_duplicate_rows(spark, sample_data):
    def crash_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return ARTICLE_ENCODER(texts)

    stored_df = news_loads.news_embedding_backfill(
        spark, sample_data, encoder=crash_on_first_attempt
    )
    assert_same_rows(stored_df, run_sql(SQL["news_embedding_backfill"], sample_data))


def test_fuzzy_search_returns_all_matches_when_terms_exceed_filter_limit(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(search, "MAX_FILTER_TERMS", 2)
    assert_same_rows(
        news_search.news_fuzzy_search(spark, sample_data),
        run_sql(SQL["news_fuzzy_search"], sample_data),
    )


def test_hybrid_search_paginates_by_descending_score(spark, sample_data, stored_index):
    ranked = run_sql(
        f"FROM ({SQL['news_hybrid_search']}) ORDER BY score DESC, file_id", sample_data
    )
    second_page_df = news_search.news_hybrid_search(
        spark, {}, index=stored_index, page=2, size=3
    )
    assert (
        collect_sorted_tuples(second_page_df, "place", "file_id")
        == list(enumerate(ranked["file_id"].to_pylist(), 1))[3:6]
    )


def test_written_tfidf_rows_are_l2_normalized(spark, sample_data, tmp_path):
    news_loads.news_tfidf_top_terms(spark, sample_data, str(tmp_path))
    squares_df = spark.read.parquet(str(tmp_path / "tfidf")).selectExpr(
        "file_id", "weight * weight AS square"
    )
    assert {
        round(total, 9)
        for _, total in squares_df.groupBy("file_id").sum("square").collect()
    } == {1}


def test_query_parser_treats_and_as_implicit_and_rejects_not():
    assert search.parse_or_groups("banca AND finanzas OR luz") == [
        ["banc", "finanz"],
        ["luz"],
    ]
    with pytest.raises(ValueError, match="news_boolean_search"):
        search.parse_or_groups("banca NOT finanzas")


def test_hybrid_search_requires_vector_for_custom_query(spark, stored_index):
    with pytest.raises(ValueError, match="give the query's vector"):
        news_search.news_hybrid_search(spark, {}, index=stored_index, query="hipotecas")


def test_fuzzy_best_matches_tolerates_typos(spark, source_of):
    source = source_of(
        news_docs=[make_article(1, "Viviendas", "x"), make_article(2, "otro", "x")]
    )
    [hit] = news_search.news_best_matches(
        spark, source, query="vivenda", fuzzy=True
    ).collect()
    assert (hit.title_marked, hit.score) == (
        "<mark>Viviendas</mark>",
        pytest.approx(2 * math.log(2)),
    )


def test_semantic_search_reuses_stored_title_vectors_with_same_encoder(
    spark, source_of, tmp_path
):
    def encode_first_letter(texts):
        return [
            [float(text.startswith("a")), float(text.startswith("b"))] for text in texts
        ]

    source = source_of(
        news_docs=[
            make_article(1, "agua"),
            make_article(2, "banca"),
            make_article(3, "casa"),
        ]
    )
    assert news_search.news_semantic_search(
        spark, source, str(tmp_path), queries=["z"], encoder=encode_first_letter
    ).isEmpty()
    options = {
        "queries": ["bono"],
        "encoder": encode_first_letter,
        "title_vectors": str(tmp_path / "title_vectors"),
    }
    assert collect_sorted_tuples(
        news_search.news_semantic_search(spark, {}, **options),
        "place",
        "file_id",
        "score",
    ) == [
        (1, 2, 2.0),
        (2, 1, 1.0),
    ]


def test_hybrid_results_match_hand_computed_values(spark, source_of):
    def encode_housing_topic(texts):
        return [
            [1.0, 0.0] if "viv" in text or "piso" in text else [0.0, 1.0]
            for text in texts
        ]

    def run_search(**options):
        hits_df = news_search.news_hybrid_results(
            spark, source, encoder=encode_housing_topic, k=2, size=2, **options
        )
        return hits_df.orderBy("place").collect()

    # Every field has two terms, so the score of a single occurrence equals the term's IDF in that field.
    source = source_of(
        news_docs=[
            make_article(1, "Precio vivienda", "sin nada"),
            make_article(2, "sin nada", "precio de la vivenda"),
            make_article(3, "piso caro", "sin nada"),
            make_article(4, "precio viviendas", "sin nada", day="2025-01-01"),
        ]
    )
    idf_one_doc = math.log(1 + 3.5 / 1.5)
    idf_two_docs = math.log(2)
    hits = run_search()
    assert [
        (hit.file_id, hit.page_no, hit.total_hits, hit.total_pages) for hit in hits
    ] == [
        (2, 1, 3, 2),
        (1, 1, 3, 2),
        (3, 2, 3, 2),
    ]
    assert hits[0][5:9] == pytest.approx(
        (2 * idf_one_doc, 2 * idf_one_doc, 0, 2.8 * idf_one_doc)
    )
    assert hits[1][5:9] == pytest.approx(
        (0, 4 * idf_two_docs, 1, 2.8 * idf_two_docs + 0.3)
    )
    assert hits[0].fragments == ["<mark>precio</mark> de la <mark>vivenda</mark>"]
    assert hits[1].title_marked == "<mark>Precio</mark> <mark>vivienda</mark>"
    assert (hits[2].title_suggestions, hits[2].content_suggestions) == (["viviend"], [])

    plain_hits = run_search(
        fuzzy=False,
        highlights=False,
        suggestions=False,
        page=2,
        sort_by="file_id",
        direction="desc",
    )
    assert [(hit.file_id, hit.fuzzy_score, hit.title) for hit in plain_hits] == [
        (1, 0, "Precio vivienda")
    ]
