"""Lexical and semantic search over news articles.

Lexical searches accept `index`, the output folder of `news_term_index`. If it is omitted, the saved
stories are indexed on demand, which suits a single batch of queries.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from atalaya.functions.text_models import ARTICLE_ENCODER
from atalaya.operators.inference import Encoder
from atalaya.operators.neighbours import (
    find_nearest_neighbours,
    find_nearest_to_queries,
)
from atalaya.operators.ranking import paginate
from atalaya.plans.news import search, semantic
from atalaya.plans.news.articles import get_latest_articles
from atalaya.plans.news.index import FIELDS, OnDemandIndex, SearchIndex, StoredIndex
from atalaya.plans.news.results import Paging, highlight_hits
from atalaya.session import materialise, resolve_output_folder, configure_session
from atalaya.sources.sinks import write_report, write_table
from atalaya.sources.tables import Source, read_table

# Default search parameters for banking news, used when the caller provides none.
DEFAULT_CLAUSES = {
    "required": {"content": ["banca"]},
    "optional": {"title": ["Zorvia", "Quelmar"]},
    "excluded": {"content": ["Banco Ulmeda"]},
}
STANDING_FIRST_DAY = date(2025, 12, 15)
STANDING_LAST_DAY = date(2026, 1, 2)
STANDING_QUERY = "banca finanzas"
STANDING_VECTOR = (4.0, 3.0, 2.0, 1.0) + (0.0,) * 12


def _read_current_articles(spark: SparkSession, source: Source) -> DataFrame:
    return get_latest_articles(read_table(spark, source, "news_docs"))


def _open_index(spark: SparkSession, source: Source, index: str | None) -> SearchIndex:
    return (
        StoredIndex(spark, index)
        if index
        else OnDemandIndex(_read_current_articles(spark, source))
    )


def _write_title_vectors(
    articles: DataFrame, encoder: Encoder, output: str | None
) -> DataFrame:
    path = f"{resolve_output_folder(articles.sparkSession, output)}/title_vectors"
    return write_table(semantic.encode_titles(articles, encoder), path)


def news_boolean_search(
    spark: SparkSession,
    source: Source,
    *,
    clauses: Mapping = DEFAULT_CLAUSES,
    min_optional: int | None = None,
    index: str | None = None,
) -> DataFrame:
    """Run a boolean search with required, optional and excluded terms and phrases, newest articles first.

    `clauses` lists them per field, e.g. `{"required": {"content": ["banca"]}}`. If there are
    optional clauses, at least `min_optional` of them must match (default 1).
    """
    if unknown_kinds := set(clauses).difference(DEFAULT_CLAUSES):
        raise ValueError(f"unknown kind of clause: {', '.join(sorted(unknown_kinds))}")
    required, optional, excluded = (
        clauses.get(kind, {}) for kind in ("required", "optional", "excluded")
    )
    if min_optional is None:
        min_optional = 1 if any(optional.values()) else 0
    return search.boolean_search(
        _open_index(spark, source, index), required, optional, excluded, min_optional
    )


def news_ranked_search(
    spark: SparkSession,
    source: Source,
    *,
    queries: Sequence[str] = ("banca finanzas", "precio de la vivienda", "hipotecas"),
    field_weights: Mapping = search.FIELD_WEIGHTS,
    index: str | None = None,
) -> DataFrame:
    """Score articles against a batch of queries using BM25 with per-field weights."""
    return search.ranked_search(
        _open_index(spark, source, index), queries, field_weights
    )


def news_search_page(
    spark: SparkSession,
    source: Source,
    *,
    query: str = "banca OR finanzas",
    first_day: date | None = STANDING_FIRST_DAY,
    last_day: date | None = STANDING_LAST_DAY,
    page: int = 1,
    n_pages: int = 2,
    size: int = 5,
    sort_by: str = "pub_date",
    direction: str = "desc",
    fuzzy: bool = False,
    scores: bool = False,
    highlights: bool = False,
    suggestions: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Return paginated search results within a date range, with total hit and page counts.

    Hits are sorted by an article column or by `score`; any direction other than `asc` is descending.
    They can include scores, highlighted fragments and query term suggestions. With `fuzzy`, fuzzy
    matches are included and their score is added to the exact match score.
    """
    search_index = _open_index(spark, source, index)
    result_columns = ["file_id", "url", "title", "pub_date"]
    if fuzzy or suggestions:
        search_index = search_index.analysed()
    if fuzzy:
        component_scores = {
            "exact": search.ranked_search(search_index, [query]),
            "near": search.fuzzy_ranked_search(search_index, [query]),
        }
        matches = semantic.blend_scores(
            component_scores, dict.fromkeys(component_scores, 1.0)
        )
    elif scores or sort_by == "score":
        matches = search.ranked_search(search_index, [query])
    else:
        matches = search.find_matching_ids(search_index, query)
    candidates = search_index.articles.where(
        search.published_between(first_day, last_day)
    )
    result = Paging(page, n_pages, size, sort_by, direction).serve(
        candidates, matches, result_columns
    )
    result = result.select(
        "page_no",
        "place",
        *result_columns,
        "total_hits",
        "total_pages",
        *(["score"] if scores else []),
    )
    if highlights:
        result = highlight_hits(result, candidates, query, fuzzy)
    if suggestions:
        result = result.withColumn(
            "suggestions",
            search.build_suggestion_array(
                search.get_query_suggestions(search_index, query)
            ),
        )
    return result


def news_best_matches(
    spark: SparkSession,
    source: Source,
    *,
    query: str = "hipotecas OR vivenda",
    page: int = 1,
    size: int = 10,
    fuzzy: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Return one page of results across all dates, sorted by relevance, with highlights and suggestions."""
    search_options = {
        "fuzzy": fuzzy,
        "scores": True,
        "highlights": True,
        "suggestions": True,
    }
    paging_options = {"page": page, "n_pages": 1, "size": size, "sort_by": "score"}
    return news_search_page(
        spark,
        source,
        query=query,
        first_day=None,
        last_day=None,
        index=index,
        **paging_options,
        **search_options,
    )


def news_fuzzy_search(
    spark: SparkSession,
    source: Source,
    *,
    queries: Sequence[str] = ("finansas Quelmor", "vivenda", "lus"),
    index: str | None = None,
) -> DataFrame:
    """Search articles with fuzzy matching to tolerate typos in the queries."""
    return search.fuzzy_search(_open_index(spark, source, index).analysed(), queries)


def news_term_suggestions(
    spark: SparkSession,
    source: Source,
    *,
    words: Sequence[str] = ("banka", "vivenda", "hipotecs", "Quelmor", "xy"),
    k: int = 5,
    index: str | None = None,
) -> DataFrame:
    """Suggest more frequent indexed terms for words that may be misspelt."""
    return search.suggest_terms(_open_index(spark, source, index), words, k)


def news_search_highlights(
    spark: SparkSession,
    source: Source,
    *,
    query: str = "hipotecas crédito",
    fragment_chars: int = 160,
    max_fragments: int = 3,
    index: str | None = None,
) -> DataFrame:
    """Highlight query terms in titles and return short highlighted fragments of the content."""
    matches = search.find_articles_mentioning(_open_index(spark, source, index), query)
    highlighted = search.with_highlights(matches, query, fragment_chars, max_fragments)
    return highlighted.select("file_id", "title_marked", "n_content_hits", "fragments")


def news_nearest_exact(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    n_newest: int = 10,
    vectors: Mapping | None = None,
) -> DataFrame:
    """Run an exact k-nearest-neighbour search over title embeddings for each query vector.

    `vectors` maps a numeric ID to a query vector and defaults to the latest articles' title embeddings.
    The score is the cosine similarity plus 1.
    """
    articles = semantic.filter_valid_embeddings(_read_current_articles(spark, source))
    if vectors is None:
        vectors = semantic.get_latest_title_vectors(articles, n_newest)
    if any(len(vector) != semantic.TITLE_DIMENSIONS for vector in vectors.values()):
        raise ValueError(f"query vectors must have {semantic.TITLE_DIMENSIONS} numbers")
    queries = {int(query_id): vector for query_id, vector in vectors.items()}
    neighbours = find_nearest_to_queries(
        articles, "file_id", "title_embedding", queries, k
    )
    return neighbours.selectExpr(
        "query_id AS query_file_id", "file_id", "cosine + 1 AS score", "place"
    )


def news_nearest_approx(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 5,
    reach: float = 0.3,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each article by title embedding.

    A higher `reach`, up to 1, improves recall at a higher compute cost; at 1 the search is exact.
    Writes the fraction of pairs compared to `search.json`.
    """
    neighbours = find_nearest_neighbours(
        semantic.filter_valid_embeddings(_read_current_articles(spark, source)),
        "file_id",
        "title_embedding",
        k,
        reach,
    )
    write_report(
        spark,
        f"{resolve_output_folder(spark, output)}/search.json",
        share_of_pairs_compared=neighbours.share_compared,
    )
    return neighbours.rows


def news_semantic_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    queries: Sequence[str] = (
        "bonos verdes",
        "aumento vivienda",
        "Zorvia crédito banca",
    ),
    k: int = 8,
    encoder: Encoder = ARTICLE_ENCODER,
    title_vectors: str | None = None,
) -> DataFrame:
    """Find the `k` titles most similar to each text query, embedding both with the same `encoder`.

    Writes the `title_vectors` table. Pass its path, with the same encoder, to skip re-encoding the titles.
    """
    if title_vectors:
        titles = configure_session(spark).read.parquet(title_vectors)
    else:
        titles = _write_title_vectors(
            _read_current_articles(spark, source), encoder, output
        )
    return semantic.find_nearest_titles(titles, queries, encoder, k)


def news_hybrid_search(
    spark: SparkSession,
    source: Source,
    *,
    query: str = STANDING_QUERY,
    vector: Sequence[float] | None = None,
    first_day: date | None = STANDING_FIRST_DAY,
    last_day: date | None = STANDING_LAST_DAY,
    k: int = 50,
    lexical_weight: float = 0.7,
    vector_weight: float = 0.3,
    page: int | None = None,
    size: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Rank articles in a date range by a weighted blend of lexical score and title vector similarity.

    A non-default query requires a `vector` from the model that embedded the titles. Term statistics
    cover all dates. Returns all hits, or one page sorted by descending score if `page` is set.
    """
    search_index = _open_index(spark, source, index)
    lexical_scores = search.ranked_search(search_index, [query])
    if vector is None and query != STANDING_QUERY:
        raise ValueError(
            "give the query's vector, or let news_hybrid_results encode it"
        )
    vector = STANDING_VECTOR if vector is None else vector
    candidates = search_index.articles.where(
        search.published_between(first_day, last_day)
    )
    neighbours = find_nearest_to_queries(
        semantic.filter_valid_embeddings(candidates, len(vector)),
        "file_id",
        "title_embedding",
        {0: vector},
        k,
    )
    scores = {
        "lexical_score": lexical_scores.join(candidates.select("file_id"), "file_id"),
        "vector_score": neighbours.selectExpr("file_id", "(1 + cosine) / 2 AS score"),
    }
    hits = semantic.blend_scores(
        scores, {"lexical_score": lexical_weight, "vector_score": vector_weight}
    )
    return (
        hits
        if page is None
        else paginate(materialise(hits), [desc("score"), "file_id"], page, size)
    )


def news_hybrid_results(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    query: str = "precio vivenda",
    first_day: date | None = STANDING_FIRST_DAY,
    last_day: date | None = STANDING_LAST_DAY,
    page: int | None = None,
    size: int = 10,
    sort_by: str = "score",
    direction: str = "desc",
    lexical_weight: float = 0.7,
    vector_weight: float = 0.3,
    k: int = 50,
    fuzzy: bool = True,
    highlights: bool = True,
    suggestions: bool = True,
    encoder: Encoder = ARTICLE_ENCODER,
    index: str | None = None,
    title_vectors: str | None = None,
) -> DataFrame:
    """Return paginated results for a text query, blending lexical, fuzzy and title similarity scores.

    Hits include the `k` nearest titles in the date range, as embedded by `encoder`. Returns all pages
    unless `page` is set. See `news_semantic_search` for `title_vectors`.
    """
    search.validate_query(query)
    search_index = _open_index(spark, source, index).analysed()
    date_filter = search.published_between(first_day, last_day)
    scores = {"lexical_score": search.ranked_search(search_index, [query])}
    if fuzzy:
        scores["fuzzy_score"] = search.fuzzy_ranked_search(search_index, [query])
    titles = (
        spark.read.parquet(title_vectors)
        if title_vectors
        else _write_title_vectors(search_index.articles, encoder, output)
    )
    neighbours = semantic.find_nearest_titles(
        titles.where(date_filter), [query], encoder, k
    )
    scores["vector_score"] = neighbours.selectExpr("file_id", "score / 2 AS score")
    weights = {
        "lexical_score": lexical_weight,
        "fuzzy_score": lexical_weight,
        "vector_score": vector_weight,
    }

    candidates = search_index.articles.where(date_filter)
    paging = Paging(page or 1, None if page is None else 1, size, sort_by, direction)
    result = paging.serve(
        candidates, semantic.blend_scores(scores, weights), ["url", "pub_date", "title"]
    )
    text_columns = ["title"]
    if highlights:
        result = highlight_hits(result, candidates, query, fuzzy)
        text_columns = ["title_marked", "fragments"]
    result = result.select(
        "page_no",
        "place",
        "file_id",
        "url",
        "pub_date",
        *weights,
        "score",
        *text_columns,
        "total_hits",
        "total_pages",
    )
    if suggestions:
        query_suggestions = search.get_query_suggestions(search_index, query)
        return result.withColumns(
            {
                f"{name}_suggestions": search.build_suggestion_array(
                    query_suggestions, [name]
                )
                for name in FIELDS
            }
        )
    return result
