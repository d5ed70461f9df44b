"""Full-text search over the inverted index: Boolean, BM25 and fuzzy search, suggestions and highlighting."""

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import chain, groupby

import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    levenshtein,
    lit,
    map_keys,
    size,
    struct,
    when,
)

from atalaya.functions.columns import map_lookup
from atalaya.functions.highlight import highlight
from atalaya.functions.text import TOKEN_PATTERN, extract_query_terms
from atalaya.functions.weights import bm25_saturation
from atalaya.operators.ranking import with_row_number, top_k_per_group
from atalaya.plans.news.index import AnalysedIndex, CorpusStats, SearchIndex
from atalaya.session import materialise, stage

FIELD_WEIGHTS = {"title": 2.0, "content": 1.0}
MIN_SUGGESTED_LENGTH = 3
MAX_SUGGESTION_EDITS = 2
MAX_FILTER_TERMS = 1000

Clauses = Mapping[str, Sequence[str]]


def _split_word_groups(query: str) -> list[list[str]]:
    words = regex.findall(TOKEN_PATTERN, query)
    if "NOT" in words:
        raise ValueError(
            "a query cannot hold NOT; exclude words with the clauses of news_boolean_search"
        )
    groups = groupby(
        (word for word in words if word != "AND"), lambda word: word == "OR"
    )
    return [list(group) for is_separator, group in groups if not is_separator]


def parse_or_groups(query: str) -> list[list[str]]:
    """Parse a query into `OR`-separated term groups. Terms within a group are implicitly combined with `AND`."""
    groups = [
        sorted(set(extract_query_terms(" ".join(words)).values()))
        for words in _split_word_groups(query)
    ]
    if not any(groups):
        raise ValueError(f"the query {query!r} has no searchable words")
    return [group for group in groups if group]


def validate_query(query: str) -> None:
    """Fail fast with a `ValueError` if the query is empty or unsupported."""
    parse_or_groups(query)


def terms_of(query: str) -> list[str]:
    return sorted({term for group in parse_or_groups(query) for term in group})


def published_between(start_date: date | None, end_date: date | None) -> Column:
    """Build an inclusive range filter on `pub_date`. A `None` bound leaves that side unbounded."""
    return expr(
        f"pub_date BETWEEN DATE '{start_date or date.min}' AND DATE '{end_date or date.max}'"
    )


def _explode_literals(**columns: Sequence) -> Column:
    """Zip equal-length lists of literals and explode them into one row per position."""
    return inline(
        arrays_zip(*(lit(list(values)) for values in columns.values()))
    ).alias(*columns)


def _contains_phrase(field: str, text: str) -> Column:
    """Check whether `field` contains the phrase `text`, using the `found` map of `field:term` to positions."""
    terms = extract_query_terms(text)
    if not terms:
        raise ValueError(f"the clause {text!r} has no searchable words")
    starts = (
        expr(f"transform(found['{field}:{term}'], at -> at - {offset})")
        for offset, term in terms.items()
    )
    return coalesce(array_size(reduce(array_intersect, starts)) > 0, lit(False))


def boolean_search(
    index: SearchIndex,
    required: Clauses,
    optional: Clauses,
    excluded: Clauses,
    min_optional: int,
) -> DataFrame:
    """Return articles matching all required clauses, at least `min_optional` optional ones and no excluded ones.

    Results are ranked newest first. Clauses are listed per field. A multi-word clause is matched as a
    phrase, so its terms must appear at the same relative positions.
    """
    clause_groups = [
        [(field, text) for field, texts in clauses.items() for text in texts]
        for clauses in (required, optional, excluded)
    ]
    must, should, must_not = (
        [_contains_phrase(*clause) for clause in group] for group in clause_groups
    )
    query_terms = {
        term
        for group in clause_groups
        for _, text in group
        for term in extract_query_terms(text).values()
    }
    term_positions = (
        index.postings_of(query_terms, {*required, *optional, *excluded})
        .groupBy("file_id")
        .agg(
            expr(
                "map_from_entries(collect_list((field || ':' || term, positions))) AS found"
            )
        )
    )
    n_optional = reduce(operator.add, (clause.cast("int") for clause in should), lit(0))
    matches = (
        index.articles.join(
            term_positions, "file_id", "inner" if must or min_optional > 0 else "left"
        )
        .where(
            reduce(
                operator.and_,
                [n_optional >= min_optional, *must, *map(operator.invert, must_not)],
            )
        )
        .select("file_id", "url", "pub_date", "title", n_optional.alias("n_optional"))
    )
    return with_row_number(materialise(matches), [], [desc("pub_date"), "file_id"])


def _matches_query(query: str, terms_col: Column | str) -> Column:
    """Check whether an array column contains every term of at least one of the query's `OR` groups."""
    return reduce(
        operator.or_,
        (
            size(array_except(lit(group), terms_col)) == 0
            for group in parse_or_groups(query)
        ),
    )


def find_matching_ids(index: SearchIndex, query: str) -> DataFrame:
    """Return the `file_id` of every article that matches the query. Terms may match in any field."""
    article_terms = (
        index.postings_of(terms_of(query))
        .groupBy("file_id")
        .agg(expr("collect_set(term) AS found"))
    )
    return article_terms.where(_matches_query(query, "found")).select("file_id")


def _bm25(corpus: CorpusStats, field_weights: Mapping[str, float]) -> Column:
    """Compute a posting's field-weighted BM25 score. Requires its field's `length` and its term's `n_articles`."""
    mean_lengths = {
        name: corpus.field_lengths.get(name, 0) / max(1, corpus.n_articles)
        for name in field_weights
    }
    length_cases = " ".join(
        f"WHEN '{name}' THEN {length!r}D" for name, length in mean_lengths.items()
    )
    idf = expr(
        f"ln(1 + ({corpus.n_articles} - n_articles + 0.5D) / (n_articles + 0.5D))"
    )
    return (
        map_lookup("field", field_weights)
        * idf
        * bm25_saturation("tf", f"length / CASE field {length_cases} END")
    )


def _sum_by_query(
    term_values: DataFrame, queries: Sequence[str], *keys: str
) -> DataFrame:
    """Sum each query's term `value`s into `total` per `query_text` and `keys`, dropping groups that don't match."""
    term_maps = term_values.groupBy(*keys).agg(
        expr("map_from_entries(collect_list((term, value))) AS found")
    )

    def build_query_result(query: str) -> Column:
        total = expr(
            " + ".join(f"coalesce(found['{term}'], 0)" for term in terms_of(query))
        )
        is_match = _matches_query(query, map_keys("found"))
        return struct(
            lit(query).alias("query_text"), *keys, when(is_match, total).alias("total")
        )

    return term_maps.select(
        inline(array(*map(build_query_result, dict.fromkeys(queries))))
    ).where("total IS NOT NULL")


def _all_terms(queries: Sequence[str]) -> list[str]:
    if not queries:
        raise ValueError("give at least one query")
    return sorted({term for query in queries for term in terms_of(query)})


def ranked_search(
    index: SearchIndex,
    queries: Sequence[str],
    field_weights: Mapping[str, float] = FIELD_WEIGHTS,
) -> DataFrame:
    """Compute the BM25 `score` of every article that matches a query, using each term's highest-scoring field."""
    if not field_weights:
        raise ValueError("give at least one field")
    hits, corpus = index.hits(_all_terms(queries), field_weights)
    doc_frequencies = hits.groupBy("field", "term").agg(expr("count(*) AS n_articles"))
    term_scores = (
        hits.join(broadcast(doc_frequencies), ["field", "term"])
        .repartition("file_id")
        .groupBy("file_id", "term")
        .agg(F.max(_bm25(corpus, field_weights)).alias("value"))
    )
    return _sum_by_query(term_scores, queries, "file_id").withColumnRenamed(
        "total", "score"
    )


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a fuzzy match. Longer terms tolerate more typos."""
    return 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2


def _sum_fuzzy_matches(
    index: AnalysedIndex, queries: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate each query term's fuzzy matches with `agg_expr`, then sum into `total` per query, article and field.

    Edit distances are computed against the vocabulary, not against every posting.
    """
    terms = _all_terms(queries)
    candidates = stage(
        index.frequencies.select(
            "*",
            _explode_literals(wanted=terms, max_edits=list(map(allowed_edits, terms))),
        )
        .where("abs(length(term) - length(wanted)) <= max_edits")
        .withColumn("edits", levenshtein("term", "wanted"))
        .where("edits <= max_edits")
    )
    # Push a short term list down to the scan as a filter. For a long list, rely on the join alone.
    filter_terms = [
        term for (term,) in candidates.select("term").take(MAX_FILTER_TERMS + 1)
    ]
    postings = (
        index.postings_of(filter_terms)
        if len(filter_terms) <= MAX_FILTER_TERMS
        else index.postings
    )
    grouped = (
        postings.join(candidates, ["field", "term"])
        .repartition("file_id")
        .groupBy("file_id", "field", "wanted")
    )
    return _sum_by_query(
        grouped.agg(agg_expr.alias("value")).withColumnRenamed("wanted", "term"),
        queries,
        "file_id",
        "field",
    )


def fuzzy_search(index: AnalysedIndex, queries: Sequence[str]) -> DataFrame:
    """Return articles that fuzzy-match a query within a single field, with the minimum total edit distance."""
    edit_distances = _sum_fuzzy_matches(index, queries, F.min("edits"))
    return edit_distances.groupBy("query_text", "file_id").agg(
        expr("int(min(total)) AS n_edits")
    )


def fuzzy_ranked_search(index: AnalysedIndex, queries: Sequence[str]) -> DataFrame:
    """Score each fuzzy-matching article by its best field, summing the BM25 score of each term's best match."""
    scores = _sum_fuzzy_matches(
        index, queries, F.max(_bm25(index.corpus, FIELD_WEIGHTS))
    )
    return scores.groupBy("query_text", "file_id").agg(F.max("total").alias("score"))


def suggest_terms(
    index: SearchIndex, query_words: Sequence[str], k: int = 5
) -> DataFrame:
    """Suggest the `k` closest terms per word and field with the same first letter and a higher document frequency."""
    if not query_words:
        raise ValueError("give at least one word")
    terms = {
        word: next(iter(extract_query_terms(word).values()), "") for word in query_words
    }
    prefix_filter = reduce(
        operator.or_,
        (col("term").startswith(term[:1] or " ") for term in terms.values()),
    )
    exact_match_count = (
        "max(IF(distance = 0, n_articles, 0)) OVER (PARTITION BY query_word, field)"
    )
    candidates = (
        index.frequencies.where(prefix_filter)
        .select(
            "*", _explode_literals(query_word=list(terms), wanted=list(terms.values()))
        )
        .where(
            f"length(wanted) >= {MIN_SUGGESTED_LENGTH} AND left(term, 1) = left(wanted, 1)"
        )
        .where(f"abs(length(term) - length(wanted)) <= {MAX_SUGGESTION_EDITS}")
        .withColumn("distance", levenshtein("term", "wanted"))
        .where(f"distance <= {MAX_SUGGESTION_EDITS}")
        .withColumn("own_count", expr(exact_match_count))
        .where("n_articles > own_count")
        .selectExpr(
            "query_word", "field", "term AS suggestion", "distance", "n_articles"
        )
    )
    return top_k_per_group(
        candidates,
        ["query_word", "field"],
        ["distance", desc("n_articles"), "suggestion"],
        k,
    )


def get_query_suggestions(index: SearchIndex, query: str) -> list[Row]:
    """Collect the `suggest_terms` rows for a query (at most ten per word), sorted by word order, then best first."""
    words = list(chain.from_iterable(_split_word_groups(query)))
    rows = suggest_terms(index, words).collect()
    return sorted(
        rows,
        key=lambda row: (
            words.index(row.query_word),
            row.distance,
            -row.n_articles,
            row.suggestion,
        ),
    )


def build_suggestion_array(
    suggestions: Sequence[Row], fields: Collection[str] = FIELD_WEIGHTS
) -> Column:
    """Build an array literal of the distinct suggestions for `fields`, preserving their order."""
    terms = dict.fromkeys(row.suggestion for row in suggestions if row.field in fields)
    return lit(list(terms)).cast("array<string>")


def with_highlights(
    articles: DataFrame,
    query: str,
    fragment_chars: int = 160,
    max_fragments: int = 3,
    fuzzy: bool = False,
) -> DataFrame:
    """Add `title_marked`, `n_content_hits` and `fragments` for the query terms, including misspellings if `fuzzy`."""
    max_edits_by_term = {
        term: allowed_edits(term) if fuzzy else 0 for term in terms_of(query)
    }
    highlights = highlight(
        "title", "content", max_edits_by_term, fragment_chars, max_fragments
    )
    return articles.withColumn("marks", highlights).select(*articles.columns, "marks.*")


def find_articles_mentioning(index: SearchIndex, query: str) -> DataFrame:
    """Return the articles that contain any query term in any field."""
    return index.articles.join(
        index.postings_of(terms_of(query)).select("file_id").distinct(), "file_id"
    )
