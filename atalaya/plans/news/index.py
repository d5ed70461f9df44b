"""The inverted index used by all news searches, either read from storage or computed on demand."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, when

from atalaya.functions.columns import evaluate_once
from atalaya.functions.text import STOP_WORDS, fold, decompose_hangul, stem, tokenize
from atalaya.session import materialise, configure_session, run_concurrently, stage
from atalaya.sources.files import Location
from atalaya.sources.sinks import write_table

FIELDS = ("title", "content")


class CorpusStats(NamedTuple):
    """The article count and the total number of term occurrences per field."""

    n_articles: int
    field_lengths: dict[str, int]


class SearchIndex(ABC):
    """Base class for inverted indexes, exposing the tables that searches query.

    postings: file_id, field, term, tf, positions
    frequencies: field, term, n_articles
    """

    articles: DataFrame
    postings: DataFrame
    frequencies: DataFrame

    def postings_of(
        self, terms: Collection[str], fields: Collection[str] = FIELDS
    ) -> DataFrame:
        return self.postings.where(
            col("term").isin(sorted(terms)) & _field_filter(fields)
        )

    @abstractmethod
    def hits(
        self, terms: Collection[str], fields: Collection[str]
    ) -> tuple[DataFrame, CorpusStats]:
        """Return matching postings (`file_id`, `field`, `term`, `tf`, field `length`) and corpus stats for ranking."""

    @abstractmethod
    def analysed(self) -> "AnalysedIndex":
        """Return a version of this index that can be queried repeatedly without re-analysing the text."""


class AnalysedIndex(SearchIndex):
    """An index with precomputed postings that include the field `length`, so ranking needs no join."""

    def __init__(self, articles: DataFrame, postings: DataFrame):
        self.articles, self.postings = articles, postings

    @cached_property
    def frequencies(self) -> DataFrame:
        return _document_frequencies(self.postings)

    @cached_property
    def corpus(self) -> CorpusStats:
        return CorpusStats(self.articles.count(), _field_lengths(self.postings))

    def hits(
        self, terms: Collection[str], fields: Collection[str]
    ) -> tuple[DataFrame, CorpusStats]:
        return self.postings_of(terms, fields), self.corpus

    def analysed(self) -> "AnalysedIndex":
        return self


class OnDemandIndex(SearchIndex):
    """An index that analyses articles at query time. Only query terms are grouped, and tokens are not shuffled."""

    def __init__(self, articles: DataFrame):
        self.articles = articles
        self._occurrences = (
            articles.unpivot("file_id", list(FIELDS), "field", "text")
            .select(
                "file_id",
                "field",
                posexplode(tokenize(decompose_hangul("text"))).alias("at", "token"),
            )
            .select("file_id", "field", "at", evaluate_once(word=fold("token")))
            .where(~col("word").isin(*STOP_WORDS))
            .withColumn("term", stem("word"))
        )

    @cached_property
    def postings(self) -> DataFrame:
        return self._occurrences.groupBy("file_id", "field", "term").agg(
            expr("int(count(*)) AS tf"),
            expr("sort_array(collect_list(at + 1)) AS positions"),
        )

    @cached_property
    def frequencies(self) -> DataFrame:
        return _document_frequencies(self.postings)

    def hits(
        self, terms: Collection[str], fields: Collection[str]
    ) -> tuple[DataFrame, CorpusStats]:
        # Group non-query terms under null so the same pass also computes every field's length.
        query_term = when(col("term").isin(sorted(terms)), col("term")).alias("term")
        grouped = self._occurrences.where(_field_filter(fields)).groupBy(
            "file_id", "field", query_term
        )
        term_counts, n_articles = run_concurrently(
            self.articles.sparkSession,
            lambda: materialise(
                _with_field_length(grouped.agg(expr("count(*) AS tf")))
            ),
            self.articles.count,
        )
        return term_counts.where("term IS NOT NULL"), CorpusStats(
            n_articles, _field_lengths(term_counts)
        )

    def analysed(self) -> AnalysedIndex:
        return AnalysedIndex(self.articles, stage(_with_field_length(self.postings)))

    def save(self, path: str) -> "StoredIndex":
        """Write the index sorted by term, so a search reads only the row groups containing its terms."""
        spark = self.articles.sparkSession
        postings = self.analysed().postings
        n_articles, field_lengths, *_ = run_concurrently(
            spark,
            lambda: write_table(self.articles, f"{path}/articles").count(),
            lambda: _field_lengths(postings),
            lambda: write_table(postings, f"{path}/postings", ["term", "file_id"]),
            lambda: write_table(
                _document_frequencies(postings), f"{path}/frequencies", ["term"]
            ),
            lambda: write_table(
                postings.select("file_id", "field", "length").distinct(),
                f"{path}/lengths",
            ),
        )
        Location(spark, f"{path}/corpus.json").write_json(
            CorpusStats(n_articles, field_lengths)._asdict()
        )
        return StoredIndex(spark, path)


class StoredIndex(AnalysedIndex):
    """An index written by `OnDemandIndex.save`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure_session(spark)
        self._path = path

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{name}")

    @cached_property
    def articles(self) -> DataFrame:
        return self._table("articles")

    @cached_property
    def postings(self) -> DataFrame:
        return self._table("postings")

    @cached_property
    def frequencies(self) -> DataFrame:
        return self._table("frequencies")

    @cached_property
    def corpus(self) -> CorpusStats:
        return CorpusStats(
            **Location(self._spark, f"{self._path}/corpus.json").read_json()
        )


def _field_filter(fields: Collection[str]) -> Column:
    if unknown := set(fields).difference(FIELDS):
        raise ValueError(f"not an indexed field: {', '.join(sorted(unknown))}")
    return col("field").isin(sorted(fields))


def _with_field_length(term_counts: DataFrame) -> DataFrame:
    return term_counts.withColumn(
        "length", expr("sum(tf) OVER (PARTITION BY file_id, field)")
    )


def _field_lengths(term_counts: DataFrame) -> dict[str, int]:
    return dict(term_counts.groupBy("field").sum("tf").collect())


def _document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("field", "term").agg(expr("count(*) AS n_articles"))
