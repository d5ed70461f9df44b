"""Word counts and TF-IDF weights for a text corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from atalaya.functions.text import STOP_WORDS, extract_mining_terms, words
from atalaya.functions.weights import smooth_idf
from atalaya.operators.joins import join_aggregate
from atalaya.operators.ranking import top_k_per_group


def word_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the occurrences of each word, without normalisation."""
    tokens = documents.select(explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(expr("count(*) AS n_occurrences"))


def term_counts(articles: DataFrame) -> DataFrame:
    """Compute the frequency (`tf`) of each unstemmed term in each article's content, excluding stop words."""
    return (
        articles.select(
            "file_id", explode(extract_mining_terms("content")).alias("term")
        )
        .where(~col("term").isin(*STOP_WORDS))
        .groupBy("file_id", "term")
        .agg(expr("count(*) AS tf"))
    )


def build_vocabulary(counts: DataFrame, min_articles: int) -> DataFrame:
    """Return the terms that appear in at least `min_articles` articles, with `n_occurrences` and `n_articles`."""
    totals = counts.groupBy("term").agg(
        expr("sum(tf) AS n_occurrences"), expr("count(*) AS n_articles")
    )
    return totals.where(f"n_articles >= {min_articles}")


def top_terms_by_frequency(counts: DataFrame, min_articles: int, k: int) -> DataFrame:
    """Return the `k` most frequent terms from `build_vocabulary`."""
    return top_k_per_group(
        build_vocabulary(counts, min_articles), [], [desc("n_occurrences"), "term"], k
    )


def tfidf_weights(counts: DataFrame, n_articles: int, min_articles: int) -> DataFrame:
    """Compute the TF-IDF matrix in long format, L2-normalised per article."""
    idf = build_vocabulary(counts, min_articles).select(
        "term", smooth_idf("n_articles", n_articles).alias("idf")
    )
    l2_norm = "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY file_id))"
    return join_aggregate(counts, idf, "term").selectExpr(
        "file_id", "term", f"tf * idf / {l2_norm} AS weight"
    )


def top_terms_by_tfidf(weights: DataFrame, n_articles: int, k: int) -> DataFrame:
    """Return the `k` terms with the highest mean TF-IDF weight. Articles without the term count as zero."""
    mean_weights = weights.groupBy("term").agg(
        expr(f"sum(weight) / {n_articles} AS mean_tfidf")
    )
    return top_k_per_group(mean_weights, [], [desc("mean_tfidf"), "term"], k)
