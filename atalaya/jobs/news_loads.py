"""Extract crawled news, store and index the articles, and compute term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from atalaya.functions.text_models import ARTICLE_ENCODER
from atalaya.operators.inference import BATCH_SIZE, Encoder, encode
from atalaya.plans.news import extraction, terms
from atalaya.plans.news.articles import get_latest_articles, with_doc_key
from atalaya.plans.news.index import OnDemandIndex
from atalaya.session import (
    materialise,
    resolve_output_folder,
    run_concurrently,
    repartition_small_scan,
)
from atalaya.sources.sinks import (
    write_json_lines,
    write_report,
    write_tab_separated,
    write_table,
)
from atalaya.sources.stored import KeyedTable, Partitioning
from atalaya.sources.tables import Source, read_stories, read_table


def _save_stories(
    documents: DataFrame, output: str | None, document_type: str
) -> DataFrame:
    documents = materialise(documents)
    stories = documents.select("url", "pub_date", "title", "content")
    if document_type != extraction.HTML:
        stories = stories.withColumn("document_type", lit(document_type))
    write_json_lines(
        stories,
        f"{resolve_output_folder(documents.sparkSession, output)}/{document_type}",
    )
    return documents


def rss_item_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract the items of crawled RSS feeds as clean documents. Writes them as JSON to `rss`."""
    items = extraction.extract_rss_items(read_table(spark, source, "news_fetches"))
    return _save_stories(items, output, extraction.RSS)


def jsonld_article_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract articles from the JSON-LD blocks of crawled pages. Writes them as JSON to `json-ld`."""
    articles = extraction.extract_json_ld_articles(
        read_table(spark, source, "news_fetches")
    )
    return _save_stories(articles, output, extraction.JSON_LD)


def html_article_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    title_class: str = "story-title",
    body_class: str = "story-body",
) -> DataFrame:
    """Extract title, date and text from article pages, without adverts. Writes them as JSON to `html`."""
    articles = extraction.extract_html_articles(
        read_table(spark, source, "news_fetches"), title_class, body_class
    )
    return _save_stories(articles, output, extraction.HTML)


def _upsert_articles(stories: DataFrame, folder: str) -> KeyedTable:
    """Upsert stories into the `articles` table. Inserted and updated rows have a null content embedding."""
    partitioning = Partitioning.by_time("pub_date", "month")
    table = KeyedTable(
        stories.sparkSession,
        f"{folder}/articles",
        partitioning,
        keys=["doc_key"],
        version=["origin"],
    )
    table.upsert(
        with_doc_key(stories).withColumn(
            "content_embedding", lit(None).cast("array<double>")
        )
    )
    return table


def news_index_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert saved stories into an article table with a stable key per URL, and export it.

    Writes `articles`; `loaded_files`, which tracks ingested files to prevent double counting;
    `export` as JSON Lines; `skipped_files`, which lists files with no complete story; and the counts
    in `load.json`, where each document in a multi-document file counts as a separate file.
    """
    folder = resolve_output_folder(spark, output)
    stories, skipped = read_stories(spark, source)
    arrival_expr = "coalesce(unix_seconds(origin.saved_at), origin.place) AS arrival"
    files = with_doc_key(stories).selectExpr(arrival_expr, "origin", "doc_key")
    partitioning = Partitioning.by_id_range("arrival")
    loaded_files = KeyedTable(
        spark,
        f"{folder}/loaded_files",
        partitioning,
        ["arrival", "origin"],
        ["doc_key"],
    )
    table, n_stories, n_skipped, *_ = run_concurrently(
        spark,
        lambda: _upsert_articles(stories, folder),
        stories.count,
        skipped.count,
        lambda: loaded_files.upsert(files),
        lambda: write_json_lines(skipped, f"{folder}/skipped_files"),
    )
    articles = table.read().drop("origin")
    _, n_articles = run_concurrently(
        spark, lambda: write_json_lines(articles, f"{folder}/export"), articles.count
    )
    counts = {
        "n_files_read": n_stories + n_skipped,
        "n_files_skipped": n_skipped,
        "n_articles_stored": n_articles,
    }
    write_report(spark, f"{folder}/load.json", **counts)
    copy_counts = (
        loaded_files.read().groupBy("doc_key").agg(expr("count(*) AS n_copies"))
    )
    return articles.join(copy_counts, "doc_key").select(
        *"doc_key url file_id folder pub_date title content document_type n_copies".split()
    )


def news_embedding_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    encoder: Encoder = ARTICLE_ENCODER,
    batch_size: int = BATCH_SIZE,
    encode_all: bool = False,
) -> DataFrame:
    """Backfill content embeddings for stored articles, leaving other columns unchanged.

    `encoder` maps a list of texts to their embeddings. Only articles without an embedding are encoded,
    unless `encode_all` is set, e.g. after a model change. Updates `articles` and writes `export`.
    """
    folder = resolve_output_folder(spark, output)
    table = _upsert_articles(read_stories(spark, source)[0], folder)
    pending = (
        table.read() if encode_all else table.read().where("content_embedding IS NULL")
    )
    encoded = materialise(
        pending.withColumn("content_embedding", encode("content", encoder, batch_size))
    )
    table.replace_groups(encoded, encoded.select("doc_key"))
    articles = table.read().drop("origin")
    write_json_lines(articles, f"{folder}/export")
    return articles.select("file_id", "url", "title", "content_embedding")


def news_term_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an inverted index of titles and content. Pass `output` to the search jobs as `index`.

    Writes `postings` and `frequencies` sorted by term, plus `lengths`, `articles` and `corpus.json`.
    """
    index = OnDemandIndex(get_latest_articles(read_table(spark, source, "news_docs")))
    return index.save(resolve_output_folder(spark, output)).postings.drop("length")


def news_top_terms(
    spark: SparkSession, source: Source, *, k: int = 100, min_articles: int = 2
) -> DataFrame:
    """Return the most frequent terms in the news corpus."""
    counts = terms.term_counts(
        get_latest_articles(read_table(spark, source, "news_docs"))
    )
    return terms.top_terms_by_frequency(counts, min_articles, k)


def news_tfidf_top_terms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 10,
    min_articles: int = 2,
) -> DataFrame:
    """Compute TF-IDF weights and return the top terms. Writes the full matrix to `tfidf`."""
    articles = get_latest_articles(read_table(spark, source, "news_docs"))
    counts, n_articles = run_concurrently(
        spark, lambda: materialise(terms.term_counts(articles)), articles.count
    )
    weights = terms.tfidf_weights(counts, n_articles, min_articles)
    return terms.top_terms_by_tfidf(
        write_table(weights, f"{resolve_output_folder(spark, output)}/tfidf"),
        n_articles,
        k,
    )


def corpus_word_count(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count word occurrences in a text corpus. Writes `word_counts` as text."""
    counts = materialise(
        terms.word_counts(
            repartition_small_scan(
                read_table(spark, source, "documents").select("text")
            )
        )
    )
    write_tab_separated(
        counts,
        f"{resolve_output_folder(spark, output)}/word_counts",
        "word",
        "n_occurrences",
    )
    return counts
