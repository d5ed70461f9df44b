"""Parse the raw responses of the three crawlers into clean documents, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    concat,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    trim,
    try_parse_json,
    when,
)

from atalaya.functions import markup
from atalaya.functions.columns import evaluate_once
from atalaya.functions.parsing import feed_date, parse_iso_date
from atalaya.operators.keys import union_all

RSS, JSON_LD, HTML = "rss", "json-ld", "html"


def _filter_successful_responses(fetches: DataFrame, spider: str) -> DataFrame:
    return fetches.where(f"spider = '{spider}' AND status = 200 AND body IS NOT NULL")


def _filter_complete_documents(documents: DataFrame) -> DataFrame:
    return documents.where("pub_date IS NOT NULL AND title != '' AND content != ''")


def extract_rss_items(fetches: DataFrame) -> DataFrame:
    """Extract complete RSS items that have a link, date, title and text, even from truncated feeds."""
    items = _filter_successful_responses(fetches, RSS).select(
        "fetch_id",
        posexplode(markup.xml_elements("body", "item")).alias("position", "item"),
    )
    fields = evaluate_once(
        url=markup.xml_child_text("item", "link"),
        pub_date=feed_date(markup.xml_child_text("item", "pubDate")),
        title=markup.html_text(markup.xml_child_text("item", "title")),
        content=markup.html_text(markup.xml_child_text("item", "description")),
    )
    return _filter_complete_documents(
        items.select("fetch_id", expr("position + 1 AS item_no"), fields)
    ).where("url != ''")


def extract_json_ld_articles(fetches: DataFrame) -> DataFrame:
    """Extract each page's top-level JSON-LD objects that have a headline, body and date."""

    def is_json_ld(script: Column) -> Column:
        return lower(trim(markup.attribute(script, "type"))) == "application/ld+json"

    def get_string_field(name: str) -> Column:
        value = f"try_variant_get(parsed, '$[0].{name}', 'variant')"
        return expr(f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)")

    # The JSON parser ignores trailing content. Wrap the block in an array with a sentinel to reject such input.
    wrapped_json = concat(lit("["), markup.inner_markup("block"), lit(',"end"]'))
    blocks = (
        _filter_successful_responses(fetches, JSON_LD)
        .select(
            "fetch_id",
            markup.trim_whitespace("url").alias("url"),
            posexplode(F.filter(markup.script_elements("body"), is_json_ld)).alias(
                "position", "block"
            ),
        )
        .select("*", evaluate_once(parsed=try_parse_json(wrapped_json)))
        .where("try_variant_get(parsed, '$[1]', 'string') = 'end'")
    )
    fields = evaluate_once(
        pub_date=parse_iso_date(get_string_field("datePublished")),
        title=markup.html_text(get_string_field("headline")),
        content=markup.html_text(get_string_field("articleBody")),
    )
    return _filter_complete_documents(
        blocks.select("fetch_id", expr("position + 1 AS block_no"), "url", fields)
    )


def _extract_div_paragraphs(tokens_col: str, div_class: str) -> Column:
    """Filter an array of div tags and paragraphs to the paragraphs at any depth inside a `div_class` div.

    A single pass over the tokens tracks nesting depth and records where each matching div opens and closes.
    """

    def update_state(state: Column, token: Column) -> Column:
        is_start_tag = token.rlike(r"(?i)\A<div")
        is_end_tag = token.startswith("</")
        depth = (
            when(
                state.depth > 0,
                state.depth + is_start_tag.cast("int") - is_end_tag.cast("int"),
            )
            .when(is_start_tag & markup.has_class(token, div_class), 1)
            .otherwise(0)
        )
        is_boundary = (depth > 0) != (state.depth > 0)
        boundaries = when(
            is_boundary, array_append(state.borders, state.position)
        ).otherwise(state.borders)
        return struct(
            (state.position + 1).alias("position"),
            depth.alias("depth"),
            boundaries.alias("borders"),
        )

    def select_paragraphs(state: Column) -> Column:
        def is_paragraph_in_div(token: Column, position: Column) -> Column:
            n_boundaries_before = size(
                F.filter(state.borders, lambda boundary: boundary < position)
            )
            return token.rlike(r"(?i)\A<p") & (n_boundaries_before % 2 == 1)

        return F.filter(tokens_col, is_paragraph_in_div)

    initial_state = expr(
        "struct(0 AS position, 0 AS depth, CAST(array() AS array<int>) AS borders)"
    )
    return aggregate(tokens_col, initial_state, update_state, select_paragraphs)


def extract_html_articles(
    fetches: DataFrame,
    title_class: str = "story-title",
    body_class: str = "story-body",
    min_chars: int = 11,
) -> DataFrame:
    """Extract the title, date and body of each article page.

    Paragraphs that are shorter than `min_chars` or contain script or style elements are dropped as adverts.
    """
    heading_pattern = rf"(?is){markup.start_tag_pattern('h1')}.*?</h1\s*>"
    paragraph_pattern = (
        rf"{markup.start_tag_pattern('p')}(?:[^<]++|<(?!/?(?:p|div)[\s/>]))*+"
    )
    token_pattern = (
        rf"(?i){markup.start_tag_pattern('div')}|</div\s*>|{paragraph_pattern}"
    )
    pages = (
        _filter_successful_responses(fetches, HTML)
        .select("fetch_id", "url", evaluate_once(page=markup.mask_non_content("body")))
        .select(
            "*", evaluate_once(parts=regexp_extract_all("page", lit(token_pattern), 0))
        )
    )
    headings = regexp_extract_all("page", lit(heading_pattern), 0)
    elements = evaluate_once(
        heading=get(
            F.filter(headings, lambda h1: markup.has_class(h1, title_class)), 0
        ),
        first_time=regexp_extract("page", f"(?i){markup.start_tag_pattern('time')}", 0),
        prose=F.filter(
            _extract_div_paragraphs("parts", body_class),
            lambda p: ~p.rlike("(?i)<!(script|style)>"),
        ),
    )
    fields = evaluate_once(
        pub_date=parse_iso_date(markup.attribute("first_time", "datetime")),
        title=markup.html_text("heading"),
        content=array_join(
            F.filter(
                markup.html_texts("prose"), lambda text: length(text) >= min_chars
            ),
            "\n",
        ),
    )
    return _filter_complete_documents(
        pages.select("fetch_id", "url", elements).select("fetch_id", "url", fields)
    )


def extract_all_documents(fetches: DataFrame) -> DataFrame:
    """Union the documents from all three crawlers. `part_no` orders the documents within a response."""
    return union_all(
        [
            extract_rss_items(fetches)
            .withColumnRenamed("item_no", "part_no")
            .withColumn("document_type", lit(RSS)),
            extract_json_ld_articles(fetches)
            .withColumnRenamed("block_no", "part_no")
            .withColumn("document_type", lit(JSON_LD)),
            extract_html_articles(fetches).withColumn("part_no", lit(1)),
        ]
    )
