"""Test extraction against standard library parsers and on synthetic malformed markup."""

import json
import re
from datetime import date
from email.utils import parsedate_to_datetime
from html.parser import HTMLParser
from xml.etree import ElementTree

import pytest

from atalaya.jobs.news_loads import (
    html_article_extract,
    jsonld_article_extract,
    rss_item_extract,
)
from atalaya.jobs.streams import news_crawl_index_stream
from tests.rows import at, read_json_lines, read_rows, collect_sorted_tuples, write_rows


class PageTreeParser(HTMLParser):
    """Parse properly nested HTML into an element tree."""

    def __init__(self, markup: str):
        super().__init__()
        self._builder = ElementTree.TreeBuilder()
        self.feed(f"<root>{markup}</root>")
        self.root = self._builder.close()

    def handle_starttag(self, tag, attrs):
        self._builder.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        self._builder.end(tag)

    def handle_data(self, data):
        self._builder.data(data)

    def with_class(self, tag: str, class_name: str) -> list:
        return [
            element
            for element in self.root.iter(tag)
            if class_name in element.get("class", "").split()
        ]


def extract_text(element) -> str:
    return "".join(element.itertext()).strip()


def parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text[:10])
            if text[:4].isdigit()
            else parsedate_to_datetime(text).date()
        )
    except ValueError:
        return None


def parse_feed(fetch: dict):
    for item_no, xml in enumerate(re.findall("(?s)<item>.*?</item>", fetch["body"]), 1):
        item = ElementTree.fromstring(xml)
        link, pub_date, title, text = (
            item.findtext(tag, "")
            for tag in ("link", "pubDate", "title", "description")
        )
        yield item_no, link.strip(), parse_date(pub_date), extract_text(
            PageTreeParser(title).root
        ), extract_text(PageTreeParser(text).root)


def parse_json_ld(fetch: dict):
    for block_no, script in enumerate(
        PageTreeParser(fetch["body"]).root.findall(
            ".//script[@type='application/ld+json']"
        ),
        1,
    ):
        try:
            pub_date, title, text = (
                json.loads(script.text)[field]
                for field in ("datePublished", "headline", "articleBody")
            )
        except (ValueError, KeyError, TypeError):
            continue
        yield block_no, fetch["url"].strip(), parse_date(pub_date), extract_text(
            PageTreeParser(title).root
        ), extract_text(PageTreeParser(text).root)


def parse_article(fetch: dict):
    page = PageTreeParser(fetch["body"])
    titles = page.with_class("h1", "story-title")
    time_element = page.root.find(".//time")
    paragraphs = [
        p for body in page.with_class("div", "story-body") for p in body.iter("p")
    ]
    texts = [
        extract_text(p)
        for p in paragraphs
        if not {"script", "style"} & {element.tag for element in p.iter()}
    ]
    if titles and time_element is not None:
        content = "\n".join(text for text in texts if len(text) > 10)
        yield 1, fetch["url"], parse_date(time_element.get("datetime")), extract_text(
            titles[0]
        ), content


PARSERS = {"rss": parse_feed, "json-ld": parse_json_ld, "html": parse_article}


def build_expected_documents(fetches: list[dict], *spiders: str) -> list[tuple]:
    valid_fetches = [
        fetch
        for fetch in fetches
        if fetch["spider"] in spiders and fetch["status"] == 200 and fetch["body"]
    ]
    return sorted(
        (f["fetch_id"], *document)
        for f in valid_fetches
        for document in PARSERS[f["spider"]](f)
        if all(document)
    )


def make_fetches(spider: str, *bodies: str | None) -> list[dict]:
    common_fields = {
        "spider": spider,
        "url": " https://news.example/a ",
        "fetched_at": at("2025-01-01"),
        "status": 200,
    }
    return [
        {"fetch_id": fetch_id, "body": body, **common_fields}
        for fetch_id, body in enumerate(bodies, 1)
    ]


@pytest.mark.parametrize(
    ("spider", "job"),
    [
        ("rss", rss_item_extract),
        ("json-ld", jsonld_article_extract),
        ("html", html_article_extract),
    ],
)
def test_sample_crawl_matches_reference_parsers(
    spark, sample_data, tmp_path, spider, job
):
    expected = build_expected_documents(read_rows(sample_data, "news_fetches"), spider)
    if spider == "html":
        expected = [(fetch_id, *rest) for fetch_id, _, *rest in expected]
    assert (
        collect_sorted_tuples(job(spark, sample_data, str(tmp_path))) == expected != []
    )
    saved_articles = read_json_lines(tmp_path / spider)
    assert sorted(article["content"] for article in saved_articles) == sorted(
        document[-1] for document in expected
    )
    assert {article.get("document_type") for article in saved_articles} == {
        None if spider == "html" else spider
    }


def test_stream_keeps_latest_document_per_url_regardless_of_arrival_order(
    spark, sample_data, tmp_path
):
    fetches = read_rows(sample_data, "news_fetches")
    source = {"news_fetches": str(tmp_path / "in")}
    for batch_no, batch in enumerate([fetches[75:], fetches[:90]]):
        write_rows(tmp_path / "in" / f"{batch_no}.parquet", "news_fetches", batch)
        stored = news_crawl_index_stream(spark, source, str(tmp_path / "out"))
    latest_by_url = {
        url: (url, fetch_id, *rest)
        for fetch_id, _, url, *rest in build_expected_documents(fetches, *PARSERS)
    }
    assert collect_sorted_tuples(
        stored, "url", "fetch_id", "pub_date", "title", "content"
    ) == sorted(latest_by_url.values())


def test_malformed_feeds(spark, source_of):
    def make_item(title, description="<description>text</description>"):
        return f"<item id='>'>{description}{title}<link>u</link><pubDate>2025-01-02</pubDate></item>"

    feed = "".join(
        [
            f"<!-- {make_item('<title>commented out</title>')} -->",
            make_item(
                "<title>a &amp;amp; <![CDATA[<b>b</b> &amp;lt;]]> &#x1F600;</title>"
            ),
            "<item/>",
            make_item(
                "<title>real</title>",
                "<description><![CDATA[</item><title>1 < 2</title>]]></description>",
            ),
            make_item(
                "<title>no text</title>", "<description>&lt;br/&gt; </description>"
            ),
            make_item(
                "<title>long</title>",
                f"<description>{'&lt;i&gt;x' * 30_000}</description>",
            ),
            "<item><title>cut off",
        ]
    )
    items = rss_item_extract(
        spark, source_of(news_fetches=make_fetches("rss", feed, None, "<"))
    )
    expected = [
        (1, "a & b &lt; 😀", "text"),
        (3, "real", "1 < 2"),
        (5, "long", "x" * 30_000),
    ]
    assert collect_sorted_tuples(items, "item_no", "title", "content") == expected


def test_json_ld_extraction_requires_valid_objects_with_string_fields(spark, source_of):
    valid_article = {
        "headline": " <i>a</i>&ntilde;o ",
        "articleBody": "b\n c",
        "datePublished": "2025-01-02T23:00:00-05:00",
    }
    valid_json = json.dumps(valid_article)
    blocks = [
        f"[{valid_json}]",
        f"{valid_json} x",
        f"{valid_json}}}",
        f"{valid_json},{valid_json}",
        valid_json.replace('"', "'"),
        json.dumps(valid_article | {"headline": 5}),
        json.dumps(valid_article | {"datePublished": "2025-02-30"}),
        "",
        '{"headline": "replaced", ' + valid_json[1:],
    ]
    page = f"<script data-type='application/ld+json'>{valid_json}</script>" + "".join(
        f"<SCRIPT async TYPE='application/ld+json'>{block}</SCRIPT>" for block in blocks
    )
    articles = jsonld_article_extract(
        spark, source_of(news_fetches=make_fetches("json-ld", page, None))
    )
    assert collect_sorted_tuples(articles) == [
        (1, 9, "https://news.example/a", date(2025, 1, 2), "año", "b\n c")
    ]


def test_paragraphs_are_extracted_only_from_story_body_divs(spark, source_of):
    page = """
        <!-- <h1 class="story-title">hidden</h1> --><script>"<time datetime='1999-01-01'>"</script>
        <h1 class="no-story-title">logo</h1><H1 class=story-title> A <b>&lt;title&gt;</b> </H1>
        <time title="a > b" datetime='2025-01-02T23:00:00-05:00'></time><p>Before the story starts</p>
        <div class="x story-body"><div><div><p>Nested two deep</p></div></div><pre>Not a paragraph</pre>
        <p>0123456789</p><p>01234567890</p><p>An advert <script>if (a) "</p></div>"</script></p>
        <p>Never closed<p>Styled advert<style>p {}</style></p></div>
        <div class="story-body-footer"><p>Between two bodies</p></div>
        <div class="story-body"><p>The second body</p></div><p>After the story ends</p>"""
    undated_page = page.replace("<time title", "<time>today</time><time title")
    articles = html_article_extract(
        spark,
        source_of(news_fetches=make_fetches("html", page, undated_page, "", None)),
    )
    content = "Nested two deep\n01234567890\nNever closed\nThe second body"
    assert collect_sorted_tuples(
        articles, "fetch_id", "pub_date", "title", "content"
    ) == [(1, date(2025, 1, 2), "A <title>", content)]
