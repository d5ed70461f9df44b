"""Extract elements from crawled XML and HTML, which is often too malformed for a validating parser.

Elements are matched with Spark regular expressions. Repeated groups use possessive quantifiers to
avoid stack overflows on long pages. Only entity decoding runs in Python.
"""

import html
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    arrow_udf,
    btrim,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_COMMENT_PATTERN = r"<!--.*?-->"
_CDATA_PATTERN = r"<!\[CDATA\[.*?\]\]>"
_ANY_TAG_PATTERN = (
    rf"(?s){_COMMENT_PATTERN}|<[A-Za-z]{ATTRIBUTES_PATTERN}>|<[/!?][^>]*+>"
)
_XML_ESCAPE_PATTERN = re.compile(
    r"<!\[CDATA\[(.*?)\]\]>|&(?:amp|lt|gt|quot|apos|#[0-9]{1,10}|#x[0-9a-fA-F]{1,10});",
    re.DOTALL,
)
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")


def start_tag_pattern(tag: str) -> str:
    """Build a regex that matches an element's start tag, including any attributes."""
    return rf"<{tag}(?=[\s/>]){ATTRIBUTES_PATTERN}>"


def _xml_content_pattern(tag: str) -> str:
    return rf"(?:[^<]++|{_CDATA_PATTERN}|{_COMMENT_PATTERN}|<(?!/?{tag}[\s/>]))*+"


def _xml_element_pattern(tag: str) -> str:
    return (
        rf"{start_tag_pattern(tag)}(?:(?<=/>)|({_xml_content_pattern(tag)})</{tag}\s*>)"
    )


def xml_elements(xml: Column | str, tag: str) -> Column:
    """Extract all complete `tag` elements outside comments and CDATA, in document order."""
    matches = regexp_extract_all(
        xml,
        lit(f"(?s){_CDATA_PATTERN}|{_COMMENT_PATTERN}|({_xml_element_pattern(tag)})"),
    )
    return array_remove(matches, "")


def xml_child_text(xml: Column | str, tag: str) -> Column:
    """Return the first `tag` element's text with CDATA unwrapped and entities decoded; empty if absent."""
    return _apply_decoder(
        regexp_extract(
            xml, rf"(?s)\A{_xml_content_pattern(tag)}{_xml_element_pattern(tag)}", 1
        ),
        _decode_xml,
    )


def script_elements(page: Column | str) -> Column:
    """Extract all script elements outside comments, in document order."""
    pattern = rf"(?is){_COMMENT_PATTERN}|({start_tag_pattern('script')}.*?</script\s*>)"
    return array_remove(regexp_extract_all(page, lit(pattern)), "")


def inner_markup(element: Column | str) -> Column:
    """Extract the markup between an element's start and end tags."""
    return regexp_extract(element, rf"(?s)\A<{ATTRIBUTES_PATTERN}>(.*)</[^>]*+>\z", 1)


def mask_non_content(page: Column | str) -> Column:
    """Replace scripts with `<!script>`, styles with `<!style>` and comments with `<!>`, including nested tags."""
    return regexp_replace(
        page, rf"(?is){_COMMENT_PATTERN}|<(script|style)(?=[\s>]).*?</\1\s*>", "<!$1>"
    )


def attribute(element: Column | str, name: str) -> Column:
    """Return an attribute value from the element's start tag, or an empty string if absent."""
    value_pattern = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
    other_attribute_pattern = (
        rf"[\s/]*+(?!{name}\s*=)[^\s=>/]++(?:\s*+=\s*+{value_pattern})?+"
    )
    pattern = rf"(?i)\A<\w++(?:{other_attribute_pattern})*+\s*+{name}\s*+=\s*+({value_pattern})"
    return btrim(regexp_extract(element, pattern, 1), lit("\"'"))


def has_class(element: Column | str, class_name: str) -> Column:
    return array_contains(split(attribute(element, "class"), r"\s+"), class_name)


def html_text(markup: Column | str) -> Column:
    """Strip tags, decode entities and trim whitespace, in that order."""
    return _apply_decoder(_strip_tags(markup), _decode_html)


def html_texts(fragments: Column) -> Column:
    """Convert each element of an array to plain text, as in `html_text`."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        texts = [
            [_decode_html(text) for text in row or []] for row in batch.to_pylist()
        ]
        return pa.array(texts, pa.list_(pa.string()))

    return arrow_udf(decode_batch, "array<string>")(transform(fragments, _strip_tags))


def trim_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def _strip_tags(markup: Column | str) -> Column:
    return regexp_replace(markup, _ANY_TAG_PATTERN, "")


def _decode_xml(text: str) -> str:
    return _XML_ESCAPE_PATTERN.sub(
        lambda match: html.unescape(match[0]) if match[1] is None else match[1], text
    ).strip()


def _decode_html(text: str) -> str:
    return html.unescape(
        _OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    ).strip()


def _apply_decoder(text: Column, decoder: Callable[[str], str]) -> Column:
    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [decoder(text or "") for text in batch.to_pylist()], pa.string()
        )

    return arrow_udf(decode_batch, "string")(text)
