"""Highlight tokens that match a query, preserving their original spelling."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from functools import cache
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from atalaya.functions.text import TOKEN_PATTERN, term_of

OPEN_MARK, CLOSE_MARK = "<mark>", "</mark>"

Span = tuple[int, int]

_RESULT_SCHEMA = "title_marked string, n_content_hits int, fragments array<string>"
_ARROW_RESULT_FIELDS = {
    "title_marked": pa.string(),
    "n_content_hits": pa.int32(),
    "fragments": pa.list_(pa.string()),
}


def highlight(
    title_col: str,
    content_col: str,
    terms: Mapping[str, int],
    fragment_chars: int = 160,
    max_fragments: int = 3,
) -> Column:
    """Return a struct of `title_marked`, `n_content_hits` and the first highlighted content `fragments`.

    `terms` maps each query term to the maximum edit distance allowed for a match.
    """

    def matches_query(term: str | None) -> bool:
        return term is not None and any(
            _within_edit_distance(term, query_term, max_edits)
            for query_term, max_edits in terms.items()
        )

    def highlight_batch(titles: pa.Array, contents: pa.Array) -> pa.Array:
        is_hit = cache(lambda token: matches_query(term_of(token)))

        def find_token_and_hit_spans(text: str) -> tuple[list[Span], list[Span]]:
            tokens = list(regex.finditer(TOKEN_PATTERN, text))
            return [token.span() for token in tokens], [
                token.span() for token in tokens if is_hit(token[0])
            ]

        results = []
        for title, content in zip(
            titles.to_pylist(), contents.to_pylist(), strict=True
        ):
            spans, hits = find_token_and_hit_spans(content)
            fragments = [
                _highlight_fragment(content, hits, span)
                for span in _select_fragments(
                    spans, hits, fragment_chars, max_fragments
                )
            ]
            results.append(
                (
                    _highlight_fragment(
                        title, find_token_and_hit_spans(title)[1], (0, len(title))
                    ),
                    len(hits),
                    fragments,
                )
            )
        return pa.array(results, pa.struct(_ARROW_RESULT_FIELDS))

    return arrow_udf(highlight_batch, _RESULT_SCHEMA)(title_col, content_col)


def _within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two words is at most `max_edits`."""
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        _within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def _select_fragments(
    tokens: Sequence[Span], hits: Sequence[Span], fragment_chars: int, limit: int
) -> list[Span]:
    """Return token-aligned fragment spans, each centred on the first hit not covered by an earlier fragment."""
    fragments, last_end = [], 0
    for hit_start, hit_end in hits:
        if hit_start >= last_end and len(fragments) < limit:
            min_start = max(
                last_end,
                hit_start - max(0, fragment_chars - (hit_end - hit_start)) // 2,
            )
            start = tokens[bisect_left(tokens, min_start, key=itemgetter(0))][0]
            last_end = tokens[
                bisect_right(
                    tokens, max(hit_end, start + fragment_chars), key=itemgetter(1)
                )
                - 1
            ][1]
            fragments.append((start, last_end))
    return fragments


def _highlight_fragment(text: str, hits: Sequence[Span], fragment: Span) -> str:
    position, end = fragment
    parts = []
    for hit_start, hit_end in hits:
        if position <= hit_start and hit_end <= end:
            parts += [
                text[position:hit_start],
                OPEN_MARK,
                text[hit_start:hit_end],
                CLOSE_MARK,
            ]
            position = hit_end
    return "".join(parts) + text[position:end]
