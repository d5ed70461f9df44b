"""Paginate and highlight search hits for display."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from atalaya.operators.ranking import paginate
from atalaya.plans.news.search import with_highlights
from atalaya.session import materialise


@dataclass(frozen=True)
class Paging:
    """Pagination options: `n_pages` pages starting at `page`, or all remaining pages if `n_pages` is None.

    Results are sorted by an article column or by `score`. Any direction other than `asc` is descending.
    Scores are rounded to nine decimal places for sorting, and ties are broken by `file_id`.
    """

    page: int
    n_pages: int | None
    size: int
    sort_by: str
    direction: str

    def serve(
        self, articles: DataFrame, matches: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        """Join `matches` to `articles` and return the requested pages with `output_cols`, ranks and totals."""
        if self.sort_by not in (*articles.columns, *matches.columns):
            raise ValueError(f"cannot sort by {self.sort_by}")
        hits = articles.join(matches, "file_id").select(
            *dict.fromkeys([*output_cols, self.sort_by, *matches.columns])
        )
        key = F.round("score", 9) if self.sort_by == "score" else col(self.sort_by)
        order_by = [
            (
                key.asc_nulls_last()
                if self.direction.lower() == "asc"
                else key.desc_nulls_last()
            ),
            "file_id",
        ]
        return paginate(materialise(hits), order_by, self.page, self.size, self.n_pages)


def highlight_hits(
    hits: DataFrame, articles: DataFrame, query: str, fuzzy: bool
) -> DataFrame:
    """Add highlights to `hits`, which must have a `title` column. Content is fetched only for these hits."""
    with_content = hits.join(articles.select("file_id", "content"), "file_id").select(
        *hits.columns, "content"
    )
    return with_highlights(with_content, query, fuzzy=fuzzy).drop("content")
