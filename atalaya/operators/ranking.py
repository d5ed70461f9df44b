"""Row numbering, top-k selection, percentile ranks and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, expr

from atalaya.operators.joins import join_aggregate
from atalaya.operators.ordered import OrderedGroups, sum_before

Order = Sequence[Column | str]

# Up to this limit, Spark applies a per-group limit within each task before the shuffle.
MAX_PRESHUFFLE_LIMIT = 1000


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number per group, or globally if there are no keys. Groups may be of any size."""
    return OrderedGroups.numbered(df, keys, order, output_col)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows per group, or globally if there are no keys, numbered from 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > MAX_PRESHUFFLE_LIMIT:
        numbered = with_row_number(df, keys, order, output_col).where(
            f"{output_col} <= {k}"
        )
        return numbered.withColumn(output_col, expr(f"int({output_col})"))
    if not keys:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(f"{output_col} <= {k}")


def dense_rank_descending(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add a dense rank within each group by a non-null count column, in descending order.

    Only distinct counts are ranked, and counts that sum to n have at most sqrt(2n) distinct values.
    """
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(desc(count_col)))
    ranks = df.select(*keys, count_col).distinct().withColumn(output_col, rank)
    return join_aggregate(df, ranks, [*keys, count_col])


def percent_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the fraction of other rows with a smaller non-null `value_col`, or 0 if there is only one row."""
    value_counts = df.groupBy(value_col).agg(expr("count(*) AS _n"))
    ordered = OrderedGroups.of(value_counts, [], [value_col])
    n_others = max(1, (ordered.rows.agg(F.sum("_n")).first()[0] or 0) - 1)
    ranks = ordered.with_columns(_smaller=sum_before("_n")).rows
    return df.join(
        ranks.selectExpr(value_col, f"_smaller / {n_others} AS {output_col}"), value_col
    )


def paginate(
    df: DataFrame, order: Order, page: int, page_size: int, n_pages: int | None = 1
) -> DataFrame:
    """Return `n_pages` pages (all if None) starting at `page`, with `page_no`, `place`, `total_hits` and `total_pages`.

    Arguments below 1 are clamped to 1. `df` is evaluated twice, so it should be cheap or materialised.
    """
    page = max(1, page)
    page_size = max(1, page_size)
    total = df.count()
    return (
        top_k_per_group(
            df,
            [],
            order,
            (
                max(1, total)
                if n_pages is None
                else (page - 1 + max(1, n_pages)) * page_size
            ),
        )
        .where(f"place > {(page - 1) * page_size}")
        .selectExpr(
            "*",
            f"int((place - 1) DIV {page_size} + 1) AS page_no",
            f"bigint({total}) AS total_hits",
            f"bigint({-(-total // page_size)}) AS total_pages",
        )
    )
