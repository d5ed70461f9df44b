"""Counts, means and cross-products of numeric columns, computed in a single scan."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from atalaya.learning.sums import sum_over_batches


@dataclass(frozen=True)
class Moments:
    """The Gram matrix Z'Z, where Z is a column of ones followed by `columns`. Additive over disjoint sets of rows."""

    columns: tuple[str, ...]
    products: np.ndarray

    @property
    def n(self) -> int:
        return round(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        if not self.n:
            raise ValueError("there are no rows to learn from")
        return self.products[0, 1:] / self.n

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix of mean-centred cross-products."""
        return self.products[1:, 1:] - self.n * np.outer(self.means, self.means)

    @property
    def scales(self) -> np.ndarray:
        """Population standard deviations, with 1 for a constant column."""
        std_devs = np.sqrt(np.maximum(np.diag(self.scatter), 0) / self.n)
        return np.where(std_devs > 0, std_devs, 1.0)

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [0, *(self.columns.index(name) + 1 for name in columns)]
        return Moments(tuple(columns), self.products[np.ix_(indices, indices)])


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge moments computed on disjoint sets of rows."""
    partials = list(partials)
    return Moments(partials[0].columns, sum(moments.products for moments in partials))


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group_expr: str, n_groups: int
) -> list[Moments]:
    """Compute moments of non-null `columns` for each value, 0 to `n_groups` - 1, of the SQL expression `group_expr`."""
    n_cols = len(columns) + 1

    def compute_products(matrix: np.ndarray) -> np.ndarray:
        groups = (matrix[matrix[:, 0] == group_id, 1:] for group_id in range(n_groups))
        return np.array([values.T @ values for values in groups])

    inputs = df.selectExpr(f"{group_expr} AS _group", "1 AS _one", *columns)
    return [
        Moments(tuple(columns), sums)
        for sums in sum_over_batches(
            inputs, compute_products, (n_groups, n_cols, n_cols)
        )
    ]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    return moments_by_group(df, columns, "0", 1)[0]


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and Pearson's r (NaN if undefined) per column pair, using pairwise-complete rows."""

    def compute_products(matrix: np.ndarray) -> np.ndarray:
        present = (~np.isnan(matrix)).astype(np.float64)
        values = np.nan_to_num(matrix)
        return np.array(
            [
                present.T @ present,
                values.T @ present,
                (values**2).T @ present,
                values.T @ values,
            ]
        )

    totals = sum_over_batches(
        df.select(*columns), compute_products, (4, len(columns), len(columns))
    )
    # Use exact arithmetic from here on, so that a constant column has a variance of exactly 0.
    n, sum_x, sum_xx, sum_xy = np.vectorize(Fraction, otypes=[object])(totals)
    scaled_var = n * sum_xx - sum_x * sum_x
    scaled_cov = (n * sum_xy - sum_x * sum_x.T).astype(float)
    var_products = (scaled_var * scaled_var.T).astype(float)
    return totals[0].astype(np.int64), scaled_cov / np.sqrt(
        np.where(var_products > 0, var_products, np.nan)
    )


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and their eigenvectors as columns, each with its largest-magnitude entry positive."""
    eigvals, eigvecs = np.linalg.eigh(scatter)
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    return eigvals[::-1], (eigvecs * signs)[:, ::-1]
