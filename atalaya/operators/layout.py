"""Multi-column clustering of table files."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BITS_PER_COLUMN = 10


def with_z_value(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add each row's position on a Z-order curve over up to six numeric columns.

    Values are replaced by their quantile rank first, so skewed columns are spread evenly along the curve.
    """
    if not 0 < len(columns) * BITS_PER_COLUMN < 64:
        raise ValueError(f"a Z-order takes 1 to {63 // BITS_PER_COLUMN} columns")
    n_ranks = 1 << BITS_PER_COLUMN
    quantiles = df.approxQuantile(
        list(columns), [i / n_ranks for i in range(n_ranks)], 0.5 / n_ranks
    )
    ranked, bit_exprs = df, []
    for offset, (column, values) in enumerate(zip(columns, quantiles, strict=True)):
        boundaries = sorted(set(values))[1:] or [0.0]
        bucket_col = f"_bucket_{offset}"
        splits = [float("-inf"), *boundaries, float("inf")]
        bucketizer = Bucketizer(
            splits=splits, inputCol=column, outputCol=bucket_col, handleInvalid="keep"
        )
        rank = expr(
            f"bigint(coalesce({bucket_col}, 0) * {n_ranks} / {len(boundaries) + 1})"
        )
        ranked = bucketizer.transform(ranked).withColumn(bucket_col, rank)
        bit_exprs += [
            f"shiftleft(bigint(getbit({bucket_col}, {bit})), {bit * len(columns) + offset})"
            for bit in range(BITS_PER_COLUMN)
        ]
    return ranked.select(*df.columns, expr(" + ".join(bit_exprs)).alias(output_col))
