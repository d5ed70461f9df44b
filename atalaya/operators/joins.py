"""Joins on potentially skewed keys.

Adaptive query execution (AQE) splits the skewed partitions of a join between two plain inputs.
This module covers the two cases that it misses.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from atalaya.session import stage


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: str | list[str]
) -> DataFrame:
    """Inner join `df` with an aggregate grouped by the join keys.

    Spark would fuse the aggregate into the join, which prevents skew splitting. Once staged, the
    aggregate is a plain input of known size: it is broadcast if it is below the session's threshold,
    and otherwise joined with the skewed partitions split.
    """
    return df.join(stage(aggregate_df), keys)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = 100
) -> DataFrame:
    """Run a salted many-to-many inner join, for keys whose input may be small while their output is huge.

    Every key with more than `rows_per_salt` rows in `left` is salted across tasks, and its rows in
    `right` are replicated for each salt. All other keys are joined as usual. The list of hot keys is
    staged, so Spark knows its size and broadcasts it only if it is small.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts_sql = f"least(ceil(`count` / {rows_per_salt}), 4 * {n_partitions})"
    hot_keys = stage(
        left.groupBy(key)
        .count()
        .where(f"`count` > {rows_per_salt}")
        .selectExpr(key, f"{n_salts_sql} AS _n_salts")
    )
    n_salts = expr("coalesce(_n_salts, 1)")
    salted = left.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*left.columns), n_salts)
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Fix the partition count, as AQE would otherwise coalesce partitions based on input size.
    salted, replicated = (
        side.drop("_n_salts").repartition(n_partitions, key, "_salt")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
