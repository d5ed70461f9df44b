"""Skew-tolerant helpers for adding group-level information to rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from atalaya.session import stage

# Caps the filter at about two million 64-bit words, regardless of the number of keys.
FILTER_BITS = 1 << 27


def flag_matching_keys(
    rows: DataFrame, keys: DataFrame, flag_col: str, bits: int = FILTER_BITS
) -> DataFrame:
    """Add a boolean `flag_col` that is true for every row whose key is in `keys`, without shuffling `rows`.

    The key consists of all columns of `keys`, which must also exist in `rows`. Only a fixed-size,
    single-hash Bloom filter is broadcast. Its false positive rate is about `len(keys) / bits`, so the
    flag is only a prefilter and must be followed by an exact check.
    """
    bit_index = pmod(xxhash64(*keys.columns), lit(bits))
    position_cols = {
        "_word": shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    bitset = (
        keys.withColumns(position_cols)
        .groupBy("_word")
        .agg(expr("bit_or(shiftleft(1L, _bit)) AS _mask"))
    )
    joined = rows.withColumns(position_cols).join(broadcast(bitset), "_word", "left")
    return joined.select(
        *rows.columns, expr("bit_get(coalesce(_mask, 0L), _bit) = 1").alias(flag_col)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row. Each aggregation pairs `F.sum`, `F.min` or `F.max` with its argument.

    Groups are salted on `salt_col`, so the task that merges a group sees only one partial aggregate per
    salt. The totals are joined back on the salted key. `rows` is evaluated twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_part", struct(*keys, pmod(xxhash64(salt_col), lit(n_salts)).alias("_salt"))
    )
    partials = salted.groupBy("_part").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(*(f"_part.{key}" for key in keys))
    totals = partials.select(
        "_part",
        *(
            agg_fn(col(name)).over(group_window).alias(name)
            for name, (agg_fn, _) in aggregations.items()
        ),
    )
    return salted.join(totals, "_part").drop("_part")


def with_group_positions(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `place`, each row's zero-based position within its group in the existing row order.

    Every partition must be sorted by `keys`. The task that merges a group sees only one count per partition.
    """
    partition_key = struct(*keys, spark_partition_id().alias("_partition"))
    indexed = stage(
        rows.withColumns(
            {"_part": partition_key, "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_part").agg(
        count("*").alias("n"), F.min("_row").alias("first")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy(*(f"_part.{key}" for key in keys)).orderBy("first")
    ) - col("n")
    offsets = partition_stats.select(
        "_part", (n_preceding - col("first")).alias("_shift")
    )
    return indexed.join(offsets, "_part").select(
        *rows.columns, expr("_row + _shift AS place")
    )
