"""Random sampling for gradient-boosted trees: bin edges and per-node feature subsets.

Sampling uses Spark's own random number generators, seeded the same way as in `GBTClassifier`, so the
models scored in a grid search match those that MLlib fits with the same parameters.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from atalaya.learning.trees import EDGE_ROWS


def sample_feature_subsets(
    spark: SparkSession, seed: int, n_features: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of ceil(sqrt(n_features)) feature indices for each successive tree node."""
    seed_rng = spark._jvm.java.util.Random(seed)
    while True:
        uniform = _create_rng(spark, seed_rng.nextLong()).nextDouble
        subset = list(range(math.ceil(math.sqrt(n_features))))
        for feature in range(len(subset), n_features):
            if (index := int(uniform() * (feature + 1))) < len(subset):
                subset[index] = feature
        yield subset


def compute_bin_edges(
    df: DataFrame, n_rows: int, n_features: int, max_bins: int, seed: int
) -> list[list[float]]:
    """Compute split thresholds for each element of the `features` array from the quantiles of a bounded sample."""
    spark = df.sparkSession
    sample_df = df.select("features")
    n_bins = min(max_bins, n_rows)
    fraction = min(1.0, max(EDGE_ROWS, n_bins**2) / n_rows)
    if fraction < 1:
        # Sample the Java RDD: `DataFrame.sample` and Python's `RDD.sample` would not select the same rows as MLlib.
        sample_rdd = sample_df._jdf.javaRDD().sample(
            False, fraction, _create_rng(spark, seed).nextInt()
        )
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    nonzero_df = sample_df.selectExpr("posexplode(features) AS (feature, value)").where(
        "value != 0"
    )
    counts = [{} for _ in range(n_features)]
    for feature, value, count in (
        nonzero_df.groupBy("feature", "value").count().collect()
    ):
        counts[feature][value] = count
    return [
        _edges_from_counts(value_counts, fraction * n_rows, n_bins)
        for value_counts in counts
    ]


def _edges_from_counts(
    counts: dict[float, float], n_expected: float, n_bins: int
) -> list[float]:
    """Return bin edges at midpoints between values. Any shortfall from the expected sample size counts as zeros."""
    n_counted = sum(counts.values())
    if n_expected - n_counted > 100 * math.ulp(1) * n_counted:
        counts = counts | {0: n_expected - n_counted}
    edges = []
    n_below = 0
    target = n_expected / n_bins
    for lower, upper in pairwise(sorted(counts)):
        n_below += counts[lower]
        if len(counts) <= n_bins or abs(n_below - target) < abs(
            n_below + counts[upper] - target
        ):
            edges.append((lower + upper) / 2)
            target += n_expected / n_bins
    return edges


def _create_rng(spark: SparkSession, seed: int):
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
