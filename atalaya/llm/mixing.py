"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's sampling rate is its target divided by its word count. Each of its documents gets `floor(rate)`
copies, and the fractional part is the probability of one extra copy. These probabilities are rounded
jointly: expected words are randomly transferred between a pair of documents until one has probability
0 or 1. The transfer preserves each document's inclusion probability and the total words. The undecided
document is then paired with the next one. Small groups are processed in parallel and their undecided
documents are merged by tree reduction, so no source is ever collected into one task. The document left
at the root is rounded to the nearest outcome, so a source misses its target by at most half a document.

Words are delimited by ASCII whitespace. A null or blank text has size 0 and is never sampled.
Null sources and ids are treated as ordinary values. Rows with the same id, source and text pool their
probabilities: the first rows get the pool's whole copies, and the next row is sampled with the remainder.
All randomness comes from hashes of the rows and the seed, so results are deterministic. Empty input
produces empty output.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from atalaya.functions.columns import map_lookup
from atalaya.llm.columns import doc_id, doc_text, row_struct
from atalaya.llm.groups import with_group_positions
from atalaya.operators.keys import union_all
from atalaya.session import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected total number of extra copies across a group of duplicate rows.
_EXPECTED_EXTRA_COPIES_SQL = "(n_rows * (rate - floor(rate)))"


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    return coalesce(map_lookup("source", weights), lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    return lit(list(map(float, weights)))[col("place") % len(weights)]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `volume` times the corpus word count across sources in proportion to `weight`.

    `weight` is evaluated on one row per `source` and can also reference `place` (its position in name
    order), `n_docs` and `source_size`. Each source is capped at `max_repeats` repetitions, and the excess
    is redistributed to the others by weight. Sources without a positive weight are excluded. `fan_in` is
    the group size in the tree reduction.
    """

    weight: Column
    volume: float = 1.0
    max_repeats: float = 1.0
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_repeats < 0 or self.fan_in < 2:
            raise ValueError(
                "volume and max_repeats must not be negative, and fan_in must be at least 2"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, the source's `target`, words `taken`, `copies` and `source` per row."""
    doc_sizes = _compute_doc_sizes(docs, config.seed)
    return _with_copies(
        doc_sizes.withColumn("has_words", col("size") > 0), doc_sizes, config
    ).selectExpr(
        "unit.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "origin.source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the full rows of `docs`, each repeated by the number of copies that `plan_mix` assigns it."""
    rows = docs.select(
        row_struct(),
        *_join_keys(config.seed),
        doc_text().rlike(_WORD_PATTERN).alias("has_words"),
    )
    with_copies = _with_copies(rows, _compute_doc_sizes(docs, config.seed), config)
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")


def _join_keys(seed: int) -> list[Column]:
    """Build source-level and row-level join keys. Wrapping them in structs makes the joins null-safe."""
    row_hash = xxhash64(lit(seed), doc_id(), "source", doc_text()).alias("lot")
    return [struct("source").alias("origin"), struct(row_hash, doc_id()).alias("unit")]


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return stage(
        docs.select(
            *_join_keys(seed),
            regexp_count(doc_text(), lit(_WORD_PATTERN)).cast("bigint").alias("size"),
        )
    )


def _with_copies(rows: DataFrame, doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    sources = _compute_source_targets(doc_sizes, config)
    units = stage(
        doc_sizes.where("size > 0")
        .groupBy("origin", "unit", "size")
        .agg(count("*").alias("n_rows"))
    )
    extra_copies = _sample_extra_copies(units, sources, config).withColumn(
        "extra", lit(1)
    )
    copies = expr(
        f"int(if(has_words, floor(rate) + int(place < floor({_EXPECTED_EXTRA_COPIES_SQL}) + coalesce(extra, 0)), 0))"
    )
    with_extras = _number_duplicates(rows, units).join(extra_copies, "unit", "left")
    return _join_sources(with_extras, sources).withColumn("copies", copies)


def _number_duplicates(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add each row's duplicate group size (`n_rows`) and its position within that group (`place`)."""
    duplicates = units.where("n_rows > 1")
    singleton_cols = {"n_rows": lit(1), "place": lit(0)}
    if duplicates.isEmpty():
        return rows.withColumns(singleton_cols)
    duplicates = stage(duplicates.select("unit", "n_rows"))
    numbered = with_group_positions(
        rows.join(duplicates, "unit").sortWithinPartitions("unit"), ["unit"]
    )
    return (
        rows.join(duplicates, "unit", "left_anti")
        .withColumns(singleton_cols)
        .unionByName(numbered)
    )


def _join_sources(
    rows: DataFrame, sources: DataFrame, max_broadcast_rows: int = 100_000
) -> DataFrame:
    """Broadcast join `sources` if small enough; otherwise use a shuffle join and rely on Spark's skew handling."""
    return rows.join(
        broadcast(sources) if sources.count() <= max_broadcast_rows else sources,
        "origin",
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `n_docs`, `source_size`, `target` and `rate` for each source."""
    source_sizes = doc_sizes.groupBy("origin").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = stage(
        with_group_positions(
            source_sizes.withColumn("source", col("origin.source")).orderBy(
                asc_nulls_last("source")
            )
        )
        .withColumn("weight", greatest(config.weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap", expr("if(weight > 0, source_size, 0)") * float(config.max_repeats)
        )
    )
    target = least(
        "cap", col("weight") * _solve_words_per_weight(sources, config.volume)
    )
    return sources.withColumn("target", target).selectExpr(
        "origin",
        "n_docs",
        "source_size",
        "target",
        "coalesce(try_divide(target, source_size), 0) AS rate",
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit weight, redistributing the excess of capped sources until no more reach their cap.

    This is Newton's method on a concave function, so a few iterations suffice for any number of sources.
    """

    def deterministic_sum(values: Column) -> Column:
        """Sum as decimals so the result does not depend on row order."""
        return F.sum(values.cast("decimal(38, 18)")).cast("double")

    estimate = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * estimate
        remaining_words = F.sum("source_size") * volume - deterministic_sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_estimate = sources.select(
            try_divide(
                remaining_words, deterministic_sum(when(~is_capped, col("weight")))
            )
        ).first()[0]
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _sample_extra_copies(
    units: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the `unit` key of every document selected for an extra copy."""
    candidates = _join_sources(units, sources.where("rate > floor(rate)")).selectExpr(
        "origin",
        f"pmod(unit.lot, ceil(n_docs / {config.fan_in})) AS node",
        f"named_struct('words', double(size), 'unit', unit, 'mass', size * ({_EXPECTED_EXTRA_COPIES_SQL} - floor({_EXPECTED_EXTRA_COPIES_SQL}))) AS player",
    )
    selected = []
    n_candidates = sources.agg(F.max("n_docs")).first()[0] or 0
    while n_candidates > 1:
        groups = candidates.groupBy("origin", "node").agg(
            sort_array(collect_list("player"), False).alias("players")
        )
        round_results = stage(
            groups.select(
                "origin",
                "node",
                _pivotal_sampling_round(col("players"), len(selected)).alias("game"),
            )
        )
        selected.append(round_results.select(explode("game.won").alias("unit")))
        candidates = round_results.selectExpr(
            "origin", f"node DIV {config.fan_in} AS node", "game.undecided AS player"
        )
        n_candidates = -(-n_candidates // config.fan_in)
    return union_all(
        [
            *selected,
            candidates.where("2 * player.mass >= player.words").select("player.unit"),
        ]
    )


def _pivotal_sampling_round(candidates: Column, level: int) -> Column:
    """Sample a group pairwise, largest first, returning the selected units (`won`) and the `undecided` candidate.

    A candidate's `mass` is its `words` times its inclusion probability. In each pair, the receiver takes as
    much mass as possible, up to its `words`. The receiver is drawn so that both expected masses are preserved.
    """

    def make_state(selected: Column, undecided: Column) -> Column:
        return struct(selected.alias("won"), undecided.alias("undecided"))

    def resolve_pair(state: Column, candidate: Column) -> Column:
        pivot = state["undecided"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            remainder = donor.withField("mass", total_mass - receiver["words"])
            receiver_selected = make_state(
                array_append(state["won"], receiver["unit"]), remainder
            )
            donor_rejected = make_state(
                state["won"], receiver.withField("mass", total_mass)
            )
            return when(total_mass >= receiver["words"], receiver_selected).otherwise(
                donor_rejected
            )

        max_mass = least(pivot["words"], total_mass)
        min_mass = total_mass - least(candidate["words"], total_mass)
        uniform = (
            shiftrightunsigned(xxhash64(candidate["unit"], lit(level)), 11) / 2.0**53
        )
        pivot_is_receiver = uniform * (max_mass - min_mass) < pivot["mass"] - min_mass
        return when(pivot_is_receiver, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = make_state(F.slice(candidates["unit"], 1, 0), candidates[0])
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, resolve_pair
    )
