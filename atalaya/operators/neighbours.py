"""Nearest neighbour search by cosine similarity, for a few query vectors or for every row of a table.

The table-wide search uses the same algorithm at any scale. A two-level Voronoi index partitions the
space into regions around pivot vectors, and each region into cells, so a row is compared with only a
few pivots. Each row probes its own cell first. The distance to its k-th neighbour there sets a search
radius, and only cells whose boundaries lie within that radius are probed next. A row is shuffled once
per region containing such cells, not once per cell. Rows are compared by matrix multiplication in
blocks of bounded size, and each block emits at most k rows per query, so the full set of pairs is
never shuffled.

Pruning efficiency depends on the data. An exact search over uniformly distributed high-dimensional
vectors must still compare nearly all pairs, so each search reports the fraction that it compared.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from atalaya.functions.vectors import as_matrix, dot, normalize_rows
from atalaya.operators.ranking import top_k_per_group
from atalaya.session import materialise, create_small_df

BLOCK_ROWS = 1 << 15
BLOCK_VALUES = 1 << 21
MAX_PIVOT_VALUES = 1 << 22
TILE_VALUES = 1 << 19
# Round cosines so that equal vectors tie regardless of floating-point summation order.
DECIMALS = 12
FLOAT_TOLERANCE = 1e-9
NO_MIN_COSINE = -2.0

_PAIR_SCHEMA = "id bigint, neighbour_id bigint, cosine double"

# Maps a cell or region id and a block's queries and unit vectors to (cell to probe, query indices) pairs.
_ProbeFn = Callable[[int, pa.Table, np.ndarray], Iterable[tuple[int, np.ndarray]]]


class NeighbourSearchResult(NamedTuple):
    """The result of a table-wide search, and the fraction of all ordered pairs that it compared."""

    rows: DataFrame
    share_compared: float


def find_nearest_to_queries(
    rows: DataFrame,
    key: str,
    vector: str,
    queries: Mapping[int, Sequence[float]],
    k: int,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Return the top `k` rows by `cosine` for each of a few query vectors, in a single scan.

    The result drops the vector column and adds `query_id` and `place`. Cosines equal to `decimals` places tie.
    """
    if any(
        not any(query) or not all(map(math.isfinite, query))
        for query in queries.values()
    ):
        raise ValueError("query vectors must be finite and not all zero")
    units = {
        query_id: (np.asarray(query, float) / math.hypot(*query)).tolist()
        for query_id, query in queries.items()
    }
    literals = ", ".join(
        f"struct({query_id}L, array({', '.join(f'{x!r}D' for x in unit)}))"
        for query_id, unit in units.items()
    )
    inline_queries = f"inline(CAST(array({literals}) AS array<struct<query_id: bigint, _query: array<double>>>))"
    scored = (
        rows.withColumn("_length", sqrt(dot(vector, vector)))
        .selectExpr("*", inline_queries)
        .withColumn("cosine", dot(vector, "_query") / col("_length"))
        .drop(vector, "_query", "_length")
    )
    return top_k_per_group(
        scored, ["query_id"], [F.round("cosine", decimals).desc(), key], k
    )


def find_nearest_neighbours(
    rows: DataFrame,
    key: str,
    vector: str,
    k: int,
    reach: float = 1.0,
    n_cells: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> NeighbourSearchResult:
    """Return each row's `k` nearest other rows as `key`, `neighbour_id`, `cosine` and `place`, breaking ties by id.

    Vectors must be finite, non-zero and of equal dimension. With `reach` 1 the result is exact. A smaller
    value probes only cells within that fraction of the radius, trading recall for speed. By default
    the numbers of regions, cells per region and rows per cell all grow with the cube root of the row count.
    """
    points = materialise(rows.selectExpr(f"bigint({key}) AS id", f"{vector} AS vector"))
    n_rows, n_dimensions = points.selectExpr("count(*)", "max(size(vector))").first()
    if not n_rows:
        return NeighbourSearchResult(
            _top_k_pairs(
                create_small_df(rows.sparkSession, [], _PAIR_SCHEMA), k
            ).withColumnRenamed("id", key),
            0.0,
        )
    n_cells = min(
        n_cells or math.ceil(n_rows ** (2 / 3) / 4), MAX_PIVOT_VALUES // n_dimensions
    )
    index = _VoronoiIndex(
        rows.sparkSession.sparkContext.broadcast(
            _choose_pivots(points, n_rows, n_cells)
        ),
        reach,
    )
    own_cell = arrow_udf(index.home, "int")("vector")
    assigned = materialise(
        points.withColumns({"floor": lit(NO_MIN_COSINE), "cell": own_cell})
    )
    candidates = materialise(_limit_duplicate_vectors(assigned, k + 1))
    block_rows = min(block_rows, max(1, BLOCK_VALUES // n_dimensions))
    in_cell_pairs, counts = _search_partitions(
        assigned, candidates, "cell", _probe_own_cell, k, block_rows
    )
    in_cell_top_k = materialise(_top_k_pairs(in_cell_pairs, k))

    kth_cosines = in_cell_top_k.where(f"place = {k}").select("id", "cosine")
    bounded = assigned.join(kth_cosines, "id", "left").withColumn(
        "floor", coalesce("cosine", "floor")
    )
    cell_sizes = np.zeros(n_cells, np.int64)
    cell_sizes[counts[:, 0]] = counts[:, 2]

    def plan_probes(
        vectors: pa.Array, own_cells: pa.Array, min_cosines: pa.Array
    ) -> pa.Array:
        return index.itinerary(vectors, own_cells, min_cosines, cell_sizes)

    probe_plan = arrow_udf(plan_probes, "struct<regions: array<int>, n_pairs: bigint>")(
        "vector", "cell", "floor"
    )
    planned = materialise(bounded.withColumn("trip", probe_plan))
    region_queries = planned.withColumn("region", explode("trip.regions"))
    region_candidates = candidates.join(
        broadcast(
            create_small_df(rows.sparkSession, index.listed(), "cell int, region int")
        ),
        "cell",
    )
    cross_cell_pairs, _ = _search_partitions(
        region_queries, region_candidates, "region", index.visits, k, block_rows
    )
    n_in_cell = int(counts[:, 1] @ counts[:, 2])
    n_cross_cell = planned.agg(F.sum("trip.n_pairs")).first()[0]
    top_k = _top_k_pairs(in_cell_top_k.drop("place").unionByName(cross_cell_pairs), k)
    return NeighbourSearchResult(
        top_k.withColumnRenamed("id", key), (n_in_cell + n_cross_cell) / n_rows**2
    )


def _limit_duplicate_vectors(points: DataFrame, n: int) -> DataFrame:
    """Keep the `n` smallest ids for each distinct vector. Further duplicates would lose every tie-break."""
    fingerprinted = points.withColumn("fingerprint", expr("sha2(string(vector), 256)"))
    return top_k_per_group(fingerprinted, ["fingerprint"], ["id"], n).select(
        *points.columns
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["id"], [desc("cosine"), "neighbour_id"], k)


def _choose_pivots(
    points: DataFrame, n_rows: int, n_cells: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the region pivots and each region's cell pivots. They are sampled rows, so dense areas get more."""
    prefiltered = points.where(pmod(xxhash64("id"), lit(n_rows)) < 2 * n_cells + 50)
    sample = normalize_rows(
        as_matrix(
            prefiltered.orderBy(xxhash64("id")).limit(n_cells).toArrow()["vector"]
        )
    )
    region_pivots = np.unique(sample[: math.isqrt(len(sample))], axis=0)
    cell_pivots = np.unique(sample, axis=0)
    cell_regions = _cell_probe_mask(cell_pivots, None, region_pivots).argmax(axis=1)
    used_regions = np.unique(cell_regions)
    return region_pivots[used_regions], [
        cell_pivots[cell_regions == region] for region in used_regions
    ]


def _tile_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(1, TILE_VALUES // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _cell_probe_mask(
    units: np.ndarray, radii: np.ndarray | None, pivots: np.ndarray
) -> np.ndarray:
    """Return a (row, pivot) mask of each row's nearest pivot and any Voronoi cells that may lie within its radius.

    Cell j lies beyond the hyperplane bisecting its pivot and the nearest pivot h, and the distance
    from a row q to that hyperplane is (q.h - q.j) / |h - j|.
    """
    mask = np.empty((len(units), len(pivots)), bool)
    for tile in _tile_slices(len(units), len(pivots)):
        cosines = units[tile] @ pivots.T
        nearest = cosines.argmax(axis=1)
        tile_mask = nearest[:, None] == np.arange(len(pivots))
        if radii is not None:
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[nearest] @ pivots.T, 0) + FLOAT_TOLERANCE
            )
            tile_mask |= (
                cosines.max(axis=1, keepdims=True) - cosines
                <= radii[tile, None] * pivot_distances + FLOAT_TOLERANCE
            )
        mask[tile] = tile_mask
    return mask


class _VoronoiIndex:
    """A two-level index over broadcast pivots, for Arrow UDFs. Processes one region at a time to bound memory."""

    def __init__(self, pivots, reach: float):
        self._pivots = pivots
        self._reach = reach
        self._first_cell = np.cumsum([0, *map(len, pivots.value[1])]).tolist()

    def listed(self) -> Iterator[tuple[int, int]]:
        """Return all (cell, region) pairs."""
        return (
            (cell, region)
            for region in range(len(self._first_cell) - 1)
            for cell in self._cells_of(region)
        )

    def home(self, vectors: pa.Array) -> pa.Array:
        units, (region_pivots, cell_pivots) = (
            normalize_rows(as_matrix(vectors)),
            self._pivots.value,
        )
        own_regions = _cell_probe_mask(units, None, region_pivots).argmax(axis=1)
        own_cells = np.empty(len(units), np.int32)
        for region in np.unique(own_regions):
            in_region = own_regions == region
            own_cells[in_region] = self._first_cell[region] + _cell_probe_mask(
                units[in_region], None, cell_pivots[region]
            ).argmax(axis=1)
        return pa.array(own_cells)

    def itinerary(
        self,
        vectors: pa.Array,
        own_cells: pa.Array,
        min_cosines: pa.Array,
        cell_sizes: np.ndarray,
    ) -> pa.Array:
        """Return the regions in which each row must probe other cells, and the candidate count of those cells."""
        units = normalize_rows(as_matrix(vectors))
        radii = self._radii(min_cosines.to_numpy())
        own_cells = own_cells.to_numpy()
        region_mask = _cell_probe_mask(units, radii, self._pivots.value[0])
        n_pairs = np.zeros(len(units), np.int64)
        for region in range(region_mask.shape[1]):
            indices = np.flatnonzero(region_mask[:, region])
            cell_mask = self._searched(
                region, units[indices], radii[indices], own_cells[indices]
            )
            region_mask[indices, region] = cell_mask.any(axis=1)
            n_pairs[indices] += np.einsum(
                "rc,c->r", cell_mask, cell_sizes[self._cells_of(region)]
            )
        offsets = pa.array(np.cumsum([0, *region_mask.sum(axis=1)]), pa.int32())
        regions = pa.ListArray.from_arrays(
            offsets, pa.array(np.nonzero(region_mask)[1], pa.int32())
        )
        return pa.StructArray.from_arrays(
            [regions, pa.array(n_pairs)], ["regions", "n_pairs"]
        )

    def visits(
        self, region: int, queries: pa.Table, units: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        cell_mask = self._searched(
            region,
            units,
            self._radii(queries["floor"].to_numpy()),
            queries["cell"].to_numpy(),
        )
        return zip(
            self._cells_of(region), map(np.flatnonzero, cell_mask.T), strict=True
        )

    def _cells_of(self, region: int) -> range:
        return range(*self._first_cell[region : region + 2])

    def _radii(self, min_cosines: np.ndarray) -> np.ndarray:
        """Convert minimum cosines to search radii. The radius is infinite for a row with no minimum."""
        return np.where(
            min_cosines == NO_MIN_COSINE,
            np.inf,
            self._reach * np.sqrt(np.maximum(2 - 2 * min_cosines, 0) + FLOAT_TOLERANCE),
        )

    def _searched(
        self, region: int, units: np.ndarray, radii: np.ndarray, own_cells: np.ndarray
    ) -> np.ndarray:
        """Return a (row, cell) mask of the cells to probe in a region, excluding each row's own cell."""
        return _cell_probe_mask(units, radii, self._pivots.value[1][region]) & (
            own_cells[:, None] != self._cells_of(region)
        )


def _probe_own_cell(
    cell: int, queries: pa.Table, units: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    return [(cell, np.arange(len(queries)))]


def _search_partitions(
    queries: DataFrame,
    candidates: DataFrame,
    partition_col: str,
    probe_fn: _ProbeFn,
    k: int,
    block_rows: int,
) -> tuple[DataFrame, np.ndarray]:
    """Compare queries with candidates in the same partition, splitting large partitions into a grid of blocks.

    Also returns one row per partition: its id, query count and candidate count.
    """
    roles = queries.selectExpr(partition_col, "true AS asks").unionByName(
        candidates.selectExpr(partition_col, "false AS asks")
    )
    # Safe to collect: there is one row per cell or region, and their number is bounded.
    counts = (
        roles.groupBy(partition_col)
        .agg(count_if("asks"), count_if(~col("asks")))
        .collect()
    )
    grid_shapes = [
        (partition, -(-n_queries // block_rows), -(-n_candidates // block_rows))
        for partition, n_queries, n_candidates in counts
        if n_queries * n_candidates
    ]
    grid = broadcast(
        create_small_df(
            queries.sparkSession,
            grid_shapes,
            f"{partition_col} int, n_across bigint, n_down bigint",
        )
    )

    def group_into_blocks(
        rows: DataFrame, hash_axis: str, replicate_axis: str, *columns: str
    ):
        return (
            rows.join(grid, partition_col)
            .selectExpr(
                f"bigint({partition_col}) AS area",
                f"pmod(xxhash64(id), n_{hash_axis}) AS {hash_axis}",
                f"explode(sequence(0L, n_{replicate_axis} - 1)) AS {replicate_axis}",
                *(f"{name} AS {name}" for name in columns),
            )
            .groupBy("area", "across", "down")
        )

    def compare(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _compare_block(query_block, candidate_block, probe_fn, k)

    blocks = group_into_blocks(
        queries, "across", "down", "id", "vector", "cell", "floor"
    )
    blocks = blocks.cogroup(
        group_into_blocks(candidates, "down", "across", "id", "vector", "cell")
    )
    return blocks.applyInArrow(compare, _PAIR_SCHEMA), np.array(counts, np.int64)


def _compare_block(
    queries: pa.Table, candidates: pa.Table, probe_fn: _ProbeFn, k: int
) -> pa.Table:
    """Return each query's top `k` candidates in its probed cells that meet its minimum cosine, excluding itself."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    n_buffered = 0
    if not (len(queries) and len(candidates)):
        return pa.table(list(matches[0]), names=["id", "neighbour_id", "cosine"])
    query_ids = queries["id"].to_numpy()
    min_cosines = queries["floor"].to_numpy().copy()
    candidate_ids = candidates["id"].to_numpy()
    candidate_cells = candidates["cell"].to_numpy()
    query_vectors = normalize_rows(as_matrix(queries["vector"]))
    candidate_vectors = normalize_rows(as_matrix(candidates["vector"]))
    for cell, query_indices in probe_fn(
        queries["area"][0].as_py(), queries, query_vectors
    ):
        ids = candidate_ids[candidate_cells == cell]
        cell_vectors = candidate_vectors[candidate_cells == cell]
        for tile in (
            _tile_slices(len(query_indices), len(cell_vectors))
            if len(cell_vectors)
            else ()
        ):
            tile_indices = query_indices[tile]
            thresholds = min_cosines[tile_indices]
            cosines = query_vectors[tile_indices] @ cell_vectors.T
            unbounded = thresholds == NO_MIN_COSINE
            if len(cell_vectors) > k:
                thresholds[unbounded] = np.partition(
                    cosines[unbounded], -k - 1, axis=1
                )[:, -k - 1]
            row, column = np.divmod(
                np.flatnonzero(cosines >= thresholds[:, None] - FLOAT_TOLERANCE),
                len(cell_vectors),
            )
            not_self = query_ids[tile_indices[row]] != ids[column]
            row, column = row[not_self], column[not_self]
            matches.append(
                (tile_indices[row], ids[column], cosines[row, column].round(DECIMALS))
            )
            if (n_buffered := n_buffered + len(row)) > k * len(query_vectors):
                matches = [_select_top_k(matches, k, min_cosines)]
                n_buffered = 0
    rows, neighbours, cosines = _select_top_k(matches, k, min_cosines)
    return pa.table(
        [query_ids[rows], neighbours, cosines], names=["id", "neighbour_id", "cosine"]
    )


def _select_top_k(
    matches: list[tuple], k: int, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top `k` (row, neighbour, cosine) matches and write its k-th cosine, if any, to `min_cosines`."""
    rows, neighbours, cosines = (
        np.concatenate(part) for part in zip(*matches, strict=True)
    )
    order = np.lexsort((neighbours, -cosines, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    top_k = order[ranks < k]
    kth = order[ranks == k - 1]
    min_cosines[rows[kth]] = cosines[kth]
    return rows[top_k], neighbours[top_k], cosines[top_k]
