"""Group near-duplicate embeddings using an exact cosine similarity join with pigeonhole filtering.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
The coordinates are split into blocks, and this bound is divided among them in proportion to their
size. By the pigeonhole principle, a matching pair is within the bound in at least one block. A range
join on each low-dimensional block therefore finds every match, plus a few false positives that the
full cosine check removes. A fixed random rotation first balances the variance across blocks.

Each range join is partitioned by a grid. A vector is assigned to one home cell and replicated to the
higher-numbered cells within its search radius. Pairs are counted within each task and never shuffled.

Vectors within half the threshold angle of a common centroid form a clique. Links in large cliques
are counted without pairwise comparison, which keeps very large near-duplicate groups cheap.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import apply_batch_udf
from tillhouse.llm.tiles import replicate_into_tiles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join

# Added to each block's distance bound so that floating-point error cannot drop a matching pair.
_TOLERANCE = 1e-9
_CHUNK_ROWS = 128
# Sample size for finding clique centroids. They affect how work is divided, not which vectors match.
_SAMPLE_ROWS = 2048
_CELL_ASSIGNMENTS_TYPE = "array<struct<block: long, cell: long, at_home: boolean>>"


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    block_size: int = 8,
    cell_rows: int = 4096,
) -> DataFrame:
    """Group vectors by ``embedding`` and return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked if they have the same dimension and their double-precision cosine similarity
    is at least ``threshold``. If ``within`` is set, they must also share a non-null value in that column.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.
    Null, empty and zero vectors, and those with null or non-finite elements, are invalid and never
    linked. Rows with null ids are dropped, and duplicate ids are reduced to their minimum valid vector.
    Other columns are ignored. Empty input returns an empty result.

    ``block_size`` is the number of coordinates per range join, and ``cell_rows`` is the target number
    of vectors per grid cell. Oversized cells are split into tiles. Neither setting affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    scope = F.col(within) if within else F.lit(0)
    is_valid = scope.isNotNull() & _is_finite_nonzero(F.col("embedding"))
    vector = F.when(is_valid, F.struct(scope.alias("scope"), "embedding"))
    members = vectors.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).dropna(subset="vec_id")
    members = members.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    members = store(
        members.withColumn("digest", F.unhex(F.sha2(F.to_json("vector"), 256))),
        "vectors",
    )
    distinct_vectors = members.dropna().groupBy("digest")
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("original"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_vectors = distinct_vectors.selectExpr(
        "digest", "original", "copies", "vector.*", "size(vector.embedding) AS size"
    )
    distinct_vectors = store(distinct_vectors, "distinct-vectors")

    matches = store(
        _similarity_join(
            distinct_vectors.drop("digest"), threshold, block_size, cell_rows
        ),
        "vector-links",
    )
    link_counts = matches.groupBy("original").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.select("original", "root")).toDF(
        "original", "root"
    )
    results = distinct_vectors.join(link_counts, "original", "left").join(
        roots, "original", "left"
    )
    results = results.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, original) AS component_id",
    )
    valid_rows = lookup_join(
        members.select("vec_id", "digest").dropna(), results, "digest"
    ).drop("digest")
    invalid_rows = members.where("digest IS NULL").select("vec_id", F.lit(0), "vec_id")
    return valid_rows.union(invalid_rows).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(embedding, lambda value: value != 0)


def _similarity_join(
    vectors: DataFrame, threshold: float, block_size: int, cell_rows: int
) -> DataFrame:
    """Return each matched vector's ``links`` count and local component ``root``, per tile or clique."""
    group_keys = ["scope", "size"]
    tile_rows = 4 * cell_rows
    halvings = F.greatest(F.ceil(F.log2(F.count("*") / cell_rows)), F.lit(0)).alias(
        "halvings"
    )
    grids = store(vectors.groupBy(*group_keys).agg(halvings), "grids")
    assign_cells = partial(_assign_cells, threshold=threshold, block_size=block_size)
    cell_assignments = apply_batch_udf(
        assign_cells, _CELL_ASSIGNMENTS_TYPE, F.col("embedding"), F.col("halvings")
    ).alias("visits")
    clique = _assign_clique(vectors, threshold, cell_rows).alias("clique")
    assigned_vectors = store(
        vectors.join(grids, group_keys).select(
            *vectors.columns, clique, cell_assignments
        ),
        "cells",
    )

    rows = assigned_vectors.select(*vectors.columns, "clique", F.inline("visits"))
    cell_keys = [*group_keys, "block", "cell"]
    dominant_cliques = (
        rows.where("clique > 0")
        .groupBy(*cell_keys, "clique")
        .count()
        .where(F.col("count") > cell_rows)
    )
    dominant_cliques = store(
        dominant_cliques.groupBy(*cell_keys).agg(
            F.max_by("clique", "count").alias("crowd")
        ),
        "crowds",
    )
    rows = rows.join(dominant_cliques, cell_keys, "left").withColumn(
        "active", F.expr("coalesce(clique != crowd, at_home)")
    )
    tiles = replicate_into_tiles(
        rows, cell_keys, "original", "active", F.lit(1), tile_rows
    ).groupBy(*cell_keys, "low", "high")
    tile_links = tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold, block_size),
        "original long, links long, root long",
    )

    members = assigned_vectors.where("clique > 0").select(
        "original", "copies", F.struct(*group_keys, "clique").alias("clique")
    )
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("all_copies"), F.min("original").alias("root")
    )
    return tile_links.union(
        lookup_join(members, cliques, "clique").selectExpr(
            "original", "all_copies - copies", "root"
        )
    )


def _assign_clique(
    vectors: DataFrame, threshold: float, min_clique_size: int
) -> Column:
    """Return the 1-based id of the first clique centroid within half the threshold angle of a vector, or 0."""
    sample_fraction = min(1.0, _SAMPLE_ROWS / max(vectors.count(), 1))
    min_cosine = ((1 + threshold) / 2) ** 0.5 + _TOLERANCE
    sample = (
        vectors.select("embedding")
        .sample(sample_fraction, seed=0)
        .limit(2 * _SAMPLE_ROWS)
        .toArrow()
    )
    centroids = defaultdict(list)
    for size, _, unit_vectors in _group_by_dimension(
        sample["embedding"].combine_chunks()
    ):
        is_neighbour = unit_vectors @ unit_vectors.T >= min_cosine
        neighbour_counts = is_neighbour.sum(axis=1)
        unassigned = np.ones(len(unit_vectors), bool)
        for row in np.argsort(-neighbour_counts, kind="stable"):
            if (
                neighbour_counts[row] > max(2, min_clique_size * sample_fraction)
                and unassigned[is_neighbour[row]].all()
            ):
                mean = unit_vectors[is_neighbour[row]].mean(axis=0)
                unassigned = unassigned & ~is_neighbour[row]
                centroids[size].append(mean / np.linalg.norm(mean))

    def assign_clique_ids(embeddings: pa.Array) -> pa.Array:
        clique_ids = np.zeros(len(embeddings), np.int64)
        for size, rows, unit_vectors in _group_by_dimension(embeddings):
            if size in centroids:
                in_clique = unit_vectors @ np.transpose(centroids[size]) >= min_cosine
                clique_ids[rows] = in_clique.any(axis=1) * (
                    in_clique.argmax(axis=1) + 1
                )
        return pa.array(clique_ids)

    return apply_batch_udf(assign_clique_ids, "long", F.col("embedding"))


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct embedding dimension with its row indices and L2-normalized vectors."""
    sizes = embeddings.value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, _l2_normalize(embeddings.take(rows))


def _assign_cells(
    embeddings: pa.Array, halvings: pa.Array, threshold: float, block_size: int
) -> pa.Array:
    depths, chunks = halvings.to_numpy(), []
    for size, rows, unit_vectors in _group_by_dimension(embeddings):
        rotated = unit_vectors @ _build_rotation_matrix(size)
        blocks = enumerate(_split_coordinate_blocks(size, block_size, threshold))
        for (block, (coordinates, max_sq_dist)), depth in product(
            blocks, np.unique(depths[rows]).tolist()
        ):
            rows_at_depth = np.flatnonzero(depths[rows] == depth)
            point, cell, is_home = _find_neighbour_cells(
                rotated[rows_at_depth, coordinates], max_sq_dist, depth, size**-0.5
            )
            chunks.append(
                (rows[rows_at_depth[point]], np.full(len(cell), block), cell, is_home)
            )
    row_indices, *columns = map(np.concatenate, zip(*chunks))
    order = np.argsort(row_indices, kind="stable")
    assignments = pa.StructArray.from_arrays(
        [column[order] for column in columns], ["block", "cell", "at_home"]
    )
    return to_list_array(assignments, lengths_to_offsets(np.bincount(row_indices)))


def _find_neighbour_cells(
    points: np.ndarray, max_sq_dist: float, halvings: int, stddev: float
) -> tuple[np.ndarray, ...]:
    """Return each point's home cell and the higher-numbered cells in range, in a ``2 ** halvings``-cell grid."""
    point = np.arange(len(points))
    sq_dist = np.zeros(len(points))
    cell = np.zeros_like(point)
    home_cell = np.zeros_like(point)
    for axis, values in enumerate(points.T):
        num_bins = 2 ** len(range(axis, halvings, points.shape[1]))
        quantiles = [
            NormalDist(0, stddev).inv_cdf(i / num_bins) for i in range(1, num_bins)
        ]
        bin_edges = np.array([-np.inf, *quantiles, np.inf])
        home_cell = home_cell * num_bins + np.searchsorted(quantiles, values)
        values = values[point]
        radius = np.sqrt(np.maximum(max_sq_dist - sq_dist, 0))
        first = np.searchsorted(quantiles, values - radius)
        last = np.searchsorted(quantiles, values + radius)
        source = offsets_to_row_indices(lengths_to_offsets(last - first + 1))
        bin_index = concat_ranges(first, last - first + 1)
        axis_dist = values[source] - np.clip(
            values[source], bin_edges[bin_index], bin_edges[bin_index + 1]
        )
        point = point[source]
        cell = cell[source] * num_bins + bin_index
        sq_dist = sq_dist[source] + axis_dist**2
    keep_mask = cell >= home_cell[point]
    return point[keep_mask], cell[keep_mask], (cell == home_cell[point])[keep_mask]


def _link_tile(tile: pa.Table, threshold: float, block_size: int) -> pa.Table:
    size, block, low, high = (
        tile[name][0].as_py() for name in ("size", "block", "low", "high")
    )
    tile = tile.sort_by("original")
    ids, copies, shards, is_home = (
        tile[name].to_numpy() for name in ("original", "copies", "shard", "at_home")
    )
    unit_vectors = _l2_normalize(tile["embedding"].combine_chunks())
    rotated = unit_vectors @ _build_rotation_matrix(size)
    blocks = _split_coordinate_blocks(size, block_size, threshold)
    cliques = tile["clique"].to_numpy()
    in_low = shards == low
    in_high = shards == high
    low_home_rows, low_replica_rows, high_home_rows = map(
        np.flatnonzero, (in_low & is_home, in_low & ~is_home, in_high & is_home)
    )
    join_inputs = (
        low_home_rows,
        low_home_rows if low == high else np.flatnonzero(in_high),
    ), (high_home_rows, low_replica_rows)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left_rows, right_rows in join_inputs:
        for left, right, is_match in _range_join(
            rotated[:, blocks[block][0]], blocks[block][1], left_rows, right_rows
        ):
            same_clique = (cliques[left, None] == cliques[right]) & (cliques[right] > 0)
            left, right, is_match = _drop_unpaired(left, right, is_match & ~same_clique)
            is_match &= unit_vectors[left] @ unit_vectors[right].T >= threshold
            left, right, is_match = _drop_unpaired(left, right, is_match)
            # Skip pairs found by an earlier block to avoid double counting.
            for coordinates, max_sq_dist in blocks[:block]:
                is_match &= ~_within_distance(
                    rotated[left, coordinates], rotated[right, coordinates], max_sq_dist
                )
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            rows, columns = np.nonzero(is_match)
            _union_sets(roots, left[rows], right[columns])
    return pa.table({"original": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _range_join(
    points: np.ndarray,
    max_sq_dist: float,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> Iterator[tuple]:
    """Sweep along one axis and yield chunks of the matrix of pairs within ``max_sq_dist``, each pair once."""
    is_self_join = right_rows is left_rows
    sweep_values = points[:, -1]
    radius = max_sq_dist**0.5
    left_rows, right_rows = (
        rows[np.argsort(sweep_values[rows], kind="stable")]
        for rows in (left_rows, right_rows)
    )
    right_values = sweep_values[right_rows]
    for start in range(0, len(left_rows), _CHUNK_ROWS):
        left = left_rows[start : start + _CHUNK_ROWS]
        right_start = (
            start
            if is_self_join
            else np.searchsorted(right_values, sweep_values[left[0]] - radius)
        )
        right = right_rows[
            right_start : np.searchsorted(
                right_values, sweep_values[left[-1]] + radius, "right"
            )
        ]
        in_range = _within_distance(points[left], points[right], max_sq_dist)
        yield _drop_unpaired(
            left, right, np.triu(in_range, 1) if is_self_join else in_range
        )


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    return (
        left @ right.T - (right**2).sum(axis=1) / 2
        >= ((left**2).sum(axis=1)[:, None] - max_sq_dist) / 2
    )


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[:, column_mask][row_mask]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every row points to its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_coordinate_blocks(
    size: int, block_size: int, threshold: float
) -> list[tuple[slice, float]]:
    """Return each block's coordinate slice and its proportional share of the squared distance bound."""
    blocks = [
        slice(start, min(start + block_size, size))
        for start in range(0, size, block_size)
    ]
    return [
        (block, (2 - 2 * threshold) * (block.stop - block.start) / size + _TOLERANCE)
        for block in blocks
    ]


@cache
def _build_rotation_matrix(size: int) -> np.ndarray:
    rotation, upper = np.linalg.qr(
        np.random.default_rng(size).standard_normal((size, size))
    )
    return rotation * np.sign(np.diag(upper))
