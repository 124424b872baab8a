"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance, the search
radius. Vectors are partitioned into Voronoi cells by nearest pivot. The path to a vector in another
cell crosses the cell boundary, so by the triangle inequality only vectors within the radius of that
boundary need to probe the other cell. Probing goes in one direction only, so each pair is compared
once. Cells are joined independently.

The triangle inequality also links all vectors within half the radius of a pivot (the cell's core)
without comparing them. Identical vectors are deduplicated, large cells are joined in tiles, and
each tile returns link counts and a spanning forest rather than individual pairs.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, xxhash64

from filmstrata.llm import arrays
from filmstrata.llm.frames import join_lookup
from filmstrata.operators.graph import connected_components
from filmstrata.operators.joins import left_enrich, splittable_join
from filmstrata.scratch import materialize, materialize_with_count

CELL_SIZE = 2048
MAX_PIVOTS = 4096

_EPSILON = 1e-9
_MATMUL_BATCH_ROWS = 1024


def similar_vectors(
    embeddings_df: DataFrame,
    threshold: float,
    cell_size: int = CELL_SIZE,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two vectors are linked if they have the same label and dimension and a cosine similarity of at
    least `threshold`. Each connected component is identified by its smallest vec_id, which is kept.
    One pivot is sampled per `cell_size` vectors, up to `max_pivots`; both settings affect only
    performance, never the result.

    A row has no links if its id, label or vector is null, or if the vector is zero or has a null or
    non-finite element. Duplicate rows count as one vector, and different vectors with the same id
    share their links. Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "concat(size(embedding), ':', label) AS space",
        "embedding AS vector",
        """(vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
            AND forall(embedding, x -> abs(x) < double('inf'))) IS TRUE AS usable""",
    )
    valid_df = vectors_df.filter("usable")
    deduplicated_df = valid_df.groupBy("space", "vector").agg(
        F.min("vec_id").alias("id"), count_distinct("vec_id").alias("weight")
    )
    points_df, size = materialize_with_count(deduplicated_df, count("id"))
    pivots = _choose_pivots(
        points_df, min(max_pivots, ceil(size / cell_size)), threshold
    )
    matches_df = materialize(
        _join_cells(_assign_cells(points_df, pivots, threshold), threshold, cell_size)
    )

    components_df = connected_components(matches_df.select("id", "root")).toDF(
        "id", "component"
    )
    links_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
    members_df = splittable_join(valid_df, points_df, ["space", "vector"])
    enriched_df = left_enrich(
        left_enrich(members_df, links_df, ["id"]), components_df, ["id"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + weight - 1 AS n_links",
        "coalesce(component, id) AS component_id",
    )
    invalid_df = vectors_df.filter("NOT usable").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return enriched_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    points_df: DataFrame, n_pivots: int, threshold: float
) -> dict[str, np.ndarray]:
    """Sample pivots by space. Drop any in range of an earlier sample to avoid splitting a core."""
    sample = (
        points_df.orderBy(xxhash64("id"))
        .limit(n_pivots)
        .select("space", "vector")
        .toArrow()
    )
    pivots = {}
    for space in sample["space"].unique():
        vectors = _l2_normalize(sample.filter(pc.field("space") == space)["vector"])
        pivots[space.as_py()] = vectors[
            ~np.tril(vectors @ vectors.T >= threshold, -1).any(axis=1)
        ]
    return pivots


def _assign_cells(
    points_df: DataFrame, pivots: dict[str, np.ndarray], threshold: float
) -> DataFrame:
    """Add each point's `cell`, its `core` membership flag and the other cells it probes (`visits`).

    A space without pivots is treated as a single cell.
    """
    pivots_bc = points_df.sparkSession.sparkContext.broadcast(pivots)
    radius = sqrt(2 - 2 * threshold)
    core_cosine = sqrt((1 + threshold) / 2) + _EPSILON

    def assign_batch(
        batch: pa.RecordBatch, centres: np.ndarray | None
    ) -> pa.RecordBatch:
        cells = np.zeros(len(batch), np.int64)
        is_core = cells > 0
        probe_mask = np.zeros((len(batch), 0), bool)
        if centres is not None:
            cosines = _l2_normalize(batch["vector"]) @ centres.T
            cells = cosines.argmax(axis=1)
            max_cosines = cosines.max(axis=1)
            pivot_distances = np.sqrt(np.maximum(0, 2 - 2 * centres[cells] @ centres.T))
            near_boundary = (
                max_cosines[:, None] - cosines <= radius * pivot_distances + _EPSILON
            )
            probe_mask = near_boundary & (np.arange(len(centres)) > cells[:, None])
            is_core = max_cosines >= core_cosine
        probe_cells = arrays.to_list_array(
            probe_mask.nonzero()[1], arrays.lengths_to_offsets(probe_mask.sum(axis=1))
        )
        names = [*batch.schema.names, "cell", "core", "visits"]
        return pa.record_batch([*batch.columns, cells, is_core, probe_cells], names)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = pa.array(pivots_bc.value, pa.string())
        centres = [*pivots_bc.value.values(), None]
        for batch in batches:
            space_indices = pc.index_in(batch["space"], spaces).fill_null(-1).to_numpy()
            for space_idx in np.unique(space_indices):
                group = batch.filter(space_indices == space_idx)
                for offset in range(0, len(group), _MATMUL_BATCH_ROWS):
                    yield assign_batch(
                        group.slice(offset, _MATMUL_BATCH_ROWS), centres[space_idx]
                    )

    schema = (
        f"{points_df.schema.toDDL()}, cell bigint, core boolean, visits array<bigint>"
    )
    return materialize(points_df.mapInArrow(assign_partition, schema))


def _join_cells(assigned_df: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return (id, links, root) rows: a point's partial weighted link count and a connected point.

    Each cell's members are compared with its probe points: nearby points from other cells, plus
    the cell's own members outside the core.
    """
    point_cols = ["space", "id", "weight", "vector"]
    probe_cells_expr = "explode(if(core, visits, array_append(visits, cell))) AS sought"
    members_df = assigned_df.selectExpr(
        *point_cols, "cell", "false AS seeks", "NOT core AS both", "core"
    )
    probes_df = assigned_df.selectExpr("*", probe_cells_expr).selectExpr(
        *point_cols, "sought", "true", "sought = cell", "false"
    )
    by_cell = members_df.union(probes_df).groupBy("space", "cell")
    cell_stats_df = by_cell.agg(
        expr(f"int(ceil(count_if(NOT seeks) / {tile_size})) AS tile_rows"),
        expr(f"int(ceil(count_if(seeks) / {tile_size})) AS tile_columns"),
        expr("sum(weight) FILTER (WHERE core) AS core_weight"),
        expr("min(id) FILTER (WHERE core) AS core_id"),
    )
    points_df = join_lookup(
        members_df.union(probes_df), cell_stats_df, ["space", "cell"], "inner"
    )
    tiles_expr = """inline(if(
        seeks,
        transform(sequence(0, tile_rows - 1), r -> (r AS r, pmod(hash(id), tile_columns) AS c)),
        transform(sequence(0, tile_columns - 1), c -> (pmod(hash(id), tile_rows) AS r, c AS c))))"""
    matches_df = (
        points_df.filter("tile_rows > 0 AND tile_columns > 0")
        .selectExpr(*point_cols, "cell", "seeks", "both", tiles_expr)
        .groupBy("space", "cell", "r", "c")
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold), "id long, links long, root long"
        )
    )
    return matches_df.union(
        points_df.filter("core").selectExpr("id", "core_weight - weight", "core_id")
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ids, weights, is_probe, on_both_sides = (
        tile[c].to_numpy() for c in ("id", "weight", "seeks", "both")
    )
    vectors, probes, members = _l2_normalize(tile["vector"]), *map(
        np.flatnonzero, (is_probe, ~is_probe)
    )
    a, b = np.nonzero(vectors[probes] @ vectors[members].T >= threshold)
    a, b = probes[a], members[b]
    # Deduplicate pairs that match twice because both points are on both sides of the join.
    keep_mask = ~(on_both_sides[a] & on_both_sides[b]) | (ids[a] < ids[b])
    a, b = a[keep_mask], b[keep_mask]
    links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = unique_ids[
        _find_component_roots(nodes[a], nodes[b], len(unique_ids))[nodes]
    ]
    return pa.table({"id": ids, "links": links.astype(np.int64), "root": roots}).filter(
        links > 0
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Find the smallest node in each node's connected component by hooking and pointer jumping."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
