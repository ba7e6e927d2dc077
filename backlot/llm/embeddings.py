"""Find near-duplicate embeddings with an exact subspace pigeonhole similarity join; see `backlot.llm.subspaces`.

1. Identical vectors are deduplicated into a single node with a count of its copies.
2. Each block is range-joined on a grid whose resolution grows with the label's node count. Points near a boundary are
   replicated to several cells, so the shuffle uses only a coarse grid of regions, and each task subdivides its region
   into cells. Only the block's few coordinates are shuffled, plus as many extra ones (witnesses) for pruning.
3. Candidate pairs that exceed the total distance budget on those coordinates alone are pruned, which removes most
   false positives.
4. Only nodes with remaining candidates are joined to their full vectors. Each pair is verified once, in the first
   block that generates it and in the cell containing its midpoint. Links (edges) are counted and reduced to a spanning
   forest within the task, so the full edge list is never materialized.

To handle skew, oversized regions and cells are hash-partitioned into tiles, and each tile pair is processed separately.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructType

from backlot.llm.links import min_per_component, find_local_roots
from backlot.llm.subspaces import Block, Subspaces, rescale_vectors
from backlot.operators.columns import named, project
from backlot.operators.joins import count_by, lookup
from backlot.sources.scratch import write_counted

MIN_COSINE = 0.98
BLOCK_SIZE = 8
TILE_ROWS = 8192

# Net reduction in rows per cell for each grid split, which halves a cell but replicates points near the boundary.
_REDUCTION_PER_SPLIT = 1.5

# The final grid splits happen within each task, so a region holds about 26 tiles' worth of nodes.
LOCAL_SPLITS = 8
REGION_ROWS = 32 * TILE_ROWS

_GRID_KEYS = ["space", "size", "splits", "block"]
_GRID_SCHEMA = "space bigint, size int, splits int, block int"
_REGION = [*_GRID_KEYS, "region"]
_CELL = [*_GRID_KEYS, "cell"]
_TILE_PAIR_KEYS = ["left_tile", "right_tile"]


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists or binary-encoded points to a matrix with one row per value."""
    if pa.types.is_list(column.type):
        return (
            pc.list_flatten(column)
            .to_numpy()
            .astype(np.float64)
            .reshape(len(column), -1)
        )
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), "<i2"
    ).reshape(len(column), -1)


def _to_binary_array(points: np.ndarray) -> pa.Array:
    row_type = pa.binary(points.shape[1] * points.itemsize)
    return pa.Array.from_buffers(
        row_type, len(points), [None, pa.py_buffer(points.tobytes())]
    ).cast(pa.binary())


def _group_batches_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split each batch into sub-batches whose rows share the same ``size`` and ``splits``."""
    for batch in batches:
        shapes = np.stack(
            [batch["size"].to_numpy(), batch["splits"].to_numpy()], axis=1
        )
        for size, splits in np.unique(shapes, axis=0).tolist():
            yield size, splits, batch.filter((shapes == (size, splits)).all(axis=1))


def _build_nodes(vectors: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Deduplicate vectors and add their rotated ``point``. Those with the same label and length share a ``space``."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = lru_cache(maxsize=2)(subspaces.rotation)
        for size, _, batch in _group_batches_by_shape(batches):
            yield batch.append_column(
                "point",
                _to_binary_array(
                    subspaces.points(_to_matrix(batch["embedding"]), get_rotation(size))
                ),
            )

    splits = greatest(
        ceil(
            log(_REDUCTION_PER_SPLIT, approx_count_distinct("digest.low") / TILE_ROWS)
        ),
        lit(0),
    )
    spaces_df = vectors.groupBy("label", "size").agg(splits.cast("int").alias("splits"))
    spaces_df, _ = write_counted(
        spaces_df.withColumn("space", monotonically_increasing_id())
    )
    with_space_df = lookup(vectors, spaces_df, ["label", "size"])
    aggregations = named(first=F.min("vec_id"), copies=count("*"))
    distinct_df = with_space_df.groupBy(
        "digest", "space", "size", "splits", "embedding"
    ).agg(*aggregations)
    rotated_df = distinct_df.mapInArrow(
        rotate, StructType([*distinct_df.schema]).add("point", BinaryType())
    )
    return write_counted(rotated_df.withColumn("node", monotonically_increasing_id()))[
        0
    ]


def _assign_regions(nodes_df: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Replicate each block of each node, with its witnesses, as ``part`` to every ``region`` with potential matches."""

    def replicate_to_regions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for size, splits, batch in _group_batches_by_shape(batches):
            points = _to_matrix(batch["point"])
            for block_index, block in enumerate(subspaces.blocks(size)):
                row_indices, regions = block.cells_near(
                    points[:, block.coordinates], max(splits - LOCAL_SPLITS, 0)
                )
                columns = {
                    name: batch[name].take(row_indices)
                    for name in ("node", "space", "size", "splits")
                }
                columns |= {
                    "block": np.full(len(regions), block_index, np.int32),
                    "region": regions,
                }
                yield pa.record_batch(
                    columns
                    | {
                        "part": _to_binary_array(
                            block.with_witnesses(points)[row_indices]
                        )
                    }
                )

    schema = f"node bigint, {_GRID_SCHEMA}, region bigint, part binary"
    return nodes_df.select("node", "space", "size", "splits", "point").mapInArrow(
        replicate_to_regions, schema
    )


def _assign_tile_pairs(
    rows: DataFrame, rows_to_count_df: DataFrame, place: list[str], tile_rows: int
) -> DataFrame:
    """Hash each node to a ``tile`` within its ``place`` group and replicate it to every pair that includes that tile.

    Only groups with more than ``tile_rows`` rows in ``rows_to_count_df`` are split into multiple tiles.
    """
    skewed_keys_df, _ = write_counted(
        count_by(rows_to_count_df, place, "crowd").where(col("crowd") > tile_rows)
    )
    num_tiles = coalesce(ceil(col("crowd") / tile_rows), lit(1))
    tiled_df = lookup(rows, skewed_keys_df, place).withColumn(
        "tile", pmod(xxhash64("node"), num_tiles)
    )
    replicated_df = tiled_df.withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    )
    tile_pair_cols = named(
        left_tile=least("tile", "other"), right_tile=greatest("tile", "other")
    )
    return replicated_df.select(*rows.columns, *tile_pair_cols, "tile")


def _first_row(rows: pa.Table, columns: list[str]) -> dict[str, int]:
    return rows.select(columns).slice(0, 1).to_pylist()[0]


def _iter_candidate_pairs(
    block: Block, parts: np.ndarray, tiles: np.ndarray, key: dict[str, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices, in chunks, of the candidate pairs a cell owns between two of its tiles or within one."""
    sorted_indices = np.argsort(parts[:, -1], kind="stable")
    left, right = (
        sorted_indices[tiles[sorted_indices] == key[side]] for side in _TILE_PAIR_KEYS
    )
    for a, b in block.sweep(
        parts[left], None if key["left_tile"] == key["right_tile"] else parts[right]
    ):
        a, b = left[a], right[b]
        is_owned = block.middle_cells(parts[a], parts[b], key["splits"]) == key["cell"]
        if is_owned.any():
            yield a[is_owned], b[is_owned]


def _has_pair_within_budget(
    parts: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]], budget: float
) -> np.ndarray:
    """Return a mask of the points with a pair whose squared distance on the given coordinates is within ``budget``."""
    parts, has_candidate = parts.astype(np.int64), np.zeros(len(parts), bool)
    for a, b in pairs:
        needs_check = ~(has_candidate[a] & has_candidate[b])
        a, b = a[needs_check], b[needs_check]
        is_close = ((parts[a] - parts[b]) ** 2).sum(axis=1) <= budget
        has_candidate[a[is_close]] = has_candidate[b[is_close]] = True
    return has_candidate


def _assign_candidate_cells(nodes_df: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Return one row per node and ``cell`` where it may have a link. Cells too large for one task are not pruned."""

    def find_candidates(rows: pa.Table) -> pa.Table:
        key = _first_row(rows, [*_REGION, *_TILE_PAIR_KEYS])
        block = subspaces.blocks(key["size"])[key["block"]]
        splits = key["splits"]
        parts = _to_matrix(rows["part"])
        tiles = rows["tile"].to_numpy()
        candidates = [np.empty((2, 0), np.int64)]
        for cell, members in block.cells_of_region(
            parts, splits, max(splits - LOCAL_SPLITS, 0), key["region"]
        ):
            is_oversized = len(members) > 2 * TILE_ROWS
            is_candidate = np.full(len(members), is_oversized)
            if len(members) > 1 and not is_oversized:
                pairs = _iter_candidate_pairs(
                    block,
                    parts[members, : block.size],
                    tiles[members],
                    key | {"cell": cell},
                )
                is_candidate = _has_pair_within_budget(
                    parts[members], pairs, subspaces.budget(key["size"])
                )
            candidates.append(
                np.stack([members, np.full(len(members), cell)])[:, is_candidate]
            )
        row_indices, cells = np.concatenate(candidates, axis=1)
        return (
            rows.select(["node", *_GRID_KEYS])
            .take(row_indices)
            .append_column("cell", pa.array(cells))
        )

    # Labels that need at most LOCAL_SPLITS splits fit in one region, so only larger ones are checked for skew.
    multi_region_df = nodes_df.where(col("splits") > LOCAL_SPLITS)
    regions_df = _assign_tile_pairs(
        _assign_regions(nodes_df, subspaces),
        _assign_regions(multi_region_df, subspaces),
        _REGION,
        REGION_ROWS,
    )
    candidates_df = regions_df.groupBy(*_REGION, *_TILE_PAIR_KEYS).applyInArrow(
        find_candidates, f"node bigint, {_GRID_SCHEMA}, cell bigint"
    )
    return write_counted(candidates_df.distinct())[0]


def _unique_with_inverse(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique indices and the inverse mapping, like ``np.unique(..., return_inverse=True)``."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]


def _iter_similar_pairs(
    rows: pa.Table, subspaces: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs from `_iter_candidate_pairs` that meet the cosine threshold and no earlier block generated."""
    points = _to_matrix(rows["point"])
    vectors = rescale_vectors(_to_matrix(rows["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    key = _first_row(rows, [*_CELL, *_TILE_PAIR_KEYS])
    *earlier_blocks, current_block = subspaces.blocks(key["size"])[: key["block"] + 1]
    for a, b in _iter_candidate_pairs(
        current_block,
        points[:, current_block.coordinates],
        rows["tile"].to_numpy(),
        key,
    ):
        (left, left_inverse), (right, right_inverse) = _unique_with_inverse(
            a
        ), _unique_with_inverse(b)
        dot_products = (vectors[left] @ vectors[right].T)[left_inverse, right_inverse]
        already_seen = np.zeros((len(left), len(right)), bool)
        for block in earlier_blocks:
            already_seen |= block.within(
                points[left, block.coordinates], points[right, block.coordinates]
            )
        is_link = (
            dot_products / (norms[a] * norms[b]) >= subspaces.min_cosine
        ) & ~already_seen[left_inverse, right_inverse]
        yield a[is_link], b[is_link]


def _find_linked_nodes(nodes_df: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Return ``(node, root, links)`` per tile pair: each node's local component root and count of linked vectors."""

    def verify_candidates(rows: pa.Table) -> pa.Table:
        node_ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        roots = np.arange(len(rows))
        link_counts = np.zeros(len(rows), np.int64)
        for a, b in _iter_similar_pairs(rows, subspaces):
            link_counts += (
                np.bincount(a, copies[b], len(rows))
                + np.bincount(b, copies[a], len(rows))
            ).astype(np.int64)
            roots = find_local_roots(len(rows), roots[a], roots[b])[roots]
        return pa.table(
            {"node": node_ids, "root": node_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    candidates_df = _assign_candidate_cells(nodes_df, subspaces)
    with_vectors_df = lookup(
        candidates_df,
        nodes_df.select("node", "copies", "point", "embedding"),
        "node",
        "inner",
    )
    cell_groups = _assign_tile_pairs(
        with_vectors_df, candidates_df, _CELL, TILE_ROWS
    ).groupBy(*_CELL, *_TILE_PAIR_KEYS)
    return write_counted(
        cell_groups.applyInArrow(
            verify_candidates, "node bigint, root bigint, links bigint"
        )
    )[0]


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def cluster_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate ``(vec_id, embedding, label)`` rows, returning ``(vec_id, n_links, component_id, kept)``.

    Two rows are linked if they have the same label and vector length, and a double-precision cosine similarity of at
    least ``min_cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest ``vec_id``
    in the connected component, and the row with that id is marked ``kept``. ``block_size`` and ``seed`` affect
    performance but not the result.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate rows are all returned and link to each other. ``component_id`` is null only if every ``vec_id`` in
    the component is null. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine < 1 or block_size < 1:
        raise ValueError(
            "min_cosine must be at least -1 and below 1, and block_size positive"
        )
    subspaces = Subspaces(min_cosine, block_size, seed)
    hash_cols = named(
        low=xxhash64("label", "embedding"), high=xxhash64("embedding", "label")
    )
    digest = when(
        isnotnull("label") & _is_valid_vector(col("embedding")), struct(*hash_cols)
    )
    vectors_df = project(
        embeddings_df,
        "vec_id",
        "embedding",
        "label",
        size=F.size("embedding"),
        digest=digest,
    )

    nodes_df = _build_nodes(vectors_df.where("digest IS NOT NULL"), subspaces)
    linked_df = _find_linked_nodes(nodes_df, subspaces)
    component_min_df = min_per_component(
        nodes_df, project(linked_df.where("node != root"), a="node", b="root")
    )
    node_stats_df = lookup(
        lookup(
            nodes_df,
            linked_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
        ),
        component_min_df,
        "node",
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    by_digest_df = project(
        node_stats_df, "digest", n_links=n_links, first=coalesce("group_first", "first")
    )

    result_df = lookup(vectors_df.select("vec_id", "digest"), by_digest_df, "digest")
    result_df = project(
        result_df,
        "vec_id",
        n_links=coalesce("n_links", lit(0)),
        component_id=coalesce("first", "vec_id"),
    )
    return result_df.withColumn("kept", equal_null("vec_id", "component_id"))
