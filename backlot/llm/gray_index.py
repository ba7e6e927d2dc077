"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index sorted in Gray code order.

Based on Tang, Yu, Aref, Malluhi and Ouzzani (EDBT 2015). Neighbours in Gray order share most of their leading bits,
even across the boundaries where binary order flips them all. A run of sorted fingerprints can therefore be summarized
by a bit pattern: the ``ones`` and ``zeros`` masks common to all its members. Each parent node stores the pattern common
to its children. Where two patterns conflict, every member of one differs from every member of the other. Conflicts
accumulate during the descent, and a node pair with too many is pruned along with its subtrees.

Pruning on the conflict count alone would leave thousands of candidates per node in a large table. However, fingerprints
at most ``d`` bits apart agree on ``k`` of ``d + k`` bands. The index therefore has one tree per combination of ``k``
bands, sorted with those bands first, and any conflict within them also prunes the pair. Larger tables use a larger
``k``, which affects the cost but not the matches.

Spark builds and traverses the levels above the pages; each task does the same for the levels within a pair of pages.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from backlot.llm.links import find_local_roots
from backlot.operators.columns import named, project
from backlot.operators.joins import lookup
from backlot.operators.numbering import add_row_numbers
from backlot.sources.scratch import write_counted

PAGE_ROWS = 1024
FANOUT_ABOVE_PAGES = 32
FANOUT_IN_PAGE = 4
MAX_LEADING_BANDS = 4


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, which is cyclic and so can be treated as signed."""
    shifts = lit([1, 2, 4, 8, 16, 32])
    return aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )


def leading_bands(size: int, max_distance: int) -> int:
    """Return the ``k`` that minimizes candidate page pairs. A larger ``k`` adds trees but gives fewer pairs in each."""

    def estimate_page_pairs(num_leading_bands: int) -> float:
        num_bands = max_distance + num_leading_bands
        return comb(num_bands, num_leading_bands) * (
            1 + size / PAGE_ROWS / 2 ** (64 * num_leading_bands / num_bands)
        )

    return min(
        range(1, min(MAX_LEADING_BANDS, 64 - max_distance) + 1), key=estimate_page_pairs
    )


def _build_tree_keys(
    code: Column, max_distance: int, num_leading_bands: int
) -> list[Column]:
    """Build one struct per tree: ``tree`` is its leading-band mask, ``arranged`` the code with those bands first."""
    num_bands = max_distance + num_leading_bands
    bands = list(pairwise(64 * i // num_bands for i in range(num_bands + 1)))
    tree_keys = []
    for selected_bands in combinations(bands, num_leading_bands):
        permuted_code = lit(0).cast("long")
        for low, high in [
            *selected_bands,
            *[band for band in bands if band not in selected_bands],
        ]:
            band_bits = shiftrightunsigned(shiftleft(code, 64 - high), 64 - high + low)
            permuted_code = shiftleft(permuted_code, high - low).bitwiseOR(band_bits)
        mask = np.uint64(
            sum((1 << high) - (1 << low) for low, high in selected_bands)
        ).view(np.int64)
        tree_keys.append(
            struct(*named(tree=lit(int(mask)).cast("long"), arranged=permuted_code))
        )
    return tree_keys


def _build_pages(fingerprints: DataFrame, max_distance: int) -> tuple[DataFrame, int]:
    """Return ``(tree, node, ones, zeros, codes)`` for each page of ``PAGE_ROWS`` rows, and the page count per tree."""
    size = max(fingerprints.count(), 1)
    tree_keys = _build_tree_keys(
        col("node"), max_distance, leading_bands(size, max_distance)
    )
    permuted = project(fingerprints, inline(array(*tree_keys)), code="node")
    ranked = project(permuted, "tree", "code", rank=gray_rank(col("arranged")))
    page_id = expr(f"(position - 1) % {size} div {PAGE_ROWS}").alias("node")
    pages = (
        add_row_numbers(ranked, ["tree", "rank"], "position")
        .rows.groupBy("tree", page_id)
        .agg(
            bit_and("code").alias("ones"),
            bit_and(bitwise_not("code")).alias("zeros"),
            sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
        )
    )
    return write_counted(pages)[0], -(-size // PAGE_ROWS)


def _find_candidate_node_pairs(
    nodes: DataFrame, nodes_per_tree: int, max_distance: int
) -> DataFrame:
    """Return the node pairs ``(tree, a, b)``, with ``a <= b``, that survive pruning down to this tree level."""
    if nodes_per_tree <= 1:
        return project(nodes, "tree", a="node", b="node")
    parents = nodes.groupBy(
        "tree", expr(f"node div {FANOUT_ABOVE_PAGES}").alias("parent")
    ).agg(
        bit_and("ones").alias("ones"),
        bit_and("zeros").alias("zeros"),
        collect_list(struct("node", "ones", "zeros")).alias("children"),
    )
    parent_nodes = parents.withColumnRenamed("parent", "node")
    pairs = _find_candidate_node_pairs(
        parent_nodes, -(-nodes_per_tree // FANOUT_ABOVE_PAGES), max_distance
    )
    for side in ("a", "b"):
        with_children = lookup(
            pairs,
            project(parent_nodes, "tree", "children", **{side: "node"}),
            ["tree", side],
        )
        pairs = with_children.withColumn(side, explode("children")).drop("children")
    conflicts = expr("(a.ones & b.zeros) | (a.zeros & b.ones)")
    is_candidate = (bit_count(conflicts) <= max_distance) & (
        conflicts.bitwiseAND(col("tree")) == 0
    )
    return project(
        pairs.where(is_candidate & (col("a.node") <= col("b.node"))),
        "tree",
        a="a.node",
        b="b.node",
    )


def _build_page_levels(
    codes: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the ``(ones, zeros)`` masks for each level of a page, from the root's children down to the leaf codes."""
    levels = [(codes, ~codes)]
    while len(levels) < depth:
        group_starts = np.arange(0, len(levels[-1][0]), FANOUT_IN_PAGE)
        levels.append(
            tuple(np.bitwise_and.reduceat(masks, group_starts) for masks in levels[-1])
        )
    return levels[::-1]


def _find_close_code_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, tree: np.uint64
) -> tuple[np.ndarray, ...]:
    """Return the indices of matching code pairs in two pages by traversing both subtrees in lockstep."""
    depth = len(np.base_repr(max(len(left), len(right)) - 1, FANOUT_IN_PAGE))
    left_child, right_child = np.divmod(np.arange(FANOUT_IN_PAGE**2), FANOUT_IN_PAGE)
    a = b = np.zeros(1, np.int64)
    for (a_ones, a_zeros), (b_ones, b_zeros) in zip(
        _build_page_levels(left, depth), _build_page_levels(right, depth), strict=True
    ):
        a = (FANOUT_IN_PAGE * a[:, None] + left_child).ravel()
        b = (FANOUT_IN_PAGE * b[:, None] + right_child).ravel()
        in_bounds = (a < len(a_ones)) & (b < len(b_ones))
        a, b = a[in_bounds], b[in_bounds]
        conflicts = (a_ones[a] & b_zeros[b]) | (a_zeros[a] & b_ones[b])
        is_candidate = (np.bitwise_count(conflicts) <= max_distance) & (
            conflicts & tree == 0
        )
        a, b = a[is_candidate], b[is_candidate]
    return a, b


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance``.

    The input holds distinct fingerprints in ``node``. A task processes two pages at a time and emits at most one edge
    per fingerprint in them, so a large cluster of similar fingerprints is spread across many tasks and its full set of
    pairs is never materialized.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, *page_pair in zip(
                batch["tree"].to_numpy().view(np.uint64),
                batch["a"],
                batch["b"],
                strict=True,
            ):
                left, right = (
                    page.values.to_numpy().view(np.uint64) for page in page_pair
                )
                a, b = _find_close_code_pairs(left, right, max_distance, tree)
                nodes = np.concatenate([left, right]).view(np.int64)
                roots = nodes[find_local_roots(len(nodes), a, b + len(left))]
                if (is_non_root := nodes != roots).any():
                    yield pa.record_batch(
                        [nodes[is_non_root], roots[is_non_root]], names=["a", "b"]
                    )

    pages, pages_per_tree = _build_pages(fingerprints, max_distance)
    pairs = _find_candidate_node_pairs(pages, pages_per_tree, max_distance)
    for side in ("a", "b"):
        with_codes = lookup(
            pairs, project(pages, "tree", "codes", **{side: "node"}), ["tree", side]
        )
        pairs = with_codes.drop(side).withColumnRenamed("codes", side)
    return write_counted(
        pairs.mapInArrow(generate_edges, "a bigint, b bigint").distinct()
    )[0]
