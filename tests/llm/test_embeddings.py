"""Test that the pigeonhole similarity join finds exactly the same pairs as a brute-force comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from backlot.llm import embeddings
from backlot.llm.embeddings import cluster_embeddings
from backlot.llm.subspaces import Subspaces
from tests.llm.support import create_df, get_component_min_ids
from tests.support import collect_multiset

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_clusters(rows, min_cosine):
    groups, neighbours = {}, [[] for _ in rows]
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), []).append(i)
    for members in groups.values():
        vectors = np.array([rows[i][1] for i in members], np.float32).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        for i, cosines in zip(members, vectors @ vectors.T, strict=True):
            neighbours[i] = [
                j for j in np.array(members)[cosines >= min_cosine].tolist() if j != i
            ]
    ids = [row[0] for row in rows]
    cluster_ids = get_component_min_ids(ids, neighbours)
    return Counter(
        (ids[i], len(neighbours[i]), cluster_ids[i], ids[i] == cluster_ids[i])
        for i in range(len(rows))
    )


@pytest.mark.parametrize("splits", [0, 3, 8, 13, 24, 40])
def test_similar_pairs_are_colocated_in_their_midpoint_cell(splits):
    rng = np.random.default_rng(splits)
    subspaces = Subspaces(0.98, 8, 0)
    left, orthogonal = np.linalg.qr(rng.standard_normal((300, 61, 2))).Q.transpose(
        2, 0, 1
    )
    right = 0.98 * left + math.sqrt(1 - 0.98**2) * orthogonal
    left, right = (
        subspaces.points(side, subspaces.rotation(61)) for side in (left, right)
    )
    is_candidate = np.zeros(300, bool)
    for block in subspaces.blocks(61):
        a, b = left[:, block.coordinates], right[:, block.coordinates]
        is_close = block.within(a, b).diagonal()
        midpoint_cells = set(
            zip(
                np.flatnonzero(is_close),
                block.middle_cells(a, b, splits)[is_close],
                strict=True,
            )
        )
        assert all(
            midpoint_cells <= set(zip(*block.cells_near(side, splits), strict=True))
            for side in (a, b)
        )
        is_candidate |= is_close
    assert is_candidate.all()


@pytest.mark.parametrize(
    ("splits", "region_splits"),
    [(0, 0), (5, 0), (8, 3), (13, 5), (20, 12), (24, 16), (40, 32)],
)
def test_two_level_grid_partitioning_matches_single_level(splits, region_splits):
    subspaces = Subspaces(0.98, 8, 0)
    block = subspaces.blocks(61)[0]
    vectors = np.random.default_rng(splits).standard_normal((60, 61))
    points = subspaces.points(vectors, subspaces.rotation(61))[:, block.coordinates]
    point_indices, regions = block.cells_near(points, region_splits)
    assignments = Counter()
    for region in np.unique(regions):
        region_members = point_indices[regions == region]
        for cell, members in block.cells_of_region(
            points[region_members], splits, region_splits, region
        ):
            assignments.update(
                (point_index, cell) for point_index in region_members[members]
            )
    assert assignments == Counter(zip(*block.cells_near(points, splits), strict=True))


@pytest.mark.parametrize(
    ("min_cosine", "sizes"),
    [
        (0.98, {"TILE_ROWS": 60}),
        (0.9, {"TILE_ROWS": 1024}),
        (0.98, {"TILE_ROWS": 50, "LOCAL_SPLITS": 3, "REGION_ROWS": 110}),
    ],
)
def test_matches_brute_force_on_dense_cluster_chain_and_edge_cases(
    spark, monkeypatch, min_cosine, sizes
):
    for name, size in sizes.items():
        monkeypatch.setattr(embeddings, name, size)
    monkeypatch.setattr("backlot.llm.subspaces.STRIP_ROWS", 16)
    normal = np.random.default_rng(1).standard_normal
    centre = normal(20)
    vectors = [*normal((200, 20)), *(centre + 0.17 * normal((250, 20)))]
    vectors += list(normal(20) + np.cumsum(0.15 * normal((80, 20)), axis=0))
    vectors = [
        vector.tolist()
        for vector in [*vectors, *[centre] * 30, 1e30 * centre, 1e-30 * centre, -centre]
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        [None, *vectors[0][1:]],
        [math.nan] * 20,
        [math.inf] * 20,
        [1.0],
        [2.0],
        [1.0, 0.0],
    ]
    labelled = [(vector, 1) for vector in vectors + edge_cases * 2] + [
        (vectors[300], label) for label in (2, 2, None, None)
    ]
    rows = [(1000 - i, *row) for i, row in enumerate(labelled)]
    rows.append(rows[0])
    input_df = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in ("node", "size", "kept")}
    )
    expected = brute_force_clusters(rows, min_cosine)
    assert collect_multiset(cluster_embeddings(input_df, min_cosine)) == expected
    assert len({degree for _, degree, _, _ in expected}) > 10


def test_finds_near_threshold_pairs_that_differ_in_only_one_block(spark):
    rng, rows = np.random.default_rng(2), []
    for dim in (5, 9, 16, 20):
        subspaces = Subspaces(0.98, 8, 0)
        differing_block = subspaces.blocks(dim)[:2][-1]
        inverse_rotation = subspaces.rotation(dim).T
        for cosine in [0.980001, 0.979999] * 20:
            offset = np.zeros(dim)
            offset[differing_block.coordinates] = rng.standard_normal(
                differing_block.size
            )
            offset, midpoint = np.linalg.qr(
                np.stack([offset, rng.standard_normal(dim)], axis=1)
            ).Q.T
            for sign in (-1, 1):
                point = (
                    math.sqrt(1 + cosine) * midpoint
                    + sign * math.sqrt(1 - cosine) * offset
                )
                rows.append((len(rows), (point @ inverse_rotation).tolist(), 1))
    expected = brute_force_clusters(rows, 0.98)
    assert (
        collect_multiset(cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, rows)))
        == expected
    )
    assert sum(degree for _, degree, _, _ in expected) >= len(rows) // 2


def test_handles_null_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (7, [1.0, 0.01], 1), (None, [0.0, 1.0], 1)]
    expected = [(None, 1, 7, False), (7, 1, 7, True), (None, 0, None, True)]
    assert collect_multiset(
        cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
