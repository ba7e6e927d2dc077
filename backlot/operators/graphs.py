"""Graph algorithms on edge tables with integer node IDs.

The iterative algorithms minimize shuffling: edges either keep their partitioning or shrink with each iteration. State
is checkpointed to shared storage, so losing an executor costs only one iteration.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from backlot.functions.draws import random_bits, random_int
from backlot.operators.columns import named, project
from backlot.operators.joins import (
    count_by,
    join_many_to_many,
    semi_join,
    anti_join,
    lookup,
)
from backlot.session import get_shuffle_partitions
from backlot.sources.literals import empty_table
from backlot.sources.scratch import (
    held_by,
    materialize,
    materialize_with_count,
    write_counted,
    write_measured,
)

# Arrow batches of edges that a task processes at a time: two million edges at Spark's default batch size.
BATCHES_PER_BLOCK = 200

# Largest BFS layer to broadcast. A layer stores two numbers per node, so this is about 6 MB.
BROADCAST_NODES = 250_000

# PageRank sizing: the approximate maximum memberships per task and minimum memberships per tile (one row).
MEMBERSHIPS_PER_BLOCK = 4_000_000
NEIGHBOURS_PER_ROW = 10_000

# Minimum number of links per task in community detection.
LINKS_PER_TASK = 200_000

# Above this fraction of active nodes, finding their neighbours costs more than recomputing votes for every node.
ACTIVE_FRACTION_THRESHOLD = 0.1


def _contract_locally(edges: DataFrame, salt: int) -> DataFrame:
    """Return ``(a, b)``, mapping each node to the lowest-hash node of its component within each block of edges."""

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            )
            # Index the nodes from 0 in hash order.
            endpoints, nodes = pd.factorize(np.concatenate([a, b]))
            hashes = np.empty_like(nodes)
            hashes[endpoints] = np.concatenate([hash_a, hash_b])
            by_hash = np.argsort(hashes)
            nodes, endpoints, root = (
                nodes[by_hash],
                np.argsort(by_hash)[endpoints].reshape(2, -1),
                np.arange(len(nodes)),
            )
            # Union-find: attach each root to its lowest neighbour, compress paths, and repeat on edges between trees.
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([nodes, nodes[root]], names=["a", "b"])

    hashed = edges.select(
        "a", "b", *[xxhash64(lit(salt), endpoint) for endpoint in ("a", "b")]
    )
    return hashed.mapInArrow(find_local_roots, "a bigint, b bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``. A component's ID is one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), with each task first contracting its own edges: every
    node is mapped to the lowest-hash node that any task connects it to. The graph shrinks by a constant factor per
    iteration, regardless of its diameter.
    """
    mappings = []
    while True:
        salt = len(mappings)
        forest = materialize(_contract_locally(edges, salt))
        representative = min_by("b", xxhash64(lit(salt), "b"))
        mappings.append(
            materialize(
                forest.groupBy(col("a").alias("node")).agg(
                    representative.alias("component")
                )
            )
        )
        remapped = lookup(
            lookup(forest, mappings[-1].toDF("a", "new_a"), "a"),
            mappings[-1].toDF("b", "new_b"),
            "b",
        )
        edges, edge_count = write_counted(
            project(remapped.where("new_a != new_b"), a="new_a", b="new_b").distinct()
        )
        if not edge_count:
            return reduce(_compose_mappings, reversed(mappings))


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings, applying ``earlier`` and then ``later``."""
    joined = lookup(earlier, later.toDF("component", "final"), "component")
    return project(joined, "node", component=coalesce("final", "component"))


class NodeClasses(NamedTuple):
    """Edges stored compactly between node classes. ``members`` holds ``(node, class)``, at most one class per node.

    A row ``(a, b, weight)`` in ``edges`` connects every member of class ``a`` to every other node in class ``b``, which
    may be the same class.
    """

    members: DataFrame
    edges: DataFrame


def _add_class_votes(
    votes: DataFrame,
    labels: DataFrame,
    members: DataFrame,
    class_links: DataFrame,
    max_candidates: int,
) -> DataFrame:
    """Add the weights of class-level edges to each member's votes ``(a, community, is_own, against)``.

    These edges contribute equally to all members of a class, so they are aggregated once per class. Among the
    communities a node has no vote for yet, only its class's top ``max_candidates`` can win.
    """
    label_counts = count_by(
        lookup(members.toDF("b", "other"), labels, "b", "inner"),
        ["other", "community"],
        "nodes",
    )
    grouped = join_many_to_many(label_counts, class_links, "other").groupBy(
        "class", "community"
    )
    weights, _ = write_counted(
        grouped.agg(F.sum(col("weight") * col("nodes")).alias("pull"))
    )
    rank = row_number().over(
        Window.partitionBy("class").orderBy(desc("pull"), "community")
    )
    candidates = lookup(
        members,
        weights.withColumn("place", rank).where(col("place") <= max_candidates),
        "class",
        "inner",
    )
    weighted_votes = lookup(
        lookup(votes, members, "a"), weights, ["class", "community"]
    )
    combined = weighted_votes.unionByName(
        candidates.drop("place"), allowMissingColumns=True
    ).fillna({"is_own": False})
    negated_weight = zeroifnull(F.max("against")) - zeroifnull(F.max("pull"))
    return combined.groupBy("a", "community").agg(
        *named(is_own=F.max("is_own"), against=negated_weight)
    )


def _expand_class_edges_if_small(
    members: DataFrame, class_links: DataFrame, most: int
) -> DataFrame | None:
    """Expand class links into node pairs plus a zero-weight self-loop per member, or return None above ``most`` pairs."""
    sizes = count_by(members, "class", "size")
    with_sizes = lookup(
        lookup(class_links, sizes, "class"), sizes.toDF("other", "other_size"), "other"
    )
    if (
        with_sizes.agg(F.sum(col("size").cast("double") * col("other_size"))).first()[0]
        or 0
    ) > most:
        return None
    pairs = join_many_to_many(
        join_many_to_many(class_links, members, "class"),
        members.toDF("b", "other"),
        "other",
    )
    return (
        pairs.where("a != b")
        .select("a", "b", "weight")
        .unionByName(project(members, "a", b="a", weight=lit(0)))
    )


def find_communities(
    edges: DataFrame, most_iterations: int, classes: NodeClasses | None = None
) -> DataFrame:
    """Return ``(node, community)`` by running label propagation over the edges ``(a, b, weight)`` until convergence.

    In each iteration a node joins the community with the highest total edge weight, breaking ties by lowest ID. A
    different pseudorandom quarter of the nodes skips each update, so neighbours do not swap labels indefinitely. Raises
    ``RuntimeError`` if the labels have not converged after ``most_iterations``.

    The edges in ``classes`` are treated exactly as if they were expanded into node pairs and added to ``edges``.

    A node is active if its label differs from its best one; an inactive node stays so until a neighbour's label changes.
    Once few nodes are active, votes are recomputed only in their neighbourhoods, and only recently changed labels are
    shuffled and written.
    """
    edges, edge_count = materialize_with_count(edges)
    links = edges.unionByName(project(edges, "weight", a="b", b="a"))
    class_link_count = 0
    if classes:
        forward = materialize(classes.edges.select("a", "b", "weight"))
        bidirectional = forward.unionByName(
            project(forward.where("a != b"), "weight", a="b", b="a")
        )
        class_links, class_link_count = write_counted(
            bidirectional.toDF("class", "other", "weight")
        )
    if class_link_count:
        linked_members = semi_join(
            classes.members, class_links.select("class").distinct(), "class"
        )
        members, _ = write_counted(
            linked_members.select("node", "class").toDF("a", "class")
        )
        if (
            expanded := _expand_class_edges_if_small(members, class_links, edge_count)
        ) is not None:
            links = links.unionByName(write_counted(expanded)[0])
            class_link_count = 0
        else:
            # Class totals include the node itself, so cancel that vote with a negated self-loop.
            intra_class = lookup(members, class_links.where("class = other"), "class")
            links = links.unionByName(
                project(intra_class, "a", b="a", weight=-zeroifnull("weight"))
            )
    links = links.unionByName(project(links, "a", b="a", weight=lit(0)).distinct())
    links, metrics = write_measured(
        links, size=count("*"), negative=count_if(expr("a != b AND weight < 0"))
    )
    # A community can score lower for a node than for its class only if it is the node's own or across a negative edge.
    max_candidates = 2 + metrics["negative"]
    num_partitions = min(
        metrics["size"] // LINKS_PER_TASK + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    labels, node_count = write_counted(
        project(links.where("a = b").select("b").distinct(), "b", community="b")
    )
    if class_link_count:
        member_links, _ = write_counted(semi_join(links, members, "a"))
    vote_aggs = named(is_own=F.max(col("a") == col("b")), against=-F.sum("weight"))
    label_aggs = named(
        own=max_by("community", "is_own"),
        best=F.min(struct("against", "community"))["community"],
    )

    def filter_by_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
        return rows.join(
            nodes.toDF("b").repartition(num_partitions, "b").hint("shuffle_hash"),
            "b",
            "left_semi",
        )

    def aggregate_votes(voting_links: DataFrame, labels: DataFrame) -> DataFrame:
        neighbour_labels = voting_links.join(labels.hint("shuffle_hash"), "b")
        return (
            neighbour_labels.repartition(num_partitions, "a")
            .groupBy("a", "community")
            .agg(*vote_aggs)
        )

    def find_active_nodes(votes: DataFrame) -> DataFrame:
        return votes.groupBy("a").agg(*label_aggs).where("own != best")

    with held_by(links, "b", num_partitions) as links, ExitStack() as stack:
        previous_active, active_count, delta_rows_written = (
            labels.select("b"),
            node_count,
            None,
        )
        for iteration in range(most_iterations):
            if delta_rows_written is None:
                stack.close()
                labels = base_labels = stack.enter_context(
                    held_by(labels, "b", num_partitions)
                )
                delta, delta_rows_written = None, 0
            voting_links = links
            if active_count <= ACTIVE_FRACTION_THRESHOLD * node_count:
                # Links are symmetric, so reversing a node's incoming links gives its outgoing links.
                frontier = filter_by_nodes(links, previous_active).select("a")
                voting_links = project(
                    filter_by_nodes(links, frontier), "weight", a="b", b="a"
                ).repartition(num_partitions, "b")
            active = find_active_nodes(aggregate_votes(voting_links, labels))
            if class_link_count:
                votes = aggregate_votes(
                    member_links.repartition(num_partitions, "b"), labels
                )
                votes = _add_class_votes(
                    votes,
                    filter_by_nodes(labels, members.select("a")),
                    members,
                    class_links,
                    max_candidates,
                )
                active = anti_join(active, members, "a").unionByName(
                    find_active_nodes(votes)
                )
            skip_update = (
                random_int(random_bits(iteration, "resting node", "a"), 1, 4) == 1
            )
            next_label = when(skip_update, col("own")).otherwise(col("best"))
            updates = project(active, b="a", moved_to=next_label, is_new=lit(True))
            if delta is not None:
                combined = updates.unionByName(delta.withColumn("is_new", lit(False)))
                updates = combined.groupBy("b").agg(
                    *named(
                        moved_to=max_by("moved_to", "is_new"), is_new=F.max("is_new")
                    )
                )
            delta, metrics = write_measured(
                updates, size=count("*"), restless=count_if("is_new")
            )
            previous_active, active_count = (
                delta.where("is_new").select("b"),
                metrics["restless"],
            )
            labels = base_labels.join(
                delta.repartition(num_partitions, "b").hint("shuffle_hash"), "b", "left"
            )
            labels = project(labels, "b", community=coalesce("moved_to", "community"))
            if not active_count:
                return write_counted(labels.toDF("node", "community"))[0]
            # Compact the delta into the base labels once rewriting it has cost as much as writing all labels.
            delta_rows_written += metrics["size"]
            if delta_rows_written >= node_count:
                labels, delta_rows_written = write_counted(labels)[0], None
    raise RuntimeError(
        f"the communities have not settled after {most_iterations} iterations"
    )


class _BfsLayer(NamedTuple):
    nodes: DataFrame
    size: int

    def for_join(self) -> DataFrame:
        return broadcast(self.nodes) if self.size <= BROADCAST_NODES else self.nodes


def breadth_first_search(
    origin: DataFrame, memberships: DataFrame, member: str, group: str
) -> DataFrame:
    """Run a breadth-first search over members, treating two members as adjacent if they share a group.

    Returns every reachable member with ``steps``, its distance from the origin, and ``via``, its lowest-ID predecessor.
    The search alternates between members and groups, so member pairs within a group are never materialized.
    """

    def expand_frontier(
        frontier: _BfsLayer, source_col: str, target_col: str, previous: _BfsLayer
    ) -> _BfsLayer:
        """Return the next layer. In a bipartite graph, only the previous layer can be revisited."""
        via = F.min(member if source_col == member else "via").alias("via")
        neighbours = (
            lookup(memberships, frontier.for_join(), source_col, "inner")
            .groupBy(target_col)
            .agg(via)
        )
        return _BfsLayer(
            *materialize_with_count(
                neighbours.join(previous.for_join(), target_col, "left_anti")
            )
        )

    layers = [
        _BfsLayer(
            *materialize_with_count(project(origin, member, via=lit(None).cast("long")))
        )
    ]
    group_layer = _BfsLayer(memberships.select(group).where(lit(False)), 0)
    while layers[-1].size:
        group_layer = expand_frontier(layers[-1], member, group, previous=group_layer)
        layers.append(expand_frontier(group_layer, group, member, previous=layers[-1]))
    layers_with_steps = [
        layer.nodes.withColumn("steps", lit(steps))
        for steps, layer in enumerate(layers)
    ]
    return reduce(DataFrame.unionByName, layers_with_steps)


def _build_membership_tiles(
    memberships: DataFrame, member: str, group: str, num_blocks: int
) -> DataFrame:
    """Pack the memberships into tiles, one row per ``(member_block, group_block)`` pair.

    Each tile holds its distinct ``members``, their membership ``counts``, and their ``groups`` concatenated in member
    order. Groups are indexed from 0 within their block.
    """

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def pack_tiles(block: pa.Table) -> pa.Table:
        block = block.sort_by([("member_block", "ascending"), ("member", "ascending")])
        members = block["member"].to_numpy()
        block_ids = block["member_block"].to_numpy()
        groups = pd.factorize(block["group"].to_numpy())[0].astype(np.int32)
        member_offsets = np.flatnonzero(np.r_[True, members[1:] != members[:-1], True])
        member_blocks, tile_starts = np.unique(
            block_ids[member_offsets[:-1]], return_index=True
        )
        tile_offsets = np.r_[tile_starts, len(member_offsets) - 1].astype(np.int32)
        return pa.table(
            {
                "member_block": member_blocks,
                "group_block": np.full_like(
                    member_blocks, block["group_block"][0].as_py()
                ),
                "members": pa.ListArray.from_arrays(
                    tile_offsets, members[member_offsets[:-1]]
                ),
                "counts": pa.ListArray.from_arrays(
                    tile_offsets, np.diff(member_offsets).astype(np.int32)
                ),
                "groups": pa.ListArray.from_arrays(
                    member_offsets[tile_offsets].astype(np.int32), groups
                ),
            }
        )

    block_exprs = {
        f"{side}_block": pmod(xxhash64(side), num_blocks).cast("int")
        for side in ("member", "group")
    }
    partitioned = (
        project(memberships, member=member, group=group)
        .withColumns(block_exprs)
        .repartition(num_blocks, "group_block")
    )
    schema = "member_block int, group_block int, members array<bigint>, counts array<int>, groups array<int>"
    return materialize(
        partitioned.groupBy("group_block").applyInArrow(pack_tiles, schema)
    )


def compute_pagerank(
    memberships: DataFrame, member: str, group: str, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank on the bipartite member-group graph, returning ``(member, group_cnt, score)``. Scores sum to 1.

    In each iteration a member splits its score among its groups, and each group splits its total among its members.
    Members and groups are hash-partitioned into blocks, each holding its tiles from `_build_membership_tiles`. Both
    sides of a tile share its member order, so an iteration shuffles only arrays of amounts, one per tile and direction.
    """
    row_count = memberships.count()
    parallelism = memberships.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(row_count / MEMBERSHIPS_PER_BLOCK),
        min(math.isqrt(row_count // NEIGHBOURS_PER_ROW), parallelism),
        1,
    )
    tiles = _build_membership_tiles(memberships, member, group, num_blocks)
    uniform_score = 1 / max(memberships.select(member).distinct().count(), 1)
    tile_keys = ["member_block", "group_block"]

    # Nested so that they are serialized with the task and executors do not need this package installed.
    def sort_tiles(table: pa.Table) -> pa.Table:
        return table.sort_by([(key, "ascending") for key in tile_keys])

    def flatten_column(table: pa.Table, column: str) -> np.ndarray:
        return (
            sort_tiles(table.select([*tile_keys, column]))[column]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )

    def build_messages(block: pa.Table, amounts: np.ndarray) -> pa.Table:
        block = sort_tiles(block.select([*tile_keys, "counts"]))
        amount_lists = pa.ListArray.from_arrays(
            block["counts"].combine_chunks().offsets, amounts
        )
        return block.select(tile_keys).append_column("amounts", amount_lists)

    def compute_member_state(
        block: pa.Table, messages: pa.Table
    ) -> tuple[np.ndarray, ...]:
        indices, members = pd.factorize(flatten_column(block, "members"))
        scores = np.full(len(members), uniform_score)
        if messages.num_rows:
            scores = (1 - damping) * uniform_score + damping * np.bincount(
                indices, flatten_column(messages, "amounts")
            )
        return (
            indices,
            members,
            np.bincount(indices, flatten_column(block, "counts")).astype(np.int64),
            scores,
        )

    def send_to_groups(block: pa.Table, messages: pa.Table) -> pa.Table:
        indices, _, group_counts, scores = compute_member_state(block, messages)
        return build_messages(block, (scores / group_counts)[indices])

    def send_to_members(block: pa.Table, messages: pa.Table) -> pa.Table:
        counts = flatten_column(block, "counts")
        groups = flatten_column(block, "groups")
        shares = np.bincount(
            groups, np.repeat(flatten_column(messages, "amounts"), counts)
        ) / np.bincount(groups)
        return build_messages(
            block, np.add.reduceat(shares[groups], np.cumsum(counts) - counts)
        )

    def build_result(block: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(
            list(compute_member_state(block, messages)[1:]),
            names=[member, "group_cnt", "score"],
        )

    def cogroup_by_block(
        block_tiles: DataFrame, messages: DataFrame, block_col: str
    ) -> PandasCogroupedOps:
        return block_tiles.groupBy(block_col).cogroup(
            messages.repartition(num_blocks, block_col).groupBy(block_col)
        )

    schema = "member_block int, group_block int, amounts array<double>"
    with (
        held_by(tiles.drop("groups"), "member_block", num_blocks) as member_tiles,
        held_by(tiles.drop("members"), "group_block", num_blocks) as group_tiles,
    ):
        to_members = empty_table(memberships.sparkSession, schema)
        for _ in range(iterations):
            to_groups = cogroup_by_block(
                member_tiles, to_members, "member_block"
            ).applyInArrow(send_to_groups, schema)
            to_members = materialize(
                cogroup_by_block(group_tiles, to_groups, "group_block").applyInArrow(
                    send_to_members, schema
                )
            )
        cogrouped = cogroup_by_block(member_tiles, to_members, "member_block")
        return write_counted(
            cogrouped.applyInArrow(
                build_result, f"`{member}` bigint, group_cnt bigint, score double"
            )
        )[0]
