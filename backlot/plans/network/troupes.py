"""Community detection for troupes: groups of stars who are repeatedly cast together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from backlot.operators.columns import named, project
from backlot.operators.graphs import NodeClasses, find_communities
from backlot.operators.joins import (
    count_by,
    flag_matches,
    join_many_to_many,
    semi_join,
    lookup,
)
from backlot.operators.overlaps import expand_list_pairs
from backlot.plans.network.cast_graph import CastGraph
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.scratch import write_counted

# Larger casts (flagged ``in_crowd``) are paired by equivalence class. This affects performance only, never the result.
LARGEST_PAIRED_CAST = 50


def _build_equivalence_classes(large_cast_roles: DataFrame) -> DataFrame:
    """Return ``(star, class)`` for stars in multiple large casts.

    Only these stars can share multiple movies through large casts alone. Stars with the same large casts and the same
    movie count (``career``) get identical edges from those casts, so they form one class, labelled by its lowest ID.
    """
    fingerprint = F.sum(xxhash64("movie").cast("decimal(38, 0)"))
    stars = large_cast_roles.groupBy("star", "career").agg(
        *named(crowds=fingerprint, crowd_cnt=count("*"))
    )
    stars = stars.where(col("crowd_cnt") > 1)
    representatives = stars.groupBy("crowds", "career").agg(
        F.min("star").alias("class")
    )
    return write_counted(
        lookup(stars, representatives, ["crowds", "career"], "inner").select(
            "star", "class"
        )
    )[0]


def _affinity_score(
    graph: CastGraph, shared_count: Column, movie_count_a: Column, movie_count_b: Column
) -> Column:
    expected_count = movie_count_a / graph.movie_count * movie_count_b
    return 2 * (shared_count - expected_count) / (movie_count_a + movie_count_b)


def _find_candidate_pairs(
    graph: CastGraph, roles: DataFrame, movie_counts: DataFrame, least_affinity: float
) -> DataFrame:
    """Return pairs ``a < b`` that share a small cast and could form an edge; ``in_casts`` counts those shared casts.

    For each cast, a star gets an array of the co-stars that sort after them by movie count, and these are counted
    within the star's partition. A pair that co-occurs once can form an edge only if both stars also appear in large
    casts (``are_extras``), so most pairs are pruned without being shuffled.
    """

    def meets_threshold(shared_count: Column, other: Column) -> Column:
        return (
            _affinity_score(graph, shared_count, col("a.career"), other["career"])
            >= least_affinity
        )

    def filter_costars(both_in_large_casts: bool) -> Column:
        costars = F.filter(
            "others",
            lambda other: (col("a.has_crowd") & other["has_crowd"])
            == both_in_large_casts,
        )
        return F.filter(costars, lambda other: meets_threshold(col("a.career"), other))[
            "star"
        ]

    large_cast_stars, _ = write_counted(
        roles.where("in_crowd").select("star").distinct()
    )
    casts = (
        flag_matches(roles.where("NOT in_crowd"), large_cast_stars, "star", "has_crowd")
        .repartition("movie")
        .groupBy("movie")
    )
    casts = casts.agg(
        sort_array(collect_list(struct("career", "star", "has_crowd"))).alias("stars")
    )
    adjacency = expand_list_pairs(casts, "stars", col("stars")).withColumn(
        "extras", filter_costars(True)
    )
    adjacency = project(
        adjacency,
        "a.career",
        "a.star",
        extra_cnt=size("extras"),
        others=concat("extras", filter_costars(False)),
    )
    exploded = adjacency.repartition("star").select(
        "career", "star", "extra_cnt", posexplode("others").alias("place", "other")
    )
    pair_counts = exploded.groupBy("star", "career", "other").agg(
        *named(in_casts=count("*"), are_extras=F.max(col("place") < col("extra_cnt")))
    )
    # The other star has at least as many movies, so assuming equal counts gives an upper bound on the affinity.
    may_qualify = (
        _affinity_score(graph, col("in_casts"), col("career"), col("career"))
        >= least_affinity
    )
    pair_counts = pair_counts.where(
        col("are_extras")
        | ((col("in_casts") > 1) & (may_qualify | lit(least_affinity <= 0)))
    )
    pairs = lookup(
        pair_counts,
        project(movie_counts, other="star", b=struct("career", "star")),
        "other",
        "inner",
    )
    pairs = pairs.withColumn("a", struct("career", "star"))
    pairs = pairs.where(col("are_extras") | meets_threshold(col("in_casts"), col("b")))
    return pairs.select("a", "b", "in_casts", "are_extras")


def _build_affinity_edges(
    graph: CastGraph, least_affinity: float
) -> tuple[DataFrame, NodeClasses]:
    """Return the edges that meet the affinity threshold, as star-level and class-level parts whose weights add up.

    ``weight`` is the affinity in thousandths. The weight from large casts alone is stored once per pair of classes.
    Stars who share a small cast get their own edge, which carries the remaining weight.
    """

    def affinity(shared_count: Column) -> Column:
        return _affinity_score(graph, shared_count, col("a.career"), col("b.career"))

    def edge_weight(shared_count: Column) -> Column:
        """Return the edge weight, or null if the pair shares too few movies to form an edge."""
        return when(
            (shared_count > 1) & (affinity(shared_count) >= least_affinity),
            ceil(affinity(shared_count) * 1000),
        )

    def find_cooccurrences(roles: DataFrame) -> DataFrame:
        """Pair each movie's stars as ``a <= b`` by movie count, keeping pairs that could reach the threshold."""
        star = struct("career", "star")
        joined = join_many_to_many(
            project(roles, "movie", a=star), project(roles, "movie", b=star), "movie"
        )
        return joined.where(
            (col("a") <= col("b")) & (affinity(col("a.career")) >= least_affinity)
        )

    def to_edges(pairs: DataFrame, weight: Column) -> DataFrame:
        return project(pairs, a="a.star", b="b.star", weight=weight).where(
            isnotnull("weight")
        )

    large_casts, _ = write_counted(
        count_by(graph.roles, "movie", "cast").where(col("cast") > LARGEST_PAIRED_CAST)
    )
    movie_counts, _ = write_counted(
        count_by(graph.roles, "star", "career").where("career > 1")
    )
    roles = lookup(graph.roles.drop("year"), movie_counts, "star", "inner")
    roles, _ = write_counted(flag_matches(roles, large_casts, "movie", "in_crowd"))
    large_cast_roles, _ = write_counted(roles.where("in_crowd"))
    small_cast_count = col("in_casts")
    large_cast_count = col("in_crowds")

    classes = _build_equivalence_classes(large_cast_roles)
    representative_roles = semi_join(
        large_cast_roles, classes.where("star = class"), "star"
    )
    class_edges = to_edges(
        count_by(find_cooccurrences(representative_roles), ["a", "b"], "in_crowds"),
        edge_weight(large_cast_count),
    )

    candidate_pairs, _ = write_counted(
        _find_candidate_pairs(graph, roles, movie_counts, least_affinity)
    )
    pairs = candidate_pairs.where("are_extras").drop("are_extras")
    large_casts_of_a = join_many_to_many(
        pairs.withColumn("star", col("a.star")), large_cast_roles, "star"
    )
    shared_large_casts = semi_join(
        large_casts_of_a.withColumn("star", col("b.star")),
        large_cast_roles,
        ["star", "movie"],
    )
    combined = pairs.unionByName(
        shared_large_casts.select("a", "b", "movie"), allowMissingColumns=True
    )
    shared_counts = combined.groupBy("a", "b").agg(
        *named(in_casts=F.sum("in_casts"), in_crowds=count("movie"))
    )
    pair_edges = to_edges(
        shared_counts,
        edge_weight(small_cast_count + large_cast_count)
        - zeroifnull(edge_weight(large_cast_count)),
    )
    pair_edges = pair_edges.unionByName(
        to_edges(candidate_pairs.where("NOT are_extras"), edge_weight(small_cast_count))
    )
    return pair_edges, NodeClasses(classes.toDF("node", "class"), class_edges)


def _summarize_troupe_movies(graph: CastGraph, members: DataFrame) -> DataFrame:
    """Aggregate the count, year range and studios of the movies that feature at least two members of each troupe."""
    member_counts = count_by(
        lookup(graph.roles, members, "star", "inner"),
        ["community", "movie"],
        "on_stage",
    )
    by_studio = (
        lookup(member_counts.where(col("on_stage") > 1), graph.movies, "movie", "inner")
        .groupBy("community", "studioname")
        .agg(
            *named(
                movie_cnt=count("*"), first_year=F.min("year"), last_year=F.max("year")
            )
        )
    )
    studio_sort_key = when(
        isnotnull("studioname"), struct(-col("movie_cnt"), "studioname")
    )
    return by_studio.groupBy("community").agg(
        *named(
            home_studio=F.min(studio_sort_key)["studioname"],
            studio_cnt=count("studioname"),
            movie_cnt=F.sum("movie_cnt"),
            first_year=F.min("first_year"),
            last_year=F.max("last_year"),
        )
    )


def discover_star_troupes(
    spark: SparkSession,
    source: Source,
    *,
    least_affinity: float = 0.15,
    smallest: int = 3,
    most_iterations: int = 500
) -> DataFrame:
    """Return one row per troupe member, with the troupe's size, shared movies, years, home studio and studio count.

    The affinity of two stars is the number of movies they share beyond what chance predicts, divided by their average
    movie count; it is near 0 for a placeholder or a star who appears with everyone. An edge links stars who share at
    least two movies and reach ``least_affinity``. Troupes are the communities of this graph, each labelled with its
    first member by name. Detection runs until convergence and fails if that takes more than ``most_iterations``.
    """
    graph = CastGraph.of(Catalogue.open(spark, source), movie_columns=["studioname"])
    edges, classes = _build_affinity_edges(graph, least_affinity)
    members = find_communities(edges, most_iterations, classes).toDF(
        "star", "community"
    )
    troupes = members.groupBy("community").agg(
        *named(first_star=F.min("star"), star_cnt=count("*"))
    )
    members, _ = write_counted(
        lookup(
            members, troupes.where(col("star_cnt") >= smallest), "community", "inner"
        )
    )
    enriched = lookup(
        members,
        _summarize_troupe_movies(graph, members).where(col("movie_cnt") > 1),
        "community",
        "inner",
    )
    return graph.name_stars(enriched, troupe="first_star", name="star").select(
        "troupe",
        "name",
        "star_cnt",
        "movie_cnt",
        "first_year",
        "last_year",
        "home_studio",
        "studio_cnt",
    )
