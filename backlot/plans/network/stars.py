"""Co-star graph analysis. Only known stars in known movies are included, and credits are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from backlot.operators.columns import named, project
from backlot.operators.graphs import (
    connected_components,
    compute_pagerank,
    breadth_first_search,
)
from backlot.operators.joins import count_by, lookup
from backlot.operators.overlaps import find_overlapping_pairs
from backlot.operators.ranking import get_top_row
from backlot.plans.network.cast_graph import CastGraph
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.scratch import materialize, write_counted


def costar_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of stars who share at least two movies, with the shared movie count and year range."""
    graph = CastGraph.of(Catalogue.open(spark, source))
    pairs = graph.name_stars(
        find_overlapping_pairs(graph.roles, "star", "movie", "year"),
        star_a="a",
        star_b="b",
    )
    return project(
        pairs,
        "star_a",
        "star_b",
        "shared_cnt",
        first_year="lowest",
        last_year="highest",
    )


def costar_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return every star with their connected component in the co-star graph.

    Each component is labelled with its first star by name and includes its star and movie counts.
    """
    graph = CastGraph.of(Catalogue.open(spark, source))
    # Linking each star to one representative per movie gives the same components as linking all pairs in the cast.
    representatives, _ = write_counted(
        graph.roles.groupBy("movie").agg(F.min("star").alias("lead"))
    )
    edges = project(
        lookup(graph.roles, representatives, "movie", "inner").where("star != lead"),
        a="star",
        b="lead",
    )
    members = materialize(
        graph.stars.join(
            connected_components(edges).toDF("star", "circle"), "star", "left"
        )
        .join(
            count_by(project(representatives, star="lead"), "star", "movies_led"),
            "star",
            "left",
        )
        .select(
            "star", "name", "movies_led", coalesce("circle", "star").alias("circle")
        )
    )
    components = members.groupBy("circle").agg(
        *named(
            component=F.min("name"),
            star_cnt=count("*"),
            movie_cnt=coalesce(F.sum("movies_led"), lit(0)),
        )
    )
    return lookup(members, components, "circle").select(
        "name", "component", "star_cnt", "movie_cnt"
    )


def degrees_of_separation(
    spark: SparkSession, source: Source, *, origin: str | None = None
) -> DataFrame:
    """Return each star's shortest-path distance from the origin and predecessor (``via``), both null if unreachable.

    Distance is counted in shared movies. The origin defaults to the star with the most movies among those with a known
    birthdate, which excludes placeholder names.
    """
    graph = CastGraph.of(Catalogue.open(spark, source), star_columns=["birthdate"])
    if origin is None:
        candidates = count_by(graph.roles, "star", "movie_cnt").join(
            graph.stars.dropna(subset="birthdate"), "star"
        )
        start = get_top_row(candidates, desc("movie_cnt"), col("star"))
    else:
        start = graph.stars.where(col("name") == origin)
    distances = project(
        breadth_first_search(start, graph.roles, "star", "movie"),
        "star",
        degrees="steps",
        via_star="via",
    )
    return graph.stars.join(
        graph.name_stars(distances, via="via_star"), "star", "left"
    ).select("name", "degrees", "via")


def star_influence(
    spark: SparkSession, source: Source, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each credited star's PageRank, which is high for those who often appear with high-scoring co-stars."""
    graph = CastGraph.of(Catalogue.open(spark, source))
    scores = compute_pagerank(graph.roles, "star", "movie", iterations, damping)
    return project(
        graph.name_stars(scores, name="star"),
        "name",
        movie_cnt="group_cnt",
        score="score",
    )
