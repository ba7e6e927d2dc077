"""Similarity between movies."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backlot.operators.joins import lookup
from backlot.operators.overlaps import find_similar_sets
from backlot.plans.network.cast_graph import CastGraph
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY


def similar_casts(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 0.6,
    smallest_cast: int = 3,
) -> DataFrame:
    """Return every pair of movies with nearly the same known stars, such as sequels or duplicate entries.

    Uses Jaccard similarity: the number of stars in both casts divided by the number in either.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    graph = CastGraph.of(Catalogue.open(spark, source))
    pairs = find_similar_sets(
        graph.roles.drop("year"),
        "movie",
        "star",
        Fraction(str(threshold)),
        smallest_cast,
    )
    for side in ("a", "b"):
        movie_keys = graph.movies.select("movie", *MOVIE_KEY).toDF(
            side, f"title_{side}", f"year_{side}"
        )
        pairs = lookup(pairs, movie_keys, side)
    return pairs.select(
        "title_a",
        "year_a",
        "title_b",
        "year_b",
        col("shared_cnt").cast("int"),
        "similarity",
    )
