"""The nested movie table: one denormalized record per movie, for export and serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, struct

from backlot.operators.columns import project
from backlot.operators.joins import lookup, deduplicate_and_join, lookup_or_default
from backlot.operators.nesting import collect_ordered_lists
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.snapshots import publish_version
from backlot.views import (
    UNKNOWN,
    get_raw_credits,
    get_producer_names,
    get_studios_with_president_name,
    get_cast_sort_order,
)


def build_movie_info(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``movieinfo``: every movie with its studio, producer and known stars (youngest first).

    Each star appears once per movie, with their credit count for that movie.
    """
    cat = Catalogue.open(spark, source)
    star_credits = deduplicate_and_join(
        get_raw_credits(cat), cat.moviestar, "name", "credit_cnt"
    )
    star = struct("name", "gender", "birthdate", "credit_cnt")
    casts = collect_ordered_lists(
        star_credits,
        MOVIE_KEY,
        "stars",
        star,
        get_cast_sort_order(),
        at_most=get_raw_credits(cat),
        scattered=True,
    )

    studios = project(
        get_studios_with_president_name(cat),
        studioname="name",
        studio=struct("name", "address", "president"),
    )
    movies = lookup(cat.movie, studios, "studioname")
    movies = lookup_or_default(
        movies, get_producer_names(cat), "producerno", "producer", UNKNOWN
    )
    movie_info = project(
        movies.join(casts, MOVIE_KEY, "left"),
        *MOVIE_KEY,
        "length",
        "studio",
        "producer",
        stars=coalesce("stars", array()),
    )
    return publish_version(spark, {"movieinfo": movie_info}, output_dir).read(
        "movieinfo"
    )
