"""Queries that join related tables on their keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trim, year

from backlot.operators.columns import project
from backlot.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    lookup_strict,
    with_child_count,
)
from backlot.plans.reports.sql_access import register_lookup
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.views import (
    get_raw_credits,
    get_movies_with_executives,
    get_producer_names,
    get_studios_with_president_name,
)


def produced_movies(spark: SparkSession, source: Source) -> DataFrame:
    """Return movies that have a known producer, with the producer's name."""
    cat = Catalogue.open(spark, source)
    return lookup(cat.movie, get_producer_names(cat), "producerno", "inner").select(
        *MOVIE_KEY, "producerno", "producer"
    )


def movie_producers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every movie with its producer's name, or null if there is no match."""
    cat = Catalogue.open(spark, source)
    return lookup(cat.movie, get_producer_names(cat), "producerno").select(
        *MOVIE_KEY, "producerno", "producer"
    )


def movie_executives(spark: SparkSession, source: Source) -> DataFrame:
    """Return movies whose producer and studio president are both known, with their names."""
    return get_movies_with_executives(Catalogue.open(spark, source)).select(
        *MOVIE_KEY, "studioname", "producer", "boss"
    )


def movies_with_young_cast(
    spark: SparkSession,
    source: Source,
    *,
    born_after: int = 1980,
    gender: str | None = "female"
) -> DataFrame:
    """Return movies with at least one star born after the given year, optionally filtering stars by gender."""
    cat = Catalogue.open(spark, source)
    stars = cat.moviestar.where(year("birthdate") > born_after)
    stars = stars.where(trim("gender") == gender) if gender else stars
    movie_keys = (
        semi_join(get_raw_credits(cat), stars, "name").select(MOVIE_KEY).distinct()
    )
    return cat.movie.join(movie_keys, MOVIE_KEY, "left_semi")


def requests_for_unknown_movies(spark: SparkSession, source: Source) -> DataFrame:
    """Return casting requests that match no movie on title and year."""
    cat = Catalogue.open(spark, source)
    return anti_join(cat.starplays_inserts, cat.movie, MOVIE_KEY).select(
        "seq", *MOVIE_KEY, "name"
    )


def studio_presidents(spark: SparkSession, source: Source) -> DataFrame:
    """Return every studio with its president's name, or ``Unknown`` if no executive matches."""
    return get_studios_with_president_name(Catalogue.open(spark, source))


def cast_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every movie with its credit count."""
    cat = Catalogue.open(spark, source)
    return with_child_count(
        cat.movie.select(MOVIE_KEY), get_raw_credits(cat), MOVIE_KEY, "credit_cnt"
    )


def requested_title_years(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each casting request's movie by title alone, reporting it as found, missing or ambiguous (remakes)."""
    cat = Catalogue.open(spark, source)
    titles = cat.starplays_inserts.where(col("title") != "").select("title").distinct()
    return lookup_strict(titles, cat.movie.select(MOVIE_KEY), "title")


def president_networths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each studio's president's net worth via the SQL function ``exec_networth``, which stays registered."""
    cat = Catalogue.open(spark, source)
    register_lookup("exec_networth", cat.movieexec, "certno", "networth")
    presidents = project(
        cat.studio.select("presno").distinct(),
        "presno",
        networth=expr("exec_networth(presno)"),
    )
    return lookup(cat.studio, presidents, "presno").select("name", "networth")
