"""Catalogue views shared across jobs. Key columns are aliased to match the foreign keys that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date

from backlot.operators.columns import project
from backlot.operators.joins import filter_valid_references, lookup, lookup_or_default
from backlot.operators.partitioning import spread
from backlot.sources.catalogue import Catalogue
from backlot.sources.schemas import MOVIE_KEY

# Placeholder name for an executive whose key is null or not found in the catalogue.
UNKNOWN = "Unknown"


def get_raw_credits(cat: Catalogue) -> DataFrame:
    """Return all credits as ``(title, year, name)``, including duplicates, nulls and orphaned keys."""
    return project(cat.starsin, title="movietitle", year="movieyear", name="starname")


def to_starsin_columns(credits_df: DataFrame) -> DataFrame:
    """Select ``(title, year, name)`` and rename them to match the ``starsin`` schema."""
    return project(credits_df, movietitle="title", movieyear="year", starname="name")


def join_distinct_credits_to_movies(
    credits_df: DataFrame,
    movies: DataFrame,
    at_most: DataFrame | None = None,
    key: list[str] = MOVIE_KEY,
) -> DataFrame:
    """Deduplicate credits and join them to ``movies``, using a single shuffle on the movie key for both steps.

    ``at_most`` is a table that is cheaper to count than the credits and gives an upper bound on their row count.
    ``key`` lists the movie key columns in the order the join should sort by.
    """
    estimated_rows = (credits_df if at_most is None else at_most).count()
    distinct_credits = spread(credits_df.dropna(), key, estimated_rows).distinct()
    return distinct_credits.join(movies, key)


def get_valid_credits(cat: Catalogue, *movie_columns: str) -> DataFrame:
    """Return the distinct credits whose star and movie both exist, with the requested movie columns."""
    credits_df = filter_valid_references(get_raw_credits(cat), cat.moviestar, "name")
    return join_distinct_credits_to_movies(
        credits_df, cat.movie.select(*MOVIE_KEY, *movie_columns), at_most=cat.starsin
    )


def get_studio_keys(cat: Catalogue) -> DataFrame:
    """Return the valid values for a movie's ``studioname`` foreign key."""
    return project(cat.studio, studioname="name")


def get_producer_keys(cat: Catalogue) -> DataFrame:
    """Return the valid values for a movie's ``producerno`` foreign key."""
    return project(cat.movieexec, producerno="certno")


def get_producer_names(cat: Catalogue) -> DataFrame:
    """Return ``(producerno, producer)`` for every executive."""
    return project(cat.movieexec, producerno="certno", producer="name")


def get_studios_with_known_president(cat: Catalogue) -> DataFrame:
    """Inner join studios to their president's name (``boss``), address (``boss_addr``) and net worth."""
    studios = project(cat.studio, "address", "presno", studioname="name")
    presidents = project(
        cat.movieexec, "networth", presno="certno", boss="name", boss_addr="address"
    )
    return lookup(studios, presidents, "presno", "inner")


def get_studios_with_president_name(cat: Catalogue) -> DataFrame:
    """Return every studio with the name of its ``president``, defaulting to `UNKNOWN`."""
    presidents = project(cat.movieexec, presno="certno", president="name")
    return lookup_or_default(
        cat.studio, presidents, "presno", "president", UNKNOWN
    ).drop("presno")


def get_movies_with_executives(cat: Catalogue) -> DataFrame:
    """Return the movies whose producer, studio and studio president all exist, adding ``producer`` and ``boss``."""
    movies_with_producer = lookup(
        cat.movie, get_producer_names(cat), "producerno", "inner"
    )
    return lookup(
        movies_with_producer,
        get_studios_with_known_president(cat).select("studioname", "boss"),
        "studioname",
        "inner",
    )


def get_cast_sort_order() -> list[Column]:
    """Return the sort keys for a cast: null birthdates first, then youngest to oldest, with ties broken by name."""
    return [-unix_date("birthdate"), col("name")]
