"""Preview each default or update rule in isolation on all eligible rows of its feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backlot.operators.columns import project
from backlot.operators.constraints import accepted, check_unique
from backlot.operators.joins import lookup
from backlot.operators.later import majority_of_later
from backlot.rules import executives, movies, stars
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize


def _get_new_stars(cat: Catalogue, *columns: str) -> DataFrame:
    return accepted(stars.check_stars(cat, cat.star_inserts)).select(
        "seq", "name", *columns
    )


def get_insertable_movies(cat: Catalogue, column: str) -> DataFrame:
    """Return ``seq``, the movie key and the given column for submitted movies that pass all constraints."""
    validated = check_unique(
        movies.prepare_submitted_movies(cat, cat.movie_inserts), cat.movie, MOVIE_KEY
    )
    return accepted(validated).select("seq", *MOVIE_KEY, column)


def new_star_addresses(
    spark: SparkSession, source: Source, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each new star's address after applying the default."""
    return stars.fill_address(
        _get_new_stars(Catalogue.open(spark, source), "address"), run_time
    )


def new_star_birthdates(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each new star's birthdate after applying the default."""
    return stars.fill_birthdate(
        _get_new_stars(Catalogue.open(spark, source), "birthdate"), seed
    )


def new_star_genders(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each new star's gender after applying the default, with the birthdate used to impute it."""
    cat = Catalogue.open(spark, source)
    with_birthdates = materialize(
        stars.fill_birthdate(_get_new_stars(cat, "birthdate", "gender"), seed)
    )
    return stars.fill_gender(with_birthdates, stars.birth_tallies(cat.moviestar), seed)


def submitted_star_majority_genders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most common gender among existing stars younger than each submitted star, one row per tied gender."""
    cat = Catalogue.open(spark, source)
    majorities = majority_of_later(
        stars.birth_tallies(cat.moviestar),
        "birthdate",
        "gender",
        probes=cat.star_inserts,
    )
    with_majorities = lookup(
        cat.star_inserts.select("seq", "birthdate"), majorities, "birthdate"
    ).fillna(0)
    return project(
        with_majorities, "seq", majority_gender="gender", majority_cnt="majority_cnt"
    )


def submitted_star_younger_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the existing stars who are strictly younger than each submitted star."""
    cat = Catalogue.open(spark, source)
    majorities = majority_of_later(
        stars.birth_tallies(cat.moviestar),
        "birthdate",
        "gender",
        probes=cat.star_inserts,
    )
    counts = project(majorities, "birthdate", younger_cnt="later_cnt").distinct()
    return (
        lookup(cat.star_inserts, counts, "birthdate")
        .select("seq", "birthdate", "younger_cnt")
        .fillna(0)
    )


def new_movie_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each new movie's length after applying the default."""
    cat = Catalogue.open(spark, source)
    return movies.fill_length(
        get_insertable_movies(cat, "length"), movies.average_length(cat.movie)
    )


def new_movie_colors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each new movie's colour flag after applying the default."""
    return movies.fill_color(
        get_insertable_movies(Catalogue.open(spark, source), "incolor")
    )


def new_movie_studios(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each new movie's studio after applying the default."""
    cat = Catalogue.open(spark, source)
    movie_counts = materialize(movies.count_movies_per_studio(cat))
    return movies.fill_studio(
        materialize(get_insertable_movies(cat, "studioname")), movie_counts, seed
    )


def new_movie_producers(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each new movie's producer after applying the default."""
    cat = Catalogue.open(spark, source)
    return movies.fill_producer(
        get_insertable_movies(cat, "producerno"), movies.build_producer_pool(cat), seed
    )


def updated_exec_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the old, submitted and resulting name of each updated executive."""
    cat = Catalogue.open(spark, source)
    change_images = executives.get_latest_change_images(
        cat, cat.exec_changes
    ).withColumn("sent_name", col("name"))
    return executives.guard_rename(change_images).select(
        "certno", "old_name", "sent_name", "name"
    )


def updated_exec_networths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the old and resulting net worth of each updated executive."""
    cat = Catalogue.open(spark, source)
    change_images = executives.get_latest_change_images(cat, cat.exec_changes)
    with_networths = executives.fill_networth(
        change_images, executives.NetWorthStats.of(cat.movieexec)
    )
    return with_networths.select("certno", "old_networth", "networth")


def updated_exec_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resulting address of each updated executive, tagged if they are also an actor."""
    cat = Catalogue.open(spark, source)
    change_images = executives.get_latest_change_images(cat, cat.exec_changes)
    return executives.tag_actor_address(
        change_images, executives.get_actor_names(cat)
    ).select("certno", "old_name", "address")
