"""Insert stars, movies and casting requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from backlot.operators.changes import append_rows, upsert_by_key
from backlot.operators.columns import project
from backlot.operators.constraints import accepted, is_ok, rejected
from backlot.operators.joins import count_by, flag_matches, lookup
from backlot.rules.casting import MovieMaker, StarMaker, admit_casting, casting_requests
from backlot.rules.movies import (
    MovieDefaults,
    process_movie_inserts,
    prepare_submitted_movies,
)
from backlot.rules.stars import process_star_inserts
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_COLUMNS, MOVIE_KEY
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import publish_version
from backlot.views import get_raw_credits


def insert_stars(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert the submitted stars, filling missing values, and return the outcome of each.

    Publishes ``moviestar`` and the ``rejects``.
    """
    cat = Catalogue.open(spark, source)
    outcomes = process_star_inserts(cat, cat.star_inserts, seed, run_time)
    tables = {
        "moviestar": append_rows(cat.moviestar, accepted(outcomes)),
        "rejects": rejected(outcomes),
    }
    publish_version(spark, tables, output_dir)
    return outcomes


def insert_movies(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Insert the submitted movies, filling missing values, and return the outcome of each.

    Publishes ``movie`` and the ``rejects``.
    """
    cat = Catalogue.open(spark, source)
    outcomes = process_movie_inserts(
        cat,
        prepare_submitted_movies(cat, cat.movie_inserts),
        MovieDefaults.of(cat),
        seed,
    )
    tables = {
        "movie": append_rows(cat.movie, accepted(outcomes)),
        "rejects": rejected(outcomes),
    }
    publish_version(spark, tables, output_dir)
    return outcomes


def upsert_movies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid submission for each movie key, without filling missing values.

    Publishes ``movie`` and the ``rejects``, and returns every movie with the action taken.
    """
    cat = Catalogue.open(spark, source)
    submissions = materialize(prepare_submitted_movies(cat, cat.movie_inserts))
    merged = materialize(upsert_by_key(cat.movie, accepted(submissions), MOVIE_KEY))
    publish_version(
        spark,
        {"movie": merged.select(MOVIE_COLUMNS), "rejects": rejected(submissions)},
        output_dir,
    )
    return merged


def insert_starplays(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert a credit for each valid casting request, creating any missing movies and stars.

    Publishes ``movie``, ``moviestar``, ``starsin`` and the ``rejects``. Returns each request with its status,
    whether it created its movie or star, and the movie's resulting cast size.
    """
    cat = Catalogue.open(spark, source)
    casting = admit_casting(cat, cat.starplays_inserts, seed, run_time)
    tables = {
        name: append_rows(cat.table(name), rows)
        for name, rows in casting.additions().items()
    }
    snapshot = publish_version(
        spark, {**tables, "rejects": rejected(casting.outcomes)}, output_dir
    )

    cast_sizes = count_by(
        get_raw_credits(cat.replace(starsin=snapshot.read("starsin"))),
        MOVIE_KEY,
        "cast_size",
    )
    outcomes = flag_matches(
        casting.outcomes,
        project(casting.new_movies, seq="first_seq"),
        "seq",
        "new_movie",
    )
    outcomes = flag_matches(
        outcomes, project(casting.new_stars, seq="first_seq"), "seq", "new_star"
    )
    return project(
        lookup(outcomes, cast_sizes, MOVIE_KEY),
        *casting.outcomes.columns,
        "new_movie",
        "new_star",
        cast_cnt=when(is_ok(), col("cast_size")),
    )


def create_missing_movies(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the movie records that the casting requests would create."""
    cat = Catalogue.open(spark, source)
    return MovieMaker.of(cat, seed).missing_movies(
        accepted(casting_requests(cat.starplays_inserts)), cat.movie
    )


def create_missing_stars(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the star records that the casting requests would create."""
    cat = Catalogue.open(spark, source)
    requests = accepted(casting_requests(cat.starplays_inserts))
    return StarMaker.of(cat, seed, run_time).missing_stars(requests, cat.moviestar)
