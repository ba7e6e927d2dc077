"""Backfill existing catalogue records with the insert defaults, and report the statistics they are derived from."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from backlot.operators.balancing import assign_least_loaded
from backlot.operators.columns import project
from backlot.operators.joins import lookup
from backlot.operators.later import majority_of_later
from backlot.operators.ranking import filter_to_extreme
from backlot.rules.casting import producer_tie_breaker, star_tie_breaker
from backlot.rules.movies import (
    average_length,
    fill_color,
    fill_length,
    fill_producer,
    producer_loads,
    build_producer_pool,
    count_movies_per_studio,
    studio_tie_breaker,
)
from backlot.rules.stars import birth_tallies, fill_stars
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import publish_version


def backfill_movies(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill missing running times, colour flags and producers; publish and return ``movie`` with filled values flagged."""
    catalogue = Catalogue.open(spark, source)
    avg_length, producer_pool = run_in_parallel(
        spark,
        lambda: average_length(catalogue.movie),
        lambda: build_producer_pool(catalogue),
    )
    flag_to_column = {
        "length_filled": "length",
        "incolor_filled": "incolor",
        "producer_filled": "producerno",
    }
    movies_df = catalogue.movie.withColumns(
        {flag: isnull(column) for flag, column in flag_to_column.items()}
    )
    movies_df = fill_producer(
        fill_color(fill_length(movies_df, avg_length)), producer_pool, seed
    )
    movies_df = movies_df.withColumns(
        {flag: col(flag) & isnotnull(column) for flag, column in flag_to_column.items()}
    )
    return publish_version(spark, {"movie": movies_df}, output_dir).read("movie")


def backfill_stars(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fill missing addresses, birthdates and genders; publish and return ``moviestar`` with each row's prior null count."""
    stars_df = Catalogue.open(spark, source).moviestar
    missing_cnt = sum(
        isnull(column).cast("int") for column in ("address", "gender", "birthdate")
    )
    filled_df = fill_stars(
        stars_df.withColumn("missing_cnt", missing_cnt),
        birth_tallies(stars_df),
        seed,
        run_time,
    )
    return publish_version(spark, {"moviestar": filled_df}, output_dir).read(
        "moviestar"
    )


def balance_studio_assignment(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each movie without a studio, oldest first, to the studio with the lowest non-zero movie count so far."""
    catalogue = Catalogue.open(spark, source)
    unassigned_df = catalogue.movie.where(isnull("studioname")).select(MOVIE_KEY)
    studio_loads_df = materialize(count_movies_per_studio(catalogue))
    assigned_df = assign_least_loaded(
        unassigned_df, ["year", "title"], studio_loads_df, "studioname", seed
    )
    return assigned_df.select(*MOVIE_KEY, "turn", "studioname", "load_before")


def younger_star_majority(spark: SparkSession, source: Source) -> DataFrame:
    """For each star, return the count of strictly younger stars and their most common gender, one row per tied gender."""
    stars_df = Catalogue.open(spark, source).moviestar
    majorities_df = majority_of_later(birth_tallies(stars_df), "birthdate", "gender")
    return project(
        lookup(stars_df.select("name", "birthdate"), majorities_df, "birthdate").fillna(
            0
        ),
        "name",
        younger_cnt="later_cnt",
        majority_gender="gender",
        majority_cnt="majority_cnt",
    )


def _format_candidates(
    df: DataFrame, rule: str, key: str, tie_breaker: Column, **extra_columns: str
) -> DataFrame:
    null_defaults = {
        "movie_cnt": lit(None).cast("long"),
        "gender": lit(None).cast("string"),
    }
    return project(
        df,
        rule=lit(rule),
        candidate=col(key).cast("string"),
        **(null_defaults | extra_columns),
        lot=tie_breaker,
    )


def default_candidates(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the candidates for default values: the busiest producer, the least-used studio and the youngest star.

    All tied candidates are listed, and one per rule is randomly flagged as ``picked``.
    """
    catalogue = Catalogue.open(spark, source)
    busiest_producers_df = filter_to_extreme(producer_loads(catalogue), "load", F.max)
    least_used_studios_df = filter_to_extreme(
        count_movies_per_studio(catalogue), "load", F.min
    )
    youngest_stars_df = filter_to_extreme(catalogue.moviestar, "birthdate", F.max)
    rule_dfs = [
        _format_candidates(
            busiest_producers_df,
            "busiest_producer",
            "producerno",
            producer_tie_breaker(seed),
            movie_cnt="load",
        ),
        _format_candidates(
            least_used_studios_df,
            "least_used_studio",
            "studioname",
            studio_tie_breaker(seed),
            movie_cnt="load",
        ),
        _format_candidates(
            youngest_stars_df,
            "youngest_star",
            "name",
            star_tie_breaker(seed),
            gender="gender",
        ),
    ]
    candidates_df = materialize(reduce(DataFrame.unionByName, rule_dfs))
    selected_df = candidates_df.groupBy("rule").agg(
        F.min(struct("lot", "candidate"))["candidate"].alias("winner")
    )
    is_selected = col("candidate") == col("winner")
    return project(
        lookup(candidates_df, selected_df, "rule"),
        "rule",
        "candidate",
        "movie_cnt",
        "gender",
        picked=is_selected,
    )
