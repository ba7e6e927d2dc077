"""Aggregation, ranking, sorting and nesting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc_nulls_first, struct

from backlot.operators.columns import named, project
from backlot.operators.nesting import attach_nested_lists, collect_ordered_lists
from backlot.operators.ranking import get_top_row
from backlot.operators.windows import OrderedGroups, mark_runs, position
from backlot.rules.casting import busiest_producer, youngest_star
from backlot.rules.movies import (
    producer_loads,
    count_movies_per_studio,
    studio_tie_breaker,
)
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY


def running_time_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the count, sum, average and maximum of the non-null running times."""
    aggregates = named(
        known=count("length"),
        total=F.sum("length"),
        average=avg("length"),
        longest=F.max("length"),
    )
    return Catalogue.open(spark, source).movie.agg(*aggregates)


def prolific_producers(
    spark: SparkSession, source: Source, *, at_least: int = 2
) -> DataFrame:
    """Return executives who produced ``at_least`` movies or more, with their movie counts."""
    counts = project(
        producer_loads(Catalogue.open(spark, source)), "producerno", movie_cnt="load"
    )
    return counts.where(col("movie_cnt") >= at_least)


def pick_busiest_producer(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the executive who produced the most movies, breaking ties randomly."""
    return busiest_producer(Catalogue.open(spark, source), seed).withColumnRenamed(
        "load", "movie_cnt"
    )


def pick_least_used_studio(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the studio with the lowest non-zero movie count, breaking ties randomly."""
    studio_counts = count_movies_per_studio(Catalogue.open(spark, source))
    return get_top_row(
        studio_counts, asc("load"), studio_tie_breaker(seed)
    ).withColumnRenamed("load", "movie_cnt")


def pick_youngest_star(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the star with the latest birthdate, breaking ties randomly."""
    return youngest_star(Catalogue.open(spark, source).moviestar, seed)


def stars_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return all stars sorted by birthdate descending (nulls first), then by name."""
    return Catalogue.open(spark, source).moviestar.orderBy(
        desc_nulls_first("birthdate"), "name"
    )


def _group_movies_by_studio(cat: Catalogue) -> OrderedGroups:
    movies = cat.movie.dropna(subset="studioname").select(
        "studioname", *MOVIE_KEY, "producerno"
    )
    return OrderedGroups.of(movies, "studioname", ["year", "title"])


def production_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign 1-based row numbers to movies, partitioned by studio name and ordered by year and title."""
    numbered = (
        _group_movies_by_studio(Catalogue.open(spark, source)).add(n=position()).rows
    )
    return numbered.select("studioname", "n", *MOVIE_KEY)


def producer_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start position and length of each run of consecutive movies with the same producer, per studio."""
    marked = mark_runs(
        _group_movies_by_studio(Catalogue.open(spark, source)), "producerno"
    )
    return project(
        marked.dropna(subset="span"),
        "studioname",
        start_pos="pos",
        producerno="producerno",
        span="span",
    )


def studios_by_president(spark: SparkSession, source: Source) -> DataFrame:
    """Collect a sorted array of studio names for each ``presno``."""
    return collect_ordered_lists(
        Catalogue.open(spark, source).studio, "presno", "studios", col("name"), ["name"]
    )


def producer_catalogues(spark: SparkSession, source: Source) -> DataFrame:
    """Return every executive with an array of the movies they produced, sorted by year and title."""
    cat = Catalogue.open(spark, source)
    produced = cat.movie.withColumnRenamed("producerno", "certno")
    movie_lists = collect_ordered_lists(
        produced, "certno", "movies", struct(*MOVIE_KEY), ["year", "title"]
    )
    return attach_nested_lists(
        cat.movieexec.select("certno", "name"), "certno", movie_lists
    )
