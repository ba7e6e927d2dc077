"""Preview a table after a single type of edit, before any default or update rule is applied."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from backlot.operators.changes import (
    append_rows,
    delete_by_key,
    increment_by_key,
    update_by_key,
)
from backlot.operators.constraints import accepted
from backlot.operators.nesting import append_nested
from backlot.plans.listings.summaries import producer_catalogues
from backlot.plans.previews.defaults import get_insertable_movies
from backlot.rules.casting import casting_requests
from backlot.rules.executives import (
    EXEC_VALUE_COLUMNS,
    UPDATE,
    get_changes_by_op,
    get_raises_after_update,
    build_new_hires,
)
from backlot.rules.forms import review_deletes
from backlot.settings import DEFAULT_RUN_TIME
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import EXEC_COLUMNS, MOVIE_KEY


def movies_with_stubs(spark: SparkSession, source: Source) -> DataFrame:
    """Return all movies plus a stub row (title and year only) for each unknown movie in the casting requests."""
    cat = Catalogue.open(spark, source)
    requested_keys = (
        accepted(casting_requests(cat.starplays_inserts)).select(MOVIE_KEY).distinct()
    )
    return append_rows(
        cat.movie, requested_keys.join(cat.movie, MOVIE_KEY, "left_anti")
    )


def execs_as_submitted(spark: SparkSession, source: Source) -> DataFrame:
    """Return the executives overwritten by their latest update, including nulls, with that update's ``seq``."""
    cat = Catalogue.open(spark, source)
    return update_by_key(
        cat.movieexec,
        get_changes_by_op(cat.exec_changes, UPDATE, *EXEC_COLUMNS),
        "certno",
        EXEC_VALUE_COLUMNS,
    )


def movies_after_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the movies that remain after applying the accepted delete requests."""
    cat = Catalogue.open(spark, source)
    return delete_by_key(
        cat.movie, accepted(review_deletes(cat, cat.movie_forms)), MOVIE_KEY
    )


def execs_after_raises(spark: SparkSession, source: Source) -> DataFrame:
    """Return the executives after their latest update and all later raises, with net worth widened to avoid overflow."""
    cat = Catalogue.open(spark, source)
    updated = execs_as_submitted(spark, cat)
    return increment_by_key(
        updated,
        get_raises_after_update(updated, cat.exec_changes),
        "certno",
        "networth",
    ).select(EXEC_COLUMNS)


def execs_after_hires(
    spark: SparkSession, source: Source, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the existing executives plus the new hires. Only new hires have a ``created_date``."""
    cat = Catalogue.open(spark, source)
    return cat.movieexec.unionByName(
        build_new_hires(cat, cat.exec_changes, run_time).drop("seq"),
        allowMissingColumns=True,
    )


def catalogues_after_inserts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each executive's movie list, appending the new movies that reference them as producer."""
    cat = Catalogue.open(spark, source)
    new_movies = get_insertable_movies(cat, "producerno").withColumnRenamed(
        "producerno", "certno"
    )
    return append_nested(
        producer_catalogues(spark, cat),
        "certno",
        "movies",
        new_movies,
        struct(*MOVIE_KEY),
    )
