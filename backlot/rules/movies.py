"""Insert rules for movies: enforce unique and foreign key constraints, and fill missing values with defaults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from backlot.functions.draws import random_bits
from backlot.functions.numbers import average_int, rounded_quotient
from backlot.operators.balancing import assign_least_loaded
from backlot.operators.columns import blanks_to_null, named
from backlot.operators.constraints import (
    NO_DATA_FOUND,
    accepted,
    check_not_null,
    check_parent_exists,
    check_unique,
    is_ok,
    flag_violation,
    rejected,
)
from backlot.operators.joins import count_by, flag_matches, semi_join
from backlot.operators.keys import KeySet
from backlot.operators.sampling import SamplingPool
from backlot.session import run_in_parallel
from backlot.sources.catalogue import Catalogue
from backlot.sources.schemas import MOVIE_COLUMNS, MOVIE_KEY
from backlot.sources.scratch import materialize, materialize_with_metrics
from backlot.views import get_producer_keys, get_studio_keys

IN_COLOR = "t"


def count_movies_per_studio(cat: Catalogue) -> DataFrame:
    """Return ``(studioname, load)``, the movie count of each known studio with at least one movie."""
    return semi_join(
        count_by(cat.movie, "studioname", "load"), get_studio_keys(cat), "studioname"
    )


def studio_tie_breaker(seed: int) -> Column:
    """Return a seeded random value to break ties between equally loaded studios. The lowest value is chosen."""
    return random_bits(seed, "least used studio", "studioname")


def producer_loads(cat: Catalogue) -> DataFrame:
    """Return ``(producerno, load)``, the movie count of each known producer with at least one movie."""
    return semi_join(
        count_by(cat.movie, "producerno", "load"), get_producer_keys(cat), "producerno"
    )


def average_length(movies: DataFrame) -> int | None:
    """Return the average of the non-null running times, in whole minutes."""
    return movies.agg(average_int("length")).first()[0]


def studio_tallies(cat: Catalogue, movies: DataFrame) -> DataFrame:
    """Aggregate ``load``, ``length_sum`` and ``length_cnt`` per studio. Unknown studios get a null ``studioname``.

    These are the only movie statistics the defaults depend on, and they are additive across sets of movies.
    """
    agg_exprs = named(
        load=count("*"),
        length_sum=zeroifnull(F.sum("length")),
        length_cnt=count("length"),
    )
    studio_totals = flag_matches(
        movies.groupBy("studioname").agg(*agg_exprs),
        get_studio_keys(cat),
        "studioname",
        "is_known",
    )
    return studio_totals.withColumn(
        "studioname", when(col("is_known"), col("studioname"))
    ).drop("is_known")


def get_referenced_producers(cat: Catalogue, producer_keys: DataFrame) -> DataFrame:
    """Return the executives listed in the single-column ``producer_keys``, the only rows the foreign key check needs."""
    return KeySet.of(producer_keys.toDF("certno"), "certno").found_in(cat.movieexec)


def build_producer_pool(cat: Catalogue) -> SamplingPool:
    """Build a sampling pool of all executives for assigning producers."""
    return SamplingPool.of(get_producer_keys(cat), "producerno")


@dataclass(frozen=True)
class MovieStatistics:
    """Statistics for a snapshot of the movies: average running time and the ``load`` of each known studio with movies."""

    length: int | None
    loads: DataFrame
    has_studio: bool

    @staticmethod
    def of(studio_totals: DataFrame) -> MovieStatistics:
        """Compute the statistics from the output of `studio_tallies`."""
        is_used = isnotnull("studioname") & (col("load") > 0)
        avg_length = rounded_quotient(F.sum("length_sum"), F.sum("length_cnt"))
        studio_totals, metrics = materialize_with_metrics(
            studio_totals, length=avg_length, used=count_if(is_used)
        )
        loads = studio_totals.where(is_used).select("studioname", "load")
        return MovieStatistics(metrics["length"], loads, metrics["used"] > 0)


@dataclass(frozen=True)
class MovieDefaults:
    """Defaults for new movies: the `MovieStatistics` of a catalogue snapshot and a sampling pool of its executives."""

    length: int | None
    producers: SamplingPool
    loads: DataFrame
    has_studio: bool

    @classmethod
    def of(
        cls,
        cat: Catalogue,
        producer_pool: SamplingPool | None = None,
        studio_totals: DataFrame | None = None,
    ) -> MovieDefaults:
        """Compute the defaults. Pass a precomputed ``producer_pool`` or ``studio_totals`` to avoid a table scan."""
        stats, pool = run_in_parallel(
            cat.spark,
            lambda: MovieStatistics.of(
                studio_tallies(cat, cat.movie)
                if studio_totals is None
                else studio_totals
            ),
            lambda: producer_pool or build_producer_pool(cat),
        )
        return cls(stats.length, pool, stats.loads, stats.has_studio)


def fill_length(movies: DataFrame, avg_length: int | None) -> DataFrame:
    """Fill null running times with the given average."""
    return movies.withColumn("length", coalesce("length", lit(avg_length).cast("int")))


def fill_color(movies: DataFrame) -> DataFrame:
    """Fill null ``incolor`` values with ``IN_COLOR``."""
    return movies.fillna({"incolor": IN_COLOR})


def fill_producer(
    movies: DataFrame, producer_pool: SamplingPool, seed: int
) -> DataFrame:
    """Fill null producers with a uniformly sampled executive. Only movies without a producer are joined to the pool."""
    missing_df = movies.where(isnull("producerno")).drop("producerno")
    return movies.where(isnotnull("producerno")).unionByName(
        producer_pool.pick(missing_df, random_bits(seed, "producer", *MOVIE_KEY))
    )


def fill_studio(movies: DataFrame, loads: DataFrame, seed: int) -> DataFrame:
    """Assign each movie without a studio, in ``seq`` order, to the currently least loaded studio that has any movies.

    New movies that already specify a studio are added to the loads first.
    """
    with_studio = movies.where(col("studioname").isNotNull())
    without_studio = movies.where(col("studioname").isNull())
    all_loads = loads.unionByName(
        with_studio.select("studioname", lit(1).alias("load"))
    )
    all_loads = all_loads.groupBy("studioname").agg(F.sum("load").alias("load"))
    assigned_df = assign_least_loaded(
        without_studio.drop("studioname"), ["seq"], all_loads, "studioname", seed
    )
    return with_studio.unionByName(assigned_df.select(movies.columns))


def fill_movies(movies: DataFrame, defaults: MovieDefaults, seed: int) -> DataFrame:
    """Fill missing running time, colour, studio and producer. A value stays null if no default is available."""
    movies = fill_studio(
        fill_color(fill_length(movies, defaults.length)), defaults.loads, seed
    )
    return fill_producer(movies, defaults.producers, seed)


def check_movie_values(cat: Catalogue, movies: DataFrame) -> DataFrame:
    """Flag NOT_NULL for a null key column and FK_PARENT for an unknown studio or producer."""
    movies = check_parent_exists(
        check_not_null(movies, MOVIE_KEY), get_studio_keys(cat), "studioname"
    )
    return check_parent_exists(movies, get_producer_keys(cat), "producerno")


def prepare_submitted_movies(cat: Catalogue, batch: DataFrame) -> DataFrame:
    """Convert blanks to null in a batch of typed movie rows and validate them with `check_movie_values`."""
    return check_movie_values(cat, blanks_to_null(batch.select("seq", *MOVIE_COLUMNS)))


def check_new_movies(
    cat: Catalogue, movies: DataFrame, defaults: MovieDefaults
) -> DataFrame:
    """Apply the insert checks: NO_DATA_FOUND if a required default is unavailable, and UNIQUE for a duplicate key."""

    def run_checks(has_default_studio: bool) -> DataFrame:
        lacks_studio = col("studioname").isNull() & lit(not has_default_studio)
        lacks_producer = col("producerno").isNull() & lit(defaults.producers.size == 0)
        return check_unique(
            flag_violation(movies, lacks_studio | lacks_producer, NO_DATA_FOUND),
            cat.movie,
            MOVIE_KEY,
        )

    # A studio also qualifies as a default if an accepted movie in the same batch references it.
    with_studio_count = count_if(is_ok() & col("studioname").isNotNull())
    checked_df, metrics = materialize_with_metrics(
        run_checks(True), named=with_studio_count
    )
    return (
        checked_df
        if defaults.has_studio or metrics["named"]
        else materialize(run_checks(False))
    )


def process_movie_inserts(
    cat: Catalogue, movies: DataFrame, defaults: MovieDefaults, seed: int
) -> DataFrame:
    """Return the insert outcome of movies validated by `check_movie_values`, filling defaults in accepted rows only."""
    checked_df = check_new_movies(cat, movies, defaults).select(
        "seq", "status", *MOVIE_COLUMNS
    )
    return materialize(
        fill_movies(accepted(checked_df), defaults, seed).unionByName(
            rejected(checked_df)
        )
    )
