"""Streaming inserts of stars, movies and casting requests. Each batch sees the previous batch's committed state.

A batch reads only the stored rows matching its keys. Default values come from incrementally maintained aggregates.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from backlot.operators.columns import named, project
from backlot.operators.constraints import accepted
from backlot.operators.joins import count_by, flag_matches, anti_join
from backlot.operators.keys import KeySet
from backlot.rules.casting import (
    CASTING_TABLES,
    MovieMaker,
    StarMaker,
    busiest_producer,
    review_casting,
    youngest_star,
)
from backlot.rules.movies import (
    MovieDefaults,
    MovieStatistics,
    process_movie_inserts,
    get_referenced_producers,
    build_producer_pool,
    studio_tallies,
    prepare_submitted_movies,
)
from backlot.rules.stars import process_star_inserts, birth_tallies
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import Tables, resolve_output_dir
from backlot.streaming.feeds import STORED_FEED, Feed, get_overlapping_log_entries
from backlot.streaming.live_tables import LiveTables
from backlot.views import get_raw_credits

BIRTH_TALLY_GROUP_KEYS = {"birth_tallies": ["birthdate", "gender"]}
STUDIO_TALLY_GROUP_KEYS = {"studio_tallies": ["studioname"]}


def _empty_outcome_log(df: DataFrame) -> DataFrame:
    """Return an empty outcome log with the columns of ``df`` plus ``seq`` and ``status``."""
    return project(
        df.where(lit(False)),
        "*",
        seq=lit(None).cast("long"),
        status=lit(None).cast("string"),
    )


def stream_star_inserts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert new stars, enforcing unique names and filling missing values, and return the accepted rows.

    Maintains a copy of ``moviestar`` and the ``outcomes`` of all submissions. Batches must arrive in ``seq`` order.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    stars = cat.moviestar
    initial_tables = {
        "moviestar": stars,
        "birth_tallies": birth_tallies(stars),
        "outcomes": _empty_outcome_log(stars),
    }
    live = LiveTables.start(spark, root, initial_tables, sums=BIRTH_TALLY_GROUP_KEYS)

    def compute_changes(batch: DataFrame) -> Tables:
        batch_cat = cat.replace(
            moviestar=live.read("moviestar", KeySet.of(batch, "name"))
        )
        outcomes = process_star_inserts(
            batch_cat, batch, seed, run_time, live.read("birth_tallies")
        )
        new_stars = accepted(outcomes)
        return {
            "moviestar": new_stars,
            "birth_tallies": birth_tallies(new_stars),
            "outcomes": outcomes,
        }

    live.follow(feed.read(cat, "star_inserts", root), feed, compute_changes)
    return accepted(live.read("outcomes")).select(
        "name", "seq", "address", "gender", "birthdate"
    )


def stream_movie_inserts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Insert new movies, enforcing unique keys and balancing them across studios, and return the accepted rows.

    Maintains a copy of ``movie`` and the ``outcomes`` of all submissions. Batches must arrive in ``seq`` order.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    initial_tables = {
        "movie": cat.movie,
        "studio_tallies": studio_tallies(cat, cat.movie),
        "outcomes": _empty_outcome_log(cat.movie),
    }
    live = LiveTables.start(spark, root, initial_tables, sums=STUDIO_TALLY_GROUP_KEYS)
    producer_pool = build_producer_pool(cat)

    def compute_changes(batch: DataFrame) -> Tables:
        movie, movieexec, defaults = run_in_parallel(
            spark,
            lambda: live.read("movie", KeySet.of(batch, MOVIE_KEY)),
            lambda: get_referenced_producers(cat, batch.select("producerno")),
            lambda: MovieDefaults.of(cat, producer_pool, live.read("studio_tallies")),
        )
        batch_cat = cat.replace(movie=movie, movieexec=movieexec)
        outcomes = process_movie_inserts(
            batch_cat, prepare_submitted_movies(batch_cat, batch), defaults, seed
        )
        new_movies = accepted(outcomes)
        return {
            "movie": new_movies,
            "studio_tallies": studio_tallies(cat, new_movies),
            "outcomes": outcomes,
        }

    live.follow(feed.read(cat, "movie_inserts", root), feed, compute_changes)
    return accepted(live.read("outcomes")).select(
        *MOVIE_KEY, "seq", "length", "incolor", "studioname", "producerno"
    )


def stream_starplays(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert a credit for each casting request exactly once, creating missing movies and stars.

    Maintains copies of ``movie``, ``moviestar`` and ``starsin`` and the ``outcomes`` of all requests, which may be
    out of order, late or duplicated. Returns one row per movie with new credits: whether it was created, the number
    of credits added, its current cast size, and how many of the added stars are new.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)

    def add_derived_tables(tables: Tables, outcomes: DataFrame) -> Tables:
        return {
            **tables,
            "studio_tallies": studio_tallies(cat, tables["movie"]),
            "birth_tallies": birth_tallies(tables["moviestar"]),
            "youngest_stars": youngest_star(tables["moviestar"], seed),
            "outcomes": outcomes,
        }

    initial_tables = add_derived_tables(
        cat.tables(CASTING_TABLES), _empty_outcome_log(get_raw_credits(cat))
    )
    live = LiveTables.start(
        spark,
        root,
        initial_tables,
        sums=BIRTH_TALLY_GROUP_KEYS | STUDIO_TALLY_GROUP_KEYS,
    )
    # Computed once: the producer with the most movies is assigned every new movie, so the result never changes.
    top_producer = busiest_producer(cat, seed).first()

    def compute_changes(batch: DataFrame) -> Tables:
        new_requests = materialize(
            anti_join(
                batch, get_overlapping_log_entries(live.read("outcomes"), batch), "seq"
            )
        )
        movie_keys, star_keys, movie_stats = run_in_parallel(
            spark,
            *[partial(KeySet.of, new_requests, key) for key in (MOVIE_KEY, "name")],
            lambda: MovieStatistics.of(live.read("studio_tallies")),
        )
        batch_cat = cat.replace(
            movie=live.read("movie", movie_keys),
            moviestar=live.read("moviestar", star_keys),
        )
        star_maker = StarMaker(
            youngest_star(live.read("youngest_stars"), seed),
            live.read("birth_tallies"),
            seed,
            run_time,
        )
        casting_result = review_casting(
            batch_cat,
            new_requests,
            MovieMaker(movie_stats, top_producer, seed),
            star_maker,
        )
        return add_derived_tables(casting_result.additions(), casting_result.outcomes)

    live.follow(feed.read(cat, "starplays_inserts", root), feed, compute_changes)
    new_credits = flag_matches(
        accepted(live.read("outcomes")), cat.moviestar, "name", "was_star"
    )
    movie_summary = new_credits.groupBy(MOVIE_KEY).agg(
        *named(
            added_cnt=count("*"),
            new_star_cnt=count_distinct(when(~col("was_star"), col("name"))),
        )
    )
    cast_sizes = count_by(
        get_raw_credits(cat.replace(starsin=live.read("starsin"))),
        MOVIE_KEY,
        "cast_cnt",
    )
    movie_summary = flag_matches(
        movie_summary.join(cast_sizes, MOVIE_KEY), cat.movie, MOVIE_KEY, "was_stored"
    )
    return movie_summary.select(
        *MOVIE_KEY,
        (~col("was_stored")).alias("created"),
        "added_cnt",
        "cast_cnt",
        "new_star_cnt",
    )
