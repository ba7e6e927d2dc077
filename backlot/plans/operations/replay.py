"""Replay the feeds with the semantics of a database that applies the rules row by row."""

from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from backlot.functions.text import as_json, pack_movie_key
from backlot.operators.balancing import assign_in_turn
from backlot.operators.changes import append_rows, update_by_key
from backlot.operators.columns import project
from backlot.operators.constraints import (
    NO_DATA_FOUND,
    OK,
    accepted,
    check_found,
    flag_violation,
    rejected,
)
from backlot.operators.joins import lookup
from backlot.rules import executives, movies, stars
from backlot.rules.casting import admit_casting
from backlot.rules.sequential import (
    fill_genders_sequentially,
    fill_lengths_sequentially,
    apply_update_rules_sequentially,
)
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import CATALOGUE_TABLES, EXEC_COLUMNS, SCHEMAS
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import publish_version


def _record_key(table: str) -> Column:
    keys = {
        "movie": pack_movie_key(),
        "starsin": pack_movie_key("movietitle", "movieyear"),
        "movieexec": col("certno"),
    }
    return keys.get(table, col("name")).cast("string")


def _build_log_entries(feed: str, table: str, df: DataFrame) -> DataFrame:
    return project(
        df,
        feed=lit(feed),
        seq="seq",
        table_name=lit(table),
        status=col("status") if "status" in df.columns else lit(OK),
        record_key=_record_key(table),
        record=as_json(SCHEMAS[table].names),
    )


class _ReplayResult(NamedTuple):
    """The tables modified by a feed and the corresponding change log entries."""

    tables: dict[str, DataFrame]
    entries: list[DataFrame]


def _replay_stars(cat: Catalogue, seed: int, run_time: datetime) -> _ReplayResult:
    validated = materialize(stars.check_stars(cat, cat.star_inserts))
    with_birthdates = stars.fill_birthdate(
        stars.fill_address(accepted(validated), run_time), seed
    )
    new_stars = materialize(
        fill_genders_sequentially(
            with_birthdates, cat.moviestar, seed, follow_youngest=False
        )
    )
    log_entries = [
        _build_log_entries(
            "star_inserts", "moviestar", new_stars.unionByName(rejected(validated))
        )
    ]
    return _ReplayResult(
        {"moviestar": append_rows(cat.moviestar, new_stars)}, log_entries
    )


def _replay_movies(cat: Catalogue, seed: int) -> _ReplayResult:
    defaults = movies.MovieDefaults.of(cat)
    submitted = movies.prepare_submitted_movies(cat, cat.movie_inserts)
    if not defaults.has_studio:
        # There is no default studio until a movie with an explicit studio has been accepted.
        validated_with_studio = movies.check_new_movies(
            cat, submitted.dropna(subset="studioname"), defaults
        )
        first_studio_seq = lit(
            accepted(validated_with_studio).agg(F.min("seq")).first()[0]
        )
        lacks_default_studio = isnull("studioname") & ~(
            col("seq") > first_studio_seq
        ).eqNullSafe(True)
        submitted = flag_violation(submitted, lacks_default_studio, NO_DATA_FOUND)
    validated = movies.check_new_movies(cat, submitted, defaults)
    with_lengths, studio_assignments = run_in_parallel(
        cat.spark,
        lambda: fill_lengths_sequentially(
            accepted(validated).drop("studioname"), cat.movie
        ),
        lambda: assign_in_turn(
            accepted(validated).select("seq", "studioname"),
            defaults.loads,
            "studioname",
            seed,
        ),
    )
    new_movies = materialize(
        movies.fill_producer(
            movies.fill_color(with_lengths), defaults.producers, seed
        ).join(studio_assignments, "seq")
    )
    log_entries = [
        _build_log_entries(
            "movie_inserts", "movie", new_movies.unionByName(rejected(validated))
        )
    ]
    return _ReplayResult({"movie": append_rows(cat.movie, new_movies)}, log_entries)


def _replay_casting(cat: Catalogue, seed: int, run_time: datetime) -> _ReplayResult:
    """Replay the casting requests, reusing the batch rule for movies.

    The batch rule is exact here because a new movie changes neither the average length nor the top producer.
    """
    casting = admit_casting(cat, cat.starplays_inserts, seed, run_time)
    stars_without_gender = casting.new_stars.withColumns(
        {"seq": col("first_seq"), "gender": lit(None).cast("string")}
    )
    credits = casting.outcomes.withColumnsRenamed(
        {"title": "movietitle", "year": "movieyear", "name": "starname"}
    )
    inserts = {
        "movie": casting.new_movies.withColumnRenamed("first_seq", "seq"),
        "moviestar": materialize(
            fill_genders_sequentially(
                stars_without_gender, cat.moviestar, seed, follow_youngest=True
            )
        ),
        "starsin": accepted(credits),
    }
    log_entries = [
        _build_log_entries("starplays_inserts", table, df)
        for table, df in (inserts | {"starsin": credits}).items()
    ]
    return _ReplayResult(
        {table: append_rows(cat.table(table), df) for table, df in inserts.items()},
        log_entries,
    )


def _replay_updates(cat: Catalogue, seed: int) -> _ReplayResult:
    requests = executives.get_changes_by_op(
        cat.exec_changes, executives.UPDATE, *EXEC_COLUMNS
    )
    requests = materialize(check_found(requests, cat.movieexec, "certno"))
    updates = materialize(
        apply_update_rules_sequentially(cat, accepted(requests), seed)
    )
    promotions = updates.where("promoted")
    president_changes = project(promotions, "seq", name="studioname", presno="certno")
    tables = {
        "movieexec": update_by_key(
            cat.movieexec, updates, "certno", executives.EXEC_VALUE_COLUMNS
        ).drop("seq"),
        "studio": executives.update_studio_presidents(cat.studio, promotions).drop(
            "seq"
        ),
    }
    log_entries = [
        _build_log_entries("exec_changes", "movieexec", updates),
        _build_log_entries("exec_changes", "movieexec", rejected(requests)),
        _build_log_entries(
            "exec_changes",
            "studio",
            lookup(president_changes, cat.studio.drop("presno"), "name", "inner"),
        ),
    ]
    return _ReplayResult(tables, log_entries)


def replay_changes_row_by_row(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Replay new stars, new movies, casting requests and executive updates so each row sees all earlier changes.

    The batch jobs compute the average length, majority gender, maximum and average net worth and roles from the
    pre-batch state, and count all of the batch's explicit studios up front. Here these values are updated after every
    row, so the result can be reconciled with a database that processed each feed in order, one row at a time. Only
    random values and tie-breaks cannot be reconciled. Raises and hires trigger no rules and are not replayed.

    Publishes the five catalogue tables and ``change_log``. Returns the log, which has one row per request and target
    table, whether the write was accepted or rejected, with the ``status`` and the ``record`` as JSON.
    """
    cat, log_entries = Catalogue.open(spark, source), []
    # The two feeds in each stage cannot affect each other's outcome, so they run in parallel.
    stages = [
        (partial(_replay_stars, run_time=run_time), _replay_movies),
        (partial(_replay_casting, run_time=run_time), _replay_updates),
    ]
    for stage in stages:
        for result in run_in_parallel(
            spark, *[partial(replay, cat, seed) for replay in stage]
        ):
            cat, log_entries = (
                cat.replace(**result.tables),
                log_entries + result.entries,
            )
    tables = cat.tables(CATALOGUE_TABLES) | {
        "change_log": reduce(DataFrame.unionByName, log_entries)
    }
    return publish_version(spark, tables, output_dir).read("change_log")
