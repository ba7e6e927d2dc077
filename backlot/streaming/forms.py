"""Streaming jobs that process submissions from the movie editing form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    window,
)

from backlot.operators.columns import named, project
from backlot.operators.constraints import accepted
from backlot.operators.joins import semi_join
from backlot.operators.keys import KeySet
from backlot.rules.forms import (
    DELETE,
    EDITABLE,
    INSERT,
    UPDATE,
    delete_requests,
    form_action,
    has_malformed_number,
    review_in_order,
    typed_forms,
)
from backlot.rules.movies import (
    IN_COLOR,
    MovieDefaults,
    fill_movies,
    get_referenced_producers,
    build_producer_pool,
    studio_tallies,
)
from backlot.session import run_in_parallel, with_settings
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import empty_table
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize, write_counted
from backlot.sources.snapshots import Tables, resolve_output_dir
from backlot.streaming.feeds import STORED_FEED, Feed
from backlot.streaming.inserts import STUDIO_TALLY_GROUP_KEYS
from backlot.streaming.live_tables import DELETED_COLUMN, LiveTables
from backlot.views import get_raw_credits

# The hourly aggregation state is small, and each partition writes a state store file per micro-batch.
STATE_PARTITIONS = "4"

_OUTCOMES_SCHEMA = "seq bigint, action string, pos int, movie_key string, status string, title string, year int"
_ACTIVITY_SCHEMA = "hour_start timestamp, action string, form_cnt bigint, key_cnt bigint, malformed_cnt bigint"


def _change_order() -> Column:
    """Return the sort key for a movie's applied changes. Within a single form, deletes sort first."""
    return struct("seq", (col("action") != DELETE).alias("leaves_present"))


def _build_after_images(applied_changes: DataFrame, movie: DataFrame) -> DataFrame:
    """Return the final state of each movie changed by the batch."""
    latest_changes = applied_changes.groupBy(MOVIE_KEY).agg(
        max_by(struct("action", *EDITABLE), _change_order()).alias("last"),
        bool_or(col("action") == INSERT).alias("was_inserted"),
    )
    return project(
        latest_changes.join(movie.select(*MOVIE_KEY, "incolor"), MOVIE_KEY, "left"),
        *MOVIE_KEY,
        "last.*",
        (col("last.action") == DELETE).alias(DELETED_COLUMN),
        incolor=when(col("was_inserted"), IN_COLOR).otherwise(col("incolor")),
    )


def _compute_count_deltas(cat: Catalogue, after_images: DataFrame) -> DataFrame:
    """Return per-studio deltas: the changed movies' new aggregates unioned with their negated old aggregates."""
    old_totals = studio_tallies(cat, semi_join(cat.movie, after_images, MOVIE_KEY))
    retractions = old_totals.withColumns(
        {name: -col(name) for name in old_totals.columns if name != "studioname"}
    )
    return studio_tallies(cat, after_images.where(~col(DELETED_COLUMN))).unionByName(
        retractions
    )


def stream_movie_forms(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply deletes, inserts and updates in strict submission order. Batches must arrive in ``seq`` order.

    Maintains a copy of ``movie`` and the ``outcomes`` of all requests. Returns one row per changed movie: whether it
    currently exists, its insert, update and delete counts, and the ``seq`` of its last change.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    studio_totals = studio_tallies(cat, cat.movie)
    initial_tables = {
        "movie": cat.movie,
        "studio_tallies": studio_totals,
        "outcomes": empty_table(spark, _OUTCOMES_SCHEMA),
    }
    live, producer_pool, (credited_movies, _) = run_in_parallel(
        spark,
        lambda: LiveTables.start(
            spark,
            root,
            initial_tables,
            keys={"movie": MOVIE_KEY},
            sums=STUDIO_TALLY_GROUP_KEYS,
        ),
        lambda: build_producer_pool(cat),
        lambda: write_counted(get_raw_credits(cat).select(MOVIE_KEY).distinct()),
    )

    def compute_changes(batch: DataFrame) -> Tables:
        requests = typed_forms(batch, INSERT, UPDATE).unionByName(
            delete_requests(batch), allowMissingColumns=True
        )
        movie_keys, movieexec, defaults = run_in_parallel(
            spark,
            lambda: KeySet.of(requests, MOVIE_KEY),
            lambda: get_referenced_producers(cat, batch.select("pno")),
            lambda: MovieDefaults.of(cat, producer_pool, live.read("studio_tallies")),
        )
        batch_cat = cat.replace(
            movie=materialize(live.read("movie", movie_keys)), movieexec=movieexec
        )
        outcomes = materialize(
            review_in_order(batch_cat, batch, movie_keys.found_in(credited_movies))
        )
        applied_changes = accepted(outcomes)
        is_insert = col("action") == INSERT
        applied_changes = fill_movies(
            applied_changes.where(is_insert), defaults, seed
        ).unionByName(applied_changes.where(~is_insert))
        after_images = materialize(
            _build_after_images(applied_changes, batch_cat.movie)
        )
        return {
            "movie": after_images,
            "studio_tallies": _compute_count_deltas(batch_cat, after_images),
            "outcomes": outcomes,
        }

    live.follow(feed.read(cat, "movie_forms", root), feed, compute_changes)
    last_change = F.max(_change_order())
    action_counts = {
        f"{action}_cnt": count_if(col("action") == action)
        for action in (INSERT, UPDATE, DELETE)
    }
    changes_by_movie = accepted(live.read("outcomes")).groupBy(MOVIE_KEY)
    return changes_by_movie.agg(
        *named(
            present=last_change["leaves_present"],
            **action_counts,
            last_seq=last_change["seq"],
        )
    )


def stream_form_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
) -> DataFrame:
    """Maintain and return ``activity``: counts of forms, delete keys and malformed numbers per UTC hour and action.

    There is no watermark, so arbitrarily late forms still update their window. State grows by at most five rows
    per hour, regardless of input volume.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    initial_tables = {"activity": empty_table(spark, _ACTIVITY_SCHEMA)}
    live = LiveTables.start(
        spark, root, initial_tables, keys={"activity": ["hour_start", "action"]}
    )
    hourly_counts = (
        feed.read(
            cat,
            "movie_forms",
            root,
            with_settings(spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}),
        )
        .groupBy(window("submitted_at", "1 hour"), form_action().alias("action"))
        .agg(
            *named(
                form_cnt=count("*"),
                key_cnt=coalesce(F.sum(array_size("mv")), lit(0)),
                malformed_cnt=count_if(has_malformed_number()),
            )
        )
        .withColumn("hour_start", col("window.start"))
    )
    live.follow(
        hourly_counts,
        feed,
        lambda updated_counts: {"activity": materialize(updated_counts)},
        mode="update",
    )
    return live.read("activity")
