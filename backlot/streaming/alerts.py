"""Streaming jobs that monitor newly submitted movies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    when,
)

from backlot.operators.columns import project
from backlot.operators.joins import join_many_to_many
from backlot.plans.search.lookups import match_lookups, get_saved_lookups
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import empty_table
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize, materialize_with_metrics
from backlot.sources.snapshots import Tables, resolve_output_dir
from backlot.streaming.feeds import STORED_FEED, Feed
from backlot.streaming.live_tables import LiveTables

MICROS_PER_SECOND = 1_000_000

_EVENTS_SCHEMA = (
    "is_movie boolean, seq bigint, title string, year int, name string, micros bigint"
)
_PAIRS_SCHEMA = "movie_seq bigint, cast_seq bigint, title string, year int, name string, delay_seconds bigint"


def _has_movie_key() -> Column:
    return (col("title") != "") & isnotnull("year")


def stream_search_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
) -> DataFrame:
    """Append to the ``alerts`` directory whenever a submitted movie matches a saved lookup; return all alerts."""
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    submissions = feed.read(cat, "movie_inserts", root).where(_has_movie_key())
    alerts = match_lookups(submissions, get_saved_lookups(cat)).select(
        "search_id", "seq", *MOVIE_KEY
    )
    alerts_dir = f"{root}/alerts"
    feed.run(alerts.writeStream.format("parquet").option("path", alerts_dir), root)
    return spark.read.schema(alerts.schema).parquet(alerts_dir)


def _join_events_within_window(events: DataFrame, window: int) -> DataFrame:
    """Join submissions to the requests that follow within ``window`` microseconds, where either side ``is_new``.

    The range join is bucketed by window length, so each submission is compared with the requests of only two buckets.
    """
    bucket = call_function(
        "div", col("micros") - pmod("micros", lit(window)), lit(window)
    )
    submissions = project(
        events.where("is_movie"),
        *MOVIE_KEY,
        movie_seq="seq",
        submitted="micros",
        is_new_movie="is_new",
        period=explode(array(bucket, bucket + 1)),
    )
    requests = project(
        events.where("NOT is_movie"),
        *MOVIE_KEY,
        "name",
        "micros",
        "is_new",
        cast_seq="seq",
        period=bucket,
    )
    # New submissions join to both old and new requests; old submissions join only to new ones.
    is_new_values = when(col("is_new_movie"), lit([False, True])).otherwise(lit([True]))
    submissions = submissions.withColumn("is_new", explode(is_new_values))
    joined = join_many_to_many(submissions, requests, [*MOVIE_KEY, "period", "is_new"])
    delay = col("micros") - col("submitted")
    delay_seconds = call_function("div", delay, lit(MICROS_PER_SECOND))
    return joined.where(delay.between(0, window)).withColumn(
        "delay_seconds", delay_seconds
    )


def stream_new_movie_casting(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
    within_hours: int = 168,
) -> DataFrame:
    """Join each submitted movie to its casting requests in the next ``within_hours`` hours; return all ``pairs``.

    Either side may arrive first or arbitrarily late, so a stream-stream join could never evict its state.
    Both are stored in the ``events`` table instead, and each micro-batch reads only its time range plus the window.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    live = LiveTables.start(
        spark,
        root,
        {
            "events": empty_table(spark, _EVENTS_SCHEMA),
            "pairs": empty_table(spark, _PAIRS_SCHEMA),
        },
    )
    window = within_hours * 3600 * MICROS_PER_SECOND

    def read_events(feed_name: str, is_movie: bool, star_name: Column) -> DataFrame:
        rows = feed.read(cat, feed_name, root).where(
            _has_movie_key() & isnotnull("submitted_at")
        )
        micros = unix_micros("submitted_at")
        return project(
            rows,
            "seq",
            *MOVIE_KEY,
            is_movie=lit(is_movie),
            name=star_name,
            micros=micros,
        )

    def process_batch(batch: DataFrame) -> Tables:
        bound_exprs = {
            "first": F.min("micros") - window,
            "last": F.max("micros") + window,
        }
        incoming, bounds = materialize_with_metrics(batch.distinct(), **bound_exprs)
        stored = live.read("events").where(
            col("micros").between(lit(bounds["first"]), lit(bounds["last"]))
        )
        new_events = materialize(
            incoming.join(stored, ["is_movie", "seq"], "left_anti")
        )
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            stored.withColumn("is_new", lit(False))
        )
        return {
            "events": new_events,
            "pairs": _join_events_within_window(events, window),
        }

    submissions = read_events("movie_inserts", True, lit(None).cast("string"))
    live.follow(
        submissions.unionByName(read_events("starplays_inserts", False, col("name"))),
        feed,
        process_batch,
    )
    return live.read("pairs")
