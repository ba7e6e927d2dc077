"""Apply submissions from the movie editing form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, struct

from backlot.operators.changes import delete_by_key, update_by_key
from backlot.operators.columns import named, project
from backlot.operators.constraints import accepted, check_found, rejected
from backlot.operators.joins import semi_join, lookup
from backlot.operators.ranking import get_latest_per_key
from backlot.operators.windows import OrderedGroups, previous_non_null
from backlot.rules.forms import (
    DELETE,
    EDITABLE,
    UPDATE,
    edit_requests,
    review_deletes,
    review_in_phases,
)
from backlot.rules.movies import count_movies_per_studio
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import resolve_output_dir, publish_version
from backlot.views import get_studio_keys


def apply_movie_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply a batch of forms (deletes, then inserts, then updates) and return the new movie table.

    Publishes ``movie`` with each movie's ``last_action``, and the ``outcomes`` of all requests, including rejects.
    """
    cat = Catalogue.open(spark, source)
    batch = review_in_phases(cat, cat.movie_forms)
    tables = {"movie": batch.movie(seed), "outcomes": batch.outcomes()}
    return publish_version(spark, tables, output_dir).read("movie")


def movie_form_outcomes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the status of each insert and update form in the batch.

    Publishes the ``rejects`` with their raw input values so that editors can correct them.
    """
    cat = Catalogue.open(spark, source)
    edits = (
        review_in_phases(cat, cat.movie_forms).outcomes().where(col("action") != DELETE)
    )
    outcomes = materialize(edits.select("seq", "action", "status"))
    publish_version(
        spark, {"rejects": cat.movie_forms.join(rejected(outcomes), "seq")}, output_dir
    )
    return outcomes


def delete_movies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the movies selected in any form, except those with a cast, and return each delete request's outcome.

    Publishes ``movie`` and the ``outcomes``.
    """
    cat = Catalogue.open(spark, source)
    outcomes = materialize(review_deletes(cat, cat.movie_forms))
    tables = {
        "movie": delete_by_key(cat.movie, accepted(outcomes), MOVIE_KEY),
        "outcomes": outcomes,
    }
    publish_version(spark, tables, output_dir)
    return outcomes.select("seq", "pos", *MOVIE_KEY, "status")


def update_movies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the update forms in order and return a change log with the values before and after each form.

    Publishes ``movie`` and the ``change_log``, in which rejected forms have only ``seq`` and ``status`` set.
    """
    cat = Catalogue.open(spark, source)
    requests = materialize(
        check_found(edit_requests(cat, cat.movie_forms, UPDATE), cat.movie, MOVIE_KEY)
    )
    row_image = struct(*EDITABLE)
    applied = lookup(
        accepted(requests),
        project(cat.movie, *MOVIE_KEY, stored=row_image),
        MOVIE_KEY,
        "inner",
    )
    changes = project(
        OrderedGroups.of(applied, MOVIE_KEY, ["seq"])
        .add(earlier=previous_non_null(row_image))
        .rows,
        "seq",
        "status",
        *MOVIE_KEY,
        **{f"old_{name}": coalesce("earlier", "stored")[name] for name in EDITABLE},
        **{f"new_{name}": name for name in EDITABLE},
    )
    tables = {
        "movie": update_by_key(cat.movie, accepted(requests), MOVIE_KEY, EDITABLE).drop(
            "seq"
        ),
        "change_log": changes.unionByName(
            rejected(requests).select("seq", "status"), allowMissingColumns=True
        ),
    }
    return publish_version(spark, tables, output_dir).read("change_log")


def count_studio_moves(cat: Catalogue, forms: DataFrame) -> DataFrame:
    """Count the movies ``moved_in`` and ``moved_out`` per known studio, using each movie's latest valid update."""
    updates = project(
        accepted(edit_requests(cat, forms, UPDATE)),
        *MOVIE_KEY,
        "seq",
        destination="studioname",
    )
    latest_updates = get_latest_per_key(updates, MOVIE_KEY).join(cat.movie, MOVIE_KEY)
    move_events = latest_updates.where(
        ~col("destination").eqNullSafe(col("studioname"))
    ).select(
        posexplode(array("studioname", "destination")).alias("is_arrival", "studioname")
    )
    move_counts = move_events.groupBy("studioname").agg(
        *named(moved_in=F.sum("is_arrival"), moved_out=F.sum(1 - col("is_arrival")))
    )
    return semi_join(move_counts, get_studio_keys(cat), "studioname").withColumnRenamed(
        "studioname", "name"
    )


def refresh_studio_counts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Incrementally refresh the movies-per-studio report from the update forms, avoiding a full recount.

    ``stored`` is the report before the batch, as ``(name, cnt)``; if omitted, it is computed and published
    first. Publishes the new ``studio_counts`` and returns them with the ``moved_in`` and ``moved_out`` deltas.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    if stored is None:
        counts = project(count_movies_per_studio(cat), name="studioname", cnt="load")
        stored = publish_version(spark, {"studio_counts": counts}, root).read(
            "studio_counts"
        )
    merged = (
        project(stored, "name", old_cnt="cnt")
        .join(count_studio_moves(cat, cat.movie_forms), "name", "full")
        .fillna(0)
    )
    merged = merged.withColumn(
        "cnt", col("old_cnt") + col("moved_in") - col("moved_out")
    )
    published = publish_version(spark, {"studio_counts": merged}, root).read(
        "studio_counts"
    )
    return published.withColumnRenamed("cnt", "new_cnt")
