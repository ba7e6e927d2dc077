"""Incremental appends to the four array columns of the published nested tables."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    explode,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from backlot.operators.columns import blanks_to_null, named, project
from backlot.operators.constraints import accepted, check_parent_exists, rejected
from backlot.operators.joins import count_by, semi_join, anti_join, lookup
from backlot.operators.nesting import append_nested
from backlot.operators.ranking import first_per_key
from backlot.plans.nested.executives import led_element, produced_element
from backlot.plans.nested.studios import star_terms, with_studio_element
from backlot.plans.nested.together import nested_tables
from backlot.plans.operations.staged_run import REJECTS, StagedRun
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import write_counted
from backlot.sources.snapshots import Snapshot, Tables


class NestedList(NamedTuple):
    """An array column of a nested table. ``parent`` names the table's key column."""

    label: str
    table: str
    parent: str
    column: str

    def identity(self) -> Column:
        """Return the ``(item, year)`` key of an ``element``, which is unique within its list."""
        if self.column == "movies":
            return struct(*named(item="element.title", year="element.year"))
        return struct(*named(item="element.name", year=lit(None).cast("int")))


STUDIO_MOVIES = NestedList("studio_movies", "studioinfo", "name", "movies")
STUDIO_STARS = NestedList("studio_stars", "studioinfo", "name", "stars")
EXEC_MOVIES = NestedList("exec_movies", "movieexecinfo", "certno", "movies")
EXEC_STUDIOS = NestedList("exec_studios", "movieexecinfo", "certno", "studios")
NESTED_LISTS = (STUDIO_MOVIES, STUDIO_STARS, EXEC_MOVIES, EXEC_STUDIOS)

# Maximum number of duplicate key hashes to broadcast (about 32 MB).
MAX_BROADCAST_DUPLICATES = 2_000_000

# Rows to append to each list: the parent key, the ``element``, and ``place``, which sets the append order.
Additions = dict[NestedList, DataFrame]


def build_movie_additions(
    cat: Catalogue, movies: DataFrame, place: Column, seed: int
) -> Additions:
    """Build independent additions to the studio and producer movie lists, skipping movies with a null title or year."""
    movies = movies.dropna(subset=MOVIE_KEY).withColumn("place", place)
    return {
        STUDIO_MOVIES: project(
            with_studio_element(movies, cat, seed),
            "element",
            "place",
            name="studioname",
        ),
        EXEC_MOVIES: project(
            movies, "place", certno="producerno", element=produced_element(seed)
        ),
    }


def build_studio_additions(studios: DataFrame, seed: int) -> Additions:
    """Build additions to each president's studio list, ordered by studio name."""
    return {
        EXEC_STUDIOS: project(
            studios, certno="presno", place="name", element=led_element(seed)
        )
    }


def build_star_additions(cat: Catalogue, requests: DataFrame, seed: int) -> Additions:
    """Build additions to the studio star lists from casting requests for known stars and movies, ordered by ``seq``."""
    matched_requests = lookup(
        semi_join(requests, cat.moviestar, "name"), cat.movie, MOVIE_KEY, "inner"
    )
    star = struct("name", *named(**star_terms(seed, "studioname", "name")))
    return {
        STUDIO_STARS: project(
            matched_requests, name="studioname", place="seq", element=star
        )
    }


def _deduplicate_new_rows(
    sent: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing``.

    A key whose hash occurs only once is new and unique, so only rows with duplicate hashes are shuffled and compared.
    """
    sent, existing = (df.withColumn("hash", xxhash64(*key)) for df in (sent, existing))
    hash_counts = count_by(
        sent.select("hash").unionByName(existing.select("hash")), "hash", "cnt"
    )
    dup_hashes, dup_count = write_counted(hash_counts.where("cnt > 1").select("hash"))
    if not dup_count:
        return sent.drop("hash")
    dup_hashes = (
        broadcast(dup_hashes) if dup_count <= MAX_BROADCAST_DUPLICATES else dup_hashes
    )
    deduplicated = first_per_key(semi_join(sent, dup_hashes, "hash"), key, "place")
    new_rows = anti_join(deduplicated, semi_join(existing, dup_hashes, "hash"), key)
    return anti_join(sent, dup_hashes, "hash").unionByName(new_rows).drop("hash")


def extend_lists(published: Snapshot, additions: Additions) -> Tables:
    """Return both published tables with the additions appended, plus ``rejects`` for those with an unknown parent.

    Existing elements keep their positions and values. Items already in their list are skipped, so the append is
    idempotent.
    """

    def extend_table(name: str) -> tuple[DataFrame, list[DataFrame]]:
        stored, rejects = published.read(name), []
        table = stored
        for target in (
            nested_list for nested_list in additions if nested_list.table == name
        ):
            parent = target.parent
            key = [target.parent, "identity"]
            batch, _ = write_counted(additions[target].dropna(subset=parent))
            batch = check_parent_exists(batch, stored, parent, among=batch).withColumn(
                "identity", target.identity()
            )
            existing = project(
                stored, parent, element=explode(target.column)
            ).withColumn("identity", target.identity())
            new_rows = _deduplicate_new_rows(accepted(batch), existing, key)
            table = append_nested(
                table,
                parent,
                target.column,
                new_rows,
                col("element"),
                ["place"],
                at_most=batch,
            )
            reject_columns = named(
                list_name=lit(target.label), parent=col(parent).cast("string")
            )
            rejects.append(
                rejected(batch).select(*reject_columns, "identity.*", "status")
            )
        return table, rejects

    names = ["studioinfo", "movieexecinfo"]
    tables, rejects = zip(
        *run_in_parallel(
            published.spark, *[partial(extend_table, name) for name in names]
        ),
        strict=True,
    )
    return dict(zip(names, tables, strict=True)) | {
        REJECTS: reduce(DataFrame.unionByName, sum(rejects, []))
    }


def _build_empty_nested_tables(cat: Catalogue, seed: int) -> Tables:
    tables = nested_tables(
        cat.replace(movie=cat.movie.limit(0), moviestar=cat.moviestar.limit(0)), seed
    )
    for target in NESTED_LISTS:
        table = tables[target.table]
        tables[target.table] = table.withColumn(
            target.column, array().cast(table.schema[target.column].dataType)
        )
    return tables


def extend_published_info(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    published: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Extend ``studioinfo`` and ``movieexecinfo`` in two runs and return one row per resulting list element.

    Starts from the tables in the ``published`` folder if given, otherwise from new tables with empty lists. Run 1
    appends the catalogue's movies and studios; run 2 appends the submitted movies and the stars from the casting
    requests. Each run publishes both tables and its ``rejects`` as ``run-N`` and is skipped on a restart with the same
    ``output_dir``. The ``run`` column is the first run after which the element was present in its list.
    """
    cat = Catalogue.open(spark, source)
    runs = StagedRun(
        cat, output_dir, job="extend nested tables", published=published, seed=seed
    )
    initial = (
        Snapshot(spark, published)
        if published
        else runs.publish("start", partial(_build_empty_nested_tables, seed=seed))
    )
    first_batch = build_movie_additions(
        cat, cat.movie, struct("year", "title"), seed
    ) | build_studio_additions(cat.studio, seed)
    first_run = runs.publish("run-1", lambda _: extend_lists(initial, first_batch))
    second_batch = build_movie_additions(
        cat, blanks_to_null(cat.movie_inserts), col("seq"), seed
    )
    second_batch |= build_star_additions(
        cat, blanks_to_null(cat.starplays_inserts), seed
    )
    second_run = runs.publish("run-2", lambda _: extend_lists(first_run, second_batch))

    def explode_list(target: NestedList) -> DataFrame:
        sizes = project(
            first_run.read(target.table), target.parent, first_size=size(target.column)
        )
        fields = ("title", "year") if target.column == "movies" else ("name",)
        item_keys = arrays_zip(
            *[col(target.column)[name].alias(name) for name in fields]
        )
        df = (
            second_run.read(target.table)
            .select(target.parent, item_keys.alias(target.column))
            .join(sizes, target.parent)
        )
        df = df.select(
            target.parent,
            "first_size",
            posexplode(target.column).alias("pos", "element"),
        )
        columns = {
            "list_name": lit(target.label),
            "parent": col(target.parent).cast("string"),
            "pos": "pos",
        }
        run = when(col("pos") < col("first_size"), 1).otherwise(2)
        return project(
            df,
            **columns,
            item=target.identity()["item"],
            year=target.identity()["year"],
            run=run,
        )

    return reduce(DataFrame.unionByName, map(explode_list, NESTED_LISTS))
