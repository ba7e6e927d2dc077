"""Split the catalogue into an archive of old movies and a live catalogue, preserving referential integrity in each."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from backlot.functions.text import pack_movie_key
from backlot.operators.columns import named, project
from backlot.session import run_in_parallel
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import CATALOGUE_TABLES, RECORD_KEYS, FOREIGN_KEYS, SCHEMAS
from backlot.sources.scratch import write_counted
from backlot.sources.snapshots import publish_version

ARCHIVE, LIVE = SIDES = ("archive", "live")
CUTOFF_YEAR = 1980

_YEAR_COLUMNS = {"movie": "year", "starsin": "movieyear"}


def _iter_foreign_keys(
    parent: str, tables: Mapping[str, DataFrame], *extra_columns: str
) -> Iterator[DataFrame]:
    """Yield the columns of each foreign key that references ``parent``, renamed to match the parent's key."""
    for child, columns, _ in (
        fk for fk in FOREIGN_KEYS.values() if fk.parent == parent
    ):
        yield tables[child].select(*columns, *extra_columns).toDF(
            *RECORD_KEYS[parent], *extra_columns
        )


def _route_by_year(df: DataFrame, year: Column, cut_off: int) -> DataFrame:
    is_old = coalesce(year < cut_off, lit(False))
    return df.withColumns({ARCHIVE: is_old, LIVE: ~is_old})


def _route_by_references(
    cat: Catalogue, table: str, routed: Mapping[str, DataFrame]
) -> DataFrame:
    """Route each parent row to every side that references it, or to the live side if it is unreferenced.

    References are aggregated by key before the join.
    """
    references = reduce(
        DataFrame.unionByName, _iter_foreign_keys(table, routed, *SIDES)
    )
    side_flags = references.groupBy(RECORD_KEYS[table]).agg(
        *[bool_or(side).alias(side) for side in SIDES]
    )
    parents = cat.table(table).join(side_flags, RECORD_KEYS[table], "left")
    return write_counted(parents.fillna({ARCHIVE: False, LIVE: True}))[0]


def split_catalogue(cat: Catalogue, cut_off: int) -> dict[str, Catalogue]:
    """Return one catalogue for each of the `SIDES`. Foreign keys that were valid before the split remain valid."""
    routed = {
        table: _route_by_year(cat.table(table), col(year), cut_off)
        for table, year in _YEAR_COLUMNS.items()
    }
    routed["moviestar"], routed["studio"] = run_in_parallel(
        cat.spark,
        lambda: _route_by_references(cat, "moviestar", routed),
        lambda: _route_by_references(cat, "studio", routed),
    )
    # Route executives last, because a studio's president must be on every side that the studio is on.
    routed["movieexec"] = _route_by_references(cat, "movieexec", routed)

    def get_side_tables(side: str) -> dict[str, DataFrame]:
        return {
            table: df.where(col(side)).select(SCHEMAS[table].names)
            for table, df in routed.items()
        }

    return {side: Catalogue(cat.spark, tables=get_side_tables(side)) for side in SIDES}


def _summarize_placement(table: str, sides: Mapping[str, Catalogue]) -> DataFrame:
    """Return each record's side and its reference count per side, computed in a single aggregation."""
    key, key_dfs = RECORD_KEYS[table], []
    for side, cat in sides.items():
        key_dfs.append(project(cat.table(table), *key, held_in=lit(side)))
        references = _iter_foreign_keys(table, cat.tables(CATALOGUE_TABLES))
        key_dfs += [df.withColumn("needed_in", lit(side)) for df in references]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), key_dfs
    )
    side_label = when(F.min("held_in") != F.max("held_in"), "both").otherwise(
        F.min("held_in")
    )
    ref_counts = {f"{side}_refs": count_if(col("needed_in") == side) for side in SIDES}
    records = (
        combined.groupBy(key)
        .agg(*named(side=side_label, **ref_counts))
        .dropna(subset="side")
    )
    record_key = pack_movie_key() if table == "movie" else col(*key).cast("string")
    return records.select(
        *named(table_name=lit(table), record_key=record_key), "side", *ref_counts
    )


def archive_old_movies(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cut_off: int = CUTOFF_YEAR,
) -> DataFrame:
    """Archive movies and credits from before ``cut_off``, along with the stars, studios and executives they reference.

    A credit is routed by its own year, even if its movie is unknown, and stays live if the year is null. A star, studio
    or executive is copied to both sides if both reference it, and stays live if unreferenced. No values are modified.

    Publishes the ``archive`` and ``live`` catalogues atomically, as two folders of one version; any job can run on
    either. Returns a summary of the written data: each record's ``side`` and its reference count per side.
    """
    cat = Catalogue.open(spark, source)
    cat.verify(CATALOGUE_TABLES)
    sides = split_catalogue(cat, cut_off)
    tables = {
        f"{side}/{table}": sides[side].table(table)
        for side in SIDES
        for table in CATALOGUE_TABLES
    }
    version = publish_version(spark, tables, output_dir)
    published = {side: Catalogue(spark, f"{version.folder}/{side}") for side in SIDES}
    parents = sorted({fk.parent for fk in FOREIGN_KEYS.values()})
    return reduce(
        DataFrame.unionByName,
        [_summarize_placement(table, published) for table in parents],
    )
