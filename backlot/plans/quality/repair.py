"""Repair orphaned foreign keys in the stored catalogue.

The repair action is chosen once per distinct orphaned value and then joined back to the affected rows.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    upper,
    when,
)

from backlot.operators.changes import append_rows
from backlot.operators.columns import named, project
from backlot.operators.joins import count_by, anti_join, lookup
from backlot.rules.casting import MovieMaker, StarMaker
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import (
    CATALOGUE_TABLES,
    MOVIE_KEY,
    RECORD_KEYS,
    FOREIGN_KEYS,
    SCHEMAS,
    TEXT,
    ForeignKey,
)
from backlot.sources.scratch import write_counted
from backlot.sources.snapshots import publish_version

RELINK = "relink"
CREATE = "create"
CLEAR = "clear"


def _plan_repairs(cat: Catalogue, reference: ForeignKey) -> DataFrame:
    """Return each orphaned key with its ``row_cnt``, repair ``action`` and the ``new_value`` for its first column."""
    child, columns, parent = reference
    value = col(columns[0])
    year_columns = columns[1:]
    parent_keys = cat.table(parent).select(RECORD_KEYS[parent]).toDF(*columns)
    orphans = anti_join(
        count_by(cat.table(child).dropna(subset=columns), columns, "row_cnt"),
        parent_keys,
        columns,
    )
    if SCHEMAS[child][columns[0]].dataType == TEXT:
        normalized_value = upper(trim(value)).alias("folded")
        unique_match = when(count("*") == 1, F.max(value)).alias("meant")
        orphans = lookup(
            orphans.select("*", normalized_value),
            parent_keys.groupBy(normalized_value, *year_columns).agg(unique_match),
            ["folded", *year_columns],
        )
    else:
        orphans = orphans.withColumn("meant", lit(None).cast("long"))
    # A credit requires its movie and star, whereas other foreign keys, such as a movie's studio, are nullable.
    action = when(isnotnull("meant"), RELINK).otherwise(
        CREATE if child == "starsin" else CLEAR
    )
    new_value = when(action == CREATE, value).otherwise(col("meant"))
    return write_counted(
        project(orphans, *columns, "row_cnt", action=action, new_value=new_value)
    )[0]


def _apply_repairs(
    cat: Catalogue, table: str, repairs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all rows of a table with foreign keys repaired. Changed rows have their before image in ``old``."""
    row_image = struct(*SCHEMAS[table].names)
    df = cat.table(table).withColumn("old", row_image)
    for name, (child, columns, _) in FOREIGN_KEYS.items():
        if child == table:
            changes = (
                repairs[name]
                .where(col("action") != CREATE)
                .select(*columns, "action", "new_value")
            )
            repaired_value = when(isnull("action"), col(columns[0])).otherwise(
                col("new_value")
            )
            df = (
                lookup(df, changes, columns)
                .withColumn(columns[0], repaired_value)
                .drop("action", "new_value")
            )
    return write_counted(
        project(
            df, *SCHEMAS[table].names, old=when(col("old") != row_image, col("old"))
        )
    )[0]


def _get_missing_parent_keys(repairs: Mapping[str, DataFrame], name: str) -> DataFrame:
    _, columns, parent = FOREIGN_KEYS[name]
    return (
        repairs[name]
        .where(col("action") == CREATE)
        .select(columns)
        .toDF(*RECORD_KEYS[parent])
    )


def _to_report_rows(name: str, repairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the repairs for one foreign key onto the common report schema."""
    value_column, *year_columns = FOREIGN_KEYS[name].columns
    report_columns = named(
        reference=lit(name),
        old_value=col(value_column).cast("string"),
        year=col(*year_columns) if year_columns else lit(None).cast("int"),
        action="action",
        new_value=col("new_value").cast("string"),
    )
    return repairs.select(*report_columns, "row_cnt", *extra_columns)


def _with_final_counts(
    name: str, repairs: DataFrame, repaired_cat: Catalogue
) -> DataFrame:
    child, (value_column, *year_columns), _ = FOREIGN_KEYS[name]
    join_key = ["new_value", *year_columns]
    counts = count_by(
        repaired_cat.table(child).withColumnRenamed(value_column, "new_value"),
        join_key,
        "final_cnt",
    )
    return _to_report_rows(name, lookup(repairs, counts, join_key), "final_cnt")


def repair_catalogue(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Repair all orphaned foreign keys without dropping rows, and return the outcome for each orphaned value.

    A name or title is relinked if exactly one existing parent (of the same year, for movies) matches it ignoring case
    and leading or trailing spaces. Otherwise, a credit's missing movie or star is created with the casting request
    defaults, where the stored catalogue provides them, and a studio, producer or president reference is set to null.
    Keys containing a null are not considered orphaned, and an empty string is treated as a regular value. ``row_cnt``
    counts the rows that held the value, and ``final_cnt`` counts those that reference its parent in the written tables.

    Publishes the five catalogue tables, ``repairs``, and ``<table>_changes`` with the ``old`` and ``new`` image of
    every changed row. The repair is idempotent: rerunning it on the output finds nothing to fix.
    """
    cat = Catalogue.open(spark, source)
    cat.verify(CATALOGUE_TABLES)
    planning_tasks = [
        partial(_plan_repairs, cat, reference) for reference in FOREIGN_KEYS.values()
    ]
    movie_maker, *repair_plans = run_in_parallel(
        spark, partial(MovieMaker.of, cat, seed), *planning_tasks
    )
    repairs = dict(zip(FOREIGN_KEYS, repair_plans, strict=True))

    child_tables = sorted({reference.child for reference in FOREIGN_KEYS.values()})
    new_movies, new_stars, *repaired_dfs = run_in_parallel(
        spark,
        lambda: movie_maker.complete(
            _get_missing_parent_keys(repairs, "starsin_movie"), MOVIE_KEY
        ),
        lambda: StarMaker.of(cat, seed, run_time).complete(
            _get_missing_parent_keys(repairs, "starsin_star")
        ),
        *[partial(_apply_repairs, cat, table, repairs) for table in child_tables],
    )
    tables = cat.tables(CATALOGUE_TABLES)
    for table, df in zip(child_tables, repaired_dfs, strict=True):
        tables[table] = df.drop("old")
        tables[f"{table}_changes"] = project(
            df.where("old IS NOT NULL"), "old", new=struct(*SCHEMAS[table].names)
        )
    tables["movie"] = append_rows(tables["movie"], new_movies)
    tables["moviestar"] = append_rows(tables["moviestar"], new_stars)
    tables["repairs"] = reduce(
        DataFrame.unionByName,
        [_to_report_rows(name, df) for name, df in repairs.items()],
    )

    repaired_cat = Catalogue(spark, publish_version(spark, tables, output_dir).folder)
    return reduce(
        DataFrame.unionByName,
        [_with_final_counts(name, df, repaired_cat) for name, df in repairs.items()],
    )
