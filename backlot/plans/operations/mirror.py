"""Diff two copies of the catalogue and synchronize one with the other."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from backlot.operators.columns import named, project
from backlot.operators.constraints import (
    OK,
    accepted,
    check_no_children,
    check_parent_exists,
    is_ok,
    rejected,
)
from backlot.operators.joins import bloom_prefilter, anti_join
from backlot.session import run_in_parallel
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import CATALOGUE_TABLES, RECORD_KEYS, FOREIGN_KEYS, SCHEMAS
from backlot.sources.scratch import write_counted, write_measured
from backlot.sources.snapshots import publish_version

TABLE_DEPENDENCY_ORDER = ("movieexec", "moviestar", "studio", "movie", "starsin")

# To avoid skew, a heavily duplicated credit is expanded across multiple tasks, in chunks of this size.
COPIES_PER_TASK = 100_000

_REPORT_KEY_TYPES = {
    "title": "string",
    "year": "int",
    "name": "string",
    "certno": "bigint",
}
_CREDIT_KEY_ALIASES = {"movietitle": "title", "movieyear": "year", "starname": "name"}


def load_mirror(cat: Catalogue) -> Catalogue:
    """Load the ``mirror_`` tables stored alongside a catalogue as a separate catalogue."""
    filters = {"studio": col("is_studio"), "moviestar": ~col("is_studio")}
    tables = {
        name: cat.mirror_studio_star.where(condition).select(SCHEMAS[name].names)
        for name, condition in filters.items()
    }
    tables |= {
        name: cat.table(f"mirror_{name}")
        for name in CATALOGUE_TABLES
        if name not in filters
    }
    return Catalogue(cat.spark, tables=tables)


def _get_value_columns(table: str) -> list[str]:
    return [name for name in SCHEMAS[table].names if name not in RECORD_KEYS[table]]


def _compare_records(cat: Catalogue, mirror: Catalogue, table: str) -> DataFrame:
    """Return each key with ``catalogue_`` and ``mirror_`` versions of ``cnt`` and every value, and a ``differs`` flag.

    Uses a single aggregation, so the comparison is null-safe and duplicate credits are counted before the shuffle.
    """
    sides = {"catalogue": cat, "mirror": mirror}
    value_columns = _get_value_columns(table)
    side_dfs = [
        project(side_cat.table(table), *SCHEMAS[table].names, side=lit(side))
        for side, side_cat in sides.items()
    ]
    is_side = {side: col("side") == side for side in sides}
    aggregates = {f"{side}_cnt": count_if(is_side[side]) for side in sides}
    aggregates |= {
        f"{side}_{name}": F.max(when(is_side[side], col(name)))
        for side in sides
        for name in value_columns
    }
    catalogue_row, mirror_row = (
        struct(*[col(f"{side}_{name}").alias(name) for name in ["cnt", *value_columns]])
        for side in sides
    )
    records = (
        reduce(DataFrame.unionByName, side_dfs)
        .groupBy(RECORD_KEYS[table])
        .agg(*named(**aggregates))
    )
    return records.withColumn("differs", catalogue_row != mirror_row)


def _report_key_columns(table: str, columns: list[str]) -> list[Column]:
    """Map ``columns``, which hold a key of ``table``, to the report key columns common to all tables."""
    key_mapping = {
        _CREDIT_KEY_ALIASES.get(name, name): column
        for name, column in zip(RECORD_KEYS[table], columns, strict=True)
    }
    report_key = {
        name: key_mapping.get(name, lit(None).cast(data_type))
        for name, data_type in _REPORT_KEY_TYPES.items()
    }
    return named(table_name=lit(table), **report_key)


def _to_report_rows(
    table: str, records: DataFrame, **extra_columns: Column | str
) -> DataFrame:
    """Project the records of any table onto the common report key columns, plus ``extra_columns``."""
    return project(
        records, *_report_key_columns(table, RECORD_KEYS[table]), **extra_columns
    )


def catalogue_differences(
    spark: SparkSession, source: Source, *, other: Source | None = None
) -> DataFrame:
    """Return the records that differ between the catalogue and ``other``, by default the mirror stored alongside it.

    ``kind`` is only_catalogue, only_mirror, copies (a credit on both sides with different row counts) or changed. For
    changed records, ``changes`` lists each differing column with both values as strings. The comparison is null-safe:
    null equals null but not the empty string.
    """
    cat = Catalogue.open(spark, source)
    mirror = load_mirror(cat) if other is None else Catalogue.open(spark, other)
    catalogue_cnt = col("catalogue_cnt")
    mirror_cnt = col("mirror_cnt")
    kind = (
        when(mirror_cnt == 0, "only_catalogue")
        .when(catalogue_cnt == 0, "only_mirror")
        .when(catalogue_cnt != mirror_cnt, "copies")
    )

    def diff_column(name: str) -> Column:
        side_values = {
            f"{side}_value": col(f"{side}_{name}") for side in ("catalogue", "mirror")
        }
        string_values = {
            label: value.cast("string") for label, value in side_values.items()
        }
        differs = kind.isNull() & ~equal_null(*side_values.values())
        return when(differs, struct(*named(column_name=lit(name), **string_values)))

    def diff_table(table: str) -> DataFrame:
        changes = array(*map(diff_column, sorted(_get_value_columns(table))))
        changes = changes.cast(
            "array<struct<column_name: string, catalogue_value: string, mirror_value: string>>"
        )
        report_columns = {
            "kind": kind.otherwise("changed"),
            "catalogue_cnt": catalogue_cnt,
            "mirror_cnt": mirror_cnt,
        }
        records = _compare_records(cat, mirror, table).where("differs")
        return _to_report_rows(
            table, records, **report_columns, changes=array_compact(changes)
        )

    return reduce(DataFrame.unionByName, map(diff_table, CATALOGUE_TABLES))


class _ChangeSet(NamedTuple):
    """A table's pending ``changes`` and the maximum row count, on either side, of any record included.

    For credits, ``agreeing`` also holds the unchanged records, so the table can be rebuilt from the counts alone.
    """

    changes: DataFrame
    most_copies: int
    agreeing: DataFrame | None = None


def _build_change_set(cat: Catalogue, mirror: Catalogue, table: str) -> _ChangeSet:
    """Collect the catalogue's version of each differing record, with its row count (``copies``) and ``action``."""
    action = when(col("mirror_cnt") == 0, "insert").when(
        col("catalogue_cnt") == 0, "delete"
    )
    columns = {name: f"catalogue_{name}" for name in _get_value_columns(table)}
    columns |= {
        "copies": "catalogue_cnt",
        "action": action.when(col("differs"), "update"),
        "status": lit(OK),
    }
    records = project(
        _compare_records(cat, mirror, table),
        *RECORD_KEYS[table],
        "mirror_cnt",
        **columns,
    )
    differs = isnotnull("action")
    max_copies = zeroifnull(F.max(greatest("copies", "mirror_cnt")))
    records, metrics = write_measured(
        records if table == "starsin" else records.where(differs), most=max_copies
    )
    if table != "starsin":
        return _ChangeSet(records, metrics["most"])
    # Every constraint check rereads the changes, so materialize them separately from the many unchanged credits.
    changes, _ = write_counted(records.where(differs))
    return _ChangeSet(changes, metrics["most"], records.where(~differs))


def _exclude_records(table: str, rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on the record key, wrapped in a struct so that null fields in a credit's key compare equal."""
    join_key = struct(*RECORD_KEYS[table])
    return anti_join(
        rows.withColumn("record", join_key),
        project(excluded, record=join_key),
        "record",
    ).drop("record")


def _expand_copies(table: str, records: DataFrame, max_copies: int) -> DataFrame:
    chunks = records.where(col("copies") <= COPIES_PER_TASK).withColumn("first", lit(0))
    if max_copies > COPIES_PER_TASK:
        offsets = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_TASK))
        skewed = records.where(col("copies") > COPIES_PER_TASK).withColumn(
            "first", explode(offsets)
        )
        chunks = chunks.unionByName(skewed.repartition(*RECORD_KEYS[table], "first"))
    copy_numbers = sequence(
        lit(1), least(col("copies") - col("first"), lit(COPIES_PER_TASK))
    )
    return chunks.withColumn("copy", explode(copy_numbers)).select(SCHEMAS[table].names)


def _apply_changes(
    table: str, target_df: DataFrame, wanted: _ChangeSet, validated: DataFrame
) -> DataFrame:
    """Apply the accepted changes and return the table's records with their ``copies``.

    ``validated`` must contain every change in ``wanted``, whether accepted or rejected.
    """
    if table == "starsin":
        unchanged = wanted.agreeing
        changed = validated.withColumn(
            "copies", when(is_ok(), col("copies")).otherwise(col("mirror_cnt"))
        )
    else:
        changed = accepted(validated)
        unchanged = _exclude_records(table, target_df, changed).withColumn(
            "copies", lit(1)
        )
    columns = [*SCHEMAS[table].names, "copies"]
    return (
        unchanged.select(columns)
        .unionByName(changed.select(columns))
        .where(col("copies") > 0)
    )


def _find_referenced_parents(
    table: str, records: DataFrame, wanted: dict[str, _ChangeSet]
) -> DataFrame:
    """Return the report keys of parents that are pending deletion but still referenced by ``records``.

    The result may include Bloom filter false positives. All foreign keys are checked in one pass over the records.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS.values() if fk.child == table]
    parent_keys = array(
        *[
            struct(*_report_key_columns(parent, columns))
            for _, columns, parent in foreign_keys
        ]
    )
    deletes = [
        _to_report_rows(parent, wanted[parent].changes.where("action = 'delete'"))
        for _, _, parent in foreign_keys
    ]
    delete_keys = reduce(DataFrame.unionByName, deletes)
    return write_counted(
        bloom_prefilter(
            records.select(inline(parent_keys)), delete_keys, delete_keys.columns
        )
    )[0]


def sync_catalogue_mirror(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    mirror: Source | None = None,
) -> DataFrame:
    """Sync a ``mirror``, by default the one stored alongside the catalogue, while preserving referential integrity.

    Upserts run first, parents before children, and are rejected with FK_PARENT if they reference a record that is not
    in the mirror by then. Deletes follow, children before parents, and are rejected with FK_CHILD if a remaining row
    references the record. No defaults or update rules are applied. Returns each differing record with its ``action``
    and ``status``.

    Publishes the five resulting tables and the ``rejects``. That folder can be used as the ``mirror`` of the next run.
    """
    cat = Catalogue.open(spark, source)
    target = load_mirror(cat) if mirror is None else Catalogue.open(spark, mirror)
    diffs = run_in_parallel(
        spark,
        *[
            partial(_build_change_set, cat, target, table)
            for table in TABLE_DEPENDENCY_ORDER
        ],
    )
    change_sets = dict(zip(TABLE_DEPENDENCY_ORDER, diffs, strict=True))
    validated_upserts = {}
    referenced_parents = {}
    tables = {}
    reports = []

    def materialize_and_report(table: str, changes: DataFrame) -> DataFrame:
        changes, _ = write_counted(changes)
        reports.append(
            _to_report_rows(table, changes, action="action", status="status")
        )
        return changes

    def get_keys_after_upserts(table: str) -> DataFrame:
        inserted = accepted(validated_upserts[table]).where("action = 'insert'")
        return (
            target.table(table)
            .select(RECORD_KEYS[table])
            .unionByName(inserted.select(RECORD_KEYS[table]))
        )

    for table in TABLE_DEPENDENCY_ORDER:
        upserts = raw_upserts = change_sets[table].changes.where("action != 'delete'")
        for _, columns, parent in (
            fk for fk in FOREIGN_KEYS.values() if fk.child == table
        ):
            upserts = check_parent_exists(
                upserts,
                get_keys_after_upserts(parent).toDF(*columns),
                columns,
                among=raw_upserts,
            )
        validated_upserts[table] = materialize_and_report(table, upserts)
    for table in reversed(TABLE_DEPENDENCY_ORDER):
        deletes = change_sets[table].changes.where("action = 'delete'")
        for child in (fk.child for fk in FOREIGN_KEYS.values() if fk.parent == table):
            deletes = check_no_children(
                deletes,
                referenced_parents[child].where(col("table_name") == table),
                RECORD_KEYS[table],
            )
        validated = validated_upserts[table].unionByName(
            materialize_and_report(table, deletes)
        )
        records = _apply_changes(
            table, target.table(table), change_sets[table], validated
        )
        tables[table] = _expand_copies(table, records, change_sets[table].most_copies)
        if any(fk.child == table for fk in FOREIGN_KEYS.values()):
            referenced_parents[table] = _find_referenced_parents(
                table, records, change_sets
            )

    report = reduce(DataFrame.unionByName, reports)
    publish_version(spark, {**tables, "rejects": rejected(report)}, output_dir)
    return report
