"""Helpers for many-to-one joins against a keyed table (one row per key).

Spark chooses between a broadcast and a shuffle join by size. A broadcast is forced only for a side of bounded size.
"""

import zlib
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from backlot.operators.columns import ColumnNames, as_list
from backlot.operators.partitioning import has_frequent_key
from backlot.session import get_shuffle_partitions
from backlot.sources.scratch import write_counted, write_measured

BLOCK_ROWS = 512

# Orphan keys are broadcast up to this size, estimated as each key's string length plus a fixed per-row overhead.
BROADCAST_BYTES, BYTES_PER_KEY = 64 * 2**20, 32

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20

_MATCH_FLAG = "_found"


def lookup(
    rows: DataFrame, table: DataFrame, on: ColumnNames, how: str = "left"
) -> DataFrame:
    """Equi-join on identically named columns whose keys may be heavily skewed.

    Adaptive query execution splits a hot key across tasks, but only if no other operator relies on the join's two
    shuffles. It skips this when a side comes directly from an aggregation on the same key, or when the next step
    groups or joins on that key. Adding a join-specific hash of the key to the condition prevents both cases,
    and lets the sort compare numbers instead of long titles.
    """
    keys = as_list(on)
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    for key in keys:
        if row_types[key] != table_types[key]:
            raise TypeError(
                f"cannot join {key} of type {row_types[key]} to one of type {table_types[key]}"
            )
    right_aliases = {key: f"_their_{key}" for key in keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (keys, right_aliases.values())
    )
    salt = zlib.crc32(",".join(table_types).encode())
    hashes = [
        f"xxhash64({salt}, {', '.join(side)})" for side in (left_keys, right_keys)
    ]
    condition = " AND ".join(
        f"{lhs} = {rhs}"
        for lhs, rhs in [hashes, *zip(left_keys, right_keys, strict=True)]
    )
    return rows.join(
        table.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def join_many_to_many(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Inner equi-join on keys that may be skewed on both sides.

    Adaptive query execution detects skew from input sizes and misses that the output is their product. So a hot key's
    right rows are salted into blocks of about `BLOCK_ROWS`, and its left rows are replicated to each block.
    """
    hot_keys, hot_key_count = write_counted(
        count_by(right, on, "_rows").where(col("_rows") > BLOCK_ROWS)
    )
    if not hot_key_count:
        return lookup(left, right, on, "inner")
    num_blocks = coalesce(ceil(col("_rows") / BLOCK_ROWS), lit(1))
    replicated = lookup(left, hot_keys, on).withColumn(
        "_block", explode(sequence(lit(0), num_blocks - 1))
    )
    salted = lookup(right, hot_keys, on).withColumn(
        "_block", pmod(xxhash64(*right.columns), num_blocks)
    )
    joined = lookup(
        replicated.drop("_rows").hint("merge"),
        salted.drop("_rows"),
        [*as_list(on), "_block"],
        "inner",
    )
    return joined.drop("_block")


def semi_join(rows: DataFrame, table: DataFrame, on: ColumnNames) -> DataFrame:
    """Return the rows whose key exists in the keyed table."""
    return lookup(rows, table.select(on), on, "left_semi")


def bloom_prefilter(rows: DataFrame, table: DataFrame, on: ColumnNames) -> DataFrame:
    """Prefilter rows for a join without shuffling them, keeping every match and some false positives.

    Each key in the table sets one bit in a Bloom filter of bounded size, which is broadcast.
    """
    key_hash = xxhash64(*as_list(on))
    word_index = pmod(key_hash, BLOOM_FILTER_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bloom = table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def anti_join(rows: DataFrame, table: DataFrame, on: ColumnNames) -> DataFrame:
    """Return the rows whose key is null or missing from the keyed table."""
    return lookup(rows, table.select(on), on, "left_anti")


def flag_matches(
    rows: DataFrame, table: DataFrame, on: ColumnNames, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key exists in the keyed table."""
    table_keys = table.select(*as_list(on), lit(True).alias(flag_col))
    return lookup(rows, table_keys, on).withColumn(flag_col, col(flag_col).isNotNull())


def flag_valid_references(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    flag_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Variant of `flag_matches` for mostly valid foreign keys that shuffles only the keys, not the rows.

    Orphan keys are computed eagerly and broadcast, falling back to a shuffle join if there are too many. ``among`` is
    an optional table that contains every key in ``rows`` and is cheaper to read.
    """
    keys = as_list(on)
    foreign_keys = (rows if among is None else among).select(
        *keys, lit(False).alias(_MATCH_FLAG)
    )
    all_keys = foreign_keys.unionByName(
        table.select(*keys, lit(True).alias(_MATCH_FLAG))
    )
    key_not_null = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    orphans = (
        all_keys.where(key_not_null)
        .groupBy(keys)
        .agg(F.max(_MATCH_FLAG).alias(_MATCH_FLAG))
        .where(~col(_MATCH_FLAG))
    )
    size_bytes = zeroifnull(F.sum(octet_length(concat_ws("", *keys)) + BYTES_PER_KEY))
    orphans, metrics = write_measured(orphans.select(keys), size=size_bytes)
    flagged = flag_matches(
        rows,
        broadcast(orphans) if metrics["size"] <= BROADCAST_BYTES else orphans,
        keys,
        flag_col,
    )
    return flagged.withColumn(flag_col, key_not_null & ~col(flag_col))


def filter_valid_references(
    rows: DataFrame, table: DataFrame, on: ColumnNames, among: DataFrame | None = None
) -> DataFrame:
    """Return the same rows as `semi_join`, using `flag_valid_references`."""
    return (
        flag_valid_references(rows, table, on, _MATCH_FLAG, among)
        .where(col(_MATCH_FLAG))
        .drop(_MATCH_FLAG)
    )


def lookup_or_default(
    rows: DataFrame, table: DataFrame, on: ColumnNames, column: str, default: str
) -> DataFrame:
    """Add the table's ``column``, using ``default`` if no row matches. A null in a matched row is preserved."""
    joined = lookup(
        rows, table.select(*as_list(on), column, lit(True).alias(_MATCH_FLAG)), on
    )
    return joined.withColumn(
        column, when(col(_MATCH_FLAG), col(column)).otherwise(default)
    ).drop(_MATCH_FLAG)


def lookup_strict(rows: DataFrame, table: DataFrame, on: ColumnNames) -> DataFrame:
    """Look up each row in a table that may contain duplicate keys.

    Adds ``match_cnt``, a ``status`` of OK, NO_DATA_FOUND or TOO_MANY_ROWS, and the table's other columns,
    which are null unless exactly one row matches.
    """
    value_cols = [name for name in table.columns if name not in as_list(on)]
    is_unique = count("*") == 1
    matches = table.groupBy(on).agg(
        when(is_unique, "OK").otherwise("TOO_MANY_ROWS").alias("status"),
        count("*").alias("match_cnt"),
        *[when(is_unique, F.max(name)).alias(name) for name in value_cols],
    )
    return lookup(rows, matches, on).fillna({"status": "NO_DATA_FOUND", "match_cnt": 0})


def count_by(rows: DataFrame, keys: ColumnNames, name: str) -> DataFrame:
    """Count the rows per key."""
    return rows.groupBy(keys).agg(count("*").alias(name))


def deduplicate_and_join(
    rows: DataFrame, table: DataFrame, key: str, name: str
) -> DataFrame:
    """Deduplicate the rows, storing each one's occurrence count in ``name``, and inner join them to the keyed table.

    Both steps share one shuffle by key and one sort. That would send a hot key to a single task, so hot keys are
    aggregated separately and the few table rows they need are broadcast.
    """
    is_hot_key = has_frequent_key(rows, key, get_shuffle_partitions(rows.sparkSession))
    window = Window.partitionBy(key, *rows.drop(key).columns).orderBy(key)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        name: count("*").over(unbounded_window),
        "_copy": row_number().over(window),
    }
    regular_rows = (
        rows.where(~is_hot_key)
        .repartition(key)
        .withColumns(window_cols)
        .where("_copy = 1")
        .drop("_copy")
    )
    hot_rows = count_by(rows.where(is_hot_key), rows.columns, name)
    return regular_rows.join(table, key).unionByName(
        lookup(hot_rows, broadcast(table.where(is_hot_key)), key, "inner")
    )


def with_child_count(
    parents: DataFrame, children: DataFrame, on: ColumnNames, name: str
) -> DataFrame:
    """Add the number of child rows that reference each row of a keyed table, or 0 if there are none."""
    return parents.join(count_by(children, on, name), as_list(on), "left").fillna(
        {name: 0}
    )


def with_reference_counts(
    parents: DataFrame, key: str, **references: DataFrame
) -> DataFrame:
    """Add a count for each foreign key column, passed as a single-column DataFrame, using one aggregation."""
    tagged = [
        foreign_keys.toDF(key).withColumn("_from", lit(name))
        for name, foreign_keys in references.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(key)
        .agg(*[count_if(col("_from") == name).alias(name) for name in references])
    )
    return parents.join(counts, key, "left").fillna(dict.fromkeys(references, 0))
