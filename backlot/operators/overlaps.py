"""Exact set overlap and set similarity joins over distinct ``(owner, item)`` rows, where ``owner`` identifies a set.

Both use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with each set's items ordered by ascending
frequency, two sets with enough overlap must share one of their rarer items. The most frequent items, which
would generate the most pairs, are therefore used only to verify candidates and never to generate them.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from backlot.operators.columns import project
from backlot.operators.joins import (
    count_by,
    flag_matches,
    join_many_to_many,
    semi_join,
    anti_join,
    lookup,
)
from backlot.operators.windows import OrderedGroups, group_size, position
from backlot.sources.scratch import write_counted

# For an item with at most this many owners, generating all pairs is cheaper than a later lookup.
RARE_ITEM_MAX_OWNERS = 32

# The overlaps of an owner with at most this many rare items are counted in a single task.
MODEST_OWNER_ITEMS = 10_000


def expand_list_pairs(df: DataFrame, column: str, prefix: Column) -> DataFrame:
    """Explode ``prefix``, a prefix of the array in ``column``, into ``a`` and the elements after it as ``others``."""
    exploded_df = df.select("*", posexplode(prefix).alias("_place", "a")).where(
        col("_place") + 1 < F.size(column)
    )
    return exploded_df.withColumn(
        "others", F.slice(column, col("_place") + 2, F.size(column))
    ).drop(column, "_place")


def find_overlapping_pairs(
    sets_df: DataFrame, owner: str, item: str, value: str
) -> DataFrame:
    """Find the pairs of owners ``a < b`` that share at least two items.

    Returns their ``shared_cnt`` and the ``lowest`` and ``highest`` of ``value``, a column of the shared items.
    An owner is treated as skewed if it has a frequent item or very many items. Every other owner receives an array of
    co-owners per item and aggregates them locally, so the many pairs that share only one item are never shuffled.
    """
    frequent_items_df, _ = write_counted(
        count_by(sets_df, item, "_owners").where(col("_owners") > RARE_ITEM_MAX_OWNERS)
    )
    frequent_entries_df, _ = write_counted(
        lookup(sets_df, frequent_items_df, item, "inner")
    )
    large_owners_df = count_by(sets_df, owner, "_items").where(
        col("_items") > MODEST_OWNER_ITEMS
    )
    skewed_owners_df, _ = write_counted(
        large_owners_df.select(owner)
        .unionByName(frequent_entries_df.select(owner))
        .distinct()
    )

    rare_entries_df = flag_matches(
        anti_join(sets_df, frequent_items_df, item), skewed_owners_df, owner, "_is_busy"
    )
    is_skewed = col("_is_busy")
    # Spark sorts by the grouping keys to collect the lists. Putting the value first makes it compress well in the next shuffle.
    owner_lists_df = (
        rare_entries_df.repartition(item)
        .groupBy(value, item)
        .agg(
            sort_array(collect_list(when(~is_skewed, col(owner)))).alias("_modest"),
            collect_list(when(is_skewed, col(owner))).alias("_busy"),
        )
    )
    co_owners_df = expand_list_pairs(
        owner_lists_df.withColumn("_all", concat("_modest", "_busy")),
        "_all",
        col("_modest"),
    )
    matches_df = (
        co_owners_df.select("a", value, "others")
        .repartition("a")
        .withColumn("b", explode("others"))
    )
    pairs_df = (
        matches_df.groupBy("a", "b")
        .agg(*_overlap_aggregates(value))
        .where(col("shared_cnt") > 1)
    )
    pairs_df = pairs_df.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})
    skewed_sets_df, _ = write_counted(semi_join(sets_df, skewed_owners_df, owner))
    return pairs_df.unionByName(
        _find_skewed_pairs(skewed_sets_df, frequent_entries_df, owner, item, value)
    )


def _overlap_aggregates(value: str) -> list[Column]:
    return [
        count("*").alias("shared_cnt"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    ]


def _find_skewed_pairs(
    sets_df: DataFrame,
    frequent_entries_df: DataFrame,
    owner: str,
    item: str,
    value: str,
) -> DataFrame:
    """Compute `find_overlapping_pairs` with joins, which distribute any owner or item across many tasks.

    Each owner's most frequent item is excluded from its prefix. A pair can share only the rarer of its two excluded
    items, so one lookup completes its count.
    """
    excluded_df, _ = write_counted(
        frequent_entries_df.groupBy(owner).agg(
            F.max(struct("_owners", item)).alias("_aside")
        )
    )
    prefix_df = lookup(sets_df, excluded_df, owner).where(
        ~col(item).eqNullSafe(col("_aside")[item])
    )
    matches_df = join_many_to_many(
        project(prefix_df, item, value, a=owner, aside_a="_aside"),
        project(prefix_df, item, b=owner, aside_b="_aside"),
        item,
    ).where(col("a") < col("b"))
    # Check whether the other owner also has the rarer excluded item. No check is needed if either has no excluded item.
    a_is_rarer = col("aside_a") <= col("aside_b")
    probe_owner = when(a_is_rarer, col("b")).otherwise(col("a"))
    probe_item = when(a_is_rarer, col("aside_a")[item]).when(
        ~a_is_rarer, col("aside_b")[item]
    )
    pairs_df = (
        matches_df.groupBy(
            "a", "b", probe_owner.alias(owner), probe_item.alias("_open")
        )
        .agg(*_overlap_aggregates(value))
        .where((col("shared_cnt") > 1) | isnotnull("_open"))
    )
    return project(
        lookup(
            pairs_df,
            project(frequent_entries_df, owner, value, _open=item, _also=lit(1)),
            [owner, "_open"],
        ),
        "a",
        "b",
        shared_cnt=col("shared_cnt") + coalesce("_also", lit(0)),
        lowest=least("lowest", value),
        highest=greatest("highest", value),
    ).where(col("shared_cnt") > 1)


def find_similar_sets(
    sets_df: DataFrame, owner: str, item: str, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find owners ``a < b`` with at least ``min_size`` items each whose Jaccard ``similarity`` meets the threshold.

    Candidates must also pass the size and position filters of PPJoin (Xiao, Wang, Lin and Yu, 2008). Their
    ``shared_cnt`` is computed with joins, so no set is ever collected into an array.
    """

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= (size_a + size_b) * threshold.numerator
        )

    ranked = OrderedGroups.of(
        lookup(sets_df, count_by(sets_df, item, "_owners"), item),
        owner,
        ["_owners", item],
    )
    ranked = ranked.add(place=position(), size=group_size()).rows
    size, suffix_size = col("size"), col("rest")
    eligible_df = ranked.where((size >= min_size) & (col("_owners") > 1))
    entries_df, _ = write_counted(
        project(eligible_df, owner, item, "size", rest=size - col("place") + 1)
    )

    # ``rest`` is the suffix size, including this item. The first shared item must leave a long enough suffix in both sets.
    smaller_prefix_df = project(
        entries_df.where(meets_threshold(suffix_size, size, size)),
        item,
        a=owner,
        size_a="size",
        rest_a="rest",
    )
    larger_prefix_df = entries_df.where(
        suffix_size * threshold.denominator >= size * threshold.numerator
    )
    size_a, size_b = col("size_a"), col("size_b")
    candidates_df = (
        join_many_to_many(
            project(larger_prefix_df, item, b=owner, size_b="size", rest_b="rest"),
            smaller_prefix_df,
            item,
        )
        .where((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        .where(meets_threshold(least("rest_a", "rest_b"), size_a, size_b))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    # Use sort-merge joins to avoid a broadcast: the entries scale with the input, however well they compress.
    a_items_df = join_many_to_many(
        candidates_df, project(entries_df, item, a=owner).hint("merge"), "a"
    )
    shared_items_df = semi_join(
        a_items_df, project(entries_df, item, b=owner).hint("merge"), ["b", item]
    )
    overlaps_df = count_by(shared_items_df, candidates_df.columns, "shared_cnt")
    shared_cnt = col("shared_cnt")
    return project(
        overlaps_df.where(meets_threshold(shared_cnt, size_a, size_b)),
        a=least("a", "b"),
        b=greatest("a", "b"),
        shared_cnt=shared_cnt,
        similarity=shared_cnt / (size_a + size_b - shared_cnt),
    )
