"""Update rules for executives: rename guard, net worth imputation, promotion and actor address tagging.

The rules operate on change images: rows with the new ``name``, ``address`` and ``networth`` alongside ``old_name``,
``old_networth`` and ``has_role``. An executive has a role if they are a studio president or have produced a movie.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from backlot.functions.draws import random_bits
from backlot.functions.numbers import WIDE_MONEY_TYPE, sum_money
from backlot.functions.text import concat_labels
from backlot.operators.changes import (
    increment_by_key,
    assign_surrogate_keys,
    update_by_key,
)
from backlot.operators.columns import blanks_to_null, project
from backlot.operators.joins import flag_matches, anti_join, lookup
from backlot.operators.ranking import get_latest_per_key
from backlot.operators.sampling import SamplingPool
from backlot.operators.settling import settle
from backlot.operators.windows import OrderedGroups, previous_non_null, sum_before
from backlot.sources.catalogue import Catalogue
from backlot.sources.schemas import EXEC_COLUMNS, MAX_MONEY, MONEY
from backlot.sources.scratch import materialize_with_count

UPDATE, RAISE, HIRE = "update", "raise", "hire"
EXEC_VALUE_COLUMNS = ["name", "address", "networth"]

# Prefix and suffix for the address of an executive who is also an actor: "an actor lives at [...]!".
ACTOR_TAG = ("[", "]에 배우가 삽니다!")


@dataclass(frozen=True)
class NetWorthStats:
    """Maximum and average net worth across a table of executives.

    The average is rounded down to the cent, so an amount exceeds it if and only if it exceeds the true average.
    """

    highest: Column
    average: Column

    @classmethod
    def of(cls, movieexec: DataFrame) -> NetWorthStats:
        """Compute the statistics from the executives table."""
        max_networth, total_cents, count = movieexec.agg(
            F.max("networth"), sum_money("networth") * 100, F.count("networth")
        ).first()
        avg_networth = Decimal(int(total_cents) // count).scaleb(-2) if count else None
        money_type = movieexec.schema["networth"].dataType
        return cls(
            lit(max_networth).cast(money_type), lit(avg_networth).cast(money_type)
        )


def get_changes_by_op(changes: DataFrame, op: str, *columns: str) -> DataFrame:
    """Return ``seq`` and the given columns for changes of type ``op``, deduplicating repeated deliveries."""
    return blanks_to_null(
        changes.where(col("op") == op).select("seq", *columns)
    ).distinct()


def role_holders(cat: Catalogue) -> DataFrame:
    """Return the distinct ``certno`` of all studio presidents and producers."""
    return (
        project(cat.studio, certno="presno")
        .unionByName(project(cat.movie, certno="producerno"))
        .distinct()
    )


def get_actor_names(cat: Catalogue) -> DataFrame:
    """Return the distinct credited star names as ``old_name``."""
    return project(cat.starsin, old_name="starname").distinct()


def build_before_images(movieexec: DataFrame, role_holders_df: DataFrame) -> DataFrame:
    """Return each executive's name, net worth and role flag before any change is applied."""
    before_images = project(
        movieexec, "certno", old_name="name", old_networth="networth"
    )
    return flag_matches(before_images, role_holders_df, "certno", "has_role")


def get_latest_change_images(cat: Catalogue, changes: DataFrame) -> DataFrame:
    """Return the change image of each existing executive's latest update in the batch."""
    updates = blanks_to_null(
        changes.where(col("op") == UPDATE).select("seq", *EXEC_COLUMNS)
    )
    return get_latest_per_key(updates, "certno").join(
        build_before_images(cat.movieexec, role_holders(cat)), "certno"
    )


def _is_rename_blocked() -> Column:
    return col("has_role") & col("old_name").isNotNull() & col("name").isNotNull()


def _has_risen_above_average(stats: NetWorthStats) -> Column:
    has_risen = (col("networth") > col("old_networth")) & (
        col("networth") > stats.average
    )
    return coalesce(has_risen, lit(False))


def guard_rename(images: DataFrame) -> DataFrame:
    """Silently keep the old name of an executive with a role, unless the old or new name is null."""
    return images.withColumn(
        "name", when(_is_rename_blocked(), col("old_name")).otherwise(col("name"))
    )


def fill_networth(images: DataFrame, stats: NetWorthStats) -> DataFrame:
    """Fill a null net worth with the maximum net worth."""
    return images.withColumn("networth", coalesce("networth", stats.highest))


def mark_promotions(images: DataFrame, stats: NetWorthStats) -> DataFrame:
    """Flag executives as ``promoted`` if they have no role and their net worth exceeds its old value and the average."""
    return images.withColumn(
        "promoted", ~col("has_role") & _has_risen_above_average(stats)
    )


def tag_actor_address(images: DataFrame, actors: DataFrame) -> DataFrame:
    """Wrap the new address in ``ACTOR_TAG`` if the old name appears in ``actors``."""
    tagged_address = concat_labels(ACTOR_TAG[0], col("address"), ACTOR_TAG[1])
    flagged_df = flag_matches(images, actors, "old_name", "acts")
    return flagged_df.withColumn(
        "address", when(col("acts"), tagged_address).otherwise(col("address"))
    ).drop("acts")


def apply_rules_to_latest_updates(cat: Catalogue, changes: DataFrame) -> DataFrame:
    """Apply all four rules to each executive's latest update, using the pre-batch state of the tables."""
    stats = NetWorthStats.of(cat.movieexec)
    images = fill_networth(guard_rename(get_latest_change_images(cat, changes)), stats)
    return tag_actor_address(mark_promotions(images, stats), get_actor_names(cat))


def before_image_struct() -> Column:
    """Return a row's name and net worth as a struct that serves as the before image of the next change."""
    return struct(col("name").alias("old_name"), col("networth").alias("old_networth"))


def with_previous_images(histories: OrderedGroups) -> OrderedGroups:
    """Set each update's old values from the executive's previous update, or from ``start`` for the first one."""
    previous_image = coalesce("sent_before", "start")
    return histories.add(sent_before=previous_non_null(before_image_struct())).derive(
        old_name=previous_image["old_name"], old_networth=previous_image["old_networth"]
    )


def guard_sequential_renames(histories: OrderedGroups) -> DataFrame:
    """Apply `guard_rename` to a sequence of updates, where each old name is the result of the previous update.

    No iteration is needed. A resulting name is null if and only if the submitted name is, so `with_previous_images`
    already determines which submitted names take effect, and the effective old name is the latest of those.
    """
    with_last_rename = histories.add(
        last_rename=previous_non_null(
            when(~_is_rename_blocked(), before_image_struct())
        )
    )
    return guard_rename(
        with_last_rename.derive(
            old_name=coalesce("last_rename", "start")["old_name"]
        ).rows
    )


def apply_rules_to_all_updates(
    updates: DataFrame,
    before_images: DataFrame,
    stats: NetWorthStats,
    actors: DataFrame,
) -> DataFrame:
    """Apply all four rules to every update in ``seq`` order, each against the result of the executive's previous one.

    ``before_images`` is the output of `build_before_images`. A promoted executive keeps the role in later updates.
    """
    initial_state = project(
        before_images,
        "certno",
        had_role="has_role",
        start=struct("old_name", "old_networth"),
    )
    histories = OrderedGroups.of(
        lookup(fill_networth(updates, stats), initial_state, "certno", "inner"),
        "certno",
        ["seq"],
    )
    histories = (
        with_previous_images(histories)
        .add(
            was_promoted=previous_non_null(when(_has_risen_above_average(stats), True))
        )
        .derive(has_role=col("had_role") | col("was_promoted").isNotNull())
    )
    result_df = tag_actor_address(
        mark_promotions(guard_sequential_renames(histories), stats), actors
    )
    return result_df.select("seq", *EXEC_COLUMNS, "promoted")


def studio_assignment_draw(seed: int) -> Column:
    """Return the seeded random value that selects the studio for an update's promotion."""
    return random_bits(seed, "post", "seq")


def build_studio_pool(cat: Catalogue) -> SamplingPool:
    """Build a sampling pool of all studios for assigning promoted executives."""
    return SamplingPool.of(
        project(cat.studio, studioname="name", old_presno="presno"), "studioname"
    )


def assign_random_studios(
    images: DataFrame, studio_pool: SamplingPool, seed: int
) -> DataFrame:
    """Assign a random studio to each promoted executive, sampling with replacement."""
    return studio_pool.pick(images.where("promoted"), studio_assignment_draw(seed))


def update_studio_presidents(studios: DataFrame, assignments: DataFrame) -> DataFrame:
    """Update each studio's president from its latest promotion. ``seq`` is null for studios without one."""
    return update_by_key(
        studios,
        project(assignments, "seq", name="studioname", presno="certno"),
        "name",
        ["presno"],
    )


def get_raises_after_update(updated_execs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the raises with a later ``seq`` than the executive's update, if any. The update overwrites earlier ones."""
    raises = get_changes_by_op(changes, RAISE, "certno", "amount")
    raises = lookup(
        raises, project(updated_execs, "certno", updated_at="seq"), "certno", "inner"
    )
    return raises.where(isnull("updated_at") | (col("seq") > col("updated_at"))).drop(
        "updated_at"
    )


def apply_raises_within_bounds(
    movieexec: DataFrame, raises: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply raises in ``seq`` order, rejecting only those that would overflow the net worth's declared type.

    Returns the updated executives and the rejected raises. Order matters only for executives whose absolute amounts
    could add up to an overflow, so only their raises are sorted.
    """

    def recompute_rejections(
        finalized_df: DataFrame, pending_df: DataFrame
    ) -> DataFrame:
        applied_amount = when(~col("is_refused"), col("amount")).cast(WIDE_MONEY_TYPE)
        combined_df = finalized_df.withColumn("is_open", lit(False)).unionByName(
            pending_df.withColumn("is_open", lit(True))
        )
        running_totals = {
            "added": sum_before(applied_amount),
            "nulls": sum_before(isnull("amount").cast("int")),
        }
        totals_df = (
            OrderedGroups.of(combined_df, "certno", ["seq"])
            .add(**running_totals)
            .rows.where("is_open")
        )
        would_overflow = (
            F.abs(col("networth") + col("added") + col("amount")) > MAX_MONEY
        )
        return totals_df.withColumn(
            "recomputed", (col("nulls") == 0) & would_overflow.eqNullSafe(True)
        )

    abs_totals = raises.groupBy("certno").agg(
        F.sum(F.abs("amount").cast(WIDE_MONEY_TYPE)).alias("reach")
    )
    at_risk_df = movieexec.join(abs_totals, "certno").where(
        F.abs("networth") + col("reach") > MAX_MONEY
    )
    at_risk_df, at_risk_count = materialize_with_count(
        at_risk_df.select("certno", "networth")
    )
    rejected_df = raises.where(lit(False))
    if at_risk_count:
        initial_df = lookup(raises, at_risk_df, "certno", "inner").withColumn(
            "is_refused", lit(False)
        )
        rejected_df = (
            settle(initial_df, "is_refused", "seq", recompute_rejections)
            .where("is_refused")
            .select(raises.columns)
        )
    updated_df = increment_by_key(
        movieexec, anti_join(raises, rejected_df, "seq"), "certno", "networth"
    )
    return (
        updated_df.withColumn("networth", col("networth").cast(MONEY)).select(
            EXEC_COLUMNS
        ),
        rejected_df,
    )


def build_new_hires(
    cat: Catalogue, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Assign the next certificate numbers to the batch's hires, ignoring any submitted ``certno``."""
    return assign_surrogate_keys(
        get_changes_by_op(changes, HIRE, *EXEC_VALUE_COLUMNS),
        cat.movieexec,
        "certno",
        run_time,
    )
