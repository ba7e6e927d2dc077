"""Jobs that apply executive updates, raises, hires and promotions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from backlot.operators.changes import increment_by_key, update_by_key
from backlot.operators.columns import project
from backlot.operators.constraints import check_found, rejected
from backlot.operators.joins import semi_join, lookup
from backlot.operators.windows import (
    OrderedGroups,
    next_non_null,
    position,
    previous_non_null,
)
from backlot.rules import executives as rules
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_RUN_TIME, DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import EXEC_COLUMNS
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import publish_version


def _reject_unknown_execs(catalogue: Catalogue, changes_df: DataFrame) -> DataFrame:
    return rejected(check_found(changes_df, catalogue.movieexec, "certno"))


def update_execs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply each executive's latest update, subject to the rename guard, net-worth fill, promotion and actor tag rules.

    Publishes ``movieexec``, ``studio`` with its new presidents, and ``rejects``. Returns all executives.
    """
    catalogue = Catalogue.open(spark, source)
    change_images_df, studio_pool = run_in_parallel(
        spark,
        lambda: materialize(
            rules.apply_rules_to_latest_updates(catalogue, catalogue.exec_changes)
        ),
        lambda: rules.build_studio_pool(catalogue),
    )
    existing_df = catalogue.movieexec.withColumn("promoted", lit(False))
    updated_df = update_by_key(
        existing_df, change_images_df, "certno", [*rules.EXEC_VALUE_COLUMNS, "promoted"]
    )
    tables = {
        "movieexec": updated_df.select(EXEC_COLUMNS),
        "studio": rules.update_studio_presidents(
            catalogue.studio,
            rules.assign_random_studios(change_images_df, studio_pool, seed),
        ).drop("seq"),
        "rejects": _reject_unknown_execs(
            catalogue,
            rules.get_changes_by_op(
                catalogue.exec_changes, rules.UPDATE, *EXEC_COLUMNS
            ),
        ),
    }
    publish_version(spark, tables, output_dir)
    return project(
        updated_df, *EXEC_COLUMNS, updated=col("seq").isNotNull(), promoted="promoted"
    )


def promote_execs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Promote executives who have no role and whose net worth rose above the average to president of a random studio.

    Publishes ``studio`` and returns the promotions. If several get the same studio, ``holds_post`` marks the latest.
    """
    catalogue = Catalogue.open(spark, source)
    networth_stats, studio_pool = run_in_parallel(
        spark,
        lambda: rules.NetWorthStats.of(catalogue.movieexec),
        lambda: rules.build_studio_pool(catalogue),
    )
    change_images_df = rules.mark_promotions(
        rules.fill_networth(
            rules.get_latest_change_images(catalogue, catalogue.exec_changes),
            networth_stats,
        ),
        networth_stats,
    )
    promotions_df = rules.assign_random_studios(
        change_images_df, studio_pool, seed
    ).withColumnRenamed("networth", "new_networth")
    promotions_df = materialize(
        promotions_df.select(
            "certno", "seq", "old_networth", "new_networth", "studioname", "old_presno"
        )
    )
    publish_version(
        spark,
        {
            "studio": rules.update_studio_presidents(
                catalogue.studio, promotions_df
            ).drop("seq")
        },
        output_dir,
    )

    latest_seq_df = promotions_df.groupBy("studioname").agg(
        F.max("seq").alias("last_seq")
    )
    is_latest = col("seq").eqNullSafe(col("last_seq"))
    return project(
        lookup(promotions_df, latest_seq_df, "studioname"),
        *promotions_df.columns,
        holds_post=is_latest
    )


def apply_raises(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add each raise to the executive's net worth, and return the old and new values.

    Publishes ``movieexec`` and ``rejects``. ``networth`` is always written with precision 38, so totals are exact for
    any reader. A `Catalogue` reads it back with the declared precision of 18 as long as all totals fit.
    """
    catalogue = Catalogue.open(spark, source)
    raises_df = rules.get_changes_by_op(
        catalogue.exec_changes, rules.RAISE, "certno", "amount"
    )
    updated_df = materialize(
        increment_by_key(catalogue.movieexec, raises_df, "certno", "networth")
    )
    publish_version(
        spark,
        {
            "movieexec": updated_df.select(EXEC_COLUMNS),
            "rejects": _reject_unknown_execs(catalogue, raises_df),
        },
        output_dir,
    )
    return project(
        updated_df,
        "certno",
        old_networth="old_value",
        raise_cnt="change_cnt",
        networth="networth",
    )


def hire_execs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Assign the next certificate numbers and a creation timestamp to the new hires, and return them.

    Publishes ``movieexec``, in which existing executives have a null ``created_date``.
    """
    catalogue = Catalogue.open(spark, source)
    hires_df = rules.build_new_hires(catalogue, catalogue.exec_changes, run_time)
    execs_df = catalogue.movieexec.unionByName(
        hires_df.drop("seq"), allowMissingColumns=True
    )
    publish_version(spark, {"movieexec": execs_df}, output_dir)
    return hires_df.select("seq", "certno", "name", "networth", "created_date")


def exec_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``exec_history``, an SCD Type 2 history of each executive's values as submitted.

    The existing row is version 1. Each update that changes a value creates a new version, valid from its ``seq``.
    """
    catalogue = Catalogue.open(spark, source)
    updates_df = semi_join(
        rules.get_changes_by_op(catalogue.exec_changes, rules.UPDATE, *EXEC_COLUMNS),
        catalogue.movieexec,
        "certno",
    )
    tracked_values = struct(*rules.EXEC_VALUE_COLUMNS)
    versions_df = (
        OrderedGroups.of(
            catalogue.movieexec.unionByName(updates_df, allowMissingColumns=True),
            "certno",
            ["seq"],
        )
        .add(earlier=previous_non_null(tracked_values))
        .where(~tracked_values.eqNullSafe(col("earlier")))
        .add(version=position(), to_seq=next_non_null("seq"))
        .rows.withColumnRenamed("seq", "from_seq")
        .select(
            "certno",
            col("version").cast("int"),
            *rules.EXEC_VALUE_COLUMNS,
            "from_seq",
            "to_seq"
        )
    )
    return publish_version(spark, {"exec_history": versions_df}, output_dir).read(
        "exec_history"
    )
