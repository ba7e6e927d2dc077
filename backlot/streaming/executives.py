"""Streaming jobs that apply the executive change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    when,
)

from backlot.functions.numbers import WIDE_MONEY_TYPE
from backlot.operators.changes import increment_by_key
from backlot.operators.columns import named, project
from backlot.operators.joins import semi_join, lookup
from backlot.operators.keys import KeySet
from backlot.operators.ranking import get_latest_per_key
from backlot.operators.sampling import SamplingPool
from backlot.rules import executives as rules
from backlot.session import run_in_parallel
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import empty_table
from backlot.sources.schemas import EXEC_COLUMNS
from backlot.sources.scratch import materialize, write_counted
from backlot.sources.snapshots import Tables, resolve_output_dir
from backlot.streaming.feeds import STORED_FEED, Feed, get_overlapping_log_entries
from backlot.streaming.live_tables import LiveTables

_APPLIED_UPDATES_SCHEMA = "seq bigint, certno bigint, promoted boolean"
_LEDGER_SCHEMA = "seq bigint, certno bigint, op string, amount decimal(18,2)"
_BALANCES_SCHEMA = f"certno bigint, networth {WIDE_MONEY_TYPE}, update_cnt bigint, raise_cnt bigint, last_seq bigint, set_at bigint"


def stream_exec_updates(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply updates sequentially, running the rename guard, fill, promotion and actor tag rules on the previous result.

    Maintains copies of ``movieexec`` and ``studio``. Batches must arrive in ``seq`` order, but may redeliver updates.
    The maximum and average net worth and the roles are computed once at startup, though a promotion adds a permanent
    role. Returns each updated executive with their update count and the ``seq`` of their promotion.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    initial_tables = cat.tables(["movieexec", "studio"])
    initial_tables |= {
        "role_holders": rules.role_holders(cat),
        "applied": empty_table(spark, _APPLIED_UPDATES_SCHEMA),
    }
    live, networth_stats, studio_pool, (actor_names, _) = run_in_parallel(
        spark,
        lambda: LiveTables.start(
            spark,
            root,
            initial_tables,
            keys={"movieexec": ["certno"], "studio": ["name"]},
        ),
        lambda: rules.NetWorthStats.of(cat.movieexec),
        lambda: SamplingPool.of(
            project(cat.studio, studioname="name", studio_address="address"),
            "studioname",
        ),
        lambda: write_counted(rules.get_actor_names(cat)),
    )

    def compute_changes(batch: DataFrame) -> Tables:
        incoming = rules.get_changes_by_op(batch, rules.UPDATE, *EXEC_COLUMNS)
        new_updates = incoming.join(
            get_overlapping_log_entries(live.read("applied"), batch), "seq", "left_anti"
        )
        exec_keys = KeySet.of(incoming, "certno")
        before_images = materialize(
            rules.build_before_images(
                live.read("movieexec", exec_keys), live.read("role_holders", exec_keys)
            )
        )
        name_keys = KeySet.of(
            before_images.select("old_name").union(incoming.select("name")), "old_name"
        )
        results = materialize(
            rules.apply_rules_to_all_updates(
                new_updates,
                before_images,
                networth_stats,
                name_keys.found_in(actor_names),
            )
        )
        studio_assignments = get_latest_per_key(
            rules.assign_random_studios(results, studio_pool, seed), "studioname"
        ).dropna(subset="studioname")
        return {
            "movieexec": get_latest_per_key(results, "certno"),
            "studio": project(
                studio_assignments,
                name="studioname",
                address="studio_address",
                presno="certno",
            ),
            "role_holders": results.where("promoted"),
            "applied": results,
        }

    live.follow(feed.read(cat, "exec_changes", root), feed, compute_changes)
    update_stats = (
        live.read("applied")
        .groupBy("certno")
        .agg(
            *named(
                update_cnt=count("*"),
                promoted_seq=F.min(when(col("promoted"), col("seq"))),
            )
        )
    )
    return live.read("movieexec").join(update_stats, "certno")


def _compute_updated_balances(
    movieexec: DataFrame,
    balances: DataFrame,
    new_entries: DataFrame,
    logged_entries: DataFrame,
) -> DataFrame:
    """Return the updated balances of the executives that have new ledger entries.

    A balance is the value of the latest update, whose ``seq`` is ``set_at``, plus all later raises. A newer update
    resets the balance; raises that follow it in ``seq`` but arrived earlier are reapplied from ``logged_entries``.
    """
    is_update = col("op") == rules.UPDATE
    update_seq = when(is_update, col("seq"))
    batch_stats = new_entries.groupBy("certno").agg(
        *named(
            new_updates=count_if(is_update),
            new_raises=count_if(~is_update),
            new_last_seq=F.max("seq"),
            new_set_at=F.max(update_seq),
            new_value=max_by("amount", update_seq),
        )
    )

    def add_counts(total_col: str, delta_col: str) -> Column:
        return coalesce(total_col, lit(0)) + col(delta_col)

    is_reset = ~greatest("set_at", "new_set_at").eqNullSafe(col("set_at"))
    current_networth = when(isnull("last_seq"), col("stored")).otherwise(
        col("networth")
    )
    opening_balances = materialize(
        project(
            batch_stats.join(
                project(movieexec, "certno", stored="networth"), "certno"
            ).join(balances, "certno", "left"),
            "certno",
            networth=when(is_reset, col("new_value")).otherwise(current_networth),
            update_cnt=add_counts("update_cnt", "new_updates"),
            raise_cnt=add_counts("raise_cnt", "new_raises"),
            last_seq=greatest("last_seq", "new_last_seq"),
            set_at=greatest("set_at", "new_set_at"),
            is_reset=is_reset,
        )
    )
    candidates = new_entries.withColumn("is_new", lit(True)).unionByName(
        logged_entries.withColumn("is_new", lit(False))
    )
    raises = (
        lookup(
            candidates.where(~is_update),
            opening_balances.select("certno", "set_at", "is_reset"),
            "certno",
            "inner",
        )
        .where(col("is_new") | col("is_reset"))
        .where(isnull("set_at") | (col("seq") > col("set_at")))
    )
    return increment_by_key(opening_balances, raises, "certno", "networth")


def stream_exec_networth(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    feed: Feed = STORED_FEED,
) -> DataFrame:
    """Apply net worth overwrites and raises as if in ``seq`` order, tolerating out-of-order and duplicate delivery.

    Maintains a ``ledger`` of changes and the ``balances`` of the affected executives, and returns the balances.
    An overwrite with a null value defaults to the maximum net worth at startup.
    """
    cat = Catalogue.open(spark, source)
    root = resolve_output_dir(spark, output_dir)
    initial_tables = {
        "ledger": empty_table(spark, _LEDGER_SCHEMA),
        "balances": empty_table(spark, _BALANCES_SCHEMA),
    }
    live = LiveTables.start(spark, root, initial_tables, keys={"balances": ["certno"]})
    overwrite_value = coalesce(
        "networth", rules.NetWorthStats.of(cat.movieexec).highest
    )
    amount = when(col("op") == rules.UPDATE, overwrite_value).otherwise(col("amount"))

    def compute_changes(batch: DataFrame) -> Tables:
        logged_entries = get_overlapping_log_entries(live.read("ledger"), batch)
        incoming = project(
            batch.where(col("op").isin(rules.UPDATE, rules.RAISE)),
            "seq",
            "certno",
            "op",
            amount=amount,
        )
        exec_keys = KeySet.of(incoming, "certno")
        matched_execs = materialize(
            exec_keys.found_in(cat.movieexec.select("certno", "networth"))
        )
        new_entries = materialize(
            semi_join(
                incoming.distinct().join(logged_entries, "seq", "left_anti"),
                matched_execs,
                "certno",
            )
        )
        return {
            "ledger": new_entries,
            "balances": _compute_updated_balances(
                matched_execs,
                live.read("balances", exec_keys),
                new_entries,
                logged_entries,
            ),
        }

    live.follow(feed.read(cat, "exec_changes", root), feed, compute_changes)
    return live.read("balances").drop("set_at")
