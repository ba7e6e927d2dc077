"""Load people and links into the ``parent`` and ``child`` tables with constraint validation."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from backlot.functions.text import blank_to_null
from backlot.operators.columns import project
from backlot.operators.constraints import OK, rejected
from backlot.operators.joins import lookup
from backlot.operators.numbering import add_row_numbers
from backlot.plans.operations.staged_run import REJECTS, StagedRun
from backlot.rules.people import (
    TABLE_SCHEMAS,
    append_loaded_rows,
    validate_load_requests,
)
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import create_literal_df
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import (
    Snapshot,
    Tables,
    resolve_output_dir,
    publish_version,
    recreate_tables,
)

# Synthetic person and link used to seed newly created tables.
INITIAL_ROWS = {
    "parent": [{"name": "H0", "age": 23, "address": "부산시 남구"}],
    "child": [{"num": 0, "name": "H0"}],
}


def _apply_load_requests(
    snapshot: Snapshot, requests: DataFrame, seed: int
) -> tuple[DataFrame, Tables]:
    parent = snapshot.read("parent")
    child = snapshot.read("child")
    outcomes = materialize(validate_load_requests(requests, parent, child))
    return outcomes, {
        **append_loaded_rows(outcomes, parent, child, seed),
        REJECTS: rejected(outcomes),
    }


def _load(
    cat: Catalogue, output_dir: str | None, seed: int
) -> tuple[DataFrame, Snapshot]:
    root = resolve_output_dir(cat.spark, output_dir)
    outcomes, tables = _apply_load_requests(
        recreate_tables(cat.spark, TABLE_SCHEMAS, root), cat.load_requests, seed
    )
    return outcomes, publish_version(cat.spark, tables, root)


def constrained_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Truncate the ``parent`` and ``child`` tables, load the requests, and return each request's status.

    Requests that violate a constraint are published to ``rejects`` without failing the load.
    """
    outcomes, _ = _load(Catalogue.open(spark, source), output_dir, seed)
    return outcomes.select("seq", "status", "loaded")


def constrained_load_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the constrained load and return each parent row joined to the child row from the same request."""
    outcomes, snapshot = _load(Catalogue.open(spark, source), output_dir, seed)
    loaded = project(
        outcomes.where("loaded"), "name", num="seq", address_is_made=isnull("address")
    )
    parents = snapshot.read("parent").join(loaded, "name")
    is_generated = col("address_is_made")
    return project(
        parents.join(project(snapshot.read("child"), "num", child_name="name"), "num"),
        "num",
        "name",
        "age",
        address=when(~is_generated, col("address")),
        made_address=when(is_generated, col("address")),
        child_name="child_name",
    )


def load_onto_stored_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    stored: str | None = None,
    deliveries: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Incrementally load the requests into ``parent`` and ``child``, validating them against all existing rows.

    The tables are read from the ``stored`` directory if given, or else seeded with `INITIAL_ROWS`. Requests are
    assigned round-robin in ``seq`` order to ``deliveries`` runs. Each run publishes both tables and its ``rejects`` as
    ``run-N``, and is skipped on a restart with the same ``output_dir``. Returns each request's run and status, plus
    the parent's age (joined on name) and the child's name (joined on ``seq``) from the final tables.
    """

    def create_initial_tables(_: Catalogue) -> Tables:
        return {
            name: create_literal_df(spark, rows, TABLE_SCHEMAS[name])
            for name, rows in INITIAL_ROWS.items()
        }

    def load_batch(run_number: int, base_snapshot: Snapshot, _: Catalogue) -> Tables:
        return _apply_load_requests(
            base_snapshot, requests.where(col("run") == run_number), seed
        )[1]

    cat = Catalogue.open(spark, source)
    runs = StagedRun(
        cat,
        output_dir,
        job="load onto stored tables",
        stored=stored,
        deliveries=deliveries,
        seed=seed,
    )
    requests = add_row_numbers(cat.load_requests, ["seq"], "run").rows
    requests = requests.withColumn(
        "run", ((col("run") - 1) % deliveries + 1).cast("int")
    )
    snapshot = (
        Snapshot(spark, stored)
        if stored
        else runs.publish("start", create_initial_tables)
    )
    rejects = []
    for run_number in range(1, deliveries + 1):
        snapshot = runs.publish(
            f"run-{run_number}", partial(load_batch, run_number, snapshot)
        )
        rejects.append(snapshot.read(REJECTS).select("seq", "status"))

    ages = project(snapshot.read("parent"), "name", stored_age="age")
    outcomes = lookup(
        project(requests, "seq", "run", name=blank_to_null("name")), ages, "name"
    )
    outcomes = outcomes.join(
        reduce(DataFrame.unionByName, rejects), "seq", "left"
    ).fillna({"status": OK})
    outcomes = outcomes.join(
        project(snapshot.read("child"), seq="num", child_name="name"), "seq", "left"
    )
    return outcomes.select("seq", "run", "status", "stored_age", "child_name")
