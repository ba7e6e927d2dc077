"""Load people into a parent table and references to them into a child table, enforcing every constraint type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from backlot.functions.draws import random_address
from backlot.operators.columns import blanks_to_null, project
from backlot.operators.constraints import (
    FK_CHILD,
    FK_PARENT,
    UNIQUE,
    accepted,
    check_not_null,
    check_predicate,
    check_sizes,
    check_unique,
    is_ok,
    flag_violation,
)
from backlot.operators.joins import flag_matches, lookup

TABLE_SCHEMAS = {
    "parent": "name string, age int, address string",
    "child": "num bigint, name string",
}

# Column constraints of the parent table. Both age bounds are exclusive.
MAX_LENGTHS = {"name": 100, "address": 200}
MAX_DIGITS = {"age": 3}
AGE_BOUNDS = (10, 110)

# Follow-up operations that a request can specify.
DELETE_PARENT = "delete_parent"
UPDATE_CHILD = "update_child"


def check_people(requests: DataFrame) -> DataFrame:
    """Apply the row-level checks: OTHER (size limits), NOT_NULL and CHECK."""
    checked_df = check_not_null(
        check_sizes(blanks_to_null(requests), MAX_LENGTHS, MAX_DIGITS), ["name", "age"]
    )
    return check_predicate(
        checked_df, (col("age") > AGE_BOUNDS[0]) & (col("age") < AGE_BOUNDS[1])
    )


def validate_load_requests(
    requests: DataFrame, parent: DataFrame, child: DataFrame
) -> DataFrame:
    """Label each request with its first constraint violation and the rows it inserts. The tables may be non-empty.

    ``loaded`` means the parent row was inserted. ``linked`` means a child row was inserted too, with ``child_name`` as
    its final name; this fails if ``seq`` already exists as a child's ``num``. Neither row is rolled back if the
    follow-up operation is rejected. Deleting the parent is always rejected, since the child exists by then. The
    child's foreign key can be updated to null or to a parent that already exists at that point.
    """
    checked_df = check_people(requests)
    inserts_df = check_unique(checked_df, parent, "name").withColumn("loaded", is_ok())
    inserts_df = flag_matches(inserts_df, project(child, seq="num"), "seq", "is_taken")
    inserts_df = flag_violation(inserts_df, col("is_taken"), UNIQUE).withColumn(
        "linked", is_ok()
    )
    all_parents = (
        accepted(checked_df)
        .select("name", "seq")
        .unionByName(parent.select("name"), allowMissingColumns=True)
    )
    # Pre-existing parents have a null seq, which sorts before every request when wrapped in a struct.
    parent_first_seen = all_parents.groupBy(col("name").alias("new_name")).agg(
        F.min(struct("seq")).alias("arrival")
    )

    is_child_update = col("extra") == UPDATE_CHILD
    is_valid_reference = col("new_name").isNull() | coalesce(
        col("arrival") <= struct("seq"), lit(False)
    )
    outcomes = flag_violation(
        lookup(inserts_df, parent_first_seen, "new_name"),
        col("extra") == DELETE_PARENT,
        FK_CHILD,
    )
    outcomes = flag_violation(
        outcomes, is_child_update & ~is_valid_reference, FK_PARENT
    )
    child_name = when(is_child_update & is_valid_reference, col("new_name")).otherwise(
        col("name")
    )
    return project(
        outcomes, *requests.columns, "status", "loaded", "linked", child_name=child_name
    )


def append_loaded_rows(
    outcomes: DataFrame, parent: DataFrame, child: DataFrame, seed: int
) -> dict[str, DataFrame]:
    """Return both tables with the loaded rows appended. New parents without an address get a synthetic one."""
    address = coalesce("address", random_address(seed, "seq"))
    new_parents = project(outcomes.where("loaded"), "name", "age", address=address)
    new_children = project(outcomes.where("linked"), num="seq", name="child_name")
    return {
        "parent": parent.unionByName(new_parents),
        "child": child.unionByName(new_children),
    }
