"""Tests for diffing the catalogue against a stale mirror and syncing the mirror."""

from collections import Counter
from decimal import Decimal

import pytest

from backlot.plans.operations import mirror
from backlot.plans.operations.mirror import catalogue_differences, sync_catalogue_mirror
from backlot.sources.schemas import RECORD_KEYS, SCHEMAS
from backlot.sources.snapshots import get_latest_snapshot
from tests.support import (
    collect_multiset,
    changed,
    read_published_rows,
    collect_rows,
    stored,
    write_catalogue,
)


def get_referenced_records(table, row):
    """Return a (parent table, key) pair for each foreign key in a row tuple, skipping keys that contain nulls."""
    foreign_keys = {
        "studio": [("movieexec", row[2:])],
        "movie": [("studio", row[4:5]), ("movieexec", row[5:])],
        "starsin": [("movie", row[:2]), ("moviestar", row[2:])],
    }
    return [
        (parent, key) for parent, key in foreign_keys.get(table, []) if None not in key
    ]


def index_by_key(table, rows):
    row_counts = Counter(
        tuple(row[name] for name in SCHEMAS[table].names) for row in rows
    )
    return {
        row[: len(RECORD_KEYS[table])]: (row, count)
        for row, count in row_counts.items()
    }


def reference_sync(folder):
    table_order = ["movieexec", "studio", "movie", "moviestar", "starsin"]
    studio_star_rows = stored(folder, "mirror_studio_star")
    source = {
        table: index_by_key(table, stored(folder, table)) for table in table_order
    }
    target = {
        table: index_by_key(table, stored(folder, f"mirror_{table}"))
        for table in ("movie", "movieexec", "starsin")
    }
    target["studio"] = index_by_key(
        "studio", [row for row in studio_star_rows if row["is_studio"]]
    )
    target["moviestar"] = index_by_key(
        "moviestar", [row for row in studio_star_rows if not row["is_studio"]]
    )
    change_log = []
    for table in table_order:
        for key, record in source[table].items():
            if target[table].get(key) != record:
                parents_exist = all(
                    parent_key in target[parent]
                    for parent, parent_key in get_referenced_records(table, record[0])
                )
                change_log.append(
                    (
                        table,
                        key,
                        "update" if key in target[table] else "insert",
                        "OK" if parents_exist else "FK_PARENT",
                    )
                )
                if parents_exist:
                    target[table][key] = record
    for table in reversed(table_order):
        referenced = {
            ref
            for child in table_order
            for row, _ in target[child].values()
            for ref in get_referenced_records(child, row)
        }
        for key in target[table].keys() - source[table].keys():
            change_log.append(
                (
                    table,
                    key,
                    "delete",
                    "FK_CHILD" if (table, key) in referenced else "OK",
                )
            )
            if (table, key) not in referenced:
                del target[table][key]
    return change_log, target


def test_differences_report_duplicate_counts_and_changed_values(spark, tiny):
    executives = [
        (1, "Ada", None, Decimal("0.5")),
        *stored(tiny, "movieexec")[1:3],
        (5, None, None, None),
    ]
    credits = [*stored(tiny, "starsin"), ("Star to star", 1990, "Ada")]
    other = changed(spark, tiny, movieexec=executives, starsin=credits)
    changed_values = ("address", "London, UK", None), ("networth", "100.00", "0.50")
    assert set(collect_rows(catalogue_differences(spark, tiny, other=other))) == {
        ("movieexec", None, None, None, 1, "changed", 1, 1, changed_values),
        ("movieexec", None, None, None, 4, "only_catalogue", 1, 0, ()),
        ("movieexec", None, None, None, 5, "only_mirror", 0, 1, ()),
        ("starsin", "Star to star", 1990, "Ada", None, "copies", 1, 2, ()),
    }
    assert catalogue_differences(spark, tiny, other=tiny).isEmpty()


@pytest.mark.parametrize("catalogue", ["awkward", "sample"])
def test_sync_matches_row_by_row_reference(
    spark, request, tmp_path, monkeypatch, catalogue
):
    monkeypatch.setattr(mirror, "COPIES_PER_TASK", 3)
    folder = request.getfixturevalue(catalogue)
    expected_changes, expected_tables = reference_sync(folder)
    changes = collect_rows(sync_catalogue_mirror(spark, folder, tmp_path))
    key_slices = {
        "movie": slice(1, 3),
        "starsin": slice(1, 4),
        "movieexec": slice(4, 5),
    }
    assert Counter(
        (row[0], row[key_slices.get(row[0], slice(3, 4))], *row[5:]) for row in changes
    ) == Counter(expected_changes)
    assert all(
        collect_multiset(read_published_rows(tmp_path, table)) == dict(records.values())
        for table, records in expected_tables.items()
    )
    rejected = Counter(row for row in changes if row[-1] != "OK")
    assert collect_multiset(read_published_rows(tmp_path, "rejects")) == rejected
    assert {row[-1] for row in rejected} == {"FK_PARENT", "FK_CHILD"}
    if catalogue == "awkward":
        synced_folder = get_latest_snapshot(spark, str(tmp_path)).folder
        assert (
            collect_multiset(sync_catalogue_mirror(spark, folder, mirror=synced_folder))
            == rejected
        )


def test_only_retained_child_rows_block_parent_deletes(spark, tiny, tmp_path):
    movies = [
        ("Old", 1950, None, None, "Gone", 8),
        ("Old", 1950, 60, None, None, None),
        ("Old", None, *[None] * 4),
    ]
    movies += [("Unplayed", 1950, None, None, "Closed", 9), (None, 1950, *[None] * 4)]
    unchanged_credits = [
        ("Old", 1950, None),
        ("Old", None, "Gone"),
        (None, 1950, None),
        (None, None, None),
    ]
    mirror_only_rows = {
        "movie": movies,
        "movieexec": [{"certno": 8}, {"certno": 9}],
        "studio": [{"name": "Gone"}, {"name": "Closed", "presno": 9}],
        "moviestar": [
            {"name": name} for name in ("Gone", "Closed", "Kept", "Refused", "")
        ],
    }
    credits = [*unchanged_credits, ("Lost", 1950, "Kept"), ("Lost", 1950, "Kept")]
    stale_mirror = {
        table: [*stored(tiny, table), *rows] for table, rows in mirror_only_rows.items()
    }
    stale_mirror = changed(
        spark, tiny, **stale_mirror, starsin=[*credits, ("Unplayed", 1950, "")]
    )
    cat = changed(
        spark,
        tiny,
        starsin=[*unchanged_credits, ("Lost", 1950, "Kept"), ("Lost", 1950, "Refused")],
    )
    changes_df = sync_catalogue_mirror(spark, cat, tmp_path, mirror=stale_mirror)
    assert collect_multiset(
        changes_df.where("status = 'FK_CHILD'").drop("action", "status")
    ) == {
        ("movie", "Old", 1950, None, None): 1,
        ("moviestar", None, None, "Gone", None): 1,
        ("moviestar", None, None, "Kept", None): 1,
        ("studio", None, None, "Gone", None): 1,
        ("movieexec", None, None, None, 8): 1,
    }
    assert collect_multiset(read_published_rows(tmp_path, "starsin")) == Counter(
        credits
    )
    assert collect_multiset(read_published_rows(tmp_path, "movie")) == collect_multiset(
        stored(tiny, "movie")
    ) + Counter(movies[:2])


def test_syncing_empty_tables_publishes_empty_tables(spark, tmp_path):
    assert sync_catalogue_mirror(
        spark, write_catalogue(tmp_path / "empty"), tmp_path / "out"
    ).isEmpty()
    assert not any(
        read_published_rows(tmp_path / "out", table)
        for table in [*RECORD_KEYS, "rejects"]
    )
