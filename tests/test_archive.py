"""Test that archiving loses no rows and preserves referential integrity in both the archive and the live catalogue."""

import pytest
from backlot.plans.operations.archive import archive_old_movies
from tests.support import collect_rows


def values(rows, columns):
    return {tuple(row[name] for name in columns) for row in rows}


def test_president_is_kept_with_studio_in_both_archive_and_live(spark, tiny):
    placements = {
        (table, key): details
        for table, key, *details in collect_rows(
            archive_old_movies(spark, tiny, cut_off=2001)
        )
    }
    assert {
        key: details
        for (table, key), details in placements.items()
        if table in ("movieexec", "studio")
    } == {
        "Alpha": ["both", 2, 1],
        "Beta's": ["archive", 1, 0],
        "Gamma": ["live", 0, 1],
        "Idle": ["live", 0, 0],
        "1": ["both", 2, 1],
        "2": ["both", 1, 3],
        "3": ["archive", 1, 0],
        "4": ["live", 0, 0],
    }
    assert placements["movie", "Star to star|1990"] == ["archive", 3, 0] and placements[
        "moviestar", "Eli"
    ] == ["both", 1, 1]
