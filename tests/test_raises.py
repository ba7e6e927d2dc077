"""Tests for raises that overflow the declared decimal type of the net worth column."""

from decimal import Decimal

from backlot import Catalogue
from backlot.plans.changes.executives import apply_raises, update_execs
from backlot.rules.executives import apply_raises_within_bounds, get_changes_by_op
from backlot.sources.snapshots import get_latest_snapshot
from tests.support import collect_by_seq, changed, collect_rows

MAX_NETWORTH = Decimal("9999999999999999.99")


def with_raises(spark, catalogue_dir, amounts):
    raises = [
        {"seq": seq, "op": "raise", "certno": certno, "amount": amount}
        for seq, (certno, amount) in enumerate(amounts)
    ]
    return changed(spark, catalogue_dir, exec_changes=raises + raises[:1])


def collect_networths(executives_df):
    return dict(collect_rows(executives_df.select("certno", "networth")))


def test_widened_networth_keeps_precision_across_updates(spark, tiny, tmp_path):
    apply_raises(spark, with_raises(spark, tiny, [(1, MAX_NETWORTH)]), tmp_path)
    name_update_catalogue = changed(
        spark,
        tiny,
        exec_changes=[{"seq": 1, "op": "update", "certno": 4, "name": "Di"}],
    )
    update_execs(
        spark,
        name_update_catalogue.overlay(get_latest_snapshot(spark, str(tmp_path)).folder),
        tmp_path,
    )
    updated_df = Catalogue(
        spark, get_latest_snapshot(spark, str(tmp_path)).folder
    ).movieexec
    assert collect_networths(updated_df) == {
        1: MAX_NETWORTH + 100,
        2: 300,
        3: None,
        4: MAX_NETWORTH + 100,
    }


def test_rejects_only_raises_that_overflow_when_applied_in_order(spark, tiny):
    amounts = [
        (1, MAX_NETWORTH - 110),
        (1, 5),
        (1, 50),
        (1, 5),
        (1, 1),
        (1, -60),
        (1, 50),
    ]
    amounts += [
        (2, MAX_NETWORTH),
        (2, 7),
        (3, MAX_NETWORTH),
        (4, MAX_NETWORTH),
        (4, None),
        (4, MAX_NETWORTH),
    ]
    catalogue = with_raises(spark, tiny, amounts)
    updated_df, rejected_df = apply_raises_within_bounds(
        catalogue.movieexec,
        get_changes_by_op(catalogue.exec_changes, "raise", "certno", "amount"),
    )
    assert collect_networths(updated_df) == {
        1: MAX_NETWORTH - 10,
        2: 307,
        3: None,
        4: None,
    }
    assert (
        sorted(collect_by_seq(rejected_df)) == [2, 4, 7, 10]
        and updated_df.schema == catalogue.movieexec.schema
    )
