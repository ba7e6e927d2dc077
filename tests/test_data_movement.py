"""Tests that jobs avoid unnecessary shuffles, scans and intermediate rows while still returning correct results."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array, expr, lit

from backlot import Catalogue
from backlot.functions.draws import random_bits, random_int
from backlot.operators import graphs, joins, overlaps
from backlot.plans.analytics.careers import star_filmography, star_studio_runs
from backlot.plans.analytics.studios import top_stars_per_studio
from backlot.plans.learning.studios import recommend_studio_stars
from backlot.plans.nested import extension
from backlot.plans.nested.movies import build_movie_info
from backlot.plans.network import troupes
from backlot.plans.network.stars import costar_pairs
from backlot.plans.operations import mirror
from backlot.plans.operations.mirror import sync_catalogue_mirror
from backlot.plans.quality.integrity import catalogue_integrity_audit
from backlot.plans.reports.sql_access import starplays_view
from backlot.rules import sequential
from backlot.session import with_settings
from tests.support import (
    collect_multiset,
    changed,
    get_physical_plan,
    collect_rows,
    stored,
)


@pytest.fixture
def traced(spark, tiny):
    """The tiny catalogue with auto-broadcast off. Its credits (one repeated six times) appear in plans as a Range."""
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    credits_df = session.range(7).selectExpr(
        "if(id < 6, 'Star to star', 'Lost') AS movietitle",
        "if(id < 6, 1990, 1991) AS movieyear",
        "if(id < 6, 'Ada', 'Nobody') AS starname",
    )
    return Catalogue(session, tiny).replace(starsin=credits_df)


def count_credit_shuffles(*plans):
    """Return the maximum number of shuffles downstream of the traced credits in any of the physical plans."""
    shuffle_counts = []
    for plan in plans:
        ancestors = []
        for line in plan.splitlines():
            indent = re.match(r"[ :+-]*", line).end()
            ancestors = [node for node in ancestors if node[0] < indent] + [
                (indent, line[indent:].startswith("Exchange"))
            ]
            if "Range (0, 7" in line:
                shuffle_counts.append(sum(is_shuffle for _, is_shuffle in ancestors))
    return max(shuffle_counts)


def spy_on_row_counts(monkeypatch, module, name, place=0):
    """Patch a function and return a list that records the row count of positional argument `place` on each call."""
    original, row_counts = getattr(module, name), []

    def spy(*args, **kwargs):
        row_counts.append(args[place].count())
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return row_counts


@pytest.mark.parametrize("crowd", [4, 30])
def test_communities_match_full_label_propagation_without_rewriting_converged_nodes(
    spark, monkeypatch, crowd
):
    edges = [
        (a, b, 5)
        for start in range(0, 300, 5)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    edges += [(node, node + 1, 3) for node in range(299, 305)]
    members = range(304, 304 + crowd)
    nodes = range(304 + crowd)
    weights = defaultdict(Counter)
    for a, b, weight in edges + [(a, b, 2) for a, b in combinations(members, 2)]:
        weights[a][b] += weight
        weights[b][a] += weight
    skip_exprs = [
        random_int(random_bits(iteration, "resting node", "id"), 1, 4) == 1
        for iteration in range(60)
    ]
    skip_flags, labels = dict(
        collect_rows(spark.range(len(nodes)).select("id", array(*skip_exprs)))
    ), list(nodes)
    for iteration in range(60):
        votes = [Counter({label: 0}) for label in labels]
        for node in nodes:
            for neighbour, weight in weights[node].items():
                votes[node][labels[neighbour]] += weight
        best_labels = [
            min((-weight, label) for label, weight in vote.items())[1] for vote in votes
        ]
        labels = [
            labels[node] if skip_flags[node][iteration] else best_labels[node]
            for node in nodes
        ]

    def spy_write(df, **metrics):
        writes.append(original_write(df, **metrics))
        return writes[-1]

    original_write = graphs.write_measured
    writes = []
    schema = "a bigint, b bigint, weight bigint"
    monkeypatch.setattr(graphs, "write_measured", spy_write)
    class_members_df = spark.range(members.start, members.stop).selectExpr(
        "id AS node", "0L AS class"
    )
    classes = graphs.NodeClasses(
        class_members_df, spark.createDataFrame([(0, 0, 2)], schema)
    )
    communities_df = graphs.find_communities(
        spark.createDataFrame(edges, schema), 60, classes
    )
    assert collect_multiset(communities_df) == Counter(enumerate(labels))
    assert min(df.count() for df, _ in writes) < len(nodes) / 2


def test_pairs_with_one_shared_movie_are_not_materialized(spark, tiny, monkeypatch):
    names = [f"Player {number}" for number in range(100)]
    credits = [
        ("Film", year, name)
        for i, name in enumerate(names)
        for year in (i // 10, 10 + i % 10)
    ]
    movies = [{"title": "Film", "year": year} for year in range(20)]
    cat = changed(
        spark,
        tiny,
        movie=movies,
        moviestar=[{"name": name} for name in names],
        starsin=credits,
    )
    row_counts = spy_on_row_counts(monkeypatch, troupes, "write_counted")
    assert troupes.discover_star_troupes(spark, cat).isEmpty()
    assert max(row_counts) <= len(credits)


def test_birthdate_histogram_is_not_replicated_for_few_missing_genders(
    spark, monkeypatch
):
    def make_stars(count):
        columns = (
            "id AS seq",
            "string(id) AS name",
            "date_from_unix_date(int(id)) AS birthdate",
        )
        return spark.range(count).selectExpr(*columns, "'female' AS gender")

    monkeypatch.setattr(sequential, "SHORTEST_STRETCH", 5_000)
    row_counts = spy_on_row_counts(
        monkeypatch, sequential, "_genders_by_stretch", place=1
    )
    new_stars_df = make_stars(12_000).withColumn(
        "gender", expr("if(seq % 1000 = 0, NULL, gender)")
    )
    filled_df = sequential.fill_genders_sequentially(
        new_stars_df, make_stars(20_000), 42, follow_youngest=False
    )
    assert collect_multiset(filled_df.select("gender")) == {("female",): 12_000}
    assert max(row_counts) <= 20_000 + 12_000


def test_pagerank_iterations_do_not_shuffle_by_star_or_movie(spark, plans, monkeypatch):
    monkeypatch.setattr(graphs, "NEIGHBOURS_PER_ROW", 5)
    memberships_df = spark.range(200).selectExpr(
        "id div 2 AS star", "(id + 1) % 200 div 2 AS movie"
    )
    ranks = collect_rows(
        graphs.compute_pagerank(memberships_df, "star", "movie", 3, 0.85)
    )
    assert sorted(ranks) == [
        (star, 2, pytest.approx(0.01, rel=1e-12)) for star in range(100)
    ]
    assert not any(
        re.search(r"Exchange hashpartitioning\([^\n]*(star|movie)#", plan)
        for plan in plans[-3:]
    )


@pytest.mark.parametrize("modest_items", [10_000, 6])
def test_overlapping_pairs_joins_only_owners_above_item_threshold(
    spark, monkeypatch, modest_items
):
    rng = random.Random(5)
    shared_items = defaultdict(list)
    casts = [sorted(rng.sample(range(30), 5)) for _ in range(40)]
    for item, cast in enumerate(casts):
        for pair in combinations(cast, 2):
            shared_items[pair].append(item)
    rows = [(owner, item, item) for item, cast in enumerate(casts) for owner in cast]
    monkeypatch.setattr(overlaps, "MODEST_OWNER_ITEMS", modest_items)
    row_counts = spy_on_row_counts(monkeypatch, overlaps, "join_many_to_many")
    owner_items_df = spark.createDataFrame(rows, "owner bigint, item bigint, value int")
    expected = Counter(
        (*pair, len(items), min(items), max(items))
        for pair, items in shared_items.items()
        if len(items) > 1
    )
    assert (
        collect_multiset(
            overlaps.find_overlapping_pairs(owner_items_df, "owner", "item", "value")
        )
        == expected
    )
    assert row_counts == [
        sum(count for count in Counter(sum(casts, [])).values() if count > modest_items)
    ]


def test_costar_pairs_prunes_non_key_columns_and_reuses_name_exchange(traced, plans):
    columns = (
        "title AS movietitle",
        "year AS movieyear",
        "explode(array('Ada', 'Eli')) AS starname",
    )
    pairs_df = costar_pairs(
        traced.spark, traced.replace(starsin=traced.movie.selectExpr(*columns))
    )
    assert [tuple(row) for row in pairs_df.collect()] == [("Ada", "Eli", 5, 1990, 2010)]
    assert not any(re.search("birthdate|studioname", plan) for plan in plans)
    assert re.search(
        r"ReusedExchange \[_their__star#\d+L, _name#", get_physical_plan(pairs_df)
    )


def test_movie_info_shuffles_unskewed_credits_by_star_then_by_movie_without_partial_collect(
    traced, plans, monkeypatch
):
    monkeypatch.setattr(joins, "has_frequent_key", lambda *_: lit(False), raising=False)
    cast_df = build_movie_info(traced.spark, traced).selectExpr(
        "title", "inline(stars)"
    )
    assert collect_rows(cast_df.select("title", "name", "credit_cnt")) == [
        ("Star to star", "Ada", 6)
    ]
    assert count_credit_shuffles(*plans) == 2
    assert not re.search(r"Exchange[^\n]*\n[^\n]*partial_collect_list", plans[-1])


def test_hot_key_duplicates_are_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 5 = 0, -1, id) AS star", "id % 2 AS movie"
    )
    counts_df = joins.deduplicate_and_join(
        skewed_df, spark.range(-1, 2).toDF("star"), "star", "copies"
    )
    assert collect_multiset(counts_df) == Counter(
        [(-1, 0, 2000), (-1, 1, 2000), (1, 1, 1)]
    )
    assert re.search(
        r"partial_count[^\n]*\n[^\n]*Project[^\n]*\n[^\n]*Filter[^\n]*-1",
        get_physical_plan(counts_df),
    )


def test_sync_scans_mirror_credits_once(traced, tiny, plans):
    changes_df = sync_catalogue_mirror(traced.spark, tiny, mirror=traced)
    assert collect_multiset(changes_df.select("action", "status")) == {
        ("insert", "OK"): 4,
        ("update", "OK"): 1,
        ("delete", "OK"): 1,
    }
    assert sum(plan.count("Range (0, 7") for plan in plans) == 1


def test_sync_finds_referenced_parents_in_one_scan_per_table(traced, tiny, plans):
    columns = (
        "90 AS length",
        "'t' AS incolor",
        "'Alpha' AS studioname",
        "id AS producerno",
    )
    movies_df = traced.spark.range(3).selectExpr(
        "'Lost' AS title", "int(1990 + id) AS year", *columns
    )
    sync_catalogue_mirror(traced.spark, tiny, mirror=traced.replace(movie=movies_df))
    expected_scans = [
        "compare",
        "check the new credits",
        "find the needed studios and producers",
        "publish",
    ]
    assert sum(plan.count("Range (0, 3") for plan in plans) == len(expected_scans)
    assert not any("REPARTITION_BY_COL" in plan for plan in plans)


def test_sync_validates_new_credits_without_scanning_unchanged_credits(
    spark, tiny, monkeypatch
):
    def spy_check(df, *args, among):
        row_counts.append(spark.read.parquet(*among.inputFiles()).count())
        return original_check(df, *args, among=among)

    original_check = mirror.check_parent_exists
    row_counts = []
    monkeypatch.setattr(mirror, "check_parent_exists", spy_check)
    changes_df = sync_catalogue_mirror(
        spark, tiny, mirror=changed(spark, tiny, starsin=stored(tiny, "starsin")[1:])
    )
    assert collect_rows(changes_df) == [
        ("starsin", "Star to star", 1990, "Ada", None, "insert", "OK")
    ]
    assert max(row_counts) == 1


def test_extend_published_info_deduplicates_only_repeated_keys(
    spark, tiny, monkeypatch
):
    titles = ["New", "O'Brien", "Other", "New"]
    requests = [
        {"seq": seq, "title": title, "year": 2000, "studioname": "Alpha"}
        for seq, title in enumerate(titles)
    ]
    row_counts = spy_on_row_counts(monkeypatch, extension, "first_per_key")
    result_df = extension.extend_published_info(
        spark, changed(spark, tiny, movie_inserts=requests)
    )
    assert sorted(collect_rows(result_df.where("run = 2").select("pos", "item"))) == [
        (3, "New"),
        (4, "Other"),
    ]
    assert sum(row_counts) == 3


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_reference_flags_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    keys = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("A", 1),
        ("", 1),
        (None, 1),
        ("a", None),
        (None, None),
    ]
    child_df, parent_df = (
        spark.createDataFrame(rows, "title string, year int")
        for rows in (keys, [("a", 1), (None, 1)])
    )
    flagged_df = joins.flag_valid_references(
        child_df, parent_df, ["title", "year"], "known"
    )
    assert collect_multiset(flagged_df) == Counter(
        (*key, key == ("a", 1)) for key in keys
    )


def test_studio_runs_shuffle_credits_once_before_sorting(traced, plans):
    assert collect_rows(star_studio_runs(traced.spark, traced)) == [
        ("Ada", 0, "Alpha", 1, 1990, 1990)
    ]
    assert count_credit_shuffles(*plans) == 1


def test_filmography_shuffles_credits_once_before_sorting(traced, plans):
    assert collect_rows(star_filmography(traced.spark, traced)) == [
        ("Ada", 1, "Star to star", 1990, "Alpha", 1, None)
    ]
    assert count_credit_shuffles(*plans) == 1


def test_starplays_view_does_not_shuffle_credits(traced):
    view_df = starplays_view(traced.spark, traced)
    assert count_credit_shuffles(get_physical_plan(view_df)) == 0
    assert collect_multiset(traced.spark.sql("SELECT * FROM starplays")) == {
        ("Star to star", 1990, "Ada"): 6
    }


def test_recommendations_shuffle_credits_by_movie_then_by_studio_and_star(
    traced, plans
):
    assert collect_rows(recommend_studio_stars(traced.spark, traced, places=1)) == [
        ("Alpha", 1, "Ada", 1.5)
    ]
    assert count_credit_shuffles(*plans) == 2


def test_top_stars_shuffles_at_most_once_each_for_join_count_rank_and_studio_check(
    traced,
):
    top_stars_df = top_stars_per_studio(traced.spark, traced)
    assert count_credit_shuffles(get_physical_plan(top_stars_df)) <= 4
    assert collect_rows(top_stars_df) == [("Alpha", 1, "Ada", 1, 1990, 1990)]


def test_audit_shuffles_full_credit_rows_once(traced, plans):
    counts = {
        rule: count
        for rule, _, count in collect_rows(
            catalogue_integrity_audit(traced.spark, traced)
        )
        if count
    }
    assert counts == {"starsin_movie": 1, "starsin_star": 1, "starsin_repeat": 5}
    assert count_credit_shuffles(*plans) == 1
