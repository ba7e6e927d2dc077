"""Test the co-star graph jobs against reference algorithms and on synthetic catalogues with known structure."""

import random
from collections import Counter

import pytest

from backlot.operators import graphs
from backlot.operators.joins import join_many_to_many
from backlot.plans.network import troupes as troupe_search
from backlot.plans.network.stars import (
    costar_components,
    costar_pairs,
    degrees_of_separation,
    star_influence,
)
from backlot.plans.network.troupes import discover_star_troupes
from tests.awkward import generate_edge_case_tables
from tests.row_by_row import ReferenceModel
from tests.support import (
    collect_multiset,
    changed,
    collect_records,
    collect_rows,
    write_catalogue,
)


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write the edge-case catalogue plus an attached chain, a disconnected component and a star without credits."""
    tables = generate_edge_case_tables()
    chain = [
        ["Ada", "Link 0"],
        ["Link 0", "Link 1", "Link 1b"],
        ["Link 1b", "Link 1", "Link 2"],
    ]
    casts = [*chain, ["Isle A", "Isle B"], ["Solo"]]
    tables["movie"] += [{"title": "Chain", "year": year} for year in range(len(casts))]
    tables["starsin"] += [
        ("Chain", year, name) for year, cast in enumerate(casts) for name in cast
    ]
    tables["moviestar"] += [
        {"name": name}
        for name in {name for cast in casts[1:] for name in cast} | {"Idle"}
    ]
    return write_catalogue(tmp_path_factory.mktemp("network"), **tables)


def breadth_first_search(origin, casts):
    visited, frontier = {origin: (0, None)}, {origin}
    while frontier:
        distance, predecessors = visited[min(frontier)][0] + 1, {}
        for cast in casts.values():
            for name in cast - set(visited) if cast & frontier else ():
                predecessors.setdefault(name, set()).update(cast & frontier)
        visited |= {
            name: (distance, min(costars)) for name, costars in predecessors.items()
        }
        frontier = set(predecessors)
    return visited


def test_connected_components_match_bfs(spark, network):
    model, expected = ReferenceModel(network), []
    casts = model.casts()
    for name in model.stars:
        component = set(breadth_first_search(name, casts))
        expected.append(
            (
                name,
                min(component),
                len(component),
                sum(bool(cast & component) for cast in casts.values()),
            )
        )
    assert collect_multiset(costar_components(spark, network)) == Counter(expected)


@pytest.mark.parametrize("origin", [None, "Isle B", "Nobody"])
def test_degrees_of_separation_match_bfs(spark, network, monkeypatch, origin):
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 2)
    model = ReferenceModel(network)
    movie_counts = Counter(
        name
        for cast in model.casts().values()
        for name in cast
        if model.stars[name]["birthdate"]
    )
    visited = breadth_first_search(
        origin or min(movie_counts, key=lambda name: (-movie_counts[name], name)),
        model.casts(),
    )
    expected = Counter((name, *visited.get(name, (None, None))) for name in model.stars)
    assert (
        collect_multiset(degrees_of_separation(spark, network, origin=origin))
        == expected
    )


def test_star_influence_matches_reference_pagerank(spark, network, monkeypatch):
    monkeypatch.setattr(graphs, "NEIGHBOURS_PER_ROW", 5)
    casts = ReferenceModel(network).casts().values()
    movie_counts = Counter(name for cast in casts for name in cast)
    scores = dict.fromkeys(movie_counts, 1 / len(movie_counts))
    for _ in range(10):
        contributions = Counter()
        for cast in casts:
            contributions.update(
                dict.fromkeys(
                    cast,
                    sum(scores[name] / movie_counts[name] for name in cast) / len(cast),
                )
            )
        scores = {
            name: 0.15 / len(movie_counts) + 0.85 * contributions[name]
            for name in movie_counts
        }
    result = collect_rows(star_influence(spark, network))
    assert sorted(row[:2] for row in result) == sorted(movie_counts.items())
    assert {name: score for name, _, score in result} == pytest.approx(
        scores, rel=1e-12
    )


def test_detects_known_troupes_despite_guest_and_placeholder_credits(spark, tmp_path):
    rng = random.Random(7)
    troupes = {f"Studio {i}": [f"Member {i}-{j}" for j in range(6)] for i in range(8)}
    members = [name for troupe in troupes.values() for name in troupe]
    movies = [
        {"title": studio, "year": year, "studioname": studio}
        for studio in troupes
        for year in range(1990, 2002)
    ]
    credits = [
        (movie["title"], movie["year"], name)
        for movie in movies
        for name in [
            *rng.sample(troupes[movie["title"]], 4),
            rng.choice(members),
            "Uncredited",
            "Uncredited",
            None,
        ]
    ]
    stars = [{"name": name} for name in [*members, "Uncredited"]]
    catalogue_dir = write_catalogue(
        tmp_path, movie=movies, moviestar=stars, starsin=credits
    )
    actual = {}
    for row in collect_records(discover_star_troupes(spark, catalogue_dir)):
        assert (
            row["star_cnt"] == 6
            and row["movie_cnt"] == 12
            and (row["first_year"], row["last_year"]) == (1990, 2001)
        )
        actual.setdefault((row["troupe"], row["home_studio"]), set()).add(row["name"])
    assert actual == {
        (names[0], studio): set(names) for studio, names in troupes.items()
    }


def write_cast_catalogue(catalogue_dir, casts):
    return write_catalogue(
        catalogue_dir,
        movie=[{"title": "Film", "year": year} for year in range(len(casts))],
        moviestar=[
            {"name": name} for name in {name for cast in casts for name in cast}
        ],
        starsin=[
            ("Film", year, name) for year, cast in enumerate(casts) for name in cast
        ],
    )


def test_troupe_detection_converges_or_raises_at_iteration_limit(spark, tmp_path):
    ring = [f"Player {i:02}" for i in range(16)]
    catalogue_dir = write_cast_catalogue(
        tmp_path, [(ring[i - 1], ring[i]) for i in range(len(ring))] * 2
    )
    assert collect_multiset(
        discover_star_troupes(spark, catalogue_dir).select("troupe", "name")
    ) == Counter((ring[0], n) for n in ring)
    with pytest.raises(RuntimeError, match="not settled"):
        discover_star_troupes(spark, catalogue_dir, most_iterations=6)


def test_large_shared_cast_forms_troupe_without_quadratic_join(
    spark, tmp_path, monkeypatch
):
    def join_and_record_count(*args):
        join_row_counts.append((joined_df := join_many_to_many(*args)).count())
        return joined_df

    large_cast = [f"Extra {i:04}" for i in range(3000)]
    join_row_counts = []
    monkeypatch.setattr(troupe_search, "join_many_to_many", join_and_record_count)
    troupes_df = discover_star_troupes(
        spark,
        write_cast_catalogue(tmp_path, [large_cast, large_cast, *zip(large_cast[::2])]),
    )
    assert collect_multiset(troupes_df.select("troupe", "star_cnt", "movie_cnt")) == {
        (large_cast[0], 3000, 2): 3000
    }
    assert max(join_row_counts) <= 4 * len(large_cast)


def test_clique_within_large_cast_does_not_split_troupe(spark, tmp_path):
    large_cast = [f"Extra {i:02}" for i in range(51)]
    troupes_df = discover_star_troupes(
        spark,
        write_cast_catalogue(
            tmp_path,
            [large_cast, large_cast, large_cast[:5], large_cast[:5], *[[]] * 1000],
        ),
    )
    assert collect_multiset(troupes_df.select("troupe", "star_cnt")) == {
        (large_cast[0], 51): 51
    }


def test_troupes_are_independent_of_large_cast_threshold(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    names = [f"Player {i:02}" for i in range(48)]
    rng.shuffle(names)
    casts = [
        names[start:end]
        for start, end in [(0, 14), (10, 22), (20, 27), (26, 42), (40, 48)]
    ] * 2
    casts += [rng.sample(names, 3) for _ in range(5)] * 2 + [
        rng.sample(names, size) for size in (2, 4, 5, 11)
    ]
    catalogue_dir = write_cast_catalogue(tmp_path, [*casts, *[[]] * 200])
    results = []
    for threshold in (len(names), 8, 0):
        monkeypatch.setattr(troupe_search, "LARGEST_PAIRED_CAST", threshold)
        results.append(collect_multiset(discover_star_troupes(spark, catalogue_dir)))
    assert len({troupe for troupe, *_ in results[0]}) > 1
    assert results[0] == results[1] == results[2]


def test_costar_pairs_ignore_null_duplicate_and_orphaned_credits(spark, tiny):
    movies = [
        ("Star to star", 1990),
        ("Star to star", 2010),
        ("Star to star", None),
        (None, 2000),
        ("Lost", 2000),
    ]
    credits = [
        (*movie, name)
        for movie in movies
        for name in ("Eli", "Ada", "Ada", "Nobody", None)
    ]
    credits += [("O'Brien", 2000, name) for name in ("Ada", "Fay", "Fay")]
    assert collect_rows(costar_pairs(spark, changed(spark, tiny, starsin=credits))) == [
        ("Ada", "Eli", 2, 1990, 2010)
    ]
    assert costar_pairs(spark, changed(spark, tiny, starsin=[])).isEmpty()


def test_duplicate_star_is_paired_once_per_row(spark, tiny):
    credits = [
        ("Star to star", year, name) for year in (1990, 2010) for name in ("Ada", "Eli")
    ]
    catalogue = changed(
        spark,
        tiny,
        starsin=credits,
        moviestar=[{"name": name} for name in ("Ada", "Ada", "Eli")],
    )
    assert sorted(collect_rows(costar_pairs(spark, catalogue))) == [
        ("Ada", name, 2, 1990, 2010) for name in ("Ada", "Eli", "Eli")
    ]
