"""Tests that sketches stay within their error bounds and models outperform their baselines on held-out movies."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from backlot import Catalogue
from backlot.plans.analytics.studios import approx_stars_per_studio
from backlot.plans.analytics.years import approx_length_quantiles
from backlot.plans.learning.attributes import learn_movie_color, learn_movie_length
from backlot.plans.learning.evaluation import is_held_out
from backlot.plans.learning.studios import learn_movie_studio, recommend_studio_stars
from tests.row_by_row import ReferenceModel, movie_key
from tests.support import (
    collect_multiset,
    read_published_rows,
    collect_records,
    repartition_catalogue,
    collect_rows,
    get_sample_folder,
)


@pytest.fixture(scope="module")
def medium():
    return get_sample_folder("sf0.01")


def held_out(title):
    return len(title) % 5 == 0


def test_star_estimates_are_exact_for_small_studios(spark, awkward):
    model = ReferenceModel(awkward)
    stars_by_studio = {}
    for title, year, name in model.credits:
        studio = model.movies.get((title, year), {}).get("studioname")
        if studio in model.studios and name is not None:
            stars_by_studio.setdefault(studio, []).append(name)
    expected = Counter(
        (studio, len(names), len(set(names)))
        for studio, names in stars_by_studio.items()
    )
    assert collect_multiset(approx_stars_per_studio(spark, awkward)) == expected


def test_star_estimates_for_large_studio_are_within_tolerance_and_ignore_duplicates(
    spark, tiny
):
    credits_df = spark.range(0, 150_000, 1, 2).selectExpr(
        "'바다' movietitle", "2005 movieyear", "'Star ' || id starname"
    )
    original, duplicated = (
        approx_stars_per_studio(
            spark, Catalogue(spark, tiny).replace(starsin=df)
        ).first()
        for df in (credits_df, credits_df.union(credits_df).repartition(7))
    )
    assert (original.credit_cnt, duplicated.credit_cnt) == (150_000, 300_000)
    assert (
        original.star_estimate
        == duplicated.star_estimate
        == pytest.approx(150_000, rel=0.04)
    )


@pytest.mark.parametrize("catalogue", ["awkward", "medium"])
def test_length_quantiles_are_within_rank_error_bound(spark, request, catalogue):
    folder = request.getfixturevalue(catalogue)
    lengths_by_decade = {}
    for movie in ReferenceModel(folder).movies.values():
        if movie["length"] is not None:
            lengths_by_decade.setdefault(movie["year"] // 10 * 10, []).append(
                movie["length"]
            )
    result = collect_rows(approx_length_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (decade, len(lengths)) for decade, lengths in lengths_by_decade.items()
    )
    for decade, count, *estimates in result:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            ranks = [
                rank
                for rank, length in enumerate(
                    sorted(lengths_by_decade[decade]), start=1
                )
                if length == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_length_model_outperforms_mean_baseline(spark, medium, tmp_path):
    movies = ReferenceModel(medium).movies.values()
    train_mean = mean(
        row["length"]
        for row in movies
        if row["length"] is not None and not held_out(row["title"])
    )
    predictions = collect_records(learn_movie_length(spark, medium, tmp_path))
    movies_to_predict = [
        row for row in movies if row["length"] is None or held_out(row["title"])
    ]
    assert sorted(map(movie_key, predictions)) == sorted(
        map(movie_key, movies_to_predict)
    )
    test_rows = [row for row in predictions if row["usage"] == "test"]
    model_mae = mean(abs(row["length"] - row["predicted_length"]) for row in test_rows)
    baseline_mae = mean(abs(row["length"] - train_mean) for row in test_rows)
    assert model_mae <= 0.75 * baseline_mae
    assert collect_rows(read_published_rows(tmp_path, "scores"))[0][
        1:
    ] == pytest.approx((len(test_rows), model_mae, baseline_mae))


def test_color_model_outperforms_constant_baseline(spark, medium, tmp_path):
    test_rows = collect_records(
        learn_movie_color(spark, medium, tmp_path).where("usage = 'test'")
    )
    assert all(
        row["predicted_incolor"] == "ft"[row["color_probability"] >= 0.5]
        for row in test_rows
    )
    assert all(0 <= row["color_probability"] <= 1 for row in test_rows)
    model_error = mean(row["incolor"] != row["predicted_incolor"] for row in test_rows)
    baseline_error = mean(row["incolor"] != "t" for row in test_rows)
    assert model_error <= 0.5 * baseline_error
    assert collect_rows(read_published_rows(tmp_path, "scores"))[0][
        1:
    ] == pytest.approx((len(test_rows), model_error, baseline_error))


def test_studio_model_meets_accuracy_threshold(spark, medium, tmp_path):
    predictions = collect_records(learn_movie_studio(spark, medium, tmp_path))
    assert {row["predicted_studio"] for row in predictions} <= set(
        ReferenceModel(medium).studios
    )
    accuracy = mean(
        row["predicted_studio"] == row["studioname"]
        for row in predictions
        if row["usage"] == "test"
    )
    assert accuracy >= 0.4 and read_published_rows(tmp_path, "scores")[0][
        "model"
    ] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("job", "label", "other_value"),
    [
        (learn_movie_length, "length", 77),
        (learn_movie_color, "incolor", "f"),
        (learn_movie_studio, "studioname", "Delta"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, awkward, job, label, other_value
):
    cat = repartition_catalogue(spark, awkward)
    relabelled_df = cat.movie.withColumn(
        label, when(is_held_out(), other_value).otherwise(col(label))
    )
    predictions = collect_multiset(job(spark, awkward).drop("usage", label))
    assert all(None not in row for row in predictions)
    assert (
        collect_multiset(
            job(spark, cat.replace(movie=relabelled_df)).drop("usage", label)
        )
        == predictions
    )


@pytest.mark.parametrize(("catalogue", "least_gain"), [("awkward", 0), ("medium", 1.5)])
def test_recommends_ten_stars_per_studio_and_outperforms_popularity_baseline(
    spark, request, tmp_path, catalogue, least_gain
):
    folder = request.getfixturevalue(catalogue)
    model = ReferenceModel(folder)
    train_pairs, test_pairs = [], []
    for key, cast in model.casts().items():
        if (studio := model.movies[key]["studioname"]) in model.studios:
            (test_pairs if held_out(key[0]) else train_pairs).extend(
                (studio, name) for name in cast
            )
    recommendations = {}
    for studio, *entry in sorted(
        collect_rows(recommend_studio_stars(spark, folder, tmp_path))
    ):
        recommendations.setdefault(studio, []).append(entry)

    assert set(recommendations) == {studio for studio, _ in train_pairs}
    for entries in recommendations.values():
        ranks, names, scores = zip(*entries, strict=True)
        assert ranks == tuple(range(1, 11)) and len(set(names) & set(model.stars)) == 10
        assert list(scores) == sorted(scores, reverse=True)
    popularity = Counter(name for _, name in train_pairs)
    most_popular = sorted(model.stars, key=lambda name: (-popularity[name], name))[:10]
    hits = len(
        {
            (studio, name)
            for studio, entries in recommendations.items()
            for _, name, _ in entries
        }
        & set(test_pairs)
    )
    baseline_hits = len(
        {(studio, name) for studio in recommendations for name in most_popular}
        & set(test_pairs)
    )
    assert hits >= least_gain * baseline_hits and collect_rows(
        read_published_rows(tmp_path, "scores")
    )[0][2:] == (hits, baseline_hits)
