"""Learn associations between people and studios to predict studios and recommend stars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    xxhash64,
)

from backlot.operators.columns import project
from backlot.operators.joins import (
    count_by,
    flag_matches,
    semi_join,
    lookup,
    with_child_count,
)
from backlot.operators.ranking import get_top_row, get_top_n_per_key
from backlot.plans.learning.evaluation import (
    TRAIN,
    holdout_metrics,
    is_held_out,
    publish_predictions,
    is_in_split,
    assign_split,
)
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize, materialize_with_metrics, write_counted
from backlot.views import get_raw_credits, get_valid_credits, get_studio_keys

# A person is a studio regular if the studio made at least 1 / REGULAR_SHARE_DENOMINATOR of their movies.
REGULAR_SHARE_DENOMINATOR = 10

# Weight of a producer's vote relative to a star's.
PRODUCER_WEIGHT = 2

# A vote's weight is halved at this distance from the mean year of the person's movies for the studio.
HALF_LIFE_YEARS = 20


def _get_movie_people(cat: Catalogue, movies: DataFrame) -> DataFrame:
    """Return one row per ``movie`` and ``person`` (producer or credited star), with the person's vote ``weight``.

    Movies and people are keyed by 64-bit hashes to keep rows narrow. A collision only causes a spurious vote.
    """
    links = project(
        get_raw_credits(cat).dropna(),
        movie=xxhash64(*MOVIE_KEY),
        person=xxhash64("name"),
    ).distinct()
    movie_cols = ["movie", "year", "usage", "studioname"]
    stars = project(
        lookup(links, movies.hint("merge"), "movie", "inner"),
        *movie_cols,
        "person",
        weight=lit(1),
    )
    produced = movies.dropna(subset="producerno")
    return stars.unionByName(
        project(
            produced,
            *movie_cols,
            person=xxhash64("producerno"),
            weight=lit(PRODUCER_WEIGHT),
        )
    )


def _find_studio_regulars(train_df: DataFrame) -> DataFrame:
    """Return studio regulars with the studio's smoothed ``share`` of their movies and their mean year, ``usual_year``.

    The share threshold filters out names spread across many studios, such as placeholders.
    """
    pair_stats = train_df.groupBy("person", col("studioname").alias("candidate")).agg(
        count("*").alias("together"), (F.sum("year") / count("*")).alias("usual_year")
    )
    with_totals = lookup(
        pair_stats, count_by(train_df, "person", "in_all"), "person", "inner"
    )
    regulars = with_totals.where(
        col("together") * REGULAR_SHARE_DENOMINATOR >= col("in_all")
    )
    return project(
        regulars,
        "person",
        "candidate",
        "usual_year",
        share=col("together") / (col("in_all") + 1),
    )


def learn_movie_studio(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict the studio for held-out movies and movies without a known studio.

    The producer and each star cast time-decayed votes for the studios where they are regulars. Movies with no
    votes fall back to the studio with the most training movies, which is also the baseline. The metric is accuracy.
    """
    cat = Catalogue.open(spark, source)
    movies = assign_split(
        flag_matches(cat.movie, get_studio_keys(cat), "studioname", "is_labelled"),
        col("is_labelled"),
    )
    movies = movies.withColumn("movie", xxhash64(*MOVIE_KEY))
    studio_counts = with_child_count(
        get_studio_keys(cat),
        movies.where(is_in_split(TRAIN)),
        "studioname",
        "movie_cnt",
    )
    top_studio = get_top_row(
        studio_counts, desc("movie_cnt"), col("studioname")
    ).first()
    fallback = lit(top_studio.studioname if top_studio else None).cast("string")

    people, _ = write_counted(_get_movie_people(cat, movies))
    time_decay = 1 / (1 + F.abs(col("year") - col("usual_year")) / HALF_LIFE_YEARS)
    # Scale votes to integers so that their sum does not depend on row order.
    vote = ceil(col("weight") * col("share") * time_decay * 1_000_000)
    top_candidates = (
        lookup(
            people.where(~is_in_split(TRAIN)),
            _find_studio_regulars(people.where(is_in_split(TRAIN))),
            "person",
            "inner",
        )
        .groupBy("movie", "candidate")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("movie")
        .agg(F.max(struct("votes", "candidate"))["candidate"].alias("winner"))
    )
    inference_df = movies.where(~is_in_split(TRAIN)).join(
        top_candidates, "movie", "left"
    )
    predictions, scores = materialize_with_metrics(
        project(
            inference_df,
            *MOVIE_KEY,
            "usage",
            "studioname",
            predicted_studio=coalesce("winner", fallback),
        ),
        **holdout_metrics(
            col("predicted_studio") == col("studioname"), fallback == col("studioname")
        ),
    )
    return publish_predictions(predictions, "accuracy", scores, output_dir)


def recommend_studio_stars(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """Recommend the top ``places`` stars for each studio with credits in the training split.

    A star's score is their movie count for the studio plus a fractional tie-breaker based on overall popularity.
    The most popular stars therefore pad short lists; recommending them to every studio is the baseline.
    The metric is hits: the number of recommended stars who appear in one of the studio's held-out movies.
    """
    cat = Catalogue.open(spark, source)
    movies = semi_join(cat.movie, get_studio_keys(cat), "studioname")
    pairs = get_valid_credits(cat.replace(movie=movies), "studioname").groupBy(
        "studioname", "name"
    )
    pair_counts = pairs.agg(
        count_if(~is_held_out()).alias("trained"),
        count_if(is_held_out()).alias("tested"),
    )
    pair_counts, test_metrics = materialize_with_metrics(
        pair_counts, held_out_cnt=count_if(col("tested") > 0)
    )
    star_totals = pair_counts.groupBy("name").agg(F.sum("trained").alias("fame"))
    popularity = materialize(
        cat.moviestar.select("name").join(star_totals, "name", "left").fillna(0)
    )
    popular_names = [
        star.name for star in popularity.orderBy(desc("fame"), "name").take(places)
    ]

    train_pairs = pair_counts.where(col("trained") > 0)
    baseline_pairs = (
        train_pairs.select("studioname")
        .distinct()
        .withColumn("name", explode(lit(popular_names).cast("array<string>")))
    )
    popular_counts = pair_counts.where(col("name").isin(popular_names))
    baseline_pairs, baseline_metrics = materialize_with_metrics(
        baseline_pairs.join(popular_counts, ["studioname", "name"], "left").fillna(0),
        baseline=count_if(col("tested") > 0),
    )
    candidates = lookup(
        train_pairs.where(~col("name").isin(popular_names)).unionByName(baseline_pairs),
        popularity,
        "name",
    )
    scored = candidates.withColumn(
        "score", col("trained") + col("fame") / (col("fame") + 1)
    )
    recommendations, model_metrics = materialize_with_metrics(
        get_top_n_per_key(scored, "studioname", [desc("score"), "name"], places),
        model=count_if(col("tested") > 0),
    )
    recommendations = project(
        recommendations, "studioname", "place", starname="name", score="score"
    )
    return publish_predictions(
        recommendations,
        "hits",
        test_metrics | model_metrics | baseline_metrics,
        output_dir,
    )
