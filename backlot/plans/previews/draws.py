"""Preview the synthetic values generated for a given seed as flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from backlot.functions.dates import months_before_year
from backlot.functions.draws import random_address
from backlot.operators.columns import project
from backlot.plans.nested.executives import MONTHS_SIGNED_AHEAD
from backlot.plans.nested.studios import budget, roster_picks
from backlot.rules.casting import newcomer_birthdate
from backlot.rules.movies import fill_producer, build_producer_pool
from backlot.settings import DEFAULT_SEED
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY


def signing_date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest signing date that can be generated for each movie's producer."""
    latest, earliest = (
        months_before_year(col("year"), lit(months)) for months in MONTHS_SIGNED_AHEAD
    )
    return project(
        Catalogue.open(spark, source).movie,
        *MOVIE_KEY,
        earliest=earliest,
        latest=latest
    )


def synthetic_budgets(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the synthetic budget of each movie."""
    return project(Catalogue.open(spark, source).movie, *MOVIE_KEY, budget=budget(seed))


def drawn_birthdates(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the random birthdate each star in the casting requests would be assigned if newly created."""
    names = (
        Catalogue.open(spark, source)
        .starplays_inserts.where(col("name") != "")
        .select("name")
        .distinct()
    )
    return names.withColumn("birthdate", newcomer_birthdate(seed))


def drawn_addresses(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the random address each load request would be assigned if it had none."""
    return project(
        Catalogue.open(spark, source).load_requests,
        "seq",
        address=random_address(seed, "seq"),
    )


def drawn_producers(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the random producer each movie would be assigned if it had none."""
    cat = Catalogue.open(spark, source)
    return fill_producer(
        project(cat.movie, *MOVIE_KEY, producerno=lit(None).cast("long")),
        build_producer_pool(cat),
        seed,
    )


def synthetic_rosters(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each studio's synthetic roster, one row per ``slot``."""
    return roster_picks(Catalogue.open(spark, source), seed)
