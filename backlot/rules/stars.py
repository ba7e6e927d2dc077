"""Insert rules for stars: enforce unique names and fill in missing values."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from backlot.functions.draws import random_bits, random_date, random_int
from backlot.operators.columns import blanks_to_null
from backlot.operators.constraints import (
    accepted,
    check_not_null,
    check_unique,
    rejected,
)
from backlot.operators.joins import count_by, lookup
from backlot.operators.later import majority_of_later
from backlot.sources.catalogue import Catalogue
from backlot.sources.schemas import STAR_COLUMNS
from backlot.sources.scratch import materialize

# Defaults for missing values: a city (Busan) prefixed to the run timestamp, a date range, and two genders.
ADDRESS_PREFIX = "부산시-"
BIRTHDATE_RANGE = (date(1900, 1, 1), date(1954, 12, 18))
GENDERS = ("male", "female")


def fill_address(stars: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null addresses with the default city followed by the run timestamp."""
    timestamp = run_time.replace(tzinfo=None).isoformat(" ", "microseconds")
    return stars.fillna({"address": ADDRESS_PREFIX + timestamp})


def fill_birthdate(stars: DataFrame, seed: int) -> DataFrame:
    """Fill null birthdates with a date sampled uniformly from `BIRTHDATE_RANGE`."""
    random_birthdate = random_date(
        random_bits(seed, "birthdate", "name"), *BIRTHDATE_RANGE
    )
    return stars.withColumn("birthdate", coalesce("birthdate", random_birthdate))


def random_gender(seed: int) -> Column:
    """Return one of `GENDERS` with equal probability."""
    return get(
        lit(list(GENDERS)),
        random_int(random_bits(seed, "gender coin", "name"), 0, 1).cast("int"),
    )


def birth_tallies(stars: DataFrame) -> DataFrame:
    """Return ``(birthdate, gender, cnt)``, all that gender imputation needs. Counts are additive across datasets."""
    return count_by(stars.where(isnotnull("birthdate")), ["birthdate", "gender"], "cnt")


def fill_gender(stars: DataFrame, birth_counts: DataFrame, seed: int) -> DataFrame:
    """Fill null genders with the most frequent gender among strictly younger stars, using `birth_tallies` counts.

    Null counts as a gender and can be the most frequent. A random gender is used only if no star is younger.
    """
    missing = stars.where(isnull("gender"))
    majorities = majority_of_later(birth_counts, "birthdate", "gender", probes=missing)
    mode = min_by(
        struct("gender"), random_bits(seed, "gender tie", "birthdate", "gender")
    )
    modes_by_date = (
        majorities.where(col("later_cnt") > 0)
        .groupBy("birthdate")
        .agg(mode.alias("majority"))
    )
    imputed_gender = when(isnull("majority"), random_gender(seed)).otherwise(
        col("majority.gender")
    )
    filled = (
        lookup(missing, modes_by_date, "birthdate")
        .withColumn("gender", imputed_gender)
        .drop("majority")
    )
    return stars.dropna(subset="gender").unionByName(filled)


def fill_stars(
    stars: DataFrame, birth_counts: DataFrame, seed: int, run_time: datetime
) -> DataFrame:
    """Fill address, birthdate and then gender, which sees the filled birthdate."""
    return fill_gender(
        fill_birthdate(fill_address(stars, run_time), seed), birth_counts, seed
    )


def check_stars(cat: Catalogue, batch: DataFrame) -> DataFrame:
    """Validate each submitted star and assign a status: NOT_NULL, UNIQUE or OK."""
    rows = check_not_null(blanks_to_null(batch.select("seq", *STAR_COLUMNS)), "name")
    return check_unique(rows, cat.moviestar, "name").select(
        "seq", "status", *STAR_COLUMNS
    )


def process_star_inserts(
    cat: Catalogue,
    batch: DataFrame,
    seed: int,
    run_time: datetime,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the outcome of each submitted star: accepted rows with defaults filled, rejected rows as submitted.

    If ``counts`` holds the `birth_tallies` of all stored stars, the catalogue needs only the stars named in the batch.
    """
    checked = materialize(check_stars(cat, batch))
    filled = fill_stars(
        accepted(checked),
        birth_tallies(cat.moviestar) if counts is None else counts,
        seed,
        run_time,
    )
    return materialize(filled.unionByName(rejected(checked)))
