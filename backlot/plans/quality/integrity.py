"""Referential integrity, range and duplicate checks for the stored catalogue."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from backlot.functions.text import pack_movie_key
from backlot.operators.columns import ColumnNames, named, project
from backlot.operators.constraints import (
    FK_PARENT,
    accepted,
    any_null,
    check_not_null,
    flag_violation,
    rejected,
)
from backlot.operators.joins import count_by, flag_matches, flag_valid_references
from backlot.plans.quality.forms import FORM_RANGES, is_outside
from backlot.rules.executives import role_holders
from backlot.rules.stars import GENDERS
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import create_literal_df
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize
from backlot.sources.snapshots import publish_version
from backlot.views import get_raw_credits, get_producer_keys, get_studio_keys

CREDIT_MOVIE_KEY = ["movietitle", "movieyear"]
CREDIT_KEY = [*CREDIT_MOVIE_KEY, "starname"]


def _deduplicate_credits(cat: Catalogue) -> DataFrame:
    """Return each distinct credit with its row count (``copies``) and flags for whether its movie and star exist."""
    movie_keys = cat.movie.select(MOVIE_KEY).toDF(*CREDIT_MOVIE_KEY)
    star_keys = project(cat.moviestar, starname="name")
    credits = count_by(cat.starsin, CREDIT_KEY, "copies")
    credits = flag_valid_references(
        credits, movie_keys, CREDIT_MOVIE_KEY, "movie_known", among=cat.starsin
    )
    credits = flag_valid_references(
        credits, star_keys, "starname", "star_known", among=cat.starsin
    )
    return credits.select(*CREDIT_KEY, "copies", "movie_known", "star_known")


def clean_cast_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the credits and return each with its validation status.

    Publishes the distinct valid credits to ``starsin`` and the invalid ones to ``quarantine``.
    """
    credits = check_not_null(
        _deduplicate_credits(Catalogue.open(spark, source)), CREDIT_KEY
    )
    credits = materialize(
        flag_violation(credits, ~(col("movie_known") & col("star_known")), FK_PARENT)
    )
    publish_version(
        spark,
        {
            "starsin": accepted(credits).select(CREDIT_KEY),
            "quarantine": rejected(credits),
        },
        output_dir,
    )
    return credits


def _build_audit_checks(
    cat: Catalogue,
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Map each table to its rows, weighted by ``copies``, and a per-row violation count expression for each rule."""
    copies = col("copies")

    def count_violations(condition: Column) -> Column:
        return when(condition, copies).otherwise(0)

    def count_orphans(key: ColumnNames, exists_column: str) -> Column:
        return count_violations(~any_null(key) & ~col(exists_column))

    def with_unit_weight(df: DataFrame) -> DataFrame:
        return df.withColumn("copies", lit(1))

    movies = flag_valid_references(
        cat.movie, get_studio_keys(cat), "studioname", "studio_known"
    )
    movies = flag_valid_references(
        movies, get_producer_keys(cat), "producerno", "producer_known", among=cat.movie
    )
    studios = flag_matches(
        cat.studio, project(cat.movieexec, presno="certno"), "presno", "president_known"
    )
    movie_rules = {
        "studio": count_orphans("studioname", "studio_known"),
        "producer": count_orphans("producerno", "producer_known"),
        "year": count_violations(is_outside(col("year"), FORM_RANGES["year"])),
        "length": count_violations(is_outside(col("length"), FORM_RANGES["length"])),
    }
    credit_rules = {
        "movie": count_orphans(CREDIT_MOVIE_KEY, "movie_known"),
        "star": count_orphans("starname", "star_known"),
        "null": count_violations(any_null(CREDIT_KEY)),
        "repeat": copies - 1,
    }
    return {
        "movie": (with_unit_weight(movies), movie_rules),
        "studio": (
            with_unit_weight(studios),
            {"president": count_orphans("presno", "president_known")},
        ),
        "moviestar": (
            with_unit_weight(cat.moviestar),
            {"gender": count_violations(~col("gender").isin(*GENDERS))},
        ),
        "starsin": (_deduplicate_credits(cat), credit_rules),
    }


def catalogue_integrity_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the table row count and violation count for each integrity rule.

    Publishes each table's invalid rows, with the violated rule, to ``<table>_violations``. The counts are collected as
    observed metrics during the write, so each table is checked only once.
    """
    violation_tables, observations = {}, {}
    for table, (df, rules) in _build_audit_checks(
        Catalogue.open(spark, source)
    ).items():
        rules = {f"{table}_{name}": count_expr for name, count_expr in rules.items()}
        observations[table] = Observation()
        metrics = named(
            row_cnt=F.sum("copies"),
            **{rule: F.sum(count_expr) for rule, count_expr in rules.items()},
        )
        rule_results = [
            struct(*named(rule=lit(rule), violations=count_expr))
            for rule, count_expr in rules.items()
        ]
        audited = df.observe(observations[table], *metrics).select(
            "*", inline(array(*rule_results))
        )
        violation_tables[f"{table}_violations"] = audited.where(col("violations") > 0)
    publish_version(spark, violation_tables, output_dir)

    summary = []
    for observation in observations.values():
        counts = observation.get
        row_cnt = counts.pop("row_cnt") or 0
        summary += [
            dict(rule=rule, row_cnt=row_cnt, violation_cnt=count or 0)
            for rule, count in counts.items()
        ]
    return create_literal_df(
        spark, summary, "rule string, row_cnt bigint, violation_cnt bigint"
    )


def deletable_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unreferenced movies, stars, studios and executives, which can be deleted without a violation."""
    cat = Catalogue.open(spark, source)

    def find_unreferenced(
        table: str, child_df: DataFrame, key: ColumnNames, record_key: Column
    ) -> DataFrame:
        records = cat.table(table).join(
            child_df.select(key).distinct(), key, "left_anti"
        )
        return project(
            records, table_name=lit(table), record_key=record_key.cast("string")
        )

    unreferenced_dfs = [
        find_unreferenced("movie", get_raw_credits(cat), MOVIE_KEY, pack_movie_key()),
        find_unreferenced("moviestar", get_raw_credits(cat), "name", col("name")),
        find_unreferenced(
            "studio", project(cat.movie, name="studioname"), "name", col("name")
        ),
        find_unreferenced("movieexec", role_holders(cat), "certno", col("certno")),
    ]
    return reduce(DataFrame.unionByName, unreferenced_dfs)
