"""Temporary views and SQL functions for querying the catalogue with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from backlot.operators.columns import project
from backlot.operators.joins import filter_valid_references, lookup
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import CATALOGUE_TABLES, MOVIE_KEY
from backlot.views import get_raw_credits


def register_lookup(
    name: str, lookup_df: DataFrame, key_col: str, value_col: str
) -> None:
    """Register a SQL function ``name(key)`` that returns the key's value in ``lookup_df``, or null if it is missing.

    Spark plans the SQL function as a join, so nothing is collected to the driver and no Python runs per row.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot be the name of a function")
    dtypes = dict(lookup_df.dtypes)
    project(
        lookup_df, entry_key=key_col, entry_value=value_col
    ).createOrReplaceTempView(f"{name}_entries")
    lookup_df.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted {dtypes[key_col]}) RETURNS {dtypes[value_col]} "
        f"RETURN (SELECT max(entry_value) FROM {name}_entries WHERE entry_key = wanted)"
    )


def starplays_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the ``starplays`` view: credits that reference an existing star and movie."""
    cat = Catalogue.open(spark, source)
    credits_df = filter_valid_references(get_raw_credits(cat), cat.movie, MOVIE_KEY)
    credits_df = filter_valid_references(
        credits_df, cat.moviestar, "name", among=get_raw_credits(cat)
    )
    credits_df.select(*MOVIE_KEY, "name").createOrReplaceTempView("starplays")
    return spark.table("starplays")


def exec_name_function(spark: SparkSession, source: Source) -> DataFrame:
    """Return each movie's producer and studio president, resolved with the SQL function ``exec_name(certno)``.

    The function stays registered. It is called once per producer and studio, not per movie, to avoid hot keys.
    """
    cat = Catalogue.open(spark, source)
    register_lookup("exec_name", cat.movieexec, "certno", "name")
    producers = (
        cat.movie.select("producerno")
        .distinct()
        .withColumn("producer", expr("exec_name(producerno)"))
    )
    presidents = cat.studio.selectExpr(
        "name AS studioname", "exec_name(presno) AS president"
    )
    enriched_df = lookup(
        lookup(cat.movie, producers, "producerno"), presidents, "studioname"
    )
    return enriched_df.select(*MOVIE_KEY, "producer", "president")


def register_catalogue(spark: SparkSession, source: Source) -> None:
    """Register the five tables, the ``starplays`` view and the ``exec_name`` function for use in ``spark.sql``."""
    cat = Catalogue.open(spark, source)
    for table_name in CATALOGUE_TABLES:
        cat.table(table_name).createOrReplaceTempView(table_name)
    starplays_view(spark, cat)
    register_lookup("exec_name", cat.movieexec, "certno", "name")
