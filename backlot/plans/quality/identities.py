"""Deduplication and entity resolution for people in the catalogue."""

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    dayofyear,
    explode,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
)

from backlot.functions.text import blank_to_null, normalize_name, pack_movie_key
from backlot.operators.changes import delete_by_key
from backlot.operators.columns import named, project
from backlot.operators.graphs import connected_components
from backlot.operators.joins import count_by, semi_join, lookup, with_child_count
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY, STAR_COLUMNS
from backlot.sources.scratch import materialize, write_counted
from backlot.sources.snapshots import publish_version
from backlot.views import to_starsin_columns, get_raw_credits

STAR, EXECUTIVE = "moviestar", "movieexec"

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def duplicate_star_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find stars whose names differ only in case or whitespace. The most credited in each group is the survivor."""
    cat = Catalogue.open(spark, source)
    stars = project(cat.moviestar, "name", norm_name=normalize_name("name"))
    duplicate_groups = count_by(stars, "norm_name", "group_size").where(
        col("group_size") > 1
    )
    duplicates = with_child_count(
        lookup(stars, duplicate_groups, "norm_name", "inner"),
        get_raw_credits(cat),
        "name",
        "credit_cnt",
    )
    duplicates = materialize(duplicates)
    survivors = duplicates.groupBy("norm_name").agg(
        F.min(struct(-col("credit_cnt"), "name"))["name"].alias("keep_name")
    )
    return lookup(duplicates, survivors, "norm_name").select(
        "name", "norm_name", "credit_cnt", "group_size", "keep_name"
    )


def merge_duplicate_stars(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge each duplicate star into its group's survivor if they also share a birthdate or address.

    Stars with conflicting known birthdates are not merged. Each missing value on the survivor, including the birthdate,
    is filled from the most credited duplicate that has one. Duplicates that conflict with the filled birthdate are not
    merged.

    Publishes ``moviestar``, ``starsin`` with credits reassigned to the survivors, and ``merged_stars`` with the removed
    rows in full. Returns one row per merge with its credit count.
    """
    cat = Catalogue.open(spark, source)
    duplicates = (
        duplicate_star_names(spark, cat)
        .where(col("name") != col("keep_name"))
        .join(cat.moviestar, "name")
    )
    survivors = project(
        cat.moviestar,
        keep_name="name",
        kept_birthdate="birthdate",
        kept_address="address",
    )
    same_birthdate = col("birthdate") == col("kept_birthdate")
    is_same_person = coalesce(
        same_birthdate, blank_to_null("address") == col("kept_address")
    )
    candidates = materialize(
        lookup(duplicates, survivors, "keep_name").where(is_same_person)
    )

    attributes = {
        "address": blank_to_null("address"),
        "gender": blank_to_null("gender"),
        "birthdate": col("birthdate"),
    }
    most_credits_first = struct(-col("credit_cnt"), "name")
    best_values = {
        name: min_by(value, when(value.isNotNull(), most_credits_first))
        for name, value in attributes.items()
    }
    resolved_birthdates = candidates.groupBy("keep_name").agg(
        best_values["birthdate"].alias("born")
    )
    merges = lookup(candidates, resolved_birthdates, "keep_name").where(
        isnull("birthdate") | (col("birthdate") == col("born"))
    )
    merges, _ = write_counted(merges.select(*STAR_COLUMNS, "keep_name", "credit_cnt"))

    fill_values = (
        merges.groupBy("keep_name")
        .agg(struct(*named(**best_values)).alias("gained"))
        .toDF("name", "gained")
    )
    filled_columns = {
        name: coalesce(value, col("gained")[name], name)
        for name, value in attributes.items()
    }
    stars = (
        delete_by_key(cat.moviestar, merges, "name")
        .join(fill_values, "name", "left")
        .withColumns(filled_columns)
    )
    credits = lookup(get_raw_credits(cat), merges, "name").withColumn(
        "name", coalesce("keep_name", "name")
    )
    tables = {
        "moviestar": stars.select(STAR_COLUMNS),
        "starsin": to_starsin_columns(credits),
        "merged_stars": merges,
    }
    publish_version(spark, tables, output_dir)
    return merges.select("name", "keep_name", "credit_cnt")


def spelling_key(column: str) -> Column:
    """Build a fuzzy match key for a name that ignores case, whitespace, punctuation, accents and repeated letters."""
    alphanumeric = regexp_replace(
        translate(lower(column), _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]", ""
    )
    return nullif(regexp_replace(alphanumeric, r"(\p{L})(?=\1)", ""), lit(""))


def _build_person_records(cat: Catalogue) -> DataFrame:
    stars = project(
        cat.moviestar,
        "name",
        "address",
        "birthdate",
        table_name=lit(STAR),
        record_key="name",
    )
    executives = project(
        cat.movieexec,
        "*",
        table_name=lit(EXECUTIVE),
        record_key=col("certno").cast("string"),
    )
    records = stars.unionByName(executives.drop("networth"), allowMissingColumns=True)
    return materialize(
        project(
            records,
            "*",
            spelling=spelling_key("name"),
            record=monotonically_increasing_id(),
        )
    )


def _extract_match_features(cat: Catalogue, records: DataFrame) -> DataFrame:
    """Extract the features used to decide whether records with matching names are the same person."""
    stars = records.where(col("table_name") == STAR)
    executives = records.where(col("table_name") == EXECUTIVE)
    acted_in = lookup(
        get_raw_credits(cat).dropna(subset=MOVIE_KEY), stars, "name", "inner"
    )
    produced = lookup(
        cat.movie.withColumnRenamed("producerno", "certno"),
        executives,
        "certno",
        "inner",
    )
    # 1 January is a common placeholder when only the year is known, so exclude it from matching.
    exact_birthdate = when(dayofyear("birthdate") > 1, col("birthdate").cast("string"))
    feature_sources = [
        (records, "address", normalize_name("address")),
        (stars, "birthdate", exact_birthdate),
        (acted_in, "movie", pack_movie_key()),
        (produced, "movie", pack_movie_key()),
    ]
    base_columns = ["record", "spelling", "birthdate"]
    feature_dfs = [
        project(df, *base_columns, kind=lit(kind), clue=value)
        for df, kind, value in feature_sources
    ]
    return reduce(DataFrame.unionByName, feature_dfs).where(col("clue") != "")


def _link_records(features: DataFrame) -> DataFrame:
    """Return ``(a, b, kind)`` edges between records that share a feature, never connecting conflicting birthdates.

    Each record is linked to the first record with the same feature and birthdate (null-safe), which avoids generating
    all pairs. A connected component of records without a birthdate is then linked to the records with one that it
    shares features with, provided their birthdates all agree. Otherwise the match is ambiguous and the component
    remains a separate person.
    """
    match_key = ["spelling", "kind", "clue"]
    with_birth_key = features.withColumn("born", struct("birthdate"))
    anchors = materialize(
        with_birth_key.groupBy(*match_key, "born").agg(F.min("record").alias("b"))
    )
    direct_edges = lookup(with_birth_key, anchors, [*match_key, "born"]).where(
        "record != b"
    )
    direct_edges = materialize(
        project(direct_edges, "b", "kind", "birthdate", a="record").distinct()
    )

    undated_anchors = project(
        anchors.where("born.birthdate IS NULL"), *match_key, a="b"
    )
    candidate_edges = lookup(
        anchors.where("born.birthdate IS NOT NULL"), undated_anchors, match_key, "inner"
    )
    components = connected_components(direct_edges.where("birthdate IS NULL")).toDF(
        "a", "chain"
    )
    candidate_edges = materialize(
        lookup(candidate_edges, components, "a").withColumn(
            "chain", coalesce("chain", "a")
        )
    )
    unambiguous_components = (
        candidate_edges.groupBy("chain")
        .agg((F.min("born") == F.max("born")).alias("agree"))
        .where("agree")
    )
    return direct_edges.select("a", "b", "kind").unionByName(
        semi_join(candidate_edges, unambiguous_components, "chain").select(
            "a", "b", "kind"
        )
    )


def resolve_person_identities(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``identities``, which maps every star and executive record to a person ID.

    A name match alone is not sufficient. Two records are linked if their names have the same `spelling_key` and they
    also share an address, an exact birthdate, or a movie that they acted in or produced. Each connected component is
    one person, never has conflicting birthdates, and is identified by its lowest record ID. ``evidence`` lists the
    feature types that linked the record.
    """
    cat = Catalogue.open(spark, source)
    records = _build_person_records(cat)
    candidates = semi_join(
        records,
        count_by(records, "spelling", "uses").where(col("uses") > 1),
        "spelling",
    )
    edges = materialize(
        _link_records(
            materialize(_extract_match_features(cat, materialize(candidates)))
        )
    )
    components = connected_components(edges).toDF("record", "group")
    endpoints = edges.withColumn("record", explode(array("a", "b")))
    evidence = endpoints.groupBy("record").agg(
        sort_array(collect_set("kind")).alias("evidence")
    )

    record_id = concat_ws(":", "table_name", "record_key")
    linked_records = materialize(
        project(records, "record", own_id=record_id)
        .join(components, "record")
        .join(evidence, "record")
    )
    people = linked_records.groupBy("group").agg(
        *named(person_id=F.min("own_id"), record_cnt=count("*"))
    )
    identities = project(
        records.join(lookup(linked_records, people, "group"), "record", "left"),
        "table_name",
        "record_key",
        "name",
        person_id=coalesce("person_id", record_id),
        record_cnt=coalesce("record_cnt", lit(1)),
        evidence=array_join("evidence", ", "),
    )
    return publish_version(spark, {"identities": identities}, output_dir).read(
        "identities"
    )
